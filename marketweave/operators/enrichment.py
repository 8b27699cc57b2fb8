"""Event enrichment with user and product attributes from a stored graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from marketweave.functions.columns import all_not_null
from marketweave.model import EVENTS, LONG, PRODUCT, USER, build_schema
from marketweave.operators.graph import filter_vertices_by_type
from marketweave.operators.skew import KeySkewProfiler, lookup_join

ENRICHED_EVENTS = build_schema(
    build_schema(file_no=LONG),
    EVENTS,
    known_user=BooleanType(),
    known_product=BooleanType(),
)

# Event columns for each vertex type: (join key, label, lookup match flag).
_ENRICHMENT_COLUMNS = {
    USER: ("user_id", "user_city", "known_user"),
    PRODUCT: ("product_id", "product_cat", "known_product"),
}


def build_label_lookup(vertices: DataFrame) -> DataFrame:
    """Return one row per user and product, with ``label`` set if its non-null labels all agree."""
    grouped = vertices.filter(
        all_not_null("id") & F.col("type").isin(*_ENRICHMENT_COLUMNS)
    ).groupBy("id", "type")
    return grouped.agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    )


def enrich_events(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Fill null cities and categories from ``build_label_lookup`` output and flag matched ids."""
    enriched = events
    profiler = KeySkewProfiler(
        events, [[key] for key, _, _ in _ENRICHMENT_COLUMNS.values()]
    )
    for vertex_type, (key, label_col, flag_col) in _ENRICHMENT_COLUMNS.items():
        lookup = filter_vertices_by_type(labels, vertex_type).select(
            "id", "label", F.lit(True)
        )
        joined = lookup_join(
            enriched, lookup.toDF(key, "stored", flag_col), key, "left", profiler
        )
        updates = {
            label_col: F.coalesce(label_col, "stored"),
            flag_col: F.col(flag_col).isNotNull(),
        }
        enriched = joined.withColumns(updates).drop("stored")
    return enriched.select(*ENRICHED_EVENTS.names)

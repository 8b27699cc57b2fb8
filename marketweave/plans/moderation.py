"""Jobs that apply moderation decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions.frames import union_all
from marketweave.operators.moderation import (
    get_abusive_ids,
    mark_removed,
    find_orphaned_ids,
)
from marketweave.plans.inputs import resolve_output_dir, save, read_stored_graph
from marketweave.session import run_concurrently
from marketweave.sources.locations import Location
from marketweave.sources.scratch import materialize
from marketweave.sources.tables import read_input

# Maps each purged table to its report label and the source column for the report's "kind".
_REPORTED = {
    "screened_events": ("events", "action_type"),
    "snapshot_edges": ("edges", "relationship"),
    "snapshot_vertices": ("vertices", "type"),
}


def purge_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the events and graph without abusive accounts, and return removed and kept row counts.

    Vertices orphaned by the purge are also removed. The purged tables are written to
    ``output_dir`` and the removed rows to its ``quarantine`` subdirectory, both in the data
    directory layout.
    """
    purged_dir = resolve_output_dir(spark, output_dir, "purged")
    target_dirs = {False: purged_dir, True: f"{purged_dir}/quarantine"}
    source_uri = Location(spark, data_dir).uri()
    if any(
        Location(spark, target).uri() == source_uri for target in target_dirs.values()
    ):
        raise ValueError(
            "a purge writes copies and cannot have its input as its output"
        )
    abusive_ids = materialize(
        get_abusive_ids(read_input(spark, data_dir, "account_reviews")), "abusive"
    )
    events = read_input(spark, data_dir, "screened_events")
    graph = read_stored_graph(spark, data_dir)

    def split_and_write(flagged_df: DataFrame, table_name: str) -> DataFrame:
        def write_split(is_removed: bool) -> DataFrame:
            split_df = flagged_df.filter(F.col("removed") == is_removed).drop("removed")
            return save(split_df, target_dirs[is_removed], table_name).withColumn(
                "removed", F.lit(is_removed)
            )

        label, kind_col = _REPORTED[table_name]
        written_df = union_all(
            run_concurrently(
                spark, lambda: write_split(False), lambda: write_split(True)
            )
        )
        return written_df.withColumns(
            {"table_name": F.lit(label), "kind": F.col(kind_col)}
        )

    events = split_and_write(
        mark_removed(events, abusive_ids, "user_id", "seller_id"), "screened_events"
    )
    edges = split_and_write(
        mark_removed(graph.edges, abusive_ids, "src", "dst"), "snapshot_edges"
    )
    removed_ids = materialize(
        abusive_ids.union(find_orphaned_ids(edges)).distinct(), "gone"
    )
    vertices = split_and_write(
        mark_removed(graph.vertices, removed_ids, "id"), "snapshot_vertices"
    )
    removed = F.col("removed")
    return (
        union_all([events, edges, vertices])
        .groupBy("table_name", "kind")
        .agg(
            F.count_if(removed).alias("removed_rows"),
            F.count_if(~removed).alias("kept_rows"),
        )
    )

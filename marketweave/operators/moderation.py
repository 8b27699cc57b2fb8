"""Helpers for removing accounts flagged as abusive by moderators from the events and the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import all_not_null
from marketweave.operators.skew import lookup_join

# Review verdicts that classify an account as abusive.
ABUSE_VERDICTS = ("crawler", "self_dealer", "like_ring")


def get_abusive_ids(reviews: DataFrame) -> DataFrame:
    """Return each distinct ``id`` with at least one abuse verdict, regardless of other reviews."""
    abuse_reviews = reviews.filter(
        F.col("verdict").isin(*ABUSE_VERDICTS) & all_not_null("account_id")
    )
    return abuse_reviews.select(F.col("account_id").alias("id")).distinct()


def mark_removed(df: DataFrame, ids: DataFrame, *id_cols: str) -> DataFrame:
    """Add a ``removed`` flag, true if any of ``id_cols`` is in ``ids``, which must be distinct."""
    flagged = df
    flag_cols = [f"{name}_listed" for name in id_cols]
    for name, flag_col in zip(id_cols, flag_cols):
        blocklist = ids.select(F.col("id").alias(name), F.lit(True).alias(flag_col))
        flagged = lookup_join(flagged, blocklist, name, "left", keys_from=df)
    return flagged.select(
        *df.columns, F.coalesce(*flag_cols, F.lit(False)).alias("removed")
    )


def find_orphaned_ids(flagged_edges: DataFrame) -> DataFrame:
    """Return each endpoint ``id`` whose edges are all flagged as removed."""
    endpoints = flagged_edges.select(
        F.explode(F.array("src", "dst")).alias("id"), "removed"
    )
    orphan_flags = (
        endpoints.filter(all_not_null("id"))
        .groupBy("id")
        .agg(F.bool_and("removed").alias("stranded"))
    )
    return orphan_flags.filter("stranded").select("id")

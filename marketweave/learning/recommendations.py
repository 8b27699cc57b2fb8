"""Next-product recommendations based on the order in which users discover products.

The model is a transition table that maps each product to the products users often discovered just
before or after it. A user's score for a candidate is the sum of its transition weights from all
products they have seen. Popular products are the fallback when there are too few candidates.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import all_not_null, make_struct
from marketweave.functions.frames import get_shuffle_partitions, estimate_num_partitions
from marketweave.operators.graph import symmetrize_links
from marketweave.operators.ordering import (
    sum_before,
    top_k_per_group,
    with_running_aggregates,
)
from marketweave.operators.skew import HotKeys, lookup_join
from marketweave.settings import TILE_ROWS
from marketweave.sources.scratch import materialize

# Weights are fixed-point integers at this scale, so their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000
# A product's confidences sum to 1, so this also bounds the number of rules per product.
_MIN_CONFIDENCE = 0.03
# Number of products per page of the popularity ranking.
_RANKING_PAGE_SIZE = 32
# A candidate list uses about as much memory as this many aggregation rows.
_ROWS_PER_LIST = 4


def discoveries(events: DataFrame) -> DataFrame:
    """Return each user's distinct products with a 0-based ``position`` by first interaction."""
    first_seen = (
        events.filter(all_not_null("user_id", "product_id"))
        .groupBy("user_id", "product_id")
        .agg(F.min("landed_at").alias("first_contact"))
    )
    order_by = ["first_contact", "product_id"]
    numbered = with_running_aggregates(
        first_seen, order_by, ["user_id"], position=sum_before(F.lit(1))
    )
    return numbered.drop("first_contact")


def transitions(
    seen: DataFrame, lookahead: int = 2, min_confidence: float = _MIN_CONFIDENCE
) -> DataFrame:
    """Build association rules from each product to a ``neighbour`` discovered close to it.

    A rule's ``weight`` is its scaled confidence: its share of the product's transitions. Each
    discovery is linked only to the next ``lookahead``, so the cost stays linear even for a user who
    has seen everything. A product that everyone sees has no confident neighbour and yields no rule.
    """
    next_position = F.explode(
        F.sequence(F.col("position") + 1, F.col("position") + lookahead)
    )
    sources = seen.select(
        "user_id", next_position.alias("position"), F.col("product_id").alias("src")
    )
    targets = seen.withColumnRenamed("product_id", "dst")
    join_keys = ["user_id", "position"]
    num_partitions = estimate_num_partitions(
        seen.sparkSession, 2 * lookahead * seen.count()
    )
    links = sources.repartition(num_partitions, *join_keys).join(
        targets.repartition(num_partitions, *join_keys), join_keys
    )
    counts = materialize(
        symmetrize_links(links).groupBy("id", "neighbour").count(), "transitions"
    )
    totals = counts.groupBy("id").agg(F.sum("count").alias("total"))
    confidence = F.col("count") / F.col("total")
    return (
        lookup_join(counts, totals, "id")
        .filter(confidence >= min_confidence)
        .select("id", "neighbour", F.floor(confidence * _WEIGHT_SCALE))
        .toDF("product_id", "neighbour", "weight")
    )


def _rank_by_popularity(seen: DataFrame) -> DataFrame:
    """Rank all products by descending popularity, with one ``candidates`` array per ``page``."""
    negated_counts = seen.groupBy("product_id").agg((-F.count("*")).alias("obscurity"))
    ranked = with_running_aggregates(
        negated_counts, ["obscurity", "product_id"], place=sum_before(F.lit(1))
    )
    rank = F.col("place")
    candidate = make_struct(
        product_id=F.col("product_id"), weight=F.floor(_WEIGHT_SCALE / 100 / (rank + 1))
    )
    sorted_entries = F.sort_array(
        F.collect_list(make_struct(place=rank, candidate=candidate))
    )
    page = F.floor(rank / _RANKING_PAGE_SIZE).alias("page")
    return ranked.groupBy(page).agg(sorted_entries["candidate"].alias("candidates"))


def _generate_candidates(
    seen: DataFrame, rules: DataFrame, chart: DataFrame, k: int
) -> DataFrame:
    """Build short arrays of weighted ``candidates`` per user; seen products get a null weight.

    A user who has seen n products also gets the top n + k of the popularity ranking ``chart``,
    which is enough to leave k unseen products.
    """
    num_partitions = estimate_num_partitions(
        seen.sparkSession, _ROWS_PER_LIST * seen.count()
    )
    seen_marker = F.array(
        make_struct(product_id=F.col("product_id"), weight=F.lit(None).cast("long"))
    )
    related = lookup_join(
        seen, rules, "product_id", "left", tasks=num_partitions
    ).select(
        "user_id",
        F.coalesce(F.concat(seen_marker, "candidates"), seen_marker).alias(
            "candidates"
        ),
    )
    required_counts = seen.groupBy("user_id").agg((F.count("*") + k).alias("places"))
    pages = F.sequence(F.lit(0), F.floor((F.col("places") - 1) / _RANKING_PAGE_SIZE))
    user_pages = materialize(
        required_counts.withColumn("page", F.explode(pages)), "pages"
    )
    num_remaining = (F.col("places") - F.col("page") * _RANKING_PAGE_SIZE).cast("int")
    popular = lookup_join(user_pages, chart, "page", tasks=num_partitions)
    return related.union(
        popular.select("user_id", F.slice("candidates", 1, num_remaining))
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Sum each candidate's weights into a ``score``, dropping products the user has seen."""
    is_seen = F.bool_or(~all_not_null("weight")).alias("known")
    return (
        candidates.groupBy("user_id", "product_id")
        .agg((F.sum("weight") / _WEIGHT_SCALE).alias("score"), is_seen)
        .filter(~F.col("known"))
    )


def recommend(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` unseen products each user is most likely to interact with next."""
    spark = events.sparkSession
    # Each discovery fans out into many candidates, so salt to spread crawlers across partitions.
    salt = F.floor(F.col("position") / TILE_ROWS.of(spark))
    seen = discoveries(events).repartition(
        get_shuffle_partitions(spark), "user_id", salt
    )
    seen = materialize(seen, "discoveries")
    rule = make_struct(product_id=F.col("neighbour"), weight=F.col("weight"))
    rules = (
        transitions(seen)
        .groupBy("product_id")
        .agg(F.collect_list(rule).alias("candidates"))
    )
    rules = materialize(rules, "rules")
    ranking = materialize(_rank_by_popularity(seen), "chart")
    build_candidates = partial(_generate_candidates, rules=rules, chart=ranking, k=k)
    num_partitions = estimate_num_partitions(
        spark, seen.count() * (int(1 / _MIN_CONFIDENCE) + k + 2)
    )
    hot_users = HotKeys.find(seen, ["user_id"])
    regular_df, hot_df = hot_users.split(seen) if hot_users else (seen, None)
    # Explode the candidate arrays after the shuffle, in the task that scores and ranks the user.
    exploded_cols = "user_id", F.inline("candidates")
    scores = _score_candidates(
        build_candidates(regular_df)
        .repartition(num_partitions, "user_id")
        .select(*exploded_cols)
    )
    if hot_users:
        hot_candidates = (
            build_candidates(hot_df)
            .select(*exploded_cols)
            .repartition(num_partitions, "user_id", "product_id")
        )
        scores = scores.union(_score_candidates(hot_candidates))
    top_k = top_k_per_group(scores, ["user_id"], [F.desc("score"), "product_id"], k)
    return top_k.select("user_id", "rank", "product_id", "score")

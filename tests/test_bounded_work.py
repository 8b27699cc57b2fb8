"""Work stays bounded on inputs that would make a naive plan quadratic or non-terminating."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from marketweave.operators import propagation, similarity
from marketweave.operators.graph import symmetrize_links
from marketweave.operators.overlap import tile_join_inputs
from marketweave.operators.skew import HotKeys
from marketweave.session import session_options
from marketweave.settings import BLOCK_LINKS, HOT_KEY_ROWS
from marketweave.sources.incremental import MergedTable
from marketweave.streaming import cumulative
from tests.support import event, frame, rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_product_similarity_scales_to_crawler_traffic(spark):
    # Each of 200 crawlers visits a different pseudo-random 80% of the 25,000 products.
    pairs_df = spark.range(200 * 25_000).filter("pmod(xxhash64(id), 5) > 0")
    visits_df = pairs_df.selectExpr(
        "string(id % 200) AS user_id", "string(id div 200) AS product_id"
    )
    actual = similarity.find_similar_products(visits_df).toArrow()
    assert len(actual) == 5 * 25_000
    visitor_ids = [
        user for (user,) in rows(visits_df.filter("product_id = '7'").select("user_id"))
    ]
    shared_count = F.count_if(F.col("user_id").isin(visitor_ids))
    scored_df = (
        visits_df.filter("product_id <> '7'")
        .groupBy("product_id")
        .agg(
            shared_count.alias("shared"),
            (shared_count / (F.count("*") + len(visitor_ids) - shared_count)).alias(
                "index"
            ),
        )
    )
    expected = [
        tuple(row) for row in scored_df.orderBy(F.desc("index"), "product_id").take(5)
    ]
    assert [row[2:] for row in rows(actual) if row[0] == "7"] == expected


def test_baskets_of_only_popular_products_generate_few_candidates(spark):
    rng = random.Random(0)
    visits = [
        (f"u{user}", f"p{p}") for user in range(4000) for p in rng.sample(range(100), 5)
    ]
    baskets_df = similarity.build_ordered_baskets(
        frame(spark, visits, "user_id string, product_id string"), 5
    )
    assert similarity.generate_candidate_pairs(baskets_df, 0.5, 5).count() < 8 * 4000


@pytest.mark.parametrize("block_links", [10_000, BLOCK_LINKS.default])
def test_k_core_peels_long_ladder_graphs_in_few_passes(spark, block_links):
    path_edges = [
        (f"{n}/{ladder}", f"{n + 1}/{ladder}")
        for ladder in range(8)
        for n in range(500)
    ]
    edges = [(f"{side}{a}", f"{side}{b}") for a, b in path_edges for side in "lr"]
    edges += [(f"l{a}", f"r{a}") for a, _ in path_edges]
    edges += [(f"u{user}", f"p{product}") for user in range(3) for product in range(3)]
    pairs_df = symmetrize_links(
        frame(spark, [*edges, ("u0", "l250/0")], "src string, dst string")
    )
    with (
        session_options(spark, {BLOCK_LINKS.key: str(block_links)}),
        patch.object(propagation, "_peel", wraps=propagation._peel) as peel_spy,
    ):
        assert propagation.compute_k_core(pairs_df).count() == 6
    assert peel_spy.call_count <= 2


def test_join_key_skewed_on_both_sides_is_split_into_small_tiles(spark):
    join_inputs = [
        spark.range(10_000).selectExpr("1 AS key", f"id AS {name}")
        for name in ("like", "buy")
    ]
    likes_df, purchases_df = (
        df.groupBy("_row", "_column").agg(F.count("*").alias(name))
        for df, name in zip(
            tile_join_inputs(*join_inputs, ["key"]), ("likes", "purchases")
        )
    )
    pair_count = F.col("likes") * F.col("purchases")
    tiles_df = likes_df.join(purchases_df, ["_row", "_column"])
    total_pairs, max_tile_pairs = tiles_df.agg(
        F.sum(pair_count), F.max(pair_count)
    ).first()
    assert total_pairs == 10_000**2
    assert max_tile_pairs < 2 * 256**2


def test_thousands_of_hot_keys_are_all_salted(spark):
    df = spark.range(2500 * 40 + 50).withColumn(
        "key", F.expr("if(id < 100000, id % 2500, id)")
    )
    with session_options(spark, {**NO_BROADCASTS, HOT_KEY_ROWS.key: "10"}):
        hot_keys = HotKeys.find(df, ["key"])
        salted_counts_df = hot_keys.scatter(df).groupBy(hot_keys.join_columns).count()
        joined_df = salted_counts_df.join(
            hot_keys.replicate(df.select("key").distinct()), hot_keys.join_columns
        )
        assert joined_df.agg(F.sum("count"), F.max("count") < 30).first() == (
            100_050,
            True,
        )
        assert [subset_df.count() for subset_df in hot_keys.split(df)] == [50, 100_000]


def test_small_batch_processes_only_affected_component_labels(spark, tmp_path):
    components = cumulative.GrowingComponents(spark, str(tmp_path))
    id_exprs = "concat('u', id) AS user_id", "concat('p', id % 100) AS product_id"
    components.update(
        spark.range(20_000).selectExpr(*id_exprs, "string(NULL) AS seller_id"), 0
    )
    batch_df = frame(spark, [event(user="u1", product="p2", seller="s1")])
    row_counts = []

    def track_row_counts(func, arg_index):
        return lambda *args: row_counts.append(args[arg_index].count()) or func(*args)

    with (
        session_options(spark, NO_BROADCASTS),
        patch.object(
            cumulative, "materialize", track_row_counts(cumulative.materialize, 0)
        ),
        patch.object(MergedTable, "upsert", track_row_counts(MergedTable.upsert, 1)),
    ):
        components.update(batch_df, 1)
    # Only the 201 ids of the absorbed component are relabelled; the other 19,899 are unchanged.
    assert max(row_counts) < 210
    assert rows(components.summaries()) == [(0, 20_100, 100, 201), (1, 20_101, 99, 403)]

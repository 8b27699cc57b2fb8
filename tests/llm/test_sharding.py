"""Sharding assigns each row once, uses contiguous slots, and balances bytes despite skew."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketweave.llm import sharding
from tests.llm.corpus import documents, generate_edge_case_documents
from tests.support import to_records, rows


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in to_records(sharded_df):
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_edge_case_rows_are_all_sharded_and_written(at_scale, tmp_path):
    docs_df = documents(
        at_scale, generate_edge_case_documents(), "shard", "_key", "_range"
    )
    sharded_df = sharding.assign_shards(docs_df, 4)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = sharding.read_shards(
        at_scale, str(tmp_path / "shards"), sharded_df.schema
    )
    stored_rows = [
        row for shard_rows in group_by_shard(stored_df).values() for row in shard_rows
    ]
    assert Counter((r["doc_id"], r["text"]) for r in stored_rows) == Counter(
        r[:2] for r in generate_edge_case_documents()
    )
    assert all(
        row["size"] == len((row["text"] or "").encode()) + 8 for row in stored_rows
    )
    assert {(row["_key"], row["_range"]) for row in stored_rows} == {("_key", "_range")}
    assert len({(row["text"], row["shard"]) for row in stored_rows}) == len(
        {r["text"] for r in stored_rows}
    )


def test_only_skewed_text_is_split_across_shards(spark):
    id_col = F.col("id")
    text_col = F.repeat(
        F.concat(F.floor(id_col / 4), F.lit(" ")), (id_col / 4 % 60).cast("int") + 1
    )
    docs_df = spark.range(30_000).select(
        id_col.alias("doc_id"),
        F.when(id_col % 3 == 0, "hot " * 40).otherwise(text_col).alias("text"),
    )
    sharded_df = sharding.assign_shards(docs_df, 24)
    shards = group_by_shard(sharded_df)
    sizes = [sum(row["size"] for row in shards[shard]) for shard in range(24)]
    assert max(sizes) / min(sizes) < 1.04
    shards_per_text = Counter(
        text
        for shard_rows in shards.values()
        for text in {r["text"] for r in shard_rows}
    )
    assert shards_per_text.pop("hot " * 40) >= 7
    assert set(shards_per_text.values()) == {1}
    assert rows(sharding.assign_shards(docs_df.repartition(5), 24)) == rows(sharded_df)
    plan = sharded_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "table", [[], [(1, "only", None, None)], [(7, "same", None, None)] * 50]
)
def test_unsplittable_input_uses_at_most_one_shard(spark, table):
    shards = group_by_shard(sharding.assign_shards(documents(spark, table), 24))
    assert [len(shard_rows) for shard_rows in shards.values()] == [len(table)] * bool(
        table
    )

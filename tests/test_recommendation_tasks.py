"""Recommendation scoring parallelism scales with the number of candidates."""

import random

from pyspark.sql import functions as F

from marketweave.learning.recommendations import recommend
from marketweave.session import session_options
from marketweave.settings import HOT_KEY_ROWS
from tests.support import event, frame, rows

SMALL_TASK_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.marketweave.taskRows": "4000",
}


def test_scoring_spreads_users_across_partitions_and_hot_key_splitting_preserves_results(
    spark,
):
    rng = random.Random(0)
    visits = [(f"u{user}", p) for user in range(400) for p in rng.sample(range(90), 5)]
    visits += [("crawler", product) for product in range(70)]
    events_df = frame(
        spark, [event(n, user, f"p{p}") for n, (user, p) in enumerate(visits)]
    )
    with session_options(spark, SMALL_TASK_OPTIONS):
        recommendations = rows(
            recommend(events_df).withColumn("task", F.spark_partition_id())
        )
        with session_options(spark, {HOT_KEY_ROWS.key: "60"}):
            assert rows(recommend(events_df)) == [row[:-1] for row in recommendations]
    partition_ids = [
        partition_id for _, rank, _, _, partition_id in recommendations if rank == 10
    ]
    assert len(partition_ids) == 401
    assert max(map(partition_ids.count, partition_ids)) < 40

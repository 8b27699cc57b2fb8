"""DataFrame helpers for unions, size estimation and partitioning."""

from collections.abc import Iterable
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from marketweave.settings import TASK_ROWS

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Spark's minimum scan split is 4 MiB, but 256 KiB of JSON already justifies a separate task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 256 << 10


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result merges values per key like a full outer join, but needs only one shuffle,
    allows map-side partial aggregation, and matches null keys.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, an overestimate after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark cannot resize at runtime.

    Uses the session setting, or one partition per core in local mode if it is unset.
    """
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a shuffle partition count that limits each task to about ``TASK_ROWS`` rows.

    Spark sizes tasks by compressed bytes, which are a poor proxy for memory usage.
    """
    return max(get_shuffle_partitions(spark), ceil(row_count / TASK_ROWS.of(spark)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input too small to use all cores, ahead of expensive per-row work."""
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks >= 2 * (size_bytes // _MIN_SPLIT_BYTES + 1)
        else df
    )

"""Ranks, running aggregates and medians that never sort a large group in one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketweave.functions.frames import is_broadcastable
from marketweave.operators.skew import HotKeys
from marketweave.sources.scratch import materialize

_BLOCK = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before the current row, or after it if ``backward``.

    ``combine`` merges two partial results in Spark; ``fold`` merges a list of them on the driver.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    fold: Callable[[list], object]
    backward: bool = False

    def frame(self, partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        """Return the window spec for this aggregate."""
        # Spark updates a growing frame incrementally, but recomputes a shrinking one for every row.
        sort_cols = map(F.desc if self.backward else F.asc, order_by)
        window = Window.partitionBy(*partition_by).orderBy(*sort_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def carries(self, block_totals: Sequence[object]) -> list[object]:
        """Return each block's carry-in value, computed as an exclusive scan of the block totals."""
        acc, carry_ins = None, []
        for total in reversed(block_totals) if self.backward else block_totals:
            carry_ins.append(acc)
            if total is not None:
                acc = total if acc is None else self.fold([acc, total])
        return carry_ins[::-1] if self.backward else carry_ins


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum of ``value`` over the preceding rows; 0 if there are none."""
    return RunningAggregate(value, F.sum, _add, sum)


def sum_after(value: Column) -> RunningAggregate:
    """Define a running sum of ``value`` over the following rows; 0 if there are none."""
    return RunningAggregate(value, F.sum, _add, sum, backward=True)


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value`` over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest, max)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value`` over the following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least, min, backward=True)


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates in ascending order of ``order_by``, which must be unique per group.

    Regular groups use a plain window. Skewed groups, or the whole table if ``partition_by`` is
    empty, are range-partitioned and processed in parallel. Without ``partition_by``, the
    aggregated values must be numeric.
    """
    if not partition_by:
        return _with_global_running_aggregates(df, order_by, aggregates)
    if not is_broadcastable(df):
        # Materialize because detecting and splitting off hot keys takes several passes.
        df = materialize(df, "groups")
    hot_keys = HotKeys.find(df, partition_by)
    if not hot_keys:
        return _apply_window_aggregates(df, order_by, partition_by, aggregates)
    regular_df, skewed_df = hot_keys.split(df)
    regular_result = _apply_window_aggregates(
        regular_df, order_by, partition_by, aggregates
    )
    skewed_result = _with_skewed_running_aggregates(
        skewed_df, order_by, partition_by, aggregates
    )
    return regular_result.unionByName(skewed_result)


def _apply_window_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    get_carry_in: Callable[[str], Column] = lambda name: F.lit(None),
) -> DataFrame:
    return df.withColumns(
        {
            name: spec.combine(
                spec.aggregate(spec.value).over(spec.frame(partition_by, order_by)),
                get_carry_in(name),
            )
            for name, spec in aggregates.items()
        }
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Range bounds are sampled, so materialize to ensure totals and rows use the same blocks.
    partitioned = df.repartitionByRange(*order_by)
    return materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()), "ranges")


def _compute_block_totals(
    blocks: DataFrame, key: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    agg_exprs = (
        spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()
    )
    return blocks.groupBy(*key, _BLOCK).agg(*agg_exprs)


def _with_global_running_aggregates(
    df: DataFrame, order_by: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    blocks = _range_partition(df, order_by)
    # Safe to collect: one row per shuffle partition, regardless of table size.
    totals = {
        row[_BLOCK]: row.asDict()
        for row in _compute_block_totals(blocks, [], aggregates).collect()
    }
    ordered_totals = [
        totals.get(block_id, {}) for block_id in range(max(totals, default=0) + 1)
    ]

    def get_carry_in(name: str) -> Column:
        return F.lit(
            aggregates[name].carries([total.get(name) for total in ordered_totals])
        )[F.col(_BLOCK)]

    return _apply_window_aggregates(
        blocks, order_by, [_BLOCK], aggregates, get_carry_in
    ).drop(_BLOCK)


def _with_skewed_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    blocks = _range_partition(df, [*partition_by, *order_by])
    blocks = blocks.withColumn("_part", F.struct(*partition_by, _BLOCK))
    carry_ins = _compute_block_totals(
        blocks, ["_part", *partition_by], aggregates
    ).select(
        "_part",
        *(
            spec.aggregate(F.col(name))
            .over(spec.frame(partition_by, [_BLOCK]))
            .alias(name)
            for name, spec in aggregates.items()
        ),
    )
    # Safe to broadcast: only groups spanning a block boundary have a carry-in, at most two per block.
    non_null_carry_ins = carry_ins.dropna(how="all", subset=list(aggregates))
    joined = blocks.join(F.broadcast(non_null_carry_ins), "_part", "left")
    return _apply_window_aggregates(
        joined, order_by, ["_part"], aggregates, F.col
    ).drop("_part", _BLOCK)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles at most
    ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def mode_per_group(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's most frequent non-null value, choosing the smallest on ties."""
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    mode = F.min(F.struct(-F.col("count"), value_col))[value_col]
    return value_counts.groupBy(*group_by).agg(mode.alias(value_col))


def exact_median(df: DataFrame, group_by: Sequence[str], value: Column) -> DataFrame:
    """Compute the exact ``median`` of ``value`` per group, ignoring nulls.

    Rows are first reduced to value counts. A middle value has at most half of the group on either
    side of it. For even counts, the two middle values are averaged.
    """
    values = df.select(*group_by, value.alias("value")).filter(
        F.col("value").isNotNull()
    )
    count = F.col("count")
    cumulative_counts = with_running_aggregates(
        values.groupBy(*group_by, "value").count(),
        ["value"],
        group_by,
        below=sum_before(count),
        above=sum_after(count),
    )
    middle_values = cumulative_counts.filter(
        F.abs(F.col("below") - F.col("above")) <= count
    )
    return middle_values.groupBy(*group_by).agg(
        ((F.min("value") + F.max("value")) / 2).alias("median")
    )

"""Skew-aware joins and similarity helpers for finding and measuring set overlap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.frames import get_shuffle_partitions
from marketweave.operators.skew import lookup_join
from marketweave.settings import TILE_ROWS
from marketweave.sources.scratch import materialize

_TILE_COLUMNS = ("_row", "_column")


def _add_column_suffix(df: DataFrame, suffix: str, *shared_cols: str) -> DataFrame:
    return df.toDF(
        *(name if name in shared_cols else f"{name}_{suffix}" for name in df.columns)
    )


def _explode_range(start: Column | int, stop: Column) -> Column:
    return F.explode(F.sequence(F.lit(start), stop - 1))


def _repartition_by_tile(df: DataFrame, key: Sequence[str]) -> DataFrame:
    # An explicit partition count stops AQE from coalescing tasks with small input but large output.
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key, *_TILE_COLUMNS)


def _with_tile_counts(df: DataFrame, key: str) -> DataFrame:
    """Drop single-row keys and add ``_tiles``, the tile count along each axis of the key's grid."""
    tile_count = F.ceil(F.col("count") / TILE_ROWS.of(df.sparkSession)).cast("int")
    grid_sizes = (
        df.groupBy(key)
        .count()
        .filter(F.col("count") > 1)
        .select(key, tile_count.alias("_tiles"))
    )
    return lookup_join(df, grid_sizes, key)


def _build_join_side(
    members: DataFrame, key: str, suffix: str, tile_row: Column, tile_column: Column
) -> DataFrame:
    tiled = members.withColumns(dict(zip(_TILE_COLUMNS, (tile_row, tile_column)))).drop(
        "_tiles"
    )
    return _repartition_by_tile(
        _add_column_suffix(tiled, suffix, key, *_TILE_COLUMNS), [key]
    )


def self_join_on_key(
    df: DataFrame,
    key: str,
    member_col: str,
    filter_a: Column | bool = True,
    filter_b: Column | bool = True,
) -> DataFrame:
    """Self-join on ``key`` to pair different members, suffixing their columns with _a and _b.

    The output is quadratic in the number of members per key, so callers should prune the input
    first. Hot keys are split into a grid of tiles that are joined in separate tasks. ``filter_a``
    and ``filter_b`` select the rows for each side of the join.
    """
    members = _with_tile_counts(df, key)
    salt = F.pmod(F.hash(member_col), "_tiles")
    all_salts = _explode_range(0, F.col("_tiles"))
    left = _build_join_side(members.filter(F.lit(filter_a)), key, "a", salt, all_salts)
    right = _build_join_side(members.filter(F.lit(filter_b)), key, "b", all_salts, salt)
    pairs = left.join(right, [key, *_TILE_COLUMNS]).drop(*_TILE_COLUMNS)
    return pairs.filter(F.col(f"{member_col}_a") != F.col(f"{member_col}_b"))


def generate_unique_pairs(df: DataFrame, key: str, member_col: str) -> DataFrame:
    """Return the ``self_join_on_key`` pairs with the smaller member on side a, at half the cost."""
    members = _with_tile_counts(df, key)
    salt = F.pmod(F.hash(member_col), "_tiles")
    left = _build_join_side(
        members, key, "a", salt, _explode_range(salt, F.col("_tiles"))
    )
    right = _build_join_side(members, key, "b", _explode_range(0, salt + 1), salt)
    is_ordered = F.col(f"{member_col}_a") < F.col(f"{member_col}_b")
    unique_pairs = left.join(right, [key, *_TILE_COLUMNS]).filter(
        (F.col("_row") < F.col("_column")) | is_ordered
    )
    ordered_cols = (
        F.when(is_ordered, F.col(f"{name}_{side}"))
        .otherwise(F.col(f"{name}_{other_side}"))
        .alias(f"{name}_{side}")
        for side, other_side in ("ab", "ba")
        for name in df.drop(key).columns
    )
    return unique_pairs.select(key, *ordered_cols)


def tile_join_inputs(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> list[DataFrame]:
    """Prepare two DataFrames for a many-to-many join on all of their shared columns.

    If a key has too many matches for one tile, each side is salted according to its own row count
    and replicated across the other side's salt buckets.
    """
    tile_size = TILE_ROWS.of(left.sparkSession)
    tagged_keys = left.select(*key, F.lit(0).alias("side")).union(
        right.select(*key, F.lit(1))
    )
    key_counts = tagged_keys.groupBy(*key).agg(
        *(
            F.count_if(F.col("side") == side).alias(name)
            for side, name in enumerate(_TILE_COLUMNS)
        )
    )
    hot_keys = key_counts.filter(
        F.col("_row").cast("double") * F.col("_column") > tile_size * tile_size
    )
    tile_counts = {
        name: F.ceil(F.col(name) / tile_size).cast("int") for name in _TILE_COLUMNS
    }
    grid_sizes = materialize(hot_keys.withColumns(tile_counts), "grids")
    if grid_sizes.isEmpty():
        return [left, right]

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid_sizes = lookup_join(df, grid_sizes, key, "left").fillna(
            1, list(_TILE_COLUMNS)
        )
        tile_exprs = {
            salt_col: F.pmod(F.hash(*df.columns), salt_col),
            replica_col: _explode_range(0, F.col(replica_col)),
        }
        return _repartition_by_tile(with_grid_sizes.withColumns(tile_exprs), key)

    return [
        assign_tiles(left, "_row", "_column"),
        assign_tiles(right, "_column", "_row"),
    ]


def tiled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join on ``key``, spreading keys that are skewed on one or both sides across tasks."""
    tiled_left, tiled_right = tile_join_inputs(left, right, key)
    tile_cols = [name for name in _TILE_COLUMNS if name in tiled_left.columns]
    return tiled_left.join(tiled_right, [*key, *tile_cols]).drop(*tile_cols)


def enrich_pairs(pairs: DataFrame, attributes: DataFrame, member_col: str) -> DataFrame:
    """Join ``attributes`` to both members of each pair, suffixing the columns with _a and _b."""
    joined = pairs
    for side in "ab":
        joined = lookup_join(
            joined,
            _add_column_suffix(attributes, side),
            f"{member_col}_{side}",
            keys_from=pairs,
        )
    return joined


def jaccard(overlap_col: str) -> Column:
    """Compute Jaccard similarity from ``size_a``, ``size_b`` and the intersection size column."""
    return (
        F.col(overlap_col) / (F.col("size_a") + F.col("size_b") - F.col(overlap_col))
    ).alias("jaccard")

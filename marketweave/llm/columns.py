"""Column helpers: collision-free temporary names and lookups in small literal arrays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, overwriting any of the same name."""
    temp_col = unique_column_name(df, "fields")
    nested_df = df.withColumn(temp_col, struct)
    fields = nested_df.schema[temp_col].dataType.names
    return nested_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def deterministic_uniform(salt: str, *cols: Column | str) -> Column:
    """Hash ``salt`` and ``cols`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *cols), 11) / float(1 << 53)


def long_array(values: Sequence[int]) -> Column:
    """Build an ``array<long>`` from a single literal, avoiding one Spark call per element."""
    if not values:
        return F.array().cast("array<long>")
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def bucket_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` that are <= ``key`` by binary search; 0 for a null key."""
    boundary_array = long_array(boundaries)
    strides = long_array(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    )

    def advance_index(index: Column, stride: Column) -> Column:
        probe = index + stride.cast("int")
        return F.when(F.try_element_at(boundary_array, probe) <= key, probe).otherwise(
            index
        )

    return F.aggregate(strides, F.lit(0), advance_index)

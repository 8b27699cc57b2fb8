"""General-purpose column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*names: str) -> Column:
    """Return true where none of the named columns is null."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def is_action(action_type: str) -> Column:
    """Return true where an event's action equals ``action_type``."""
    return F.col("action_type") == action_type


def make_struct(**fields: object) -> Column:
    """Build a struct from the given columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct in ``structs``."""
    return F.inline(F.array(*structs))


def lookup(key: Column, mapping: Mapping[str, object], default: object) -> Column:
    """Look up ``key`` in a small constant ``mapping``, falling back to ``default``."""
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def cube_level(both: str, first: str, second: str, neither: str) -> Column:
    """Label each grouping level of a two-column cube by which columns it groups on."""
    return F.lit([both, first, second, neither])[F.grouping_id().cast("int")]

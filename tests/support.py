"""Helpers for building small test inputs and comparing results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketweave.model import INTERACTIONS
from marketweave.settings import BLOCK_LINKS, HOT_KEY_ROWS, TILE_ROWS

START = datetime(2025, 3, 29, 10, tzinfo=timezone.utc)

# Disable automatic broadcast joins and partition coalescing, treat nearly every key as hot,
# and use a time zone with unusual offsets and DST.
LARGE_SCALE_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
    HOT_KEY_ROWS.key: "4",
    BLOCK_LINKS.key: "60",
    TILE_ROWS.key: "4",
}


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``, or None if ``seconds`` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def event(
    time=0, user="u1", product="p1", seller="s1", action="AIME", price=100.0, **other
):
    """Build an interaction row; times are given in seconds after ``START``."""
    return {
        "file_no": other.get("file_no", 1),
        "landed_at": at(other.get("landed", time or 0)),
        "event_time": at(time),
        "user_id": user,
        "user_city": other.get("city", "Northby"),
        "product_id": product,
        "product_cat": other.get("cat", "House"),
        "seller_id": seller,
        "action_type": action,
        "price": price,
    }


def json_line(row, **changes):
    """Serialize an interaction row to the JSON wire format, with optional field overrides."""
    timestamp = row["event_time"] and row["event_time"].isoformat().replace(
        "+00:00", "Z"
    )
    fields = {name: row[name] for name in INTERACTIONS.names[3:]}
    return json.dumps({"timestamp": timestamp, **fields, **changes}, ensure_ascii=False)


def frame(spark, rows, schema=INTERACTIONS):
    """Create a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_read_counter(df, accumulator):
    """Wrap ``df`` so that every row read increments ``accumulator``."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def to_records(result):
    """Collect a DataFrame or Arrow table as dictionaries, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return table.cast(_utc_schema(table)).to_pylist()


def rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, nulls first."""
    return sorted(
        (tuple(record.values()) for record in to_records(result)), key=_row_sort_key
    )


def _row_sort_key(row):
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _utc_schema(table):
    utc_timestamp = pa.timestamp("us", "UTC")
    return pa.schema(
        (field.name, utc_timestamp if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    )


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _utc_schema(actual) == _utc_schema(expected)
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12)
    return found == wanted


@contextmanager
def side_by_side(request, run):
    """Submit ``run`` to a thread pool for each selected test that uses the requesting fixture.

    Jobs run concurrently because a single job on small tables leaves most cores idle. ``run``
    receives each test's parameters. Yields a dictionary of futures keyed by test node id.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {
            item.nodeid: pool.submit(run, **item.callspec.params) for item in test_items
        }
    finally:
        pool.shutdown(cancel_futures=True)

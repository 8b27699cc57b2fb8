"""Tests for reading and writing JSON Lines. The malformed lines are synthetic."""

import json
from datetime import UTC, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from marketweave.model import EVENTS
from marketweave.plans.landing import wire_lines
from marketweave.sources import landing
from tests.support import at, event, frame, json_line, to_records, rows, run_sql

VALID_LINE = json_line(event())


def run_validation(spark, lines):
    validated_df = landing.validate_lines(
        frame(spark, enumerate(lines), "number int, line string")
    )
    return sorted(to_records(validated_df), key=lambda row: row["number"])


def test_malformed_or_non_object_json_yields_all_null_fields(spark):
    lines = [
        VALID_LINE[:-1],
        VALID_LINE[:40],
        VALID_LINE + " tail",
        VALID_LINE + VALID_LINE,
        f"{VALID_LINE},{VALID_LINE}",
        f"{VALID_LINE}]",
        f"{VALID_LINE},null] junk",
        f"{VALID_LINE},{VALID_LINE}] junk",
        f"[{VALID_LINE}]",
        VALID_LINE.replace('"', "'"),
        VALID_LINE.replace("100.0", "NaN"),
        VALID_LINE.replace("}", ",}"),
        "null",
        "7",
        "service paused",
    ]
    for row in run_validation(spark, lines):
        assert row["verdict"] == "broken_json", row["line"]
        assert [row[name] for name in EVENTS.names] == [None] * 8


def test_timestamps_require_timezone_and_preserve_fractional_seconds(at_scale):
    expected = {
        "2025-03-29T10:00:01Z": at(1),
        "2025-03-29T10:00:01.25Z": at(1.25),
        "2025-03-29T10:00:01.000001999Z": at(1.000001),
        "2025-03-29T11:30:00+01:30": at(0),
        "2025-03-29T08:00:00-0200": at(0),
        "2025-03-29T12:00:00+02": at(0),
        "2025-03-29T10:01Z": at(60),
        "2025-03-29T11Z": at(3600),
        "20250329T100136Z": at(96),
        "20250329T1130+0130": at(0),
        "2025-03-29T10:01:36,5Z": at(96.5),
        "2025-088T10:01:36Z": at(96),
        "2025088T1130+0130": at(0),
        "2025-W13-6T10:01:36,5Z": at(96.5),
        "2025W136T100136Z": at(96),
        "2025-000T10:00:00Z": None,
        "2025-366T10:00:00Z": None,
        "2025-W00-7T10:00:00Z": None,
        "2025-W53-1T10:00:00Z": None,
        "2025-W13-8T10:00:00Z": None,
        "20250329T100136": None,
        "2025-03-29T10:00:00": None,
        "2025-03-29 10:00:00Z": None,
        "2025-03-29T10:00:00Z\n": None,
        "2025-02-30T10:00:00Z": None,
        "2025-03-29T25:00:00Z": None,
        "2025-03-29T10:00:00+99:00": None,
        "2025": None,
        "now": None,
    }
    results = run_validation(
        at_scale, [json_line(event(), timestamp=text) for text in expected]
    )
    assert [row["event_time"] for row in results] == list(expected.values())
    assert {row["user_id"] for row in results} == {"u1"}


def test_iso_week_and_ordinal_dates_parse_across_year_boundaries(spark):
    year_starts = [datetime(year, 1, 1, 12, tzinfo=UTC) for year in range(1999, 2029)]
    timestamps = [
        start + timedelta(days) for start in year_starts for days in range(-5, 6)
    ]
    formats = ("%G-W%V-%uT12Z", "%Y-%jT12Z")
    lines = [
        json_line(event(), timestamp=ts.strftime(fmt))
        for fmt in formats
        for ts in timestamps
    ]
    assert [row["event_time"] for row in run_validation(spark, lines)] == timestamps * 2


def test_non_numeric_price_is_rejected_without_affecting_other_fields(spark):
    raw_prices = [12, 0.1, -1, 1e3, None, "12", "NaN", "", True, [1], {"amount": 1}]
    results = run_validation(
        spark, [json_line(event(), price=price) for price in raw_prices]
    )
    assert [row["price"] for row in results] == [12, 0.1, -1, 1000] + [None] * 7
    assert [row["verdict"] for row in results] == ["ok"] * 5 + ["bad_price"] * 6
    assert {row["seller_id"] for row in results} == {"s1"}


def test_object_array_and_string_prices_are_rejected(spark):
    bad_prices = ['{"a":1,"a":2}', '[{"a":1,"a":2}]', '"null"', "[]", "{}"]
    results = run_validation(
        spark, [VALID_LINE.replace("100.0", price) for price in bad_prices]
    )
    assert [(row["verdict"], row["user_id"]) for row in results] == [
        ("bad_price", "u1")
    ] * 5


def test_validation_reports_first_failing_check(spark):
    lines = [
        json_line(event(time=None, user=None, price="free")),
        json_line(event(user=None, price="free")),
        VALID_LINE.replace("user_id", "User_Id"),
        json_line(
            event(user="", action="unheard of", city=None, cat=None),
            extra={"price": "x"},
        ),
    ]
    verdicts = [row["verdict"] for row in run_validation(spark, lines)]
    assert verdicts == ["bad_time", "missing_field", "missing_field", "ok"]


texts = st.none() | st.text(max_size=12)
prices = st.none() | st.integers(-(10**12), 10**12).map(lambda cents: cents / 100)
times = st.none() | st.integers(-(10**9), 10**9)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.builds(event, times, texts, texts, texts, texts, prices), min_size=20)
)
def test_published_events_round_trip(spark, tmp_path_factory, events):
    landing_dir = tmp_path_factory.mktemp("landing")
    events_df = frame(spark, events)
    landing.publish_events(events_df, str(landing_dir))
    lines = spark.read.text(
        str(landing_dir), lineSep="\n", recursiveFileLookup=True
    ).toDF("line")
    assert rows(landing.parse_events(lines)) == rows(events_df.select(*EVENTS.names))


def test_publish_appends_complete_json_files_with_unescaped_unicode(at_scale, tmp_path):
    for _ in range(2):
        landing.publish_events(
            frame(at_scale, [event(1.999, city="Évreux")]), str(tmp_path)
        )
    assert [path.name.partition("_")[0] for path in tmp_path.iterdir()] == [
        "events"
    ] * 2
    data_files = list(tmp_path.glob("*/[!._]*"))
    assert {path.suffix for path in data_files} == {".json"}
    lines = [
        line for path in data_files for line in path.read_text("utf-8").splitlines()
    ]
    assert len(lines) == 2
    assert '"user_city":"Évreux"' in lines[0]
    assert json.loads(lines[0])["timestamp"] == "2025-03-29T10:00:01Z"


def test_wire_lines_are_valid_json(spark, awkward_data):
    records = [json.loads(line) for (line,) in rows(wire_lines(spark, awkward_data))]
    actual = [(record.get("user_city"), record.get("price")) for record in records]
    expected = rows(run_sql(awkward_data, "SELECT user_city, price FROM interactions"))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

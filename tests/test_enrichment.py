"""Test that the user and product enrichment lookups share one hot-key scan per batch."""

from unittest.mock import patch

import pytest

from marketweave.model import PRODUCT, SELLER, USER, VERTICES
from marketweave.operators import skew
from marketweave.operators.enrichment import enrich_events, build_label_lookup
from marketweave.session import session_options
from tests.support import LARGE_SCALE_OPTIONS, with_read_counter, event, frame, rows

STORED_VERTICES = [
    ("u1", USER, "Lyon"),
    ("u1", USER, None),
    ("u2", USER, "Lyon"),
    ("u2", USER, "Metz"),
    ("", USER, ""),
    (None, USER, "Nice"),
    ("u1", PRODUCT, "Plot"),
    ("p1", PRODUCT, None),
    ("p2", SELLER, "p2"),
]


@pytest.fixture
def labels(spark):
    return build_label_lookup(frame(spark, STORED_VERTICES, VERTICES))


@pytest.mark.parametrize(("options", "passes"), [({}, 1), (LARGE_SCALE_OPTIONS, 2)])
def test_scans_batch_for_hot_keys_at_most_once(spark, labels, options, passes):
    rows_read = spark.sparkContext.accumulator(0)
    with session_options(spark, options):
        batch_df = with_read_counter(frame(spark, [event()] * 20), rows_read)
        assert len(rows(enrich_events(batch_df, labels))) == 20
    assert rows_read.value == passes * 20


@pytest.mark.parametrize("copies", [0, 1, 20])
def test_enrichment_handles_nulls_duplicates_and_hot_keys(at_scale, labels, copies):
    expected_by_ids = {
        ("u1", "u1"): ("Lyon", "Plot", True, True),
        ("u2", "p1"): (None, None, True, True),
        ("", "p2"): ("", None, True, False),
        ("p1", "u2"): (None, None, False, False),
        (None, None): (None, None, False, False),
    }
    batch_df = frame(
        at_scale,
        [event(0, *ids, city=None, cat=None) for ids in expected_by_ids] * copies,
    )
    columns = (
        "user_id",
        "product_id",
        "user_city",
        "product_cat",
        "known_user",
        "known_product",
    )
    actual = rows(enrich_events(batch_df, labels).select(*columns))
    expected = [ids + values for ids, values in expected_by_ids.items()] * copies
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("listed", [2, 3, 1000])
def test_shared_profiler_tracks_hot_values_per_key(at_scale, listed):
    df = at_scale.range(120).selectExpr("id", "id % 5 AS a", "nullif(id % 2, 1) AS b")
    profiler = skew.KeySkewProfiler(df, [["id"], ["a"], ["b"]])
    with patch.object(skew, "_LISTED_KEYS", listed):
        for column, salt_counts in {"id": [], "a": [6] * 5, "b": [15] * 2}.items():
            hot_keys = skew.HotKeys.find(profiler, [column])
            assert list(hot_keys.pieces.values()) == salt_counts[:listed]
            assert (hot_keys.table is None) == (len(salt_counts) < listed)
            assert hot_keys.replicate(df.select(column).distinct()).count() == (
                sum(salt_counts) or 120
            )

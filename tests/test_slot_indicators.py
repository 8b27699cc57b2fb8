"""Graph metrics for small time slots need no scratch table; skewed slots give identical results."""

from unittest.mock import patch

import pytest

from marketweave.operators.graph_profiles import compute_slot_metrics
from marketweave.sources import scratch
from tests.support import at, event, frame, rows

EXPECTED = [(at(0), 6, 8, 6, 3), (at(5), 2, 4, 2, 2), (at(10), 1, 0, 0, 0)]


@pytest.fixture
def events(spark):
    event_args = [
        *[(0, "u1", "p1", "s1")] * 2,
        (1, "u1", "p2", None),
        (2, "u2", "p3", "u2"),
        (3, "u3", None, None),
        (4, None, None, None),
        (5, "u1", "p1", None),
        (9, "u2", "p2", None),
        (10, None, None, None),
    ]
    return frame(spark, [event(*args) for args in event_args])


def test_small_slots_write_no_scratch_tables(events):
    with patch.object(
        scratch, "write_table", wraps=scratch.write_table
    ) as write_table_spy:
        assert rows(compute_slot_metrics(events)) == EXPECTED
    assert write_table_spy.call_count == 0


def test_slot_metrics_handle_mix_of_skewed_and_small_slots(at_scale, events):
    assert rows(compute_slot_metrics(events)) == EXPECTED

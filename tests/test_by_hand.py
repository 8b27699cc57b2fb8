"""Boundary and tie-breaking tests for each report, with hand-computed expected results."""

from datetime import date

import pytest

from marketweave.model import METRIC_UPDATES
from marketweave.operators import (
    activity,
    graph,
    graph_profiles,
    lateness,
    metrics,
    prices,
    sales,
)
from marketweave.operators.propagation import (
    detect_communities,
    compute_k_core,
    pagerank,
)
from marketweave.sources.landing import profile_json_keys
from tests.datasets import DAY
from tests.support import at, event, frame, rows

FIRST_DAY, SECOND_DAY, THIRD_DAY = (date(2025, 3, day) for day in (29, 30, 31))


def near(value):
    return pytest.approx(value, rel=1e-6)


def visits(spark, *pairs):
    """Create a DataFrame of events with no seller from ``"<user> <product>"`` strings."""
    return frame(spark, [event(0, *pair.split(), seller=None) for pair in pairs])


def test_funnel_counts_simultaneous_steps_but_not_out_of_order_steps(spark):
    events = [event(0, "at once", cat=cat) for cat in ("House", None, "Flat")]
    events += [event(0, "at once", action=action) for action in ("VOUT", "ACHAT")]
    steps = [
        (5, "VOUT"),
        (10, "AIME"),
        (12, "ACHAT"),
        (15, "VOUT"),
        (20.5, "ACHAT"),
        (30, "ACHAT"),
    ]
    events += [event(time, "slow", action=action, cat="Flat") for time, action in steps]
    events += [event(0, "skips", cat="Flat"), event(1, "skips", action="ACHAT")]
    events += [event(0, "stops", cat=None), event(1, "stops", action="VOUT")]
    events += [event(0, "no like", action="VOUT"), event(1, "no like", action="ACHAT")]
    assert rows(sales.compute_funnel(frame(spark, events))) == [
        (None, 1, 1, 0, 0, None),
        ("Flat", 3, 2, 2, near(2 / 3), 5.25),
    ]


def test_window_closes_exactly_at_watermark(spark):
    events = [event(300, landed=0), event(0, landed=9.9), event(None, landed=10)]
    events += [event(time, landed=10) for time in (150, 269, 270, 300)]
    assert rows(lateness.evaluate_watermark_delays(frame(spark, events))) == [
        (0, 3, 1, 2),
        (30, 4, 1, 1),
        (60, 5, 0, 1),
        (120, 5, 1, 0),
        *((delay, 6, 0, 0) for delay in (300, 600, 3600)),
    ]


def test_corrections_include_only_undercounted_windows(spark):
    events = [event(300, landed=0), event(150, landed=0, price=1.1)]
    events += [
        event(150, landed=10, price=2.25),
        event(149, landed=10, price=None, cat=None),
    ]
    assert rows(lateness.find_undercounted_windows(frame(spark, events))) == [
        (at(90), at(150), None, "AIME", 0, 1, None),
        (at(120), at(180), None, "AIME", 0, 1, None),
        (at(120), at(180), "House", "AIME", 1, 2, 3.35),
    ]


def test_spike_must_exceed_five_times_trailing_hour_average(spark):
    bursts = [("equal", 0, 60), ("equal", 60, 5), ("over", 0, 59), ("over", 60, 5)]
    bursts += [("past", 0, 60), ("past", 61, 5), ("small", 0, 4), (None, 0, 9)]
    events = [
        event(60 * minute + 59.9, cat=cat)
        for cat, minute, n in bursts
        for _ in range(n)
    ]
    assert rows(activity.detect_spikes(frame(spark, events))) == [
        ("equal", at(0), 60, 0),
        ("over", at(0), 59, 0),
        ("over", at(3600), 5, near(59 / 60)),
        ("past", at(0), 60, 0),
        ("past", at(3660), 5, 0),
    ]


def test_price_outlier_must_differ_more_than_tenfold_from_median(spark):
    house_prices = [
        (1, 10),
        (2, 9.99),
        (3, 100),
        (4, 100),
        (5, 1000),
        (6, 1000.01),
        (7, 0),
        (7, 0),
    ]
    events = [
        event(product=f"p{number}", price=float(price))
        for number, price in house_prices
    ]
    events += [
        event(product="p8", cat="Flat", price=price) for price in (0.1, 0.2, 0.2, -1.0)
    ]
    events.append(event(cat="Plot", price=0.0))
    assert rows(prices.find_price_outliers(frame(spark, events))) == [
        ("p2", "House", 9.99, 100, "low", 1),
        ("p6", "House", 1000.01, 100, "high", 1),
        ("p7", "House", 0, 100, "low", 2),
        ("p8", "Flat", -1, 0.15, "low", 1),
    ]


def test_reverting_to_earlier_price_starts_new_period(spark):
    quotes = [(0, 10.0), (0, 7.0), (1, 7.0), (2, 0.0), (3, 7.0), (4, None), (None, 1.0)]
    events_df = frame(spark, [event(time, price=price) for time, price in quotes])
    assert rows(prices.build_price_history(events_df)) == [
        ("p1", at(0), at(2), 7, None),
        ("p1", at(2), at(3), 0, 7),
        ("p1", at(3), None, 7, 0),
    ]


def test_pagerank_stops_after_exactly_twenty_iterations(spark):
    events_df = visits(spark, "a hub", "a hub", "hub b", "x y", "loop loop")
    # Each iteration maps the hub's score c to 2.7 - 0.85 c, and the three scores sum to 3.
    hub_score = 54 / 37 - 17 / 37 * 0.85**20
    leaf_rows = [(name, 1, near((3 - hub_score) / 2)) for name in "ab"]
    expected = [
        *leaf_rows,
        ("hub", 2, near(hub_score)),
        ("x", 1, near(1)),
        ("y", 1, near(1)),
    ]
    assert rows(pagerank(graph.build_neighbour_pairs(events_df))) == expected


def test_labels_propagate_one_product_per_iteration_and_prefer_majority(spark):
    chain = [f"u{i} {'abcdefgh'[i + offset]}" for i in range(7) for offset in (0, 1)]
    communities_df = detect_communities(
        graph.get_user_product_pairs(
            visits(spark, *chain, "v1 y", "v1 z", "v2 z", "z z")
        )
    )
    labels = rows(communities_df.select("type", "id", "community"))
    assert (
        "".join(label for vertex_type, _, label in labels if vertex_type == "PRODUCT")
        == "aaaaaabc" + "yz"
    )
    assert (
        "".join(label for vertex_type, _, label in labels if vertex_type == "USER")
        == "aaaaabc" + "yzz"
    )


def test_k_core_vertex_removal_cascades(spark):
    biclique = [f"u{user} p{product}" for user in "123" for product in "123"]
    events_df = visits(
        spark, *biclique, "u4 p1", "u4 p2", "u4 p4", "u1 p4", "p4 u1", "p4 p4"
    )
    degrees = {"p1": 4, "p2": 4, "p3": 3, "u1": 4, "u2": 3, "u3": 3}
    assert rows(compute_k_core(graph.build_neighbour_pairs(events_df))) == [
        (vertex_id, 3, degree) for vertex_id, degree in degrees.items()
    ]


def test_json_keys_are_profiled_by_day_and_type(spark):
    # Synthetic JSON lines; the third is malformed, and the last arrives at midnight.
    lines = [
        '{"price": 1, "x": [1]}',
        '{"price": -2.5, "x": null}',
        '{"price": 1',
        '{"price": "1"}',
    ]
    landing_rows = zip([at(0), at(0), at(0), at(50_400)], lines)
    assert rows(
        profile_json_keys(
            frame(spark, landing_rows, "modified_at timestamp, line string")
        )
    ) == [
        (FIRST_DAY, "price", "number", 2, True),
        (FIRST_DAY, "x", "array", 1, False),
        (FIRST_DAY, "x", "null", 1, False),
        (SECOND_DAY, "price", "text", 1, True),
    ]


def test_event_is_late_only_when_lag_exceeds_two_minutes(spark):
    events = [event(200 - lag, landed=200) for lag in (-1, 0, 120, 120.5)]
    events += [event(None, landed=200), event(3599, landed=3600)]
    expected = [(at(0), 4, 1, 1, 120.5, 60), (at(3600), 1, 0, 0, 1, 1)]
    assert rows(lateness.compute_arrival_lags(frame(spark, events))) == expected


def test_log_audit_counts_violations_and_tolerates_sketch_error(spark):
    def make_update(cat, batch_id, count, users=1, start=0, end=60, mean=1.0):
        return at(start), at(end), cat, "AIME", count, mean, 1.0, users, 1, batch_id

    log = [make_update("copied", 1, 5)] * 3 + [
        make_update("copied", 2, 5),
        make_update("copied", 3, 6),
    ]
    log += [
        make_update("shifted", 1, 5, start=1, end=61),
        make_update("long", 1, 5, end=90),
    ]
    log += [make_update("no mean", 1, 5, mean=None)]
    user_count_cases = [(1, 7), (1, 8), (1000, 1450), (1000, 1451)]
    log += [
        make_update(f"audience {users}", 1, count, users)
        for count, users in user_count_cases
    ]
    assert dict(rows(metrics.audit_updates(frame(spark, log, METRIC_UPDATES)))) == {
        "replayed_row": 2,
        "count_not_rising": 1,
        "misplaced_window": 2,
        "mean_or_sum_alone": 1,
        "audience_too_high": 2,
    }


def test_components_are_new_continued_or_merged(spark):
    previous_df = frame(spark, zip("abcdz", "aacdz"), "id string, component string")
    current_df = frame(spark, zip("abecdf", "aaaccf"), "id string, component string")
    assert rows(graph_profiles.compute_component_lineage(previous_df, current_df)) == [
        ("a", 3, 1, 1, "continued"),
        ("c", 2, 0, 2, "merged"),
        ("f", 1, 1, 0, "new"),
    ]


def test_cross_community_edge_is_not_counted_as_internal(spark):
    edges_df = graph.get_user_product_pairs(
        visits(spark, "u1 a", "u2 a", "u2 b", "u3 b")
    )
    members = zip(["u1", "u2", "u3", "a", "b"], ["USER"] * 3 + ["PRODUCT"] * 2, "aabab")
    communities_df = frame(spark, members, "id string, type string, community string")
    assert rows(graph_profiles.profile_communities(edges_df, communities_df)) == [
        ("a", 2, 1, 3, 2, 2, 2 / 4 - 3 / 4 * 2 / 4),
        ("b", 1, 1, 1, 2, 1, 1 / 4 - 1 / 4 * 2 / 4),
    ]


def test_city_transitions_skip_nulls_and_break_ties_by_max_city(spark):
    locations = [(0, "A"), (1, None), (2, "A"), (2, "B"), (3, "B"), (4, "A"), (5, "B")]
    events = [event(time, city=city) for time, city in locations]
    events += [event(0, "u2", city="A"), event(9, "u2", city="B")]
    assert rows(activity.count_city_transitions(frame(spark, events))) == [
        ("A", "B", 3, 2),
        ("B", "A", 1, 1),
    ]


def test_action_transitions_break_timestamp_ties_by_funnel_order(spark):
    steps = [
        (0, "ACHAT"),
        (0, "AIME"),
        (0, "AIME"),
        (3, "other"),
        (4, "AIME"),
        (9, "ACHAT"),
    ]
    events_df = frame(spark, [event(time, action=action) for time, action in steps])
    assert rows(activity.compute_action_transitions(events_df)) == [
        ("ACHAT", None, 1, None, 0.5),
        ("ACHAT", "AIME", 1, 4, 0.5),
        ("AIME", "ACHAT", 2, 2.5, 1),
    ]


def test_time_to_sale_right_censors_unsold_listings(spark):
    events = [event(0, product=name) for name in ("p1", "p2", "p3")] + [
        event(7200, product="p4")
    ]
    events += [event(3599, action="ACHAT"), event(3600, product="p2", action="ACHAT")]
    expected = [("House", 0, 4, 1, 0.75), ("House", 1, 2, 1, 0.375)]
    assert rows(sales.compute_time_to_sale(frame(spark, events))) == expected


def test_concentration_of_one_large_and_two_equal_sellers(spark):
    purchases = [
        ("s1", 10.0),
        ("s1", 20.0),
        ("s2", 10.0),
        ("s3", 10.0),
        ("s4", 0.0),
        (None, 9.0),
    ]
    events = [
        event(seller=seller, price=price, action="ACHAT") for seller, price in purchases
    ]
    expected = [("House", 3, 50, near(0.6), near(0.44), near(4 / 15))]
    assert (
        rows(
            sales.compute_seller_concentration(
                frame(spark, [*events, event(seller="s2")])
            )
        )
        == expected
    )


def test_price_index_chains_matched_products_up_to_tenfold_change(spark):
    daily_prices = [
        {"p1": 100, "p2": 100, "p3": 1},
        {"p1": 400, "p2": 100, "p3": 10.01, "p4": 7},
        {"p1": 40},
    ]
    quotes = [
        (day, *quote)
        for day, price_by_product in enumerate(daily_prices)
        for quote in price_by_product.items()
    ]
    events = [
        event(day * DAY, product=name, price=float(price))
        for day, name, price in quotes
    ]
    assert rows(prices.price_index(frame(spark, events))) == [
        ("House", FIRST_DAY, 3, 0, 100),
        ("House", SECOND_DAY, 4, 2, near(200)),
        ("House", THIRD_DAY, 1, 1, near(20)),
    ]

"""Test that the models outperform simple baselines on held-out data without data leakage."""

import math
import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pandas as pd
import pytest

from marketweave.learning.anomalies import score_accounts
from marketweave.learning.embeddings import embed_vertices
from marketweave.learning.segments import ACTIVITY_METRICS, segment_users
from marketweave.plans import models
from marketweave.plans.catalog import get_all_jobs
from tests import datasets
from tests.support import event, frame, to_records, rows, run_sql

MODEL_JOBS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("models.")
}


def history(data_dir):
    return to_records(run_sql(data_dir, "SELECT * FROM interactions"))


def split_last_day(events):
    last_date = max(row["landed_at"] for row in events).date()
    train_events = [row for row in events if row["landed_at"].date() < last_date]
    return train_events, [row for row in events if row["landed_at"].date() == last_date]


def baskets(events, action=None):
    products_by_user = defaultdict(set)
    for row in events:
        if None not in (row["user_id"], row["product_id"]) and action in (
            None,
            row["action_type"],
        ):
            products_by_user[row["user_id"]].add(row["product_id"])
    return products_by_user


def pairs(events, action=None):
    return {
        (user, p)
        for user, products in baskets(events, action).items()
        for p in products
    }


def most_common_value(values):
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def listings(events):
    """Return the most frequent category and median positive price for each product."""
    events_by_product = defaultdict(list)
    for row in events:
        events_by_product[row["product_id"]].append(row)
    events_by_product.pop(None, None)
    profiles = {}
    for product, product_events in events_by_product.items():
        prices = [row["price"] for row in product_events if (row["price"] or 0) > 0]
        category = most_common_value(row["product_cat"] for row in product_events)
        profiles[product] = (category, median(prices) if prices else None)
    return profiles


def is_held_out(product_id):
    return (product_id or "").endswith(("0", "5"))


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    if request.param == "awkward_data":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def test_recommendations(spark, data, medium_data):
    seen, held_out = map(baskets, split_last_day(history(data)))
    popularity = Counter(product for products in seen.values() for product in products)
    recommendations = defaultdict(list)
    for user, *entry in rows(models.product_recommendations(spark, data)):
        recommendations[user].append(entry)
    assert recommendations.keys() == seen.keys()
    hits = baseline_hits = 0
    popular = [product for product, _ in popularity.most_common()]
    for user, entries in recommendations.items():
        ranks, products, scores = zip(*entries)
        assert ranks == tuple(range(1, 11))
        assert len(set(products) & (popularity.keys() - seen[user])) == 10
        assert scores == tuple(sorted(scores, reverse=True))
        hits += bool(held_out[user] & set(products))
        baseline_hits += bool(
            held_out[user] & set([p for p in popular if p not in seen[user]][:10])
        )
    assert data != medium_data or hits > 2 * baseline_hits


def test_small_catalogue_returns_fewer_recommendations(spark, tmp_path):
    events = [event(0, "keen", product) for product in "abc"]
    events += [event(0, "new", "a"), event(90_000)]
    data_dir = datasets.write_tables(tmp_path, interactions=events)
    actual_df = models.product_recommendations(spark, data_dir).select(
        "user_id", "product_id"
    )
    assert rows(actual_df) == [("new", "b"), ("new", "c")]


def test_purchase_propensity(spark, data, medium_data):
    train_events, test_events = split_last_day(history(data))
    purchased_pairs = pairs(test_events, "ACHAT")
    predictions = rows(models.purchase_propensity(spark, data))
    candidate_pairs = sorted(pairs(train_events) - pairs(train_events, "ACHAT"))
    assert [row[:3] for row in predictions] == [
        (*pair, pair in purchased_pairs) for pair in candidate_pairs
    ]
    _, _, labels, scores = zip(*predictions)
    assert 0 <= min(scores) <= max(scores) <= 1
    assert data != medium_data or area_under_curve(scores, labels) > 0.72


def test_listing_prices(spark, data, medium_data):
    priced_listings = {
        p: profile for p, profile in listings(history(data)).items() if profile[1]
    }
    train_prices = defaultdict(list)
    for product, (category, price) in priced_listings.items():
        for group in {category, None} if not is_held_out(product) else ():
            train_prices[group].append(price)
    predictions = rows(models.listing_prices(spark, data))
    expected = [
        (p, c, pytest.approx(price))
        for p, (c, price) in sorted(priced_listings.items())
    ]
    assert [row[:3] for row in predictions] == [
        row for row in expected if is_held_out(row[0])
    ]
    medians = {category: median(prices) for category, prices in train_prices.items()}
    error = median(
        abs(math.log(predicted / price)) for *_, price, predicted in predictions
    )
    baseline_error = median(
        abs(math.log(medians.get(c, medians[None]) / price))
        for _, c, price, _ in predictions
    )
    assert data != medium_data or error < 0.85 * baseline_error


def test_imputed_categories(spark, data, medium_data):
    labels = {
        product: category for product, (category, _) in listings(history(data)).items()
    }
    train_labels = {
        p: c for p, c in labels.items() if c is not None and not is_held_out(p)
    }
    predictions = rows(models.imputed_categories(spark, data))
    assert [row[:2] for row in predictions] == sorted(
        labels.items() - train_labels.items()
    )
    assert {row[2] for row in predictions} <= set(train_labels.values())
    labelled = [row for row in predictions if row[1] is not None]
    majority_class = most_common_value(train_labels.values())
    accuracy_gain = np.mean(
        [
            (actual == predicted) - (actual == majority_class)
            for _, actual, predicted in labelled
        ]
    )
    assert data != medium_data or accuracy_gain > 0.3


def test_user_segments(spark, data):
    actual = models.user_segments(spark, data).toArrow()
    reference_sql = """
        SELECT user_id, count(*) FILTER (action_type = 'AIME') AS likes,
               count(*) FILTER (action_type = 'VOUT') AS vouts,
               count(*) FILTER (action_type = 'ACHAT') AS purchases, count(DISTINCT product_id)
        FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id
    """
    assert rows(actual.drop_columns("segment")) == rows(run_sql(data, reference_sql))
    users = actual.to_pandas()
    features = np.log1p(users[list(ACTIVITY_METRICS)])
    residuals = features - features.groupby(users.segment).transform("mean")
    assert set(users.segment) == set(range(5))
    assert users.groupby(list(ACTIVITY_METRICS)).segment.nunique().max() == 1
    assert (residuals**2).sum().sum() <= 0.3 * (
        (features - features.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("points", [1, 2, 5])
def test_small_input_gets_one_segment_per_point_ordered_by_activity(spark, points):
    events = [event(user=f"u{user}") for user in range(points) for _ in range(user + 1)]
    actual_df = segment_users(frame(spark, events)).select("user_id", "segment")
    assert rows(actual_df) == [(f"u{user}", user) for user in range(points)]


def test_load_forecast(spark, data, medium_data):
    train_events, test_events = split_last_day(history(data))
    test_counts = Counter(
        (row["landed_at"].hour, row["action_type"]) for row in test_events
    )
    train_hours = 24 * len({row["landed_at"].date() for row in train_events})
    train_totals = Counter(row["action_type"] for row in train_events)
    forecast = rows(models.load_forecast(spark, data))
    assert len({row[:2] for row in forecast}) == len(forecast) == 72
    assert {row[0].date() for row in forecast} == {test_events[0]["landed_at"].date()}
    assert all(
        n == test_counts[hour.hour, action] and predicted >= 0
        for hour, action, n, predicted in forecast
    )
    error = sum(abs(actual - predicted) for *_, actual, predicted in forecast)
    baseline_error = sum(
        abs(actual - train_totals[action] / train_hours)
        for _, action, actual, _ in forecast
    )
    assert data != medium_data or error < 0.3 * baseline_error


def rewrite_last_day(events):
    train_events, test_events = split_last_day(events)
    return train_events + [
        {**row, "action_type": "ACHAT", "price": 1.0} for row in test_events[::3]
    ]


def rewrite_held_out(**overrides):
    def rewrite(events):
        def should_rewrite(row):
            return is_held_out(row["product_id"]) and (row["price"] or 0) > 0

        return [{**row, **overrides} if should_rewrite(row) else row for row in events]

    return rewrite


@pytest.mark.parametrize(
    ("job", "rewrite", "outcome"),
    [
        (models.product_recommendations, rewrite_last_day, []),
        (models.purchase_propensity, rewrite_last_day, ["purchased"]),
        (models.load_forecast, rewrite_last_day, ["actual_count"]),
        (models.listing_prices, rewrite_held_out(price=7.0), ["actual_price"]),
        (
            models.imputed_categories,
            rewrite_held_out(product_cat="Castle"),
            ["known_cat"],
        ),
    ],
)
def test_held_out_data_does_not_leak_into_predictions(
    spark, small_data, tmp_path, job, rewrite, outcome
):
    modified_data = datasets.write_tables(
        tmp_path, interactions=rewrite(history(small_data))
    )
    assert rows(job(spark, modified_data).drop(*outcome)) == rows(
        job(spark, small_data).drop(*outcome)
    )


def test_embeddings_rank_future_links_above_random_pairs(spark, medium_data):
    train_events, test_events = split_last_day(history(medium_data))
    vectors = {
        row[0]: np.array(row[2])
        for row in rows(embed_vertices(frame(spark, train_events)))
    }
    unseen_pairs = pairs(test_events) - pairs(train_events)
    positives = sorted(pair for pair in unseen_pairs if vectors.keys() >= set(pair))
    products = sorted({product for _, product in pairs(train_events)})
    rng = random.Random(0)
    negatives = [(user, rng.choice(products)) for user, _ in positives]
    similarities = [
        vectors[user] @ vectors[product] for user, product in positives + negatives
    ]
    assert (
        area_under_curve(
            similarities, [True] * len(positives) + [False] * len(negatives)
        )
        > 0.8
    )


def test_every_vertex_gets_one_unit_vector(at_scale, awkward_data):
    actual = rows(models.vertex_embeddings(at_scale, awkward_data))
    id_columns = {"USER": "user_id", "SELLER": "seller_id", "PRODUCT": "product_id"}
    vertices = {
        (row[column], vertex_type)
        for row in history(awkward_data)
        for vertex_type, column in id_columns.items()
    }
    assert [row[:2] for row in actual] == sorted(
        vertex for vertex in vertices if vertex[0] is not None
    )
    assert np.linalg.norm([row[2] for row in actual], axis=1) == pytest.approx(
        1, abs=1e-4
    )


def test_injected_anomalies_get_highest_scores(at_scale):
    # Synthetic accounts: 200 normal users, a crawler, a self-dealer and a user boosting one seller.
    rng = random.Random(2)
    events = [
        event(rng.randrange(80_000), f"u{user}", f"p{product}", f"s{product}")
        for user in range(200)
        for product in rng.sample(range(100), rng.randint(2, 8))
    ]
    events += [
        event(product, "crawler", f"p{product}", f"s{product}")
        for product in range(100)
    ]
    events += [event(600 * i, "owner", "own house", "owner") for i in range(9)]
    events += [event(600 * i, "devotee", f"boosted{i}", "booster") for i in range(6)]
    events.append(event(None, None, None, None, None))
    scores_df = score_accounts(frame(at_scale, events))
    top_users_df = (
        scores_df.where("type = 'USER'").orderBy(scores_df.score.desc()).limit(3)
    )
    assert rows(top_users_df.select("id", "reason")) == [
        ("crawler", "pace"),
        ("devotee", "ring_likes"),
        ("owner", "self_dealing"),
    ]
    flagged_sellers_df = scores_df.where("type = 'SELLER' AND reason IS NOT NULL")
    assert rows(flagged_sellers_df.select("id", "self_dealing", "ring_likes")) == [
        ("booster", 0, 6),
        ("owner", 9, 0),
    ]


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_models_handle_empty_or_insufficient_training_data(
    spark, empty_data, tmp_path, name
):
    assert MODEL_JOBS[name](spark, empty_data).count() == 0
    events = [event(product="p5"), event(None, None, None, None, None, None)]
    data_dir = datasets.write_tables(tmp_path, interactions=events)
    for row in to_records(MODEL_JOBS[name](spark, data_dir)):
        assert all(
            math.isfinite(value) for value in row.values() if isinstance(value, float)
        )

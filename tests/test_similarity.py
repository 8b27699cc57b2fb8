"""Optimized similarity searches return the same results as a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from marketweave.operators.similarity import find_similar_products, find_similar_users
from tests.support import frame, rows

SCHEMA = "user_id string, product_id string"


def group_sets_by_key(pairs):
    sets_by_key = defaultdict(set)
    for key, value in pairs:
        sets_by_key[key].add(value)
    return sets_by_key


def overlap_and_jaccard(a, b):
    return len(a & b), len(a & b) / len(a | b)


def nearest_by_brute_force(visits, k):
    users_by_product = group_sets_by_key((product, user) for user, product in visits)
    neighbors = []
    for product, users in sorted(users_by_product.items()):
        candidates = [
            (p, *overlap_and_jaccard(users, other_users))
            for p, other_users in users_by_product.items()
            if p != product
        ]
        ranked = sorted(
            (entry for entry in candidates if entry[1] >= 2),
            key=lambda e: (-e[2], e[0]),
        )
        neighbors += [
            (product, rank, *entry) for rank, entry in enumerate(ranked[:k], start=1)
        ]
    return neighbors


@pytest.mark.parametrize("crawlers", [0, 1, 2, 6, 70])
def test_similar_products_match_brute_force_with_crawlers(spark, crawlers):
    rng = random.Random(crawlers)
    products = [f"p{i}" for i in range(120)]
    visits = [
        (f"u{user}", p) for user in range(90) for p in rng.sample(products[:70], 4)
    ]
    visits += [
        (f"bot{user}", p) for user in range(crawlers) for p in rng.sample(products, 80)
    ]
    result_df = find_similar_products(
        frame(spark, visits, SCHEMA), k=3, heavy_basket=10
    )
    assert rows(result_df) == nearest_by_brute_force(visits, k=3)


def test_tiled_search_handles_many_crawlers_across_product_ranges(at_scale):
    rng = random.Random(1)
    products = [f"p{i}" for i in range(400)]
    visits = [
        (f"u{user}", p) for user in range(150) for p in rng.sample(products[:90], 4)
    ]
    for bot in range(80):
        product_range = products[40 * (bot % 10) :][:40]
        visits += [
            (f"bot{bot}", p) for p in rng.sample(product_range, rng.choice([12, 38]))
        ]
    result_df = find_similar_products(
        frame(at_scale, visits, SCHEMA), k=3, heavy_basket=10
    )
    assert rows(result_df) == nearest_by_brute_force(visits, k=3)


def test_identical_crawler_baskets_avoid_quadratic_blowup(spark):
    visits = [(user, f"p{i:05d}") for user in "ab" for i in range(50_000)]
    result_df = find_similar_products(frame(spark, visits, SCHEMA))
    assert result_df.count() == 5 * 50_000
    assert rows(result_df.select("related_id").distinct()) == [
        (f"p{n:05d}",) for n in range(6)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_users_match_brute_force(at_scale, threshold):
    rng = random.Random(9)
    products = [f"p{i}" for i in range(16)]
    visits = [
        (f"u{user}", product)
        for user in range(80)
        for product in ["everyone's", *rng.sample(products, rng.randint(2, 15))]
    ]
    # Add nested baskets above and below the size threshold where the search switches join keys.
    visits += [
        (f"big{size}", f"p{n}")
        for size in (20, 32, 33, 64, 65, 130)
        for n in range(size)
    ]
    baskets = {
        user: basket
        for user, basket in group_sets_by_key(visits).items()
        if len(basket) >= 5
    }
    pairs = [
        (a, b, *overlap_and_jaccard(baskets[a], baskets[b]))
        for a, b in combinations(sorted(baskets), 2)
    ]
    expected = [pair for pair in pairs if pair[3] >= threshold]
    assert expected
    assert (
        rows(find_similar_users(frame(at_scale, visits, SCHEMA), threshold)) == expected
    )


def test_products_in_every_basket_do_not_generate_user_pairs(spark):
    visits = [
        (f"u{user}", product)
        for user in range(40_000)
        for product in ("hit 1", "hit 2", "hit 3", f"own {user}", f"other {user}")
    ]
    assert find_similar_users(frame(spark, visits, SCHEMA)).count() == 0

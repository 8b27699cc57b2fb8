"""Exact similarity between products by their audiences, and between users by their baskets.

Both would be quadratic if every two sets with a common member were compared, because a crawler is
in the audience of a large share of all products and a popular product is in most baskets. Each
search therefore has a way to settle those members without pairing over them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import explode_structs, all_not_null, make_struct
from marketweave.operators.crowds import find_candidates_by_heavy_users
from marketweave.operators.ordering import (
    sum_after,
    sum_before,
    top_k_per_group,
    with_running_aggregates,
)
from marketweave.operators.overlap import (
    jaccard,
    self_join_on_key,
    generate_unique_pairs,
)
from marketweave.operators.skew import lookup_join
from marketweave.sources.scratch import materialize

# Baskets up to this size meet under two products at once. The pairs of a larger one are too many.
_SMALL_BASKET_SIZE = 64


def _materialize_visits(user_products: DataFrame) -> DataFrame:
    visits = user_products.select("user_id", "product_id").toDF("user", "product")
    return materialize(visits, "visits")


def find_similar_products(
    user_products: DataFrame, k: int = 5, min_shared: int = 2, heavy_basket: int = 200
) -> DataFrame:
    """Each product's ``k`` products with the most similar audience, by the Jaccard index.

    Products are paired through their ordinary users only. Those with more than ``heavy_basket``
    products, however many they are, are then counted for each pair that was found. Pairs that share
    nothing but heavy users are searched for separately, and only for the products whose ``k``-th
    best such a pair could still beat.
    """
    visits = _materialize_visits(user_products)
    baskets = visits.groupBy("user").count().filter(F.col("count") > heavy_basket)
    numbers = baskets.select("user", F.monotonically_increasing_id().alias("heavy"))
    marked = lookup_join(visits, materialize(numbers, "heavy-users"), "user", "left")
    heavy = materialize(
        marked.filter(all_not_null("heavy")).select("product", "heavy"), "heavy-visits"
    )
    sizes = marked.groupBy("product").agg(
        F.count("*").alias("size"), F.count("heavy").alias("crowd")
    )
    audiences = materialize(sizes.filter(F.col("size") >= min_shared), "audiences")
    light = marked.filter(~all_not_null("heavy")).drop("heavy")
    ordinary = materialize(
        lookup_join(light, audiences, "product", keys_from=visits), "ordinary"
    )

    def best(related: DataFrame) -> DataFrame:
        ranked = top_k_per_group(
            related, ["product_id"], [F.desc("jaccard"), "related_id"], k
        )
        return ranked.select(
            "product_id", "rank", "related_id", "shared_users", "jaccard"
        )

    leaders = best(_pair_products_by_regular_users(ordinary, heavy, min_shared))
    crowded = audiences.filter(F.col("crowd") >= min_shared)
    if crowded.isEmpty():
        return leaders
    leaders = materialize(leaders, "leaders")
    to_beat = leaders.filter(F.col("rank") == k).select("product_id", "jaccard")
    seeks = F.col("crowd") / F.col("size") >= F.coalesce("to_beat", F.lit(0))
    crowds = (
        crowded.join(to_beat.toDF("product", "to_beat"), "product", "left")
        .select("product", "size", seeks.alias("seeks"))
        .join(
            heavy.groupBy("product").agg(F.collect_list("heavy").alias("crowd")),
            "product",
        )
        .withColumn("crowd", F.sort_array("crowd"))
    )
    # A pair that is found both ways has its true figures where ordinary users were counted.
    return best(
        leaders.drop("rank")
        .unionByName(find_candidates_by_heavy_users(crowds, k, min_shared))
        .groupBy("product_id", "related_id")
        .agg(
            F.max("shared_users").alias("shared_users"),
            F.max("jaccard").alias("jaccard"),
        )
    )


def _pair_products_by_regular_users(
    visits: DataFrame, heavy: DataFrame, min_shared: int
) -> DataFrame:
    """In both directions, the products with enough users in common, one of them ordinary."""
    first = F.col("product_a")
    second = F.col("product_b")
    key = ["product_a", "product_b"]
    pair = [*key, "size_a", "size_b"]
    counted = (
        generate_unique_pairs(visits, "user", "product")
        .groupBy(*pair, "crowd_a", "crowd_b")
        .count()
    )
    most_heavy = F.least("crowd_a", "crowd_b")
    pairs = materialize(
        counted.filter(F.col("count") + most_heavy >= min_shared), "pairs"
    )
    # The heavy users of the product that has fewer are looked up among those of the other.
    ends = F.when(F.col("crowd_a") == most_heavy, F.array(*key)).otherwise(
        F.array(*key[::-1])
    )
    asked = pairs.filter(most_heavy > 0).select(
        *pair, ends[0].alias("product"), ends[1].alias("other")
    )
    probes = lookup_join(asked, heavy, "product")
    common = probes.join(heavy.toDF("other", "heavy"), ["other", "heavy"], "left_semi")
    directions = [
        make_struct(product_id=first, related_id=second),
        make_struct(product_id=second, related_id=first),
    ]
    return (
        pairs.select(*pair, "count")
        .union(common.select(*pair, F.lit(1)))
        .groupBy(*pair)
        .agg(F.sum("count").alias("shared_users"))
        .filter(F.col("shared_users") >= min_shared)
        .select(explode_structs(directions), "shared_users", jaccard("shared_users"))
    )


def find_similar_users(
    user_products: DataFrame, threshold: float = 0.5, min_products: int = 5
) -> DataFrame:
    """All pairs of users with baskets of ``min_products`` and a Jaccard index of ``threshold``.

    Candidates come from ``candidate_users`` and are then checked against their whole baskets.
    """
    baskets = build_ordered_baskets(user_products, min_products)
    candidates = materialize(
        generate_candidate_pairs(baskets, threshold, min_products), "candidates"
    )
    contents = baskets.select("user", "product")
    probes = lookup_join(contents.toDF("user_a", "product"), candidates, "user_a")
    return (
        probes.join(
            contents.toDF("user_b", "product"), ["user_b", "product"], "left_semi"
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_products"))
        .select(
            F.least("user_a", "user_b").alias("user_a"),
            F.greatest("user_a", "user_b").alias("user_b"),
            "shared_products",
            jaccard("shared_products"),
        )
        .filter(F.col("jaccard") >= threshold)
    )


def build_ordered_baskets(user_products: DataFrame, min_products: int) -> DataFrame:
    """Each ``user`` and ``product``, with the basket's ``size`` and its ``rest`` from there on.

    Baskets are ordered from the product with the fewest ``users`` to that with the most.
    """
    visits = _materialize_visits(user_products)
    popularity = visits.groupBy("product").agg(F.count("*").alias("users"))
    one = F.lit(1)
    ordered = with_running_aggregates(
        lookup_join(visits, popularity, "product"),
        ["users", "product"],
        ["user"],
        rarer=sum_before(one),
        commoner=sum_after(one),
    )
    size = F.col("rarer") + F.col("commoner") + 1
    rest = F.col("commoner") + 1
    baskets = ordered.select(
        "user", "product", "users", size.alias("size"), rest.alias("rest")
    )
    return materialize(baskets.filter(F.col("size") >= min_products), "baskets")


def generate_candidate_pairs(
    baskets: DataFrame, threshold: float, min_products: int
) -> DataFrame:
    """A superset of the similar pairs of ``ordered_baskets``, with the smaller on side a.

    The first product that two baskets have in common must leave a ``rest`` in both that is long
    enough for the overlap they need, so a basket's most popular products never pair it (Xiao, Wang,
    Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). The same holds for
    the second, so small baskets only meet if they agree in two, which is rare even if all of their
    products are popular.
    """
    # Two baskets need this share of their summed sizes in common; the margin absorbs rounding.
    needed = threshold / (1 + threshold) * (1 - 1e-9)
    small = _SMALL_BASKET_SIZE if 2 * min_products * needed > 1 else 0
    size, rest = F.col("size"), F.col("rest")
    least_overlap = (size + F.greatest(F.lit(min_products), size * threshold)) * needed
    shared = baskets.filter(F.col("users") > 1).drop("users")
    singles = shared.filter((rest >= least_overlap) & (size >= small * threshold))
    couples = _generate_prefix_pairs(
        shared.filter((rest + 1 >= least_overlap) & (size <= small))
    )
    as_smaller = rest >= 2 * size * needed
    return (
        self_join_on_key(singles, "product", "user", as_smaller, size > small)
        .drop("product")
        .unionByName(
            self_join_on_key(couples, "products", "user", as_smaller).drop("products")
        )
        .filter(F.struct("size_a", "user_a") < F.struct("size_b", "user_b"))
        .filter(
            F.least("rest_a", "rest_b") >= (F.col("size_a") + F.col("size_b")) * needed
        )
        .select("user_a", "user_b", "size_a", "size_b")
        .distinct()
    )


def _generate_prefix_pairs(leading: DataFrame) -> DataFrame:
    """Every two of a small basket's leading ``products``; the first counts towards the ``rest``."""
    first = leading.select(
        "user", F.col("product").alias("first"), F.col("rest").alias("longer")
    )
    couples = first.join(leading, "user").filter(F.col("rest") < F.col("longer"))
    products = F.xxhash64("first", "product").alias("products")
    return couples.select(products, "user", "size", (F.col("rest") + 1).alias("rest"))

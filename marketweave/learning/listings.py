"""Models that predict a listing's fair price and impute missing categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import explode_structs, all_not_null, make_struct
from marketweave.functions.frames import union_all
from marketweave.functions.money import cents
from marketweave.operators.ordering import exact_median, mode_per_group
from marketweave.operators.skew import lookup_join
from marketweave.sources.scratch import materialize

_CATEGORICAL_FEATURES = ["product_cat", "seller_id", "user_city"]
# Clip log-price residuals (1.0 is a factor of e) so mistyped prices do not distort an effect.
_MAX_RESIDUAL = 1.0
# Shrink each effect towards zero as if its group had this many extra listings with zero residual.
_PRIOR_LISTINGS = 1
# The width of a price band in log price, about 10%.
_PRICE_BAND_WIDTH = 0.1
# Weight added to a category for each training listing that shares the feature value.
_FEATURE_WEIGHTS = {"band": 10.0, "seller": 1.0}


def build_listing_profiles(events: DataFrame) -> DataFrame:
    """Return each product's most frequent category, seller and user city, and median ``price``."""
    product_events = events.filter(all_not_null("product_id"))
    features = product_events.unpivot(
        "product_id", _CATEGORICAL_FEATURES, "trait", "value"
    )
    modes = mode_per_group(features, ["product_id", "trait"], "value")
    medians = exact_median(
        product_events.filter(F.col("price") > 0), ["product_id"], cents(F.col("price"))
    )
    product_stats = union_all(
        [product_events.select("product_id").distinct(), modes, medians]
    )
    profiles = product_stats.groupBy("product_id").agg(
        *(
            F.max(F.when(F.col("trait") == name, F.col("value"))).alias(name)
            for name in _CATEGORICAL_FEATURES
        ),
        (F.max("median") / 100).alias("price"),
    )
    return materialize(profiles, "listings")


def predict_prices(profiles: DataFrame, is_held_out: Column) -> DataFrame:
    """Return ``actual_price`` and ``predicted_price`` for held-out listings that have a price.

    Log price is modelled as the category median plus a user-city effect and a seller effect, each
    fitted to the residuals of the previous step.
    """
    target = F.when(~is_held_out, F.log("price"))
    listings = _with_category_medians(
        profiles.filter(all_not_null("price")).withColumn("target", target)
    )
    for feature in ("user_city", "seller_id"):
        listings = _with_feature_effect(materialize(listings, "estimates"), feature)
    return listings.filter(is_held_out).select(
        "product_id",
        "product_cat",
        F.col("price").alias("actual_price"),
        F.greatest(F.round(F.exp("estimate"), 2), F.lit(0.01)).alias("predicted_price"),
    )


def _with_category_medians(listings: DataFrame) -> DataFrame:
    # Also add every listing to a null group; its median is the fallback for unknown categories.
    groups = F.explode(F.array_distinct(F.array("product_cat", F.lit(None)))).alias(
        "product_cat"
    )
    medians = exact_median(
        listings.select(groups, "target"), ["product_cat"], F.col("target")
    )
    medians = materialize(medians, "medians")
    global_median = (
        medians.filter(~all_not_null("product_cat")).agg(F.max("median")).scalar()
    )
    joined = lookup_join(listings, medians, "product_cat", "left")
    return joined.withColumn(
        "estimate", F.coalesce("median", global_median, F.lit(0.0))
    ).drop("median")


def _with_feature_effect(listings: DataFrame, feature: str) -> DataFrame:
    estimate = F.col("estimate")
    limit = F.lit(_MAX_RESIDUAL)
    residual = F.greatest(F.least(F.col("target") - estimate, limit), -limit)
    effect = F.sum(residual) / (F.count("*") + _PRIOR_LISTINGS)
    effects = (
        listings.filter(all_not_null("target"))
        .groupBy(feature)
        .agg(effect.alias("effect"))
    )
    joined = lookup_join(listings, effects, feature, "left").fillna({"effect": 0.0})
    return joined.withColumn("estimate", estimate + F.col("effect")).drop("effect")


def _build_category_features(
    profiles: DataFrame, band_offsets: tuple[int, ...]
) -> DataFrame:
    """Build features for category prediction: price band and, with a lower weight, seller."""
    band = F.floor(F.log("price") / _PRICE_BAND_WIDTH)
    features = [("band", (band + offset).cast("string")) for offset in band_offsets]
    features.append(("seller", F.col("seller_id")))
    feature_structs = (
        make_struct(kind=kind, clue=value, strength=_FEATURE_WEIGHTS[kind])
        for kind, value in features
    )
    return profiles.select(
        "product_id", "product_cat", explode_structs(feature_structs)
    ).filter(all_not_null("clue"))


def predict_categories(profiles: DataFrame, is_held_out: Column) -> DataFrame:
    """Return ``predicted_cat`` for listings that are held out or have no category.

    Each category is scored by multiplying the smoothed counts of its training listings that share
    each feature value. Listings with no known feature value get the most frequent category.
    """
    is_training = all_not_null("product_cat") & ~is_held_out
    training = profiles.filter(is_training)
    to_predict = profiles.filter(~is_training)
    feature_counts = (
        _build_category_features(training, (-1, 0, 1))
        .groupBy("kind", "clue", "product_cat")
        .count()
    )
    category_scores = (
        lookup_join(
            _build_category_features(to_predict, (0,)).drop("product_cat"),
            feature_counts,
            ["kind", "clue"],
        )
        .groupBy("product_id", "product_cat")
        .agg(F.product(1 + F.col("count") * F.col("strength")).alias("support"))
    )
    top_category = F.min(F.struct(-F.col("support"), "product_cat"))["product_cat"]
    predictions = category_scores.groupBy("product_id").agg(top_category.alias("guess"))
    fallback_category = mode_per_group(training, [], "product_cat").scalar()
    return to_predict.join(predictions, "product_id", "left").select(
        "product_id",
        F.col("product_cat").alias("known_cat"),
        F.coalesce("guess", fallback_category).alias("predicted_cat"),
    )

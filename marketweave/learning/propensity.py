"""Purchase propensity: the probability that a user buys a previously seen product the next day.

A logistic regression is trained on earlier days. Each example holds the features of a user-product
pair as of the start of a day, labelled with whether the purchase happened on that day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import is_action, all_not_null
from marketweave.functions.times import HOUR, utc_day
from marketweave.learning.holdout import get_latest_days
from marketweave.model import LIKE, PURCHASE, VOUT
from marketweave.operators.skew import lookup_join
from marketweave.sources.scratch import materialize

# Each training day adds another copy of all candidate pairs to the training set.
TRAINING_DAYS = 2

FEATURES = (
    "likes",
    "vouts",
    "idle_hours",
    "age_hours",
    "user_actions",
    "user_purchases",
    "user_pairs",
    "product_actions",
    "product_purchases",
    "product_recent",
)


def build_candidate_pairs(events: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the user-product pairs with events but no purchase as of the start of each ``day``.

    Each row has the log-transformed ``FEATURES``, computed from earlier events only, and the label
    ``purchased``.
    """
    event_day = utc_day("landed_at")
    day = F.col("day")
    is_prior = event_day < day
    hours_ago = F.when(
        is_prior, F.unix_date(day) * 24 - F.unix_seconds("landed_at") / HOUR
    )
    pairs = materialize(
        events.filter(all_not_null("user_id", "product_id"))
        .withColumn("day", F.explode(F.lit(list(days)).cast("array<date>")))
        .filter(event_day <= day)
        .groupBy("day", "user_id", "product_id")
        .agg(
            F.count_if(is_prior).alias("actions"),
            F.count_if(is_prior & is_action(LIKE)).alias("likes"),
            F.count_if(is_prior & is_action(VOUT)).alias("vouts"),
            F.count_if(is_prior & is_action(PURCHASE)).alias("purchases"),
            F.count_if(hours_ago <= 24).alias("recent"),
            F.min(hours_ago).alias("idle_hours"),
            F.max(hours_ago).alias("age_hours"),
            (F.count_if(~is_prior & is_action(PURCHASE)) > 0).alias("purchased"),
        )
        .filter(F.col("actions") > 0),
        "interests",
    )
    candidates = pairs.filter(F.col("purchases") == 0)
    for entity in ("user", "product"):
        join_keys = ["day", f"{entity}_id"]
        totals = pairs.groupBy(*join_keys).agg(
            F.count("*").alias(f"{entity}_pairs"),
            *(
                F.sum(name).alias(f"{entity}_{name}")
                for name in ("actions", "purchases", "recent")
            ),
        )
        candidates = lookup_join(candidates, totals, join_keys, keys_from=pairs)
    log_features = (F.log1p(name).alias(name) for name in FEATURES)
    return candidates.select("day", "user_id", "product_id", "purchased", *log_features)


def score_last_day(events: DataFrame, training_days: int = TRAINING_DAYS) -> DataFrame:
    """Score the last day's candidate pairs with a model trained on the previous ``training_days``.

    ``training_days`` only limits the labelled examples: features use the full history, and every
    candidate pair is scored.
    """
    days = get_latest_days(events, training_days + 1)
    candidates = materialize(build_candidate_pairs(events, days), "features")
    is_training = F.col("day").isin(days[1:])
    scored = _with_score(
        candidates.filter(~is_training), candidates.filter(is_training)
    )
    return scored.select("user_id", "product_id", "purchased", "score")


def _with_score(candidates: DataFrame, train_df: DataFrame) -> DataFrame:
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("purchased")
    ).first()
    if num_positives in (0, num_examples):
        return candidates.withColumn(
            "score", F.lit((num_positives + 1) / (num_examples + 2))
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled = assembler.transform(train_df).withColumn(
        "label", F.col("purchased").cast("double")
    )
    model = LogisticRegression(maxIter=20, regParam=1e-3, family="binomial").fit(
        labelled
    )
    return model.transform(assembler.transform(candidates)).withColumn(
        "score", _purchase_probability()
    )


def _purchase_probability() -> Column:
    # Round off floating-point noise that depends on the order in which gradients were summed.
    return F.round(vector_to_array(F.col("probability"))[1], 8)

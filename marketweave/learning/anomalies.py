"""Anomaly scores for accounts, relative to other accounts of the same type.

Four signals are computed for every user and seller:

``breadth``
    distinct products interacted with or offered; far higher for crawlers than for other accounts.
``pace``
    the maximum number of distinct products a user interacts with in one minute.
``self_dealing``
    an account's actions on its own products.
``ring_likes``
    products liked by a suspected like-ring member: a user who likes several products from one
    seller and few others. These count towards both the user and the seller.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import (
    explode_structs,
    is_action,
    all_not_null,
    make_struct,
)
from marketweave.functions.frames import union_all
from marketweave.functions.times import MINUTE, period_index
from marketweave.model import LIKE, SELLER, USER
from marketweave.operators.graph import sightings
from marketweave.sources.scratch import materialize

SIGNALS = ("breadth", "pace", "self_dealing", "ring_likes")
_RING_PRODUCT_THRESHOLD = 3
_RING_SHARE_THRESHOLD = 0.8
# Without this floor, a single occurrence of a rare signal would get an extreme z-score.
_MIN_STDDEV = 0.25
_REASON_Z_SCORE_THRESHOLD = 3.0


def compute_account_signals(events: DataFrame) -> DataFrame:
    """Compute the ``SIGNALS`` for each account, keyed by ``id`` and ``type``."""
    signals = union_all(
        [
            _compute_interaction_signals(events),
            _compute_pace_signal(events),
            _count_ring_likes(events),
        ]
    ).fillna(0)
    return signals.groupBy("id", "type").agg(
        *(F.max(name).alias(name) for name in SIGNALS)
    )


def _compute_interaction_signals(events: DataFrame) -> DataFrame:
    """Compute ``breadth`` and ``self_dealing`` from event counts per account and product."""
    roles = (USER, SELLER)
    has_product = all_not_null("product_id")
    is_own_product = has_product & (F.col(SELLER) > 0)
    counts_by_id = (
        sightings(events, ["product_id"], roles)
        .groupBy("id", "product_id")
        .agg(*(F.count_if(F.col("type") == role).alias(role) for role in roles))
        .groupBy("id")
        .agg(
            *(F.sum(role).alias(role) for role in roles),
            *(
                F.count_if(has_product & (F.col(role) > 0)).alias(f"products_{role}")
                for role in roles
            ),
            F.sum(F.when(is_own_product, F.col(USER))).alias("self_dealing"),
        )
    )
    role_structs = (
        make_struct(type=role, events=F.col(role), breadth=F.col(f"products_{role}"))
        for role in roles
    )
    return counts_by_id.select(
        "id", "self_dealing", explode_structs(role_structs)
    ).filter(F.col("events") > 0)


def _compute_pace_signal(events: DataFrame) -> DataFrame:
    return (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy(F.col("user_id").alias("id"), period_index("event_time", MINUTE))
        .agg(F.count_distinct("product_id").alias("pace"))
        .select("id", F.lit(USER).alias("type"), "pace")
    )


def _count_ring_likes(events: DataFrame) -> DataFrame:
    liked_count = F.col("liked")
    top_seller = F.max(F.struct("liked", "seller_id"))
    ring_members = (
        events.filter(is_action(LIKE) & all_not_null("user_id", "seller_id"))
        .groupBy("user_id", "seller_id")
        .agg(F.count_distinct("product_id").alias("liked"))
        .groupBy("user_id")
        .agg(top_seller.alias("favourite"), F.sum(liked_count).alias("total"))
        .select("user_id", "favourite.*", "total")
        .filter(
            (liked_count >= _RING_PRODUCT_THRESHOLD)
            & (liked_count >= F.col("total") * _RING_SHARE_THRESHOLD)
        )
    )
    role_structs = [
        make_struct(id=F.col("user_id"), type=USER),
        make_struct(id=F.col("seller_id"), type=SELLER),
    ]
    by_account = ring_members.select(
        explode_structs(role_structs), liked_count
    ).groupBy("id", "type")
    return by_account.agg(F.sum(liked_count).alias("ring_likes"))


def score_accounts(events: DataFrame) -> DataFrame:
    """Return each account's signals, anomaly ``score`` and top outlier signal as ``reason``.

    Each signal is log-transformed and converted to a z-score within the account's type, clipped
    below at zero. The score is the L2 norm of these z-scores.
    """
    accounts = materialize(compute_account_signals(events), "accounts")
    baselines_by_type = accounts.groupBy("type").agg(*map(_baseline_stats, SIGNALS))
    top_signal = F.greatest(
        *(make_struct(excess=_clipped_z_score(name), name=name) for name in SIGNALS)
    )
    return accounts.join(F.broadcast(baselines_by_type), "type").select(
        *accounts.columns,
        F.round(F.sqrt(sum(_clipped_z_score(name) ** 2 for name in SIGNALS)), 6).alias(
            "score"
        ),
        F.when(
            top_signal["excess"] >= _REASON_Z_SCORE_THRESHOLD, top_signal["name"]
        ).alias("reason"),
    )


def _baseline_stats(signal: str) -> Column:
    stddev = F.greatest(F.stddev_pop(F.log1p(signal)), F.lit(_MIN_STDDEV))
    return make_struct(mean=F.avg(F.log1p(signal)), spread=stddev).alias(
        f"usual_{signal}"
    )


def _clipped_z_score(signal: str) -> Column:
    baseline = F.col(f"usual_{signal}")
    return F.greatest(
        (F.log1p(signal) - baseline["mean"]) / baseline["spread"], F.lit(0.0)
    )

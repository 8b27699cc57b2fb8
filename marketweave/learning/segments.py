"""User segmentation by browsing and purchase activity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import is_action, all_not_null
from marketweave.model import LIKE, PURCHASE, VOUT
from marketweave.sources.scratch import materialize

ACTIVITY_METRICS = ("like_count", "vout_count", "purchase_count", "products")
_MAX_FIT_ATTEMPTS = 20


def compute_user_activity(events: DataFrame) -> DataFrame:
    """Compute the ``ACTIVITY_METRICS`` for each user."""
    return (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.count_if(is_action(LIKE)).alias("like_count"),
            F.count_if(is_action(VOUT)).alias("vout_count"),
            F.count_if(is_action(PURCHASE)).alias("purchase_count"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def segment_users(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster users with k-means on log-transformed metrics; segment 0 is the least active.

    Many users have identical metrics, so the model is fitted to the distinct points, each weighted
    by its user count.
    """
    users = materialize(compute_user_activity(events), "users")
    points = materialize(users.groupBy(*ACTIVITY_METRICS).count(), "points")
    k = min(num_segments, points.count())
    if k < 2:
        return users.withColumn("segment", F.lit(0))
    model = _fit_kmeans(_with_features(points), k)
    cluster_activity = [center.sum() for center in model.clusterCenters()]
    sorted_clusters = sorted(range(k), key=cluster_activity.__getitem__)
    segment = F.lit([sorted_clusters.index(cluster) for cluster in range(k)])[
        F.col("prediction")
    ]
    return model.transform(_with_features(users)).select(
        *users.columns, segment.alias("segment")
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, ACTIVITY_METRICS)))
    )


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed until no cluster is empty. Retries are rare."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=k, seed=attempt, initSteps=2 + attempt, tol=0.01, weightCol="count"
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"k-means left one of {k} clusters empty in {_MAX_FIT_ATTEMPTS} attempts"
    )

"""Behavioural segmentation: k-means clustering of users by their event counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.schemas import ADD_TO_CART, CHECKOUT, CLICK, PAGE_VIEW, SEARCH
from footfall.sources.scratch import materialize

ACTIVITY_COUNTS = {
    "page_views": PAGE_VIEW,
    "click_events": CLICK,
    "searches": SEARCH,
    "cart_additions": ADD_TO_CART,
    "checkouts": CHECKOUT,
}


def _standardise_features(users: DataFrame) -> Column:
    log_counts = [F.log1p(name) for name in ACTIVITY_COUNTS]
    stats = users.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in log_counts]
    ).first()
    z_scores = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_counts, stats)
    ]
    return array_to_vector(F.array(*z_scores))


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's event counts and `segment`, numbered from least to most active.

    Counts are log-transformed so that a few very active accounts do not dominate the clustering.
    """
    counts = [
        F.count_if(F.col("event_type") == t).alias(n)
        for n, t in ACTIVITY_COUNTS.items()
    ]
    users = materialize(events.groupBy("user_id").agg(*counts))
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    features = _standardise_features(users)
    # Many users have identical counts, so fit on the distinct points weighted by frequency.
    points = users.groupBy(*ACTIVITY_COUNTS).count().withColumn("features", features)
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        maxIter=50,
        tol=0.005,
        solver="row",
    )
    model = kmeans.fit(points.sortWithinPartitions(*ACTIVITY_COUNTS))
    activity = [center.sum() for center in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    predictions = model.transform(users.withColumn("features", features))
    return predictions.select(*users.columns, segment.cast("int").alias("segment"))

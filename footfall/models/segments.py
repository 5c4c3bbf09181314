"""Cluster subscribers into segments by the time slots in which they are active."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from footfall.functions.slots import DEFAULT_SLOTS
from footfall.storage.scratch import materialize

SHARE_COLUMNS = dict(
    zip(("early_share", "day_share", "evening_share"), DEFAULT_SLOTS.labels)
)
_SEEDS = range(5)


def slot_shares(records: DataFrame) -> DataFrame:
    """Compute the share of each subscriber's records that falls in each time slot."""
    slotted = records.select("imsi", DEFAULT_SLOTS.label("second").alias("time"))
    return slotted.groupBy("imsi").agg(
        *(
            (count_if(col("time") == label) / count("*")).alias(name)
            for name, label in SHARE_COLUMNS.items()
        )
    )


def _with_features(shares: DataFrame) -> DataFrame:
    return shares.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with the next seed if any cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=50, tol=1e-3
        ).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model


def subscriber_segments(records: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each subscriber's slot shares and zero-based k-means `segment`.

    Identical share vectors are fitted as one weighted point. The number of segments is capped at
    the number of distinct points.
    """
    shares = materialize(slot_shares(records))
    points = materialize(shares.groupBy(*SHARE_COLUMNS).count())
    num_segments = min(num_segments, points.count())
    if num_segments < 2:
        return shares.withColumn("segment", lit(0))
    predictions = _fit_kmeans(_with_features(points), num_segments).transform(
        _with_features(shares)
    )
    return predictions.select(*shares.columns, col("prediction").alias("segment"))

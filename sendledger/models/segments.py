"""Cluster recipients by send volume and open, click and bounce rates."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from sendledger.functions import engagement
from sendledger.functions.emails import normalize_address
from sendledger.sources.scratch import materialize

NUM_SEGMENTS = 5
KMEANS_RESTARTS = 10
_RATES = ("open_rate", "click_rate", "bounce_rate")


def segment_recipients(facts: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each address's metrics and k-means ``segment``, numbered by ascending open rate.

    Most addresses have the same metrics as many others, so k-means runs on the distinct
    points, weighted by address count.
    """
    send_count = count("*")
    address_stats = materialize(
        facts.groupBy(normalize_address().alias("email")).agg(
            send_count.alias("sends"),
            (count_if(engagement.was_opened()) / send_count).alias("open_rate"),
            (count_if(engagement.was_clicked()) / send_count).alias("click_rate"),
            (count_if(engagement.is_bounce()) / send_count).alias("bounce_rate"),
        )
    )
    features = _standardise(address_stats, [log1p("sends"), *map(col, _RATES)])
    points = materialize(
        address_stats.groupBy("sends", *_RATES)
        .count()
        .select(array(*features).alias("point"), "count")
    )
    distances = [
        struct(_squared_distance(features, centroid), lit(index).alias("number"))
        for index, centroid in enumerate(
            sorted(_fit_centroids(points, num_segments), key=lambda c: c[1])
        )
    ]
    nearest_segment = array_min(array(*distances))["number"] if distances else lit(0)
    return address_stats.withColumn("segment", nearest_segment.cast("bigint"))


def _standardise(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    stddev_exprs = [when(F.min(c) < F.max(c), stddev_pop(c)) for c in features]
    means, stddevs = df.agg(array(*map(avg, features)), array(*stddev_exprs)).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]


def _squared_distance(point: Sequence[Column], centroid: Sequence[float]) -> Column:
    return sum((x - c) ** 2 for x, c in zip(point, centroid))


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    if len(first_rows := points.take(k + 1)) <= k:
        return [row["point"] for row in first_rows]
    train_df = points.withColumn("features", array_to_vector("point"))
    for seed in range(KMEANS_RESTARTS):
        # k-means|| can pick too few centroids, and any initialisation can leave a cluster empty.
        init_mode = "k-means||" if seed == 0 else "random"
        estimator = KMeans(
            k=k, weightCol="count", initMode=init_mode, seed=seed, maxIter=100
        )
        model = estimator.setTol(1e-3).fit(train_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return [centroid.tolist() for centroid in model.clusterCenters()]

"""Cluster tickers into risk profiles with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.cluster import checkpoint, repartition_deterministically
from tickerloom.functions.aggregates import alias_columns
from tickerloom.functions.numeric import all_finite, safe_scale

# Maps each z-score feature to its source metric.
CLUSTER_FEATURES = {
    "volatility_z": "daily_volatility",
    "sharpe_z": "sharpe_ratio",
    "drawdown_z": "max_drawdown",
}


def risk_profiles(
    metrics: DataFrame, n_clusters: int = 5, min_bars: int = 200, seed: int = 42
) -> DataFrame:
    """Return each ticker's standardized risk metrics, ``cluster`` and ``distance`` to its centroid.

    Tickers with fewer than ``min_bars`` bars or non-finite metrics are excluded. Clusters are
    numbered from 1 in order of increasing volatility.
    """
    is_eligible = (F.col("n_bars") >= min_bars) & all_finite(*CLUSTER_FEATURES.values())
    eligible_metrics = checkpoint(
        metrics.filter(is_eligible).select("ticker", *CLUSTER_FEATURES.values())
    )
    moments = (
        F.struct(F.avg(name), safe_scale(F.stddev_pop(name)))
        for name in CLUSTER_FEATURES.values()
    )
    n_points, *scaling = eligible_metrics.agg(F.count("*"), *moments).head()
    points = eligible_metrics.select(
        "ticker",
        *(
            ((F.col(metric) - mean) / scale).alias(feature)
            for (feature, metric), (mean, scale) in zip(
                CLUSTER_FEATURES.items(), scaling
            )
        ),
    )
    if not n_points:
        return points.select("*", *alias_columns(cluster=F.lit(1), distance=F.lit(0.0)))

    vectors = points.withColumn("features", array_to_vector(F.array(*CLUSTER_FEATURES)))
    k_means = KMeans(
        k=n_clusters, seed=seed, initSteps=n_clusters, maxIter=300, tol=1e-6
    )
    assigned = k_means.fit(
        repartition_deterministically(vectors, n_points, "ticker")
    ).transform(vectors)
    centroids = assigned.groupBy("prediction").agg(
        F.array(*map(F.avg, CLUSTER_FEATURES)).alias("centre")
    )
    sorted_centroids = sorted(
        (row.centre, row.prediction) for row in centroids.collect()
    )
    profile = F.coalesce(
        *(
            F.when(
                F.col("prediction") == prediction,
                _cluster_distance(cluster_id, centroid),
            )
            for cluster_id, (centroid, prediction) in enumerate(
                sorted_centroids, start=1
            )
        )
    )
    return assigned.withColumn("profile", profile).select(
        "ticker", *CLUSTER_FEATURES, "profile.*"
    )


def _cluster_distance(cluster_id: int, centroid: list[float]) -> Column:
    squared_distance = sum(
        (F.col(feature) - value) ** 2
        for feature, value in zip(CLUSTER_FEATURES, centroid)
    )
    return F.struct(
        *alias_columns(cluster=F.lit(cluster_id), distance=F.sqrt(squared_distance))
    )

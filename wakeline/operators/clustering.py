"""K-means segmentation on standardised features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.storage import materialize

Centroid = list[float]


def assign_segments(
    df: DataFrame, features: Sequence[Column], num_segments: int, seed: int = 0
) -> DataFrame:
    """Add ``segment`` to a materialized DataFrame, numbered from 1 by ascending mean of the last feature.

    Points are deduplicated and weighted by their count. With too few distinct points, each becomes its own segment.
    """
    moments = df.select(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    point = F.array(
        *[
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(features, moments)
        ]
    )
    points = materialize(
        df.groupBy(point.alias("point")).agg(F.count("*").alias("weight"))
    )
    centroids = _fit_centroids(points, num_segments, seed)
    if not centroids:
        return df.withColumn("segment", F.lit(None).cast("int"))
    return (
        df.withColumn("point", point)
        .withColumn("segment", _nearest_centroid(centroids)["number"])
        .drop("point")
    )


def _fit_centroids(points: DataFrame, num_segments: int, seed: int) -> list[Centroid]:
    """Fit the centroids and return them sorted by each cluster's mean of the last feature."""
    sample_points = [row.point for row in points.take(num_segments + 1)]
    if len(sample_points) <= num_segments:
        return sorted(sample_points, key=lambda point: point[::-1])
    vectors = points.select(array_to_vector(F.col("point")).alias("features"), "weight")
    model = KMeans(
        k=num_segments, weightCol="weight", seed=seed, maxIter=50, tol=5e-3
    ).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # K-means can produce empty clusters. Reseed each one at the point farthest from its assigned centroid.
    while True:
        assignments = points.withColumn("nearest", _nearest_centroid(centroids)).select(
            "point", "weight", "nearest.*"
        )
        cluster_stats = assignments.groupBy("number").agg(
            F.expr("sum(weight * element_at(point, -1)) / sum(weight) AS mean"),
            F.max(F.struct("distance", "point")).alias("worst"),
        )
        clusters = sorted(cluster_stats.collect(), key=lambda cluster: cluster.mean)
        centroids = [centroids[cluster.number - 1] for cluster in clusters]
        if len(centroids) == num_segments:
            return centroids
        centroids.append(max(cluster.worst for cluster in clusters).point)


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct with the squared ``distance`` and ``number`` of the centroid nearest to the ``point`` column."""
    candidates = []
    for number, centroid in enumerate(centroids, start=1):
        distance = sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(number).alias("number"))
        )
    return F.array_min(F.array(*candidates))

"""Climate zones: k-means clustering of locations by temperature and precipitation."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.star import Star
from skyledger.scratch import materialize
from skyledger.variables import MEAN_TEMPERATURE, PRECIPITATION

FEATURES = ("mean_temperature", "temperature_spread", "mean_precipitation")

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-4
_CONVERGED_FRACTION = 0.98
_MIN_STDDEV = 1e-12
_SEED = 1

Centroid = list[float]


def build_climate_features(star: Star, min_readings: int) -> DataFrame:
    """Build features for locations with at least ``min_readings`` of both temperature and precipitation."""
    temperature = F.when(star.is_variable(MEAN_TEMPERATURE), F.col("value"))
    precipitation = F.when(star.is_variable(PRECIPITATION), F.col("value"))
    feature_exprs = (
        F.avg(temperature),
        F.stddev_pop(temperature),
        F.avg(precipitation),
    )
    return (
        star.readings(codes=[MEAN_TEMPERATURE, PRECIPITATION])
        .groupBy("location_id")
        .agg(
            *(
                expr.alias(name)
                for expr, name in zip(feature_exprs, FEATURES, strict=True)
            ),
            F.least(F.count(temperature), F.count(precipitation)).alias("readings"),
        )
        .where(F.col("readings") >= min_readings)
        .drop("readings")
    )


def assign_zones(features: DataFrame, zone_count: int) -> DataFrame:
    """Add each location's ``zone``, numbered from 1 in order of each zone's lowest location id.

    Features are scaled to unit variance. The result has fewer than ``zone_count`` zones only if there are
    fewer distinct points than that.
    """
    features = materialize(features)
    if features.isEmpty():
        return features.withColumn("zone", F.lit(None).cast("int"))
    points = features.withColumn("point", _standardize_features(features))
    clustered = points.withColumn(
        "cluster", _nearest_centroid(_fit_centroids(points, zone_count))["cluster"]
    )
    sorted_clusters = (
        clustered.groupBy("cluster")
        .agg(F.min("location_id").alias("lowest_id"))
        .orderBy("lowest_id")
    )
    zone = F.array_position(
        F.lit([row.cluster for row in sorted_clusters.take(zone_count)]),
        F.col("cluster"),
    )
    return clustered.select(*features.columns, zone.cast("int").alias("zone"))


def compute_zone_centroids(zone_assignments: DataFrame) -> DataFrame:
    """Compute each zone's location count and its centroid in unscaled feature units."""
    return zone_assignments.groupBy("zone").agg(
        F.count("*").alias("locations"), *(F.avg(name).alias(name) for name in FEATURES)
    )


def _standardize_features(features: DataFrame) -> Column:
    moments = features.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    return F.array(
        *(
            (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
        )
    )


def _fit_centroids(points: DataFrame, zone_count: int) -> list[Centroid]:
    """Fit MLlib's k-means, then run additional Lloyd iterations if it leaves a cluster empty.

    An empty cluster is reseeded at the point farthest from its assigned centroid. Raises ``RuntimeError`` if
    the iteration limit is reached while over 2% of the points would still change cluster.
    """
    kmeans = KMeans(
        k=zone_count, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
    )
    model = kmeans.fit(points.select(array_to_vector("point").alias("features")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.cluster")
            .agg(
                F.array(
                    *(F.avg(F.col("point")[axis]) for axis in range(len(FEATURES)))
                ).alias("mean"),
                F.max(F.struct("nearest.distance", "point")).alias("farthest"),
            )
            .collect()
        )
        clusters.sort()
        outlier = max(cluster.farthest for cluster in clusters)
        new_seeds = (
            [outlier.point]
            if len(clusters) < zone_count and outlier.distance > _MIN_STDDEV**2
            else []
        )
        if not new_seeds and all(
            math.dist(c.mean, centroids[c.cluster]) <= _CONVERGENCE_TOLERANCE
            for c in clusters
        ):
            return centroids
        previous_centroids, centroids = (
            centroids,
            [cluster.mean for cluster in clusters] + new_seeds,
        )
    if (
        len(centroids) != len(previous_centroids)
        or new_seeds
        or _compute_stable_fraction(points, previous_centroids, centroids)
        < _CONVERGED_FRACTION
    ):
        raise RuntimeError(f"The zones have not settled after {_MAX_ITERATIONS} steps")
    return previous_centroids


def _compute_stable_fraction(
    points: DataFrame, old_centroids: list[Centroid], new_centroids: list[Centroid]
) -> float:
    """Return the fraction of points assigned to the same cluster under the old and new centroids."""
    is_stable = (
        _nearest_centroid(old_centroids)["cluster"]
        == _nearest_centroid(new_centroids)["cluster"]
    )
    return points.agg(F.avg(is_stable.cast("int"))).first()[0]


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared ``distance`` from ``point`` to the nearest centroid and its ``cluster`` index."""

    def squared_distance(centroid: Centroid) -> Column:
        return sum(
            F.pow(F.col("point")[axis] - coordinate, 2)
            for axis, coordinate in enumerate(centroid)
        )

    candidates = (
        F.struct(
            squared_distance(centroid).alias("distance"), F.lit(index).alias("cluster")
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))

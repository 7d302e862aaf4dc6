"""Cluster zip prefix locations into compact delivery zones with k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from shopstrata.concurrency import concurrently
from shopstrata.functions.sql import array_of_structs
from shopstrata.schema import GEOLOCATION
from shopstrata.silver.locations import ZIP_PREFIX, median_points
from shopstrata.sinks.scratch import materialize
from shopstrata.sources.archive import Archive


def assign_zones(
    locations: DataFrame, zones: int = 12, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Add the nearest zone and its centroid to each row, by Euclidean distance in degrees of `lat` and `lng`.

    k-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is used.
    """
    locations = materialize(locations)
    candidate_zones = array_of_structs(
        {
            "distance": f"pow(lat - {lat!r}D, 2) + pow(lng - {lng!r}D, 2)",
            "zone_no": f"{zone_no}",
            "centre_lat": f"{lat!r}D",
            "centre_lng": f"{lng!r}D",
        }
        for zone_no, (lat, lng) in enumerate(_fit_centroids(locations, zones, seeds))
    )
    assigned = locations.withColumn("zone", expr(f"array_min({candidate_zones})"))
    return assigned.select(
        *locations.columns, "zone.zone_no", "zone.centre_lat", "zone.centre_lng"
    )


def _fit_centroids(
    locations: DataFrame, zones: int, seeds: Sequence[int]
) -> list[tuple[float, float]]:
    """Return the sorted centroids, or the distinct points themselves if there are at most `zones` of them.

    Spark's k-means fails on a single distinct point.
    """
    distinct_points = locations.select("lat", "lng").distinct().take(zones + 1)
    if len(distinct_points) <= zones:
        return sorted(distinct_points) or [(0.0, 0.0)]
    features = locations.select(array_to_vector(array("lat", "lng")).alias("features"))
    models = concurrently(
        locations.sparkSession,
        lambda seed: KMeans(k=zones, seed=seed).fit(features),
        seeds,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted((float(lat), float(lng)) for lat, lng in best_model.clusterCenters())


def delivery_zone_clusters(
    spark: SparkSession, folder: str, zones: int = 12
) -> DataFrame:
    """Fit compact delivery zones and assign each geolocated zip prefix to one."""
    locations = median_points(Archive(spark, folder).current(GEOLOCATION))
    return assign_zones(locations.select(ZIP_PREFIX, "lat", "lng"), zones)

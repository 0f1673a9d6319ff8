"""K-means clustering of zones by hourly pickup profile.

MLlib's ``KMeans`` seeds by sampling partitions, so its result depends on the partitioning, and it
may return fewer clusters than requested. This implementation seeds deterministically. Only the
centroids are collected to the driver.
"""

from math import dist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.storage import materialize

HOURS = range(24)
CONVERGENCE_TOLERANCE = 1e-12
MAX_ITERATIONS = 500

Centroids = dict[int, list[float]]


def build_hourly_profiles(trips: DataFrame, min_pickups: int = 20) -> DataFrame:
    """Compute each zone's ``pickups``, ``profile`` of hourly shares, and earliest peak hour."""
    hourly_counts_sql = ", ".join(f"sum(if(hour = {hour}, count, 0))" for hour in HOURS)
    return (
        trips.filter("pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL")
        .groupBy("pulocationid", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("pickups"),
            F.expr(f"array({hourly_counts_sql}) AS per_hour"),
        )
        .filter(F.col("pickups") >= min_pickups)
        .selectExpr(
            "pulocationid",
            "pickups",
            "int(array_position(per_hour, array_max(per_hour)) - 1) AS peak_hour",
            "transform(per_hour, in_hour -> in_hour / pickups) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_id``, the cluster's smallest zone id, and the distance to its centroid.

    Every zone is assigned to its nearest centroid. No cluster is empty, so there are fewer than
    ``num_clusters`` only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles, "zone-profiles")
    centroids: Centroids = {}
    for _ in range(MAX_ITERATIONS):
        prev_centroids = _add_missing_centroids(
            profiles, list(centroids.values()), num_clusters
        )
        centroids = _compute_centroids(profiles, dict(enumerate(prev_centroids)))
        shifts = (
            min(dist(centroid, prev) for prev in prev_centroids)
            for centroid in centroids.values()
        )
        if len(centroids) == len(prev_centroids) and all(
            shift <= CONVERGENCE_TOLERANCE for shift in shifts
        ):
            return profiles.withColumn(
                "nearest", _nearest_centroid(centroids)
            ).selectExpr(
                "pulocationid",
                "pickups",
                "peak_hour",
                "nearest.label AS cluster_id",
                "sqrt(nearest.squared_distance) AS centre_distance",
            )
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} steps")


def _add_missing_centroids(
    profiles: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Seed missing centroids by farthest-first traversal, weighted by pickup count.

    The weighting keeps noisy profiles of low-volume zones from seeding their own clusters.
    """
    while len(centroids) < num_clusters:
        squared_distance = (
            _nearest_centroid(dict(enumerate(centroids)))["squared_distance"]
            if centroids
            else F.lit(1.0)
        )
        farthest_first = [F.desc(squared_distance * F.col("pickups")), "pulocationid"]
        seed = profiles.filter(squared_distance > 0).orderBy(farthest_first).first()
        if seed is None:
            break
        centroids = [*centroids, seed.profile]
    return centroids


def _compute_centroids(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Return the mean profile of the zones nearest each centroid, keyed by smallest zone id."""
    hourly_means_sql = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    cluster_means = (
        profiles.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.label")
        .agg(
            F.min("pulocationid").alias("first_zone"),
            F.expr(f"array({hourly_means_sql}) AS mean"),
        )
    )
    return dict(sorted(cluster_means.select("first_zone", "mean").collect()))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the ``label`` and ``squared_distance`` of the centroid nearest to a row's profile."""
    centroids_sql = ", ".join(
        f"struct({label}, array({', '.join(f'{share!r}D' for share in centroid)}))"
        for label, centroid in centroids.items()
    )
    centroid_array = F.expr(f"array({centroids_sql})").cast(
        "array<struct<label: int, shares: array<double>>>"
    )

    def compute_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid["shares"], lambda a, b: (a - b) ** 2
        )
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(
            squared_distance.alias("squared_distance"), centroid["label"].alias("label")
        )

    return F.array_min(F.transform(centroid_array, compute_distance))

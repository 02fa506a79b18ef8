"""K-means clustering of rooms by weekly usage profile."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, rint, struct

from chalkline.functions.week import OPEN_DAYS
from chalkline.operators.meetings import weekly_bookings
from chalkline.sources.scratch import materialize

AFTERNOON_START_MINUTE = 12 * 60
EVENING_START_MINUTE = 17 * 60
# Shares are quantized to this many steps, so centroids are fitted to few distinct points.
SHARE_STEPS = 50

_USAGE_PERIODS = ["morning", "afternoon", "evening", "weekend"]

Centroid = Sequence[float]


def build_usage_profiles(
    sections: DataFrame, rooms: DataFrame, min_bookings: int = 10
) -> DataFrame:
    """Compute each inventory room's share of morning, afternoon, evening and weekend bookings."""
    weekday_count = f"bit_count(day_mask % {1 << OPEN_DAYS})"
    counts = (
        weekly_bookings(sections)
        .groupBy("location")
        .agg(
            expr(
                f"sum(if(start_minute < {AFTERNOON_START_MINUTE}, {weekday_count}, 0)) AS by_noon"
            ),
            expr(
                f"sum(if(start_minute < {EVENING_START_MINUTE}, {weekday_count}, 0)) AS by_evening"
            ),
            expr(f"sum({weekday_count}) AS by_weekend"),
            expr("sum(bit_count(day_mask)) AS n"),
        )
        .where(col("n") >= min_bookings)
    )
    return counts.join(rooms, "location").selectExpr(
        "location",
        "by_noon / n AS morning",
        "(by_evening - by_noon) / n AS afternoon",
        "(by_weekend - by_evening) / n AS evening",
        "(n - by_weekend) / n AS weekend",
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a zero-based k-means `cluster`, using min(`n_clusters`, distinct profiles) clusters."""
    profiles = materialize(profiles)
    centroids = _fit_centroids(profiles, n_clusters, seed)
    if not centroids:
        return profiles.withColumn("cluster", lit(0))
    while True:
        assigned = _with_nearest_centroid(profiles, centroids)
        farthest_expr = F.max(struct("distance", *_USAGE_PERIODS))
        farthest_by_cluster = dict(
            assigned.groupBy("cluster").agg(farthest_expr).collect()
        )
        max_distance, *farthest_profile = max(farthest_by_cluster.values())
        needs_centroid = len(farthest_by_cluster) < n_clusters and max_distance > 0
        if len(farthest_by_cluster) == len(centroids) and not needs_centroid:
            return assigned.drop("distance")
        # A centroid seeded from an actual profile keeps at least that room, so the loop ends quickly.
        centroids = [centroids[index] for index in sorted(farthest_by_cluster)] + [
            farthest_profile
        ] * needs_centroid


def _fit_centroids(profiles: DataFrame, n_clusters: int, seed: int) -> list[Centroid]:
    quantized = array(
        [rint(col(period) * SHARE_STEPS) / SHARE_STEPS for period in _USAGE_PERIODS]
    )
    points = profiles.groupBy(quantized.alias("shares")).count()
    # Fix the row order so that k-means initialization depends only on the seed.
    points = materialize(points.repartition(1).sortWithinPartitions("shares")).coalesce(
        1
    )
    if len(first_points := points.take(n_clusters + 1)) <= n_clusters:
        return [point.shares for point in first_points]
    kmeans = KMeans(
        k=n_clusters,
        initSteps=n_clusters,
        tol=0.1 / SHARE_STEPS,
        seed=seed,
        weightCol="count",
    )
    model = kmeans.fit(points.withColumn("features", array_to_vector("shares")))
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _with_nearest_centroid(
    profiles: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    """Add the index of the nearest centroid as `cluster`, and the squared `distance` to it."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({period} - {share!r}D, 2)"
            for period, share in zip(_USAGE_PERIODS, centroid)
        )
        for centroid in centroids
    )
    return profiles.selectExpr("*", f"array({distances_sql}) AS distances").selectExpr(
        *profiles.columns,
        "array_min(distances) AS distance",
        "int(array_position(distances, distance) - 1) AS cluster",
    )

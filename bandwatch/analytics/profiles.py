"""Climate profiles: k-means over each sensor's mean temperature and humidity.

Clusters are initialized from equal-sized temperature buckets. No iteration increases the
within-cluster sum of squares, so the result is deterministic and never worse than that initial
split, which random initialization cannot guarantee. Each iteration is a single aggregation that
returns one row per cluster.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from bandwatch.functions.bands import is_plausible
from bandwatch.operators.ordered import with_sum_before
from bandwatch.schemas import METRICS
from bandwatch.workspace import materialize

Centroids = dict[int, tuple[float, float]]

# Stop iterating when at most this fraction of sensors would change cluster.
CONVERGENCE_THRESHOLD = 0.01


def cluster_climate_profiles(
    readings: DataFrame, k: int = 4, min_readings: int = 10
) -> DataFrame:
    """Return the means and `profile` (0 to k - 1) of each sensor with enough plausible readings."""
    points = materialize(
        readings.filter(is_plausible(*METRICS) & col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            count("*").alias("n"),
            *(avg(m.name).alias(f"mean_{m.short}") for m in METRICS),
        )
        .filter(f"n >= {min_readings}")
        .repartitionByRange("mean_temp", "sensor_id")
        .withColumn("range", spark_partition_id()),
        "points",
    )
    n_sensors = points.count()
    profile = _fit_kmeans(points, n_sensors, k) if n_sensors else lit(0)
    return points.select("sensor_id", "mean_temp", "mean_hum", profile.alias("profile"))


def _fit_kmeans(points: DataFrame, n_sensors: int, k: int) -> Column:
    """Run k-means until few points would be reassigned and return the cluster assignment column."""
    ranked = with_sum_before(
        points, [], ["mean_temp", "sensor_id"], col("range"), lit(1)
    )
    bucket_size, remainder = divmod(n_sensors, k)
    boundaries = [
        bucket * bucket_size + min(bucket, remainder) for bucket in range(1, k)
    ]
    initial_assignment = sum(
        ((col("sum_before") >= boundary).cast("int") for boundary in boundaries), lit(0)
    )

    centroids = _extract_centroids(
        _collect_cluster_stats(ranked, initial_assignment, initial_assignment)
    )
    # The assignment that produced `centroids`; None initially and after reseeding an empty cluster.
    prev_assignment = None
    while True:
        assignment = _nearest_centroid(centroids)
        clusters = _collect_cluster_stats(
            points,
            assignment,
            assignment if prev_assignment is None else prev_assignment,
        )
        if (
            prev_assignment is not None
            and sum(c.moved for c in clusters) <= CONVERGENCE_THRESHOLD * n_sensors
        ):
            return prev_assignment
        centroids = _extract_centroids(clusters)
        prev_assignment = assignment
        empty_cluster_ids = sorted(set(range(k)) - centroids.keys())
        splittable = [
            cluster for cluster in clusters if cluster.lowest != cluster.highest
        ]
        if empty_cluster_ids and splittable:
            cluster_to_split = max(
                splittable, key=lambda cluster: (cluster.spread, cluster.profile)
            )
            centroids[empty_cluster_ids[0]], prev_assignment = (
                tuple(cluster_to_split.highest),
                None,
            )


def _collect_cluster_stats(
    points: DataFrame, assignment: Column, prev_assignment: Column
) -> list[Row]:
    return (
        points.withColumns({"profile": assignment, "previous": prev_assignment})
        .groupBy("profile")
        .agg(
            expr("struct(avg(mean_temp), avg(mean_hum)) AS centre"),
            expr("count_if(profile != previous) AS moved"),
            expr("count(*) * (var_pop(mean_temp) + var_pop(mean_hum)) AS spread"),
            expr("min(struct(mean_temp, mean_hum)) AS lowest"),
            expr("max(struct(mean_temp, mean_hum)) AS highest"),
        )
        .collect()
    )


def _extract_centroids(clusters: list[Row]) -> Centroids:
    return {cluster.profile: tuple(cluster.centre) for cluster in clusters}


def _nearest_centroid(centroids: Centroids) -> Column:
    def squared_distance(temp: float, hum: float) -> Column:
        return (col("mean_temp") - temp) ** 2 + (col("mean_hum") - hum) ** 2

    candidates = [
        struct(squared_distance(*centroid), lit(cluster_id).alias("profile"))
        for cluster_id, centroid in centroids.items()
    ]
    return array_min(array(*candidates))["profile"]

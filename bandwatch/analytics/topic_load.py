"""Topic and partition traffic statistics for capacity planning and choosing partition keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from bandwatch.functions.parsing import sensor_id
from bandwatch.functions.times import MINUTE, period_start, utc_date


def compute_peak_load(records: DataFrame) -> DataFrame:
    """Compute total traffic and the peak minute (earliest on ties) per topic and arrival date."""
    size_expr = "coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0)"
    return (
        records.groupBy("topic", period_start("arrived_at", MINUTE).alias("minute"))
        .agg(count("*").alias("n"), expr(f"sum({size_expr}) AS size"))
        .groupBy("topic", utc_date("minute").alias("arrival_date"))
        .agg(
            F.sum("n").alias("records"),
            F.sum("size").alias("bytes"),
            count("*").alias("active_minutes"),
            expr("min_by(minute, struct(-n, minute)) AS peak_minute"),
            F.max("n").alias("peak_records"),
        )
    )


def find_multi_partition_sensors(records: DataFrame) -> DataFrame:
    """Find sensors whose records span multiple partitions and may be consumed out of order.

    `home_partition` is the partition with the most records for the sensor. Ties go to the lowest
    partition number.
    """
    return (
        records.groupBy(
            "topic", sensor_id(col("record_key")).alias("id"), "partition_no"
        )
        .agg(count("*").alias("n"))
        .groupBy("topic", "id")
        .agg(
            count("*").alias("partitions"),
            expr("min_by(partition_no, struct(-n, partition_no)) AS home_partition"),
            F.sum("n").alias("records"),
            expr("sum(n) - max(n) AS records_elsewhere"),
        )
        .filter("id IS NOT NULL AND partitions > 1")
    )

"""Reports on alert topic logs from multiple sites.

Delivery is at least once, and each alert is published to two or three topics. Every report
therefore deduplicates alerts first, which also drops duplicates map-side, before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from bandwatch.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    period_start,
    plus_seconds,
    seconds_between,
    utc_date,
)
from bandwatch.operators.ordered import find_runs
from bandwatch.operators.quantiles import percentile_position, select_order_statistics
from bandwatch.operators.windows import ALERT_WINDOWS
from bandwatch.operators.wire import decode_combined_alerts, decode_alerts
from bandwatch.topics import COMBINED_ROUTE, ROUTES
from bandwatch.workspace import materialize


def find_incomplete_alerts(records: DataFrame) -> DataFrame:
    """Find alerts missing from the combined topic or from both per-metric topics."""
    return (
        decode_alerts(records, columns=["win_start", "code"])
        .filter("win_start IS NOT NULL AND code IS NOT NULL")
        .groupBy("site", "win_start", "code")
        .agg(
            *(bool_or(col("route") == route).alias(f"on_{route}") for route in ROUTES),
            F.min("arrived_at").alias("first_seen"),
        )
        .filter("NOT (on_output AND (on_temperature OR on_humidity))")
        .selectExpr(
            "site",
            "win_start",
            "code",
            "if(on_output, 'missing_split', 'missing_combined') AS problem",
            "on_temperature",
            "on_humidity",
            "first_seen",
        )
    )


def build_alert_episodes(records: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent alert windows into episodes per site and code."""
    window_length = ALERT_WINDOWS.length
    runs = find_runs(
        decode_combined_alerts(records).distinct(),
        keys=["site", "code"],
        order=["win_start"],
        block=period_number("win_start", HOUR),
        continues=lambda a, b: seconds_between(a.win_start, b.win_start)
        <= window_length,
    )
    return runs.select(
        "site",
        "code",
        col("first.win_start").alias("episode_start"),
        plus_seconds("last.win_start", window_length).alias("episode_end"),
        col("length").alias("windows"),
    )


def detect_flapping(
    records: DataFrame, lookback: int = 30 * MINUTE, min_onsets: int = 5
) -> DataFrame:
    """Find each site's codes that start at least `min_onsets` episodes within `lookback` seconds.

    Rolling counts are partitioned into time blocks. An onset near the end of a block is
    replicated to the next, so counts stay correct across the boundary.
    """
    block_seconds = max(lookback, DAY)
    onset_block = period_number("episode_start", block_seconds)
    last_block = period_number(plus_seconds("episode_start", lookback), block_seconds)
    lookback_window = (
        Window.partitionBy("site", "code", "block")
        .orderBy(unix_micros("episode_start"))
        .rangeBetween(1 - lookback * MICROS_PER_SECOND, 0)
    )
    return (
        build_alert_episodes(records)
        .withColumn("block", explode(sequence(onset_block, last_block)))
        .withColumn("load", count("*").over(lookback_window))
        .filter(col("block") == onset_block)
        .groupBy("site", "code")
        .agg(
            count("*").alias("onsets"),
            F.max("load").alias("peak_load"),
            expr("min_by(episode_start, struct(-load, episode_start)) AS peak_at"),
        )
        .filter(f"peak_load >= {min_onsets}")
    )


def detect_alert_storms(
    records: DataFrame,
    slot_seconds: int = 5 * MINUTE,
    min_share: float = 0.25,
    min_sites: int = 3,
) -> DataFrame:
    """Find time slots in which a large share of the sites that ever alerted started an episode."""
    onsets = materialize(
        build_alert_episodes(records)
        .groupBy(
            period_start("episode_start", slot_seconds).alias("slot_start"), "site"
        )
        .count(),
        "onsets",
    )
    total_sites = onsets.agg(count_distinct("site")).scalar()
    return (
        onsets.groupBy("slot_start")
        .agg(count("*").alias("sites"), F.sum("count").alias("onsets"))
        .withColumn("site_share", col("sites") / total_sites)
        .filter((col("sites") >= min_sites) & (col("site_share") >= min_share))
    )


def compute_code_overlap(records: DataFrame) -> DataFrame:
    """Compute the Jaccard index, per site, for pairs of codes that fire in the same windows.

    Windows are first aggregated by their set of codes, so pairs are generated once per set
    instead of once per window. Set size is bounded by the site's rule file, and every pair in a
    set appears in the result. Self-pairs provide each code's total window count.
    """
    pair_counts = (
        decode_combined_alerts(records)
        .groupBy("site", "win_start")
        .agg(sort_array(collect_set("code")).alias("codes"))
        .groupBy("site", "codes")
        .count()
        .selectExpr("*", "posexplode(codes) AS (i, code_a)")
        .selectExpr("*", "explode(slice(codes, i + 1, size(codes))) AS code_b")
        .groupBy("site", "code_a", "code_b")
        .agg(F.sum("count").alias("windows_both"))
    )
    return (
        pair_counts.selectExpr(
            "site",
            "code_a",
            "code_b",
            "max(windows_both) OVER (PARTITION BY site, code_a) AS windows_a",
            "max(windows_both) OVER (PARTITION BY site, code_b) AS windows_b",
            "windows_both",
        )
        .filter("code_a < code_b")
        .selectExpr(
            "*", "windows_both / (windows_a + windows_b - windows_both) AS jaccard"
        )
    )


def build_daily_report(records: DataFrame) -> DataFrame:
    """Count alerts and alerted windows by UTC date, site and code, with subtotals.

    Each alert also emits a null-code marker row for its window. After deduplication, both
    measures are simple counts at every grain.
    """
    grain = lit(["code", "site", "date", "total"])[bit_count(grouping_id())]
    alerted_windows = when(col("grain") == "code", col("alerts")).otherwise(
        col("windows")
    )
    return (
        decode_combined_alerts(records)
        .withColumn("code", explode(array("code", lit(None))))
        .distinct()
        .withColumns(
            {"alert_date": utc_date("win_start"), "is_alert": isnotnull("code")}
        )
        .rollup("alert_date", "site", "code")
        .agg(
            grain.alias("grain"),
            count_if("is_alert").alias("alerts"),
            count_if(~col("is_alert")).alias("windows"),
        )
        .filter("alerts > 0")
        .withColumn("alerted_windows", alerted_windows)
        .select("grain", "alert_date", "site", "code", "alerts", "alerted_windows")
    )


def compute_delivery_latency(records: DataFrame) -> DataFrame:
    """Compute exact alert latency percentiles (window end to first arrival) per site and route."""
    latencies = (
        decode_alerts(records, columns=["win_end", "code"])
        .filter("win_end IS NOT NULL AND code IS NOT NULL")
        .groupBy("site", "route", "win_end", "code")
        .agg(seconds_between("win_end", F.min("arrived_at")).alias("latency"))
    )
    positions = {
        "p50_seconds": percentile_position(50),
        "p95_seconds": percentile_position(95),
        "max_seconds": percentile_position(100),
    }
    percentiles = select_order_statistics(
        materialize(latencies, "latencies"), ["site", "route"], "latency", positions
    )
    return percentiles.withColumnRenamed("n", "alerts")


def find_replay_conflicts(records: DataFrame) -> DataFrame:
    """Return the first and last means of combined-topic alerts published with conflicting means.

    A job that restarts from the earliest offset also processes late readings, so its output may
    differ from what it published before.
    """
    alert_keys = ["site", "win_start", "code"]
    mean_cols = ["avg_temp", "avg_hum"]
    delivery = struct("arrived_at", "partition_no", "log_offset", *mean_cols)
    return (
        decode_alerts(records, [COMBINED_ROUTE], ["win_start", "code", *mean_cols])
        .filter("win_start IS NOT NULL AND code IS NOT NULL")
        .groupBy(*alert_keys)
        .agg(
            F.min(delivery).alias("first"),
            F.max(delivery).alias("last"),
            (F.min(struct(*mean_cols)) != F.max(struct(*mean_cols))).alias(
                "conflicting"
            ),
        )
        .filter("conflicting")
        .selectExpr(
            *alert_keys,
            *(
                f"{prefix}.{name} AS {prefix}_{name}"
                for prefix in ("first", "last")
                for name in mean_cols
            ),
            "first.arrived_at AS first_seen",
            "last.arrived_at AS last_seen",
        )
    )

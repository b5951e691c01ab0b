"""Rule authoring tools: validation, coverage gaps and thresholds derived from historical data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from bandwatch.functions.bands import is_active
from bandwatch.operators.lookup import join_lookup
from bandwatch.operators.quantiles import percentile_position, select_order_statistics
from bandwatch.operators.rules import (
    CELL_KEYS,
    group_bands_by_metric,
    index_bands,
    match_rules,
    normalize_rules,
)
from bandwatch.operators.windows import (
    ALERT_WINDOWS,
    get_latest_day_start,
    join_offset_windows,
)
from bandwatch.schemas import (
    BOUND_COLUMNS,
    HUMIDITY,
    METRICS,
    TEMPERATURE,
    UNUSED_BOUND,
    Metric,
)
from bandwatch.workspace import materialize

# Per-metric rule templates for `propose_bands`: (code, lower bound, upper bound, message).
# `low` and `high` name the columns that hold the bounds of the building's normal range.
PROPOSED_RULE_TEMPLATES = {
    TEMPERATURE: (
        (1, -101, "low", "Colder than usual for this building"),
        (2, "high", 101, "Warmer than usual for this building"),
    ),
    HUMIDITY: (
        (3, -1, "low", "Drier than usual for this building"),
        (4, "high", 101, "Damper than usual for this building"),
    ),
}


def check_rules(rules: DataFrame) -> DataFrame:
    """Report each rule's band status, whether its code is duplicated, and its overlap count."""
    rules = normalize_rules(rules).withColumn("bounds", struct(*BOUND_COLUMNS))
    return rules.join(_count_overlapping_rules(rules), "bounds", "left").select(
        col("id").alias("rule_id"),
        "code",
        *(_classify_band(metric).alias(f"{metric.name}_band") for metric in METRICS),
        (is_active(TEMPERATURE) | is_active(HUMIDITY)).alias("can_fire"),
        (count("code").over(Window.partitionBy("code")) > 1).alias("shared_code"),
        expr("coalesce(overlapped - 1, 0) AS overlapping_rules"),
    )


def _classify_band(metric: Metric) -> Column:
    min_is_null = isnull(metric.band_min)
    max_is_null = isnull(metric.band_max)
    return (
        when(min_is_null & max_is_null, "unused")
        .when(min_is_null | max_is_null, "one_bound")
        .when(is_active(metric), "active")
        .otherwise("empty")
    )


def _count_overlapping_rules(rules: DataFrame) -> DataFrame:
    """Count the rules overlapping each distinct `bounds` value, including rules with those bounds.

    Rules with identical bounds are pre-aggregated, and only bands that share an index cell are
    compared.
    """

    def bands_overlap(metric: Metric) -> Column:
        lower_bounds = [
            col(f"{side}.{metric.band_min}") for side in ("bounds", "other")
        ]
        upper_bounds = [
            col(f"{side}.{metric.band_max}") for side in ("bounds", "other")
        ]
        both_active = (lower_bounds[0] < upper_bounds[0]) & (
            lower_bounds[1] < upper_bounds[1]
        )
        return both_active & (greatest(*lower_bounds) < least(*upper_bounds))

    band_index = index_bands(rules.groupBy("bounds", *BOUND_COLUMNS).count())
    return (
        band_index.select(*CELL_KEYS, "bounds")
        .join(
            band_index.selectExpr(*CELL_KEYS, "bounds AS other", "count"),
            list(CELL_KEYS),
        )
        .filter(bands_overlap(TEMPERATURE) | bands_overlap(HUMIDITY))
        .select("bounds", "other", "count")
        .distinct()
        .groupBy("bounds")
        .agg(F.sum("count").alias("overlapped"))
    )


def _unpivot_metrics(means: DataFrame, key: str) -> DataFrame:
    """Unpivot window means into (`key`, `metric`, `mean_value`) rows, dropping null means."""
    metric_columns = [col(metric.mean).alias(metric.name) for metric in METRICS]
    return means.unpivot(key, metric_columns, "metric", "mean_value").filter(
        "mean_value IS NOT NULL"
    )


def find_coverage_gaps(means: DataFrame, rules: DataFrame) -> DataFrame:
    """Return window means outside all of their metric's bands, labeled by relative position."""
    position_expr = """CASE
        WHEN size(bands) = 0 THEN 'no_bands'
        WHEN exists(bands, band -> mean_value IN (band[0], band[1])) THEN 'on_bound'
        WHEN forall(bands, band -> mean_value < band[0]) THEN 'below_all'
        WHEN forall(bands, band -> mean_value > band[1]) THEN 'above_all'
        ELSE 'between_bands'
    END AS place"""
    return (
        join_lookup(
            _unpivot_metrics(means, "win_start"), group_bands_by_metric(rules), "metric"
        )
        .filter(
            "NOT exists(bands, band -> mean_value > band[0] AND mean_value < band[1])"
        )
        .selectExpr("win_start", "metric", "mean_value", position_expr)
    )


def sweep_thresholds(building_means: DataFrame) -> DataFrame:
    """Count building windows above, below or crossing above each integer threshold, per metric.

    Each window contributes to a range of thresholds. Identical ranges are aggregated before they
    are exploded, so the exploded row count does not grow with the input.
    """
    windows = join_offset_windows(
        building_means,
        ["building_id"],
        [m.mean for m in METRICS],
        before=-ALERT_WINDOWS.slide,
    )
    ranges = concat(*map(_threshold_ranges, METRICS))
    range_counts = (
        windows.select(inline(ranges))
        .filter("first <= last")
        .groupBy("metric", "tally", "first", "last")
        .count()
    )
    full_ranges = [
        _build_range_struct(m, None, lit(m.lowest), lit(m.highest)) for m in METRICS
    ]
    all_thresholds = windows.sparkSession.tvf.inline(array(*full_ranges))
    count_exprs = [
        zeroifnull(F.sum(when(col("tally") == name, col("count")))).alias(name)
        for name in ("windows_above", "windows_below", "onsets_above")
    ]
    return (
        range_counts.unionByName(all_thresholds, allowMissingColumns=True)
        .withColumn("threshold", explode(sequence("first", "last").cast("array<int>")))
        .groupBy("metric", "threshold")
        .agg(*count_exprs)
    )


def _threshold_ranges(metric: Metric) -> Column:
    """Return the range of `metric` thresholds that a window contributes to, for each counter."""
    mean = col(metric.mean)
    lowest = lit(metric.lowest)
    highest = lit(metric.highest)
    last_below_mean = when(mean > highest, highest).otherwise(ceil(mean) - 1)
    first_above_mean = when(mean < lowest, lowest).otherwise(floor(mean) + 1)
    first_onset_threshold = greatest(ceil(f"{metric.mean}_before"), lowest)
    return array(
        _build_range_struct(metric, "windows_above", lowest, last_below_mean),
        _build_range_struct(metric, "windows_below", first_above_mean, highest),
        _build_range_struct(
            metric, "onsets_above", first_onset_threshold, last_below_mean
        ),
    )


def _build_range_struct(
    metric: Metric, counter_name: str | None, first: Column, last: Column
) -> Column:
    return struct(
        lit(metric.name).alias("metric"),
        lit(counter_name).alias("tally"),
        first.alias("first"),
        last.alias("last"),
    )


def propose_bands(
    building_means: DataFrame, min_windows: int = 50, tail_pct: int = 5
) -> DataFrame:
    """Propose rules that alert on the bottom and top `tail_pct` percent of each building's means."""
    positions = {
        "low": percentile_position(tail_pct),
        "high": percentile_position(100 - tail_pct),
    }
    means = materialize(_unpivot_metrics(building_means, "building_id"), "means")
    normal_ranges = (
        select_order_statistics(
            means, ["building_id", "metric"], "mean_value", positions
        )
        .filter(f"n >= {min_windows}")
        .selectExpr(
            "building_id", "metric", "int(floor(low)) AS low", "int(ceil(high)) AS high"
        )
    )
    rule_exprs = [
        when(
            col("metric") == metric.name,
            array(*(_build_rule_struct(metric, *t) for t in templates)),
        )
        for metric, templates in PROPOSED_RULE_TEMPLATES.items()
    ]
    return normal_ranges.select("building_id", inline(coalesce(*rule_exprs)))


def _build_rule_struct(
    metric: Metric, code: int, lower: int | str, upper: int | str, message: str
) -> Column:
    """Build a single-band rule struct. Each bound is an integer literal or a column name."""
    bounds = dict.fromkeys(BOUND_COLUMNS, UNUSED_BOUND)
    bounds |= {metric.band_min: lower, metric.band_max: upper}
    return struct(
        lit(code).alias("code"),
        *(expr(str(bound)).alias(name) for name, bound in bounds.items()),
        lit(message).alias("message"),
    )


def evaluate_proposed_bands(building_means: DataFrame) -> DataFrame:
    """Compute the alert rate of proposed bands per building and code, holding out the last day.

    Bands are fitted on the earlier days. An alert rate far above the tail percentage means that
    the building's history is too short or too volatile to derive bands from.
    """
    means = materialize(building_means, "means")
    is_holdout = unix_seconds("win_start") >= get_latest_day_start(means)
    rules = materialize(
        propose_bands(means.filter(~is_holdout)).drop("message"), "proposals"
    )
    keys = ["building_id", "code"]
    matches = match_rules(means.filter(is_holdout), rules, on=["building_id"])
    alert_counts = matches.groupBy(*keys).agg(count("*").alias("alerts"))
    window_counts = (
        means.filter(is_holdout).groupBy("building_id").agg(count("*").alias("windows"))
    )
    return (
        rules.select(*keys)
        .join(window_counts, "building_id")
        .join(alert_counts, keys, "left")
        .fillna(0, ["alerts"])
        .withColumn("alert_share", col("alerts") / col("windows"))
    )

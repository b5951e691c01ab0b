"""One-minute-ahead forecasts per building. Models train on earlier days and score the last day."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)

from bandwatch.functions.bands import is_plausible
from bandwatch.functions.means import rounded_ratio
from bandwatch.functions.times import MINUTE, seconds_between
from bandwatch.operators.lookup import join_lookup
from bandwatch.operators.register import (
    compute_building_means,
    aggregate_building_panes,
)
from bandwatch.operators.rules import group_bands_by_metric
from bandwatch.operators.windows import (
    ALERT_WINDOWS,
    assign_windows,
    get_latest_day_start,
    join_offset_windows,
)
from bandwatch.schemas import TEMPERATURE
from bandwatch.workspace import materialize

FORECAST_HORIZON_SECONDS = MINUTE


def forecast_temperature(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the actual next-minute mean and its linear forecast for the last day's windows."""
    means = compute_building_means(readings.filter(is_plausible(TEMPERATURE)), sensors)
    with_lag_lead = join_offset_windows(
        means,
        ["building_id"],
        ["avg_temp"],
        before=-FORECAST_HORIZON_SECONDS,
        next=FORECAST_HORIZON_SECONDS,
    )
    examples = materialize(with_lag_lead.dropna(), "examples")
    is_holdout = unix_seconds("win_start") >= get_latest_day_start(examples)
    forecast = _fit_least_squares(examples.filter(~is_holdout))
    return examples.filter(is_holdout).select(
        "building_id",
        "win_start",
        "avg_temp",
        col("avg_temp_next").alias("actual_next"),
        forecast.alias("predicted_next"),
    )


def _fit_least_squares(examples: DataFrame) -> Column:
    """Fit least squares on the current and lagged means and return the prediction column.

    Falls back to the current mean if there is no unique solution. Means are multiples of 0.01, so
    the normal equations are summed and solved exactly and the singularity check needs no tolerance.
    """
    current, lagged, target = map(col, ["avg_temp", "avg_temp_before", "avg_temp_next"])
    x, z, y = (
        F.round(mean * 100).cast("decimal(5,0)") for mean in (current, lagged, target)
    )

    def scaled_cov(a: Column, b: Column) -> Column:
        return zeroifnull(count("*") * F.sum(a * b) - F.sum(a) * F.sum(b))

    covariances, means = examples.agg(
        array(
            scaled_cov(x, x),
            scaled_cov(z, z),
            scaled_cov(x, z),
            scaled_cov(x, y),
            scaled_cov(z, y),
        ),
        array(avg(current), avg(lagged), avg(target)),
    ).first()
    xx, zz, xz, xy, zy = map(int, covariances)
    determinant = xx * zz - xz * xz
    if determinant == 0:
        return current
    mean_current, mean_lagged, mean_target = means
    return (
        mean_target
        + (xy * zz - zy * xz) / determinant * (current - mean_current)
        + (zy * xx - xy * xz) / determinant * (lagged - mean_lagged)
    )


def predict_onset_risk(
    readings: DataFrame, sensors: DataFrame, rules: DataFrame
) -> DataFrame:
    """Predict next-minute temperature alert probability for the last day's non-alerting windows.

    Uses logistic regression on three features: the window mean's distance to the nearest band,
    the same distance for the mean of the window's second half, and the standard deviation.
    """
    examples = materialize(_build_onset_examples(readings, sensors, rules), "examples")
    start = unix_seconds("win_start")
    cutoff = get_latest_day_start(examples)
    # Avoid leakage: exclude labels that are only known after the first scored window has ended.
    risk = _fit_logistic_regression(
        examples.filter(start + FORECAST_HORIZON_SECONDS <= cutoff)
    )
    return examples.filter(start >= cutoff).select(
        "building_id", "win_start", "avg_temp", "alerted_next", risk.alias("risk")
    )


def _build_onset_examples(
    readings: DataFrame, sensors: DataFrame, rules: DataFrame
) -> DataFrame:
    in_latest_half = seconds_between("win_start", "event_time") >= ALERT_WINDOWS.slide
    sum_of_squares = expr("sum(temperature * temperature) AS squares")
    variance = expr("squares / n_temp - pow(sum_temp / n_temp, 2)")
    window_stats = (
        assign_windows(
            aggregate_building_panes(
                readings.filter(is_plausible(TEMPERATURE)), sensors, sum_of_squares
            )
        )
        .groupBy("building_id", "win_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("sum_temp", "n_temp", "squares")),
            F.sum(when(in_latest_half, col("sum_temp"))).alias("sum_latest"),
            F.sum(when(in_latest_half, col("n_temp"))).alias("n_latest"),
        )
        .withColumns(
            {
                "avg_temp": rounded_ratio("sum_temp", "n_temp"),
                "latest": col("sum_latest") / col("n_latest"),
                "scatter": sqrt(greatest(variance, lit(0))),
            }
        )
    )
    with_lead = (
        join_offset_windows(
            window_stats,
            ["building_id"],
            ["avg_temp", "latest", "scatter"],
            next=FORECAST_HORIZON_SECONDS,
        )
        .filter("avg_temp_next IS NOT NULL")
        .withColumn("metric", lit(TEMPERATURE.name))
    )
    band_distance = _distance_to_nearest_band(col("avg_temp"))
    latest_mean = coalesce("latest", "avg_temp")
    features = [
        band_distance,
        greatest(_distance_to_nearest_band(latest_mean), lit(0)),
        col("scatter"),
    ]
    return (
        join_lookup(with_lead, group_bands_by_metric(rules), "metric")
        .filter(band_distance >= 0)
        .select(
            "building_id",
            "win_start",
            "avg_temp",
            (_distance_to_nearest_band(col("avg_temp_next")) < 0).alias("alerted_next"),
            array(*map(log1p, features)).alias("features"),
        )
    )


def _distance_to_nearest_band(value: Column) -> Column:
    """Return the signed distance to the nearest of a row's `bands`, negative inside a band.

    The distance is capped, so it stays finite when there are no bands.
    """
    distances = transform(
        "bands", lambda band: greatest(band[0] - value, value - band[1])
    )
    return least(array_min(distances), lit(TEMPERATURE.highest - TEMPERATURE.lowest))


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the predicted probability of `alerted_next`.

    Falls back to a smoothed base rate if the training data does not contain both classes.
    """
    n_examples, n_positives = examples.selectExpr(
        "count(*)", "count_if(alerted_next)"
    ).first()
    if n_positives in (0, n_examples):
        return lit((n_positives + 1) / (n_examples + 2))
    training_data = examples.select(
        array_to_vector(col("features")).alias("features"),
        col("alerted_next").cast("double").alias("label"),
    )
    # Regularization acts as a fixed prior: it stabilizes small samples and weakens as data grows.
    model = LogisticRegression(regParam=1 / n_examples, tol=1e-4).fit(training_data)
    weighted_features = (
        float(w) * col("features")[i] for i, w in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(weighted_features, lit(model.intercept))))

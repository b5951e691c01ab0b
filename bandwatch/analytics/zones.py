"""Cluster each building's sensors into zones by the correlation of their hourly temperatures.

Each pair of sensors is compared over its overlapping hours, so no pair can be pruned in advance.
To avoid materializing pairs as rows, a building's sensors are split into tiles of bounded size.
A task correlates two tiles by matrix multiplication and emits one edge per sensor, which is enough
to preserve connectivity. Each sensor's series is collected into a single row before it is
replicated to its tile pairs.
"""

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr, struct

import bandwatch
from bandwatch.operators.components import connected_components, label_components
from bandwatch.operators.lookup import join_lookup
from bandwatch.operators.register import compute_hourly_sensor_means
from bandwatch.workspace import materialize

SENSORS_PER_TILE = 512

# Variance below this fraction of the sum of squares is rounding error, so the series is constant.
_VARIANCE_EPSILON = 1e-12


def cluster_climate_zones(
    readings: DataFrame,
    sensors: DataFrame,
    min_hours: int = 8,
    min_correlation: float = 0.97,
    tile_sensors: int = SENSORS_PER_TILE,
) -> DataFrame:
    """Assign each sensor to a zone, defined as a connected component of highly correlated sensors.

    The zone ID is the smallest sensor ID in the component.
    """
    # Pickle this module's helpers by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(bandwatch)
    series = (
        compute_hourly_sensor_means(readings, sensors)
        .groupBy("building_id", "sensor_id")
        .agg(collect_list(struct("hour", "value")).alias("cells"))
        .selectExpr(
            "building_id", "sensor_id", "cells.hour AS hours", "cells.value AS means"
        )
    )
    series = materialize(series, "series")
    tile_counts = series.groupBy("building_id").agg(
        expr(f"int(ceil(count(*) / {tile_sensors})) AS tiles")
    )
    replicated_series = (
        join_lookup(series, materialize(tile_counts, "tile-counts"), "building_id")
        .selectExpr("*", "pmod(hash(sensor_id), tiles) AS tile")
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS partner")
        .selectExpr(
            "*", "least(tile, partner) AS left", "greatest(tile, partner) AS right"
        )
        .drop("tiles", "partner")
    )
    edges = replicated_series.groupBy("building_id", "left", "right").applyInPandas(
        lambda tile_pair: _build_spanning_edges(tile_pair, min_hours, min_correlation),
        "node BIGINT, other BIGINT",
    )
    zones = materialize(
        connected_components(edges).toDF("sensor_id", "zone_id"), "zones"
    )
    zone_sizes = zones.groupBy("zone_id").agg(count("*").alias("zone_size"))
    return (
        join_lookup(zones, materialize(zone_sizes, "zone-sizes"), "zone_id")
        .join(series, "sensor_id")
        .select("sensor_id", "building_id", "zone_id", "zone_size")
    )


def _build_spanning_edges(
    tile_pair: pd.DataFrame, min_hours: int, min_correlation: float
) -> pd.DataFrame:
    """Build an edge from each sensor in a tile pair to the smallest sensor ID in its component."""
    tile_pair = tile_pair.sort_values("sensor_id")
    sensor_ids = tile_pair["sensor_id"].to_numpy()
    rows = np.repeat(np.arange(len(sensor_ids)), tile_pair["hours"].map(len))
    hours, columns = np.unique(
        np.concatenate(tile_pair["hours"].tolist()), return_inverse=True
    )
    series = np.full((len(sensor_ids), len(hours)), np.nan)
    series[rows, columns] = np.concatenate(tile_pair["means"].tolist())
    left = np.flatnonzero(tile_pair["tile"] == tile_pair["left"])
    right = np.flatnonzero(tile_pair["tile"] == tile_pair["right"])

    left_matches, right_matches = np.nonzero(
        _compute_correlation_mask(
            series[left], series[right], min_hours, min_correlation
        )
    )
    roots = label_components(len(sensor_ids), left[left_matches], right[right_matches])
    # A tile paired with itself emits every sensor, so that isolated sensors are not dropped.
    should_emit = (roots != np.arange(len(sensor_ids))) | np.array_equal(left, right)
    return pd.DataFrame(
        {"node": sensor_ids[should_emit], "other": sensor_ids[roots[should_emit]]}
    )


def _compute_correlation_mask(
    a: np.ndarray, b: np.ndarray, min_hours: int, min_correlation: float
) -> np.ndarray:
    """Return a mask of highly correlated row pairs of `a` and `b`, over pairwise-complete hours."""
    valid_a = np.isfinite(a).astype(float)
    valid_b = np.isfinite(b).astype(float)
    a = np.nan_to_num(a - np.nanmean(a, axis=1, keepdims=True))
    b = np.nan_to_num(b - np.nanmean(b, axis=1, keepdims=True))
    n = valid_a @ valid_b.T
    sum_a, sum_b = a @ valid_b.T, valid_a @ b.T
    squares_a = n * (a**2 @ valid_b.T)
    squares_b = n * (valid_a @ (b**2).T)
    scaled_var_a = squares_a - sum_a**2
    scaled_var_b = squares_b - sum_b**2
    has_variance = (scaled_var_a > _VARIANCE_EPSILON * squares_a) & (
        scaled_var_b > _VARIANCE_EPSILON * squares_b
    )
    scaled_cov = n * (a @ b.T) - sum_a * sum_b
    is_correlated = scaled_cov >= min_correlation * np.sqrt(
        np.abs(scaled_var_a * scaled_var_b)
    )
    return (n >= min_hours) & has_variance & is_correlated

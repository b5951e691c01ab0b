"""Change point detection for an hourly series using optimal partitioning (Jackson et al., 2005).

A series has one value per hour regardless of the number of sensors, so it fits in a single task.
"""

from itertools import pairwise

import numpy as np
import pandas as pd

# Errors in adjacent hours are correlated, so apply a minimum noise level even to smooth series.
NOISE_FLOOR = 1.5
# Minimum number of hourly observations in a segment.
MIN_HOURS = 5

_OUTPUT_COLUMNS = (
    "hour level_before level_after shift score hours_before hours_after first_hour last_hour"
).split()


def detect_change_points(
    levels: pd.Series, min_segment_hours: int, min_shift: float, min_score: float
) -> pd.DataFrame:
    """Detect abrupt shifts between stable segments of `levels`, which is indexed by sorted hours.

    Each hour is weighted by the inverse of its local variance, so dense, low-noise history can
    serve as the baseline for sparse, noisy recent data.
    """
    hours = levels.index.to_numpy()
    values = levels.to_numpy() - _fit_daily_cycle(levels)
    # The mean absolute difference of two normally distributed values is 1.13 standard deviations.
    raw_noise = pd.Series(values).diff().abs() / 1.13
    noise = np.fmax(
        raw_noise.rolling(25, center=True, min_periods=1).mean().to_numpy(), NOISE_FLOOR
    )
    # A rolling median tracks level shifts but not shorter transients, which get down-weighted.
    baseline = (
        _centered_rolling_window(pd.Series(values), hours, min_segment_hours)
        .median()
        .to_numpy()
    )
    weights = np.where(np.abs(values - baseline) > 2.5 * noise, 0.01, 1) / noise**2

    def segment_mean(start: int, stop: int) -> float:
        return np.average(values[start:stop], weights=weights[start:stop])

    change_points = []
    boundaries = _find_segment_boundaries(
        hours, values, weights, min_segment_hours, penalty=min_score**2
    )
    for (start, split), (_, stop) in pairwise(pairwise(boundaries)):
        level_before = segment_mean(start, split)
        level_after = segment_mean(split, stop)
        shift = level_after - level_before
        score = abs(shift) / np.sqrt(
            1 / weights[start:split].sum() + 1 / weights[split:stop].sum()
        )
        # Drift or a transient can also cause a split, but barely changes the median across it.
        radius = 2 * min_segment_hours
        local_shift = np.median(values[split : split + radius]) - np.median(
            values[max(0, split - radius) : split]
        )
        if min(abs(shift), local_shift * np.sign(shift)) >= max(
            min_shift, abs(shift) / 2
        ):
            extent = split - start, stop - split, hours[start], hours[stop - 1]
            change_points.append(
                (hours[split], level_before, level_after, shift, score, *extent)
            )
    return pd.DataFrame(change_points, columns=_OUTPUT_COLUMNS)


def _centered_rolling_window(
    values: pd.Series, hours: np.ndarray, radius: int
) -> pd.api.typing.Rolling:
    """Return a rolling window that extends `radius` hours on either side.

    Hours are encoded as seconds so that the timedelta index can span centuries.
    """
    return values.set_axis(pd.to_timedelta(hours, "s")).rolling(
        f"{2 * radius + 1}s", center=True
    )


def _fit_daily_cycle(levels: pd.Series) -> np.ndarray:
    """Estimate daily seasonality by fitting a 24-hour sinusoid to the lagged differences."""
    angle = levels.index.to_numpy() * (2 * np.pi / 24)
    basis = np.column_stack([np.sin(angle), np.cos(angle)])
    lag = min(6, len(levels))
    basis_diffs = basis[lag:] - basis[:-lag]
    level_diffs = levels.to_numpy()[lag:] - levels.to_numpy()[:-lag]
    return basis @ np.linalg.solve(
        basis_diffs.T @ basis_diffs + 24 * np.eye(2), basis_diffs.T @ level_diffs
    )


def _find_segment_boundaries(
    hours: np.ndarray,
    values: np.ndarray,
    weights: np.ndarray,
    min_segment_hours: int,
    penalty: float,
) -> list[int]:
    """Find the boundaries that minimize weighted squared error plus `penalty` per segment."""
    cum_weights, cum_sums = (
        np.r_[0, np.cumsum(x)] for x in (weights, weights * values)
    )
    costs = np.r_[0, np.full(len(values), np.inf)]
    starts = np.zeros(len(values) + 1, int)
    for stop in range(MIN_HOURS, len(values) + 1):
        start_limit = np.searchsorted(
            hours, hours[stop - 1] + 1 - min_segment_hours, "right"
        )
        if n := min(start_limit, stop - MIN_HOURS + 1):
            candidate_costs = costs[:n] - (cum_sums[stop] - cum_sums[:n]) ** 2 / (
                cum_weights[stop] - cum_weights[:n]
            )
            starts[stop], costs[stop] = (
                candidate_costs.argmin(),
                candidate_costs.min() + penalty,
            )
    boundaries = [len(values)]
    while boundaries[-1]:
        boundaries.append(starts[boundaries[-1]])
    return boundaries[::-1]

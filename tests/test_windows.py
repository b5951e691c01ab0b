"""Tests for sliding windows, exact mean rounding and backfills."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from bandwatch import schemas
from bandwatch.analytics.alert_history import backfill
from bandwatch.functions.means import rounded_ratio
from bandwatch.operators.windows import SlidingWindowSpec, compute_window_means
from tests.building import (
    at,
    collect_multiset,
    make_df,
    from_epoch_seconds,
    collect_rows,
)

DAY = 86_400


def rounded_mean(total: int, count: int) -> float:
    return float((Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_ties_round_away_from_zero(spark):
    pairs = [
        (total, count) for count in (8, 40, 200, 1000) for total in range(-210, 210)
    ]
    pairs += [(2**62, 2**33), (-(2**62), 3 * 2**31)]
    ratios = make_df(spark, pairs, "total BIGINT, n BIGINT").select(
        "*", rounded_ratio("total", "n")
    )
    assert set(collect_rows(ratios)) == {(*pair, rounded_mean(*pair)) for pair in pairs}


@pytest.mark.parametrize(
    "length, slide", [(60, 30), (60, 60), (50, 30), (3600, 30), (100, 15)]
)
def test_window_means_match_python_reference(spark, length, slide):
    rng = random.Random(3)
    samples = [
        (rng.randrange(-800, 800) / 2, rng.choice([None, -7, 0, 41]))
        for _ in range(200)
    ]
    rows = [(None, t, None, from_epoch_seconds(second)) for second, t in samples] + [
        (1, 99, 99, None)
    ]

    values_by_window = defaultdict(list)
    for start in range(-4500 // slide * slide, 500, slide):
        values_by_window[start] += [
            t for second, t in samples if start <= second < start + length
        ]
    expected = set()
    for start, values in values_by_window.items():
        non_null = [t for t in values if t is not None]
        mean = rounded_mean(sum(non_null), len(non_null)) if non_null else None
        if values:
            expected.add(
                (
                    from_epoch_seconds(start),
                    from_epoch_seconds(start + length),
                    mean,
                    None,
                    len(values),
                )
            )

    means = compute_window_means(
        make_df(spark, rows, schemas.READINGS_SCHEMA),
        windows=SlidingWindowSpec(length, slide),
    )
    assert set(collect_rows(means)) == expected


@pytest.mark.parametrize("length, slide", [(60, 0), (30, 60)])
def test_window_spec_rejects_invalid_slide(length, slide):
    with pytest.raises(ValueError):
        SlidingWindowSpec(length, slide)


def test_backfill_overwrites_only_dates_in_input(spark, tmp_path):
    rules = make_df(spark, [(1, -999, -999, 0, 30, 7, "cold")], schemas.RULES_SCHEMA)

    def run_backfill(temperature_by_day: dict[int, int]):
        rows = [
            (1, t, 50, at(day * DAY + 100)) for day, t in temperature_by_day.items()
        ]
        table = backfill(
            make_df(spark, rows, schemas.READINGS_SCHEMA),
            rules,
            str(tmp_path / "alerts"),
        )
        alerts = collect_multiset(table, "alert_date", "avg_temp")
        return {(date.day, mean): n for (date, mean), n in alerts.items()}

    initial_counts = {(1, 10.0): 2, (2, 11.0): 2, (3, 12.0): 2}
    assert run_backfill({0: 10, 1: 11, 2: 12}) == initial_counts
    assert run_backfill({0: 10, 1: 11, 2: 12}) == initial_counts
    assert run_backfill({1: 20, 2: 50}) == {(1, 10.0): 2, (2, 20.0): 2}


def test_single_date_backfill_preserves_adjacent_dates(spark, tmp_path):
    seconds = [
        day * 86_400 + second for day in (1, 2) for second in (-3_600, -10, 10, 3_600)
    ]
    readings = make_df(
        spark,
        [(1, i, 50, at(s)) for i, s in enumerate(seconds)],
        schemas.READINGS_SCHEMA,
    )

    def run_backfill(code: int, dates=None) -> set:
        rules = make_df(
            spark, [(1, None, None, -50, 50, code, "any")], schemas.RULES_SCHEMA
        )
        table = backfill(readings, rules, str(tmp_path / "alerts"), dates)
        return set(collect_rows(table, "win_start", "avg_temp", "code"))

    before = run_backfill(1)
    target_date = at(86_400).date()
    expected = {
        (start, mean, 2 if start.date() == target_date else 1)
        for start, mean, _ in before
    }
    assert run_backfill(2, (target_date, target_date)) == expected

"""Boundary tests for rule authoring reports, with hand-computed expected results."""

import pytest

from bandwatch import schemas
from bandwatch.analytics import rule_design, rule_revisions
from tests.building import at, make_df, collect_rows

DAY = 86_400
MEANS_SCHEMA = "building_id LONG, win_start TIMESTAMP, win_end TIMESTAMP, avg_temp DOUBLE, avg_hum DOUBLE"


@pytest.fixture
def means(spark):
    """Return a factory for one building's consecutive window means, with null humidity."""

    def make_means(temperatures, start_second: int = 0):
        window_starts = range(start_second, start_second + DAY, 30)
        return make_df(
            spark,
            [
                (1, at(s), at(s + 60), float(t), None)
                for s, t in zip(window_starts, temperatures)
            ],
            MEANS_SCHEMA,
        )

    return make_means


@pytest.fixture
def revisions(spark):
    """Return three rule revisions; 2 and 3 both take effect at the end of the second window."""
    rows = [
        (1, at(60), "header\n1,,,0,50,10,a"),
        (2, at(90), "header\n1,,,0,20,20,b\n2,,,0,20,20,b\n3,,,90,99,21,c"),
        (3, at(90), "header\n1,,,10,30,20,d"),
    ]
    return make_df(spark, rows, schemas.RULE_FILES_SCHEMA)


def test_adjacent_bands_do_not_overlap(spark):
    rules = [
        (1, -999, -999, 0, 10, 7, ""),
        (2, -999, 50, 10, 20, 7, ""),
        (3, 50, 50, 19, 30, None, ""),
        (4, None, None, 15, 5, None, ""),
    ]
    assert sorted(
        collect_rows(
            rule_design.check_rules(make_df(spark, rules, schemas.RULES_SCHEMA))
        )
    ) == [
        (1, 7, "active", "unused", True, True, 0),
        (2, 7, "active", "one_bound", True, True, 1),
        (3, None, "active", "empty", True, False, 1),
        (4, None, "empty", "unused", False, False, 0),
    ]


def test_mean_on_band_boundary_is_a_coverage_gap(spark, means):
    rules = make_df(
        spark,
        [(1, None, None, 0, 10, 1, ""), (2, None, None, 20, 30, 2, "")],
        schemas.RULES_SCHEMA,
    )
    gaps = rule_design.find_coverage_gaps(means([-0.01, 0, 0.01, 10, 15, 30.01]), rules)
    assert sorted(collect_rows(gaps, "mean_value", "place")) == [
        (-0.01, "below_all"),
        (0, "on_bound"),
        (10, "on_bound"),
        (15, "between_bands"),
        (30.01, "above_all"),
    ]


def test_mean_equal_to_threshold_is_neither_above_nor_below(means):
    sweep = rule_design.sweep_thresholds(means([20.5, 20, 21, 21]))
    filtered = sweep.filter(
        "metric = 'temperature' AND threshold BETWEEN 19 AND 21"
    ).drop("metric")
    assert sorted(collect_rows(filtered)) == [
        (19, 4, 0, 1),
        (20, 3, 0, 2),
        (21, 0, 2, 0),
    ]


def test_band_proposal_requires_at_least_fifty_windows(means):
    temperatures = [n + 0.5 for n in range(50)]
    columns = "code", "temperature_min", "temperature_max"
    proposed = rule_design.propose_bands(means(temperatures))
    assert collect_rows(proposed, *columns) == [(1, -101, 2), (2, 48, 101)]
    assert rule_design.propose_bands(means(temperatures[1:])).isEmpty()


def test_proposed_bands_are_evaluated_on_held_out_day(means):
    history = means(n + 0.5 for n in range(50)).union(
        means([2, 48, 48.01, 90], start_second=DAY)
    )
    evaluation = rule_design.evaluate_proposed_bands(history)
    alert_rates = sorted(
        collect_rows(evaluation, "code", "windows", "alerts", "alert_share")
    )
    assert alert_rates == [(1, 4, 0, 0), (2, 4, 2, 0.5)]


def test_backtest_counts_duplicate_rules_and_includes_codes_without_alerts(
    means, revisions
):
    assert sorted(
        collect_rows(rule_revisions.backtest_revisions(means([10, 15, 20]), revisions))
    ) == [
        (1, 10, 3, 3, at(0), at(60)),
        (2, 20, 4, 2, at(0), at(30)),
        (2, 21, 0, 0, None, None),
        (3, 20, 2, 2, at(30), at(60)),
    ]


def test_revision_applies_to_window_ending_at_its_effective_time(means, revisions):
    alerts = rule_revisions.generate_point_in_time_alerts(
        means([15, 15, 15], start_second=-30), revisions
    )
    assert sorted(collect_rows(alerts, "win_end", "revision", "message")) == [
        (at(60), 1, "a"),
        (at(90), 3, "d"),
    ]


def test_rule_change_affects_only_means_between_old_and_new_bounds(means, revisions):
    impact = rule_revisions.compute_change_impact(means([0, 10, 15, 20, 30]), revisions)
    assert sorted(collect_rows(impact, "avg_temp", "code", "change_kind")) == [
        (10, 20, "removed"),
        (20, 20, "added"),
    ]

"""Tests for reading and writing rule files and matching window means against rules."""

import random
from collections import Counter
from pathlib import Path

import pytest

from bandwatch import schemas
from bandwatch.operators.alerts import route_alerts
from bandwatch.operators.rules import match_rules, cross_join_rules
from bandwatch.sources.rule_files import parse_revisions, read_rules, write_rules
from tests.building import at, collect_multiset, make_df, collect_rows

MEANS_SCHEMA = "win_start TIMESTAMP, win_end TIMESTAMP, avg_temp DOUBLE, avg_hum DOUBLE"
BUILDING_MEANS_SCHEMA = "building_id BIGINT, avg_temp DOUBLE, avg_hum DOUBLE"

RULES = [
    (1, 0, 40, -999, -999, 101, "dry"),
    (2, 60, 100, -999, -999, 102, "wet"),
    (3, -999, -999, -30, 30, 103, "cold"),
    (4, -999, -999, 40, 100, 104, "hot"),
]

# A synthetic rule file with typical manual editing errors.
EDITED_FILE = (
    "\n  \nany,header\r\n"
    '1,0,40,-999,-999,101,"dry, ""very"" dry"\r\n'
    "\r\n"
    "-999,n/a,12.5,+3, 4,-999, Süd \\ ,extra\n"
    '"5",2147483648,,"",7\n'
    f"6{',' * 30_000}\n"
    '7,,,1,2,3,"cold\rroom"\n'
    "8,,,1,2,3,note\r9,,,1,2,3,no rule\n"
    "# a remark"
)
EDITED_RULES = [
    (1, 0, 40, None, None, 101, 'dry, "very" dry'),
    (-999, None, None, 3, None, -999, " Süd \\ "),
    (5, None, None, None, 7, None, None),
    (6, None, None, None, None, None, None),
    (7, None, None, 1, 2, 3, "cold\rroom"),
    (8, None, None, 1, 2, 3, "note\r9"),
    (None,) * 7,
]


def make_means_df(spark, pairs):
    return make_df(
        spark,
        [(at(30 * i), at(30 * i + 60), *p) for i, p in enumerate(pairs)],
        MEANS_SCHEMA,
    )


def test_bands_are_alert_ranges_with_exclusive_bounds(spark):
    codes_by_means = {
        (35.0, 50.0): [],
        (25.0, 30.0): [101, 103],
        (45.0, 70.0): [102, 104],
        (30.0, 40.0): [],
        (40.0, 60.0): [],
        (-30.0, 0.0): [],
        (100.0, 100.0): [],
        (-50.0, 50.0): [],
        (29.99, 60.01): [102, 103],
        (None, 30.0): [101],
        (None, None): [],
    }
    matches = match_rules(
        make_means_df(spark, codes_by_means),
        make_df(spark, RULES, schemas.RULES_SCHEMA),
    )
    expected = Counter(
        (*means, code) for means, codes in codes_by_means.items() for code in codes
    )
    assert collect_multiset(matches, "avg_temp", "avg_hum", "code") == expected


def test_routes_alerts_to_output_and_matching_metric_topics(spark):
    rules = [
        (5, 45, 55, 30, 40, 201, "both bands hit"),
        (6, 45, 55, 80, 90, 202, "one band hits"),
        (6, 45, 55, 80, 90, 202, "one band hits"),
        (7, -999, -999, 30, -999, 203, "one bound only"),
        (8, -999, -999, -999, -999, 204, "no bounds"),
        (9, 55, 45, -999, -999, 205, "backwards"),
    ]
    means = make_means_df(spark, [(35.0, 50.0)])
    alerts = route_alerts(means, make_df(spark, rules, schemas.RULES_SCHEMA), "lab")
    assert collect_multiset(alerts, "topic", "code") == {
        ("lab_output_alerts", 201): 1,
        ("lab_temperature_alerts", 201): 1,
        ("lab_humidity_alerts", 201): 1,
        ("lab_output_alerts", 202): 2,
        ("lab_humidity_alerts", 202): 2,
    }


@pytest.mark.parametrize("broadcast", [True, False])
def test_rule_matching_agrees_with_brute_force(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(2)
    bounds = [None, -999, -(2**31), 2**31 - 1, -1000, 1000, *range(-140, 140, 4)]
    rules = [(i, *rng.choices(bounds, k=4), i, "") for i in range(80)]
    values = [None, -999.0, -1e9, 1e9, *(v / 2 for v in range(-300, 300))]
    pairs = [tuple(rng.choices(values, k=2)) for _ in range(300)]

    def is_in_band(value, low, high):
        return (
            None not in (value, low, high)
            and -999 not in (low, high)
            and low < value < high
        )

    expected_rows = Counter(
        (t, h, code, is_in_band(t, t_min, t_max) or is_in_band(h, h_min, h_max))
        for t, h in pairs
        for _, h_min, h_max, t_min, t_max, code, _ in rules
    )
    means_df = make_means_df(spark, pairs)
    rules_df = make_df(spark, rules, schemas.RULES_SCHEMA)
    assert (
        collect_multiset(
            cross_join_rules(means_df, rules_df),
            "avg_temp",
            "avg_hum",
            "code",
            "any_hit",
        )
        == expected_rows
    )
    expected_matches = {row[:3]: n for row, n in expected_rows.items() if row[3]}
    assert (
        collect_multiset(match_rules(means_df, rules_df), "avg_temp", "avg_hum", "code")
        == expected_matches
    )


def test_building_rules_match_only_means_with_same_building_id(spark):
    means = make_df(
        spark,
        [(3, 5.0, 70.0), (4, 5.0, 70.0), (None, 5.0, 70.0)],
        BUILDING_MEANS_SCHEMA,
    )
    rules = make_df(spark, RULES, schemas.RULES_SCHEMA).withColumnRenamed(
        "id", "building_id"
    )
    matches = match_rules(means, rules, on=["building_id"])
    assert collect_rows(matches, "building_id", "code") == [(3, 103)]


def test_rule_file_and_saved_revision_parse_identically(spark, tmp_path):
    (tmp_path / "rules.csv").write_bytes(EDITED_FILE.encode())
    assert collect_rows(read_rules(spark, str(tmp_path / "rules.csv"))) == EDITED_RULES
    revisions = make_df(spark, [(EDITED_FILE,)], "csv_text STRING")
    assert collect_rows(parse_revisions(revisions)) == EDITED_RULES


def test_read_rules_returns_consistent_snapshot_when_file_is_replaced(spark, tmp_path):
    (tmp_path / "rules.csv").write_text("header\n1,,,1,2,100,old\n")
    old_rules = read_rules(spark, str(tmp_path / "rules.csv"))
    (tmp_path / "new.csv").write_text("header\n" + "2,,,1,2,200,new\n" * 10)
    (tmp_path / "new.csv").rename(tmp_path / "rules.csv")
    assert collect_multiset(old_rules, "code") == {(100,): 1}
    assert collect_multiset(read_rules(spark, str(tmp_path / "rules.csv")), "code") == {
        (200,): 10
    }


def test_rules_round_trip_through_write_and_read(spark, tmp_path):
    rules = make_df(spark, EDITED_RULES, schemas.RULES_SCHEMA)
    write_rules(rules, str(tmp_path / "rules"))
    assert collect_multiset(
        read_rules(spark, str(tmp_path / "rules"))
    ) == collect_multiset(rules)


def test_example_rule_file_loads(spark):
    example_path = Path(__file__).parents[1] / "examples" / "rules.csv"
    assert collect_rows(read_rules(spark, str(example_path)), "code") == [
        (110,),
        (120,),
        (210,),
        (220,),
    ]

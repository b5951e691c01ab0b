"""Tests for the operators that replace a per-key sort or join, checked against plain Python."""

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, lit, repeat, spark_partition_id

from bandwatch.operators.components import connected_components
from bandwatch.operators.lookup import (
    BROADCAST_LIMIT_CONF_KEY,
    fits_broadcast,
    join_lookup,
)
from bandwatch.operators.ordered import (
    find_runs,
    with_max_before,
    with_previous_row,
    with_previous_row_within,
    with_sum_before,
)
from bandwatch.operators.quantiles import (
    exact_median,
    percentile_position,
    select_order_statistics,
)
from tests.building import collect_multiset, make_df, collect_rows

POINTS_SCHEMA = "key INT, time INT, value INT"


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple[int, int]]]:
    """Time-ordered (time, value) pairs by key: a long series, a short one and a single point."""
    rng = random.Random(4)
    return {
        key: [
            (t, rng.choice([1, 1, 1, -2]))
            for t in sorted(rng.sample(range(-300, 300), n))
        ]
        for key, n in ((1, 400), (2, 25), (3, 1))
    }


def make_points_df(spark, series):
    return make_df(
        spark, [(k, *p) for k, points in series.items() for p in points], POINTS_SCHEMA
    )


@pytest.mark.parametrize("block_length", [1, 7, 1000])
def test_lag_sum_and_max_over_preceding_rows(spark, series, block_length):
    window_args = (["key"], ["time"], floor(col("time") / block_length))
    df = with_previous_row(make_points_df(spark, series), *window_args)
    df = with_max_before(
        with_sum_before(df, *window_args, col("value")), *window_args, col("value")
    )

    expected = set()
    for key, points in series.items():
        for i, (time, _) in enumerate(points):
            preceding_values = [value for _, value in points[:i]]
            previous_time = points[i - 1][0] if i else None
            expected.add(
                (
                    key,
                    time,
                    previous_time,
                    sum(preceding_values),
                    max(preceding_values, default=None),
                )
            )
    actual = collect_multiset(
        df, "key", "time", "previous.time", "sum_before", "max_before"
    )
    assert actual == Counter(expected)


@pytest.mark.parametrize("reach", [10, 30, 200])
def test_previous_row_within_lookback_is_found_across_block_boundaries(
    spark, series, reach
):
    step_seconds = 10
    df = make_points_df(spark, series).withColumn(
        "at", col("time").cast("bigint") * step_seconds * 10**6
    )
    expected = Counter()
    for key, points in series.items():
        times = [time for time, _ in points]
        for previous_time, time in itertools.pairwise([None, *times]):
            is_recent = (
                previous_time is not None
                and (time - previous_time) * step_seconds <= reach
            )
            expected[key, time, previous_time if is_recent else None] += 1
    lagged_df = with_previous_row_within(df, ["key"], ["at"], reach)
    assert collect_multiset(lagged_df, "key", "time", "previous_time") == expected


@pytest.mark.parametrize(
    "block_length, min_length", [(1, 1), (7, 1), (7, 4), (1000, 4)]
)
def test_find_runs_groups_consecutive_equal_values(
    spark, series, block_length, min_length
):
    runs_df = find_runs(
        make_points_df(spark, series),
        keys=["key"],
        order=["time", "value"],
        block=floor(col("time") / block_length),
        continues=lambda previous, current: previous["value"] == current["value"],
        min_length=min_length,
    )
    expected = Counter()
    for key, points in series.items():
        for run in (
            list(run) for _, run in itertools.groupby(points, lambda point: point[1])
        ):
            if len(run) >= min_length:
                expected[key, run[0][0], run[-1][0], len(run)] += 1
    assert (
        collect_multiset(runs_df, "key", "first.time", "last.time", "length")
        == expected
    )


def test_order_statistics(spark):
    rng = random.Random(5)
    groups = {
        n: [rng.randrange(-40, 40) / 8 for _ in range(n)] for n in (1, 2, 7, 100, 1001)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, [*rows, (0, None)], "key INT, value DOUBLE")

    expected_medians = {
        (key, key, statistics.median(values)) for key, values in groups.items()
    }
    assert set(collect_rows(exact_median(df, ["key"], "value"))) == expected_medians
    p95_df = select_order_statistics(
        df, ["key"], "value", {"p95": percentile_position(95)}
    )
    expected_p95 = {
        (n, n, sorted(values)[-(-95 * n // 100) - 1]) for n, values in groups.items()
    }
    assert set(collect_rows(p95_df)) == expected_p95


def test_connected_components_handles_long_chains(spark):
    chain = list(range(10, 50))
    random.Random(6).shuffle(chain)
    edges = [*itertools.pairwise(chain), (1, 1), (3, -2), (-2, 3), (3, 4)]
    components_df = connected_components(
        make_df(spark, edges, "node BIGINT, other BIGINT")
    )
    assert dict(collect_rows(components_df)) == dict.fromkeys(chain, 10) | {
        1: 1,
        -2: -2,
        3: -2,
        4: -2,
    }


def test_fits_broadcast_measures_size_in_bytes(spark):
    spark.conf.set(BROADCAST_LIMIT_CONF_KEY, "1000")
    try:
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(spark.range(1000))
        assert not fits_broadcast(
            spark.range(1).select(repeat(lit("x"), 2000).alias("text"))
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_CONF_KEY)


def test_shuffle_join_spreads_skewed_key_across_partitions(spark, no_broadcasts):
    skewed_df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS found")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = join_lookup(skewed_df, lookup_df, "key").withColumn(
            "task", spark_partition_id()
        )
        result = collect_rows(joined_df, "id", "found", "task")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    expected = [(i, -i if i % 3 else 0) for i in range(6000) if i % 3 == 0 or i < 5000]
    assert sorted(row[:2] for row in result) == expected
    assert (
        len(
            {
                partition_id
                for _, lookup_value, partition_id in result
                if lookup_value == 0
            }
        )
        > 1
    )

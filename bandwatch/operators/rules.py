"""Match window means against a rule table. The means may be a batch or streaming DataFrame."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    posexplode,
    sequence,
    when,
)

from bandwatch.functions.bands import any_band_matches, band_hit, is_active
from bandwatch.operators.lookup import broadcast_if_small, join_lookup
from bandwatch.schemas import BOUND_COLUMNS, METRICS, UNUSED_BOUND, Metric

# Values are binned into fixed-width cells that serve as join keys. Cell indexes are clamped, so
# a band covers a bounded number of cells regardless of its width.
CELL_WIDTH = 8
MAX_CELL_INDEX = 16
CELL_KEYS = ("_metric", "_cell")


def normalize_rules(rules: DataFrame, sentinel: int = UNUSED_BOUND) -> DataFrame:
    """Replace bounds equal to `sentinel` with null."""
    return rules.withColumns(
        {name: expr(f"nullif({name}, {sentinel})") for name in BOUND_COLUMNS}
    )


def group_bands_by_metric(rules: DataFrame) -> DataFrame:
    """Return one row per `metric`, with its distinct active `bands` as [min, max] pairs."""
    band_aggs = [
        collect_set(when(is_active(m), array(m.band_min, m.band_max))).alias(m.name)
        for m in METRICS
    ]
    return normalize_rules(rules).agg(*band_aggs).unpivot([], None, "metric", "bands")


@functools.cache
def _cell_index(value: str) -> Column:
    """Return the clamped cell index for the column named `value`, or null for a null input."""
    cell = floor(col(value) / CELL_WIDTH)
    return (
        when(cell > MAX_CELL_INDEX, MAX_CELL_INDEX)
        .when(cell < -MAX_CELL_INDEX, -MAX_CELL_INDEX)
        .otherwise(cell)
    )


def index_bands(rules: DataFrame, metrics: Sequence[Metric] = METRICS) -> DataFrame:
    """Explode normalized rules into one row per active band and `_cell` that it covers.

    `_metric` is the index of the band's metric in `metrics`.
    """
    cell_ranges = [
        when(
            is_active(metric),
            sequence(_cell_index(metric.band_min), _cell_index(metric.band_max)),
        )
        for metric in metrics
    ]
    bands = rules.select("*", posexplode(array(*cell_ranges)).alias(*CELL_KEYS))
    return bands.withColumn("_cell", explode("_cell"))


def match_rules(
    means: DataFrame,
    rules: DataFrame,
    metrics: Sequence[Metric] = METRICS,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each row of `means` to the rules whose band contains its mean for any of `metrics`.

    A rule yields one row even if both bands match, but duplicate rules are not deduplicated. The
    equi-join on cell index compares each mean only with nearby bands. Use `on` for extra join
    keys, for example to match building-specific rules only against that building's means.
    """
    cells = array(*(_cell_index(metric.mean) for metric in metrics))
    indexed_means = means.select("*", posexplode(cells).alias(*CELL_KEYS))
    first_match_index = coalesce(
        *(when(band_hit(m), index) for index, m in enumerate(metrics))
    )
    return (
        join_lookup(
            indexed_means, index_bands(normalize_rules(rules), metrics), *on, *CELL_KEYS
        )
        .filter(col("_metric") == first_match_index)
        .drop(*CELL_KEYS)
    )


def match_codes(
    means: DataFrame,
    rules: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Return the distinct combinations of `keys` and non-null `code` across all rule matches."""
    rules_with_code = rules.select("code", *BOUND_COLUMNS).filter("code IS NOT NULL")
    return match_rules(means, rules_with_code, metrics).select(*keys, "code").distinct()


def cross_join_rules(means: DataFrame, rules: DataFrame) -> DataFrame:
    """Cross join windows with rules, adding the `temp_hit`, `hum_hit` and `any_hit` flags.

    The result is a full Cartesian product, so use it only to explain alerts. Use `match_rules`
    to generate them.
    """
    hit_flags = {f"{metric.short}_hit": band_hit(metric) for metric in METRICS}
    pairs = means.crossJoin(broadcast_if_small(normalize_rules(rules)))
    return pairs.withColumns(hit_flags | {"any_hit": any_band_matches()})

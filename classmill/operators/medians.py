"""Compute medians of many numeric columns at once, for imputing missing values.

The median is always an observed value: for even counts, the lower middle value rather than the mean of the two.
Null, NaN and infinite values are treated as missing, and a column with no valid values has a median of 0.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.sql import array_of, array_literal, quoted
from classmill.functions.values import finite_or_null
from classmill.operators.partitioning import (
    coalesce_for_aggregation,
    with_running_totals,
)

EMPTY_MEDIAN = 0.0

# The quantile sketch has a relative rank error of at most 1/400, well within the 1% tolerance.
SKETCH_ACCURACY = 400

BUCKETS_PER_OCTAVE = 128
BUCKETS_PER_PASS = 8192


@dataclass(frozen=True)
class Median:
    """A column's median, with its counts of finite and missing values."""

    n_values: int
    n_missing: int
    value: float


@dataclass(frozen=True)
class _Bracket:
    """An interval [``low``, ``high``] of ``count`` values, in which the median has the 1-based rank ``place``."""

    low: float
    high: float
    count: int
    place: int


def _cells(rows: DataFrame, columns: Sequence[str], *kept: str) -> DataFrame:
    """Unpivot ``columns`` into rows of ``slot`` (the column index) and ``value`` (null if missing)."""
    values_expr = array_of(
        (f"try_cast({quoted(name)} AS double)" for name in columns), "double"
    )
    exploded_df = rows.selectExpr(*kept, f"posexplode({values_expr}) AS (slot, number)")
    return exploded_df.selectExpr(*kept, "slot", f"{finite_or_null('number')} AS value")


def approximate_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, Median]:
    """Compute approximate medians (within 1% rank error) and exact counts in a single pass."""
    grouped = coalesce_for_aggregation(_cells(rows, columns)).groupBy("slot")
    stats_df = grouped.agg(
        F.expr("count(value)"),
        F.expr("count_if(value IS NULL)"),
        F.expr(
            f"coalesce(percentile_approx(value, 0.5, {SKETCH_ACCURACY}), {EMPTY_MEDIAN}D)"
        ),
    )
    medians = dict.fromkeys(columns, Median(0, 0, EMPTY_MEDIAN))
    return medians | {
        columns[slot]: Median(*stats) for slot, *stats in stats_df.collect()
    }


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, Median]:
    """Compute exact medians without sorting or shuffling the raw values.

    Each pass builds a bounded-size histogram per column and narrows the search to the bucket containing the
    median, until that bucket has one distinct value. The first pass uses logarithmic buckets, so the range need
    not be known. Low-precision data takes one pass, millions of distinct values take two, and trillions take four.
    """
    if not columns:
        return {}
    # The offset makes log2 positive even for the smallest doubles, so opposite signs never share a bucket.
    log_bucket_expr = f"if(value = 0, 0, signum(value) * floor((log2(abs(value)) + 1100) * {BUCKETS_PER_OCTAVE}))"
    log_histograms = _histograms(_cells(rows, columns), log_bucket_expr)
    counts, brackets = {}, {}
    for slot, name in enumerate(columns):
        buckets = [bucket for bucket in log_histograms[slot] if bucket[0] is not None]
        n_values = sum(count for _, _, count in buckets)
        counts[name] = (
            n_values,
            sum(count for _, _, count in log_histograms[slot]) - n_values,
        )
        brackets[name] = _narrow_bracket(buckets, (n_values + 1) // 2)
    while pending_columns := [
        name for name, bracket in brackets.items() if bracket.low < bracket.high
    ]:
        low = f"{array_literal((brackets[name].low for name in pending_columns), 'double')}[slot]"
        high = f"{array_literal((brackets[name].high for name in pending_columns), 'double')}[slot]"
        fits_one_pass = f"{array_literal((brackets[name].count <= BUCKETS_PER_PASS for name in pending_columns), 'boolean')}[slot]"
        in_range_df = _cells(rows, pending_columns).filter(
            f"value >= {low} AND value <= {high}"
        )
        histograms = _histograms(
            in_range_df,
            f"if({fits_one_pass}, value, floor((value - {low}) / ({high} - {low}) * {BUCKETS_PER_PASS}))",
        )
        brackets |= {
            name: _narrow_bracket(histograms[slot], brackets[name].place)
            for slot, name in enumerate(pending_columns)
        }
    return {name: Median(*counts[name], brackets[name].low) for name in columns}


def _histograms(cells: DataFrame, bucket: str) -> dict[int, list[tuple]]:
    """Return a histogram for each slot, with one (min, max, count) tuple per bucket."""
    buckets = cells.groupBy("slot", F.expr(f"{bucket} AS bucket"))
    stats = (
        buckets.agg(F.expr("min(value)"), F.expr("max(value)"), F.expr("count(*)"))
        .drop("bucket")
        .toArrow()
    )
    histograms = defaultdict(list)
    for slot, *bucket_stats in zip(*stats.to_pydict().values(), strict=True):
        histograms[slot].append(tuple(bucket_stats))
    return histograms


def _narrow_bracket(buckets: list[tuple], place: int) -> _Bracket:
    for low, high, count in sorted(buckets):
        if place <= count:
            return _Bracket(low, high, count, place)
        place -= count
    return _Bracket(EMPTY_MEDIAN, EMPTY_MEDIAN, 0, 0)


def compute_median_fill_values(
    rows: DataFrame, columns: Sequence[str], exact: bool = True
) -> dict[str, float]:
    """Return each column's median, for imputing its missing values."""
    medians = (
        exact_medians(rows, columns) if exact else approximate_medians(rows, columns)
    )
    return {name: median.value for name, median in medians.items()}


def group_medians(rows: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and the exact column ``medians`` per group. Scales to any number and size of groups."""
    counts = _cells(rows, columns, quoted(group)).groupBy(
        quoted(group), "slot", "value"
    )
    counts = counts.agg(F.expr("count(value) AS n"), F.expr("count(*) AS n_cells"))
    cumulative_df = with_running_totals(counts, [group, "slot"], ["value"], ["n"])
    median_exprs = (
        f"coalesce(min(value) FILTER (WHERE slot = {slot} AND 2 * n_through >= n_total), {EMPTY_MEDIAN}D)"
        for slot in range(len(columns))
    )
    return cumulative_df.groupBy(quoted(group)).agg(
        F.expr("sum(n_cells) FILTER (WHERE slot = 0) AS n_rows"),
        F.expr(f"{array_of(median_exprs, 'double')} AS medians"),
    )

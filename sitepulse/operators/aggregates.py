"""Grouped aggregates of the reports.

All are built-in aggregate expressions, so Spark computes a partial aggregate
in each scan task and shuffles only one row per group and task.  Means are
integer means truncated toward zero, with three different divisors:

* per reporting day -- distinct days that survive the filters,
* per row           -- kept rows,
* per calendar day  -- every day of the range, reported or not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.numeric import int_div


def total(c: str | Column) -> Column:
    """Sum with NULL as 0, as BIGINT; 0 (not NULL) for a group whose values are all NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(F.coalesce(col.cast("bigint"), F.lit(0).cast("bigint"))), F.lit(0).cast("bigint"))


def sum_measures(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str | Column]) -> DataFrame:
    """``{out: sum(src)}`` per group, NULL adding 0."""
    return df.groupBy(*keys).agg(*[total(src).alias(out) for out, src in measures.items()])


def mean_per_reporting_day(
    df: DataFrame, keys: Sequence[str], day_col: str, measures: Mapping[str, str | Column]
) -> DataFrame:
    """Sum over the group divided by its distinct reporting days, truncated.

    Computed in two levels: per-day totals (``keys`` + day), then their sum
    divided by the number of days.  Each level is partially aggregated, and
    the second shuffles only one row per group, day and task.
    """
    daily = df.groupBy(*keys, day_col).agg(*[total(src).alias(out) for out, src in measures.items()])
    return daily.groupBy(*keys).agg(
        *[int_div(F.sum(out), F.count(F.lit(1))).alias(out) for out in measures]
    )


def mean_per_row(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str | Column]) -> DataFrame:
    """Integer mean over rows, where a NULL counts as a row of 0."""
    return df.groupBy(*keys).agg(*[int_div(total(src), F.count(F.lit(1))).alias(out) for out, src in measures.items()])


def mean_across_sites(df: DataFrame, keys: Sequence[str], col: str, out: str, count_out: str) -> DataFrame:
    """Unweighted floating-point mean of per-site figures, and how many sites have one."""
    return df.groupBy(*keys).agg(
        F.avg(F.col(col).cast("double")).alias(out), F.count(F.col(col)).alias(count_out)
    )

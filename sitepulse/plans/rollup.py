"""Declarative staff, device and visitor rollups.

The daily and monthly single-topic reports differ only in their source, the
categories they exclude, the measure that gates rows, their grain (day or
month, with or without category), the measures and the monthly divisor.  A
:class:`Rollup` states those; :func:`rollup_rows` turns one into a plan:

    scan (range pushed down) -> exclusions, gate -> semi-join to active sites
    (broadcast) -> drop replayed copies (shuffle on site and day)
    -> per-day totals (in the same partitions) -> [monthly mean]
    -> organisation labels (broadcast) -> calendar columns
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DateRange, ReportConfig
from sitepulse.functions.calendar import daily_calendar, monthly_calendar
from sitepulse.operators.aggregates import mean_per_reporting_day, mean_per_row, sum_measures
from sitepulse.operators.dedup import drop_copies
from sitepulse.operators.filters import exclude_categories, gate
from sitepulse.operators.org import Org, only_active, site_org, with_org
from sitepulse.schemas import FACTS, ORG_COLUMNS
from sitepulse.sources.tables import Sources

CATEGORY = "dsrparamsname"


@dataclass(frozen=True)
class Rollup:
    source: str
    measures: tuple[tuple[str, str], ...]  # (output column, source column)
    by_category: bool = False
    exclude: str | None = None  # a Categories list name; also drops rows without category
    gate: str | None = None  # rows whose column is 0 or NULL drop before aggregation
    mean: str | None = None  # None: daily sums; "reporting_day" or "row": monthly means
    sitecount: bool = False
    day_name: str = "date"


def kept_entries(
    spec: Rollup, sources: Sources, window: DateRange, cfg: ReportConfig, org: Org | None = None, only: Sequence[dt.date] = ()
) -> DataFrame:
    """The entries a report counts, each once: its exclusions and gate applied, copies removed.

    With ``org``, entries of sites that are not active are left out where that is cheap; with
    ``only``, those of other days.
    """
    f = sources.fact(spec.source, window)
    if only:
        f = f.where(F.col("dsrdate").isin(*only))
    if spec.exclude:
        f = exclude_categories(f, getattr(cfg.categories, spec.exclude), CATEGORY)
    if spec.gate:
        f = gate(f, spec.gate)
    if org is not None:
        f = only_active(f, org)
    id_col = FACTS[spec.source][0]
    cat = [CATEGORY] if spec.by_category else []
    srcs = list(dict.fromkeys(src for _, src in spec.measures))
    return drop_copies(f.select(id_col, "siid", "dsrdate", *cat, *srcs), id_col, within=("siid", "dsrdate"))


def site_rows(spec: Rollup, sources: Sources, window: DateRange, cfg: ReportConfig, org: Org) -> DataFrame:
    """The measures per site and day (``dsrdate``) or month (``_month``), without labels.

    Sites that are not active may remain when ``org`` is too large to broadcast; a join to it drops them.
    """
    f = kept_entries(spec, sources, window, cfg, org)
    cat = [CATEGORY] if spec.by_category else []
    measures = dict(spec.measures)
    if spec.mean is None:
        return sum_measures(f, ["siid", "dsrdate", *cat], measures)
    f = f.withColumn("_month", F.trunc("dsrdate", "month"))
    keys = ["siid", "_month", *cat]
    if spec.mean == "reporting_day":
        return mean_per_reporting_day(f, keys, "dsrdate", measures)
    if spec.mean == "row":
        return mean_per_row(f, keys, measures)
    raise ValueError(f"unknown monthly divisor {spec.mean!r}")


def labelled(spec: Rollup, rows: DataFrame, org: Org) -> DataFrame:
    """The rows of active sites with their organisation and calendar columns."""
    rows = with_org(rows, org)
    cat = [CATEGORY] if spec.by_category else []
    outs = [out for out, _ in spec.measures]
    extra = [F.lit(1).cast("int").alias("sitecount")] if spec.sitecount else []
    if spec.mean is None:
        days = [F.col("dsrdate").alias(spec.day_name), *daily_calendar("dsrdate")]
    else:
        days = monthly_calendar("_month")
    return rows.select(*ORG_COLUMNS, *days, *cat, *outs, *extra)


def rollup_rows(spec: Rollup, sources: Sources, window: DateRange, cfg: ReportConfig) -> DataFrame:
    org = site_org(sources, cfg)
    return labelled(spec, site_rows(spec, sources, window, cfg, org), org)


def rollup_builder(spec: Rollup):
    def build(sources: Sources, window: DateRange, cfg: ReportConfig) -> DataFrame:
        return rollup_rows(spec, sources, window, cfg)

    return build

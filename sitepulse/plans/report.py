"""Reports: a row builder plus the dashboard table its rows are merged into."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sitepulse.config import DEFAULT_CONFIG, DateRange, ReportConfig, month_range
from sitepulse.operators.merge import ROWID, DashboardTable, MergeResult, TableSpec
from sitepulse.plans.rollup import Rollup
from sitepulse.schemas import ORG_TYPES
from sitepulse.sources.tables import Sources

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()

Builder = Callable[[Sources, DateRange, ReportConfig], DataFrame]


def _fields(cols: Sequence[tuple[str, T.DataType]]) -> list[T.StructField]:
    return [T.StructField(n, t, True) for n, t in cols]


def _org_fields() -> list[T.StructField]:
    return _fields(list(ORG_TYPES.items()))


def daily_schema(
    measures: Sequence[tuple[str, T.DataType]], category: bool = False, day_name: str = "date"
) -> T.StructType:
    """``rowid``, organisation, report day and its calendar parts, [category], measures."""
    cal = [(day_name, _D), ("month", _I), ("quarter", _I), ("monthname", _S), ("year", _I)]
    cat = [("dsrparamsname", _S)] if category else []
    return T.StructType(_fields([(ROWID, _L)]) + _org_fields() + _fields(cal + cat + list(measures)))


def monthly_schema(measures: Sequence[tuple[str, T.DataType]], category: bool = False) -> T.StructType:
    """``rowid``, organisation, month, fiscal quarter, month name, year, [category], measures."""
    cal = [("month", _I), ("quarter", _I), ("monthname", _S), ("year", _I)]
    cat = [("dsrparamsname", _S)] if category else []
    return T.StructType(_fields([(ROWID, _L)]) + _org_fields() + _fields(cal + cat + list(measures)))


def period_schema(measures: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    """Scorecard rows: organisation, period year and month, quarter label, month name, measures."""
    cal = [("year", _I), ("month", _I), ("quarter", _S), ("monthname", _S)]
    return T.StructType(_fields([(ROWID, _L)]) + _org_fields() + _fields(cal + list(measures)))


def longs(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, _L) for n in names]


SITECOUNT = [("sitecount", _I)]


@dataclass(frozen=True)
class Report:
    """A named report: ``build(sources, window, cfg)`` gives rows without ``rowid``."""

    name: str
    table: TableSpec
    build: Builder
    grain: str  # "day", "month" or "period"
    rollup: Rollup | None = None  # what ``build`` computes, where it is a plain rollup

    def rows(self, sources: Sources, window: DateRange, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
        return self.build(sources, window, cfg)

    def covering(self, window: DateRange, run_day: dt.date | None = None) -> DateRange:
        """The days a run asked for ``window`` must compute: whole months for monthly reports.

        A month's mean needs all its days, so a range that holds part of a month is widened,
        ending no later than the day of the run where one is given.
        """
        if self.grain != "month":
            return window
        end = month_range(window.end.year, window.end.month).end
        if run_day is not None:
            end = max(window.start, min(end, run_day))
        return DateRange(window.start.replace(day=1), end)

    def partitions(self, window: DateRange) -> list[tuple[int, int]]:
        """The (year, month) partitions a run over ``window`` can touch."""
        if self.grain == "period":
            return [(window.start.year, window.start.month)]
        return [(m.start.year, m.start.month) for m in window.months()]

    def run(
        self,
        sources: Sources,
        window: DateRange,
        target: DashboardTable,
        cfg: ReportConfig = DEFAULT_CONFIG,
        mode: str = "upsert",
        run_day: dt.date | None = None,
    ) -> MergeResult:
        """Recompute ``window`` from the sources and merge it into ``target``.

        Monthly reports recompute the whole months it touches, up to ``run_day``.

        Serves the daily load, month-to-date restatement and backfill alike;
        rerunning a finished window changes nothing.
        """
        window = self.covering(window, run_day)
        rows = self.rows(sources, window, cfg)
        if mode == "append":
            return MergeResult(target.append(rows), 0)
        if mode != "upsert":
            raise ValueError(f"unknown write mode {mode!r}")
        # Report rows are grouped on the table key, so they are unique by construction.
        return target.upsert(rows, partitions=self.partitions(window), dedupe=False)

    def table_at(self, spark, path: str) -> DashboardTable:
        return DashboardTable(spark, path, self.table)

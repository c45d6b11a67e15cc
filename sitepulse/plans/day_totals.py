"""Monthly means from stored totals per site and day.

A month-to-date report is restated every day.  Its means need all days of the month so far, but a day's
totals change only when rows of that day come in.  So the totals are kept in a Parquet folder, one
partition per report day; a run recomputes the days with new rows from the
facts and takes the means from the stored totals, which are far fewer rows.

Totals are kept for all sites, active or not, and joined to the organisation as it is when the
means are taken.  A run that fails is to be repeated with the same days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.config import DEFAULT_CONFIG, DateRange, ReportConfig, month_to_date_range
from sitepulse.functions.numeric import int_div
from sitepulse.operators.aggregates import total
from sitepulse.operators.merge import DashboardTable, MergeResult, path_exists
from sitepulse.operators.org import site_org
from sitepulse.plans.report import Report
from sitepulse.plans.rollup import CATEGORY, kept_entries, labelled
from sitepulse.sources.tables import Sources, in_window

ROWS = "_rows"  # how many rows the day's totals are of


class DayTotals:
    """The totals per site and day behind a monthly report, stored at ``path``."""

    def __init__(self, report: Report, path: str):
        if report.rollup is None or report.rollup.mean is None:
            raise ValueError(f"{report.name} takes no monthly means of daily totals")
        self.report = report
        self.rollup = report.rollup
        self.path = path
        self.keys = [CATEGORY] if self.rollup.by_category else []
        self.measures = [out for out, _ in self.rollup.measures]

    def days_entered(self, sources: Sources, month: DateRange, since: dt.datetime) -> list[dt.date]:
        """Days of ``month`` with rows entered at or after ``since``, late rows for old days included."""
        entered = sources.fact(self.rollup.source, month).where(F.col("createdon") >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz"))
        return sorted(r["dsrdate"] for r in entered.select("dsrdate").distinct().collect())  # at most a month's days

    def restate(self, sources: Sources, days: Iterable[dt.date], cfg: ReportConfig = DEFAULT_CONFIG) -> None:
        """Recompute the totals of these days from the facts."""
        days = sorted(set(days))
        if not days:
            return
        entries = kept_entries(self.rollup, sources, DateRange(days[0], days[-1]), cfg, only=days)
        totals = entries.groupBy("siid", "dsrdate", *self.keys).agg(
            *[total(src).alias(out) for out, src in self.rollup.measures], F.count(F.lit(1)).alias(ROWS)
        )
        (
            totals.hint("rebalance", "dsrdate")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dsrdate")
            .parquet(self.path)
        )

    def read(self, sources: Sources, window: DateRange) -> DataFrame:
        category = [T.StructField(c, T.StringType()) for c in self.keys]
        numbers = [T.StructField(c, T.LongType()) for c in (*self.measures, ROWS)]
        schema = T.StructType([T.StructField("siid", T.LongType()), *category, *numbers, T.StructField("dsrdate", T.DateType())])
        if not path_exists(sources.spark, self.path):
            return sources.spark.createDataFrame([], schema)
        return sources.spark.read.schema(schema).parquet(self.path).where(in_window("dsrdate", window))

    def monthly_rows(self, sources: Sources, window: DateRange, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
        """The report's rows over ``window``, from stored totals alone."""
        days = self.read(sources, window).withColumn("_month", F.trunc("dsrdate", "month"))
        count = F.sum(ROWS) if self.rollup.mean == "row" else F.count(F.lit(1))
        means = days.groupBy("siid", "_month", *self.keys).agg(*[int_div(F.sum(m), count).alias(m) for m in self.measures])
        return labelled(self.rollup, means, site_org(sources, cfg))

    def run(
        self,
        sources: Sources,
        run_day: dt.date,
        table: DashboardTable,
        days: Iterable[dt.date],
        cfg: ReportConfig = DEFAULT_CONFIG,
    ) -> MergeResult:
        """Restate the month to date in ``table``, reading only the facts of ``days``."""
        self.restate(sources, days, cfg)
        window = month_to_date_range(run_day)
        return table.upsert(self.monthly_rows(sources, window, cfg), partitions=self.report.partitions(window), dedupe=False)

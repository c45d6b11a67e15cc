"""Sequences of report runs into one dashboard table.

A dashboard is kept by rerunning reports over date ranges: a daily load for
yesterday, a rerun over a range that overlaps an earlier one, a month-by-month
backfill, a month-to-date restatement every day, a rerun after late rows
arrived.  Each run recomputes its whole range from the raw facts and merges it
into the table (:meth:`Report.run`), so a run restates every period it covers
and rerunning a finished range changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, DateRange, ReportConfig
from sitepulse.operators.merge import DashboardTable, MergeResult
from sitepulse.operators.org import site_org
from sitepulse.plans.report import Report
from sitepulse.session import Scratch, checkpoint_dir
from sitepulse.sources.tables import Sources


def run_ranges(
    report: Report,
    sources: Sources,
    windows: Iterable[DateRange],
    table: DashboardTable,
    cfg: ReportConfig = DEFAULT_CONFIG,
    mode: str = "upsert",
    to_date: bool = False,
) -> list[MergeResult]:
    """Run ``report`` over each range in turn, in the order given; one merge result per run.

    ``to_date`` says that each run takes place on the last day of its range.
    """
    return [report.run(sources, w, table, cfg, mode, w.end if to_date else None) for w in windows]


def backfill_by_month(
    report: Report,
    sources: Sources,
    window: DateRange,
    table: DashboardTable,
    cfg: ReportConfig = DEFAULT_CONFIG,
) -> list[MergeResult]:
    """One merge per calendar month of ``window``, in date order, from one scan of the sources.

    The rows of daily and monthly reports do not depend on other months, so those of the whole
    range are computed at once and staged by month.  Each month's merge reads only its own part and writes only
    its own year-month partition, and can be restarted on its own; the table ends as one run over
    the whole range would leave it, row ids included, because inserts are numbered in table order and
    every month's rows come after the earlier months'.  A report over a period as a whole is run month by month.
    """
    window = report.covering(window)
    if report.grain == "period":
        return run_ranges(report, sources, window.months(), table, cfg)
    with Scratch(sources.spark, f"{report.name}-backfill") as scratch:
        staged = scratch.stage(report.rows(sources, window, cfg), "months", partition_by=table.spec.partition_by)
        results = []
        for month in window.months():
            [(y, m)] = report.partitions(month)
            results.append(table.upsert(staged.where((F.col("year") == y) & (F.col("month") == m)), partitions=[(y, m)], dedupe=False))
        return results


def month_to_date_runs(month: DateRange, through: dt.date | None = None) -> list[DateRange]:
    """The ranges of a daily month-to-date schedule: first of the month to each day in turn."""
    last = min(month.end, through) if through else month.end
    days = (last - month.start).days + 1
    return [DateRange(month.start, month.start + dt.timedelta(days=i)) for i in range(days)]


def restate_after_late_rows(
    report: Report,
    sources: Sources,
    window: DateRange,
    table: DashboardTable,
    known_before: dt.datetime | str,
    cfg: ReportConfig = DEFAULT_CONFIG,
) -> Sequence[MergeResult]:
    """Load ``window`` as it stood before an entry time, then again from all rows.

    The second run updates the site-days the first one wrote (their row ids
    stay) and numbers site-days that only late rows created after the table's
    maximum id.
    """
    first = report.run(sources.as_known_before(known_before), window, table, cfg)
    second = report.run(sources, window, table, cfg)
    return first, second


def run_batch(
    spark,
    reports: Sequence[Report],
    sources: Sources,
    window: DateRange,
    root: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    parallel: int = 4,
    run_day: dt.date | None = None,
):
    """Run each report over ``window`` into its own table ``<root>/<report name>``.

    Returns one row per report -- report, table path, inserted and updated
    rows -- as a DataFrame.  The reports share the sources, so the
    organisation dimension is read and validated once for the whole batch.
    The reports write different tables, so up to ``parallel`` of them are
    submitted at once from driver threads: a one-day run is many small
    stages, and concurrent jobs keep the executors busy between them.  A
    failed report fails the batch after the others finish; rerunning the
    batch is safe, since each merge is idempotent.
    """
    # Shared state first, before the threads start: the checkpoint folder and
    # the validated organisation dimension.
    checkpoint_dir(spark)
    site_org(sources, cfg)

    def one(report: Report):
        path = f"{root.rstrip('/')}/{report.name}"
        result = report.run(sources, window, report.table_at(spark, path), cfg, run_day=run_day)
        return (report.name, path, window.start, window.end, result.inserted, result.updated)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(one, r) for r in reports]
        out = [f.result() for f in futures]
    return spark.createDataFrame(
        out, "report string, table_path string, range_start date, range_end date, inserted bigint, updated bigint"
    )

"""Scheduled batches and the month-by-month scorecard, checked against separate single runs."""

import pytest

from sitepulse.config import SITE_ZONE, DateRange, month_range, month_to_date_range, yesterday_range
from sitepulse.operators.merge import DashboardTable
from sitepulse.plans import daily, jobs, loads, monthly, scorecards
from sitepulse.plans.jobs import new_table, run_into_new_table
from sitepulse.sources.tables import Sources
from tests.oracle import rows_of


def without_ids(df):
    return rows_of(df.drop("rowid").toPandas())


def test_scorecard_by_month_equals_one_scorecard_per_month(spark, sf):
    window = DateRange("2024-02-01", "2024-03-31")
    got = run_into_new_table(spark, sf, scorecards.MONTHLY_SCORECARD_BY_MONTH, window)
    for month in window.months():
        alone = run_into_new_table(spark, sf, scorecards.MONTHLY_SCORECARD, month)
        assert without_ids(got.where(f"year = {month.start.year} AND month = {month.start.month}")) == without_ids(alone)
    # Ids follow year, month, siid.
    ordered = [r.rowid for r in got.orderBy("year", "month", "siid").collect()]
    assert ordered == list(range(1, len(ordered) + 1))


@pytest.mark.parametrize("report", [monthly.MONTHLY_AGENCY, scorecards.MONTHLY_SCORECARD_BY_MONTH], ids=lambda r: r.name)
def test_a_rerun_over_part_of_a_month_restates_the_whole_month(spark, sf, report):
    table, sources = new_table(spark, report), Sources.parquet(spark, sf)
    report.run(sources, month_range(2024, 3), table)
    before = rows_of(table.read().toPandas())
    report.run(sources, DateRange("2024-03-25", "2024-03-31"), table)
    report.run(sources, DateRange("2024-03-05", "2024-03-06"), table)
    assert rows_of(table.read().toPandas()) == before


def test_monthly_ranges_end_no_later_than_the_run_day():
    asked, report = DateRange("2024-01-25", "2024-03-10"), monthly.MONTHLY_AGENCY
    assert report.covering(asked) == DateRange("2024-01-01", "2024-03-31")
    assert report.covering(asked, asked.end.replace(day=20)) == DateRange("2024-01-01", "2024-03-20")
    assert daily.DAILY_AGENCY.covering(asked) == asked


def test_range_repair_leaves_other_months_as_stored(spark, sf):
    got = jobs.monthly_range_repair(spark, sf)
    first_day, first = jobs.REPAIR_RUNS[0]
    table = new_table(spark, monthly.MONTHLY_DEVICES)
    known = Sources.parquet(spark, sf).as_known_before("2024-01-11T00:00:00")
    monthly.MONTHLY_DEVICES.run(known, first, table, run_day=first_day)
    assert without_ids(got.where("year = 2023")) == without_ids(table.read().where("year = 2023"))
    assert got.where("year = 2024").select("month").distinct().count() == 3


@pytest.mark.parametrize(
    "job, reports, window",
    [
        (jobs.daily_batch, jobs.DAILY_REPORTS, yesterday_range(jobs.DAILY_BATCH_RUN, SITE_ZONE)),
        (jobs.monthly_batch, jobs.MONTHLY_REPORTS, month_to_date_range(jobs.MONTHLY_BATCH_RUN, SITE_ZONE)),
    ],
    ids=["daily", "monthly"],
)
def test_batch_tables_equal_single_runs(spark, sf, job, reports, window):
    summary = {r.report: r for r in job(spark, sf).collect()}
    assert set(summary) == {r.name for r in reports}
    for report in reports:
        row = summary[report.name]
        assert (row.range_start, row.range_end) == (window.start, window.end)
        table = DashboardTable(spark, row.table_path, report.table).read()
        assert row.inserted == table.count() and row.updated == 0
        alone = run_into_new_table(spark, sf, report, window, run_day=window.end)
        assert rows_of(table.toPandas()) == rows_of(alone.toPandas()), report.name


def test_month_to_date_window_of_the_monthly_batch():
    assert month_to_date_range(jobs.MONTHLY_BATCH_RUN, SITE_ZONE) == DateRange("2024-03-01", "2024-03-16")
    assert month_range(2024, 2).days == 29


@pytest.mark.parametrize("report", [daily.DAILY_DEVICES, monthly.MONTHLY_DEVICES_BY_TYPE], ids=lambda r: r.name)
def test_backfill_equals_month_runs_in_order_from_one_scan(spark, sf, report):
    window = DateRange("2024-01-01", "2024-03-31")
    scans = []

    def load(name):
        scans.append(name)
        return Sources.parquet(spark, sf).table(name)

    backfilled, in_order = new_table(spark, report), new_table(spark, report)
    results = loads.backfill_by_month(report, Sources(spark, load), window, backfilled)
    assert len(results) == 3 and all(r.inserted and not r.updated for r in results)
    assert scans.count("dsrsecauto") == 1
    loads.run_ranges(report, Sources.parquet(spark, sf), window.months(), in_order)
    assert rows_of(backfilled.read().toPandas()) == rows_of(in_order.read().toPandas())

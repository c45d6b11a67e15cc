"""Month-to-date reports from stored day totals against reports over all facts of the month."""

import datetime as dt

import pytest

from sitepulse.config import DateRange
from sitepulse.plans import daily, monthly
from sitepulse.plans.day_totals import DayTotals
from sitepulse.plans.jobs import new_table
from sitepulse.session import work_path
from sitepulse.sources.tables import Sources
from tests.oracle import rows_of

REPORTS = [monthly.MONTHLY_AGENCY, monthly.MONTHLY_ONROLL_STAFFING, monthly.MONTHLY_DEVICES_BY_TYPE]


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.name)
def test_runs_over_days_with_new_rows_equal_runs_over_the_month(spark, sf, report):
    sources = Sources.parquet(spark, sf)
    totals, stored, whole = DayTotals(report, work_path(spark, "totals")), new_table(spark, report), new_table(spark, report)
    last = dt.datetime(2024, 1, 1)
    read = []
    # The last run takes place in February: only late rows come in.
    for run in (dt.datetime(2024, 1, 9, 12), dt.datetime(2024, 1, 10, 12), dt.datetime(2024, 1, 31, 12), dt.datetime(2024, 2, 20)):
        known = sources.as_known_before(run)
        month = DateRange("2024-01-01", min(run.date(), dt.date(2024, 1, 31)))
        days = totals.days_entered(known, month, last)
        read.append(len(days))
        totals.run(known, month.end, stored, days)
        report.run(known, month, whole, run_day=month.end)
        last = run
        assert rows_of(stored.read().toPandas()) == rows_of(whole.read().toPandas())
    assert read[1] < 10 <= read[2]


def test_totals_need_a_report_of_monthly_means(spark):
    with pytest.raises(ValueError, match="no monthly means"):
        DayTotals(daily.DAILY_AGENCY, "unused")


def test_no_totals_yet(spark, sf):
    totals = DayTotals(monthly.MONTHLY_AGENCY, work_path(spark, "totals"))
    result = totals.run(Sources.parquet(spark, sf), dt.date(2024, 1, 5), new_table(spark, monthly.MONTHLY_AGENCY), days=[])
    assert (result.inserted, result.updated) == (0, 0)

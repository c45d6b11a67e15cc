"""Reports over a few rows made up for the test, with expected values worked out by hand."""

import datetime as dt

from sitepulse.config import DateRange
from sitepulse.operators.merge import DashboardTable
from sitepulse.plans import analysis, daily, monthly, scorecards
from sitepulse.schemas import SOURCE_SCHEMAS
from sitepulse.session import work_path
from sitepulse.sources.tables import Sources

WINDOW = DateRange("2024-03-01", "2024-03-04")
ENTERED = dt.datetime(2024, 3, 5, 9)


def day(n):
    return dt.date(2024, 3, n)


ROWS = {
    "vertical": [(1, "PORTS", "VP")],
    "business": [(1, "West", "BW")],
    # available, authorized, approved, deficiency
    "dsragencysecstaff": [
        (1, 10, 1, 1, day(1), "SECURITY GUARD", 5, 6, 6, 1, ENTERED),
        (2, 10, 1, 1, day(1), "GUNMAN", 4, 4, 4, 0, ENTERED),
        (3, 10, 1, 1, day(2), "SECURITY GUARD", 2, None, 3, None, ENTERED),
        (4, 10, 1, 1, day(4), "SECURITY GUARD", 1, 8, 8, 7, ENTERED),
        (4, 10, 1, 1, day(4), "SECURITY GUARD", 1, 8, 8, 7, ENTERED),  # a replayed copy
    ],
    # available, required, gap
    "dsrsecstaffonroll": [
        (1, 10, 1, 1, day(1), "GUARD", 5, 7, 2, ENTERED),
        (2, 10, 1, 1, day(1), "SUPERVISOR", 2, 2, 0, ENTERED),
        (3, 10, 1, 1, day(2), "GUARD", 3, None, None, ENTERED),
    ],
    "dsrkeyhighlights": [(n, 10, day(n), *["1"] * 8, None, ENTERED) for n in range(1, 5)],
}


def sources(spark, site_name="North Gate", **more):
    rows = ROWS | {"site": [(10, 1, 1, site_name, "S10", "ACTIVE")]} | more
    return Sources(spark, lambda name: spark.createDataFrame(rows.get(name, []), SOURCE_SCHEMAS[name]))


def test_monthly_means_divide_by_reporting_days_rows_or_calendar_days(spark):
    agency = monthly.MONTHLY_AGENCY.rows(sources(spark), WINDOW).first()
    assert (agency.available, agency.authorized, agency.deficiency) == (12 // 3, 18 // 3, 8 // 3)
    staff = monthly.MONTHLY_ONROLL_STAFFING.rows(sources(spark), WINDOW).first()
    assert (staff.available, staff.required, staff.gap) == (10 // 3, 9 // 3, 2 // 3)
    card = scorecards.MONTHLY_SCORECARD.rows(sources(spark), WINDOW).first()
    assert (card.sec_staff_avl, card.sec_staff_req, card.sec_staff_def) == (10 // 4, 9 // 4, 2 // 4)


def test_percent_available_without_rows_is_zero_and_without_authorised_staff_is_null(spark):
    cards = {r.date: r.agency_avl_avg for r in scorecards.DAILY_SCORECARD.rows(sources(spark), WINDOW).collect()}
    assert cards == {day(1): 90, day(2): None, day(3): 0, day(4): 13}  # 12.5 rounds up


def test_only_the_daily_scorecard_takes_new_names_on_a_second_run(spark):
    for report, expected in ((scorecards.DAILY_SCORECARD, "New Gate"), (daily.DAILY_AGENCY, "North Gate")):
        table = DashboardTable(spark, work_path(spark, report.name), report.table)
        report.run(sources(spark), WINDOW, table)
        ids = {r.date: r.rowid for r in table.read().collect()}
        result = report.run(sources(spark, "New Gate"), WINDOW, table)
        assert (result.inserted, result.updated) == (0, len(ids))
        assert {r.siname for r in table.read().collect()} == {expected}
        assert {r.date: r.rowid for r in table.read().collect()} == ids


def test_an_outage_goes_on_over_silent_days_until_a_device_works(spark):
    # available, working, notworking; day 3 has no devices and day 4 no count, so neither ends the outage
    figures = [(1, 4, 0, 4), (3, 0, 0, 0), (4, 4, None, None), (5, 6, 0, 6), (6, 6, 1, 5), (8, 2, 0, 2)]
    devices = [(n, 10, 1, 1, day(n), "RADIO", *counts, ENTERED) for n, *counts in figures]
    found = analysis.device_outages(sources(spark, dsrsecauto=devices), DateRange("2024-03-01", "2024-03-31"))
    rows = {(r.first_day, r.last_day, r.down_days, r.devices, r.restored_on) for r in found.collect()}
    assert rows == {(day(1), day(5), 2, 6, day(6)), (day(8), day(8), 1, 2, None)}


def test_the_longest_gap_may_touch_the_edges_of_a_month(spark):
    status = [(1, 10, day(11), None), (2, 10, day(11), "COMPLETED"), (3, 10, day(13), "DRAFT")]
    found = analysis.missing_report_days(sources(spark, dsrstatus=status), DateRange("2024-02-01", "2024-03-31"))
    rows = {r.month: (r.reported_days, r.completed_days, r.missing_days, r.longest_gap, str(r.reported_percent)) for r in found.collect()}
    assert rows == {2: (0, 0, 29, 29, "0.00"), 3: (2, 1, 29, 18, "6.45")}

"""Ready-made jobs: each reads the source tables in a folder and returns its result.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds one Parquet
table per source (``<source_dir>/<name>.parquet``).  Report jobs run the report
over the fiscal year April 2023 - March 2024 into a new, empty dashboard table
under the session's checkpoint folder and return that table, ``rowid``
included.  Other parameters (range, run instant) are keyword arguments.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import (
    DEFAULT_CONFIG,
    FISCAL_YEAR_2023,
    SITE_ZONE,
    DateRange,
    ReportConfig,
    month_range,
    month_to_date_range,
    today_range,
    yesterday_range,
)
from sitepulse.operators.merge import DashboardTable
from sitepulse.operators.org import Org, site_org, sites_only
from sitepulse.plans import analysis, blocks, calendar, comparisons, daily, loads, monthly, quality, scorecards
from sitepulse.plans.day_totals import DayTotals
from sitepulse.plans.report import Report
from sitepulse.session import Scratch, work_path
from sitepulse.sources import jdbc
from sitepulse.sources.tables import Sources


def new_table(spark: SparkSession, report: Report) -> DashboardTable:
    """An empty dashboard table for ``report`` in a new folder of this run."""
    return DashboardTable(spark, work_path(spark, report.table.name), report.table)


def run_into_new_table(
    spark: SparkSession,
    source_dir: str,
    report: Report,
    window: DateRange = FISCAL_YEAR_2023,
    cfg: ReportConfig = DEFAULT_CONFIG,
    run_day: dt.date | None = None,
) -> DataFrame:
    """Run ``report`` over ``window`` into an empty table and return the table."""
    table = new_table(spark, report)
    report.run(Sources.parquet(spark, source_dir), window, table, cfg, run_day=run_day)
    return table.read()


# -- daily reports ------------------------------------------------------------


def daily_acs(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, daily.DAILY_ACS, window)


def daily_cctv(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, daily.DAILY_CCTV, window)


def daily_agency(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, daily.DAILY_AGENCY, window)


def daily_agency_by_vendor(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, daily.DAILY_AGENCY_BY_VENDOR, window)


def daily_offroll(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, daily.DAILY_OFFROLL, window)


def daily_onroll(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, daily.DAILY_ONROLL, window)


def daily_onroll_staffing(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, daily.DAILY_ONROLL_STAFFING, window)


def daily_devices(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, daily.DAILY_DEVICES, window)


def daily_devices_by_type(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, daily.DAILY_DEVICES_BY_TYPE, window)


def daily_visitors(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, daily.DAILY_VISITORS, window)


def daily_report_status(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, daily.DAILY_REPORT_STATUS, window)


def daily_incidents(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, daily.DAILY_INCIDENTS, window)


# -- monthly reports ----------------------------------------------------------


def monthly_agency(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, monthly.MONTHLY_AGENCY, window)


def monthly_agency_by_vendor(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, monthly.MONTHLY_AGENCY_BY_VENDOR, window)


def monthly_offroll(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, monthly.MONTHLY_OFFROLL, window)


def monthly_onroll_staffing(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, monthly.MONTHLY_ONROLL_STAFFING, window)


def monthly_devices(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, monthly.MONTHLY_DEVICES, window)


def monthly_devices_by_type(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, monthly.MONTHLY_DEVICES_BY_TYPE, window)


def offroll_mean_across_sites(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return monthly.offroll_mean_across_sites(Sources.parquet(spark, source_dir), window, DEFAULT_CONFIG)


# -- scorecards -----------------------------------------------------------------


def daily_scorecard(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, scorecards.DAILY_SCORECARD, window)


def monthly_scorecard(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, scorecards.MONTHLY_SCORECARD, window)


def monthly_incident_cctv(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, scorecards.MONTHLY_INCIDENT_CCTV, window)


def monthly_scorecard_by_month(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return run_into_new_table(spark, source_dir, scorecards.MONTHLY_SCORECARD_BY_MONTH, window)


# -- scorecard blocks on their own -------------------------------------------------


def day_highlights(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return blocks.day_highlights(Sources.parquet(spark, source_dir), window)


def day_staff(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return blocks.day_staff(Sources.parquet(spark, source_dir), window)


def day_agency(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return blocks.day_agency(Sources.parquet(spark, source_dir), window)


def day_cameras(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return blocks.day_cameras(Sources.parquet(spark, source_dir), window, DEFAULT_CONFIG)


def day_access(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return blocks.day_access(Sources.parquet(spark, source_dir), window, DEFAULT_CONFIG)


def day_all_devices(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return blocks.day_all_devices(Sources.parquet(spark, source_dir), window, DEFAULT_CONFIG)


def _per_active_site(org: Org, block: DataFrame, fill: bool = True) -> DataFrame:
    """A period block for every active site (zeros without facts), or only where it has a row."""
    measures = [c for c in block.columns if c != "siid"]
    if not fill:
        return block.join(org.ids(), "siid", "left_semi").select("siid", *measures)
    zero = F.lit(0).cast("bigint")
    return org.frame.select("siid").join(block, "siid", "left").select(
        "siid", *[F.coalesce(F.col(m), zero).alias(m) for m in measures]
    )


def _period_block(spark: SparkSession, source_dir: str, window: DateRange, make, fill: bool = True) -> DataFrame:
    sources = Sources.parquet(spark, source_dir)
    org = sites_only(sources, DEFAULT_CONFIG)
    return _per_active_site(org, make(sources, blocks.Periods(window), org), fill)


def period_incidents(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return _period_block(spark, source_dir, window, blocks.period_incidents)


def period_intelligence(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return _period_block(spark, source_dir, window, blocks.period_intelligence)


def period_vigilance(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return _period_block(spark, source_dir, window, blocks.period_vigilance)


def period_highlights(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return _period_block(spark, source_dir, window, blocks.period_highlights)


def period_staff(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return _period_block(spark, source_dir, window, blocks.period_staff)


def period_agency(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return _period_block(spark, source_dir, window, blocks.period_agency)


def _devices_of(cls: str):
    def make(sources, periods, org):
        return blocks.period_devices(sources, periods, DEFAULT_CONFIG, org, [cls])

    return make


def period_cameras(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return _period_block(spark, source_dir, window, _devices_of("cameras"))


def period_access(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return _period_block(spark, source_dir, window, _devices_of("access"))


def period_all_devices(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return _period_block(spark, source_dir, window, _devices_of("all"))


def period_cctv_per_report(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    return _period_block(spark, source_dir, window, blocks.period_cctv_per_report, fill=False)


# -- scheduled single-day loads ---------------------------------------------------

# Run instants of the scheduled loads as the sample data expects them.
AGENCY_TODAY_RUN = "2024-03-15T20:00:00Z"
CCTV_YESTERDAY_RUN = "2024-03-01T02:00:00Z"


def daily_agency_today(spark: SparkSession, source_dir: str, run_at: str = AGENCY_TODAY_RUN) -> DataFrame:
    """Today's agency strength, today being the sites' local day at ``run_at``."""
    return run_into_new_table(spark, source_dir, daily.DAILY_AGENCY_TODAY, today_range(run_at, SITE_ZONE))


def daily_cctv_yesterday(spark: SparkSession, source_dir: str, run_at: str = CCTV_YESTERDAY_RUN) -> DataFrame:
    """Yesterday's cctv highlight, yesterday being the local day before ``run_at``."""
    return run_into_new_table(spark, source_dir, daily.DAILY_CCTV, yesterday_range(run_at, SITE_ZONE))


# -- dimensions -------------------------------------------------------------------


def active_site_org(spark: SparkSession, source_dir: str) -> DataFrame:
    """The validated organisation dimension of the active sites."""
    return site_org(Sources.parquet(spark, source_dir), DEFAULT_CONFIG).frame


def fiscal_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.fiscal_calendar(Sources.parquet(spark, source_dir))


# -- sequences of runs into one table -----------------------------------------------

# The two overlapping daily cctv loads: the first half year, then September on.
FIRST_LOAD = DateRange("2023-04-01", "2023-09-30")
SECOND_LOAD = DateRange("2023-09-01", "2024-03-31")
# Entry time before which the first agency load saw its rows.
LATE_ROWS_CUTOFF = "2024-03-01T00:00:00"
MARCH_2024 = month_range(2024, 3)


def _two_cctv_loads(spark: SparkSession, source_dir: str):
    table = new_table(spark, daily.DAILY_CCTV)
    results = loads.run_ranges(daily.DAILY_CCTV, Sources.parquet(spark, source_dir), [FIRST_LOAD, SECOND_LOAD], table)
    return table, results


def upsert_overlapping_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily cctv table after two overlapping loads: updates keep their ids, new keys follow the maximum."""
    table, _ = _two_cctv_loads(spark, source_dir)
    return table.read()


def merge_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the second of the two overlapping cctv loads inserted and updated."""
    _, results = _two_cctv_loads(spark, source_dir)
    return results[-1].to_frame(spark)


def backfill_daily_devices_by_month(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    """Daily device health loaded one calendar month at a time, in date order."""
    table = new_table(spark, daily.DAILY_DEVICES)
    loads.backfill_by_month(daily.DAILY_DEVICES, Sources.parquet(spark, source_dir), window, table)
    return table.read()


def append_by_category(spark: SparkSession, source_dir: str, window: DateRange = MARCH_2024) -> DataFrame:
    """Daily staff per vendor appended twice over the same range: every row twice, with new ids."""
    table = new_table(spark, daily.DAILY_AGENCY_BY_VENDOR)
    loads.run_ranges(daily.DAILY_AGENCY_BY_VENDOR, Sources.parquet(spark, source_dir), [window, window], table, mode="append")
    return table.read()


def late_rows_restatement(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    """Daily agency strength loaded from rows entered before the cut-off, then reloaded from all rows."""
    table = new_table(spark, daily.DAILY_AGENCY)
    loads.restate_after_late_rows(daily.DAILY_AGENCY, Sources.parquet(spark, source_dir), window, table, LATE_ROWS_CUTOFF)
    return table.read()


def month_to_date_restatement(spark: SparkSession, source_dir: str, month: DateRange = MARCH_2024) -> DataFrame:
    """Monthly agency strength rerun every day of a month over the month to date.

    Each run reads the facts of its own day and takes the means from the totals stored so far.
    """
    table = new_table(spark, monthly.MONTHLY_AGENCY)
    sources = Sources.parquet(spark, source_dir)
    totals = DayTotals(monthly.MONTHLY_AGENCY, work_path(spark, "day-totals"))
    for run in loads.month_to_date_runs(month):
        totals.run(sources, run.end, table, days=[run.end])
    return table.read()


# Day of each run of the range repair, and the days it is asked for.
REPAIR_RUNS = (
    (dt.date(2024, 1, 10), DateRange("2023-04-01", "2024-01-10")),
    (dt.date(2024, 3, 20), DateRange("2024-01-25", "2024-03-31")),
)


def monthly_range_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly device health after a first load and a later repair of some of its days.

    Each run sees the rows entered by its day and restates whole months up to that day;
    months outside the asked range stay as they are stored.
    """
    table = new_table(spark, monthly.MONTHLY_DEVICES)
    sources = Sources.parquet(spark, source_dir)
    for run_day, asked in REPAIR_RUNS:
        known = sources.as_known_before(dt.datetime.combine(run_day + dt.timedelta(days=1), dt.time()))
        monthly.MONTHLY_DEVICES.run(known, asked, table, run_day=run_day)
    return table.read()


# -- analyses -----------------------------------------------------------------------


def device_outages(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    """Spells of reporting days on which no device of a type worked at a site."""
    return analysis.device_outages(Sources.parquet(spark, source_dir), window)


def missing_report_days(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    """Per active site and month, days with and without a daily report."""
    return analysis.missing_report_days(Sources.parquet(spark, source_dir), window)


def org_monthly_summary(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    """Guards, devices and incidents per month for business units, verticals and in total."""
    return analysis.org_monthly_summary(Sources.parquet(spark, source_dir), window)


def vendor_fill_rate(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    """How many of the authorized guards each vendor provided per month, and its place among vendors."""
    return analysis.vendor_fill_rate(Sources.parquet(spark, source_dir), window)


def vendor_turnover(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    """Guard vendors that started, stopped or took over at each site, month by month."""
    return analysis.vendor_turnover(Sources.parquet(spark, source_dir), window)


def quarterly_site_ranking(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    """Each active site's device health and guard strength per fiscal quarter, and its place in its vertical."""
    return comparisons.quarterly_site_ranking(Sources.parquet(spark, source_dir), window)


def incident_conditions(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    """Whether incidents are more frequent than usual on days with too few guards or failing cameras."""
    return comparisons.incident_conditions(Sources.parquet(spark, source_dir), window)


# -- data quality -------------------------------------------------------------------


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts per fact table; rows of unknown sites are quarantined to a side table."""
    return quality.check_sources(Sources.parquet(spark, source_dir), work_path(spark, "quarantine"))


def entry_lag_report(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    """Per report fact table, rows by days between report day and entry, and the largest lag."""
    return quality.entry_lag(Sources.parquet(spark, source_dir), window)


# -- scheduled batches ----------------------------------------------------------------

DAILY_REPORTS = (
    daily.DAILY_ACS,
    daily.DAILY_CCTV,
    daily.DAILY_AGENCY,
    daily.DAILY_AGENCY_BY_VENDOR,
    daily.DAILY_OFFROLL,
    daily.DAILY_ONROLL,
    daily.DAILY_ONROLL_STAFFING,
    daily.DAILY_DEVICES,
    daily.DAILY_DEVICES_BY_TYPE,
    daily.DAILY_VISITORS,
    daily.DAILY_REPORT_STATUS,
    daily.DAILY_INCIDENTS,
    scorecards.DAILY_SCORECARD,
)
MONTHLY_REPORTS = (
    monthly.MONTHLY_AGENCY,
    monthly.MONTHLY_AGENCY_BY_VENDOR,
    monthly.MONTHLY_OFFROLL,
    monthly.MONTHLY_ONROLL_STAFFING,
    monthly.MONTHLY_DEVICES,
    monthly.MONTHLY_DEVICES_BY_TYPE,
    scorecards.MONTHLY_SCORECARD,
    scorecards.MONTHLY_INCIDENT_CCTV,
)
# Run instants of the scheduled batches as the sample data expects them.
DAILY_BATCH_RUN = "2024-03-01T02:00:00Z"
MONTHLY_BATCH_RUN = "2024-03-15T20:00:00Z"


def daily_batch(spark: SparkSession, source_dir: str, run_at: str = DAILY_BATCH_RUN) -> DataFrame:
    """The nightly load: every daily report for the sites' local yesterday, each into its own table."""
    return loads.run_batch(
        spark, DAILY_REPORTS, Sources.parquet(spark, source_dir), yesterday_range(run_at, SITE_ZONE), work_path(spark, "daily")
    )


def monthly_batch(spark: SparkSession, source_dir: str, run_at: str = MONTHLY_BATCH_RUN) -> DataFrame:
    """The daily month-to-date load: the monthly reports and period scorecards, each into its own table."""
    month = month_to_date_range(run_at, SITE_ZONE)
    return loads.run_batch(spark, MONTHLY_REPORTS, Sources.parquet(spark, source_dir), month, work_path(spark, "monthly"), run_day=month.end)


# -- publishing -------------------------------------------------------------------------


PUBLISHED = {"dbo.DASHBOARD_DAILY_CCTV": daily.DAILY_CCTV, "dbo.DASHBOARD_MONTHLY_AGENCY": monthly.MONTHLY_AGENCY}


def published_rows(spark: SparkSession, source_dir: str, report: Report, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    """A report's dashboard rows as they are staged for the database, one per report key."""
    return jdbc.stage_rows(run_into_new_table(spark, source_dir, report, window), report.table.key)


def sqlserver_dashboard_sync(
    spark: SparkSession,
    source_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    targets: dict[str, Report] = PUBLISHED,
) -> DataFrame:
    """Publish dashboard tables to the reporting database by staging their rows and merging on the report keys.

    Returns the target table, its key and the staged rows' ``rowid``, key and month.  Without ``url``
    the job stops after staging (a dry run); with it, the rows are written to ``<target>_staging``
    and merged into the target.  Matched rows keep the id they have in the database.
    """
    out = []
    for target, report in targets.items():
        key = list(report.table.key)
        staged = published_rows(spark, source_dir, report)
        if url:
            jdbc.publish(staged, url, target, key, [c for c in staged.columns if c not in (*key, "rowid")], properties or {})
        out.append(staged.select(F.lit(target).alias("target"), "rowid", F.to_json(F.struct(*key)).alias("key"), "year", "month"))
    return reduce(DataFrame.union, out)


def dashboard_audit(spark: SparkSession, source_dir: str, window: DateRange = FISCAL_YEAR_2023) -> DataFrame:
    """Site-days to load again, because rows came in after the load at noon of the next day."""
    return comparisons.dashboard_audit(Sources.parquet(spark, source_dir), window)


def category_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendors, roles, device and visitor types written in several ways, with a preferred spelling for each."""
    return comparisons.category_spellings(Sources.parquet(spark, source_dir))

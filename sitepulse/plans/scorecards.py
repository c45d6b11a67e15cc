"""Site scorecards.

* ``daily_scorecard`` -- one row per active site-day with a highlights form:
  the final form widened with same-day staff, agency and device totals.
* ``monthly_scorecard`` -- one row per active site for a whole range taken as
  one period (labelled from its first day), facts or not.
* ``monthly_incident_cctv`` -- incident counts and cameras per highlights form
  for every active site over the range.
* ``monthly_scorecard_by_month`` -- the period scorecard with each calendar
  month of the range its own period and day count.

Blocks are aggregated first on narrow keys, then joined; every block's
aggregate is hash-partitioned on the join key already, so the joins add no
further shuffle of the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.config import DateRange, ReportConfig
from sitepulse.functions.calendar import daily_calendar, fiscal_quarter_label, month_name, period_label
from sitepulse.operators.merge import TableSpec
from sitepulse.operators.org import site_org, with_org
from sitepulse.plans import blocks as B
from sitepulse.plans.report import SITECOUNT, Report, daily_schema, longs, period_schema
from sitepulse.schemas import ORG_COLUMNS
from sitepulse.sources.tables import Sources

# -- daily scorecard -----------------------------------------------------------

DAY_MEASURES = (
    longs("cctv", "acs", "toolbox", "training", "securitymockdrills", "surpriseround")
    + SITECOUNT
    + longs("sec_staff_req", "sec_staff_avl", "sec_staff_def", "agency_auth", "agency_avl", "agency_def", "agency_count")
    + [("agency_avl_avg", T.DecimalType(10, 0))]
    + longs(*B.DAY_CAMERAS.outputs(), *B.DAY_ACCESS.outputs(), *B.DAY_ALL.outputs())
)


def daily_scorecard_rows(sources: Sources, window: DateRange, cfg: ReportConfig) -> DataFrame:
    org = site_org(sources, cfg)
    base = with_org(B.day_highlights(sources, window, org), org)
    staff = B.day_staff(sources, window, org).withColumn("_staff", F.lit(True))
    agency = B.day_agency(sources, window, org).withColumn("_agency", F.lit(True))
    devices = B.day_devices(sources, window, cfg, org)
    j = base.join(staff, ["siid", "date"], "left").join(agency, ["siid", "date"], "left").join(devices, ["siid", "date"], "left")
    zero = F.lit(0).cast("bigint")

    def z(c: str):
        return F.coalesce(F.col(c), zero).alias(c)

    # No agency rows: 0 percent.  Rows whose authorised total is 0: NULL percent.
    avl_avg = F.when(F.col("_agency").isNull(), F.lit(0).cast(T.DecimalType(10, 0))).otherwise(F.col("agency_avl_avg"))
    return j.select(
        *ORG_COLUMNS,
        "date",
        *daily_calendar("date"),
        "cctv", "acs", "toolbox", "training", "securitymockdrills", "surpriseround",
        F.lit(1).cast("int").alias("sitecount"),
        *[z(c) for c in ("sec_staff_req", "sec_staff_avl", "sec_staff_def", "agency_auth", "agency_avl", "agency_def", "agency_count")],
        avl_avg.alias("agency_avl_avg"),
        *[z(c) for c in (*B.DAY_CAMERAS.outputs(), *B.DAY_ACCESS.outputs(), *B.DAY_ALL.outputs())],
    )


DAILY_SCORECARD = Report(
    "daily_scorecard",
    TableSpec(
        "daily_scorecard",
        daily_schema(DAY_MEASURES),
        key=("siid", "date"),
        order=("date", "siid"),
        refresh_labels=True,
    ),
    daily_scorecard_rows,
    "day",
)


# -- period scorecards ------------------------------------------------------------

INCIDENT_COUNTS = ("incidentinformation", "incidentreportable", "incidentopen", "incidentclose")
PERIOD_MEASURES = longs(
    *INCIDENT_COUNTS,
    "intelligence", "vigilance",
    "cctv", "acs", "toolboxtalk", "training", "mockdrill", "surprisecheck",
    "sec_staff_req", "sec_staff_avl", "sec_staff_def",
    "agency_auth", "agency_avl", "agency_def",
    *B.PERIOD_CAMERAS.outputs(), *B.PERIOD_ACCESS.outputs(), *B.PERIOD_ALL.outputs(),
)
INCIDENT_CCTV_MEASURES = longs(*INCIDENT_COUNTS, "cctv")


def _period_frame(org_frame: DataFrame, periods: B.Periods) -> DataFrame:
    """Every active site, once per period (per month of the range when cut by month)."""
    if not periods.by_month:
        return org_frame
    w = periods.window
    months = F.sequence(F.lit(w.start.replace(day=1)), F.lit(w.end.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    return org_frame.withColumn("_period", F.explode(months))


def _labels(periods: B.Periods) -> list:
    if periods.by_month:
        p = F.col("_period")
        return [
            F.year(p).alias("year"),
            F.month(p).alias("month"),
            fiscal_quarter_label(p).alias("quarter"),
            month_name(p).alias("monthname"),
        ]
    lab = period_label(periods.window.start)
    return [
        F.lit(lab["year"]).cast("int").alias("year"),
        F.lit(lab["month"]).cast("int").alias("month"),
        F.lit(lab["quarter"]).alias("quarter"),
        F.lit(lab["monthname"]).alias("monthname"),
    ]


def _scorecard(sources: Sources, periods: B.Periods, cfg: ReportConfig, parts: list[DataFrame], measures) -> DataFrame:
    org = site_org(sources, cfg)
    out = _period_frame(org.frame, periods)
    keys = periods.keys()
    for p in parts:
        out = out.join(p, keys, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *ORG_COLUMNS, *_labels(periods), *[F.coalesce(F.col(m), zero).alias(m) for m, _ in measures]
    )


def period_scorecard_rows(sources: Sources, periods: B.Periods, cfg: ReportConfig) -> DataFrame:
    org = site_org(sources, cfg)
    parts = [
        B.period_incidents(sources, periods, org),
        B.period_intelligence(sources, periods, org),
        B.period_vigilance(sources, periods, org),
        B.period_highlights(sources, periods, org),
        B.period_staff(sources, periods, org),
        B.period_agency(sources, periods, org),
        B.period_devices(sources, periods, cfg, org),
    ]
    return _scorecard(sources, periods, cfg, parts, PERIOD_MEASURES)


def monthly_scorecard_rows(sources: Sources, window: DateRange, cfg: ReportConfig) -> DataFrame:
    return period_scorecard_rows(sources, B.Periods(window), cfg)


def monthly_scorecard_by_month_rows(sources: Sources, window: DateRange, cfg: ReportConfig) -> DataFrame:
    return period_scorecard_rows(sources, B.Periods(window, by_month=True), cfg)


def incident_cctv_rows(sources: Sources, window: DateRange, cfg: ReportConfig) -> DataFrame:
    org = site_org(sources, cfg)
    periods = B.Periods(window)
    parts = [B.period_incidents(sources, periods, org), B.period_cctv_per_report(sources, periods, org)]
    return _scorecard(sources, periods, cfg, parts, INCIDENT_CCTV_MEASURES)


PERIOD_KEY = ("siid", "year", "month")

MONTHLY_SCORECARD = Report(
    "monthly_scorecard",
    TableSpec("monthly_scorecard", period_schema(PERIOD_MEASURES), key=PERIOD_KEY, order=("siid",)),
    monthly_scorecard_rows,
    "period",
)

MONTHLY_INCIDENT_CCTV = Report(
    "monthly_incident_cctv",
    TableSpec("monthly_incident_cctv", period_schema(INCIDENT_CCTV_MEASURES), key=PERIOD_KEY, order=("siid",)),
    incident_cctv_rows,
    "period",
)

MONTHLY_SCORECARD_BY_MONTH = Report(
    "monthly_scorecard_by_month",
    TableSpec(
        "monthly_scorecard_by_month", period_schema(PERIOD_MEASURES), key=PERIOD_KEY, order=("year", "month", "siid")
    ),
    monthly_scorecard_by_month_rows,
    "month",
)

"""Daily dashboard reports: one row per active site and report day (or day and category).

Every report reads its facts over an inclusive day range, keeps active sites,
adds the organisation labels and the calendar parts of the day (calendar
quarter), and merges on ``siid, date`` (plus category where it is part of the
grain).  Replayed copies of an entry count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DateRange, ReportConfig
from sitepulse.functions.calendar import daily_calendar
from sitepulse.functions.text import clean_int
from sitepulse.operators.dedup import drop_copies
from sitepulse.operators.merge import TableSpec
from sitepulse.operators.org import only_active, site_org, with_org
from sitepulse.plans.report import SITECOUNT, Report, daily_schema, longs
from sitepulse.plans.rollup import Rollup, rollup_builder
from sitepulse.schemas import ORG_COLUMNS
from sitepulse.sources.tables import Sources

DAY_KEY = ("siid", "date")
DAY_ORDER = ("date", "siid")
CAT_KEY = ("siid", "date", "dsrparamsname")
CAT_ORDER = ("date", "siid", "dsrparamsname")


def _daily(name, measures, build, category=False, key=None, order=None, day_name="date", refresh=False) -> Report:
    spec = TableSpec(
        name=name,
        schema=daily_schema(measures, category, day_name),
        key=key or (CAT_KEY if category else DAY_KEY),
        order=order or (CAT_ORDER if category else DAY_ORDER),
        refresh_labels=refresh,
    )
    return Report(name, spec, build, "day")


# -- highlights: latest non-zero form per site-day --------------------------


def highlight_rows(column: str):
    """The cleaned ``column`` of the highest-``seq`` form whose cleaned value is not 0.

    Copies of a form share its ``seq`` and values, so ``max_by`` needs no copy
    removal; it is partially aggregated before the shuffle on site-day.
    """

    def build(sources: Sources, window: DateRange, cfg: ReportConfig) -> DataFrame:
        org = site_org(sources, cfg)
        f = only_active(sources.fact("dsrkeyhighlights", window), org)
        f = f.select("siid", "dsrdate", "seq", clean_int(column).alias(column)).where(F.col(column) != 0)
        agg = f.groupBy("siid", "dsrdate").agg(F.max_by(column, "seq").alias(column))
        return with_org(agg, org).select(
            *ORG_COLUMNS, F.col("dsrdate").alias("date"), *daily_calendar("dsrdate"), column
        )

    return build


DAILY_ACS = _daily("daily_acs", longs("acs"), highlight_rows("acs"))
DAILY_CCTV = _daily("daily_cctv", longs("cctv"), highlight_rows("cctv"))


# -- staff, devices and visitors: declarative rollups -----------------------

_AGENCY = "dsragencysecstaff"
_ONROLL = "dsrsecstaffonroll"
_DEVICES = "dsrsecauto"
_VISITORS = "dsrvisitormvmt"

DAILY_AGENCY = _daily(
    "daily_agency",
    longs("available", "authorized", "deficiency"),
    rollup_builder(
        Rollup(
            _AGENCY,
            (("available", "available"), ("authorized", "approved"), ("deficiency", "deficiency")),
            exclude="non_guard_daily",
            gate="available",
        )
    ),
)

DAILY_AGENCY_BY_VENDOR = _daily(
    "daily_agency_by_vendor",
    longs("available", "authorized", "deficiency"),
    rollup_builder(
        Rollup(
            _AGENCY,
            (("available", "available"), ("authorized", "authorized"), ("deficiency", "deficiency")),
            by_category=True,
            gate="available",
        )
    ),
    category=True,
)

DAILY_OFFROLL = _daily(
    "daily_offroll",
    longs("available"),
    rollup_builder(Rollup(_AGENCY, (("available", "available"),), exclude="non_guard_daily", gate="available")),
)

DAILY_ONROLL = _daily(
    "daily_onroll",
    longs("available"),
    rollup_builder(Rollup(_ONROLL, (("available", "available"),), exclude="excluded_roles", gate="available")),
)

DAILY_ONROLL_STAFFING = _daily(
    "daily_onroll_staffing",
    longs("available", "required", "gap"),
    rollup_builder(
        Rollup(
            _ONROLL,
            (("available", "available"), ("required", "required"), ("gap", "gap")),
            exclude="excluded_roles",
            gate="available",
        )
    ),
)

DAILY_DEVICES = _daily(
    "daily_devices",
    longs("working", "available", "notworking") + SITECOUNT,
    rollup_builder(
        Rollup(
            _DEVICES,
            (("working", "working"), ("available", "available"), ("notworking", "notworking")),
            gate="working",
            sitecount=True,
        )
    ),
)

DAILY_DEVICES_BY_TYPE = _daily(
    "daily_devices_by_type",
    longs("working", "available", "notworking"),
    rollup_builder(
        Rollup(
            _DEVICES,
            (("working", "working"), ("available", "available"), ("notworking", "notworking")),
            by_category=True,
            gate="working",
        )
    ),
    category=True,
)

DAILY_VISITORS = _daily(
    "daily_visitors",
    longs("invisitorsystem", "outvisitorsystem"),
    rollup_builder(
        Rollup(
            _VISITORS,
            (("invisitorsystem", "invisitor"), ("outvisitorsystem", "outvisitor")),
            by_category=True,
        )
    ),
    category=True,
)

# Today's agency strength sums ``authorized`` itself and writes the daily agency table.
DAILY_AGENCY_TODAY = Report(
    "daily_agency_today",
    DAILY_AGENCY.table,
    rollup_builder(
        Rollup(
            _AGENCY,
            (("available", "available"), ("authorized", "authorized"), ("deficiency", "deficiency")),
            exclude="non_guard_daily",
            gate="available",
        )
    ),
    "day",
)


# -- report workflow status -------------------------------------------------


def report_status_rows(sources: Sources, window: DateRange, cfg: ReportConfig) -> DataFrame:
    """Status rows per site-day: all rows, and those exactly completed / in progress / pending."""
    cats = cfg.categories
    org = site_org(sources, cfg)
    f = only_active(sources.fact("dsrstatus", window), org)
    f = drop_copies(f.select("dsrstatusid", "siid", "dsrdate", "dsrstatus"), "dsrstatusid", within=("siid", "dsrdate"))
    s = F.col("dsrstatus")
    agg = f.groupBy("siid", "dsrdate").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == F.lit(cats.status_completed)).cast("bigint").alias("complete"),
        F.count_if(s == F.lit(cats.status_in_progress)).cast("bigint").alias("inprogress"),
        F.count_if(s == F.lit(cats.status_pending)).cast("bigint").alias("pending"),
    )
    return with_org(agg, org).select(
        *ORG_COLUMNS, "dsrdate", *daily_calendar("dsrdate"), "total", "complete", "inprogress", "pending"
    )


DAILY_REPORT_STATUS = _daily(
    "daily_report_status",
    longs("total", "complete", "inprogress", "pending"),
    report_status_rows,
    key=("siid", "dsrdate"),
    order=("dsrdate", "siid"),
    day_name="dsrdate",
)


# -- incidents ----------------------------------------------------------------

# Report types and statuses the incident counts use.
INFORMATION, REPORTABLE = 1, 2
OPEN, CLOSED = 1, 2


def incident_rows(sources: Sources, window: DateRange, cfg: ReportConfig) -> DataFrame:
    """Incidents of type and status 1 or 2, per site and calendar day of ``occurdate``."""
    org = site_org(sources, cfg)
    f = sources.fact("incidents", window)
    t, s = F.col("reporttypeid"), F.col("statusid")
    f = f.where(t.isin(INFORMATION, REPORTABLE) & s.isin(OPEN, CLOSED))
    f = only_active(f, org).select("siid", F.to_date("occurdate").alias("date"), "reporttypeid", "statusid")
    agg = f.groupBy("siid", "date").agg(
        F.count_if(t == INFORMATION).cast("bigint").alias("incidentinformation"),
        F.count_if(t == REPORTABLE).cast("bigint").alias("incidentreportable"),
        F.count_if(s == OPEN).cast("bigint").alias("incidentopen"),
        F.count_if(s == CLOSED).cast("bigint").alias("incidentclose"),
    )
    return with_org(agg, org).select(
        *ORG_COLUMNS,
        "date",
        *daily_calendar("date"),
        "incidentinformation",
        "incidentreportable",
        "incidentopen",
        "incidentclose",
        (F.col("incidentinformation") + F.col("incidentreportable")).alias("incidentcount"),
        F.lit(1).cast("int").alias("sitecount"),
    )


DAILY_INCIDENTS = _daily(
    "daily_incidents",
    longs("incidentinformation", "incidentreportable", "incidentopen", "incidentclose", "incidentcount")
    + SITECOUNT,
    incident_rows,
    order=("siid", "date"),
)

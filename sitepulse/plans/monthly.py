"""Monthly dashboard reports: integer means per active site and calendar month.

They read raw facts (monthly means are not additive over daily tables),
group by site and calendar month, label the month with its fiscal quarter and
merge on ``siid, year, month`` (plus category where it is part of the grain).
A range of many months yields one row per site and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DateRange, ReportConfig
from sitepulse.operators.aggregates import mean_across_sites
from sitepulse.operators.merge import TableSpec
from sitepulse.operators.org import sites_only
from sitepulse.plans.report import SITECOUNT, Report, longs, monthly_schema
from sitepulse.plans.rollup import Rollup, rollup_builder, site_rows
from sitepulse.sources.tables import Sources

MONTH_KEY = ("siid", "year", "month")
MONTH_ORDER = ("year", "month", "siid")
CAT_KEY = ("siid", "year", "month", "dsrparamsname")
CAT_ORDER = ("year", "month", "siid", "dsrparamsname")


def _monthly(name, measures, rollup: Rollup, order=None) -> Report:
    cat = rollup.by_category
    spec = TableSpec(
        name=name,
        schema=monthly_schema(measures, cat),
        key=CAT_KEY if cat else MONTH_KEY,
        order=order or (CAT_ORDER if cat else MONTH_ORDER),
    )
    return Report(name, spec, rollup_builder(rollup), "month", rollup)


_AGENCY = "dsragencysecstaff"

OFFROLL_ROLLUP = Rollup(
    _AGENCY, (("available", "available"),), exclude="non_guard_monthly", gate="available", mean="reporting_day"
)

MONTHLY_AGENCY = _monthly(
    "monthly_agency",
    longs("available", "authorized", "deficiency"),
    Rollup(
        _AGENCY,
        (("available", "available"), ("authorized", "authorized"), ("deficiency", "deficiency")),
        exclude="non_guard_monthly",
        gate="available",
        mean="reporting_day",
    ),
)

MONTHLY_AGENCY_BY_VENDOR = _monthly(
    "monthly_agency_by_vendor",
    longs("available", "authorized", "deficiency"),
    Rollup(
        _AGENCY,
        (("available", "available"), ("authorized", "approved"), ("deficiency", "deficiency")),
        by_category=True,
        exclude="non_guard_monthly",
        gate="available",
        mean="reporting_day",
    ),
)

MONTHLY_OFFROLL = _monthly("monthly_offroll", longs("available"), OFFROLL_ROLLUP)

MONTHLY_ONROLL_STAFFING = _monthly(
    "monthly_onroll_staffing",
    longs("available", "required", "gap"),
    Rollup(
        "dsrsecstaffonroll",
        (("available", "available"), ("required", "required"), ("gap", "gap")),
        exclude="excluded_roles",
        gate="available",
        mean="row",
    ),
    order=("siid", "year", "month"),
)

MONTHLY_DEVICES = _monthly(
    "monthly_devices",
    longs("available", "working", "notworking") + SITECOUNT,
    Rollup(
        "dsrsecauto",
        (("available", "available"), ("working", "working"), ("notworking", "notworking")),
        gate="available",
        mean="reporting_day",
        sitecount=True,
    ),
)

MONTHLY_DEVICES_BY_TYPE = _monthly(
    "monthly_devices_by_type",
    longs("available", "working", "notworking"),
    Rollup(
        "dsrsecauto",
        (("available", "available"), ("working", "working"), ("notworking", "notworking")),
        by_category=True,
        gate="available",
        mean="reporting_day",
    ),
)


def offroll_mean_across_sites(sources: Sources, window: DateRange, cfg: ReportConfig) -> DataFrame:
    """Per calendar month, the plain mean of the sites' monthly off-roll figures and the site count."""
    org = sites_only(sources, cfg)
    monthly = site_rows(OFFROLL_ROLLUP, sources, window, cfg, org).join(org.ids(), "siid", "left_semi")
    return mean_across_sites(monthly, ["_month"], "available", "available_mean", "sites").select(
        F.year("_month").alias("year"), F.month("_month").alias("month"), "available_mean", F.col("sites").cast("bigint")
    )

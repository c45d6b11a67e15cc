"""Analyses across days, sites and vendors: outages, reporting gaps, summaries and comparisons.

They are read, not merged into dashboard tables.  Facts are first reduced to one row per site and
day or month, so what follows handles at most a few hundred rows per site however many it files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, DateRange, ReportConfig
from sitepulse.functions.numeric import percent
from sitepulse.operators.aggregates import sum_measures, total
from sitepulse.operators.dedup import drop_copies
from sitepulse.operators.filters import exclude_categories
from sitepulse.operators.org import Org, only_active, site_org, sites_only
from sitepulse.plans import blocks
from sitepulse.plans.rollup import CATEGORY, Rollup, site_rows
from sitepulse.sources.tables import Sources


def device_outages(sources: Sources, window: DateRange, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per outage: all days without a working device and with no working day between them.

    A day counts if devices worked, or if none did though some were available.  Down days of a site
    and device type belong to one outage when the same working day is the next to follow, which is
    also the day of recovery.
    """
    sites = sites_only(sources, cfg)
    rows = only_active(sources.fact("dsrsecauto", window).where(F.col("working").isNotNull()), sites)
    rows = drop_copies(rows.select("dsrid", "siid", "dsrdate", CATEGORY, "working", "available"), "dsrid", within=("siid", "dsrdate"))
    days = sum_measures(rows, ["siid", CATEGORY, "dsrdate"], {"working": "working", "available": "available"})
    # Latest day first: a frame that only grows is computed in one pass.
    following = Window.partitionBy("siid", CATEGORY).orderBy(F.desc("dsrdate")).rowsBetween(Window.unboundedPreceding, -1)
    next_up = F.min(F.when(F.col("working") > 0, F.col("dsrdate"))).over(following)
    down = days.withColumn("restored_on", next_up).where("working = 0 and available > 0")
    outages = down.groupBy("siid", CATEGORY, "restored_on").agg(
        F.min("dsrdate").alias("first_day"),
        F.max("dsrdate").alias("last_day"),
        F.count(F.lit(1)).alias("down_days"),
        F.max("available").alias("devices"),
    )
    return outages.join(sites.rows(), "siid").select(
        "siid", "siname", CATEGORY, "first_day", "last_day", "down_days", "devices", "restored_on"
    )


def _months(window: DateRange) -> Column:
    """The first days of the window's months, one row each."""
    return F.explode(F.array(*[F.lit(m.start.replace(day=1)) for m in window.months()]))


def missing_report_days(sources: Sources, window: DateRange, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per active site and calendar month of ``window`` (whole months): reported, completed and missing days.

    The longest gap is found between neighbouring reported days of the month, its edges included.
    """
    sites = sites_only(sources, cfg)
    completed = F.coalesce(F.col("dsrstatus") == F.lit(cfg.categories.status_completed), F.lit(False))
    days = only_active(sources.fact("dsrstatus", window), sites).groupBy("siid", "dsrdate").agg(F.max(completed).alias("completed"))
    months = days.groupBy("siid", F.trunc("dsrdate", "month").alias("_month")).agg(
        F.sort_array(F.collect_list(F.dayofmonth("dsrdate"))).alias("_days"),  # at most 31
        F.count_if("completed").alias("completed_days"),
    )
    grid = sites.frame.select("siid", "siname", _months(window).alias("_month"))
    found = grid.join(months, ["siid", "_month"], "left").withColumns(
        {
            "_days": F.coalesce("_days", F.array().cast("array<int>")),
            "calendar_days": F.dayofmonth(F.last_day("_month")).cast("bigint"),
        }
    )
    before, after = F.concat(F.array(F.lit(0)), "_days"), F.concat("_days", F.array((F.col("calendar_days") + 1).cast("int")))
    reported = F.size("_days").cast("bigint")
    return found.select(
        "siid",
        "siname",
        F.year("_month").alias("year"),
        F.month("_month").alias("month"),
        "calendar_days",
        reported.alias("reported_days"),
        F.coalesce("completed_days", F.lit(0)).cast("bigint").alias("completed_days"),
        (F.col("calendar_days") - reported).alias("missing_days"),
        F.array_max(F.zip_with(before, after, lambda a, b: b - a - 1)).cast("bigint").alias("longest_gap"),
        percent(reported, "calendar_days", 2).alias("reported_percent"),
    )


GUARDS = Rollup(
    "dsragencysecstaff",
    (("guards_available", "available"), ("guards_authorized", "authorized")),
    exclude="non_guard_monthly",
    gate="available",
    mean="reporting_day",
)
DEVICES = Rollup(
    "dsrsecauto",
    (("devices_available", "available"), ("devices_working", "working")),
    gate="available",
    mean="reporting_day",
)
SUMMARY = ("sites", "guards_available", "guards_authorized", "devices_available", "devices_working", "incidents", "incidentopen")


def org_monthly_summary(sources: Sources, window: DateRange, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sums of the active sites' monthly figures per business unit, per vertical and in total.

    Every site counts in every month, with or without facts.  The figures are stacked and summed
    once instead of joined; verticals and the total are then summed from the business units.
    """
    org = site_org(sources, cfg)
    incidents = blocks.period_incidents(sources, blocks.Periods(window, by_month=True), org)
    parts = [
        org.frame.select("siid", _months(window).alias("_month"), F.lit(1).cast("bigint").alias("sites")),
        site_rows(GUARDS, sources, window, cfg, org),
        site_rows(DEVICES, sources, window, cfg, org),
        incidents.select(
            "siid",
            F.col("_period").alias("_month"),
            (F.col("incidentinformation") + F.col("incidentreportable")).alias("incidents"),
            "incidentopen",
        ),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    units = ["vid", "vname", "buid", "buname"]
    business = stacked.join(org.rows().select("siid", *units), "siid").groupBy("_month", *units).agg(*[total(c).alias(c) for c in SUMMARY])
    month, vertical = F.col("_month"), [F.col("_month"), F.col("vid"), F.col("vname")]
    every = [month, *map(F.col, units)]
    levels = business.groupingSets([every, vertical, [month]], *every).agg(
        F.grouping("vid").alias("_all"), F.grouping("buid").alias("_vertical"), *[F.sum(c).alias(c) for c in SUMMARY]
    )
    level = F.when(F.col("_all") == 1, "total").when(F.col("_vertical") == 1, "vertical").otherwise("business")
    return levels.select(
        F.year("_month").alias("year"), F.month("_month").alias("month"), level.alias("level"), "vid", "buid", "vname", "buname", *SUMMARY
    )


def vendor_months(sources: Sources, window: DateRange, cfg: ReportConfig, sites: Org) -> DataFrame:
    """Guards ``authorized`` and ``available`` per site, ``vendor`` and ``_month``.

    Vendor names are compared without outer spaces and in upper case.  Sites that are not active
    may remain, as in :func:`only_active`.
    """
    vendor = F.upper(F.trim(CATEGORY))
    rows = sources.fact("dsragencysecstaff", window).withColumn("vendor", vendor).where("vendor <> ''")
    rows = only_active(exclude_categories(rows, cfg.categories.non_guard_monthly, "vendor"), sites)
    rows = drop_copies(rows.select("dsrid", "siid", "dsrdate", "vendor", "authorized", "available"), "dsrid", within=("siid", "dsrdate"))
    return rows.groupBy("siid", "vendor", F.trunc("dsrdate", "month").alias("_month")).agg(
        total("authorized").alias("authorized"), total("available").alias("available")
    )


def vendor_fill_rate(sources: Sources, window: DateRange, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Guards authorized and present per vendor and calendar month over all active sites.

    Vendors are placed by fill rate within their month; equal rates share a place.
    """
    sites = sites_only(sources, cfg)
    # Per site first: sites are then counted without a distinct, and no vendor's rows meet in one task.
    months = vendor_months(sources, window, cfg, sites).join(sites.ids(), "siid", "left_semi").groupBy("vendor", "_month").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("authorized").alias("authorized"), F.sum("available").alias("available")
    )
    rated = months.withColumn("fill_percent", percent("available", "authorized", 2))
    place = F.rank().over(Window.partitionBy("_month").orderBy(F.desc_nulls_last("fill_percent")))
    return rated.select(
        "vendor",
        F.year("_month").alias("year"),
        F.month("_month").alias("month"),
        "sites",
        "authorized",
        "available",
        "fill_percent",
        F.when(F.col("fill_percent").isNotNull(), place).alias("place"),
    )


def vendor_turnover(sources: Sources, window: DateRange, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per active site and month with guards: its vendors, and which of them started or stopped.

    A vendor serves a site in a month if it had guards there.  Each month is compared with the
    site's last month with guards before it, so a month without reports is no change of vendor;
    the first has nothing to compare with.  Where vendors both start and stop, so many were
    ``replaced``.
    """
    sites = sites_only(sources, cfg)
    serving = vendor_months(sources, window, cfg, sites).where("available > 0")
    months = serving.groupBy("siid", "_month").agg(F.sort_array(F.collect_set("vendor")).alias("_now"))  # a site has few vendors
    compared = months.withColumn("_before", F.lag("_now").over(Window.partitionBy("siid").orderBy("_month"))).withColumns(
        {"_started": F.array_except("_now", "_before"), "_stopped": F.array_except("_before", "_now")}
    )

    def count(vendors: str) -> Column:
        return F.when(F.col(vendors).isNotNull(), F.size(vendors)).cast("bigint")

    return compared.join(sites.rows(), "siid").select(
        "siid",
        "siname",
        F.year("_month").alias("year"),
        F.month("_month").alias("month"),
        count("_now").alias("vendors"),
        count("_started").alias("started"),
        count("_stopped").alias("stopped"),
        F.when(F.col("_before").isNotNull(), F.least(count("_started"), count("_stopped"))).alias("replaced"),
        F.array_join("_started", ", ").alias("started_vendors"),
        F.array_join("_stopped", ", ").alias("stopped_vendors"),
    )

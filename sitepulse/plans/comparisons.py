"""Comparisons that lead to action: stale dashboard figures, mixed-up names, site rankings, and
whether incidents go with short staffing or failing cameras.

As in the analyses, facts are first reduced to one row per site and day, quarter or spelling.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, DateRange, ReportConfig
from sitepulse.functions.calendar import fiscal_quarter
from sitepulse.functions.numeric import percent
from sitepulse.operators.aggregates import total
from sitepulse.operators.dedup import drop_copies
from sitepulse.operators.filters import active_sites, exclude_categories, gate
from sitepulse.operators.org import Org, only_active, sites_only
from sitepulse.plans.rollup import CATEGORY
from sitepulse.schemas import FACTS
from sitepulse.sources.tables import Sources

#: Audited figures: report, its source and measure, and the category list it excludes.
AUDITED = (
    ("daily_offroll", "dsragencysecstaff", "available", "non_guard_daily"),
    ("daily_onroll", "dsrsecstaffonroll", "available", "excluded_roles"),
    ("daily_devices", "dsrsecauto", "working", None),
)


def _entries(sources: Sources, name: str, window: DateRange, sites: Org, exclude: Sequence[str] | None, *columns: str | Column) -> DataFrame:
    """A fact's entries over ``window``, each once, with these columns besides site and day."""
    f = sources.fact(name, window)
    if exclude is not None:
        f = exclude_categories(f, exclude)
    id_col = FACTS[name][0]
    return drop_copies(only_active(f, sites).select(id_col, "siid", "dsrdate", *columns), id_col, within=("siid", "dsrdate"))


def dashboard_audit(sources: Sources, window: DateRange, load_hour: int = 12, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Site-days whose figure differs from what a load at ``load_hour`` of the next day saw.

    ``missing`` site-days had no row then, ``changed`` ones another sum.
    """
    sites = sites_only(sources, cfg)
    loaded = F.col("createdon") <= F.col("dsrdate").cast("timestamp_ntz") + F.expr(f"INTERVAL {24 + load_hour} HOURS")
    found = []
    for report, source, measure, exclude in AUDITED:
        excluded = getattr(cfg.categories, exclude) if exclude else None
        entries = gate(_entries(sources, source, window, sites, excluded, measure, loaded.alias("loaded")), measure)
        days = entries.groupBy("siid", "dsrdate").agg(
            F.sum(F.when(F.col("loaded"), F.col(measure))).alias("stored"), F.sum(measure).alias("actual")
        )
        found.append(days.where(~F.col("stored").eqNullSafe(F.col("actual"))).withColumn("report", F.lit(report)))
    outdated = reduce(DataFrame.union, found).join(sites.ids(), "siid", "left_semi")
    finding = F.when(F.col("stored").isNull(), "missing").otherwise("changed")
    return outdated.select("report", "siid", F.col("dsrdate").alias("date"), finding.alias("finding"), "stored", "actual")


def _placed(rows: DataFrame, measure: str, place: str) -> DataFrame:
    """``rows`` with their place by ``measure`` within quarter and vertical, the highest first.

    A vertical may hold most sites, so it is not sorted as a whole: places follow from how many
    sites have each value, and rounded percentages take few.
    """
    values = rows.where(F.col(measure).isNotNull()).groupBy("quarter", "vid", measure).agg(F.count(F.lit(1)).alias("_sites"))
    higher = Window.partitionBy("quarter", "vid").orderBy(F.desc(measure)).rowsBetween(Window.unboundedPreceding, -1)
    values = values.select(
        F.col("quarter").alias("_quarter"), F.col("vid").alias("_vid"), F.col(measure).alias("_value"),
        (1 + F.coalesce(F.sum("_sites").over(higher), F.lit(0))).cast("int").alias(place),
    )
    same = (F.col("quarter") == F.col("_quarter")) & F.col("vid").eqNullSafe(F.col("_vid")) & (F.col(measure) == F.col("_value"))
    return rows.join(values, same, "left").drop("_quarter", "_vid", "_value")


def quarterly_site_ranking(sources: Sources, window: DateRange, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Device health and guard strength of every active site per fiscal quarter of one fiscal year, the
    change from the quarter before, and the site's place in its vertical."""
    sites = sites_only(sources, cfg)
    quarter = fiscal_quarter("dsrdate")
    devices = _entries(sources, "dsrsecauto", window, sites, None, "working", "available").groupBy("siid", quarter.alias("quarter"))
    devices = devices.agg(total("working").alias("working"), total("available").alias("devices"))
    guards = _entries(sources, "dsragencysecstaff", window, sites, cfg.categories.non_guard_monthly, "available", "authorized")
    guards = guards.groupBy("siid", quarter.alias("quarter")).agg(total("available").alias("guards"), total("authorized").alias("authorized"))

    quarters = F.explode(F.array(*map(F.lit, range(1, 5)))).alias("quarter")
    all_sites = active_sites(sources.dimension("site"), cfg.categories.active_status).select("siid", "siname", "vid", quarters)
    rated = all_sites.join(devices, ["siid", "quarter"], "left").join(guards, ["siid", "quarter"], "left")
    rated = rated.select(
        "siid", "siname", "vid", "quarter", percent("working", "devices", 2).alias("device_percent"), percent("guards", "authorized", 2).alias("guard_percent")
    )
    before = Window.partitionBy("siid").orderBy("quarter")
    for kind in ("device", "guard"):
        change = F.col(f"{kind}_percent") - F.lag(f"{kind}_percent").over(before)
        rated = rated.withColumn(f"{kind}_change", change.cast("decimal(10,2)"))
    rated = _placed(_placed(rated, "device_percent", "device_place"), "guard_percent", "guard_place")
    figures = [f"{kind}_{figure}" for kind in ("device", "guard") for figure in ("percent", "change", "place")]
    return rated.select("siid", "siname", "vid", "quarter", *figures)


def incident_conditions(sources: Sources, window: DateRange, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Incidents per vertical on days with too few guards or failing cameras, and how many the sites'
    own averages would give.

    Only days with reports or incidents are built; a site's other days are counted as the rest of the window.
    """
    sites = sites_only(sources, cfg)
    categories = cfg.categories
    short = _entries(sources, "dsragencysecstaff", window, sites, categories.non_guard_daily, "deficiency").groupBy("siid", "dsrdate")
    short = short.agg(F.when(total("deficiency") > 0, "short").otherwise("full").alias("guards"))
    cameras = _entries(sources, "dsrsecauto", window, sites, None, CATEGORY, "notworking").where(F.col(CATEGORY).isin(*categories.camera_types))
    failing = cameras.groupBy("siid", "dsrdate").agg(F.when(total("notworking") > 0, "failing").otherwise("working").alias("cameras"))
    incidents = only_active(sources.fact("incidents", window), sites).where("reporttypeid IN (1, 2) AND statusid IN (1, 2)")
    incidents = incidents.groupBy("siid", F.to_date("occurdate").alias("dsrdate")).agg(F.count(F.lit(1)).alias("incidents"))

    days = short.unionByName(failing, allowMissingColumns=True).unionByName(incidents, allowMissingColumns=True)
    days = days.groupBy("siid", "dsrdate").agg(F.max("guards").alias("guards"), F.max("cameras").alias("cameras"), total("incidents").alias("incidents"))
    alike = days.groupBy("siid", "guards", "cameras").agg(
        F.count(F.lit(1)).alias("site_days"), F.count_if(F.col("incidents") > 0).alias("incident_days"), F.sum("incidents").alias("incidents")
    )
    # One row per site with its at most nine kinds of days, and the kind that nothing was reported of.
    kinds = ["guards", "cameras", "site_days", "incident_days", "incidents"]
    per_site = alike.groupBy("siid").agg(F.collect_list(F.struct(*kinds)).alias("kinds"), F.sum("site_days").alias("known"), F.sum("incidents").alias("all"))
    active = active_sites(sources.dimension("site"), categories.active_status).select("siid", "vid")
    zero = F.lit(0).cast("bigint")
    rest = F.struct(
        F.lit(None).cast("string").alias("guards"), F.lit(None).cast("string").alias("cameras"),
        (F.lit(window.days) - F.coalesce("known", zero)).alias("site_days"), zero.alias("incident_days"), zero.alias("incidents"),
    )
    every = F.concat(F.coalesce("kinds", F.array().cast(per_site.schema["kinds"].dataType)), F.array(rest))
    cells = active.join(per_site, "siid", "left").select("vid", F.coalesce("all", zero).alias("all"), F.explode(every).alias("k")).where("k.site_days > 0")
    usual = F.sum(F.col("k.site_days") * F.col("all")) / F.lit(float(window.days))
    unreported = F.lit("unreported")
    grouped = cells.groupBy("vid", F.coalesce("k.guards", unreported).alias("guards"), F.coalesce("k.cameras", unreported).alias("cameras")).agg(
        *[F.sum(f"k.{c}").alias(c) for c in ("site_days", "incident_days", "incidents")], usual.alias("expected_incidents")
    )
    names = sources.dimension("vertical").select("vid", "vname")
    return grouped.join(names, "vid", "left").select("vid", "vname", "guards", "cameras", "site_days", "incident_days", "incidents", "expected_incidents")


def category_spellings(sources: Sources) -> DataFrame:
    """Names in the fact tables that are written in several ways, with the most common spelling of each.

    Spellings of one name differ only in case and outer spaces.
    """
    found = []
    for table in ("dsragencysecstaff", "dsrsecstaffonroll", "dsrsecauto", "dsrvisitormvmt"):
        rows = sources.fact(table).where(F.trim(CATEGORY) != "")
        rows = drop_copies(rows.select(FACTS[table][0], "siid", "dsrdate", CATEGORY), FACTS[table][0], within=("siid", "dsrdate"))
        # Per site first: sites are then counted without a distinct.
        per_site = rows.groupBy("siid", CATEGORY).agg(F.count(F.lit(1)).alias("rows"), F.max("dsrdate").alias("last_day"))
        found.append(
            per_site.groupBy(F.lit(table).alias("table_name"), F.upper(F.trim(CATEGORY)).alias("name"), F.col(CATEGORY).alias("spelling")).agg(
                F.sum("rows").alias("rows"), F.count("siid").alias("sites"), F.max("last_day").alias("last_day")
            )
        )
    one_name = Window.partitionBy("table_name", "name")
    spellings = reduce(DataFrame.union, found).withColumns(
        {"_ways": F.count(F.lit(1)).over(one_name), "preferred": F.min(F.struct(-F.col("rows"), "spelling")).over(one_name)["spelling"]}
    )
    return spellings.where("_ways > 1").select("table_name", "name", "spelling", "preferred", "rows", "sites", "last_day")

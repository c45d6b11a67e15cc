"""Scorecard blocks: per-site aggregates the scorecards widen their rows with.

Day blocks are keyed by ``siid, date`` and period blocks by ``siid`` (or
``siid, _period`` when a range is cut into calendar months).  No block applies
an exclusion list or a gate, so scorecard figures differ from the
single-topic reports on purpose.  Replayed copies count once.

Blocks take an optional organisation: with it, facts of unknown and inactive
sites are dropped before aggregation (the scorecards); without it every site
id is kept (the day blocks on their own).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DateRange, ReportConfig
from sitepulse.functions.numeric import int_div, percent
from sitepulse.functions.text import clean_int, pair_sum_lenient, pair_sum_strict
from sitepulse.operators.aggregates import total
from sitepulse.operators.dedup import drop_copies
from sitepulse.operators.org import Org, only_active
from sitepulse.plans.daily import CLOSED, INFORMATION, OPEN, REPORTABLE
from sitepulse.sources.tables import Sources

#: What day blocks are grouped on; their rows are shuffled on it once.
SITE_DAY = ("siid", "dsrdate")
HIGHLIGHT_COUNTERS = (
    "cctv", "acs", "toolboxsecurity", "toolboxsafety", "trainingonroll", "trainingoffroll",
    "securitymockdrills", "surpriseround",
)


def _fact(sources: Sources, name: str, window: DateRange, org: Org | None) -> DataFrame:
    f = sources.fact(name, window)
    return only_active(f, org) if org is not None else f


# -- day blocks ---------------------------------------------------------------


def day_highlights(sources: Sources, window: DateRange, org: Org | None = None) -> DataFrame:
    """The highest-``seq`` form per site-day, cleaned; pairs are 0 when either side is missing.

    Each form is cleaned to whole numbers first, so the per-site-day pick is a
    ``max_by`` per counter on fixed-width values (a hash aggregate with a
    map-side partial); copies of a form share its ``seq`` and values.
    """
    f = _fact(sources, "dsrkeyhighlights", window, org)
    cleaned = f.select(
        "siid",
        "dsrdate",
        "seq",
        clean_int("cctv").alias("cctv"),
        clean_int("acs").alias("acs"),
        pair_sum_strict("toolboxsecurity", "toolboxsafety").alias("toolbox"),
        pair_sum_strict("trainingonroll", "trainingoffroll").alias("training"),
        clean_int("securitymockdrills").alias("securitymockdrills"),
        clean_int("surpriseround").alias("surpriseround"),
    )
    outs = ["cctv", "acs", "toolbox", "training", "securitymockdrills", "surpriseround"]
    return cleaned.groupBy("siid", F.col("dsrdate").alias("date")).agg(*[F.max_by(c, "seq").alias(c) for c in outs])


def day_staff(sources: Sources, window: DateRange, org: Org | None = None) -> DataFrame:
    f = _fact(sources, "dsrsecstaffonroll", window, org)
    f = drop_copies(f.select("dsrid", "siid", "dsrdate", "required", "available", "gap"), "dsrid", within=SITE_DAY)
    return f.groupBy("siid", F.col("dsrdate").alias("date")).agg(
        total("required").alias("sec_staff_req"),
        total("available").alias("sec_staff_avl"),
        total("gap").alias("sec_staff_def"),
    )


def day_agency(sources: Sources, window: DateRange, org: Org | None = None) -> DataFrame:
    """Agency sums, distinct vendors and whole-number percent available (NULL when nothing authorised)."""
    f = _fact(sources, "dsragencysecstaff", window, org)
    f = drop_copies(
        f.select("dsrid", "siid", "dsrdate", "dsrparamsname", "authorized", "available", "deficiency"), "dsrid", within=SITE_DAY
    )
    agg = f.groupBy("siid", F.col("dsrdate").alias("date")).agg(
        total("authorized").alias("agency_auth"),
        total("available").alias("agency_avl"),
        total("deficiency").alias("agency_def"),
        F.count_distinct("dsrparamsname").alias("agency_count"),
    )
    return agg.withColumn("agency_avl_avg", percent("agency_avl", "agency_auth", 0))


@dataclass(frozen=True)
class DeviceClass:
    """Output names of one device class and the rows that belong to it."""

    available: str
    working: str
    notworking: str

    def outputs(self) -> list[str]:
        return [self.available, self.working, self.notworking]


DAY_CAMERAS = DeviceClass("cctv_avl", "cctv_working", "cctv_notworking")
DAY_ACCESS = DeviceClass("acs_avl", "acs_working", "acs_notworking")
DAY_ALL = DeviceClass("total_device_avl", "total_device_working", "total_device_notworking")
PERIOD_CAMERAS = DeviceClass("sec_auto_cctv_available", "sec_auto_cctv_working", "sec_auto_cctv_notworking")
PERIOD_ACCESS = DeviceClass("sec_auto_acs_available", "sec_auto_acs_working", "sec_auto_acs_notworking")
PERIOD_ALL = DeviceClass("sec_auto_total_available", "sec_auto_total_working", "sec_auto_total_notworking")


def _device_class_sums(f: DataFrame, keys: list, classes: list[tuple[DeviceClass, Column]], divisor=None):
    """One pass over device rows: per class, sums (or calendar-day means) of the three counters."""
    aggs = []
    for cls, cond in classes:
        for out, src in zip(cls.outputs(), ("available", "working", "notworking")):
            s = total(F.when(cond, F.col(src)))
            aggs.append((int_div(s, divisor) if divisor is not None else s).alias(out))
    return f.groupBy(*keys).agg(*aggs)


def _devices(sources: Sources, window: DateRange, org: Org | None) -> DataFrame:
    f = _fact(sources, "dsrsecauto", window, org)
    columns = ["dsrid", "siid", "dsrdate", "dsrparamsname", "available", "working", "notworking"]
    return drop_copies(f.select(*columns), "dsrid", within=SITE_DAY)


def day_devices(sources: Sources, window: DateRange, cfg: ReportConfig, org: Org | None = None) -> DataFrame:
    """Camera, access-control and all-device sums per site-day, in one aggregate."""
    cats, cat = cfg.categories, F.col("dsrparamsname")
    classes = [(DAY_CAMERAS, cat.isin(list(cats.camera_types))), (DAY_ACCESS, cat.isin(list(cats.access_types))), (DAY_ALL, F.lit(True))]
    f = _devices(sources, window, org)
    return _device_class_sums(f, ["siid", F.col("dsrdate").alias("date")], classes)


def _day_device_block(cls: DeviceClass, cond_of) -> callable:
    def block(sources: Sources, window: DateRange, cfg: ReportConfig, org: Org | None = None) -> DataFrame:
        cond = cond_of(cfg)
        f = _devices(sources, window, org).where(cond)
        return _device_class_sums(f, ["siid", F.col("dsrdate").alias("date")], [(cls, F.lit(True))])

    return block


day_cameras = _day_device_block(DAY_CAMERAS, lambda cfg: F.col("dsrparamsname").isin(list(cfg.categories.camera_types)))
day_access = _day_device_block(DAY_ACCESS, lambda cfg: F.col("dsrparamsname").isin(list(cfg.categories.access_types)))
day_all_devices = _day_device_block(DAY_ALL, lambda cfg: F.lit(True))


# -- period blocks ------------------------------------------------------------


@dataclass(frozen=True)
class Periods:
    """How a range is cut into scorecard periods: whole, or by calendar month.

    With ``by_month`` rows carry ``_period`` (first day of the month) and the
    calendar-day divisor is the month's days within the range.
    """

    window: DateRange
    by_month: bool = False

    def keys(self) -> list[str]:
        return ["siid", "_period"] if self.by_month else ["siid"]

    def tag(self, df: DataFrame, day: Column) -> DataFrame:
        return df.withColumn("_period", F.trunc(day, "month")) if self.by_month else df

    def days(self) -> Column:
        if not self.by_month:
            return F.lit(self.window.days)
        p = F.col("_period")
        last = F.least(F.last_day(p), F.lit(self.window.end))
        first = F.greatest(p, F.lit(self.window.start))
        return F.datediff(last, first) + F.lit(1)


def period_incidents(sources: Sources, periods: Periods, org: Org | None = None) -> DataFrame:
    f = _fact(sources, "incidents", periods.window, org)
    t, s = F.col("reporttypeid"), F.col("statusid")
    f = periods.tag(f.where(t.isin(INFORMATION, REPORTABLE) & s.isin(OPEN, CLOSED)), F.to_date("occurdate"))
    return f.groupBy(*periods.keys()).agg(
        F.count_if(t == INFORMATION).cast("bigint").alias("incidentinformation"),
        F.count_if(t == REPORTABLE).cast("bigint").alias("incidentreportable"),
        F.count_if(s == OPEN).cast("bigint").alias("incidentopen"),
        F.count_if(s == CLOSED).cast("bigint").alias("incidentclose"),
    )


def _period_count(sources: Sources, name: str, time_col: str, out: str, periods: Periods, org: Org | None) -> DataFrame:
    f = periods.tag(_fact(sources, name, periods.window, org), F.to_date(time_col))
    return f.groupBy(*periods.keys()).agg(F.count(F.lit(1)).alias(out))


def period_intelligence(sources: Sources, periods: Periods, org: Org | None = None) -> DataFrame:
    return _period_count(sources, "intelligence", "intelligencedate", "intelligence", periods, org)


def period_vigilance(sources: Sources, periods: Periods, org: Org | None = None) -> DataFrame:
    return _period_count(sources, "vigilance", "occurdate", "vigilance", periods, org)


def _forms(sources: Sources, periods: Periods, org: Org | None) -> DataFrame:
    f = _fact(sources, "dsrkeyhighlights", periods.window, org)
    f = drop_copies(f.select("seq", "siid", "dsrdate", *HIGHLIGHT_COUNTERS), "seq")
    return periods.tag(f, F.col("dsrdate"))


def period_highlights(sources: Sources, periods: Periods, org: Org | None = None) -> DataFrame:
    """Calendar-day means of every form's cleaned counters; each side of a pair is cleaned alone."""
    f = _forms(sources, periods, org)
    d = periods.days()
    return f.groupBy(*periods.keys()).agg(
        int_div(total(clean_int("cctv")), d).alias("cctv"),
        int_div(total(clean_int("acs")), d).alias("acs"),
        int_div(total(pair_sum_lenient("toolboxsecurity", "toolboxsafety")), d).alias("toolboxtalk"),
        int_div(total(pair_sum_lenient("trainingonroll", "trainingoffroll")), d).alias("training"),
        int_div(total(clean_int("securitymockdrills")), d).alias("mockdrill"),
        int_div(total(clean_int("surpriseround")), d).alias("surprisecheck"),
    )


def period_staff(sources: Sources, periods: Periods, org: Org | None = None) -> DataFrame:
    f = _fact(sources, "dsrsecstaffonroll", periods.window, org)
    f = periods.tag(drop_copies(f.select("dsrid", "siid", "dsrdate", "required", "available", "gap"), "dsrid"), F.col("dsrdate"))
    d = periods.days()
    return f.groupBy(*periods.keys()).agg(
        int_div(total("required"), d).alias("sec_staff_req"),
        int_div(total("available"), d).alias("sec_staff_avl"),
        int_div(total("gap"), d).alias("sec_staff_def"),
    )


def period_agency(sources: Sources, periods: Periods, org: Org | None = None) -> DataFrame:
    f = _fact(sources, "dsragencysecstaff", periods.window, org)
    f = periods.tag(
        drop_copies(f.select("dsrid", "siid", "dsrdate", "authorized", "available", "deficiency"), "dsrid"), F.col("dsrdate")
    )
    d = periods.days()
    return f.groupBy(*periods.keys()).agg(
        int_div(total("authorized"), d).alias("agency_auth"),
        int_div(total("available"), d).alias("agency_avl"),
        int_div(total("deficiency"), d).alias("agency_def"),
    )


def _period_camera(cfg: ReportConfig) -> Column:
    # Untyped devices count as cameras in the period figures.
    c = F.col("dsrparamsname")
    return c.isin(list(cfg.categories.camera_types)) | c.isNull()


def period_devices(
    sources: Sources, periods: Periods, cfg: ReportConfig, org: Org | None = None, classes: list[str] | None = None
) -> DataFrame:
    """Calendar-day means of cameras (or untyped), access control and all devices in one aggregate."""
    table = {
        "cameras": (PERIOD_CAMERAS, _period_camera(cfg)),
        "access": (PERIOD_ACCESS, F.col("dsrparamsname").isin(list(cfg.categories.access_types))),
        "all": (PERIOD_ALL, F.lit(True)),
    }
    chosen = [table[c] for c in (classes or ["cameras", "access", "all"])]
    f = periods.tag(_devices(sources, periods.window, org), F.col("dsrdate"))
    return _device_class_sums(f, periods.keys(), chosen, periods.days())


def period_cctv_per_report(sources: Sources, periods: Periods, org: Org | None = None) -> DataFrame:
    """Sum of cleaned ``cctv`` over the number of forms, truncated; only sites (periods) above 0."""
    f = _forms(sources, periods, org)
    agg = f.groupBy(*periods.keys()).agg(int_div(total(clean_int("cctv")), F.count(F.lit(1))).alias("cctv"))
    return agg.where(F.col("cctv") > 0)

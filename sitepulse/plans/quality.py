"""Data quality of the fact tables, and quarantine of rows no report can place.

For every fact table the report counts, over the rows as stored: all rows,
replayed copies (rows beyond one per entry id), rows of sites that do not
exist, rows of sites that exist but are not active, and rows without a
category.  Rows of unknown or inactive sites never reach a dashboard table;
rows of unknown sites are also copied to a side table so they can be traced
and fixed at the source.

Every count is one grouped aggregate per table with the site status attached
by a size-checked broadcast join; the copy count is an exact distinct count on
the entry id, which spreads evenly however skewed the sites are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, DateRange, ReportConfig
from sitepulse.operators.dedup import drop_copies
from sitepulse.schemas import FACTS, SOURCE_SCHEMAS
from sitepulse.sources.tables import Sources

QUALITY_COLUMNS = ("table_name", "rows", "copies", "unknown_site", "inactive_site", "null_category")


def _site_status(sources: Sources, cfg: ReportConfig) -> DataFrame:
    """``siid``, ``sistatus`` and a presence flag per site; broadcast when the site table is small."""
    site = sources.dimension("site").select("siid", "sistatus", F.lit(True).alias("_known"))
    rows = site.count()
    return F.broadcast(site) if rows <= cfg.broadcast_max_sites else site


def _table_quality(name: str, fact: DataFrame, sites: DataFrame, active: str) -> DataFrame:
    id_col = FACTS[name][0]
    has_category = "dsrparamsname" in fact.columns
    known = F.col("_known").isNotNull()
    inactive = known & (F.col("sistatus").isNull() | (F.col("sistatus") != F.lit(active)))
    null_category = (
        F.count_if(F.col("dsrparamsname").isNull()) if has_category else F.lit(None).cast("bigint")
    )
    cols = [id_col, "siid"] + (["dsrparamsname"] if has_category else [])
    return (
        fact.select(*cols)
        .join(sites, "siid", "left")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(id_col).alias("ids"),
            F.count_if(~known).alias("unknown_site"),
            F.count_if(inactive).alias("inactive_site"),
            null_category.alias("null_category"),
        )
        .select(
            F.lit(name).alias("table_name"),
            "rows",
            (F.col("rows") - F.col("ids")).alias("copies"),
            "unknown_site",
            "inactive_site",
            F.col("null_category").cast("bigint").alias("null_category"),
        )
    )


def quarantine_unknown_sites(
    sources: Sources,
    target_dir: str,
    run_id: str | None = None,
    cfg: ReportConfig = DEFAULT_CONFIG,
    names: Iterable[str] = tuple(FACTS),
    parallel: int = 4,
) -> str:
    """Append the rows of sites that do not exist to ``<target_dir>/<table>``, one run folder each.

    Rows keep the fact table's own columns and get ``quarantine_run``; the
    write appends a new partition per run, so nothing already there is
    replaced.  Tables other than ``names`` are not read; up to ``parallel``
    tables are written at once.  Returns the run id.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    sites = _site_status(sources, cfg).select("siid")

    def write(name: str) -> None:
        orphans = sources.table(name).join(sites, "siid", "left_anti").withColumn("quarantine_run", F.lit(run_id))
        orphans.write.mode("append").partitionBy("quarantine_run").parquet(f"{target_dir.rstrip('/')}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, names))
    return run_id


def source_quality(sources: Sources, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per fact table: rows, copies, unknown_site, inactive_site, null_category."""
    sites = _site_status(sources, cfg)
    active = cfg.categories.active_status
    parts = [_table_quality(name, sources.table(name), sites, active) for name in FACTS]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_sources(sources: Sources, target_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count as :func:`source_quality` does, then quarantine from the tables that have rows of unknown sites.

    Counting reads three columns of each table; whole rows are read only where there is something to copy.
    """
    quality = source_quality(sources, cfg)
    counted = quality.collect()  # one row per fact table
    quarantine_unknown_sites(sources, target_dir, cfg=cfg, names=[r["table_name"] for r in counted if r["unknown_site"]])
    return sources.spark.createDataFrame(counted, quality.schema)


LAG_COLUMNS = (
    "table_name", "rows", "before_day", "same_day", "next_day", "within_week", "within_month", "later",
    "max_lag_days",
)


def _table_lag(name: str, fact: DataFrame) -> DataFrame:
    id_col, day_col, _ = FACTS[name]
    f = drop_copies(fact.select(id_col, day_col, "createdon"), id_col)
    lag = F.datediff(F.to_date("createdon"), F.col(day_col))

    def n(cond):
        return F.count_if(cond).cast("bigint")

    return f.agg(
        F.count(F.lit(1)).alias("rows"),
        n(lag < 0).alias("before_day"),
        n(lag == 0).alias("same_day"),
        n(lag == 1).alias("next_day"),
        n(lag.between(2, 7)).alias("within_week"),
        n(lag.between(8, 31)).alias("within_month"),
        n(lag > 31).alias("later"),
        F.max(lag).cast("int").alias("max_lag_days"),
    ).select(F.lit(name).alias("table_name"), *LAG_COLUMNS[1:])


def entry_lag(sources: Sources, window: DateRange) -> DataFrame:
    """How long after its report day each report row was entered, per fact table with an entry time.

    Rows are counted once per entry id, for report days in ``window``, in lag
    buckets of whole days from the report day to the day of ``createdon``:
    before the day, the same day, the next day, 2-7 days, 8-31 days, later;
    plus the largest lag.  The buckets say how far back a scheduled
    restatement must reach to absorb late rows.  Each table is one global
    aggregate after copy removal on the entry id (an even shuffle).
    """
    names = [n for n in FACTS if "createdon" in SOURCE_SCHEMAS[n].fieldNames()]
    parts = [_table_lag(n, sources.fact(n, window)) for n in names]
    return reduce(lambda a, b: a.unionByName(b), parts)

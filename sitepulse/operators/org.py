"""The organisation dimension: active sites with their vertical and business labels.

Every report keeps only sites whose status is exactly active and labels its
rows from the site's *current* parents.  The dimension is validated once per
run (each key unique) and, when its row count is within the configured bound,
the active site ids are broadcast to the fact scans so that facts of unknown
or inactive sites are dropped before any shuffle.  The labelled frame is
broadcast only when its measured size (ids, names and codes, counted in the
same validation job) is within a byte bound.  Beyond the bounds the joins
shuffle instead, and they are applied after aggregation, where rows are few.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, ReportConfig
from sitepulse.operators.filters import active_sites
from sitepulse.schemas import ORG_COLUMNS
from sitepulse.sources.tables import Sources


# Bytes a labelled row costs beyond its text: ids, row and hash-table overhead.
_ROW_OVERHEAD_BYTES = 64


def dimension_stats(
    dims: dict[str, tuple[DataFrame, str]], active: Column, sizes: dict[str, Column] | None = None
) -> dict[str, dict[str, int]]:
    """Rows, keys and NULL keys of each dimension in one job; raises when a key is NULL or repeats.

    ``dims`` maps a name to (frame, key column).  ``active`` is counted over
    the ``site`` rows.  ``sizes`` maps a name to a per-row byte count, summed
    over that dimension's active rows (``site``) or all its rows as ``bytes``,
    and its largest row as ``row_bytes``.
    """
    sizes = sizes or {}
    parts = []
    for name, (df, key) in dims.items():
        flag = active if name == "site" else F.lit(True)
        size = sizes.get(name, F.lit(0))
        parts.append(
            df.select(
                F.lit(name).alias("dim"),
                F.col(key).alias("key"),
                flag.alias("active"),
                F.when(flag, size).otherwise(F.lit(0)).cast("bigint").alias("size"),
            )
        )
    union = reduce(lambda a, b: a.unionByName(b), parts)
    stats = {
        r["dim"]: r.asDict()
        for r in union.groupBy("dim")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("key").alias("keys"),
            F.count_if(F.col("key").isNull()).alias("nulls"),
            F.count_if(F.col("active")).alias("active"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
            F.coalesce(F.max("size"), F.lit(0)).alias("row_bytes"),
        )
        .collect()
    }
    for name, (_, key) in dims.items():
        st = stats.get(name, {"rows": 0, "keys": 0, "nulls": 0, "active": 0, "bytes": 0, "row_bytes": 0})
        if st["nulls"]:
            raise ValueError(f"dimension {name}: {st['nulls']} rows without {key}")
        if st["rows"] != st["keys"]:
            raise ValueError(f"dimension {name}: key {key} repeats ({st['rows']} rows, {st['keys']} keys)")
        stats[name] = st
    return stats


@dataclass(frozen=True)
class Org:
    """Active-site organisation rows plus the broadcast decision for this run."""

    frame: DataFrame
    active_sites: int
    broadcastable: bool  # the active site ids may be broadcast
    active_ids: DataFrame | None = None  # the active site ids, without label joins
    labels_broadcastable: bool | None = None  # the labelled frame may be broadcast (default: as the ids)

    def ids(self) -> DataFrame:
        ids = self.active_ids if self.active_ids is not None else self.frame.select("siid")
        return F.broadcast(ids) if self.broadcastable else ids

    def rows(self) -> DataFrame:
        small = self.broadcastable if self.labels_broadcastable is None else self.labels_broadcastable
        return F.broadcast(self.frame) if small else self.frame


def site_org(sources: Sources, cfg: ReportConfig = DEFAULT_CONFIG) -> Org:
    """Validated, flattened organisation of the active sites (memoised per :class:`Sources`)."""

    def build() -> Org:
        site = sources.dimension("site")
        vertical = sources.dimension("vertical")
        business = sources.dimension("business")
        status = cfg.categories.active_status

        def text_bytes(*cols: str) -> Column:
            return reduce(lambda a, b: a + b, [F.coalesce(F.octet_length(c), F.lit(0)) for c in cols]) + F.lit(
                _ROW_OVERHEAD_BYTES
            )

        stats = dimension_stats(
            {"site": (site, "siid"), "vertical": (vertical, "vid"), "business": (business, "buid")},
            F.col("sistatus") == F.lit(status),
            {
                "site": text_bytes("siname", "sicode"),
                "vertical": text_bytes("vname", "vcode"),
                "business": text_bytes("buname", "bucode"),
            },
        )
        active = active_sites(site, status)
        n_active = stats["site"]["active"]
        limit = cfg.broadcast_max_label_bytes

        def small(df: DataFrame, name: str) -> DataFrame:
            return F.broadcast(df) if stats[name]["bytes"] <= limit else df

        frame = (
            active.join(small(vertical, "vertical"), "vid", "left")
            .join(small(business, "business"), "buid", "left")
            .select(*ORG_COLUMNS)
        )
        # Each labelled row carries its site's names plus one vertical's and
        # one business's at most, so the frame is within these bytes.
        parent_row = stats["vertical"]["row_bytes"] + stats["business"]["row_bytes"]
        label_bytes = stats["site"]["bytes"] + n_active * parent_row
        return Org(
            frame,
            n_active,
            n_active <= cfg.broadcast_max_sites,
            active.select("siid"),
            n_active <= cfg.broadcast_max_sites and label_bytes <= limit,
        )

    key = f"org:{cfg.categories.active_status}:{cfg.broadcast_max_sites}:{cfg.broadcast_max_label_bytes}"
    return sources.memo(key, build)


def sites_only(sources: Sources, cfg: ReportConfig = DEFAULT_CONFIG) -> Org:
    """The validated active sites with their own columns; verticals and business units are not read."""

    def build() -> Org:
        site = sources.dimension("site")
        status = cfg.categories.active_status
        size = F.coalesce(F.octet_length("siname"), F.lit(0)) + F.coalesce(F.octet_length("sicode"), F.lit(0))
        stats = dimension_stats(
            {"site": (site, "siid")}, F.col("sistatus") == F.lit(status), {"site": size + F.lit(_ROW_OVERHEAD_BYTES)}
        )["site"]
        active = active_sites(site, status).drop("sistatus")
        few = stats["active"] <= cfg.broadcast_max_sites
        return Org(active, stats["active"], few, active.select("siid"), few and stats["bytes"] <= cfg.broadcast_max_label_bytes)

    return sources.memo(f"sites:{cfg.categories.active_status}:{cfg.broadcast_max_sites}:{cfg.broadcast_max_label_bytes}", build)


def only_active(fact: DataFrame, org: Org) -> DataFrame:
    """Drop fact rows of unknown or inactive sites before aggregation (broadcast semi-join).

    When the dimension is too large to broadcast this is a no-op and
    :func:`with_org` drops those rows after aggregation instead, where a
    shuffle join moves only aggregated rows.
    """
    if not org.broadcastable:
        return fact
    return fact.join(org.ids(), "siid", "left_semi")


def with_org(rows: DataFrame, org: Org) -> DataFrame:
    """Inner-join aggregated rows to the active sites; adds the organisation columns first."""
    rest = [c for c in rows.columns if c not in ORG_COLUMNS]
    return rows.select("siid", *rest).join(org.rows(), "siid", "inner").select(*ORG_COLUMNS, *rest)

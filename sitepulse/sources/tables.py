"""The set of source tables a report run reads.

A :class:`Sources` maps each source name to a DataFrame read with its declared
schema.  Facts are read through :meth:`Sources.fact`, which puts the run's date
range on the fact's day or time column so Spark pushes it into the scan (and
prunes partitions when the store is partitioned by day).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import DateRange
from sitepulse.schemas import DIMENSIONS, FACTS, SOURCE_SCHEMAS

Loader = Callable[[str], DataFrame]


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns, with the declared types, in declared order."""
    schema = SOURCE_SCHEMAS[name]
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"source {name!r} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Sources:
    """Source tables of one run.

    ``known_before`` replays what was known at an entry time: fact rows whose
    ``createdon`` is not before it are left out (tables without ``createdon`` are
    read whole).  ``day_loader`` reads a fact table over a range of days, for
    stores where that is more than a filter on the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Loader,
        overrides: Mapping[str, DataFrame] | None = None,
        known_before: dt.datetime | None = None,
        day_loader: Callable[[str, DateRange], DataFrame] | None = None,
    ):
        self.spark = spark
        self._loader = loader
        self._day_loader = day_loader
        self._overrides = dict(overrides or {})
        self.known_before = known_before
        self._cache: dict[str, object] = {}

    # -- constructors -------------------------------------------------------

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str, pattern: str = "{folder}/{name}.parquet") -> Sources:
        """Tables stored as Parquet under one folder, by default ``<folder>/<name>.parquet``."""

        def load(name: str) -> DataFrame:
            return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(pattern.format(folder=folder, name=name))

        return cls(spark, load)

    @classmethod
    def jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        table_names: Mapping[str, str] | None = None,
        fact_partitions: int = 16,
    ) -> Sources:
        """Tables read from a reporting database over JDBC.

        ``table_names`` maps a source name to the database table (default: the
        upper-case source name).  Fact tables are read by up to
        ``fact_partitions`` connections at once, so none carries a whole
        table: over a range of days, each query covers a run of days, or a share
        of one day's entries where the days are few; without a range, a run of
        entry ids, whose bounds one small query finds.
        """
        from sitepulse.sources.jdbc import id_bounds, read_days, read_table

        names = dict(table_names or {})

        def load(name: str) -> DataFrame:
            table = names.get(name, name.upper())
            if fact_partitions > 1 and name in FACTS:
                id_col = FACTS[name][0]
                lo, hi = id_bounds(spark, url, table, id_col, properties)
                if lo is not None and hi is not None and hi > lo:
                    df = read_table(spark, url, table, properties, id_col, str(lo), str(hi), fact_partitions)
                    return _conform(df, name)
            return _conform(read_table(spark, url, table, properties), name)

        def load_days(name: str, window: DateRange) -> DataFrame:
            table = names.get(name, name.upper())
            id_col, day_col, _ = FACTS[name]
            return _conform(read_days(spark, url, table, properties, day_col, window, max(1, fact_partitions), id_col), name)

        return cls(spark, load, day_loader=load_days)

    def replace(self, **tables: DataFrame) -> Sources:
        """The same sources with some tables swapped for given DataFrames."""
        merged = dict(self._overrides)
        merged.update({k: _conform(v, k) for k, v in tables.items()})
        out = Sources(self.spark, self._loader, merged, self.known_before, self._day_loader)
        if not set(tables) & set(DIMENSIONS):
            # Same dimensions: the validated organisation still holds.
            out._cache = self._cache
        return out

    def as_known_before(self, instant: dt.datetime | str) -> Sources:
        """Replay the facts as they stood before an entry time (local, no zone)."""
        if isinstance(instant, str):
            instant = dt.datetime.fromisoformat(instant)
        return Sources(self.spark, self._loader, self._overrides, instant, self._day_loader)

    # -- access -------------------------------------------------------------

    def table(self, name: str, window: DateRange | None = None) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(f"unknown source table {name!r}")
        df = self._overrides.get(name)
        if df is None:
            df = self._day_loader(name, window) if window and self._day_loader else self._loader(name)
        if self.known_before is not None and "createdon" in df.columns:
            df = df.where(F.col("createdon") < F.lit(self.known_before.isoformat(sep=" ")).cast("timestamp_ntz"))
        return df

    def dimension(self, name: str) -> DataFrame:
        return self.table(name)

    def fact(self, name: str, window: DateRange | None = None) -> DataFrame:
        """A fact table, limited to ``window`` on its day (or time) column."""
        df = self.table(name, window)
        if window is None:
            return df
        _, day_col, is_time = FACTS[name]
        return df.where(in_window(day_col, window, is_time))

    def memo(self, key: str, build: Callable[[], object]) -> object:
        """Cache a value (such as a validated dimension) for the life of these sources."""
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]


def in_window(col: str, window: DateRange, is_time: bool = False):
    """Inclusive day range; on a time stamp, the whole last day counts."""
    c = F.col(col)
    if is_time:
        lo = F.lit(f"{window.start.isoformat()} 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{window.end_exclusive.isoformat()} 00:00:00").cast("timestamp_ntz")
        return (c >= lo) & (c < hi)
    return (c >= F.lit(window.start)) & (c <= F.lit(window.end))

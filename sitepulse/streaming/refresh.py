"""Refresh on arrival: keep a dashboard table current as fact rows stream in.

A Structured Streaming query reads newly arrived rows of one fact table and,
for each micro-batch (``foreachBatch``):

1. lands the batch in an arrival store, a Parquet folder partitioned by the
   year-month of the rows' report day and by batch, and records the batch
   as landed;
2. finds the periods the batch touches -- (site, day) or (site, month) --
   late rows for old days included;
3. restates those periods from *all* rows arrived so far: the arrival store,
   pruned to the touched months and semi-joined to the touched periods, is
   fed to the report in place of the fact table;
4. merges the restated rows into the dashboard table, rewriting only the
   touched year-month partitions.

Progress is checkpointed by the streaming query itself.  Batch ids start again
at 0 with every new checkpoint, so a batch is known by its stream and its id
together: a second stream on the same store adds its rows, and rows that it
reads again are copies of stored entries, which count once.  A batch replayed
after a failure finds its landing recorded and does not land again; one that
failed before the record was written lands again over its own (year-month,
batch) partitions, which dynamic overwrite replaces rather than adds to.  Its
restatement and merge give the same table, so a restart resumes without loss
or double counting.  The work per batch grows with the periods the batch
touches, not with the history: the arrival store is read only in the touched
months, whose small batches are merged from time to time, and the touched-period set is broadcast only when it is small enough.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.config import DEFAULT_CONFIG, DateRange, ReportConfig, month_range
from sitepulse.operators.merge import DashboardTable, folder_bytes, folder_names, path_exists, read_line, write_line
from sitepulse.plans.report import Report
from sitepulse.schemas import FACTS, SOURCE_SCHEMAS
from sitepulse.session import remove_path
from sitepulse.sources.tables import Sources

YM = "_ym"  # year * 100 + month of the report day, the arrival store's partition
BATCH = "_batch"  # stream and micro-batch id, the arrival store's second partition level
#: Where Spark keeps the id of the running stream, which lasts as long as its checkpoint.
STREAM_ID = "sql.streaming.queryId"
PERIOD = "_period"
MERGED = "merged"  # begins the names of merged batches
REPLACES = "_replaces"  # hidden file in a merged batch that lists what it replaces
COMPLETE = "."  # ends that list
FILE_BYTES = 128 * 1024 * 1024


def _day(source: str) -> Column:
    _, day_col, is_time = FACTS[source]
    return F.to_date(F.col(day_col)) if is_time else F.col(day_col)


def _year_month(day: Column) -> Column:
    return F.year(day) * F.lit(100) + F.month(day)


def period_of(grain: str, day: Column) -> Column:
    """The period a report day falls in: the day itself, or the first of its month."""
    if grain == "day":
        return day
    if grain == "month":
        return F.trunc(day, "month")
    raise ValueError(f"streaming refresh needs a day or month grain, not {grain!r}")


class ArrivalStore:
    """All rows of one fact table that have arrived so far, partitioned by report year-month.

    Small batches are merged: whenever a month holds ``fan_in`` batches of one level, they are copied
    into one of the next level, so a row is copied few times and a month stays a few folders.
    A merged folder counts once its list of the batches it replaces is written, and these no longer
    count from then on; if the merge fails before, they still do.  Replaced batches
    of this run are removed; those of earlier runs stay on disk unread.
    """

    def __init__(self, spark: SparkSession, path: str, source: str, fan_in: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.source = source
        self.fan_in = fan_in
        self._made: set[str] = set()  # batch folders written by this run

    def _marker(self, name: str) -> str:
        # Names starting with "_" are skipped by Parquet readers.
        return f"{self.path}/_landed/{name}"

    def landed(self, name: str) -> bool:
        return path_exists(self.spark, self._marker(name))

    def land(self, batch: DataFrame, batch_id: int, stream: str = "direct") -> None:
        """Store a batch of a stream once; a replay replaces its own partitions instead of adding rows."""
        name = f"{stream}_{batch_id}"
        if self.landed(name):
            return
        (
            batch.withColumn(YM, _year_month(_day(self.source)))
            .withColumn(BATCH, F.lit(name))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(YM, BATCH)
            .parquet(self.path)
        )
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self._marker(name))
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()
        self._made.add(name)

    def _folder(self, month: int, name: str) -> str:
        return f"{self.path}/{YM}={month}/{BATCH}={name}"

    def _batches(self, month: int) -> tuple[dict[str, int], dict[str, list[str]]]:
        """The batches of a month that count, with their levels, and what each merged one replaces."""
        names = [n.partition("=")[2] for n in folder_names(self.spark, f"{self.path}/{YM}={month}") if n.startswith(f"{BATCH}=")]
        levels, replaced = {}, {}
        for name in names:
            if not name.startswith(MERGED):
                levels[name] = 0
                continue
            listed = (read_line(self.spark, f"{self._folder(month, name)}/{REPLACES}") or "").split(",")
            if listed[-1] == COMPLETE:
                levels[name] = int(name.split("-")[1])
                replaced[name] = listed[:-1]
        gone = {n for some in replaced.values() for n in some}
        return {n: level for n, level in levels.items() if n not in gone}, replaced

    def compact(self, month: int) -> None:
        """Merge the month's batches while there are ``fan_in`` of one level."""
        for level in count():
            live, replaced = self._batches(month)
            some = sorted(n for n, at in live.items() if at == level)
            if len(some) < self.fan_in:
                return
            name = f"{MERGED}-{level + 1}-{uuid.uuid4().hex[:12]}"
            folders = [self._folder(month, n) for n in some]
            files = 1 + sum(folder_bytes(self.spark, f) for f in folders) // FILE_BYTES
            self.spark.read.schema(SOURCE_SCHEMAS[self.source]).parquet(*folders).coalesce(files).write.parquet(self._folder(month, name))
            # Also what those replaced in their turn: their folders may be gone before the ones they list.
            listed = [*some, *(n for merged in some for n in replaced.get(merged, []))]
            write_line(self.spark, f"{self._folder(month, name)}/{REPLACES}", ",".join([*listed, COMPLETE]))
            for n in some:
                if n in self._made:
                    remove_path(self.spark, self._folder(month, n))
            self._made.add(name)

    def rows_in(self, months: list[int]) -> DataFrame:
        """Arrived entries of the given year-months, with the source schema; no other month's folder is opened.

        Events are counted as they are stored, so those that arrived twice are dropped here;
        reports remove the copies of daily entries themselves.
        """
        schema = SOURCE_SCHEMAS[self.source]
        folders = [self._folder(m, name) for m in months for name in self._batches(m)[0]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(*folders)
        entry_id, _, is_event = FACTS[self.source]
        return df.dropDuplicates([entry_id]) if is_event else df


@dataclass
class RefreshOnArrival:
    """Restate a report's touched periods from every arrived row, batch by batch.

    ``sources`` supplies the dimensions (and any other table the report reads);
    the streamed fact is taken from the arrival store.  ``window`` limits the
    report to a date range; without it every arrived period is reported.
    ``broadcast_max_periods`` bounds the touched-period set that is broadcast
    to the arrival rows; a larger set is shuffle-joined.
    """

    report: Report
    source: str
    sources: Sources
    table: DashboardTable
    store: ArrivalStore
    window: DateRange | None = None
    cfg: ReportConfig = DEFAULT_CONFIG
    broadcast_max_periods: int = 1_000_000

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        stream = self.store.spark.sparkContext.getLocalProperty(STREAM_ID)
        self.store.land(batch, batch_id, stream or "direct")
        # A restarted stream resumes its own write.
        self.table.writer = self.table.writer or stream
        day = _day(self.source)
        if self.window is not None:
            batch = batch.where((day >= F.lit(self.window.start)) & (day <= F.lit(self.window.end)))
        touched = batch.select("siid", period_of(self.report.grain, day).alias(PERIOD)).distinct()
        span = touched.agg(
            F.count(F.lit(1)).alias("n"),
            F.min(PERIOD).alias("lo"),
            F.max(PERIOD).alias("hi"),
            F.collect_set(_year_month(F.col(PERIOD))).alias("months"),
        ).first()
        if not span["n"]:
            return
        months = sorted(int(m) for m in span["months"])
        lo, hi = span["lo"], span["hi"]
        if self.report.grain == "month":
            hi = month_range(hi.year, hi.month).end
        window = DateRange(lo, hi)
        if self.window is not None:
            window = DateRange(max(lo, self.window.start), min(hi, self.window.end))
        keys = F.broadcast(touched) if span["n"] <= self.broadcast_max_periods else touched
        arrived = (
            self.store.rows_in(months)
            .withColumn(PERIOD, period_of(self.report.grain, day))
            .join(keys, ["siid", PERIOD], "left_semi")
            .drop(PERIOD)
        )
        rows = self.report.rows(self.sources.replace(**{self.source: arrived}), window, self.cfg)
        self.table.upsert(rows, partitions=[(m // 100, m % 100) for m in months], dedupe=False)
        for month in months:
            self.store.compact(month)


def start(
    arrivals: DataFrame,
    refresh: RefreshOnArrival,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start the refresh over a streaming DataFrame of arriving fact rows.

    ``available_now`` processes what has arrived and stops (a scheduled run);
    otherwise the query keeps running, triggered every ``processing_time``.
    """
    w = arrivals.writeStream.foreachBatch(refresh.process).option("checkpointLocation", checkpoint_location)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def arrivals_from_folder(spark: SparkSession, folder: str, source: str, files_per_batch: int = 1_000) -> DataFrame:
    """New Parquet files of a fact table dropped into ``folder``, read as a stream with its declared schema.

    A backlog is taken in several batches of ``files_per_batch`` files, so a first run stays bounded.
    """
    return spark.readStream.schema(SOURCE_SCHEMAS[source]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


"""Dashboard tables: keyed upserts, appends and dense row ids on partitioned Parquet.

A dashboard table is a Parquet folder partitioned by ``year`` and ``month``.
Its rows carry a natural key and a surrogate ``rowid``.  An upsert

1. joins the new rows to the old rows of the partitions the run touches
   (full outer join on the key, NULL-safe, after partition pruning),
2. takes measures from the new row, and keeps the old ``rowid`` -- and, unless
   the table refreshes them, the old names and codes -- of matched rows,
3. numbers inserted rows after the table's maximum ``rowid`` in the table's
   order, with a distributed prefix sum rather than a one-partition window,
4. rewrites only the touched partitions (dynamic partition overwrite).

Nothing is ever deleted, and a rerun with the same rows changes nothing.
The merged rows are staged once as Parquet in the shared checkpoint folder
before the overwrite, which both fixes the row numbering and cuts the lineage
to the files being replaced; the staged folders are removed after the write.
If the write fails midway they stay: readers take the touched partitions from
them, and the next merge completes the write.  When the touched partitions hold
no rows yet (a new table, a new month) the join is skipped, every row is an
insert, and the rows are staged once less.  The highest id handed out is
kept in a small ledger inside the table folder, written before the rows, so a
merge reads one value instead of the whole ``rowid`` column (tables without
one are scanned).  A lock file in the table folder keeps a second writer out.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.operators.dedup import last_per_key
from sitepulse.schemas import LABEL_COLUMNS
from sitepulse.session import Scratch, checkpoint_dir, remove_path

ROWID = "rowid"
# Hidden file inside a table (readers skip names starting with "_") that
# holds the highest id handed out, so a merge need not scan the whole table.
ID_LEDGER = "_rowid_ledger"
# Hidden file inside a table that names the staged rows of a write under way.
PENDING_WRITE = "_pending_write"
# Hidden file inside a table that exists while a writer is at work.
LOCK = "_lock"
# Dashboard rows are narrow (about 200 bytes); a quarter million make a
# partition of about 50 MB, small enough that the numbering sort and the
# Parquet files it writes spread over many tasks once merges grow.
ROWS_PER_PARTITION = 250_000
_ORG_LABELS = ("vid", "buid", *LABEL_COLUMNS)


@dataclass(frozen=True)
class TableSpec:
    """Shape of one dashboard table."""

    name: str
    schema: T.StructType  # ``rowid`` first, then the row columns
    key: tuple[str, ...]
    order: tuple[str, ...]  # order in which inserted rows are numbered
    refresh_labels: bool = False  # matched rows take the new names and codes
    partition_by: tuple[str, ...] = ("year", "month")

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def row_columns(self) -> list[str]:
        return [c for c in self.columns if c != ROWID]

    @property
    def row_schema(self) -> T.StructType:
        return T.StructType([f for f in self.schema.fields if f.name != ROWID])

    @property
    def labels(self) -> list[str]:
        return [c for c in self.row_columns if c in _ORG_LABELS and c not in self.key]


def _q(name: str) -> str:
    return f"`{name}`"


def conform(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's row columns, in order, cast to their declared types."""
    have = set(rows.columns)
    missing = [c for c in spec.row_columns if c not in have]
    if missing:
        raise ValueError(f"{spec.name}: rows lack columns {missing}")
    # One SQL projection: a single call however wide the table is.
    return rows.selectExpr(
        *[f"CAST({_q(f.name)} AS {f.dataType.simpleString()}) AS {_q(f.name)}" for f in spec.row_schema.fields]
    )


@dataclass(frozen=True)
class MergeResult:
    inserted: int
    updated: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [("insert", self.inserted), ("update", self.updated)], "action string, rows bigint"
        )


def _sort_keys(order: Sequence[str]) -> list[Column]:
    # The table order, NULL first.
    return [F.col(c).asc_nulls_first() for c in order]


def partitions_for(rows: int) -> int:
    """Range partitions for ``rows`` dashboard rows."""
    return max(1, -(-rows // ROWS_PER_PARTITION))


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    base: int,
    flag: str,
    id_col: str = ROWID,
    partitions: int | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Give rows whose ``flag`` is true the ids ``base + 1, base + 2, ...`` in ``order``.

    Only flagged rows are placed; the others keep ``id_col`` as it is and are
    unioned back unsorted, so a merge that mostly updates sorts only its
    inserts.  Flagged rows are numbered by a distributed prefix sum:
    range-partition and sort them by the order, note each row's partition and
    position, stage, count rows per partition (one small row per partition),
    and add each partition's running offset.  No step gathers the rows in one
    task, however large one site or day is.  With ``partitions=1``, which
    :func:`partitions_for` gives only for at most ``ROWS_PER_PARTITION``
    counted rows, one sorted partition numbers them.  ``partitions`` is best
    sized from the flagged rows.

    Range partitioning samples its input in a separate pass, so ``df`` should
    be materialised already (staged or a written table).  The placed rows are
    staged in ``scratch``; the caller closes it once the result is written
    (without one, the staged rows stay in the checkpoint folder).
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = _sort_keys(order)
    is_new = F.coalesce(F.col(flag), F.lit(False))
    todo, rest = df.where(is_new), df.where(~is_new)
    if n == 1:
        # Few rows (the caller sized the partitions from the row count): one
        # sorted partition numbers them in order with no sampling or counts.
        placed = todo.coalesce(1).sortWithinPartitions(*keys)
        new_id = F.lit(base).cast("long") + F.monotonically_increasing_id() + 1
        return placed.withColumn(id_col, new_id).unionByName(rest)
    placed = (
        todo.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    placed = (scratch or Scratch(spark, "numbering")).stage(placed, "placed")
    counts = {r["_part"]: r["n"] for r in placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return rest
    parts = max(counts) + 1
    offsets, run = [], 0
    for p in range(parts):
        offsets.append(run)
        run += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part") + 1)
    new_id = F.lit(base).cast("long") + offset + F.col("_pos") + 1
    return placed.withColumn(id_col, new_id).drop("_part", "_pos").unionByName(rest)


def _partition_code(names: Sequence[str]) -> Column:
    # (year, month) as one number, 202403; a predicate on partition columns only still prunes.
    cols = [F.col(n).cast("long") for n in names]
    return reduce(lambda a, b: a * F.lit(100) + b, cols)


def _codes(parts: Iterable[tuple]) -> list[int]:
    return [reduce(lambda a, b: a * 100 + b, [int(v) for v in p]) for p in parts]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder holds; none if there is no such folder."""
    fs, p = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files in a folder."""
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


def read_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a small text file, or None when there is none."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jio = spark.sparkContext._jvm.java.io
        return jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a one-line text file, replacing it."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray((line + "\n").encode("utf-8")))
    finally:
        out.close()


class TableBusy(RuntimeError):
    """Another writer is at work on the table."""


class DashboardTable:
    """A dashboard table stored at ``path``.

    One writer works on it at a time; a second one gets :class:`TableBusy`.  A writer that died leaves
    its lock behind.  It is taken over after ``lock_hours``, or at once by a writer of the same name,
    so give jobs that are restarted automatically a ``writer`` name of their own.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec, writer: str | None = None, lock_hours: float = 12):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.writer = writer
        self.lock_hours = lock_hours

    @contextmanager
    def _locked(self) -> Iterator[None]:
        path = f"{self.path.rstrip('/')}/{LOCK}"
        fs, p = _fs_path(self.spark, path)
        name = self.writer or uuid.uuid4().hex
        try:
            fs.create(p, False).close()  # fails if the file exists
        except Py4JJavaError:
            if not fs.exists(p):
                raise
            holder, since = (read_line(self.spark, path) or "").strip(), fs.getFileStatus(p).getModificationTime() / 1000
            if holder != name and time.time() - since < self.lock_hours * 3600:
                started = time.strftime("%Y-%m-%d %H:%M:%S UTC", time.gmtime(since))
                raise TableBusy(
                    f"{self.spec.name}: writer {holder or 'unknown'} has been at work on {self.path} since {started}. "
                    f"If it has died, remove {path} or wait {self.lock_hours:g} hours."
                ) from None
        write_line(self.spark, path, name)
        try:
            yield
        finally:
            if (read_line(self.spark, path) or "").strip() == name:
                remove_path(self.spark, path)

    def _scan(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        try:
            return self.spark.read.schema(self.spec.schema).parquet(self.path).select(*self.spec.columns)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def read(self) -> DataFrame:
        """All rows.  Partitions of a write that has not finished are read from its staged rows."""
        df = self._scan()
        if df is None:
            return self.spark.createDataFrame([], self.spec.schema)
        staged, codes = self._pending()
        if staged:
            df = df.where(~_partition_code(self.spec.partition_by).isin(codes)).unionByName(self._staged_rows(staged))
        return df

    @property
    def ledger_path(self) -> str:
        return f"{self.path.rstrip('/')}/{ID_LEDGER}"

    def max_rowid(self) -> int:
        """The highest id handed out: the id ledger when there is one, else the stored maximum.

        The ledger is rewritten before every table write, so it is never below
        the stored maximum; a table write that fails after it leaves a gap in
        the ids, never a repeated id.  Without a ledger (a table written
        before it existed, or one lost while being rewritten) the ``rowid``
        column is scanned.
        """
        line = read_line(self.spark, self.ledger_path)
        if line and line.strip().isdigit():
            return int(line.strip())
        df = self._scan()
        if df is None:
            return 0
        return int(df.agg(F.coalesce(F.max(ROWID), F.lit(0))).first()[0])

    def _reserve(self, upto: int) -> None:
        """Record ``upto`` as the highest id handed out, before the rows that use it are written."""
        write_line(self.spark, self.ledger_path, str(int(upto)))

    def _may_hold_rows(self, values: tuple) -> bool:
        """Whether a partition's folder exists."""
        parts = "/".join(f"{n}={int(v)}" for n, v in zip(self.spec.partition_by, values))
        return path_exists(self.spark, f"{self.path.rstrip('/')}/{parts}")

    def _write(self, df: DataFrame, mode: str, rows: int) -> None:
        """Write ``rows`` rows; files follow their number and order, not the tasks that made them."""
        n, df = partitions_for(rows), df.select(*self.spec.columns)
        order = [F.col(c) for c in dict.fromkeys((*self.spec.partition_by, *self.spec.order))]
        (
            (df.coalesce(1) if n == 1 else df.repartitionByRange(n, *order))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.spec.partition_by)
            .parquet(self.path)
        )

    def upsert(
        self,
        rows: DataFrame,
        partitions: Iterable[tuple] | None = None,
        dedupe: bool = True,
    ) -> MergeResult:
        """Merge ``rows`` on the table key; see the module notes.

        ``partitions`` lists the (year, month) partitions the rows may fall in,
        when the caller knows them from its date range; otherwise they are
        read off the rows.  ``dedupe=False`` skips the one-row-per-key step
        for rows that are unique by construction (grouped on the key).
        """
        spec = self.spec
        checkpoint_dir(self.spark)
        pcols = list(spec.partition_by)
        rows = conform(rows, spec)
        if dedupe:
            rows = last_per_key(rows, spec.key)
        if partitions is None:
            partitions = [tuple(r) for r in rows.select(*pcols).distinct().collect()]
        partitions = set(tuple(p) for p in partitions)
        if any(v is None for p in partitions for v in p):
            raise ValueError(f"{spec.name}: rows need a {' and a '.join(pcols)}")
        partitions = sorted(partitions)
        if not partitions:
            return MergeResult(0, 0)
        with self._locked(), Scratch(self.spark, spec.name) as scratch:
            return self._merge(rows, partitions, scratch)

    def _merge(self, rows: DataFrame, partitions: list[tuple], scratch: Scratch) -> MergeResult:
        spec, pcols = self.spec, list(self.spec.partition_by)
        self.finish_write()
        codes = _codes(partitions)
        scan = self._scan()
        base = self.max_rowid()
        old = None
        # Whether the touched partitions may hold rows: their folders exist
        # (a file-system check; an empty folder only costs an empty join).
        if scan is not None and any(self._may_hold_rows(p) for p in partitions):
            old = scan.where(_partition_code(pcols).isin(codes))

        message = f"{spec.name}: row outside the touched partitions".replace("'", "")

        def outside(prefix: str) -> str:
            # (year, month) as one number, 202403, as in the partition filter
            code = f"CAST({_q(prefix + pcols[0])} AS BIGINT)"
            for c in pcols[1:]:
                code = f"({code}) * 100 + CAST({_q(prefix + c)} AS BIGINT)"
            return f"NOT ({code}) IN ({', '.join(str(c) for c in codes)})"

        if old is None:
            # Nothing stored in the touched partitions: every row is new.
            merged = rows.selectExpr(
                f"CAST(NULL AS BIGINT) AS {ROWID}",
                *[_q(c) for c in spec.row_columns],
                f"CASE WHEN {outside('')} THEN raise_error('{message}') ELSE 'insert' END AS _action",
            )
        else:
            merged = self._joined(rows, old, f"_n AND {outside('n_')}", message)
        merged = merged.selectExpr("*", "_action = 'insert' AS _insert")
        # Stage once: the report plan runs a single time, the write counts the rows as they
        # pass, and the numbering below samples and sorts these rows only.
        merged, seen = scratch.stage_counted(
            merged, "merged", inserted=F.count_if("_insert"), updated=F.count_if(F.col("_action") == "update"), rows=F.count(F.lit(1))
        )
        result = MergeResult(seen["inserted"], seen["updated"])
        if result.inserted or result.updated:
            numbered = merged
            if result.inserted:
                numbered = number_rows(merged, spec.order, base, "_insert", partitions=partitions_for(result.inserted), scratch=scratch)
            self._reserve(base + result.inserted)
            if old is not None:
                # Spark empties a partition before it moves the new files in.  Until that is done the
                # staged rows are the only copy of the old ones, so a note says where they are.
                if result.inserted:
                    numbered = scratch.stage(numbered, "numbered")
                self._note(scratch.keep(), codes)
            self._write(numbered, "overwrite", seen["rows"])
            if old is not None:
                self._note()
                scratch.release()
        return result

    @property
    def _note_path(self) -> str:
        return f"{self.path.rstrip('/')}/{PENDING_WRITE}"

    def _note(self, staged: str = "", codes: Sequence[int] = ()) -> None:
        write_line(self.spark, self._note_path, f"{','.join(map(str, codes))} {staged}".strip())

    def _pending(self) -> tuple[str, list[int]]:
        """Where the rows of an unfinished write are staged, and the partitions it replaces."""
        codes, _, staged = (read_line(self.spark, self._note_path) or "").strip().partition(" ")
        return staged, [int(c) for c in codes.split(",") if c]

    def _staged_rows(self, staged: str) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(staged).select(*self.spec.columns)

    def finish_write(self) -> None:
        """Complete a write that an earlier merge began and did not finish, from its staged rows.

        The staged folder is left to whoever clears the checkpoint folder: an earlier run made it.
        """
        staged, _ = self._pending()
        if staged:
            rows = self._staged_rows(staged)
            self._write(rows, "overwrite", rows.count())
            self._note()

    def _joined(self, rows: DataFrame, old: DataFrame, outside: str, message: str) -> DataFrame:
        """New rows full-outer-joined to the stored rows of the touched partitions."""
        spec = self.spec
        n = rows.selectExpr(*[f"{_q(c)} AS {_q('n_' + c)}" for c in spec.row_columns], "true AS _n")
        o = old.selectExpr(*[f"{_q(c)} AS {_q('o_' + c)}" for c in spec.columns], "true AS _o")
        on = reduce(lambda a, b: a & b, [F.col(f"n_{k}").eqNullSafe(F.col(f"o_{k}")) for k in spec.key])
        j = n.join(o, on, "full_outer")

        def pick(c: str) -> str:
            if c in spec.labels and not spec.refresh_labels:
                return f"CASE WHEN _o THEN {_q('o_' + c)} ELSE {_q('n_' + c)} END AS {_q(c)}"
            return f"CASE WHEN _n THEN {_q('n_' + c)} ELSE {_q('o_' + c)} END AS {_q(c)}"

        action = (
            f"CASE WHEN {outside} THEN raise_error('{message}') "
            "WHEN _n AND _o THEN 'update' WHEN _n THEN 'insert' ELSE 'keep' END AS _action"
        )
        return j.selectExpr(f"{_q('o_' + ROWID)} AS {ROWID}", *[pick(c) for c in spec.row_columns], action)

    def append(self, rows: DataFrame) -> int:
        """Insert every row with new ids and no key check (a rerun duplicates rows)."""
        rows = conform(rows, self.spec).withColumn(ROWID, F.lit(None).cast("long")).withColumn("_insert", F.lit(True))
        checkpoint_dir(self.spark)
        with self._locked(), Scratch(self.spark, self.spec.name) as scratch:
            rows, seen = scratch.stage_counted(rows, "appended", rows=F.count(F.lit(1)))
            count = seen["rows"]
            if count:
                self.finish_write()
                n = partitions_for(count)
                base = self.max_rowid()
                numbered = number_rows(rows, self.spec.order, base, "_insert", partitions=n, scratch=scratch)
                self._reserve(base + count)
                self._write(numbered, "append", count)
        return count

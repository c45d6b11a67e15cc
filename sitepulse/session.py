"""Session helpers: the shared checkpoint folder and a session builder for jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Merges cut lineage with reliable checkpoints there.  A single-machine
    session (``local`` master) without one gets a new private folder, since its
    local disk is the only storage its tasks share; on a cluster a run without
    the setting fails early instead of falling back to executor-local storage.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and sc.master.startswith("local"):
            d = tempfile.mkdtemp(prefix="sitepulse-ckpt-")
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared location")
    return d


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for this run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/sitepulse/{name}-{uuid.uuid4().hex[:12]}"


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself (staged rows), on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class Scratch:
    """Staged intermediate rows of one job, as Parquet in the shared checkpoint folder.

    :meth:`stage` writes a frame once, in parallel, and reads it back: the
    plan runs a single time (an RDD checkpoint computes it twice unless it is
    also cached) and the lineage is cut, so later steps may overwrite the
    files the frame was read from.  A lost executor only reruns its own
    write tasks.  :meth:`close` removes the folders this scratch wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._paths: list[str] = []
        self._kept: str | None = None

    def stage(self, df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
        path = work_path(self.spark, f"stage-{self.name}-{label}")
        self._paths.append(path)
        if partition_by:
            df = df.hint("rebalance", *partition_by)  # few files each, of even size
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.parquet(path)

    def stage_counted(self, df: DataFrame, label: str, **counts: Column) -> tuple[DataFrame, dict[str, int]]:
        """Stage a frame and take aggregates over its rows while they are written."""
        seen = Observation()
        staged = self.stage(df.observe(seen, *[c.alias(name) for name, c in counts.items()]), label)
        return staged, {name: int(seen.get.get(name) or 0) for name in counts}

    def keep(self) -> str:
        """Keep the last staged folder, also when the scratch closes, until :meth:`release`; its path."""
        self._kept = self._paths[-1]
        return self._kept

    def release(self) -> None:
        self._kept = None

    def close(self) -> None:
        while self._paths:
            path = self._paths.pop()
            if path != self._kept:
                remove_path(self.spark, path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def build_session(app_name: str = "sitepulse", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs rely on (AQE, dynamic partition overwrite)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )

"""Keyed upsert, append and row numbering of dashboard tables, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.operators.merge import DashboardTable, TableBusy, TableSpec, number_rows, write_line
from sitepulse.session import work_path

SCHEMA = T.StructType(
    [
        T.StructField("rowid", T.LongType()),
        T.StructField("siid", T.LongType()),
        T.StructField("siname", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("cctv", T.LongType()),
    ]
)
SPEC = TableSpec("cctv_test", SCHEMA, key=("siid", "date"), order=("date", "siid"))
ROW = "siid bigint, siname string, date date, month int, year int, cctv bigint"


def d(s):
    return dt.date.fromisoformat(s)


def rows(spark, data):
    return spark.createDataFrame([(s, n, d(day), d(day).month, d(day).year, c) for s, n, day, c in data], ROW)


def table(spark):
    return DashboardTable(spark, work_path(spark, "merge-test"), SPEC)


def content(t):
    return sorted(tuple(r) for r in t.read().orderBy("rowid").collect())


def test_first_load_numbers_rows_in_table_order(spark):
    t = table(spark)
    res = t.upsert(rows(spark, [(2, "b", "2024-03-02", 5), (1, "a", "2024-03-02", 7), (3, "c", "2024-03-01", 1)]))
    assert (res.inserted, res.updated) == (3, 0)
    got = [(r.rowid, r.siid, r.date.isoformat()) for r in t.read().orderBy("rowid").collect()]
    assert got == [(1, 3, "2024-03-01"), (2, 1, "2024-03-02"), (3, 2, "2024-03-02")]


def test_update_keeps_id_and_names_and_inserts_follow_the_maximum(spark):
    t = table(spark)
    t.upsert(rows(spark, [(1, "old name", "2024-03-01", 5), (2, "b", "2024-03-01", 6)]))
    res = t.upsert(rows(spark, [(1, "new name", "2024-03-01", 9), (4, "d", "2024-02-10", 2)]))
    assert (res.inserted, res.updated) == (1, 1)
    got = {r.siid: (r.rowid, r.siname, r.cctv) for r in t.read().collect()}
    assert got == {1: (1, "old name", 9), 2: (2, "b", 6), 4: (3, "d", 2)}


def test_rerun_changes_nothing(spark):
    t = table(spark)
    data = [(1, "a", "2024-01-05", 5), (2, "b", "2024-02-01", 6)]
    t.upsert(rows(spark, data))
    before = content(t)
    res = t.upsert(rows(spark, data))
    assert (res.inserted, res.updated) == (0, 2)
    assert content(t) == before


def test_untouched_partitions_survive(spark):
    t = table(spark)
    t.upsert(rows(spark, [(1, "a", "2024-01-05", 5), (1, "a", "2024-02-05", 6)]))
    t.upsert(rows(spark, [(1, "a", "2024-02-05", 8)]), partitions=[(2024, 2)])
    got = {r.date.isoformat(): (r.rowid, r.cctv) for r in t.read().collect()}
    assert got == {"2024-01-05": (1, 5), "2024-02-05": (2, 8)}


def test_rows_outside_the_named_partitions_fail(spark):
    t = table(spark)
    with pytest.raises(Exception):
        t.upsert(rows(spark, [(1, "a", "2024-01-05", 5)]), partitions=[(2024, 2)])


def test_repeated_keys_in_one_load_keep_one_row(spark):
    t = table(spark)
    res = t.upsert(rows(spark, [(1, "a", "2024-01-05", 5), (1, "a", "2024-01-05", 5)]))
    assert (res.inserted, res.updated) == (1, 0)
    assert t.read().count() == 1


def test_null_key_parts_match_themselves(spark):
    t = table(spark)
    t.upsert(rows(spark, [(None, "x", "2024-01-05", 5)]))
    res = t.upsert(rows(spark, [(None, "x", "2024-01-05", 7)]))
    assert (res.inserted, res.updated) == (0, 1)
    assert [(r.rowid, r.cctv) for r in t.read().collect()] == [(1, 7)]


def test_append_duplicates_with_new_ids(spark):
    t = table(spark)
    data = [(2, "b", "2024-03-02", 5), (1, "a", "2024-03-02", 7)]
    assert t.append(rows(spark, data)) == 2
    assert t.append(rows(spark, data)) == 2
    got = [(r.rowid, r.siid) for r in t.read().orderBy("rowid").collect()]
    assert got == [(1, 1), (2, 2), (3, 1), (4, 2)]


def test_number_rows_matches_a_plain_count_across_many_partitions(spark):
    # Skewed: one order value holds half the rows; flagged rows are every third.
    n = 3000
    df = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("tie"),
        (F.col("id") % 3 == 0).alias("flag"),
        F.lit(None).cast("long").alias("rowid"),
    )
    got = number_rows(df.checkpoint(), ["k", "tie"], base=100, flag="flag", partitions=7).collect()
    flagged = sorted((r.k, r.tie, r.rowid) for r in got if r.flag)
    assert [x[2] for x in flagged] == list(range(101, 101 + len(flagged)))
    assert all(r.rowid is None for r in got if not r.flag)


def test_ids_continue_from_the_ledger_and_survive_a_lost_ledger(spark):
    t = table(spark)
    t.upsert(rows(spark, [(1, "a", "2024-01-05", 5), (2, "b", "2024-01-05", 6)]))
    assert t.max_rowid() == 2
    # A table write that failed after its ids were recorded: the next ids skip them.
    t._reserve(10)
    t.upsert(rows(spark, [(3, "c", "2024-02-01", 1)]))
    assert {r.siid: r.rowid for r in t.read().collect()} == {1: 1, 2: 2, 3: 11}
    # Without a ledger the stored maximum is scanned.
    bare = DashboardTable(spark, work_path(spark, "merge-test"), SPEC)
    t.read().write.partitionBy("year", "month").parquet(bare.path)
    assert bare.max_rowid() == 11
    bare.upsert(rows(spark, [(4, "d", "2024-02-02", 1)]))
    assert {r.siid: r.rowid for r in bare.read().collect()}[4] == 12


def test_append_records_its_ids(spark):
    t = table(spark)
    t.append(rows(spark, [(2, "b", "2024-03-02", 5), (1, "a", "2024-03-02", 7)]))
    assert t.max_rowid() == 2
    assert [r.rowid for r in t.read().orderBy("rowid").collect()] == [1, 2]


def test_a_first_load_that_failed_after_recording_its_ids(spark):
    t = table(spark)
    t._reserve(3)  # the ids were recorded, then the table write failed
    assert t.read().count() == 0
    res = t.upsert(rows(spark, [(1, "a", "2024-01-05", 5)]))
    assert (res.inserted, res.updated) == (1, 0)
    assert [r.rowid for r in t.read().collect()] == [4]


@pytest.mark.parametrize("change, known", [((3, "c", "2024-01-06", 7), {1: (1, 5), 2: (2, 6), 3: (3, 7)}), ((1, "a", "2024-01-05", 9), {1: (1, 9), 2: (2, 6)})], ids=["insert", "update"])
def test_a_write_that_fails_midway_is_completed_by_the_next_merge(spark, monkeypatch, change, known):
    t = table(spark)
    t.upsert(rows(spark, [(1, "a", "2024-01-05", 5), (2, "b", "2024-02-05", 6)]))
    real = DashboardTable._write

    def fail(self, df, mode, count):
        # What an interrupted overwrite leaves: the partition emptied, the new files not moved in.
        real(self, df.where("false"), mode, count)
        spark.createDataFrame([], SCHEMA).write.mode("overwrite").parquet(f"{self.path}/year=2024/month=1")
        raise OSError("the store went away")

    monkeypatch.setattr(DashboardTable, "_write", fail)
    with pytest.raises(OSError):
        t.upsert(rows(spark, [change]))
    monkeypatch.setattr(DashboardTable, "_write", real)
    # Readers miss nothing meanwhile: the emptied month comes from the staged rows.
    assert {r.siid: (r.rowid, r.cctv) for r in t.read().collect()} == known
    t.upsert(rows(spark, [(4, "d", "2024-02-06", 8)]))
    assert {r.siid: (r.rowid, r.cctv) for r in t.read().collect()} == known | {4: (len(known) + 1, 8)}


def test_rows_without_a_year_or_month_are_refused(spark):
    row = spark.createDataFrame([(1, "a", None, None, 2024, 5)], ROW)
    with pytest.raises(ValueError, match="need a year and a month"):
        table(spark).upsert(row)


def test_files_follow_the_rows_and_not_the_tasks(spark):
    t = table(spark)
    year = [(s, "a", f"2024-{m:02d}-05", s) for m in range(1, 13) for s in range(20)]
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        t.upsert(rows(spark, year))
        t.upsert(rows(spark, year))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(t.read().inputFiles()) == 12


def test_a_second_writer_is_turned_away(spark):
    t = table(spark)
    t.upsert(rows(spark, [(1, "a", "2024-01-05", 5)]))
    other = DashboardTable(spark, t.path, SPEC, writer="nightly")
    with t._locked():
        for write in (other.upsert, other.append):
            with pytest.raises(TableBusy, match="has been at work"):
                write(rows(spark, [(1, "a", "2024-01-05", 9)]))
    assert other.upsert(rows(spark, [(1, "a", "2024-01-05", 9)])).updated == 1


def test_the_lock_of_a_dead_writer_is_taken_over(spark):
    t = table(spark)
    write_line(spark, f"{t.path}/_lock", "nightly")
    new = rows(spark, [(1, "a", "2024-01-05", 5)])
    with pytest.raises(TableBusy, match="nightly"):
        t.upsert(new)
    assert DashboardTable(spark, t.path, SPEC, writer="nightly").upsert(new).inserted == 1
    write_line(spark, f"{t.path}/_lock", "gone")
    assert DashboardTable(spark, t.path, SPEC, lock_hours=0).upsert(new).updated == 1


def test_merging_no_rows(spark):
    t = table(spark)
    none = rows(spark, [(1, "a", "2024-01-05", 5)]).where("siid = 2")
    for _ in range(2):
        res = t.upsert(none, partitions=[(2024, 1)])
        assert (res.inserted, res.updated) == (0, 0)
        assert t.append(none) == 0
        t.upsert(rows(spark, [(1, "a", "2024-01-05", 5)]))

"""Refresh on arrival over small rows built here: late rows, copies, replays and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitepulse.config import DateRange
from sitepulse.operators.merge import DashboardTable
from sitepulse.plans import daily, monthly
from sitepulse.schemas import SOURCE_SCHEMAS
from sitepulse.session import work_path
from sitepulse.sources.tables import Sources
from sitepulse.streaming import refresh
from sitepulse.streaming.refresh import ArrivalStore, RefreshOnArrival, arrivals_from_folder, start


def ts(s):
    return dt.datetime.fromisoformat(s)


def day(s):
    return dt.date.fromisoformat(s)


# Agency staff rows made up for the test, in the order they were entered.  Row 4 is a copy of row 1
# replayed later; row 6 arrives late for an old day; row 7 is a non-guard
# category and row 8 has no category; row 9 belongs to an inactive site.
AGENCY = [
    (1, 10, 1, 1, day("2024-01-05"), "SECURITY GUARD", 5, 6, 6, 1, ts("2024-01-05 09:00:00")),
    (2, 11, 1, 1, day("2024-01-05"), "SECURITY GUARD", 3, 3, 4, 0, ts("2024-01-05 10:00:00")),
    (3, 10, 1, 1, day("2024-01-06"), "GUNMAN", 2, 2, 2, 0, ts("2024-01-06 09:00:00")),
    (1, 10, 1, 1, day("2024-01-05"), "SECURITY GUARD", 5, 6, 6, 1, ts("2024-01-05 09:00:00")),
    (5, 10, 1, 1, day("2024-02-01"), "SECURITY GUARD", 4, None, 5, None, ts("2024-02-01 09:00:00")),
    (6, 10, 1, 1, day("2024-01-05"), "GUNMAN", 1, 1, 1, 0, ts("2024-02-02 09:00:00")),
    (7, 10, 1, 1, day("2024-01-06"), "FACILITY SUPPORT POOL", 9, 9, 9, 0, ts("2024-02-02 10:00:00")),
    (8, 11, 1, 1, day("2024-01-06"), None, 9, 9, 9, 0, ts("2024-02-02 11:00:00")),
    (9, 12, 1, 1, day("2024-01-06"), "SECURITY GUARD", 9, 9, 9, 0, ts("2024-02-02 12:00:00")),
]
BATCHES = [AGENCY[0:3], AGENCY[3:5], AGENCY[5:9]]


@pytest.fixture(scope="module")
def dims(spark):
    return {
        "site": spark.createDataFrame(
            [(10, 1, 1, "North Gate", "S10", "ACTIVE"), (11, 1, 1, "South Gate", "S11", "ACTIVE"),
             (12, 1, 1, "Old Yard", "S12", "INACTIVE")],
            SOURCE_SCHEMAS["site"],
        ),
        "vertical": spark.createDataFrame([(1, "PORTS", "VP")], SOURCE_SCHEMAS["vertical"]),
        "business": spark.createDataFrame([(1, "West", "BW")], SOURCE_SCHEMAS["business"]),
    }


def sources_of(spark, dims, agency_rows):
    frames = dict(dims)
    frames["dsragencysecstaff"] = spark.createDataFrame(agency_rows, SOURCE_SCHEMAS["dsragencysecstaff"])
    return Sources(spark, lambda name: frames[name])


def without_ids(df):
    cols = [c for c in df.columns if c != "rowid"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def batch_result(spark, dims, report, window):
    t = DashboardTable(spark, work_path(spark, "expected"), report.table)
    report.run(sources_of(spark, dims, AGENCY), window, t)
    return t.read()


def refresher(spark, dims, report, window=None):
    table = DashboardTable(spark, work_path(spark, report.name), report.table)
    store = ArrivalStore(spark, work_path(spark, "arrived"), "dsragencysecstaff")
    return RefreshOnArrival(report, "dsragencysecstaff", sources_of(spark, dims, []), table, store, window), table


@pytest.mark.parametrize("report", [daily.DAILY_AGENCY, monthly.MONTHLY_AGENCY], ids=lambda r: r.name)
def test_batches_with_late_rows_and_a_replay_equal_one_run(spark, dims, report):
    window = DateRange("2024-01-01", "2024-02-29")
    stream, table = refresher(spark, dims, report)
    schema = SOURCE_SCHEMAS["dsragencysecstaff"]
    for i, rows in enumerate(BATCHES):
        stream.process(spark.createDataFrame(rows, schema), i)
    # A restart replays the last batch: it must not count twice.
    stream.process(spark.createDataFrame(BATCHES[-1], schema), len(BATCHES) - 1)
    got = table.read()
    assert without_ids(got) == without_ids(batch_result(spark, dims, report, window))
    ids = [r.rowid for r in got.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 0


def test_late_row_restates_an_old_day(spark, dims):
    stream, table = refresher(spark, dims, daily.DAILY_AGENCY)
    schema = SOURCE_SCHEMAS["dsragencysecstaff"]
    stream.process(spark.createDataFrame(BATCHES[0], schema), 0)
    first = {(r.siid, r.date): (r.rowid, r.available) for r in table.read().collect()}
    stream.process(spark.createDataFrame(BATCHES[2], schema), 1)
    second = {(r.siid, r.date): (r.rowid, r.available) for r in table.read().collect()}
    key = (10, day("2024-01-05"))
    assert first[key] == (first[key][0], 5)
    assert second[key] == (first[key][0], 6)  # same id, late row added


def test_stream_restart_resumes_from_its_checkpoint(spark, dims):
    stream, table = refresher(spark, dims, daily.DAILY_AGENCY)
    schema = SOURCE_SCHEMAS["dsragencysecstaff"]
    feed = work_path(spark, "feed")
    progress = work_path(spark, "progress")
    for rows in BATCHES:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(feed)
        q = start(arrivals_from_folder(spark, feed, "dsragencysecstaff"), stream, progress)
        q.awaitTermination()
        assert q.exception() is None
    expected = batch_result(spark, dims, daily.DAILY_AGENCY, DateRange("2024-01-01", "2024-02-29"))
    assert without_ids(table.read()) == without_ids(expected)
    # Nothing new arrived: another start leaves the table as it is.
    before = sorted(tuple(r) for r in table.read().collect())
    q = start(arrivals_from_folder(spark, feed, "dsragencysecstaff"), stream, progress)
    q.awaitTermination()
    assert sorted(tuple(r) for r in table.read().collect()) == before


def test_window_limits_the_reported_periods(spark, dims):
    stream, table = refresher(spark, dims, monthly.MONTHLY_AGENCY, DateRange("2024-01-01", "2024-01-31"))
    stream.process(spark.createDataFrame(AGENCY, SOURCE_SCHEMAS["dsragencysecstaff"]), 0)
    assert {(r.year, r.month) for r in table.read().select("year", "month").collect()} == {(2024, 1)}
    assert table.read().where(F.col("siid") == 12).count() == 0


def test_a_batch_landed_again_before_its_record_is_not_stored_twice(spark, monkeypatch):
    """A failure between storing a batch and recording it replays the batch over its own partitions."""
    store = ArrivalStore(spark, work_path(spark, "arrived"), "dsragencysecstaff")
    rows = spark.createDataFrame(AGENCY[0:3], SOURCE_SCHEMAS["dsragencysecstaff"])
    monkeypatch.setattr(ArrivalStore, "landed", lambda self, batch_id: False)
    store.land(rows, 0)
    store.land(rows, 0)
    store.land(spark.createDataFrame(AGENCY[4:5], SOURCE_SCHEMAS["dsragencysecstaff"]), 1)
    got = sorted(r.dsrid for r in store.rows_in([202401, 202402]).collect())
    assert got == [1, 2, 3, 5]
    assert store.rows_in([202402]).count() == 1
    assert all("_ym=202402" in f for f in store.rows_in([202402]).inputFiles())  # no other month is opened
    assert store.rows_in([202312]).count() == 0


# Incidents made up for the test: three at one site on two days.
INCIDENTS = [
    (1, 10, ts("2024-01-05 09:00:00"), 1, 1),
    (2, 10, ts("2024-01-05 11:00:00"), 2, 2),
    (3, 10, ts("2024-01-06 11:00:00"), 2, 1),
]


@pytest.mark.parametrize("again", [False, True], ids=["new files", "the same files again"])
@pytest.mark.parametrize(
    "report, source, rows", [(daily.DAILY_AGENCY, "dsragencysecstaff", AGENCY), (daily.DAILY_INCIDENTS, "incidents", INCIDENTS)], ids=["agency", "incidents"]
)
def test_a_stream_with_a_new_checkpoint_loses_and_doubles_nothing(spark, dims, report, source, rows, again):
    schema = SOURCE_SCHEMAS[source]
    frames = dims | {source: spark.createDataFrame(rows, schema)}
    everything = Sources(spark, lambda name: frames[name])
    window = DateRange("2024-01-01", "2024-02-29")
    expected = DashboardTable(spark, work_path(spark, "expected"), report.table)
    report.run(everything, window, expected)

    table = DashboardTable(spark, work_path(spark, report.name), report.table)
    refresh = RefreshOnArrival(report, source, everything, table, ArrivalStore(spark, work_path(spark, "arrived"), source))
    for part in (rows[:2], rows if again else rows[2:]):
        feed = work_path(spark, "feed")
        spark.createDataFrame(part, schema).write.parquet(feed)
        q = start(arrivals_from_folder(spark, feed, source), refresh, work_path(spark, "progress"))
        q.awaitTermination()
        assert q.exception() is None
    assert without_ids(table.read()) == without_ids(expected.read())


def entries(first: int, n: int = 3) -> list[tuple]:
    """Agency rows made up for the test: one site, one month."""
    return [(first + i, 10, 1, 1, day("2024-01-05"), "GUNMAN", 1, 1, 1, 0, ts("2024-01-05 09:00:00")) for i in range(n)]


def test_many_small_batches_become_few_files(spark):
    schema, path = SOURCE_SCHEMAS["dsragencysecstaff"], work_path(spark, "arrived")
    for i in range(50):
        if i % 20 == 0:  # as if restarted
            store = ArrivalStore(spark, path, "dsragencysecstaff", fan_in=4)
        store.land(spark.createDataFrame(entries(i * 3), schema).coalesce(1), i)
        store.compact(202401)
    stored = store.rows_in([202401])
    assert sorted(r.dsrid for r in stored.collect()) == list(range(150))
    assert len(stored.inputFiles()) <= 9  # 50 in base 4 is 302


@pytest.mark.parametrize("fails_at", ["write_line", "remove_path"])
def test_a_merge_of_batches_that_fails_loses_and_doubles_nothing(spark, monkeypatch, fails_at):
    schema = SOURCE_SCHEMAS["dsragencysecstaff"]
    store = ArrivalStore(spark, work_path(spark, "arrived"), "dsragencysecstaff", fan_in=3)
    for i in range(3):
        store.land(spark.createDataFrame(entries(i * 3), schema), i)

    def fail(*_):
        raise OSError("the store went away")

    with monkeypatch.context() as m:
        m.setattr(refresh, fails_at, fail)
        with pytest.raises(OSError):
            store.compact(202401)
    assert sorted(r.dsrid for r in store.rows_in([202401]).collect()) == list(range(9))
    store.compact(202401)
    store.land(spark.createDataFrame(entries(9), schema), 3)
    assert sorted(r.dsrid for r in store.rows_in([202401]).collect()) == list(range(12))
    assert len(store._batches(202401)[0]) == 2

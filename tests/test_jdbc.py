"""Statements and staged rows of the reporting-database publisher (no database is contacted)."""

import pytest

from sitepulse.config import DateRange
from sitepulse.schemas import SOURCE_SCHEMAS
from sitepulse.sources.jdbc import bounds_query, day_conditions, merge_statement, stage_rows
from sitepulse.sources.tables import Sources


def test_merge_statement_updates_matches_and_inserts_the_rest():
    stmt = merge_statement("dbo.T", "dbo.T_staging", ["siid", "date"], ["cctv"], ["rowid", "siid", "date", "cctv"])
    assert stmt.startswith("MERGE INTO dbo.T AS t USING dbo.T_staging AS s ON ")
    assert "(t.[siid] = s.[siid] OR (t.[siid] IS NULL AND s.[siid] IS NULL))" in stmt
    assert "WHEN MATCHED THEN UPDATE SET t.[cctv] = s.[cctv]" in stmt
    assert stmt.rstrip().endswith("INSERT ([rowid], [siid], [date], [cctv]) VALUES (s.[rowid], s.[siid], s.[date], s.[cctv]);")
    assert "DELETE" not in stmt


def test_merge_statement_quotes_brackets():
    stmt = merge_statement("t", "s", ["a]b"], [], ["a]b"])
    assert "[a]]b]" in stmt and "UPDATE" not in stmt


def test_staged_rows_have_one_row_per_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "siid bigint, name string")
    got = {r.siid: r.name for r in stage_rows(df, ["siid"]).collect()}
    assert got == {None: "e", 1: "b", 2: "c"}


def test_a_range_of_days_is_read_as_runs_of_whole_days():
    window = DateRange("2024-02-28", "2024-03-03")
    assert day_conditions("dsrdate", window, 2) == [
        "dsrdate >= '20240228' AND dsrdate < '20240302'",
        "dsrdate >= '20240302' AND dsrdate < '20240304'",
    ]
    assert len(day_conditions("dsrdate", window, 16)) == 5


@pytest.mark.parametrize("days, parts", [(1, 8), (3, 8), (3, 3), (1, 1)])
def test_each_row_of_a_few_days_is_read_by_one_query(spark, days, parts):
    window = DateRange("2024-03-01", f"2024-03-0{days}")
    conditions = day_conditions("dsrdate", window, parts, "dsrid")
    assert days <= len(conditions) <= parts and len(conditions) > parts // 2
    ids = [*range(-20, 200), None]
    entries = spark.createDataFrame([(i, f"2024030{d}") for i in ids for d in range(1, days + 1)], "dsrid bigint, dsrdate string")
    shares = [entries.where(c).count() for c in conditions]
    assert sum(shares) == entries.count() == entries.where(" OR ".join(f"({c})" for c in conditions)).count()
    assert max(shares) < 2 * min(shares)


def test_facts_over_a_range_use_the_day_loader(spark):
    asked = []

    def days(name, window):
        asked.append((name, window))
        return spark.createDataFrame([], SOURCE_SCHEMAS[name])

    def whole(name):
        raise AssertionError(f"{name} was read whole")

    window = DateRange("2024-03-01", "2024-03-02")
    sources = Sources(spark, whole, day_loader=days).as_known_before("2024-04-01")
    assert sources.fact("dsrsecauto", window).count() == 0 and asked == [("dsrsecauto", window)]


def test_bounds_query_asks_the_database_for_one_row():
    assert bounds_query("dbo.DSRSECAUTO", "dsrid") == "(SELECT MIN(dsrid) AS lo, MAX(dsrid) AS hi FROM dbo.DSRSECAUTO) bounds"

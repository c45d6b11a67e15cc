"""Compare a Spark result with an independent DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from sitepulse.schemas import SOURCE_SCHEMAS


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 9)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"

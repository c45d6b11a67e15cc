"""Column functions against plain Python statements of the same rules, on odd values."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from sitepulse.config import DateRange, local_day, month_to_date_range, today_range, yesterday_range
from sitepulse.functions.calendar import fiscal_quarter, fiscal_quarter_label, fiscal_year, month_name, period_label
from sitepulse.functions.numeric import int_div, percent
from sitepulse.functions.text import clean_int, pair_sum_lenient, pair_sum_strict

TEXTS = [None, "null", " null ", "", "   ", "0", "7", " 12 ", "-3"]


def py_clean(v):
    t = None if v is None else v.strip()
    return 0 if t is None or t in ("null", "") else int(t)


def py_marker(v):
    return v is None or v.strip() == "null"


def test_clean_int_and_pair_sums(spark):
    pairs = [(a, b) for a in TEXTS for b in TEXTS]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select(
        "a", "b", clean_int("a").alias("c"), pair_sum_strict("a", "b").alias("s"), pair_sum_lenient("a", "b").alias("l")
    ).collect()
    for r in got:
        assert r.c == py_clean(r.a)
        assert r.s == (0 if py_marker(r.a) or py_marker(r.b) else py_clean(r.a) + py_clean(r.b))
        assert r.l == py_clean(r.a) + py_clean(r.b)


def test_clean_int_rejects_junk(spark):
    df = spark.createDataFrame([("12a",)], "a string")
    with pytest.raises(Exception):
        df.select(clean_int("a")).collect()


def test_int_div_truncates_toward_zero_and_is_null_on_zero(spark):
    cases = [(-7, 2), (7, 2), (7, -2), (-8, 2), (5, 0), (None, 3), (3, None), (0, 5)]
    got = spark.createDataFrame(cases, "a bigint, b bigint").select("a", "b", int_div("a", "b").alias("q")).collect()
    for r in got:
        want = None if r.a is None or not r.b else int(r.a / r.b)
        assert r.q == want, (r.a, r.b)


def test_percent_rounds_half_up(spark):
    cases = [(1, 8), (1, 3), (2, 3), (5, 4), (0, 4), (3, 0), (None, 2), (-1, 8)]
    got = spark.createDataFrame(cases, "n int, d int").select("n", "d", percent("n", "d").alias("p"), percent("n", "d", 2).alias("p2")).collect()
    for r in got:
        if r.n is None or not r.d:
            assert r.p is None and r.p2 is None
            continue
        exact = decimal.Decimal(100 * r.n) / decimal.Decimal(r.d)
        assert r.p == exact.quantize(decimal.Decimal("1"), rounding=decimal.ROUND_HALF_UP)
        assert r.p2 == exact.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def test_calendar_labels_for_every_month(spark):
    days = [dt.date(2024, m, 15) for m in range(1, 13)] + [dt.date(2024, 2, 29), dt.date(2023, 12, 31)]
    got = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d", month_name("d").alias("n"), fiscal_quarter("d").alias("q"), fiscal_quarter_label("d").alias("ql"), fiscal_year("d").alias("y")
    ).collect()
    names = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
    for r in got:
        fq = (r.d.month - 4) % 12 // 3 + 1
        assert r.n == names[r.d.month - 1]
        assert (r.q, r.ql) == (fq, f"Q{fq}")
        assert r.y == (r.d.year if r.d.month >= 4 else r.d.year - 1)
        assert period_label(r.d)["quarter"] == f"Q{fq}"


def test_run_day_ranges_in_site_time():
    # 20:00 UTC is already the next day at UTC+05:30.
    assert local_day("2024-03-15T20:00:00Z") == dt.date(2024, 3, 16)
    assert today_range("2024-03-15T20:00:00Z") == DateRange("2024-03-16", "2024-03-16")
    assert yesterday_range("2024-03-01T02:00:00Z") == DateRange("2024-02-29", "2024-02-29")
    assert month_to_date_range("2024-03-15T20:00:00Z") == DateRange("2024-03-01", "2024-03-16")
    assert yesterday_range("2024-01-01T00:00:00+05:30") == DateRange("2023-12-31", "2023-12-31")


def test_date_ranges_validate():
    with pytest.raises(ValueError):
        DateRange("2024-04-31", "2024-05-01")
    with pytest.raises(ValueError):
        DateRange("2024-05-02", "2024-05-01")
    months = DateRange("2024-01-15", "2024-03-02").months()
    assert [(m.start.isoformat(), m.end.isoformat()) for m in months] == [
        ("2024-01-15", "2024-01-31"), ("2024-02-01", "2024-02-29"), ("2024-03-01", "2024-03-02")
    ]
    assert DateRange("2023-04-01", "2024-03-31").days == 366

"""Relations between reports that must hold on any data, and properties of their plans."""

import re

import pytest
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_CONFIG, FISCAL_YEAR_2023
from sitepulse.operators.org import site_org
from sitepulse.plans import daily, monthly, scorecards
from sitepulse.schemas import FACTS
from sitepulse.sources.tables import Sources


@pytest.fixture(scope="module")
def sources(spark, sf):
    return Sources.parquet(spark, sf)


def rows(report, sources):
    return report.rows(sources, FISCAL_YEAR_2023)


def pairs(df, key, col):
    return {tuple(r[:-1]): r[-1] for r in df.select(*key, col).collect()}


@pytest.mark.parametrize(
    "part, whole, key",
    [
        (daily.DAILY_OFFROLL, daily.DAILY_AGENCY, ("siid", "date")),
        (daily.DAILY_ONROLL, daily.DAILY_ONROLL_STAFFING, ("siid", "date")),
        (monthly.MONTHLY_OFFROLL, monthly.MONTHLY_AGENCY, ("siid", "year", "month")),
    ],
    ids=lambda r: getattr(r, "name", None),
)
def test_single_measure_reports_equal_the_wider_report(sources, part, whole, key):
    assert pairs(rows(part, sources), key, "available") == pairs(rows(whole, sources), key, "available")


def test_devices_by_type_sum_to_daily_devices(sources):
    measures = ["working", "available", "notworking"]
    by_type = rows(daily.DAILY_DEVICES_BY_TYPE, sources).groupBy("siid", "date").agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    total = rows(daily.DAILY_DEVICES, sources)
    got = {(r.siid, r.date): tuple(r[m] for m in measures) for r in by_type.collect()}
    assert got == {(r.siid, r.date): tuple(r[m] for m in measures) for r in total.collect()}


def test_incident_counts_add_up(sources):
    df = rows(daily.DAILY_INCIDENTS, sources)
    bad = df.where(
        (F.col("incidentopen") + F.col("incidentclose") != F.col("incidentcount"))
        | (F.col("incidentinformation") + F.col("incidentreportable") != F.col("incidentcount"))
        | (F.col("incidentcount") <= 0)
    )
    assert bad.count() == 0


@pytest.mark.parametrize("report", [scorecards.MONTHLY_SCORECARD, scorecards.MONTHLY_INCIDENT_CCTV], ids=lambda r: r.name)
def test_period_scorecards_have_one_row_per_active_site(sources, report):
    df = rows(report, sources)
    active = site_org(sources, DEFAULT_CONFIG).active_sites
    assert df.count() == active == df.select("siid").distinct().count()


@pytest.mark.parametrize("report", [daily.DAILY_DEVICES, daily.DAILY_AGENCY_BY_VENDOR, daily.DAILY_REPORT_STATUS], ids=lambda r: r.name)
def test_copy_removal_and_daily_sums_share_one_shuffle(sources, report):
    plan = rows(report, sources)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


REPORTS = [
    daily.DAILY_AGENCY, daily.DAILY_DEVICES_BY_TYPE, daily.DAILY_VISITORS, daily.DAILY_REPORT_STATUS,
    daily.DAILY_INCIDENTS, daily.DAILY_CCTV, monthly.MONTHLY_AGENCY, monthly.MONTHLY_ONROLL_STAFFING,
    scorecards.DAILY_SCORECARD, scorecards.MONTHLY_SCORECARD,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.name)
def test_plans_stay_in_the_jvm_and_scan_each_fact_once(sources, report):
    plan = rows(report, sources)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    # Every window is partitioned: none gathers report rows in one task.
    assert "Window [" not in plan or "SinglePartition" not in plan
    scans = {fact: plan.count(f"{fact}.parquet") for fact in FACTS}
    assert sum(scans.values()) >= 1 and max(scans.values()) == 1, scans

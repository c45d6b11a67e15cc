"""The organisation dimension: size-checked broadcasts and the shuffle path beyond them."""

import pytest

from sitepulse.config import DEFAULT_CONFIG, FISCAL_YEAR_2023, ReportConfig
from sitepulse.operators.org import site_org
from sitepulse.plans import daily, monthly, scorecards
from sitepulse.plans.jobs import run_into_new_table
from sitepulse.sources.tables import Sources
from tests.oracle import assert_same_rows

NO_BROADCAST = ReportConfig(broadcast_max_sites=0, broadcast_max_label_bytes=0)
IDS_ONLY = ReportConfig(broadcast_max_label_bytes=0)


def test_label_broadcast_follows_the_measured_size(spark, sf):
    sources = Sources.parquet(spark, sf)
    assert site_org(sources, DEFAULT_CONFIG).labels_broadcastable
    small = site_org(sources, IDS_ONLY)
    assert small.broadcastable and not small.labels_broadcastable
    none = site_org(sources, NO_BROADCAST)
    assert not none.broadcastable and not none.labels_broadcastable


@pytest.mark.parametrize(
    "report",
    [daily.DAILY_AGENCY, daily.DAILY_DEVICES_BY_TYPE, monthly.MONTHLY_ONROLL_STAFFING, scorecards.DAILY_SCORECARD,
     scorecards.MONTHLY_SCORECARD],
    ids=lambda r: r.name,
)
@pytest.mark.parametrize("cfg", [IDS_ONLY, NO_BROADCAST], ids=["ids-only", "no-broadcast"])
def test_reports_agree_without_broadcasts(spark, sf, report, cfg):
    """Beyond the bounds the joins shuffle and apply after aggregation; the rows stay the same."""
    expected = run_into_new_table(spark, sf, report, FISCAL_YEAR_2023, DEFAULT_CONFIG).toPandas()
    assert_same_rows(run_into_new_table(spark, sf, report, FISCAL_YEAR_2023, cfg), expected)

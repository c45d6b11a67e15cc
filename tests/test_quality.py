"""Rows of sites that do not exist are counted and copied to a side table."""

import os

from sitepulse.operators.merge import folder_names
from sitepulse.plans import quality
from sitepulse.sources import Sources


def test_rows_of_unknown_sites_are_quarantined(spark, data_root, tmp_path):
    sources, target = Sources.parquet(spark, os.path.join(data_root, "odd")), str(tmp_path / "side")
    # The device facts also get rows of sites that do not exist; no incident is of such a site.
    stray = sources.table("dsrsecauto").limit(3).selectExpr("* EXCEPT (siid)", "CAST(-1 AS BIGINT) AS siid")
    known = sources.table("incidents").join(sources.table("site").select("siid"), "siid", "left_semi")
    sources = sources.replace(dsrsecauto=sources.table("dsrsecauto").unionByName(stray), incidents=known)

    counted = {r["table_name"]: r["unknown_site"] for r in quality.check_sources(sources, target).collect()}
    assert counted["dsrsecauto"] >= 3 and counted["incidents"] == 0
    assert set(folder_names(spark, target)) == {name for name, n in counted.items() if n}
    copied = spark.read.parquet(f"{target}/dsrsecauto")
    assert copied.count() == counted["dsrsecauto"] and copied.where("siid = -1").count() == 3

    quality.check_sources(sources, target)  # a second run adds its own copies and leaves the first ones
    again = spark.read.parquet(f"{target}/dsrsecauto").groupBy("quarantine_run").count().collect()
    assert [r["count"] for r in again] == [counted["dsrsecauto"]] * 2

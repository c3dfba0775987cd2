"""The scorecard and the check of the daily inputs: against reference SQL and on hand-written rows."""

import os

import pytest
from pyspark.sql import functions as F

from tallyline.plans import dashboards, inputs, inputs_sql, scorecard, scorecard_sql
from tallyline.sinks import publish as K
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables_match_their_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    assert_matches_sql(scorecard.regional_scorecard(spark, root), scorecard_sql.REGIONAL_SCORECARD_SQL, root)
    assert_matches_sql(inputs.check_daily_inputs(spark, root), inputs_sql.CHECK_DAILY_INPUTS_SQL, root)


def test_a_region_keeps_what_each_source_has(spark):
    titles = ", ".join(f"series_title_{i} string" for i in range(1, 6))
    releases = [
        (archive, "Labour force status by region", "2020-03-01", value, "Total Labour Force", region, None, None, "Actual")
        for archive, region, value in [("s7/a", "Total All Regions", 1.0), ("s7/b", "Total All Regions", 2.0), ("x/b", "North", 3.0)]
    ]
    typed = spark.createDataFrame(releases, f"archive string, group_name string, period string, value double, {titles}").withColumn("period", F.to_date("period"))
    feed = [
        ("https://api.stats7.example/", "BEN03", "North", "a", None, "2020-01-03", 10.0), ("https://api.stats7.example/", "BEN03", "North", "a", None, "2020-01-10", 20.0),
        ("https://api.stats7.example/", "TRF01", "North", " Light Vehicles ", None, "2020-02-01", 4.0), ("https://api.stats7.example/", "TRF01", "North", "Light vehicles", "x", "2020-02-01", 9.0),
        ("https://api.stats7.example/", "JOB08", "All regions", "a", None, "2020-03-31", 5.0), ("https://other.example/", "JOB08", "North", "a", None, "2020-03-31", 5.0),
    ]
    current = spark.createDataFrame(feed, "service string, resource_id string, geo string, label1 string, label2 string, period string, value double")
    rows = scorecard.scorecard(typed, current.withColumn("period", F.to_date("period"))).collect()
    assert {tuple(r) for r in rows} == {
        ("7", "All regions", "2020 Q1", 2000.0, None, None, None, None, None, 5.0), ("7", "North", "2020 Q1", None, None, None, None, 15.0, 4.0, None),
    }


def test_an_input_without_data_holds_back_only_its_own_slots(spark, small_root, tmp_path):
    for name in ("sheet_cells", "observations", "crosstab_lines", "published_cells"):
        os.symlink(os.path.join(small_root, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    movement = spark.read.parquet(os.path.join(small_root, "mobility_daily.parquet"))
    root, store = str(tmp_path), str(tmp_path / "store")
    movement.write.parquet(f"{root}/mobility_daily.parquet")
    dashboards.daily_dashboard_refresh(spark, root, store)
    before = [K.read_slot(spark, f"{store}/slots", dashboards.DAILY_WORKBOOK, n).inputFiles() for n in range(6)]
    # The report arrives without a readable date (made up for the test).
    movement.withColumn("date", F.lit("soon")).write.mode("overwrite").parquet(f"{root}/mobility_daily.parquet")
    manifest = dashboards.daily_dashboard_refresh(spark, root, store)
    assert "mobility_smoothed" not in {r.table for r in manifest.collect()}
    after = [K.read_slot(spark, f"{store}/slots", dashboards.DAILY_WORKBOOK, n).inputFiles() for n in range(6)]
    assert [a == b for a, b in zip(before, after, strict=True)] == [n == 1 for n in range(6)]
    report = K.read_slot(spark, f"{store}/slots", dashboards.CHECKS_WORKBOOK, 1)
    assert {r.source for r in report.where("not usable").collect()} == {"mobility"}

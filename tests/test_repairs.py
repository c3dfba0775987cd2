"""Hand-built rows for link extraction, display text of missing values, and repeated dashboard runs."""

import pytest
from pyspark.sql import functions as F

from tallyline.functions.formats import format_number_text
from tallyline.plans.dashboards import daily_dashboard_refresh
from tallyline.sinks import storage
from tallyline.sources.crosstab import long_rows


@pytest.mark.parametrize("pattern", ["#,##0", "0.0", "0%", "0.0%", "#0.0%", "$#,###"])
def test_missing_numbers_have_no_display_text(spark, pattern):
    assert spark.range(1).select(format_number_text(F.lit(None).cast("double"), pattern).alias("t")).first().t is None


def test_crosstab_lines_keep_every_field(spark):
    lines = spark.createDataFrame([("f", 1, "Category,Unit,a,b"), ("f", 2, "Total,%,1.5,2"), ("f", 3, "Short")], "file_name string, line_no int, line_text string")
    assert [(r.header, r.value) for r in long_rows(lines).orderBy("col_no").collect()] == [("a", 1.5), ("b", 2.0)]


def test_daily_refresh_runs_again_on_one_store(spark, small_root, tmp_path):
    store = str(tmp_path / "store")
    first = {tuple(r) for r in daily_dashboard_refresh(spark, small_root, store).collect()}
    assert {tuple(r) for r in daily_dashboard_refresh(spark, small_root, store).collect()} == first
    assert not storage.exists(spark, f"{store}/cells")

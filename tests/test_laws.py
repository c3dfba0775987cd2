"""Laws of the current-value merge, and smaller operators."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tallyline.operators import reshape
from tallyline.plans import published
from tallyline.sinks import publish as K
from tallyline.sources import observations as O
from tests.oracle import canon_rows


def _rows(df):
    return canon_rows([tuple(r) for r in df.collect()])


def test_upsert_in_batches_equals_whole(spark, small_root):
    obs = spark.read.parquet(os.path.join(small_root, "observations.parquet"))
    first, second = obs.where(F.col("page_id") % 2 == 0), obs.where(F.col("page_id") % 2 == 1)
    merged = O.upsert_current(O.current_observations(first), second)
    assert _rows(merged) == _rows(O.current_observations(obs))


def test_older_record_changes_nothing(spark, small_root):
    obs = spark.read.parquet(os.path.join(small_root, "observations.parquet"))
    cur = O.current_observations(obs)
    kept = obs.join(cur.select("service", "resource_id", "fetched_at").limit(5).distinct(), ["service", "resource_id", "fetched_at"])
    older = kept.withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 1 DAY")).withColumn("value", F.lit(1e12))
    assert _rows(O.upsert_current(cur, older)) == _rows(cur)


def test_current_ignores_row_order(spark, small_root):
    obs = spark.read.parquet(os.path.join(small_root, "observations.parquet"))
    assert _rows(O.current_observations(obs.repartition(7).orderBy(F.rand(3)))) == _rows(O.current_observations(obs))


def test_pivot_multi_and_stack(spark):
    df = spark.createDataFrame(
        [(1, "north", "emp", 2.0), (1, "north", "emp", 4.0), (1, "total", "emp", 10.0), (2, "north", "unemp", None)],
        "q int, region string, status string, value double",
    )
    out = reshape.pivot_multi(df, ["q"], ["region", "status"], "value",
                              {("north", "emp"): "north_emp", ("total", "emp"): "total_emp"})
    assert [tuple(r) for r in out.collect()] == [(1, 3.0, 10.0)]
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2,)], "n int")
    assert sorted(map(tuple, reshape.stack([a, b, a]).collect()), key=str) == [(1, "x"), (1, "x"), (2, None)]


def test_write_cleared_slots_keeps_headers_only(spark, small_root):
    store = tempfile.mkdtemp(prefix="tallyline-clear-test-")
    published.write_cleared_slots(spark, small_root, store)
    cells = K.read_cells(spark, store)
    assert cells.where(F.col("row_no") > 0).count() == 0
    assert cells.select("sheet_no").distinct().collect() == [(0,)]


def test_feed_period_examples_from_quarter_labels(spark):
    df = spark.createDataFrame([(dt.date(2020, 9, 30),), (dt.date(2021, 1, 1),)], "d date")
    from tallyline.functions.dates import quarter_label, quarter_start
    rows = df.select(quarter_label("d").alias("q"), quarter_start("d").alias("s")).collect()
    assert [(r.q, r.s) for r in rows] == [("2020 Q3", dt.date(2020, 7, 1)), ("2021 Q1", dt.date(2021, 1, 1))]

"""Slot store and table writers: replace only what was written, ignore
unfinished writes, and read back what was published."""

import os
import tempfile

from pyspark.sql import functions as F

from tallyline.plans import published, releases
from tallyline.sinks import publish as K
from tallyline.sources import published as P
from tallyline.sources import releases as R


def _store():
    return tempfile.mkdtemp(prefix="tallyline-store-test-")


def test_publish_replaces_only_named_slots(spark):
    store = _store()
    a = spark.createDataFrame([(1, "a")], "n int, s string")
    b = spark.createDataFrame([(2, "b")], "n int, s string")
    K.publish(spark, {0: a, 1: b}, store, "wb")
    K.publish(spark, {1: spark.createDataFrame([(3, "c")], "n int, s string")}, store, "wb")
    assert [tuple(r) for r in K.read_slot(spark, store, "wb", 0).collect()] == [(1, "a")]
    assert [tuple(r) for r in K.read_slot(spark, store, "wb", 1).collect()] == [(3, "c")]
    assert K.read_slot(spark, store, "wb", 2) is None


def test_unfinished_version_is_ignored(spark):
    store = _store()
    K.publish(spark, {0: spark.createDataFrame([(1,)], "n int")}, store, "wb")
    # A newer version folder without a commit marker, as a stopped write leaves it.
    os.makedirs(os.path.join(K.slot_path(store, "wb", 0), "version=99999999999999999999-ffffffff"))
    assert [r.n for r in K.read_slot(spark, store, "wb", 0).collect()] == [1]


def test_clear_keeps_columns(spark):
    store = _store()
    K.publish(spark, {0: spark.createDataFrame([(1, "x")], "n int, s string")}, store, "wb")
    K.clear(spark, store, "wb", [0])
    cleared = K.read_slot(spark, store, "wb", 0)
    assert cleared.columns == ["n", "s"] and cleared.count() == 0


def test_formats_travel_as_metadata(spark):
    df = K.with_formats(spark.createDataFrame([(0.5,)], "rate double"), {"rate": "0.0%"})
    assert df.schema["rate"].metadata == {"format": "0.0%"}


def test_refreshed_history_round_trip(spark, small_root):
    store = _store()
    published.refresh_patronage_history(spark, small_root, store)
    cells = K.read_cells(spark, store)
    back = P.history_table(cells).select("workbook", "row_no", "v2022")
    want = published.transit_patronage_refresh(spark, small_root).select("workbook", "row_no", "v2022")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    # A rerun publishes a new version with the same content.
    published.refresh_patronage_history(spark, small_root, store)
    again = P.history_table(K.read_cells(spark, store)).select("workbook", "row_no", "v2022")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_publish_tables_leaves_other_slots(spark, small_root):
    store = _store()
    out = published.publish_tables(spark, small_root, store)
    orig = spark.read.parquet(os.path.join(small_root, "published_cells.parquet"))
    kept = out.where(F.col("sheet_no") != 2).collect()
    assert sorted(map(tuple, kept)) == sorted(map(tuple, orig.where(F.col("sheet_no") != 2).collect()))


def test_release_table_replaces_reingested_archives_only(spark, small_root):
    path = os.path.join(_store(), "releases")
    typed = releases.typed_releases(spark, small_root)
    archives = [r.archive for r in typed.select("archive").distinct().collect()]
    R.write_release_table(typed, path)
    first = archives[0]
    R.write_release_table(typed.where(F.col("archive") == first).limit(3), path)
    back = spark.read.parquet(path)
    assert back.where(F.col("archive") == first).count() == 3
    for other in archives[1:]:
        assert back.where(F.col("archive") == other).count() == typed.where(F.col("archive") == other).count()


def test_row_numbers_are_consecutive_in_order(spark):
    from tallyline.operators.rownum import row_numbers

    df = spark.range(1000).withColumn("k", (F.col("id") * 7919) % 1000).repartition(7)
    out = row_numbers(df, ["k"], "n", start=1).orderBy("n").collect()
    assert [r.n for r in out] == list(range(1, 1001))
    assert [r.k for r in out] == sorted(r.k for r in out)


def test_to_cells_round_trip(spark, small_root):
    table = published.transit_patronage_refresh(spark, small_root).where(F.col("workbook").isNotNull())
    one = table.select("workbook").first().workbook
    rows = table.where(F.col("workbook") == one).select(
        F.date_format("date", "yyyy-MM-dd").alias("Date"), F.col("v2019").alias("2019"), F.col("v2022").alias("2022"), "row_no"
    )
    typed = K.with_formats(rows.drop("row_no"), {"2019": "#,##0", "2022": "#,##0"})
    cells = K.to_cells(typed, one, 2, ["Date"])
    assert cells.where(F.col("row_no") == 0).count() == 3
    back = P.history_table(cells)
    assert back.count() == rows.where(F.col("Date").isNotNull() | F.col("2019").isNotNull() | F.col("2022").isNotNull()).count()
    got = sorted((str(r.date), r.v2019) for r in back.collect() if r.date is not None)
    want = sorted((r.Date, None if r["2019"] is None else float(round(r["2019"]))) for r in rows.collect() if r.Date is not None)
    assert got == want


def test_published_dates_with_slashes_put_the_day_first(spark):
    dates = ["2019-04-03", "2019/04/03", "03/04/2019", "25/04/2019", "04/25/2019", "3 April"]
    cells = [("a-dashboard-transport-b", 2, 0, 0, "Date"), *(("a-dashboard-transport-b", 2, i, 0, d) for i, d in enumerate(dates, 1))]
    table = P.history_table(spark.createDataFrame(cells, "workbook string, sheet_no int, row_no int, col_no int, cell_text string"))
    assert [str(r.date) for r in table.orderBy("row_no").collect()] == ["2019-04-03"] * 3 + ["2019-04-25", "None", "None"]


def test_superseded_versions_go_but_open_readers_stay_whole(spark):
    from tallyline.sinks import catalogue

    store = _store()
    readers = []
    for n in range(5):
        K.publish(spark, {0: spark.createDataFrame([(n,)], "n int")}, store, "wb")
        readers.append(K.read_slot(spark, store, "wb", 0))
    catalogue.remove_superseded(spark, store, keep=2)
    assert len(os.listdir(K.slot_path(store, "wb", 0))) == 2
    assert [r.first().n for r in readers[3:]] == [3, 4]

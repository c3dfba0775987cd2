"""The stored current table: merged once, again, in parts and after a stop."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyline.operators import series as S
from tallyline.plans import feeds, feeds_sql
from tallyline.sinks import catalogue, merged
from tallyline.sources import observations as O
from tests.oracle import assert_matches_sql, canon_rows


def _store():
    return tempfile.mkdtemp(prefix="tallyline-merge-test-")


def rows_of(df):
    return canon_rows(map(tuple, df.collect()))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_journal_and_table_equal_one_run_over_everything(spark, data_dir, name):
    root, store = os.path.join(data_dir, name), _store()
    assert_matches_sql(feeds.merge_daily_batches(spark, root, store), feeds_sql.MERGE_DAILY_BATCHES_SQL, root)
    current = merged.read_current(spark, store).select(*O.CURRENT_COLUMNS)
    assert_matches_sql(current, feeds_sql.CURRENT_OBSERVATIONS_SQL, root)
    assert merged.read_journal(spark, store).agg(F.sum("inserted")).first()[0] == current.count()
    assert not merged.merge_batches(spark, feeds._obs(spark, root), store)


def test_days_may_arrive_in_parts_and_after_a_stop(spark, small_root, monkeypatch):
    obs, store = feeds._obs(spark, small_root), _store()
    merged.merge_batches(spark, obs.where("fetched_at < '2021-01-01'"), store, 4)
    before = rows_of(merged.read_current(spark, store))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(catalogue, "switch", stop)
        with pytest.raises(RuntimeError):
            merged.merge_batches(spark, obs, store, 4)
    assert rows_of(merged.read_current(spark, store)) == before
    merged.merge_batches(spark, obs, store, 4)
    assert rows_of(merged.read_journal(spark, store)) == rows_of(feeds.merge_daily_batches(spark, small_root))
    assert rows_of(merged.read_quarantine(spark, store).drop("reason")) == rows_of(feeds.observation_quarantine(spark, small_root).drop("reason").distinct())


def test_a_day_that_grows_is_merged_again(spark):
    def record(page, hour, value, label="a", period="2020-01-01"):
        return (page, 0, "s", "e", "TRF01", "g", label, None, "m", period, value, "u", dt.datetime(2020, 1, 2, hour))

    shape = ", ".join(["page_id long", "rec_no int", *(f"{c} string" for c in ["service", "endpoint", "resource_id", "geo", "label1", "label2", "measure", "period"]),
                       "value double", "unit string", "fetched_at timestamp_ntz"])
    store = _store()
    morning = [record(1, 8, 1.0), record(2, 8, 5.0, "b")]
    merged.merge_batches(spark, spark.createDataFrame(morning, shape), store, 2)
    merged.merge_batches(spark, spark.createDataFrame([*morning, record(3, 18, 2.0), record(4, 18, 1.0, "c"), record(5, 18, 1.0, "c", "n/a")], shape), store, 2)
    assert [tuple(r)[2:] for r in merged.read_journal(spark, store).collect()] == [(5, 1, 3, 0, 0)]
    assert {(r.label1, r.value) for r in merged.read_current(spark, store).collect()} == {("a", 2.0), ("b", 5.0), ("c", 1.0)}


def test_records_are_sorted_once_for_the_journal_and_the_table(spark, small_root, monkeypatch):
    obs, store, written = feeds._obs(spark, small_root), _store(), []
    write = merged.write_bucketed
    monkeypatch.setattr(merged, "write_bucketed", lambda df, *rest: written.append(df) or write(df, *rest))
    monkeypatch.setattr(O, "PARTITION_ROWS", 400)
    merged.merge_batches(spark, obs, store)
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Sort [") == 1
    # More records than fit the session's partitions are stored in more buckets.
    path = catalogue.current(spark, store)["current"]
    assert f"buckets={-(-obs.count() // 400)}/" in path
    outcomes = spark.read.parquet(path).groupBy("outcome").count().collect()
    journal = merged.read_journal(spark, store).agg(*[F.sum(o).alias(o) for o in merged.OUTCOMES]).first()
    assert {r.outcome: r["count"] for r in outcomes} == {o: n for o, n in journal.asDict().items() if n}


def test_windows_over_the_stored_table_need_no_shuffle(spark, small_root):
    store = _store()
    merged.merge_batches(spark, feeds._obs(spark, small_root), store, 4)
    smooth = S.rolling_mean(merged.read_current(spark, store), ["value"], 7, O.SERIES, "period")
    plan = smooth._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan

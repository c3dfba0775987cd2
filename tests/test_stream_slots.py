"""Dashboard slots kept by streams: equal to one run over everything, and rewritten only when they change."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyline.sinks import catalogue
from tallyline.sinks import publish as K
from tallyline.streaming import jobs
from tallyline.streaming.slots_sql import STREAM_DASHBOARD_PUBLISH_SQL
from tests.oracle import assert_matches_sql

SLOTS = [("mobility", 0), ("transport", 0), ("transport", 1), ("arrivals", 0)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_slots_equal_one_run_over_the_whole_tables(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    assert_matches_sql(jobs.stream_dashboard_publish(spark, root), STREAM_DASHBOARD_PUBLISH_SQL, root)


def test_only_changed_slots_are_rewritten(spark, small_root, monkeypatch):
    work = tempfile.mkdtemp(prefix="tallyline-slots-test-")
    source, state, store = f"{work}/observations", f"{work}/state", f"{work}/slots"
    obs = spark.read.parquet(f"{small_root}/observations.parquet")
    late = (F.col("resource_id") == "TRF01") & (F.col("label1") == "Light vehicles") & F.col("period").between("2022-03-01", "2022-04-01")

    def land(rows):
        rows.coalesce(1).write.mode("append").parquet(source)

    def versions():
        return {slot: catalogue.current(spark, store).get(f"{slot[0]}/{slot[1]}") for slot in SLOTS}

    land(obs.where(~late))
    jobs.feed_slots_step(spark, source, state, store)
    first = versions()
    assert first["mobility", 0] is None and all(first[s] for s in SLOTS[1:])
    land(obs.where(~late).limit(5000))
    jobs.feed_slots_step(spark, source, state, store)
    assert versions() == first
    land(obs.where(late))
    switch = catalogue.switch

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(catalogue, "switch", stop)
    with pytest.raises(Exception, match="stopped"):
        jobs.feed_slots_step(spark, source, state, store)
    assert versions() == first and K.read_slot(spark, store, "transport", 0).count()
    monkeypatch.setattr(catalogue, "switch", switch)
    jobs.feed_slots_step(spark, source, state, store)
    assert [slot for slot in SLOTS if versions()[slot] != first[slot]] == [("transport", 0)]
    batch = jobs.traffic_slot(jobs.O.current_observations(obs), "Light vehicles")
    held = K.read_slot(spark, store, "transport", 0)
    assert held.exceptAll(batch).isEmpty() and batch.exceptAll(held).isEmpty()

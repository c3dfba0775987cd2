"""Incremental jobs: after every file has landed, with a stop and restart in
between and files arriving out of order, results equal the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tallyline.plans import feeds
from tallyline.streaming import jobs
from tests.oracle import canon_rows


def _land_in_parts(src: str, dest_dir: str, parts: int = 3):
    """Split one landed table into ``parts`` files, newest rows first."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)][::-1]
    os.makedirs(dest_dir, exist_ok=True)
    return chunks


def _write(chunk, dest_dir, i):
    pq.write_table(chunk, os.path.join(dest_dir, f"part-{i:03d}.parquet"))


def test_latest_values_need_no_state_beside_their_log(spark, small_root, tmp_path):
    jobs.latest_observations_step(spark, f"{small_root}/observations.parquet", str(tmp_path))
    assert (tmp_path / "checkpoint" / "offsets").exists() and not (tmp_path / "checkpoint" / "state").exists()
    read = jobs.read_latest_observations(spark, str(tmp_path))
    assert "Exchange" not in read._jdf.queryExecution().executedPlan().toString()


def test_traffic_rolling_restart(spark, small_root):
    work = tempfile.mkdtemp(prefix="tallyline-stream-test-")
    root = os.path.join(work, "landed")
    source = os.path.join(root, "observations.parquet")
    state = os.path.join(work, "state")
    chunks = _land_in_parts(os.path.join(small_root, "observations.parquet"), source, parts=4)
    _write(chunks[0], source, 0)
    jobs.traffic_rolling_step(spark, source, state, max_files=1, compact_every=2)
    for i, chunk in enumerate(chunks[1:], start=1):
        _write(chunk, source, i)
    jobs.traffic_rolling_step(spark, source, state, max_files=1, compact_every=2)
    got = canon_rows([tuple(r) for r in jobs.read_traffic_rolling(spark, state).collect()])
    cur = feeds.current_observations(spark, root)
    want_df = feeds.trailing_mean_rounded(cur.where(cur.resource_id == "TRF01"), feeds.SERIES)
    want = canon_rows([tuple(r) for r in want_df.select(*feeds.O.KEY, "value", "avg_7").collect()])
    assert got == want


def test_batch_without_traffic_rows(spark, small_root):
    """A landed file with no traffic rows leaves the means unchanged."""
    work = tempfile.mkdtemp(prefix="tallyline-stream-test-")
    root = os.path.join(work, "landed")
    source = os.path.join(root, "observations.parquet")
    state = os.path.join(work, "state")
    table = pq.read_table(os.path.join(small_root, "observations.parquet"))
    resource = table.column("resource_id").to_pylist()
    traffic = table.filter([r == "TRF01" for r in resource])
    other = table.filter([r != "TRF01" for r in resource])
    os.makedirs(source)
    pq.write_table(traffic, os.path.join(source, "part-000.parquet"))
    jobs.traffic_rolling_step(spark, source, state, max_files=1)
    before = canon_rows([tuple(r) for r in jobs.read_traffic_rolling(spark, state).collect()])
    pq.write_table(other, os.path.join(source, "part-001.parquet"))
    jobs.traffic_rolling_step(spark, source, state, max_files=1)
    assert canon_rows([tuple(r) for r in jobs.read_traffic_rolling(spark, state).collect()]) == before


def test_continuous_trigger_processes_landed_files(spark, small_root):
    from tallyline.sources import releases as R
    from tallyline.streaming.incremental import ChangeLog, start_continuous, table_stream

    work = tempfile.mkdtemp(prefix="tallyline-stream-test-")
    source = os.path.join(work, "landed", "release_rows.parquet")
    chunks = _land_in_parts(os.path.join(small_root, "release_rows.parquet"), source, parts=2)
    _write(chunks[0], source, 0)
    log = ChangeLog(os.path.join(work, "typed"))
    query = start_continuous(
        table_stream(spark, source), lambda df, i: log.write(R.typed_release_rows(df), i),
        os.path.join(work, "checkpoint"), interval="1 second",
    )
    try:
        query.processAllAvailable()
        _write(chunks[1], source, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    want = R.typed_release_rows(spark.read.parquet(source))
    got = log.read(spark).drop("batch_id")
    assert canon_rows([tuple(r) for r in got.select(*want.columns).collect()]) == canon_rows([tuple(r) for r in want.collect()])


def test_later_fetch_without_records_removes_earlier_ones(spark, tmp_path):
    """The pages are made up for this test."""
    shape = (
        "page_id long, service string, endpoint string, entity string, request_url string, "
        "fetched_at timestamp_ntz, http_status int, body string"
    )
    source = str(tmp_path / "feed_pages.parquet")
    for page_id, body in [(1, '{"value":[{"ResourceID":"R","Value":1}]}'), (2, '{"value":[]}')]:
        page = spark.sql(f"select timestamp_ntz'2024-01-0{page_id} 00:00:00' t").first().t
        row = (page_id, "svc", "ep", "ent", "u", page, 200, body)
        spark.createDataFrame([row], shape).write.mode("append").parquet(source)
        jobs.page_ingest_step(spark, source, str(tmp_path / "state"))
        assert jobs.read_page_ingest(spark, str(tmp_path / "state")).count() == 2 - page_id


def test_a_late_day_rewrites_seven_rows_a_series(spark, small_root):
    work = tempfile.mkdtemp(prefix="tallyline-stream-test-")
    source, state = f"{work}/observations", f"{work}/state"
    obs = spark.read.parquet(f"{small_root}/observations.parquet").where("resource_id = 'TRF01'")
    for part in (obs.where("period <> '2021-06-01'"), obs.where("period = '2021-06-01'")):
        part.coalesce(1).write.mode("append").parquet(source)
        jobs.traffic_rolling_step(spark, source, state)
    written = spark.read.parquet(f"{state}/means/batch_id={1:012d}")
    series = ["service", "geo", "label1", "label2", "measure"]
    assert written.groupBy(*series).count().agg({"count": "max"}).first()[0] == 7
    got = canon_rows([tuple(r) for r in jobs.read_traffic_rolling(spark, state).collect()])
    cur = feeds.trailing_mean_rounded(feeds.O.current_observations(obs), feeds.SERIES).select(*feeds.O.KEY, "value", "avg_7")
    assert got == canon_rows([tuple(r) for r in cur.collect()])

"""Feed records are shuffled once, before anything sorts or groups them, so a task holds a shuffle partition and not all it reads."""

import pytest
from pyspark.sql import functions as F

from tallyline.plans import activity, feeds
from tallyline.sinks import merged
from tallyline.sources import observations as O

JOBS = [
    feeds.approx_value_quantiles,
    feeds.current_observations,
    feeds.format_columns,
    feeds.forward_fill_series,
    feeds.headline_latest,
    feeds.revision_history,
    feeds.rolling_mean_daily,
    feeds.feed_rest_of_country,
    activity.regional_activity_index,
    activity.forecast_daily_series,
    feeds.series_gap_report,
    feeds.year_overlay_all,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines()


def exchanges(df):
    return sum("Exchange " in line for line in plan_of(df))


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_records_are_spread_before_they_are_sorted(spark, small_root, job):
    lines = plan_of(job(spark, small_root))
    scans = [i for i, line in enumerate(lines) if "FileScan" in line]
    assert scans
    for scan in scans:
        spread = max(i for i in range(scan) if "Exchange " in lines[i])
        assert not any("Aggregate" in line or "Sort " in line for line in lines[spread:scan])


def test_quality_report_reads_and_shuffles_the_records_once(spark, small_root):
    report = feeds.observation_quality_report(spark, small_root)
    assert sum("FileScan" in line for line in plan_of(report)) == 1
    assert exchanges(report) == 2  # the records, then one row per partition, office and data set


def test_merging_shuffles_the_records_once_for_the_journal_and_once_for_the_table(spark, small_root):
    records = O.typed_observations(feeds._obs(spark, small_root)).withColumn("batch_date", F.to_date("fetched_at"))
    assert exchanges(merged._outcomes(None, records)) == 2  # the records, then the counts of each batch
    assert exchanges(O.reduce_current(records, [4, *O.SERIES]).repartition(4, *O.SERIES)) == 1


SHUFFLED_ONCE = [feeds.feed_rest_of_country, feeds.format_columns, feeds.headline_latest, feeds.series_gap_report]


@pytest.mark.parametrize("job", SHUFFLED_ONCE, ids=[job.__name__ for job in SHUFFLED_ONCE])
def test_records_are_read_and_shuffled_once(spark, small_root, job):
    result = job(spark, small_root)
    assert sum("FileScan" in line for line in plan_of(result)) == 1
    assert exchanges(result) == 1


@pytest.mark.parametrize("job", [*SHUFFLED_ONCE, activity.regional_activity_index, activity.forecast_daily_series], ids=lambda job: job.__name__)
def test_partitions_of_records_are_not_joined(spark, small_root, job):
    lines = plan_of(job(spark, small_root))
    for scan in (i for i, line in enumerate(lines) if "FileScan" in line):
        spread = max(i for i in range(scan) if "Exchange " in lines[i])
        assert "REPARTITION_BY_NUM" in lines[spread]


def test_forecasts_deal_out_their_rows_once(spark, small_root):
    lines = plan_of(activity.forecast_daily_series(spark, small_root))
    last = max(i for i, line in enumerate(lines) if "Window " in line)
    assert not any("Exchange " in line for line in lines[:last])


@pytest.mark.parametrize("job", [activity.regional_activity_index, activity.forecast_daily_series, feeds.current_observations], ids=lambda job: job.__name__)
def test_more_records_get_more_partitions(spark, small_root, monkeypatch, job):
    monkeypatch.setattr(O, "PARTITION_ROWS", 100)
    spreads = [line for line in plan_of(job(spark, small_root)) if "REPARTITION_BY_NUM" in line]
    assert spreads and not any(", 8), REPARTITION_BY_NUM" in line for line in spreads)

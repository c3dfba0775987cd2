"""Activity jobs against reference SQL, a plain principal component, and values held back from the forecast."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyline.plans import activity, activity_sql
from tests.oracle import assert_matches_sql

SHAPE = "service string, resource_id string, geo string, label1 string, label2 string, measure string, period date, value double"


@pytest.mark.parametrize("name", ["unusual_observations", "seasonally_adjusted_series", "crisis_recovery"])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_dir, name, tables):
    root = os.path.join(data_dir, tables)
    assert_matches_sql(getattr(activity, name)(spark, root), getattr(activity_sql, f"{name.upper()}_SQL"), root)


@pytest.mark.parametrize("least", [1, 8])
def test_unusual_rows_equal_a_plain_search(spark, least):
    draw, start = np.random.default_rng(5), dt.date(2024, 1, 1)
    days = [i for i in range(700) if draw.random() < 0.7]
    values = {i: float(draw.integers(0, 6) * draw.choice([1, 1, 1, 9])) for i in days}
    want = set()
    for i, value in values.items():
        around = [values[i + 7 * k] for k in range(-8, 9) if k and i + 7 * k in values]
        if len(around) >= least:
            expected = np.median(around)
            spread = np.median(np.abs(np.array(around) - expected))
            if abs(value - expected) > 2.5 * spread:
                want.add((start + dt.timedelta(i), expected, spread))
    rows = [("s", "TRF01", "g", "a", None, "m", start + dt.timedelta(i), v) for i, v in values.items()]
    found = activity.unusual_rows(spark.createDataFrame(rows, SHAPE), least=least, limit=2.5)
    assert {(r.period, r.expected, r.spread) for r in found.collect()} == want and want
    # The neighbours are sorted once; their distances once to judge a row and once to return it.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("sort_array(") == 3


def test_only_the_fault_itself_is_unusual(spark):
    start = dt.date(2024, 1, 1)
    rows = [("s", "TRF01", "g", "Cars" if i % 2 else " cars", None, "m", start + dt.timedelta(i), 100.0 + i % 7 * 10 + i % 3) for i in range(120)]
    rows[60] = (*rows[60][:-1], 9000.0)
    found = activity.unusual_rows(spark.createDataFrame(rows, SHAPE)).collect()
    assert [(r.period, r.label1, r.value) for r in found] == [(start + dt.timedelta(60), " cars", 9000.0)]


def test_index_is_the_first_principal_component(spark):
    g = np.random.default_rng(3)
    months = pd.date_range("2019-01-01", periods=48, freq="MS")
    values = {r: g.uniform(50, 150, 48) for r in activity.INDEX_RESOURCES[1:]}
    rows = [("s", r, "g", "x", None, "m", m.date(), float(v)) for r, line in values.items() for m, v in zip(months, line, strict=True) if (r, m) != ("JOB08", months[30])]
    # A region whose only resource never changes.
    rows += [("s", "TRF01", "flat", "x", None, "m", m.date(), 5.0) for m in months]
    got = activity.activity_index(spark.createDataFrame(rows, SHAPE)).toPandas()
    flat, got = got[got.geo == "flat"], got[got.geo == "g"].sort_values("month")
    assert len(flat) == 36 and (flat.activity == 0).all() and flat.share.isna().all()
    growth = np.array([line[12:] / line[:-12] - 1 for line in values.values()])
    kept = [i for i in range(36) if i not in (18, 30)]
    x = growth[:, kept]
    x = (x - x.mean(axis=1, keepdims=True)) / x.std(axis=1, keepdims=True)
    u, s, _ = np.linalg.svd(x, full_matrices=False)
    w = u[:, 0] * np.sign(u[:-1, 0].sum() - u[-1, 0])
    assert list(got.month) == [months[12 + i].date() for i in kept]
    assert np.allclose(got.activity, w @ x) and np.allclose(got.share, s[0] ** 2 / (s**2).sum())


def test_forecasts_beat_the_last_week_and_hold_most_values(spark, mid_root):
    origin = dt.date(2024, 8, 31)
    got = activity.forecast_daily_series(spark, mid_root, origin).toPandas()
    values = activity._values(spark, mid_root, activity.O.DAILY).toPandas()
    for frame, day in ((got, "date"), (values, "period")):
        frame["series"] = frame[activity.SERIES].fillna("~").agg("|".join, axis=1)
        frame["day"] = pd.to_datetime(frame[day])
    assert (got.groupby("series").size() == 28).all()
    mean = values[values.day <= pd.Timestamp(origin)].groupby("series").value.mean()
    true = values.set_index(["series", "day"]).value
    got["true"] = true.reindex(pd.MultiIndex.from_frame(got[["series", "day"]])).to_numpy()
    weeks = (got.day - pd.Timestamp(origin)).dt.days.sub(1) // 7 + 1
    got["week_before"] = true.reindex(pd.MultiIndex.from_arrays([got.series, got.day - pd.to_timedelta(weeks * 7, unit="D")])).to_numpy()
    known = got.dropna(subset=["true"])
    assert 0.7 <= known.true.between(known.lower, known.upper).mean() <= 0.9
    both = known.dropna(subset=["week_before"])
    scale = both.series.map(mean)
    assert ((both.true - both.forecast).abs() / scale).mean() <= 0.85 * ((both.true - both.week_before).abs() / scale).mean()


def test_rows_after_the_origin_change_nothing(spark, small_root):
    values, origin = activity._values(spark, small_root, ["TRF01"]), dt.date(2024, 3, 31)
    later = values.withColumn("value", F.when(F.col("period") > F.lit(origin), 1.0).otherwise(F.col("value")))
    assert set(activity.forecast(values, origin).collect()) == set(activity.forecast(later, origin).collect())

"""Window operators against a pandas reference on random series with nulls
and gaps, in any row order and partitioning."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyline.operators import series

VALUES = st.one_of(st.none(), st.integers(min_value=-50, max_value=50).map(float))
SERIES = st.dictionaries(
    keys=st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=40)),
    values=VALUES, min_size=1, max_size=60,
)


def _expected(rows):
    df = pd.DataFrame([(k, p, v) for (k, p), v in rows.items()], columns=["key", "period", "value"])
    out = []
    for key, g in df.sort_values("period").groupby("key"):
        v = g["value"].astype(float)
        f = v.ffill()
        growth = f / f.shift(2).where(f.shift(2) != 0) - 1
        total = v.rolling(3, min_periods=3).sum()
        for p, d, s, gr in zip(g["period"], v - v.shift(2), total, growth):
            out.append((key, int(p), None if math.isnan(d) else d, None if math.isnan(s) else s,
                        None if math.isnan(gr) else round(gr, 9)))
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=SERIES, parts=st.integers(min_value=1, max_value=4))
def test_windows_match_pandas(spark, rows, parts):
    df = spark.createDataFrame([(k, p, v) for (k, p), v in rows.items()], "key string, period int, value double")
    df = df.repartition(parts)
    out = series.diff(df, ["value"], 2, ["key"], "period", out={"value": "d"})
    out = series.rolling_sum(out, ["value"], 3, ["key"], "period", out={"value": "s"})
    out = series.pct_change(out, ["value"], 2, ["key"], "period", out={"value": "g"})
    got = sorted(
        (r.key, r.period, r.d, r.s, None if r.g is None else round(r.g, 9))
        for r in out.select("key", "period", "d", "s", "g").collect()
    )
    assert got == _expected(rows)


RECORDS = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 3), st.one_of(st.none(), st.integers(-3, 3).map(float)),
              st.sampled_from(["u", "v"])),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=RECORDS)
def test_latest_per_key_matches_brute_force(spark, records):
    from tallyline.operators.latest import latest_per_key

    df = spark.createDataFrame(records, "key string, ts int, value double, unit string").repartition(3)
    got = sorted(tuple(r) for r in latest_per_key(df, ["key"], rank=["ts", "value"], carry=["unit"]).collect())
    best = {}
    for key, ts, value, unit in records:
        rank = (ts, value is not None, value if value is not None else 0.0, unit)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (key, ts, value, unit))
    assert got == sorted(v[1] for v in best.values())


DAYS = st.sets(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([2019, 2020, 2022]), st.integers(1, 20)),
               min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=DAYS)
def test_year_overlay_matches_brute_force(spark, days):
    import datetime as dt

    from tallyline.operators.align import year_overlay

    rows = [(k, dt.date(y, 1, d), float(y * 100 + d)) for k, y, d in days]
    df = spark.createDataFrame(rows, "key string, period date, value double").repartition(2)
    got = sorted(tuple(r) for r in year_overlay(df, ["key"], "period", "value", 2019, 2022).collect())
    want = []
    for key in {k for k, _, _ in rows}:
        base = sorted(r for r in rows if r[0] == key and r[1].year == 2019)
        other = sorted(r for r in rows if r[0] == key and r[1].year == 2022)
        for i, (_, day, value) in enumerate(base):
            want.append((key, day, value, other[i][2] if i < len(other) else None))
    assert got == sorted(want)


KEYED = st.sets(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30)), min_size=1, max_size=50)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=KEYED, n=st.integers(0, 5), step=st.integers(1, 4))
def test_skip_and_stride_match_brute_force(spark, rows, n, step):
    df = spark.createDataFrame(sorted(rows), "key string, period int").repartition(3)
    skipped = sorted(tuple(r) for r in series.skip_rows(df, n, ["key"], "period").collect())
    strided = sorted(tuple(r) for r in series.every_nth(df, step, ["key"], "period").collect())
    by_key = {}
    for k, p in sorted(rows):
        by_key.setdefault(k, []).append(p)
    assert skipped == sorted((k, p) for k, ps in by_key.items() for p in ps[n:])
    assert strided == sorted((k, p) for k, ps in by_key.items() for p in ps[::step])

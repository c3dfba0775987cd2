"""Approximate summaries checked against exact answers on the same rows."""

import math
import os
from collections import defaultdict

import duckdb

from tallyline.plans import feeds, feeds_sql


def test_approx_series_count_within_bounds(spark, small_root):
    got = {r.resource_id: (r.n_rows, r.approx_series) for r in feeds.approx_series_count(spark, small_root).collect()}
    path = os.path.join(small_root, "observations.parquet")
    exact = duckdb.sql(
        f"SELECT resource_id, count(*), count(DISTINCT (service, geo, label1, label2, measure)) "
        f"FROM read_parquet('{path}') GROUP BY resource_id"
    ).fetchall()
    assert set(got) == {r[0] for r in exact}
    for rid, n, distinct in exact:
        assert got[rid][0] == n
        tolerance = 0.02 if distinct > 1000 else 0.05
        assert abs(got[rid][1] - distinct) <= max(1, tolerance * distinct), (rid, got[rid], distinct)


def test_approx_quantiles_rank_error(spark, small_root):
    rows = feeds.approx_value_quantiles(spark, small_root).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW observations AS SELECT * FROM read_parquet('{os.path.join(small_root, 'observations.parquet')}')")
    values = defaultdict(list)
    for rid, measure, year, v in con.sql(
        feeds_sql.CURRENT_CTE + "SELECT resource_id, measure, year(period), value FROM cur WHERE value IS NOT NULL"
    ).fetchall():
        values[(rid, measure, year)].append(v)
    assert {(r.resource_id, r.measure, r.year) for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[(r.resource_id, r.measure, r.year)])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r, q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r, q, got)

"""Feed jobs against their reference SQL, on the small tables and the odd set."""

import os

import pytest

from tallyline.plans import feeds, feeds_sql
from tests.oracle import assert_matches_sql

CASES = [
    "current_observations",
    "rolling_mean_daily",
    "forward_fill_series",
    "pct_change_series",
    "diff_series",
    "rolling_annual_total",
    "every_third_month",
    "year_overlay_all",
    "road_traffic_overlay",
    "border_arrivals_overlay",
    "feed_rest_of_country",
    "headline_latest",
    "observation_quality_report",
    "series_gap_report",
    "revision_history",
    "dedupe_observation_pages",
    "format_columns",
    "benefit_recipients",
    "port_trade_levels",
    "port_trade_growth",
    "observation_quarantine",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.mark.parametrize("name", CASES)
def test_feed_job_matches_sql(spark, root, name):
    df = getattr(feeds, name)(spark, root)
    sql = getattr(feeds_sql, f"{name.upper()}_SQL")
    assert_matches_sql(df, sql, root)

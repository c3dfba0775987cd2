"""Release jobs against their reference SQL, on the small tables and the odd set."""

import os

import pytest

from tallyline.plans import releases, releases_sql
from tests.oracle import assert_matches_sql

CASES = [
    "ingest_release_archives",
    "release_quality_report",
    "pivot_series",
    "residual_rest_of_country",
    "labour_force_levels",
    "labour_force_growth",
    "employment_levels",
    "employment_growth",
    "youth_neet_by_location",
    "youth_neet_by_age",
    "building_consents_annual",
    "building_consents_growth",
    "release_quarantine",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.mark.parametrize("name", CASES)
def test_release_job_matches_sql(spark, root, name):
    df = getattr(releases, name)(spark, root)
    assert_matches_sql(df, getattr(releases_sql, f"{name.upper()}_SQL"), root)

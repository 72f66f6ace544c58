"""As-of joins, latest values and training-set assembly equal DuckDB's ASOF JOIN answers."""

from __future__ import annotations

import pytest

from chronofeat.plans import retrieval
from tests.frames import assert_matches_sql

CASES = [
    ("asof_join", retrieval.asof_join, retrieval.ASOF_JOIN_SQL),
    ("asof_join_strict", retrieval.asof_join_strict, retrieval.ASOF_JOIN_STRICT_SQL),
    ("asof_join_ttl", retrieval.asof_join_ttl, retrieval.ASOF_JOIN_TTL_SQL),
    ("latest_features", retrieval.latest_features, retrieval.LATEST_FEATURES_SQL),
    ("feature_lookup", retrieval.feature_lookup, retrieval.FEATURE_LOOKUP_SQL),
    ("historical_features", retrieval.historical_features, retrieval.HISTORICAL_FEATURES_SQL),
    ("training_set", retrieval.training_set, retrieval.TRAINING_SET_SQL),
    ("feature_matrix", retrieval.feature_matrix, retrieval.FEATURE_MATRIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_plain_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_time_features_equal_range_join(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(retrieval.request_time_features(spark, data_dir), data_dir, retrieval.REQUEST_TIME_FEATURES_SQL)


def test_feature_profile_equals_plain_sql(spark, sf001):
    got = retrieval.feature_profile(spark, sf001).drop("median_approx")
    assert_matches_sql(got, sf001, retrieval.FEATURE_PROFILE_SQL, rtol=1e-7)

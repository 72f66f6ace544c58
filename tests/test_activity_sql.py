"""Rolling-window jobs equal DuckDB's plain range-join answers."""

from __future__ import annotations

import pytest

from chronofeat.plans import activity
from tests.frames import assert_matches_sql

CASES = [
    ("rolling_aggregates", activity.rolling_aggregates, activity.ROLLING_AGGREGATES_SQL),
    ("product_rolling_aggregates", activity.product_rolling_aggregates, activity.PRODUCT_ROLLING_AGGREGATES_SQL),
    ("interaction_rolling_counts", activity.interaction_rolling_counts, activity.INTERACTION_ROLLING_COUNTS_SQL),
    ("customer_visits", activity.customer_visits, activity.CUSTOMER_VISITS_SQL),
    ("decayed_activity", activity.decayed_activity, activity.DECAYED_ACTIVITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_plain_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql)

"""Every single-table metric equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from campus_analytics.operators.reference_sql import METRIC_SQL
from campus_analytics.plans import jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("name", sorted(METRIC_SQL))
def test_metric_matches_sql_on_small(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), small_dir, METRIC_SQL[name])


@pytest.mark.parametrize("name", sorted(METRIC_SQL))
def test_metric_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, METRIC_SQL[name])

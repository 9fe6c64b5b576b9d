"""Hourly sums: equal to sums over all alerts, kept up load by load, and good for the same charts."""

import os

import pytest

from alertlake.operators import rollups
from alertlake.plans import dashboard, triage
from tests.oracle import assert_matches


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_sums_match_reference_sql(spark, tables, tmp_path):
    assert_matches(dashboard.dashboard_rollup(spark, tables, store_dir=str(tmp_path)), tables, "dashboard_rollup")


def test_charts_from_sums_equal_those_from_alerts(spark, tables, tmp_path):
    dashboard.dashboard_rollup(spark, tables, store_dir=str(tmp_path))
    sums = rollups.added_up(dashboard.hourly_sums_table(spark, str(tmp_path)).read()).cache()
    assert rollups.summed_volume(sums).collect() == triage.alert_volume(spark, tables).collect()
    assert rollups.summed_trend(sums).collect() == triage.score_trend(spark, tables).collect()
    assert rollups.summed_distribution(sums).collect() == triage.score_distribution(spark, tables).collect()
    hours = sorted(r.t for r in rollups.summed_volume(sums).collect() if r.t)
    part = rollups.summed_volume(sums, hours[3], hours[9])
    assert [r.t for r in part.collect()] == hours[3:9]

"""Analytics read from a prepared valid-trip layer give the same rows as from the raw feeds,
without deduplicating again."""

from __future__ import annotations

import tempfile

import pytest

from tripmart.plans import analytics, zones
from tripmart.plans.trips import prepare_valid_layer

from support import assert_same_rows, rows_of_spark, sf_dir

QUERIES = [
    analytics.weekday_hour_trips,
    analytics.trip_duration_stats,
    analytics.hvfhs_license_monthly,
    analytics.base_monthly_trips,
    zones.top_pickup_zones_per_borough,
    zones.borough_flow_matrix,
    zones.active_trips_per_hour,
]


@pytest.fixture(scope="module")
def prepared(spark):
    d = sf_dir("odd")
    return d, prepare_valid_layer(spark, d, tempfile.mkdtemp(prefix="valid-layer-"))


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_rows(spark, prepared, query):
    raw_dir, layer = prepared
    assert_same_rows(rows_of_spark(query(spark, raw_dir)), rows_of_spark(query(spark, layer)))


def test_layer_skips_the_dedup_shuffle(spark, prepared):
    raw_dir, layer = prepared
    raw_plan = analytics.weekday_hour_trips(spark, raw_dir)._jdf.queryExecution().executedPlan().toString()
    layer_plan = analytics.weekday_hour_trips(spark, layer)._jdf.queryExecution().executedPlan().toString()
    assert layer_plan.count("Exchange") < raw_plan.count("Exchange")

"""Raw-feed checks and report tables against DuckDB; estimates against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tripmart.plans import feed_checks as C
from tripmart.plans import feed_checks_sql as Q
from tripmart.plans import reports as R
from tripmart.plans.analytics_sql import TRIPS_CTE
from tripmart.plans.sql_common import FACTS_CTE

from support import check_against_sql, duck_for, sf_dir

CASES = {
    "schema_conformance_check": (C.schema_conformance_check, Q.SCHEMA_CONFORMANCE_CHECK_SQL),
    "raw_feed_profile": (C.raw_feed_profile, Q.RAW_FEED_PROFILE_SQL),
    "late_arrival_matrix": (C.late_arrival_matrix, Q.LATE_ARRIVAL_MATRIX_SQL),
    "redelivered_duplicates": (C.redelivered_duplicates, Q.REDELIVERED_DUPLICATES_SQL),
    "passenger_count_distribution": (C.passenger_count_distribution, Q.PASSENGER_COUNT_DISTRIBUTION_SQL),
    "stack_drifting_feeds": (C.stack_drifting_feeds, Q.STACK_DRIFTING_FEEDS_SQL),
    "landed_file_drift": (C.landed_file_drift, Q.LANDED_FILE_DRIFT_SQL),
    "monthly_report": (R.monthly_report, Q.MONTHLY_REPORT_SQL),
    "hourly_report": (R.hourly_report, Q.HOURLY_REPORT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    d = sf_dir(request.param)
    return d, duck_for(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data, name):
    fn, sql = CASES[name]
    d, con = data
    check_against_sql(fn(spark, d), con, sql)


def test_stack_types_widen(spark, data):
    d, _ = data
    types = dict(C.stack_drifting_feeds(spark, d).dtypes)
    assert types["vendorid"] == "bigint" and types["payment_type"] == "double"


def test_redelivered_law(spark, data):
    d, con = data
    out = C.redelivered_duplicates(spark, d).groupBy("fleet").agg(F.sum("extra_rows").alias("x")).collect()
    got = {r.fleet: r.x for r in out}
    for f in ("yellow", "green", "fhv", "fhvhv"):
        rows, distinct = con.sql(
            f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM {f}_trips)) FROM {f}_trips"
        ).fetchall()[0]
        assert got.get(f, 0) == rows - distinct


def test_approx_fare_quantiles_rank_error(spark, data):
    d, con = data
    amounts = {}
    for m, a in con.sql(f"WITH {FACTS_CTE} SELECT pickup_month, total_amount FROM facts WHERE fleet = 'yellow'").fetchall():
        amounts.setdefault(m, []).append(a)
    rows = R.approx_fare_quantiles(spark, d).collect()
    assert len(rows) == len(amounts)
    for r in rows:
        vals = sorted(amounts[r.pickup_month])
        n = len(vals)
        assert r.trips == n
        assert r.approx_p50 <= r.approx_p90 <= r.approx_p99
        for p, v in ((0.5, r.approx_p50), (0.9, r.approx_p90), (0.99, r.approx_p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "reported value must occur in the month"
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_stratified_sample(spark, data):
    d, con = data
    valid = dict(
        ((f, m), n) for f, m, n in con.sql(f"WITH {TRIPS_CTE} SELECT fleet, pickup_month, count(*) FROM trips GROUP BY ALL").fetchall()
    )
    sample = R.stratified_trip_sample(spark, d, seed=7)
    counts = {(r.fleet, r.pickup_month): r["count"] for r in sample.groupBy("fleet", "pickup_month").count().collect()}
    for key, n in valid.items():
        k = counts.get(key, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, (key, k, n)
    other = R.stratified_trip_sample(spark, d, seed=8)
    a = set(map(tuple, sample.collect()))
    assert a != set(map(tuple, other.collect())) or not a
    valid_rows = set(
        con.sql(f"WITH {TRIPS_CTE} SELECT fleet, pickup_month, pickup_ts, dropoff_ts FROM trips").fetchall()
    )
    assert all(t in valid_rows for t in a)


def test_ordered_head_keeps_key_order(spark):
    from tripmart.plans.layers import hourly_passengers

    head = R.ordered_head(hourly_passengers(spark, sf_dir("sf0.01"), publish=False), "pickup_hour", 10).collect()
    hours = [r.pickup_hour for r in head]
    assert hours == sorted(hours) and len(hours) == 10


def test_drift_of_made_up_values(spark):
    nan = float("nan")
    months = {1: [1.0, 2.0, 2.0, 3.0], 2: [2.0, 1.0, 3.0, 2.0, None, nan], 3: [9.0] * 5, 5: [1.0], 6: [None], 7: [1.0]}
    rows = [("yellow", "fare", m, v) for m, values in months.items() for v in values] + [("green", "fare", 4, 1.0)]
    got = C.value_drift(spark.createDataFrame(rows, "fleet string, measure string, file_month int, value double")).collect()
    got = {(r.fleet, r.file_month): (r.value_count, round(r.missing_share, 9), r.drift) for r in got}
    assert got == {("yellow", 2): (4, round(1 / 3, 9), 0.0), ("yellow", 3): (5, 0.0, 1.0)}

"""Hand-written edge rows (made up for the test) through the clean pipeline, in several
session settings: rule order, NULL and NaN handling, casts, rounding and time zones."""

from __future__ import annotations

import datetime as dt

import pytest

from tripmart.functions.conform import TRIP_COLUMNS
from tripmart.operators.quality import audit_counts
from tripmart.plans.layers import (
    clean_trips_from_raw,
    facts_from_clean,
    passengers_by_hour,
    revenue_by_month,
    tagged_period_rows,
)

T = dt.datetime

# fleet, vendor, pickup, dropoff, passengers, amount, extra
EDGE_ROWS = [
    ("yellow", 1, T(2023, 1, 1, 0, 0), T(2023, 1, 1, 0, 10), 1.0, 10.0, "a"),
    ("yellow", 1, T(2023, 1, 1, 0, 0), T(2023, 1, 1, 0, 10), 1.0, 10.0, "b"),
    ("yellow", 2, T(2023, 1, 15, 8, 0), T(2023, 1, 15, 8, 20), 2.0, 20.25, "a"),
    ("yellow", 1, None, T(2023, 2, 1, 10, 0), 1.0, 9.0, "a"),
    ("yellow", 1, T(2022, 12, 31, 23, 59, 59), T(2022, 12, 31, 23, 0), 1.0, 9.0, "a"),
    ("yellow", 1, T(2023, 6, 1, 0, 0), T(2023, 6, 1, 0, 10), 1.0, 9.0, "a"),
    ("yellow", 1, T(2023, 2, 10, 12, 0), T(2023, 2, 10, 12, 0), 1.0, 9.0, "a"),
    ("yellow", 1, T(2023, 2, 10, 12, 0), T(2023, 2, 10, 11, 59), 1.0, 9.0, "a"),
    ("yellow", 1, T(2023, 2, 10, 12, 0), None, 1.0, 9.0, "a"),
    ("yellow", 2, T(2023, 3, 12, 2, 30), T(2023, 3, 12, 3, 45), 1.9, 30.0, "a"),
    ("yellow", 2, T(2023, 4, 5, 9, 0), T(2023, 4, 5, 9, 30), 0.5, 12.0, "a"),
    ("yellow", 2, T(2023, 4, 5, 10, 0), T(2023, 4, 5, 10, 30), 1.0, -5.0, "a"),
    ("yellow", 2, T(2023, 4, 5, 11, 0), T(2023, 4, 5, 11, 30), None, 8.0, "a"),
    ("yellow", 1, T(2023, 5, 31, 23, 59, 59), T(2023, 6, 1, 0, 15), 3.0, 30.0, "a"),
    ("green", 2, T(2023, 5, 2, 23, 10), T(2023, 5, 2, 23, 30), 2.0, 15.0, "a"),
    ("green", 2, T(2023, 5, 2, 6, 0), T(2023, 5, 2, 6, 10), 1.0, 0.0, "a"),
    ("green", 1, T(2023, 1, 1, 0, 0), T(2023, 1, 1, 0, 10), 1.0, 10.0, "a"),
    ("fhv", None, T(2023, 5, 3, 23, 0), T(2023, 5, 3, 23, 20), None, None, "a"),
    ("fhv", None, T(2023, 5, 3, 23, 0), T(2023, 5, 3, 23, 20), None, None, "b"),
    ("fhvhv", None, T(2023, 5, 4, 6, 0), T(2023, 5, 4, 6, 30), None, None, "a"),
]


def feeds(spark):
    def rows(fleet):
        return [r[1:] for r in EDGE_ROWS if r[0] == fleet]

    yellow = spark.createDataFrame(
        rows("yellow"),
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, total_amount double, extra string",
    )
    green = spark.createDataFrame(
        rows("green"),
        "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, total_amount double, extra string",
    )
    fhv = spark.createDataFrame(
        [(r[1], r[2], r[5]) for r in rows("fhv")], "pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, extra string"
    )
    fhvhv = spark.createDataFrame(
        [(r[1], r[2], r[5]) for r in rows("fhvhv")], "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, extra string"
    )
    return {"yellow": yellow, "green": green, "fhv": fhv, "fhvhv": fhvhv}


SETTINGS = [
    {"spark.sql.ansi.enabled": "true", "spark.sql.session.timeZone": "UTC"},
    {"spark.sql.ansi.enabled": "false", "spark.sql.session.timeZone": "UTC"},
    {"spark.sql.ansi.enabled": "true", "spark.sql.session.timeZone": "America/New_York"},
]


@pytest.fixture(params=range(len(SETTINGS)))
def session(spark, request):
    old = {k: spark.conf.get(k) for k in SETTINGS[request.param]}
    for k, v in SETTINGS[request.param].items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def test_edge_rows(session):
    raw = feeds(session)
    audit = {r.fleet: tuple(r)[1:] for r in audit_counts(tagged_period_rows(raw), TRIP_COLUMNS).collect()}
    assert audit == {
        "yellow": (14, 1, 1, 1, 3, 1, 7),
        "green": (3, 0, 0, 0, 0, 0, 3),
        "fhv": (2, 0, 0, 0, 0, 1, 1),
        "fhvhv": (1, 0, 0, 0, 0, 0, 1),
    }
    clean = clean_trips_from_raw(raw)
    assert clean.count() == 12
    facts = facts_from_clean(clean)
    assert facts.count() == 6
    monthly = [tuple(r) for r in revenue_by_month(facts.where("fleet = 'yellow'")).collect()]
    assert monthly == [(1, 15.13, 2), (3, 30.0, 1), (5, 30.0, 1)]
    hourly = [tuple(r) for r in passengers_by_hour(facts.where("pickup_month = 5")).collect()]
    assert hourly == [(23, 2.5, 2)]
    hours = {r.pickup_ts: r.pickup_hour for r in facts.collect()}
    assert hours[T(2023, 3, 12, 2, 30)] == 2


def test_unrepresentable_passengers_become_null(session):
    df = session.createDataFrame(
        [(1, T(2023, 1, 2, 1), T(2023, 1, 2, 2), float("nan"), 5.0, "a"),
         (1, T(2023, 1, 2, 3), T(2023, 1, 2, 4), 1e12, 5.0, "a"),
         (1, T(2023, 1, 2, 5), T(2023, 1, 2, 6), 2.0, float("nan"), "a")],
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, total_amount double, extra string",
    )
    clean = clean_trips_from_raw({"yellow": df})
    assert sorted(r.passenger_count or 0 for r in clean.collect()) == [0, 0, 2]
    monthly = revenue_by_month(facts_from_clean(clean)).collect()
    assert len(monthly) == 1 and monthly[0].avg_total_amount != monthly[0].avg_total_amount


def test_lower_case_vendor_kept(spark):
    df = spark.createDataFrame(
        [(7, T(2023, 1, 2, 1), T(2023, 1, 2, 2), 1.0, 5.0)],
        "vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, total_amount double",
    )
    assert clean_trips_from_raw({"yellow": df}).first().vendor_id == 7


def test_missing_pickup_column_names_the_feed(spark):
    from tripmart.sources.feeds import MissingColumnError

    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(MissingColumnError, match="green"):
        clean_trips_from_raw({"green": df})


def test_empty_feed_gives_zero_audit(spark):
    raw = feeds(spark)
    raw["green"] = raw["green"].limit(0)
    audit = {r.fleet: tuple(r)[1:] for r in audit_counts(tagged_period_rows(raw), TRIP_COLUMNS).collect()}
    assert audit["green"] == (0, 0, 0, 0, 0, 0, 0)


def test_plan_has_no_python_and_prunes_columns(spark):
    import os

    from tripmart.plans.layers import monthly_revenue

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = monthly_revenue(spark, d, publish=False)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters" in plan and "source_file" in plan
    assert "fare_amount" not in plan.split("ReadSchema:")[1].split("\n")[0]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_scan_each_feed_once(spark):
    import os

    from tripmart.plans import analytics
    from tripmart.plans.layers import quality_audit, trip_facts

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    audit = _plan(quality_audit(spark, d, publish=False))
    assert audit.count("FileScan parquet") == 4 and "Python" not in audit
    facts = _plan(trip_facts(spark, d, publish=False))
    assert facts.count("FileScan parquet") == 2, "feeds without measures are pruned from the facts"
    assert "fhv_trips" not in facts
    mom = _plan(analytics.month_over_month_revenue(spark, d))
    assert mom.count("FileScan parquet") == 1

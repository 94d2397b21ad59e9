"""The layered pipeline against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.plans import analytics, layers, reports, zones
from tripmart.plans import layers_sql as Q

from support import check_against_sql, duck_for, sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    return sf_dir(request.param)


@pytest.fixture(scope="module")
def con(sf):
    return duck_for(sf)


def test_raw_layer_load(spark, sf, con):
    report = layers.raw_layer_load(spark, sf)
    check_against_sql(report, con, Q.RAW_LAYER_LOAD_SQL)
    yellow_rows = report.where("fleet = 'yellow'").agg(F.sum("rows")).first()[0]
    assert spark.table("raw_yellow").count() == yellow_rows
    assert spark.table("raw_yellow").columns == spark.read.parquet(f"{sf}/yellow_trips.parquet").columns


def test_clean_feed(spark, sf, con):
    check_against_sql(layers.clean_feed(spark, sf, "yellow"), con, Q.CLEAN_FEED_YELLOW_SQL)


def test_clean_trips(spark, sf, con):
    check_against_sql(layers.clean_trips(spark, sf), con, Q.CLEAN_TRIPS_SQL)


def test_trip_facts(spark, sf, con):
    check_against_sql(layers.trip_facts(spark, sf), con, Q.TRIP_FACTS_SQL)


def test_monthly_revenue(spark, sf, con):
    df = layers.monthly_revenue(spark, sf)
    check_against_sql(df, con, Q.MONTHLY_REVENUE_SQL)
    assert [r.pickup_month for r in df.collect()] == sorted(r.pickup_month for r in df.collect())


def test_hourly_passengers(spark, sf, con):
    check_against_sql(layers.hourly_passengers(spark, sf), con, Q.HOURLY_PASSENGERS_SQL)


def test_quality_audit(spark, sf, con):
    audit = layers.quality_audit(spark, sf)
    check_against_sql(audit, con, Q.QUALITY_AUDIT_SQL)
    clean = layers.clean_trips(spark, sf).groupBy("fleet").count()
    joined = audit.join(clean, "fleet", "left").collect()
    for r in joined:
        assert r.raw_rows == r.null_pickup + r.wrong_year + r.wrong_month + r.bad_duration + r.duplicates + r.clean_rows
        assert r.clean_rows == (r["count"] or 0)


def test_quarantine(spark, sf, con):
    check_against_sql(layers.rejected_trips_quarantine(spark, sf), con, Q.REJECTED_TRIPS_QUARANTINE_SQL)


def test_published_views(spark, sf, con):
    check_against_sql(layers.published_views(spark, sf), con, Q.PUBLISHED_VIEWS_SQL)
    assert not spark.table("clean_trips").is_cached


@pytest.mark.parametrize(
    "name", ["conformed_period_rows", "rule_not_null", "rule_year", "rule_month_range", "rule_duration"]
)
def test_single_operators(spark, sf, con, name):
    check_against_sql(getattr(layers, name)(spark, sf), con, getattr(Q, f"{name.upper()}_SQL"))


def test_month_slice_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    for query in (layers.hourly_passengers, analytics.hourly_revenue, reports.hourly_report, zones.top_pickup_zones_per_borough):
        plan = query(spark, sf_dir("sf0.001"))._jdf.queryExecution().toString()
        pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "tpep_pickup_datetime" in line]
        assert pushed and all("GreaterThanOrEqual(tpep_pickup_datetime,2023-05-01T00:00)" in line for line in pushed), query

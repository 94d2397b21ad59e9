"""Analytics queries against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tripmart.plans import analytics as A
from tripmart.plans import analytics_sql as Q

from support import check_against_sql, duck_for, sf_dir

CASES = {
    "fleet_monthly_summary": (A.fleet_monthly_summary, Q.FLEET_MONTHLY_SUMMARY_SQL),
    "monthly_distance": (A.monthly_distance, Q.MONTHLY_DISTANCE_SQL),
    "hourly_revenue": (A.hourly_revenue, Q.HOURLY_REVENUE_SQL),
    "hourly_passengers_by_fleet": (A.hourly_passengers_by_fleet, Q.HOURLY_PASSENGERS_BY_FLEET_SQL),
    "day_period_summary": (A.day_period_summary, Q.DAY_PERIOD_SUMMARY_SQL),
    "vendor_monthly_revenue": (A.vendor_monthly_revenue, Q.VENDOR_MONTHLY_REVENUE_SQL),
    "month_over_month_revenue": (A.month_over_month_revenue, Q.MONTH_OVER_MONTH_REVENUE_SQL),
    "cumulative_daily_revenue": (A.cumulative_daily_revenue, Q.CUMULATIVE_DAILY_REVENUE_SQL),
    "excluded_paid_trips": (A.excluded_paid_trips, Q.EXCLUDED_PAID_TRIPS_SQL),
    "amount_outliers": (A.amount_outliers, Q.AMOUNT_OUTLIERS_SQL),
    "weekday_hour_trips": (A.weekday_hour_trips, Q.WEEKDAY_HOUR_TRIPS_SQL),
    "daily_trips_moving_average": (A.daily_trips_moving_average, Q.DAILY_TRIPS_MOVING_AVERAGE_SQL),
    "fleet_month_rollup": (A.fleet_month_rollup, Q.FLEET_MONTH_ROLLUP_SQL),
    "fleet_month_pivot": (A.fleet_month_pivot, Q.FLEET_MONTH_PIVOT_SQL),
    "peak_hour_per_month": (A.peak_hour_per_month, Q.PEAK_HOUR_PER_MONTH_SQL),
    "trip_duration_stats": (A.trip_duration_stats, Q.TRIP_DURATION_STATS_SQL),
    "fare_percentiles_by_month": (A.fare_percentiles_by_month, Q.FARE_PERCENTILES_BY_MONTH_SQL),
    "surcharge_totals": (A.surcharge_totals, Q.SURCHARGE_TOTALS_SQL),
    "refund_report": (A.refund_report, Q.REFUND_REPORT_SQL),
    "tip_rate_by_payment": (A.tip_rate_by_payment, Q.TIP_RATE_BY_PAYMENT_SQL),
    "distance_band_fares": (A.distance_band_fares, Q.DISTANCE_BAND_FARES_SQL),
    "fare_per_mile_by_hour": (A.fare_per_mile_by_hour, Q.FARE_PER_MILE_BY_HOUR_SQL),
    "implausible_trips": (A.implausible_trips, Q.IMPLAUSIBLE_TRIPS_SQL),
    "hvfhs_license_monthly": (A.hvfhs_license_monthly, Q.HVFHS_LICENSE_MONTHLY_SQL),
    "hvfhs_wait_times": (A.hvfhs_wait_times, Q.HVFHS_WAIT_TIMES_SQL),
    "base_monthly_trips": (A.base_monthly_trips, Q.BASE_MONTHLY_TRIPS_SQL),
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

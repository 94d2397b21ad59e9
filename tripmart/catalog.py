"""Every query of the library by name; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import analytics, feed_checks, graphs, history, layers, refresh, reports, routes, zones

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    # layered pipeline
    "raw_layer_load": layers.raw_layer_load,
    "clean_feed": layers.clean_feed,
    "clean_trips": layers.clean_trips,
    "trip_facts": layers.trip_facts,
    "monthly_revenue": layers.monthly_revenue,
    "hourly_passengers": layers.hourly_passengers,
    "quality_audit": layers.quality_audit,
    "rejected_trips_quarantine": layers.rejected_trips_quarantine,
    "published_views": layers.published_views,
    "conformed_period_rows": layers.conformed_period_rows,
    "rule_not_null": layers.rule_not_null,
    "rule_year": layers.rule_year,
    "rule_month_range": layers.rule_month_range,
    "rule_duration": layers.rule_duration,
    "monthly_report": reports.monthly_report,
    "hourly_report": reports.hourly_report,
    "mart_head": reports.mart_head,
    "clean_trips_scd": history.clean_trips_scd,
    # fleet and calendar analytics
    "fleet_monthly_summary": analytics.fleet_monthly_summary,
    "monthly_distance": analytics.monthly_distance,
    "hourly_revenue": analytics.hourly_revenue,
    "hourly_passengers_by_fleet": analytics.hourly_passengers_by_fleet,
    "day_period_summary": analytics.day_period_summary,
    "vendor_monthly_revenue": analytics.vendor_monthly_revenue,
    "month_over_month_revenue": analytics.month_over_month_revenue,
    "cumulative_daily_revenue": analytics.cumulative_daily_revenue,
    "excluded_paid_trips": analytics.excluded_paid_trips,
    "amount_outliers": analytics.amount_outliers,
    "weekday_hour_trips": analytics.weekday_hour_trips,
    "daily_trips_moving_average": analytics.daily_trips_moving_average,
    "fleet_month_rollup": analytics.fleet_month_rollup,
    "fleet_month_pivot": analytics.fleet_month_pivot,
    "peak_hour_per_month": analytics.peak_hour_per_month,
    "trip_duration_stats": analytics.trip_duration_stats,
    "fare_percentiles_by_month": analytics.fare_percentiles_by_month,
    "surcharge_totals": analytics.surcharge_totals,
    "refund_report": analytics.refund_report,
    "tip_rate_by_payment": analytics.tip_rate_by_payment,
    "distance_band_fares": analytics.distance_band_fares,
    "fare_per_mile_by_hour": analytics.fare_per_mile_by_hour,
    "implausible_trips": analytics.implausible_trips,
    "hvfhs_license_monthly": analytics.hvfhs_license_monthly,
    "hvfhs_wait_times": analytics.hvfhs_wait_times,
    "base_monthly_trips": analytics.base_monthly_trips,
    # zones and routes
    "ride_pooling_potential": routes.ride_pooling_potential,
    "zone_pickups_monthly": zones.zone_pickups_monthly,
    "top_pickup_zones_per_borough": zones.top_pickup_zones_per_borough,
    "borough_flow_matrix": zones.borough_flow_matrix,
    "airport_trip_share": zones.airport_trip_share,
    "top_routes_monthly": zones.top_routes_monthly,
    "route_fare_comparison": routes.route_fare_comparison,
    "approx_heavy_routes": zones.approx_heavy_routes,
    "approx_distinct_routes": zones.approx_distinct_routes,
    "zone_id_quality": zones.zone_id_quality,
    "active_trips_per_hour": zones.active_trips_per_hour,
    # raw feed checks and estimates
    "schema_conformance_check": feed_checks.schema_conformance_check,
    "raw_feed_profile": feed_checks.raw_feed_profile,
    "late_arrival_matrix": feed_checks.late_arrival_matrix,
    "redelivered_duplicates": feed_checks.redelivered_duplicates,
    "passenger_count_distribution": feed_checks.passenger_count_distribution,
    "stack_drifting_feeds": feed_checks.stack_drifting_feeds,
    "landed_file_drift": feed_checks.landed_file_drift,
    "approx_fare_quantiles": reports.approx_fare_quantiles,
    "stratified_trip_sample": reports.stratified_trip_sample,
    # written tables
    "full_refresh_run": refresh.full_refresh_run,
    "partitioned_clean_write": refresh.partitioned_clean_write,
    "incremental_month_merge": refresh.incremental_month_merge,
    "monthly_revenue_backfill": refresh.monthly_revenue_backfill,
    # graphs and models
    "zone_components_by_fleet": graphs.zone_components_by_fleet,
    "zone_flow_pagerank": graphs.zone_flow_pagerank,
}

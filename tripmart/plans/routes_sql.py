"""DuckDB statements of the route queries' results."""

from __future__ import annotations

from tripmart.plans.sql_common import TIME_COLUMNS, valid_sql


def _route_fares(fleet: str, distance: str, fare: str) -> str:
    return (
        f"SELECT PULocationID AS pu_location_id, DOLocationID AS do_location_id, count(*) AS trips, median({fare} / {distance}) AS per_mile "
        f"FROM ({valid_sql(fleet)}) t WHERE {distance} > 0 AND {fare} > 0 AND NOT isnan({distance}) AND NOT isnan({fare}) GROUP BY ALL"
    )


ROUTE_FARE_COMPARISON_SQL = f"""
SELECT pu_location_id, do_location_id, y.trips AS yellow_trips, a.trips AS app_trips,
       y.per_mile AS yellow_fare_per_mile, a.per_mile AS app_fare_per_mile,
       100 * (a.per_mile - y.per_mile) / y.per_mile AS app_difference_pct
FROM ({_route_fares("yellow", "trip_distance", "fare_amount")}) y
JOIN ({_route_fares("fhvhv", "trip_miles", "base_passenger_fare")}) a USING (pu_location_id, do_location_id)
"""

_TRIPS = " UNION ALL ".join(
    valid_sql(fleet, f"PULocationID AS pu_location_id, DOLocationID AS do_location_id, {TIME_COLUMNS[fleet][0]} AS pickup_ts")
    for fleet in ("yellow", "green", "fhvhv")
)
RIDE_POOLING_POTENTIAL_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(pickup_ts - lag(pickup_ts) OVER route > INTERVAL 5 MINUTE, false) AS opens FROM ({_TRIPS}) t
    WINDOW route AS (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_ts)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_ts) AS stretch FROM marked
), stretches AS (
    SELECT pu_location_id, do_location_id, stretch, count(*) AS n FROM numbered GROUP BY ALL
)
SELECT pu_location_id, do_location_id, sum(n)::BIGINT AS trips, sum(n // 2)::BIGINT AS shared_rides, sum(n // 2) / sum(n) AS saved_share
FROM stretches GROUP BY ALL
"""

"""DuckDB statement of the trip history."""

from __future__ import annotations

from tripmart.plans.sql_common import rule_sql

_VALUES = "vendor_id, pickup_ts, dropoff_ts, passenger_count, total_amount, fleet"
_ORDER = ", ".join(f"{c} NULLS FIRST" for c in f"source_file, line_no, {_VALUES}".split(", "))

CLEAN_TRIPS_SCD_SQL = f"""
WITH conformed AS (
    SELECT trip_id, source_file, line_no, TRY_CAST(VendorID AS INTEGER) AS vendor_id, pickup_datetime AS pickup_ts, dropoff_datetime AS dropoff_ts,
           TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, total_amount, fleet
    FROM trip_deliveries
), marked AS (
    SELECT *, row_number() OVER trip = 1 OR row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER trip AS opens FROM conformed
    WINDOW trip AS (PARTITION BY trip_id ORDER BY {_ORDER})
), opened AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY trip_id ORDER BY {_ORDER}) AS INTEGER) AS version FROM marked WHERE opens
)
SELECT trip_id, version, {_VALUES}, source_file AS valid_from_file, lead(source_file) OVER (PARTITION BY trip_id ORDER BY version) AS valid_to_file,
       version = max(version) OVER (PARTITION BY trip_id) AS is_current, coalesce({rule_sql("pickup_ts", "dropoff_ts")}, false) AS is_valid
FROM opened
"""

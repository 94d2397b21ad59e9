"""DuckDB statements of what the layered pipeline's queries return (see ``layers``)."""

from __future__ import annotations

from tripmart.plans.sql_common import (
    CLEAN_TRIPS_CTE,
    FACTS_CTE,
    avg2_int,
    avg2_money,
    clean_feed_sql,
    conformed_sql,
    file_list_sql,
)

RAW_LAYER_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS fleet, source_file, "
    "CAST(regexp_extract(source_file, '_\\d{4}-(\\d{2})\\.parquet$', 1) AS INTEGER) AS file_month, "
    f"count(*) AS rows FROM {f}_trips WHERE source_file IN ({file_list_sql(f)}) GROUP BY source_file"
    for f in ("yellow", "green", "fhv", "fhvhv")
)

CLEAN_FEED_YELLOW_SQL = clean_feed_sql("yellow")

CLEAN_TRIPS_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT * FROM clean"

TRIP_FACTS_SQL = f"WITH {FACTS_CTE} SELECT * FROM facts"

MONTHLY_REVENUE_SQL = (
    f"WITH {FACTS_CTE} SELECT pickup_month, {avg2_money('total_amount')} AS avg_total_amount, "
    "count(*) AS total_trips FROM facts WHERE fleet = 'yellow' GROUP BY pickup_month ORDER BY pickup_month"
)

HOURLY_PASSENGERS_SQL = (
    f"WITH {FACTS_CTE} SELECT pickup_hour, {avg2_int('passenger_count')} AS avg_passenger_count, "
    "count(*) AS total_trips FROM facts WHERE pickup_month = 5 GROUP BY pickup_hour ORDER BY pickup_hour"
)

_TAGGED = " UNION ALL ".join(
    f"({conformed_sql(f)})" for f in ("yellow", "green", "fhv", "fhvhv")
)
_REASON = (
    "CASE WHEN pickup_ts IS NULL THEN 'null_pickup' "
    "WHEN year(pickup_ts) <> 2023 THEN 'wrong_year' "
    "WHEN month(pickup_ts) NOT BETWEEN 1 AND 5 THEN 'wrong_month' "
    "WHEN dropoff_ts IS NULL OR NOT (dropoff_ts > pickup_ts) THEN 'bad_duration' END"
)

QUALITY_AUDIT_SQL = f"""
WITH tagged AS (SELECT *, {_REASON} AS reason FROM ({_TAGGED}) t),
distinct_clean AS (SELECT fleet, count(*) AS n FROM (SELECT DISTINCT vendor_id, pickup_ts, dropoff_ts,
  passenger_count, total_amount, fleet FROM tagged WHERE reason IS NULL) d GROUP BY fleet),
counts AS (SELECT fleet, count(*) AS raw_rows,
  count(*) FILTER (WHERE reason = 'null_pickup') AS null_pickup,
  count(*) FILTER (WHERE reason = 'wrong_year') AS wrong_year,
  count(*) FILTER (WHERE reason = 'wrong_month') AS wrong_month,
  count(*) FILTER (WHERE reason = 'bad_duration') AS bad_duration,
  count(*) FILTER (WHERE reason IS NULL) AS passed FROM tagged GROUP BY fleet),
fleets AS (SELECT * FROM (VALUES ('yellow'), ('green'), ('fhv'), ('fhvhv')) v(fleet))
SELECT f.fleet, coalesce(raw_rows, 0) AS raw_rows, coalesce(null_pickup, 0) AS null_pickup,
  coalesce(wrong_year, 0) AS wrong_year, coalesce(wrong_month, 0) AS wrong_month,
  coalesce(bad_duration, 0) AS bad_duration, coalesce(passed, 0) - coalesce(d.n, 0) AS duplicates,
  coalesce(d.n, 0) AS clean_rows
FROM fleets f LEFT JOIN counts c ON c.fleet = f.fleet LEFT JOIN distinct_clean d ON d.fleet = f.fleet
"""

_TAGGED_FILES = " UNION ALL ".join(
    f"({conformed_sql(f, extra=', source_file')})" for f in ("yellow", "green", "fhv", "fhvhv")
)

REJECTED_TRIPS_QUARANTINE_SQL = f"""
SELECT fleet, reason AS reject_reason, source_file, vendor_id, pickup_ts, dropoff_ts, passenger_count,
  total_amount FROM (SELECT *, {_REASON} AS reason FROM ({_TAGGED_FILES}) t) x WHERE reason IS NOT NULL
"""

PUBLISHED_VIEWS_SQL = (
    f"WITH {FACTS_CTE} "
    + " UNION ALL ".join(
        f"SELECT 'raw_{f}' AS view_name, count(*) AS row_count FROM {f}_trips WHERE source_file IN ({file_list_sql(f)})"
        for f in ("yellow", "green", "fhv", "fhvhv")
    )
    + " UNION ALL SELECT 'clean_trips', count(*) FROM clean"
    " UNION ALL SELECT 'trip_facts', count(*) FROM facts"
    " UNION ALL SELECT 'monthly_revenue', count(DISTINCT pickup_month) FROM facts WHERE fleet = 'yellow'"
    " UNION ALL SELECT 'hourly_passengers', count(DISTINCT pickup_hour) FROM facts WHERE pickup_month = 5"
    " UNION ALL SELECT 'quality_audit', 4"
)

CONFORMED_PERIOD_ROWS_SQL = _TAGGED


def _through(last: int) -> str:
    rules = [
        "pickup_ts IS NOT NULL",
        "year(pickup_ts) = 2023",
        "month(pickup_ts) BETWEEN 1 AND 5",
        "dropoff_ts IS NOT NULL AND dropoff_ts > pickup_ts",
    ]
    return f"SELECT * FROM ({_TAGGED}) t WHERE " + " AND ".join(f"({r})" for r in rules[: last + 1])


RULE_NOT_NULL_SQL = _through(0)
RULE_YEAR_SQL = _through(1)
RULE_MONTH_RANGE_SQL = _through(2)
RULE_DURATION_SQL = _through(3)

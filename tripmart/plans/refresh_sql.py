"""DuckDB statements of what the table-writing jobs return (see ``refresh``)."""

from __future__ import annotations

from tripmart.plans.sql_common import CLEAN_TRIPS_CTE, FACTS_CTE, avg2_money, conformed_sql, file_list_sql, rule_sql

FLEETS = ("yellow", "green", "fhv", "fhvhv")

FULL_REFRESH_RUN_SQL = (
    f"WITH {FACTS_CTE} "
    + " UNION ALL ".join(
        f"SELECT 'raw_{f}' AS table_name, count(*) AS row_count FROM {f}_trips WHERE source_file IN ({file_list_sql(f)})"
        for f in FLEETS
    )
    + " UNION ALL SELECT 'quality_audit', 4"
    " UNION ALL SELECT 'clean_trips', count(*) FROM clean"
    " UNION ALL SELECT 'trip_facts', count(*) FROM facts"
    " UNION ALL SELECT 'monthly_revenue', count(DISTINCT pickup_month) FROM facts WHERE fleet = 'yellow'"
    " UNION ALL SELECT 'hourly_passengers', count(DISTINCT pickup_hour) FROM facts WHERE pickup_month = 5"
)

PARTITIONED_CLEAN_WRITE_SQL = (
    f"WITH {CLEAN_TRIPS_CTE} SELECT fleet, pickup_month, count(*) AS row_count FROM clean GROUP BY ALL"
)


def _all_files_clean(fleet: str) -> str:
    return (
        f"SELECT DISTINCT * FROM ({conformed_sql(fleet, period_only=False)}) c "
        f"WHERE {rule_sql('pickup_ts', 'dropoff_ts')}"
    )


ALL_FILES_CLEAN_CTE = (
    "clean AS (SELECT *, CAST(month(pickup_ts) AS INTEGER) AS pickup_month FROM ("
    + " UNION ALL ".join(f"({_all_files_clean(f)})" for f in FLEETS)
    + "))"
)

INCREMENTAL_MONTH_MERGE_SQL = f"WITH {ALL_FILES_CLEAN_CTE} SELECT * FROM clean"

MONTHLY_REVENUE_BACKFILL_SQL = (
    f"WITH {ALL_FILES_CLEAN_CTE} SELECT pickup_month, {avg2_money('total_amount')} AS avg_total_amount, "
    "count(*) AS total_trips FROM clean WHERE fleet = 'yellow' AND total_amount > 0 AND passenger_count > 0 "
    "GROUP BY pickup_month ORDER BY pickup_month"
)

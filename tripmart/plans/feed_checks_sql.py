"""DuckDB statements of what the raw-feed checks and report tables return."""

from __future__ import annotations

from tripmart.plans.sql_common import FACTS_CTE, TIME_COLUMNS, avg2_int, avg2_money

FLEETS = ("yellow", "green", "fhv", "fhvhv")

# Stored columns of the landed feeds, in file order, with their Spark simple type names.
FEED_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "yellow": (
        ("VendorID", "bigint"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
        ("passenger_count", "double"), ("trip_distance", "double"), ("RatecodeID", "double"),
        ("store_and_fwd_flag", "string"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
        ("payment_type", "bigint"), ("fare_amount", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
        ("total_amount", "double"), ("congestion_surcharge", "double"), ("Airport_fee", "double"),
        ("source_file", "string"),
    ),
    "green": (
        ("VendorID", "int"), ("lpep_pickup_datetime", "timestamp_ntz"), ("lpep_dropoff_datetime", "timestamp_ntz"),
        ("store_and_fwd_flag", "string"), ("RatecodeID", "double"), ("PULocationID", "bigint"),
        ("DOLocationID", "bigint"), ("passenger_count", "double"), ("trip_distance", "double"),
        ("fare_amount", "double"), ("tip_amount", "double"), ("ehail_fee", "double"), ("total_amount", "double"),
        ("payment_type", "double"), ("trip_type", "double"), ("congestion_surcharge", "double"),
        ("source_file", "string"),
    ),
    "fhv": (
        ("dispatching_base_num", "string"), ("pickup_datetime", "timestamp_ntz"), ("dropOff_datetime", "timestamp_ntz"),
        ("PUlocationID", "double"), ("DOlocationID", "double"), ("SR_Flag", "double"),
        ("Affiliated_base_number", "string"), ("source_file", "string"),
    ),
    "fhvhv": (
        ("hvfhs_license_num", "string"), ("dispatching_base_num", "string"), ("request_datetime", "timestamp_ntz"),
        ("on_scene_datetime", "timestamp_ntz"), ("pickup_datetime", "timestamp_ntz"),
        ("dropoff_datetime", "timestamp_ntz"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
        ("trip_miles", "double"), ("trip_time", "bigint"), ("base_passenger_fare", "double"), ("tips", "double"),
        ("driver_pay", "double"), ("shared_request_flag", "string"), ("wav_request_flag", "string"),
        ("source_file", "string"),
    ),
}

_DUCK_TYPE = (
    "CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END"
)

SCHEMA_CONFORMANCE_CHECK_SQL = f"""
WITH f AS (SELECT * FROM (VALUES ('yellow'), ('green'), ('fhv'), ('fhvhv')) v(fleet)),
c AS (SELECT * FROM (VALUES
  ('vendor_id', ['vendorid']),
  ('pickup_ts', ['tpep_pickup_datetime', 'lpep_pickup_datetime', 'pickup_datetime']),
  ('dropoff_ts', ['tpep_dropoff_datetime', 'lpep_dropoff_datetime', 'dropoff_datetime']),
  ('passenger_count', ['passenger_count']),
  ('total_amount', ['total_amount'])) v(canonical_column, aliases)),
cols AS (SELECT table_name, column_name, {_DUCK_TYPE} AS t FROM information_schema.columns),
m AS (SELECT f.fleet, c.canonical_column,
  arg_min(cols.column_name, list_position(c.aliases, lower(cols.column_name))) AS source_column,
  arg_min(cols.t, list_position(c.aliases, lower(cols.column_name))) AS source_type
  FROM f CROSS JOIN c LEFT JOIN cols ON cols.table_name = f.fleet || '_trips'
  AND list_contains(c.aliases, lower(cols.column_name)) GROUP BY ALL)
SELECT fleet, canonical_column, source_column, source_type, source_column IS NULL AS filled_with_null FROM m
"""


def _profile(fleet: str) -> str:
    parts = []
    for name, stype in FEED_COLUMNS[fleet]:
        nan = f"count(*) FILTER (WHERE isnan(\"{name}\"))" if stype == "double" else "0"
        parts.append(
            f"SELECT '{fleet}' AS fleet, '{name}' AS column_name, '{stype}' AS spark_type, count(*) AS rows, "
            f"count(*) FILTER (WHERE \"{name}\" IS NULL) AS null_count, {nan} AS nan_count, "
            f"count(DISTINCT \"{name}\") AS distinct_count FROM {fleet}_trips"
        )
    return " UNION ALL ".join(parts)


RAW_FEED_PROFILE_SQL = " UNION ALL ".join(_profile(f) for f in FLEETS)


def _late(fleet: str) -> str:
    pu = TIME_COLUMNS[fleet][0]
    return (
        f"SELECT '{fleet}' AS fleet, CAST(regexp_extract(source_file, '_\\d{{4}}-(\\d{{2}})\\.parquet$', 1) AS INTEGER) "
        f"AS file_month, CAST(year({pu}) AS INTEGER) AS pickup_year, CAST(month({pu}) AS INTEGER) AS pickup_month, "
        f"count(*) AS rows FROM {fleet}_trips GROUP BY ALL"
    )


LATE_ARRIVAL_MATRIX_SQL = (
    "SELECT *, pickup_year * 12 + pickup_month < 2023 * 12 + file_month AS is_late, "
    "pickup_year * 12 + pickup_month > 2023 * 12 + file_month AS is_early FROM ("
    + " UNION ALL ".join(_late(f) for f in FLEETS)
    + ")"
)


def _redelivered(fleet: str) -> str:
    cols = ", ".join(f'"{n}"' for n, _ in FEED_COLUMNS[fleet] if n != "source_file")
    return (
        f"SELECT '{fleet}' AS fleet, first_file, copy_file, CAST(sum(extra) AS BIGINT) AS extra_rows FROM ("
        f"SELECT source_file AS copy_file, min(source_file) OVER (PARTITION BY {cols}) AS first_file, "
        f"c - CASE WHEN source_file = min(source_file) OVER (PARTITION BY {cols}) THEN 1 ELSE 0 END AS extra FROM ("
        f"SELECT {cols}, source_file, count(*) AS c FROM {fleet}_trips GROUP BY ALL) g) e "
        "WHERE extra > 0 GROUP BY ALL"
    )


REDELIVERED_DUPLICATES_SQL = " UNION ALL ".join(_redelivered(f) for f in FLEETS)

PASSENGER_COUNT_DISTRIBUTION_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS fleet, source_file, CAST(passenger_count AS DOUBLE) AS passenger_count, count(*) AS rows "
        f"FROM {f}_trips GROUP BY ALL"
        for f in ("yellow", "green")
    )
    + ") SELECT *, rows / sum(rows) OVER (PARTITION BY fleet, source_file) AS share FROM c"
)

_STACK_ORDER = (
    ("vendorid", "BIGINT"), ("pickup_datetime", "TIMESTAMP"), ("dropoff_datetime", "TIMESTAMP"),
    ("passenger_count", "DOUBLE"), ("trip_distance", "DOUBLE"), ("ratecodeid", "DOUBLE"),
    ("store_and_fwd_flag", "VARCHAR"), ("pulocationid", "BIGINT"), ("dolocationid", "BIGINT"),
    ("payment_type", "DOUBLE"), ("fare_amount", "DOUBLE"), ("tip_amount", "DOUBLE"), ("tolls_amount", "DOUBLE"),
    ("total_amount", "DOUBLE"), ("congestion_surcharge", "DOUBLE"), ("airport_fee", "DOUBLE"),
    ("ehail_fee", "DOUBLE"), ("trip_type", "DOUBLE"), ("source_file", "VARCHAR"),
)


def _stack(fleet: str) -> str:
    pu, do = TIME_COLUMNS[fleet]
    have = {n.lower(): n for n, _ in FEED_COLUMNS[fleet]}
    have["pickup_datetime"] = pu
    have["dropoff_datetime"] = do
    items = [
        f'CAST("{have[n]}" AS {t}) AS {n}' if n in have else f"CAST(NULL AS {t}) AS {n}" for n, t in _STACK_ORDER
    ]
    return f"SELECT {', '.join(items)}, '{fleet}' AS fleet FROM {fleet}_trips"


STACK_DRIFTING_FEEDS_SQL = " UNION ALL ".join(_stack(f) for f in ("yellow", "green"))

_MART_M = (
    f"WITH {FACTS_CTE}, mart AS (SELECT pickup_month, {avg2_money('total_amount')} AS avg_total_amount, "
    "count(*) AS total_trips FROM facts WHERE fleet = 'yellow' GROUP BY pickup_month)"
)

MONTHLY_REPORT_SQL = (
    f"{_MART_M} SELECT pickup_month, CASE pickup_month WHEN 1 THEN 'Jan' WHEN 2 THEN 'Fev' WHEN 3 THEN 'Mar' "
    "WHEN 4 THEN 'Abr' WHEN 5 THEN 'Mai' END AS month_label, avg_total_amount, total_trips, "
    "'$' || printf('%.2f', avg_total_amount) AS amount_label, "
    "row_number() OVER (ORDER BY avg_total_amount DESC, pickup_month) = 1 AS is_peak, "
    "avg(avg_total_amount) OVER () AS period_mean, max(avg_total_amount) OVER () AS period_max "
    "FROM mart ORDER BY pickup_month"
)

HOURLY_REPORT_SQL = (
    f"WITH {FACTS_CTE}, mart AS (SELECT pickup_hour, {avg2_int('passenger_count')} AS avg_passenger_count, "
    "count(*) AS total_trips FROM facts WHERE pickup_month = 5 GROUP BY pickup_hour) "
    "SELECT pickup_hour, printf('%02dh', pickup_hour) AS hour_label, "
    "CASE WHEN pickup_hour < 6 THEN 'Madrugada' WHEN pickup_hour < 12 THEN 'Manhã' WHEN pickup_hour < 18 "
    "THEN 'Tarde' ELSE 'Noite' END AS day_period, avg_passenger_count, total_trips, "
    "min(avg_passenger_count) OVER () AS period_min FROM mart ORDER BY pickup_hour"
)

_DRIFT_VALUES = " UNION ALL ".join(
    f"SELECT '{fleet}' AS fleet, '{measure}' AS measure, source_file[-10:-9]::INT AS file_month, "
    f"CASE WHEN NOT isnan({measure}) THEN {measure} END AS value FROM {fleet}_trips"
    for fleet, measures in {
        "yellow": ("passenger_count", "trip_distance", "total_amount"),
        "green": ("passenger_count", "trip_distance", "total_amount"),
        "fhvhv": ("trip_miles", "base_passenger_fare", "driver_pay"),
    }.items()
    for measure in measures
)
LANDED_FILE_DRIFT_SQL = f"""
WITH v AS ({_DRIFT_VALUES}),
files AS (SELECT fleet, measure, file_month, count(*) AS n, count(value) AS usable FROM v GROUP BY ALL),
pairs AS (
    SELECT a.*, b.usable AS before FROM files a
    JOIN files b ON a.fleet = b.fleet AND a.measure = b.measure AND a.file_month = b.file_month + 1 WHERE a.usable > 0 AND b.usable > 0
),
sides AS (
    SELECT fleet, measure, p.file_month, value, p.usable, p.before, p.n, (v.file_month = p.file_month)::INT AS mine
    FROM v JOIN pairs p USING (fleet, measure) WHERE value IS NOT NULL AND v.file_month IN (p.file_month, p.file_month - 1)
),
reached AS (
    SELECT *, abs(sum(mine) OVER upto / usable - sum(1 - mine) OVER upto / before) AS gap FROM sides
    WINDOW upto AS (PARTITION BY fleet, measure, file_month ORDER BY value)
)
SELECT fleet, measure, file_month, usable AS value_count, 1 - usable / n AS missing_share, max(gap) AS drift FROM reached GROUP BY ALL
"""

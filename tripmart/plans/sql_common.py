"""SQL fragments shared by the DuckDB statements that restate the queries' results.

Each query module keeps a top-level constant with the SQL of what it computes, over the
feed tables registered as views under their own names. They serve as independent tests:
the tests run them in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

# Stored names of the time columns per fleet.
TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropOff_datetime"),
    "fhvhv": ("pickup_datetime", "dropoff_datetime"),
}
HAS_MEASURES = {"yellow": True, "green": True, "fhv": False, "fhvhv": False}
PERIOD_FILES = {
    "yellow": ("01", "02", "03", "04", "05"),
    "green": ("05",),
    "fhv": ("05",),
    "fhvhv": ("05",),
}


def rule_sql(pu: str, do: str) -> str:
    return (
        f"{pu} IS NOT NULL AND year({pu}) = 2023 AND month({pu}) BETWEEN 1 AND 5 "
        f"AND {do} IS NOT NULL AND {do} > {pu}"
    )


def file_list_sql(fleet: str) -> str:
    return ", ".join(f"'{fleet}_tripdata_2023-{m}.parquet'" for m in PERIOD_FILES[fleet])


def conformed_sql(fleet: str, period_only: bool = True, extra: str = "") -> str:
    """The six conformed columns of one feed (plus ``extra`` select items)."""
    pu, do = TIME_COLUMNS[fleet]
    if HAS_MEASURES[fleet]:
        measures = (
            "CAST(VendorID AS INTEGER) AS vendor_id, "
            f"CAST({pu} AS TIMESTAMP) AS pickup_ts, CAST({do} AS TIMESTAMP) AS dropoff_ts, "
            "TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, "
            "CAST(total_amount AS DOUBLE) AS total_amount"
        )
    else:
        measures = (
            "CAST(NULL AS INTEGER) AS vendor_id, "
            f"CAST({pu} AS TIMESTAMP) AS pickup_ts, CAST({do} AS TIMESTAMP) AS dropoff_ts, "
            "CAST(NULL AS INTEGER) AS passenger_count, CAST(NULL AS DOUBLE) AS total_amount"
        )
    where = f"WHERE source_file IN ({file_list_sql(fleet)})" if period_only else ""
    return f"SELECT {measures}, '{fleet}' AS fleet{extra} FROM {fleet}_trips {where}"


def clean_feed_sql(fleet: str) -> str:
    return (
        f"SELECT DISTINCT * FROM ({conformed_sql(fleet)}) c "
        f"WHERE {rule_sql('pickup_ts', 'dropoff_ts')}"
    )


CLEAN_TRIPS_CTE = (
    "clean AS (SELECT *, CAST(month(pickup_ts) AS INTEGER) AS pickup_month FROM ("
    + " UNION ALL ".join(f"({clean_feed_sql(f)})" for f in ("yellow", "green", "fhv", "fhvhv"))
    + "))"
)

FACTS_CTE = (
    CLEAN_TRIPS_CTE
    + ", facts AS (SELECT *, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour FROM clean "
    "WHERE total_amount > 0 AND passenger_count > 0)"
)


def valid_sql(fleet: str, columns: str = "*", replace: str = "") -> str:
    """Distinct valid rows of all files of a feed, every column but source_file compared.
    ``replace`` is an optional DuckDB REPLACE list applied before comparing."""
    pu, do = TIME_COLUMNS[fleet]
    repl = f" REPLACE ({replace})" if replace else ""
    body = f"SELECT * EXCLUDE (source_file){repl} FROM {fleet}_trips"
    return f"SELECT {columns} FROM (SELECT DISTINCT * FROM ({body}) b WHERE {rule_sql(pu, do)}) v"


def avg2_money(col: str) -> str:
    """Half-up two-decimal mean of money values, computed exactly in whole cents."""
    s = f"sum(CAST(round({col} * 100) AS HUGEINT))"
    n = f"count({col})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 100.0 END"
    )


def avg2_int(col: str) -> str:
    """Half-up two-decimal mean of integer values, computed exactly."""
    s = f"sum(CAST({col} AS HUGEINT))"
    n = f"count({col})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({s}) * ((200 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 100.0 END"
    )


def sum2_money(col: str) -> str:
    """Two-decimal sum of money values, exact in whole cents; NULL when all are NULL."""
    return f"CAST(sum(CAST(round({col} * 100) AS HUGEINT)) AS DOUBLE) / 100.0"

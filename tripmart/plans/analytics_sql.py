"""DuckDB statements of what the analytics queries return (see ``analytics``)."""

from __future__ import annotations

from tripmart.plans.sql_common import (
    FACTS_CTE,
    TIME_COLUMNS,
    avg2_int,
    avg2_money,
    clean_feed_sql,
    sum2_money,
    valid_sql,
)

FLEETS = ("yellow", "green", "fhv", "fhvhv")


def _pu(fleet: str) -> str:
    return TIME_COLUMNS[fleet][0]


def _do(fleet: str) -> str:
    return TIME_COLUMNS[fleet][1]


def _zone(fleet: str, name: str) -> str:
    if fleet == "fhv":
        return f"CASE WHEN {name} % 1 = 0 THEN CAST({name} AS BIGINT) END"
    return f"CAST({name} AS BIGINT)"


def endpoints_sql(fleet: str) -> str:
    pu, do = TIME_COLUMNS[fleet]
    cols = (
        f"'{fleet}' AS fleet, {pu} AS pickup_ts, {do} AS dropoff_ts, CAST(month({pu}) AS INTEGER) AS pickup_month, "
        f"{_zone(fleet, 'PULocationID')} AS pu_location_id, {_zone(fleet, 'DOLocationID')} AS do_location_id"
    )
    return valid_sql(fleet, cols)


TRIPS_CTE = "trips AS (" + " UNION ALL ".join(f"({endpoints_sql(f)})" for f in FLEETS) + ")"

_MINUTES = "(epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 60000000.0"


def _measured(fleet: str) -> str:
    pu = _pu(fleet)
    if fleet in ("yellow", "green"):
        m = "total_amount AS amount, TRY_CAST(trunc(passenger_count) AS INTEGER) AS passengers"
    else:
        m = "CAST(NULL AS DOUBLE) AS amount, CAST(NULL AS INTEGER) AS passengers"
    return valid_sql(fleet, f"'{fleet}' AS fleet, CAST(month({pu}) AS INTEGER) AS pickup_month, {m}")


_PAID = "amount > 0 AND passengers > 0"

FLEET_MONTHLY_SUMMARY_SQL = (
    "WITH t AS (" + " UNION ALL ".join(f"({_measured(f)})" for f in FLEETS) + ") "
    f"SELECT fleet, pickup_month, count(*) AS trips, count(*) FILTER (WHERE {_PAID}) AS paid_trips, "
    f"{avg2_money(f'CASE WHEN {_PAID} THEN amount END')} AS avg_total_amount FROM t GROUP BY fleet, pickup_month"
)

MONTHLY_DISTANCE_SQL = (
    "WITH t AS ("
    + valid_sql("yellow", "CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, trip_distance, total_amount, "
                "TRY_CAST(trunc(passenger_count) AS INTEGER) AS passengers")
    + ") SELECT pickup_month, count(*) AS trips, "
    f"{avg2_money('trip_distance')} AS avg_trip_distance, {avg2_money('total_amount')} AS avg_total_amount "
    "FROM t WHERE total_amount > 0 AND passengers > 0 GROUP BY pickup_month"
)

HOURLY_REVENUE_SQL = (
    f"WITH {FACTS_CTE} SELECT pickup_hour, count(*) AS total_trips, {avg2_money('total_amount')} AS avg_total_amount, "
    f"{avg2_int('passenger_count')} AS avg_passenger_count, {sum2_money('total_amount')} AS revenue "
    "FROM facts WHERE pickup_month = 5 GROUP BY pickup_hour"
)

HOURLY_PASSENGERS_BY_FLEET_SQL = (
    f"WITH {FACTS_CTE} SELECT fleet, pickup_hour, {avg2_int('passenger_count')} AS avg_passenger_count, "
    "count(*) AS total_trips FROM facts WHERE pickup_month = 5 GROUP BY fleet, pickup_hour"
)

DAY_PERIOD_CASE = (
    "CASE WHEN pickup_hour < 6 THEN 'Madrugada' WHEN pickup_hour < 12 THEN 'Manhã' "
    "WHEN pickup_hour < 18 THEN 'Tarde' ELSE 'Noite' END"
)

DAY_PERIOD_SUMMARY_SQL = (
    f"WITH {FACTS_CTE} SELECT fleet, {DAY_PERIOD_CASE} AS day_period, count(*) AS trips, "
    f"{avg2_int('passenger_count')} AS avg_passenger_count, {avg2_money('total_amount')} AS avg_total_amount "
    "FROM facts WHERE pickup_month = 5 GROUP BY ALL"
)

VENDOR_MONTHLY_REVENUE_SQL = (
    f"WITH {FACTS_CTE} SELECT vendor_id, pickup_month, {avg2_money('total_amount')} AS avg_total_amount, "
    "count(*) AS total_trips FROM facts WHERE fleet = 'yellow' GROUP BY vendor_id, pickup_month"
)

MONTH_OVER_MONTH_REVENUE_SQL = (
    f"WITH {FACTS_CTE}, mart AS (SELECT pickup_month, {avg2_money('total_amount')} AS avg_total_amount, "
    "count(*) AS total_trips FROM facts WHERE fleet = 'yellow' GROUP BY pickup_month) "
    "SELECT m.pickup_month, m.avg_total_amount, m.total_trips, p.avg_total_amount AS prev_avg_total_amount, "
    "CASE WHEN p.avg_total_amount IS NULL OR p.avg_total_amount = 0 THEN NULL "
    "ELSE round(100.0 * (m.avg_total_amount - p.avg_total_amount) / p.avg_total_amount, 2) END AS change_pct "
    "FROM mart m LEFT JOIN mart p ON p.pickup_month = m.pickup_month - 1"
)

CUMULATIVE_DAILY_REVENUE_SQL = (
    f"WITH {FACTS_CTE}, d AS (SELECT CAST(pickup_ts AS DATE) AS trip_date, pickup_month, count(*) AS trips, "
    "sum(CAST(round(total_amount * 100) AS HUGEINT)) AS cents FROM facts WHERE fleet = 'yellow' GROUP BY ALL) "
    "SELECT trip_date, pickup_month, trips, CAST(cents AS DOUBLE) / 100.0 AS revenue, "
    "CAST(sum(cents) OVER (PARTITION BY pickup_month ORDER BY trip_date) AS DOUBLE) / 100.0 AS mtd_revenue FROM d"
)

EXCLUDED_PAID_TRIPS_SQL = (
    f"WITH c AS (SELECT *, CAST(month(pickup_ts) AS INTEGER) AS pickup_month FROM ({clean_feed_sql('yellow')}) x "
    "WHERE total_amount > 0) SELECT pickup_month, "
    "count(*) FILTER (WHERE passenger_count IS NULL OR passenger_count <= 0) AS excluded_trips, "
    "count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_trips, "
    f"{sum2_money('CASE WHEN passenger_count IS NULL OR passenger_count <= 0 THEN total_amount END')} AS excluded_revenue, "
    "count(*) FILTER (WHERE passenger_count > 0) AS included_trips FROM c GROUP BY pickup_month "
    "HAVING count(*) FILTER (WHERE passenger_count IS NULL OR passenger_count <= 0) > 0"
)

AMOUNT_OUTLIERS_SQL = (
    f"WITH {FACTS_CTE}, y AS (SELECT * FROM facts WHERE fleet = 'yellow'), "
    "s AS (SELECT pickup_month, avg(total_amount) AS month_mean, stddev_pop(total_amount) AS month_stddev "
    "FROM y GROUP BY pickup_month) "
    "SELECT y.pickup_month, vendor_id, pickup_ts, dropoff_ts, passenger_count, total_amount, month_mean, month_stddev, "
    "(total_amount - month_mean) / month_stddev AS z_score FROM y JOIN s USING (pickup_month) "
    "WHERE month_stddev > 0 AND abs((total_amount - month_mean) / month_stddev) > 4"
)

WEEKDAY_HOUR_TRIPS_SQL = (
    f"WITH {TRIPS_CTE}, c AS (SELECT fleet, CAST(isodow(pickup_ts) AS INTEGER) AS day_of_week, "
    "CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, count(*) AS trips FROM trips GROUP BY ALL) "
    "SELECT *, trips / sum(trips) OVER (PARTITION BY fleet) AS share FROM c"
)

DAILY_TRIPS_MOVING_AVERAGE_SQL = (
    f"WITH {TRIPS_CTE}, c AS (SELECT fleet, CAST(pickup_ts AS DATE) AS trip_date, count(*) AS n FROM trips GROUP BY ALL), "
    "spine AS (SELECT f.fleet, CAST(d.generate_series AS DATE) AS trip_date FROM "
    "(VALUES ('yellow'), ('green'), ('fhv'), ('fhvhv')) f(fleet), "
    "generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-05-31', INTERVAL 1 DAY) d), "
    "j AS (SELECT s.fleet, s.trip_date, CAST(coalesce(c.n, 0) AS BIGINT) AS trips FROM spine s "
    "LEFT JOIN c ON c.fleet = s.fleet AND c.trip_date = s.trip_date) "
    "SELECT fleet, trip_date, trips, avg(trips) OVER (PARTITION BY fleet ORDER BY trip_date "
    "ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trips_7d_avg FROM j"
)

FLEET_MONTH_ROLLUP_SQL = (
    f"WITH {TRIPS_CTE} SELECT CAST(2 - grouping(fleet) - grouping(pickup_month) AS INTEGER) AS level, fleet, "
    "pickup_month, count(*) AS trips FROM trips GROUP BY ROLLUP (fleet, pickup_month)"
)

FLEET_MONTH_PIVOT_SQL = (
    f"WITH {TRIPS_CTE}, p AS (SELECT pickup_month, "
    + ", ".join(f"count(*) FILTER (WHERE fleet = '{f}') AS {f}" for f in FLEETS)
    + ", count(*) AS total FROM trips GROUP BY pickup_month) "
    "SELECT *, CAST((20000 * yellow + total) // (2 * total) AS DOUBLE) / 100.0 AS yellow_share_pct FROM p"
)

PEAK_HOUR_PER_MONTH_SQL = (
    f"WITH {TRIPS_CTE}, h AS (SELECT fleet, pickup_month, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, "
    "count(*) AS n FROM trips GROUP BY ALL), r AS (SELECT *, row_number() OVER (PARTITION BY fleet, pickup_month "
    "ORDER BY n DESC, pickup_hour) AS rk, sum(n) OVER (PARTITION BY fleet, pickup_month) AS month_trips FROM h) "
    "SELECT fleet, pickup_month, pickup_hour AS peak_hour, n AS peak_trips, CAST(month_trips AS BIGINT) AS month_trips, "
    "n / month_trips AS peak_share FROM r WHERE rk = 1"
)

TRIP_DURATION_STATS_SQL = (
    f"WITH {TRIPS_CTE} SELECT fleet, pickup_month, count(*) AS trips, avg({_MINUTES}) AS avg_minutes, "
    f"quantile_cont({_MINUTES}, 0.5) AS p50_minutes, quantile_cont({_MINUTES}, 0.95) AS p95_minutes, "
    f"max({_MINUTES}) AS max_minutes FROM trips GROUP BY fleet, pickup_month"
)

FARE_PERCENTILES_BY_MONTH_SQL = (
    f"WITH {FACTS_CTE} SELECT pickup_month, count(*) AS trips, "
    + ", ".join(f"quantile_cont(total_amount, {q / 100}) AS p{q}_total_amount" for q in (25, 50, 75, 95))
    + " FROM facts WHERE fleet = 'yellow' GROUP BY pickup_month"
)

SURCHARGE_TOTALS_SQL = (
    "WITH t AS (("
    + valid_sql("yellow", "'yellow' AS fleet, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, "
                "congestion_surcharge, Airport_fee, tolls_amount")
    + ") UNION ALL ("
    + valid_sql("green", "'green' AS fleet, CAST(month(lpep_pickup_datetime) AS INTEGER) AS pickup_month, "
                "congestion_surcharge, CAST(NULL AS DOUBLE) AS Airport_fee, CAST(NULL AS DOUBLE) AS tolls_amount")
    + ")) SELECT fleet, pickup_month, count(*) AS trips, "
    f"{sum2_money('congestion_surcharge')} AS congestion_total, {sum2_money('Airport_fee')} AS airport_fee_total, "
    f"{sum2_money('tolls_amount')} AS tolls_total FROM t GROUP BY fleet, pickup_month"
)

REFUND_REPORT_SQL = (
    "WITH t AS ("
    + " UNION ALL ".join(
        "("
        + valid_sql(f, f"'{f}' AS fleet, CAST(month({_pu(f)}) AS INTEGER) AS pickup_month, "
                       "CAST(payment_type AS DOUBLE) AS payment_type, total_amount")
        + ")"
        for f in ("yellow", "green")
    )
    + ") SELECT fleet, pickup_month, payment_type, count(*) AS refunds, "
    f"{sum2_money('-total_amount')} AS refunded_amount FROM t WHERE total_amount < 0 GROUP BY ALL"
)

TIP_RATE_BY_PAYMENT_SQL = (
    "WITH t AS ("
    + valid_sql("yellow", "CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, payment_type, tip_amount, fare_amount")
    + ") SELECT pickup_month, payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips, "
    "round(avg(100.0 * tip_amount / fare_amount), 2) AS avg_tip_pct FROM t WHERE fare_amount > 0 GROUP BY ALL"
)

DISTANCE_BAND_FARES_SQL = (
    "WITH t AS (" + valid_sql("yellow", "trip_distance, total_amount, fare_amount") + "), "
    "b AS (SELECT *, CASE WHEN trip_distance >= 0 AND trip_distance < 1 THEN '0-1' "
    "WHEN trip_distance >= 1 AND trip_distance < 2 THEN '1-2' WHEN trip_distance >= 2 AND trip_distance < 5 THEN '2-5' "
    "WHEN trip_distance >= 5 AND trip_distance < 10 THEN '5-10' WHEN trip_distance >= 10 AND trip_distance < 20 THEN '10-20' "
    "WHEN trip_distance >= 20 THEN '20+' END AS distance_band FROM t WHERE total_amount > 0) "
    f"SELECT distance_band, count(*) AS trips, {avg2_money('total_amount')} AS avg_total_amount, "
    "CASE WHEN sum(trip_distance) <> 0 THEN sum(fare_amount) / sum(trip_distance) END AS fare_per_mile "
    "FROM b WHERE distance_band IS NOT NULL GROUP BY distance_band"
)

FARE_PER_MILE_BY_HOUR_SQL = (
    "WITH t AS ("
    + valid_sql("yellow", "tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, RatecodeID, "
                "trip_distance, fare_amount")
    + ") SELECT CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, count(*) AS trips, "
    "sum(fare_amount) / sum(trip_distance) AS fare_per_mile, "
    "sum(trip_distance) / sum((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 3600000000.0) AS avg_mph "
    "FROM t WHERE RatecodeID = 1 AND trip_distance > 0 AND fare_amount > 0 GROUP BY ALL"
)

IMPLAUSIBLE_TRIPS_SQL = (
    "WITH t AS ("
    + " UNION ALL ".join(
        "("
        + valid_sql(f, f"'{f}' AS fleet, CAST(VendorID AS BIGINT) AS vendor_id, {_pu(f)} AS pickup_ts, "
                       f"{_do(f)} AS dropoff_ts, CAST(PULocationID AS BIGINT) AS pu_location_id, trip_distance, "
                       f"total_amount, (epoch_us({_do(f)}) - epoch_us({_pu(f)})) / 3600000000.0 AS hours")
        + ")"
        for f in ("yellow", "green")
    )
    + "), m AS (SELECT *, trip_distance / hours AS mph FROM t), r AS (SELECT *, CASE WHEN mph > 100 THEN 'too_fast' "
    "WHEN trip_distance > 500 THEN 'too_far' WHEN hours > 24 THEN 'too_long' END AS reason FROM m) "
    "SELECT fleet, vendor_id, pickup_ts, dropoff_ts, pu_location_id, trip_distance, total_amount, mph, reason "
    "FROM r WHERE reason IS NOT NULL"
)

HVFHS_LICENSE_MONTHLY_SQL = (
    "WITH t AS (" + valid_sql("fhvhv", "*, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month") + ") "
    "SELECT hvfhs_license_num, pickup_month, count(*) AS trips, round(avg(base_passenger_fare), 2) AS avg_base_fare, "
    "CASE WHEN sum(base_passenger_fare + tips) <> 0 THEN sum(driver_pay) / sum(base_passenger_fare + tips) END "
    "AS driver_pay_share, avg(CASE WHEN tips > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share, "
    "avg(CASE WHEN shared_request_flag = 'Y' THEN 1.0 ELSE 0.0 END) AS shared_request_share, "
    "avg(CASE WHEN wav_request_flag = 'Y' THEN 1.0 ELSE 0.0 END) AS wav_request_share FROM t GROUP BY ALL"
)

_WAIT = "(epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 60000000.0"

HVFHS_WAIT_TIMES_SQL = (
    "WITH t AS (" + valid_sql("fhvhv") + ") "
    f"SELECT hvfhs_license_num, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips, "
    f"avg({_WAIT}) AS avg_wait_minutes, quantile_cont({_WAIT}, 0.5) AS p50_wait_minutes, "
    f"quantile_cont({_WAIT}, 0.9) AS p90_wait_minutes, "
    "avg(CASE WHEN on_scene_datetime IS NOT NULL THEN 1.0 ELSE 0.0 END) AS on_scene_share FROM t GROUP BY ALL"
)

BASE_MONTHLY_TRIPS_SQL = (
    "WITH t AS ("
    + valid_sql(
        "fhv",
        "*, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month",
        replace="upper(trim(dispatching_base_num)) AS dispatching_base_num, "
        "upper(trim(Affiliated_base_number)) AS Affiliated_base_number",
    )
    + "), a AS (SELECT dispatching_base_num, pickup_month, count(*) AS trips, "
    "count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips, count(*) FILTER (WHERE Affiliated_base_number IS NOT NULL "
    "AND Affiliated_base_number <> dispatching_base_num) AS other_affiliation FROM t GROUP BY ALL) "
    "SELECT *, CAST(row_number() OVER (PARTITION BY pickup_month ORDER BY trips DESC, dispatching_base_num) AS INTEGER) "
    "AS rank FROM a"
)

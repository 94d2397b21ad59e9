"""DuckDB statements of what the zone queries return (see ``zones``)."""

from __future__ import annotations

from tripmart.plans.analytics_sql import TRIPS_CTE

ZONE_PICKUPS_MONTHLY_SQL = (
    f"WITH {TRIPS_CTE}, c AS (SELECT pu_location_id AS location_id, pickup_month, count(*) AS trips FROM trips "
    "WHERE pu_location_id IS NOT NULL GROUP BY ALL) "
    "SELECT c.location_id, z.borough, z.zone, c.pickup_month, c.trips FROM c "
    "LEFT JOIN taxi_zones z ON z.location_id = c.location_id"
)

TOP_PICKUP_ZONES_PER_BOROUGH_SQL = (
    f"WITH {TRIPS_CTE}, c AS (SELECT pu_location_id AS location_id, count(*) AS trips FROM trips "
    "WHERE pickup_month = 5 AND pu_location_id IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT z.borough, c.location_id, trim(z.zone) AS zone, c.trips, "
    "CAST(row_number() OVER (PARTITION BY z.borough ORDER BY c.trips DESC, c.location_id) AS INTEGER) AS rank "
    "FROM c JOIN taxi_zones z ON z.location_id = c.location_id WHERE z.borough IS NOT NULL) "
    "SELECT borough, rank, location_id, zone, trips FROM r WHERE rank <= 5"
)

BOROUGH_FLOW_MATRIX_SQL = (
    f"WITH {TRIPS_CTE}, f AS (SELECT fleet, coalesce(zp.borough, 'Unknown') AS pickup_borough, "
    "coalesce(zd.borough, 'Unknown') AS dropoff_borough, count(*) AS trips FROM trips t "
    "LEFT JOIN taxi_zones zp ON zp.location_id = t.pu_location_id "
    "LEFT JOIN taxi_zones zd ON zd.location_id = t.do_location_id "
    "WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL) "
    "SELECT *, trips / sum(trips) OVER (PARTITION BY fleet) AS share FROM f"
)

AIRPORT_TRIP_SHARE_SQL = (
    f"WITH {TRIPS_CTE}, a AS (SELECT location_id FROM taxi_zones WHERE service_zone = 'Airports'), "
    "f AS (SELECT fleet, pickup_month, count(*) AS trips, count(*) FILTER (WHERE pu_location_id IN (SELECT * FROM a) "
    "OR do_location_id IN (SELECT * FROM a)) AS airport_trips FROM trips GROUP BY ALL) "
    "SELECT *, airport_trips / trips AS airport_share FROM f"
)

TOP_ROUTES_MONTHLY_SQL = (
    f"WITH {TRIPS_CTE}, p AS (SELECT pickup_month, pu_location_id, do_location_id, count(*) AS trips FROM trips "
    "WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pickup_month ORDER BY trips DESC, pu_location_id, "
    "do_location_id) AS INTEGER) AS rank FROM p) "
    "SELECT pickup_month, rank, pu_location_id, do_location_id, trips FROM r WHERE rank <= 10"
)

APPROX_HEAVY_ROUTES_SQL = (
    f"WITH {TRIPS_CTE}, p AS (SELECT pickup_month, pu_location_id, do_location_id, count(*) AS est_trips FROM trips "
    "WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL), "
    "m AS (SELECT pickup_month, CAST(sum(est_trips) AS BIGINT) AS month_trips FROM p GROUP BY ALL) "
    "SELECT p.pickup_month, pu_location_id, do_location_id, month_trips, est_trips FROM p JOIN m USING (pickup_month) "
    "WHERE est_trips >= 0.002 * month_trips"
)


def _zone_quality(fleet: str) -> str:
    return (
        f"SELECT '{fleet}' AS fleet, count(*) AS rows, count(*) FILTER (WHERE PULocationID IS NULL) AS pu_null, "
        "count(*) FILTER (WHERE DOLocationID IS NULL) AS do_null, "
        "count(*) FILTER (WHERE CAST(PULocationID AS DOUBLE) IN (264, 265)) AS pu_unknown, "
        "count(*) FILTER (WHERE PULocationID IS NOT NULL AND CAST(PULocationID AS DOUBLE) NOT IN "
        "(SELECT CAST(location_id AS DOUBLE) FROM taxi_zones)) AS pu_unlisted, "
        "count(*) FILTER (WHERE DOLocationID IS NOT NULL AND CAST(DOLocationID AS DOUBLE) NOT IN "
        "(SELECT CAST(location_id AS DOUBLE) FROM taxi_zones)) AS do_unlisted, "
        "count(*) FILTER (WHERE coalesce(CAST(PULocationID AS DOUBLE) % 1 <> 0, false) "
        "OR coalesce(CAST(DOLocationID AS DOUBLE) % 1 <> 0, false)) AS fractional_ids "
        f"FROM {fleet}_trips"
    )


ZONE_ID_QUALITY_SQL = " UNION ALL ".join(_zone_quality(f) for f in ("yellow", "green", "fhv", "fhvhv"))

ACTIVE_TRIPS_PER_HOUR_SQL = (
    f"WITH {TRIPS_CTE}, spine AS (SELECT f.fleet, h.generate_series AS hour_start FROM "
    "(VALUES ('yellow'), ('green'), ('fhv'), ('fhvhv')) f(fleet), "
    "generate_series(TIMESTAMP '2023-05-01 00:00:00', TIMESTAMP '2023-05-31 23:00:00', INTERVAL 1 HOUR) h) "
    "SELECT s.fleet, s.hour_start, "
    "(SELECT count(*) FROM trips t WHERE t.fleet = s.fleet AND date_trunc('hour', t.pickup_ts) = s.hour_start) "
    "AS starting_trips, "
    "(SELECT count(*) FROM trips t WHERE t.fleet = s.fleet AND t.pickup_ts < s.hour_start + INTERVAL 1 HOUR "
    "AND t.dropoff_ts > s.hour_start) AS active_trips FROM spine s"
)

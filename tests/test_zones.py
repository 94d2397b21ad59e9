"""Zone queries against DuckDB statements, and the route sketch against exact counts."""

from __future__ import annotations

import pytest

from tripmart.plans import zones as Z
from tripmart.plans import zones_sql as Q
from tripmart.plans.analytics_sql import TRIPS_CTE

from support import check_against_sql, duck_for, sf_dir

CASES = {
    "zone_pickups_monthly": (Z.zone_pickups_monthly, Q.ZONE_PICKUPS_MONTHLY_SQL),
    "top_pickup_zones_per_borough": (Z.top_pickup_zones_per_borough, Q.TOP_PICKUP_ZONES_PER_BOROUGH_SQL),
    "borough_flow_matrix": (Z.borough_flow_matrix, Q.BOROUGH_FLOW_MATRIX_SQL),
    "airport_trip_share": (Z.airport_trip_share, Q.AIRPORT_TRIP_SHARE_SQL),
    "top_routes_monthly": (Z.top_routes_monthly, Q.TOP_ROUTES_MONTHLY_SQL),
    "approx_heavy_routes": (Z.approx_heavy_routes, Q.APPROX_HEAVY_ROUTES_SQL),
    "zone_id_quality": (Z.zone_id_quality, Q.ZONE_ID_QUALITY_SQL),
    "active_trips_per_hour": (Z.active_trips_per_hour, Q.ACTIVE_TRIPS_PER_HOUR_SQL),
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


def test_approx_distinct_routes_within_five_percent(spark, data):
    d, con = data
    exact = dict(
        ((f, m), (n, k))
        for f, m, n, k in con.sql(
            f"WITH {TRIPS_CTE} SELECT fleet, pickup_month, count(*), count(DISTINCT (pu_location_id, do_location_id)) "
            "FROM trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    got = Z.approx_distinct_routes(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[(r.fleet, r.pickup_month)]
        assert r.trips == n
        assert abs(r.approx_routes - k) <= 0.05 * k

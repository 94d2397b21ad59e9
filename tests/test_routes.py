"""Route queries against independent DuckDB statements, and ride sharing against a search of all pairings."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from tripmart.plans.routes import pooled_rides, ride_pooling_potential, route_fare_comparison
from tripmart.plans.routes_sql import RIDE_POOLING_POTENTIAL_SQL, ROUTE_FARE_COMPARISON_SQL

from support import check_against_sql, duck_for, sf_dir


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_route_fares_match_sql(spark, name):
    check_against_sql(route_fare_comparison(spark, sf_dir(name)), duck_for(sf_dir(name)), ROUTE_FARE_COMPARISON_SQL)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ride_pooling_matches_sql(spark, name):
    check_against_sql(ride_pooling_potential(spark, sf_dir(name)), duck_for(sf_dir(name)), RIDE_POOLING_POTENTIAL_SQL)


def most_pairs(seconds: tuple[int, ...]) -> int:
    """The largest number of disjoint pairs at most 300 seconds apart, by trying every partner."""

    @lru_cache(maxsize=None)
    def best(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        pairs = [1 + best(left[1:i] + left[i + 1 :]) for i in range(1, len(left)) if left[i] - left[0] <= 300]
        return max([best(left[1:]), *pairs])

    return best(tuple(sorted(seconds)))


def test_pooled_rides_match_a_search_of_all_pairings(spark):
    # Made-up pickups around midnights, so that stretches go on from one day to the next.
    rng = random.Random(1)
    start, rows, routes = dt.datetime(2023, 1, 1, 23, 50), [], defaultdict(list)
    for route in range(60):
        for _ in range(rng.randint(1, 11)):
            second = 86400 * rng.randint(0, 2) + rng.choice([rng.randint(0, 1800), 300 * rng.randint(0, 6)])
            routes[route].append(second)
            rows.append((route, route % 3, start + dt.timedelta(seconds=second)))
    # One stretch that lasts for two days.
    routes[99] = list(range(0, 2 * 86400 + 1, 300))
    rows += [(99, 0, start + dt.timedelta(seconds=s)) for s in routes[99]]
    trips = spark.createDataFrame(rows, "pu_location_id bigint, do_location_id bigint, pickup_ts timestamp_ntz")
    got = {r.pu_location_id: (r.trips, r.shared_rides) for r in pooled_rides(trips).collect()}
    long = routes.pop(99)
    assert got.pop(99) == (len(long), len(long) // 2)
    assert got == {route: (len(s), most_pairs(tuple(s))) for route, s in routes.items()}

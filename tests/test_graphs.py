"""Graph queries against brute-force versions computed in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tripmart.operators.graph import connected_components, pagerank
from tripmart.plans import graphs as G
from tripmart.plans.analytics_sql import TRIPS_CTE

from support import duck_for, sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    d = sf_dir(request.param)
    return d, duck_for(d)


def _edges(con):
    return con.sql(
        f"WITH {TRIPS_CTE} SELECT fleet, pu_location_id, do_location_id, count(*) FROM trips "
        "WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL"
    ).fetchall()


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark, data):
    d, con = data
    by_fleet = {}
    for f, a, b, _ in _edges(con):
        by_fleet.setdefault(f, []).append((a, b))
    expected = {(f, x): c for f, pairs in by_fleet.items() for x, c in _components(pairs).items()}
    got = {(r.fleet, r.location_id): (r.component_id, r.component_size) for r in G.zone_components_by_fleet(spark, d).collect()}
    assert got == expected


def _pagerank_dense(weights, d=0.85):
    nodes = sorted({u for u, _ in weights} | {v for _, v in weights})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (u, v), w in weights.items():
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        nz = out > 0
        flow += (r[nz, None] * m[nz] / out[nz, None]).sum(axis=0)
        flow += r[~nz].sum() / n
        r = (1 - d) / n + d * flow
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark, data):
    d, con = data
    weights = {}
    for _, a, b, c in _edges(con):
        weights[(a, b)] = weights.get((a, b), 0) + c
    expected = _pagerank_dense(weights)
    got = {r.location_id: r.rank_score for r in G.zone_flow_pagerank(spark, d).collect()}
    assert set(got) == set(expected)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-8, abs_tol=1e-12), (k, got[k], v)


def test_small_graphs(spark):
    # Two components and a dangling node, made up for the test.
    edges = spark.createDataFrame([("a", 1, 2), ("a", 2, 3), ("a", 7, 8), ("b", 5, 5)], "g string, s long, t long")
    comps = {(r.g, r.node): r.component for r in connected_components(edges, "g", "s", "t").collect()}
    assert comps == {("a", 1): 1, ("a", 2): 1, ("a", 3): 1, ("a", 7): 7, ("a", 8): 7, ("b", 5): 5}
    w = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (2, 3, 2.0)], "s long, t long, w double")
    got = {r.node: r.rank for r in pagerank(w, "s", "t", "w").collect()}
    exp = _pagerank_dense({(1, 2): 1.0, (2, 1): 1.0, (2, 3): 2.0})
    for k in exp:
        assert math.isclose(got[k], exp[k], rel_tol=1e-9)


def test_components_match_recursive_sql(spark, data):
    from support import check_against_sql

    from tripmart.plans.graphs_sql import ZONE_COMPONENTS_BY_FLEET_SQL

    d, con = data
    check_against_sql(G.zone_components_by_fleet(spark, d), con, ZONE_COMPONENTS_BY_FLEET_SQL)


def test_pagerank_matches_recursive_sql(spark, data):
    from support import check_against_sql

    from tripmart.plans.graphs_sql import ZONE_FLOW_PAGERANK_SQL

    d, con = data
    check_against_sql(G.zone_flow_pagerank(spark, d), con, ZONE_FLOW_PAGERANK_SQL)

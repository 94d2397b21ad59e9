"""DuckDB statements of what the graph queries return (see ``graphs``)."""

from __future__ import annotations

from tripmart.plans.analytics_sql import TRIPS_CTE

# Every node reaches every other node of its component, so the smallest node any start node
# reaches is the component's id.
ZONE_COMPONENTS_BY_FLEET_SQL = f"""
WITH RECURSIVE {TRIPS_CTE},
edges AS (
  SELECT DISTINCT fleet, pu_location_id AS a, do_location_id AS b FROM trips
  WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  UNION
  SELECT DISTINCT fleet, do_location_id, pu_location_id FROM trips
  WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
),
reach(fleet, node, start) AS (
  SELECT DISTINCT fleet, a, a FROM edges
  UNION
  SELECT r.fleet, e.b, r.start FROM reach r JOIN edges e ON e.fleet = r.fleet AND e.a = r.node
),
comp AS (SELECT fleet, node AS location_id, min(start) AS component_id FROM reach GROUP BY fleet, node)
SELECT fleet, location_id, component_id,
  count(*) OVER (PARTITION BY fleet, component_id) AS component_size FROM comp
"""


# Power iteration in SQL: a recursive statement keyed by node replaces each node's value
# every round (x = 0.15 / N + 0.85 * inflow, dangling mass leaking) for 300 rounds, then the
# values are normalised to sum to 1.
ZONE_FLOW_PAGERANK_SQL = f"""
WITH RECURSIVE {TRIPS_CTE},
e AS (SELECT pu_location_id AS u, do_location_id AS v, count(*) AS w FROM trips
      WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL),
nodes AS (SELECT u AS node FROM e UNION SELECT v FROM e),
n AS (SELECT count(*) AS n FROM nodes),
p AS (SELECT e.u, e.v, e.w / sum(e.w) OVER (PARTITION BY e.u) AS p FROM e),
it(node, x, k) USING KEY (node) AS (
  SELECT node, 1.0 / (SELECT n FROM n), 0 FROM nodes
  UNION
  SELECT nodes.node,
         0.15 / (SELECT n FROM n) + 0.85 * coalesce((SELECT sum(i.x * p.p) FROM recurring.it i JOIN p ON p.u = i.node WHERE p.v = nodes.node), 0),
         (SELECT max(k) FROM recurring.it) + 1
  FROM nodes WHERE (SELECT max(k) FROM recurring.it) < 300
)
SELECT node AS location_id, x / sum(x) OVER () AS rank_score FROM it
"""

"""Graph algorithms as iterated DataFrame joins and aggregations.

Both algorithms keep one row per node or edge and advance by join + group-by steps, so
they run distributed; lineage is cut with reliable ``checkpoint()`` calls into the
session's checkpoint folder, so a lost executor recomputes from the last checkpoint rather
than from the first iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.storage import work_root


def connected_components(edges: DataFrame, group: str, src: str, dst: str, max_iter: int = 1000) -> DataFrame:
    """Undirected connected components per ``group``.

    Returns ``group, node, component`` where ``component`` is the smallest node id of the
    component. Each round every node takes the smallest label among itself and its
    neighbours; it stops when a round changes no label (at most the graph's diameter), and
    fails when ``max_iter`` rounds do not suffice."""
    spark = edges.sparkSession
    work_root(spark)
    both = (
        edges.select(F.col(group).alias("g"), F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(group).alias("g"), F.col(dst).alias("a"), F.col(src).alias("b")))
        .distinct()
    )
    both = both.checkpoint()
    labels = both.select("g", F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_iter):
        offered = (
            both.join(labels.withColumnRenamed("node", "a"), ["g", "a"])
            .groupBy("g", F.col("b").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        updated = labels.join(offered, ["g", "node"], "left").select(
            "g",
            "node",
            F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.col("offer") < F.col("label")).alias("changed"),
        )
        updated = updated.checkpoint()
        changed = updated.where(F.col("changed")).limit(1).count()
        labels = updated.select("g", "node", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still change after {max_iter} rounds")
    return labels.select(F.col("g").alias(group), F.col("node"), F.col("label").alias("component"))


def pagerank(
    edges: DataFrame,
    src: str,
    dst: str,
    weight: str,
    damping: float = 0.85,
    tol: float = 1e-14,
    max_iter: int = 1000,
    batch: int = 10,
) -> DataFrame:
    """Weighted PageRank: returns ``node, rank``, the fixed point of
    r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / W(u) + sum over dangling u of r(u) / N).

    With uniform redistribution of dangling mass, r is proportional to the solution x of
    x = (1 - d) / N + d * sum_u x(u) w(u, v) / W(u), in which dangling mass simply leaks; so
    x is iterated with one join and one aggregation per step and no global value, and r is x
    divided by its total at the end. ``batch`` steps are chained in one plan before a
    checkpoint and a convergence check (largest change below ``tol``); without convergence in
    ``max_iter`` steps it fails."""
    spark = edges.sparkSession
    work_root(spark)
    e = edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).alias("w")).checkpoint()
    nodes = e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    out_w = e.groupBy("u").agg(F.sum("w").alias("out_weight"))
    trans = e.join(out_w, "u").select("u", "v", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint()
    base = (1.0 - damping) / n
    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    done = 0
    while done < max_iter:
        prev = x
        cur = x
        for _ in range(min(batch, max_iter - done)):
            flow = trans.join(cur.withColumnRenamed("node", "u"), "u").groupBy(F.col("v").alias("node")).agg(
                F.sum(F.col("x") * F.col("p")).alias("flow")
            )
            cur = nodes.join(flow, "node", "left").select(
                "node", (F.lit(base) + F.lit(damping) * F.coalesce("flow", F.lit(0.0))).alias("x")
            )
        done += batch
        cur = cur.checkpoint()
        change = cur.join(prev.withColumnRenamed("x", "x0"), "node").agg(F.max(F.abs(F.col("x") - F.col("x0"))))
        delta = change.first()[0]
        x = cur
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {done} steps")
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))

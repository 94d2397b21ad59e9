"""Connected components of large graphs given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``) other than the smallest of
    its component, which is ``component``.

    Links are rewired by turns: first every node ties its larger neighbours to its smallest one,
    then every node ties itself and its smaller neighbours to the smallest. A component becomes a
    star around its smallest node in a number of turns that grows with the logarithm of its size."""
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        links = written(links, "links")
        nearest = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(nearest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(smaller.unionByName(nearest.select("a", F.col("least").alias("b"))).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

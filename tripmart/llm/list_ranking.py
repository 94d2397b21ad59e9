"""Positions in a linked list of any length, found without walking it."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import written

# One element in so many becomes a stop, and how many stops are ranked at once in memory.
STOP_EVERY = 32
HELD_STOPS = 100_000


def positions(links: DataFrame, held: int = HELD_STOPS) -> DataFrame:
    """``arc, position`` (from 1) of the list whose elements name the one before them: ``arc, before``.

    ``before`` is null for the first element. Elements at random are stops. All others double
    the distance they look back in every turn until they reach a stop, which takes about as many
    turns as the longest stretch without one has binary digits. The stops form a shorter list,
    ranked in the same way until it fits in memory."""
    return _ranked(links.select("arc", F.col("before").alias("to"), F.lit(1).cast("long").alias("steps")), held, 0)


def _ranked(links: DataFrame, held: int, level: int) -> DataFrame:
    def is_stop(arc: str) -> Column:
        return F.pmod(F.xxhash64(arc, F.lit(level)), F.lit(STOP_EVERY)) == 0

    settles = (F.col("to").isNull() | is_stop("to")).alias("settled")
    turn = written(links.select("arc", "to", "steps", settles), "list")
    settled, moving = [turn.where("settled")], turn.where("NOT settled")
    while not moving.isEmpty():
        seen = reduce(DataFrame.unionByName, [*settled, moving]).select(F.col("arc").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"))
        moved = moving.join(seen, "to").select("arc", F.col("next").alias("to"), (F.col("steps") + F.col("more")).alias("steps"))
        turn = written(moved.select("arc", "to", "steps", settles), "list")
        settled.append(turn.where("settled"))
        moving = turn.where("NOT settled")
    settled = reduce(DataFrame.unionByName, settled)
    stops = settled.where(is_stop("arc")).select("arc", "to", "steps")
    few = stops.limit(held + 1).toPandas()
    ranks = _ranked(stops, held, level + 1) if len(few) > held else _walked(links, few)
    found = settled.join(ranks.select(F.col("arc").alias("to"), "position"), "to", "left")
    return found.select("arc", (F.coalesce("position", F.lit(0)) + F.col("steps")).alias("position"))


def _walked(links: DataFrame, stops: pd.DataFrame) -> DataFrame:
    """The positions of a short list, from its first element on."""
    after = {None if pd.isna(to) else int(to): (int(arc), int(steps)) for arc, to, steps in stops.itertuples(index=False)}
    rows, arc, position = [], None, 0
    while arc in after:
        arc, steps = after[arc]
        position += steps
        rows.append((arc, position))
    return links.sparkSession.createDataFrame(rows, "arc long, position long")


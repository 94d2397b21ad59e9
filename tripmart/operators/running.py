"""Running totals over sorted rows whose groups may be of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.storage import fresh_dir


def in_ranges(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` in ranges of ``order``, numbered by ``part``; a large group spans several of them.

    The rows are written to the shared folder, since ranges drawn again could be cut elsewhere."""
    path = fresh_dir(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_totals(
    ranges: DataFrame, group: list[str], order: list[Column | str], totals: dict[str, Column], xor: bool = False
) -> DataFrame:
    """``ranges`` (from ``in_ranges``) with sums of ``totals`` over each group, up to and with the row.

    Each range adds up its own rows; what comes before it in the group arrives as one number a
    range, so that many tasks share a large group. With ``xor``, bits are combined instead. A null in
    ``group`` is a group of its own that must fit in one range."""
    combine = F.bit_xor if xor else F.sum
    within = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(*group, "part").agg(*(combine(c).alias(f"before {n}") for n, c in totals.items()))
    sums = sums.select(*group, "part", *(combine(f"before {n}").over(earlier).alias(f"before {n}") for n in totals))
    sums = sums.where(" AND ".join(f"`before {n}` IS NOT NULL" for n in totals))
    joined = ranges.select("*", *(combine(c).over(within).alias(n) for n, c in totals.items())).join(sums, [*group, "part"], "left")
    for name in totals:
        before = F.coalesce(f"before {name}", F.lit(0))
        joined = joined.withColumn(name, F.col(name).bitwiseXOR(before) if xor else F.col(name) + before)
    return joined.select(*ranges.columns, *totals)

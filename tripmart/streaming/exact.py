"""Exactly-once building blocks for micro-batches written through ``foreachBatch``.

Every output of micro-batch ``N`` is written to its own ``batch_id=N`` folder with
overwrite, so a batch replayed after a failure replaces exactly what it wrote before, and
the streaming checkpoint decides which batches count. Deduplication across the whole
stream is an anti-join of the batch against the rows kept by earlier batches (a table, not
operator state), reading only the folders of earlier batches and joining on the store's
partition columns (fleet, month) plus the trip columns; state therefore lives in files that
grow with the data, not in executor memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.storage import read_if_written


def row_key(columns: list[str]) -> tuple[Column, Column]:
    """``key_a, key_b``: 128 bits that stand for the values of ``columns``.

    A hash passes over nulls, so each value goes with a mark that tells whether it is null."""
    marked = [c for name in columns for c in (F.col(name), F.isnull(name))]
    return F.xxhash64(*marked).alias("key_a"), F.xxhash64(F.lit(1), *reversed(marked)).alias("key_b")


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """All rows written so far under ``root`` (with their ``batch_id``), or None."""
    return read_if_written(spark, root, schema)


def new_rows(
    batch: DataFrame,
    store: str,
    batch_id: int,
    key: list[str],
    equal_keys: list[str],
    schema: str,
) -> DataFrame:
    """Rows of ``batch`` (deduplicated on ``key``) whose key no earlier batch kept.

    ``equal_keys`` are never NULL and compared with plain equality (partition columns of the
    store); the others compare NULL equal to NULL."""
    distinct = batch.dropDuplicates(key)
    seen = read_batches(batch.sparkSession, store, schema)
    if seen is None:
        return distinct
    earlier = seen.where(F.col("batch_id") < batch_id)
    conds = [distinct[c] == earlier[c] for c in equal_keys]
    conds += [distinct[c].eqNullSafe(earlier[c]) for c in key if c not in equal_keys]
    return distinct.join(earlier, reduce(lambda a, b: a & b, conds), "left_anti")

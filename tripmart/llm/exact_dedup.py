"""Exact duplicates, found with a minimal perfect hash over the digests already seen.

The index is cut into shards of bounded size. A shard maps each of its n distinct digests to
its own slot from 0 to n - 1; the slot holds the full digest and the id of the row that stays.
A digest that is not in the index also leads to some slot, so a lookup compares all bytes.
Rows whose digest is in the index are repeats of it; the others are grouped among themselves.

The hash has levels of one bit per digest: a digest that meets no other at its position of a
level sets the bit there and is done, the rest go on to the next level. A slot is the number
of bits set before its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.hashing import scramble
from tripmart.llm.tables import read_table, with_ids, written

SHARD_DIGESTS = 10_000
LOOKUP_ROWS = 20_000
INDEX_SCHEMA = "shard long, sizes array<long>, bits binary, digests binary, winners binary"


def _position(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Positions of digests (rows of four 64-bit numbers) in a level; all four numbers count."""
    mixed = np.full(len(digests), np.uint64(level + 1))
    for part in range(4):
        mixed = scramble(mixed + digests[:, part])
    return (mixed % np.uint64(size)).astype(np.int64)


def _as_numbers(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def build_shard(digests: np.ndarray, winners: np.ndarray) -> dict:
    """Levels and slots of one shard of distinct digests."""
    left, levels = np.arange(len(digests)), []
    slots = np.empty(len(digests), np.int64)
    taken = 0
    while len(left):
        position = _position(digests[left], len(levels), len(left))
        alone = np.bincount(position, minlength=len(left)) == 1
        done = alone[position]
        slots[left[done]] = taken + (np.cumsum(alone) - 1)[position[done]]
        taken += int(done.sum())
        left = left[~done]
        levels.append(alone)
    order = np.argsort(slots)
    return {
        "sizes": [len(x) for x in levels],
        "bits": np.packbits(np.concatenate(levels)).tobytes(),
        "digests": digests[order].tobytes(),
        "winners": winners[order].astype(np.int64).tobytes(),
    }


def look_up(shard: dict, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each digest: whether the shard holds it, and its winner (0 where it does not)."""
    held = np.frombuffer(shard["digests"], np.uint64).reshape(-1, 4)
    winners = np.frombuffer(shard["winners"], np.int64)
    bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8))[: sum(shard["sizes"])]
    ranks = np.cumsum(bits, dtype=np.int64) - 1
    slots = np.full(len(digests), -1)
    left, start = np.arange(len(digests)), 0
    for level, size in enumerate(shard["sizes"]):
        position = start + _position(digests[left], level, size)
        hit = bits[position] == 1
        slots[left[hit]] = ranks[position[hit]]
        left, start = left[~hit], start + size
    found = (slots >= 0) & (held[slots] == digests).all(axis=1)
    return found, np.where(found, winners[slots], 0)


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """One row per shard from the distinct digests ``digest`` and their ``winner``."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        shard = build_shard(_as_numbers(part["digest"]), part["winner"].to_numpy())
        return pd.DataFrame([{"shard": part["shard"].iloc[0], **shard}])

    return history.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(build, INDEX_SCHEMA)


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def find_repeats(rows: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``doc_id, digest, winner`` of every row; ``winner`` is null where the index lacks the digest.

    A shard with many rows, as that of a very frequent text, is copied to several tasks that
    share its rows, so no task gets more than about ``LOOKUP_ROWS``."""
    rows = rows.withColumn("shard", _shard(shards))
    copies = written(rows.groupBy("shard").agg(F.ceil(F.count("*") / LOOKUP_ROWS).alias("copies")), "shard-copies")
    rows = rows.join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("doc_id"), "copies")).drop("copies")
    spread = copies.join(index, "shard", "left").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))

    def find(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out = rows[["doc_id", "digest"]].assign(winner=pd.array([pd.NA] * len(rows), "Int64"))
        if len(rows) and len(index) and index["digests"].iloc[0] is not None:
            found, winner = look_up(index.iloc[0].to_dict(), _as_numbers(rows["digest"]))
            out["winner"] = pd.array(winner, "Int64")
            out.loc[~found, "winner"] = pd.NA
        return out

    grouped = rows.groupBy("shard", "copy").cogroup(spread.drop("copies").groupBy("shard", "copy"))
    return grouped.applyInPandas(find, "doc_id long, digest binary, winner long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): the row that stays of all with equal text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The largest ``doc_id`` stays. A
    null text is empty. Rows without a ``doc_id`` count in their group; where a group has no
    other rows, its ``keep_id`` is null and all are kept. An empty table gives no rows.

    The newer half of the ids is indexed first and the older rows are looked up in it: what
    they repeat has a larger id, so the index names the row that stays."""
    digests = written(docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "digests")
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    newer = F.col("doc_id") >= F.lit(middle)
    history = written(digests.where(newer).groupBy("digest").agg(F.max("doc_id").alias("winner")), "history")
    shards = max(1, -(-history.count() // SHARD_DIGESTS))
    found = written(find_repeats(digests, build_index(history, shards), shards), "found")
    groups = found.groupBy("digest").agg(
        F.max(F.coalesce("winner", "doc_id")).alias("keep_id"), F.count("*").alias("group_size")
    )
    return found.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns as they were.

    Rows that share both id and text are one document delivered again; one of them stays. Rows that
    share only the id are separate documents. Rows without an id all stay, as nothing tells them apart."""
    decided = written(exact_duplicates(docs).select("doc_id", "kept", F.unhex("text_sha256").alias("digest")), "decided")
    dropped = written(decided.where(~F.col("kept")).select("doc_id").distinct(), "dropped")
    again = decided.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
    again = written(again.where("rows > 1 AND kept").select("doc_id"), "again")
    single = with_ids(docs, dropped, "doc_id", "left_anti")
    if again.isEmpty():
        return single
    # Where an id has several rows, the text tells which of them stay.
    several = with_ids(docs, again, "doc_id")
    stays = with_ids(decided.where("kept"), again, "doc_id")
    same = (several["doc_id"] == stays["doc_id"]) & (F.unhex(F.sha2(F.coalesce(several["text"], F.lit("")), 256)) == stays["digest"])
    several = several.join(stays, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return with_ids(single, again, "doc_id", "left_anti").unionByName(several)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents: which row of each group of equal texts stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))

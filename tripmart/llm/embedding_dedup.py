"""Near-duplicate embeddings by cosine similarity, with binary codes after random rotations.

A vector's code holds the signs of its coordinates after several random rotations. Vectors meet
where their codes agree in one of several bands of bits; the number of bands follows from the
similarity and the wanted recall, the bits of a band from the number of vectors, so groups stay
small as the table grows.

Where vectors meet, the first code of one and its stored correction factor (its own inner product
with the vector) give an unbiased estimate of the cosine to the other, with a bound on the
error. Pairs whose bound lies below the similarity are dropped, all others computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.tables import read_table, written

SIMILARITY = 0.9
RECALL = 0.995
# Vectors that share a band by chance, vectors compared in one task at a time, and pairs in memory.
CHANCE_ROWS = 32
BLOCK_ROWS = 4_000
PAIRS = 4_000_000
# Standard deviations of the estimate's error that a dropped pair must lie below the similarity.
CONFIDENCE = 4.5


def band_plan(vectors: int, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """Bits per band and number of bands."""
    bits = min(30, max(6, math.ceil(math.log2(max(vectors, 1) / CHANCE_ROWS))))
    agree = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def rotations(size: int, columns: int) -> np.ndarray:
    """At least ``columns`` random directions, in blocks of orthonormal ones."""
    rng = np.random.default_rng(size)
    return np.hstack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-columns // size))])


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def similar_pairs(left: np.ndarray, right: np.ndarray, rotation: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` (unit vectors) whose cosine is at least ``similarity``."""
    size = left.shape[1]
    turned = left @ rotation
    codes = np.where(turned >= 0, 1.0, -1.0) / math.sqrt(size)
    factor = (codes * turned).sum(axis=1, keepdims=True)
    error = CONFIDENCE * np.sqrt((1 - factor**2).clip(0) / factor**2 / max(size - 1, 1))
    a, b = np.nonzero(codes @ (right @ rotation).T / factor + error >= similarity)
    exact = np.einsum("ij,ij->i", left[a], right[b]) >= similarity
    return a[exact], b[exact]


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links between the rows of ``vectors`` (``vec_id``, ``embedding``) with cosine of at least
    ``similarity``, found with a probability of at least ``recall`` each.

    Returns ``vec_id, n_links, component_id, kept``: other vectors linked directly, the smallest
    id reachable by links, and whether that is the row itself. Vectors that are null, empty, zero or
    hold null or non-finite numbers link with nothing, nor do vectors of different lengths."""
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(usable & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = written(distinct, "vectors")
    bits, bands = band_plan(distinct.count(), similarity, recall)

    def spread(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for size, same in part.groupby(part["embedding"].str.len()):
                signs = unit_vectors(same["embedding"]) @ rotations(size, bits * bands)[:, : bits * bands] >= 0
                keys = signs.reshape(len(same), bands, bits) @ (1 << np.arange(bits))
                codes = [row.astype(np.int32).tobytes() for row in keys]
                for band in range(bands):
                    yield same.assign(band=band, key=keys[:, band], codes=codes)

    kinds = "embedding array<double>, first long, copies long, band int, key long, codes binary"
    banded = distinct.mapInPandas(spread, kinds).withColumn("bundle", F.shiftright("key", 6))
    group = ["band", "bundle", F.size("embedding").alias("dimensions")]
    banded = written(banded.select("*", group[-1]), "banded")
    group[-1] = "dimensions"
    # A group of many vectors is cut into blocks, and every pair of blocks meets in a task of its own.
    blocks = written(banded.groupBy(group).agg(F.count("*").alias("n"), F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("n > 1"), "blocks")
    own = F.pmod(F.xxhash64("first"), "blocks")
    placed = banded.join(blocks.drop("n"), group).withColumn("own", own)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", ignore_index=True)
        band, low, high = int(rows["band"].iloc[0]), rows["low"].iloc[0], rows["high"].iloc[0]
        unit, size = unit_vectors(rows["embedding"]), int(rows["dimensions"].iloc[0])
        codes = np.frombuffer(b"".join(rows["codes"]), np.int32).reshape(len(rows), -1)
        rotation, own = rotations(size, size), rows["own"].to_numpy()
        copies, links, root = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64), rows["first"].to_numpy().copy()
        found = []
        cuts = np.flatnonzero(np.diff(rows["key"].to_numpy(), prepend=-1, append=-1))
        for start, end in zip(cuts, cuts[1:]):
            left, right = start + np.flatnonzero(own[start:end] == low), start + np.flatnonzero(own[start:end] == high)
            step = max(1, PAIRS // max(len(right), 1))
            for at in range(0, len(left) if len(right) and end - start > 1 else 0, step):
                a, b = similar_pairs(unit[left[at : at + step]], unit[right], rotation, similarity)
                a, b = left[at + a], right[b]
                a, b = (a[a < b], b[a < b]) if low == high else (a, b)
                # A pair counts in the first band where it meets.
                new = np.ones(len(a), bool)
                for earlier in range(band):
                    new &= codes[a, earlier] != codes[b, earlier]
                links += np.bincount(a[new], copies[b[new]], len(rows)).astype(np.int64)
                links += np.bincount(b[new], copies[a[new]], len(rows)).astype(np.int64)
                if len(a):
                    found.append((a, b))
        for _ in range(len(rows) if found else 0):
            before = root.copy()
            for a, b in found:
                least = np.minimum(root[a], root[b])
                np.minimum.at(root, a, least)
                np.minimum.at(root, b, least)
            if (before == root).all():
                break
        kept = (links > 0) | (root != rows["first"])
        return pd.DataFrame({"first": rows["first"], "links": links, "root": root})[kept]

    linked = written(placed.groupBy(*group, "low", "high").applyInPandas(link, "first long, links long, root long"), "linked")
    counts = linked.groupBy("first").agg(F.sum("links").alias("links"))
    groups = components(linked.select(F.col("first").alias("a"), F.col("root").alias("b")))
    found = distinct.join(counts, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
    found = written(found.select("embedding", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "first").alias("component")), "found")
    component = F.coalesce("component", "vec_id")
    return rows.join(found, "embedding", "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))

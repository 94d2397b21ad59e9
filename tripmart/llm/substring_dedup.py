"""Removing long byte strings that occur more than once, by sorting suffixes bucket by bucket.

Only suffixes that agree in their first ``LENGTH`` bytes matter. The positions in a difference
cover are sampled: whatever the places of two equal strings, some sampled position lies equally
far into both, within the first ``PERIOD`` bytes. So the samples are ranked first, by the
``LENGTH - PERIOD + 1`` bytes that follow them; a suffix near no sample that occurs again cannot
repeat and is left out. The others go to buckets of bounded size, each sorted on its own.

A suffix belongs to the bucket of the least rank within its first ``LENGTH`` bytes. Equal strings share
it, and so do most neighbours, which travel together as one piece of text. Pieces that are alike within a
task are settled there, and one of them goes on. Suffixes are sorted by a 64-bit fingerprint of their first
``LENGTH`` bytes, which brings equal ones together as the alphabetical order would.

A passage that many documents share has the same least rank in all of them, while the text around it differs.
Ranks whose pieces would overfill a bucket are found in a sample of the text beforehand. Their suffixes are
spread by fingerprint instead, and a task sends one that it meets several times only once.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.hashing import scramble, text_chunks, window_hashes
from tripmart.llm.repeats import RepeatMap, part_of, repeat_map
from tripmart.llm.tables import BROADCAST_IDS, read_table, written

LENGTH = 200
# The differences of these twelve numbers are all the remainders modulo 133.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
TIE = LENGTH - PERIOD + 1
BUCKET_BYTES = 1_000_000
# Text and settled pieces that a task holds before it sends them on.
HELD_BYTES = 16_000_000
HELD_SETTLED = 100_000
# One in so many blocks of text is searched for crowded ranks. Blocks begin where the cover does.
SAMPLED_BLOCKS = 16
BLOCK_BYTES = 32 * PERIOD
# A suffix by its fingerprint; ``begin`` is -1 where its task has settled all places of it.
PRINT = np.dtype([("print", "<u8"), ("doc_id", "<i8"), ("begin", "<i4")])

# Kinds of rows in buckets.
TEXT, SETTLED, PRINTS = range(3)

_covered = np.isin(np.arange(PERIOD), COVER)


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_chunks(column):
        for start, end in zip(offsets, offsets[1:]):
            yield data[start:end]


def _sampled(ranks: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.resize(_covered, len(ranks)))


def _least_ranks(ranks: np.ndarray) -> np.ndarray:
    """The least of each ``PERIOD`` successive ranks."""
    width = 1
    while 2 * width <= PERIOD:
        ranks, width = np.minimum(ranks[:-width], ranks[width:]), 2 * width
    rest = PERIOD - width
    return np.minimum(ranks[:-rest], ranks[rest:]) if rest else ranks


def _runs(data: np.ndarray, again: RepeatMap) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of successive suffixes near a repeated sample that share their least rank: that rank, where the
    first suffix begins and the last one ends, and a hash of the run's two ends."""
    ranks = window_hashes(data, TIE)
    at = _sampled(ranks)
    near = np.zeros(len(data) + 1, np.int64)
    hits = at[again.holds(ranks[at])]
    np.add.at(near, np.maximum(hits - PERIOD + 1, 0), 1)
    np.add.at(near, hits + 1, -1)
    starts = np.flatnonzero(np.cumsum(near)[: max(len(data) - LENGTH + 1, 0)] > 0)
    if not len(starts):
        return np.empty(0, np.uint64), starts, starts, np.empty(0, np.uint64)
    least = _least_ranks(ranks)[starts]
    cuts = np.flatnonzero((np.diff(starts) > 1) | (least[1:] != least[:-1])) + 1
    firsts, lasts = np.append(0, cuts), np.append(cuts, len(starts)) - 1
    begins, ends = starts[firsts], starts[lasts] + LENGTH
    return least[firsts], begins, ends, ranks[begins] ^ scramble(ranks[ends - TIE])


def _joined(docs: np.ndarray, begins: np.ndarray) -> list[tuple[int, int, int]]:
    """``(doc_id, begin, size)`` of the runs of successive suffixes, given in order."""
    cuts = np.flatnonzero((np.diff(begins) != 1) | (np.diff(docs) != 0)) + 1
    firsts, lasts = np.append(0, cuts)[: len(docs)], (np.append(cuts, len(docs)) - 1)[: len(docs)]
    return list(zip(docs[firsts].tolist(), begins[firsts].tolist(), (begins[lasts] - begins[firsts] + LENGTH).tolist()))


def crowded_ranks(docs: DataFrame, again: Broadcast) -> tuple[np.ndarray, int]:
    """The ranks whose different pieces take more than about ``BUCKET_BYTES``, and about how many suffixes
    these pieces hold."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = random.Random(TaskContext.get().partitionId())
        for batch in batches:
            found = [(np.empty(0, np.uint64),) * 4]
            for data in _texts(batch.column(0)):
                for at in range(0, len(data) - LENGTH + 1, BLOCK_BYTES):
                    if chance.random() * SAMPLED_BLOCKS < 1:
                        found.append(_runs(data[at : at + BLOCK_BYTES + LENGTH - 1], again.value))
            ranks, begins, ends, edges = (np.concatenate(x) for x in zip(*found))
            columns = [ranks.view(np.int64), edges.view(np.int64), (ends - begins).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["rank", "edges", "size"])

    pieces = docs.select("text").mapInArrow(weigh, "rank long, edges long, size long").groupBy("rank", "edges").agg(F.max("size").alias("size"))
    crowded = pieces.groupBy("rank").agg(F.sum("size").alias("size"), F.sum(F.col("size") - LENGTH + 1).alias("suffixes"))
    crowded = crowded.where(F.col("size") * SAMPLED_BLOCKS > BUCKET_BYTES).toPandas()
    return crowded["rank"].to_numpy(np.int64).view(np.uint64), int(crowded["suffixes"].sum()) * SAMPLED_BLOCKS


def suffix_buckets(docs: DataFrame) -> DataFrame:
    """``kind, bucket, piece, doc_id, begin, size, several``: all suffixes that may repeat, as pieces of text or
    packed fingerprints; equal ones share a bucket. Ranges known to repeat are there as settled."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    def sampled(column: pa.Array) -> Iterator[bytes]:
        for text in _texts(column):
            ranks = window_hashes(text, TIE) if len(text) >= LENGTH else np.empty(0, np.uint64)
            yield ranks[_sampled(ranks)].tobytes()

    again = repeat_map(docs.select("text"), total * len(COVER) // PERIOD, sampled)

    ranks, count = crowded_ranks(docs.where("doc_id IS NOT NULL"), again)
    crowded, print_buckets = docs.sparkSession.sparkContext.broadcast(ranks), 1 + count * PRINT.itemsize // BUCKET_BYTES

    def sent(held: dict[bytes, list], settled: list[tuple], prints: list[np.ndarray]) -> pa.RecordBatch:
        places = part_of(scramble(np.array([x[0] for x in held.values()], np.uint64)), buckets).tolist()
        rows = [(TEXT, place, text, doc, at, len(text), several) for place, (text, (_, doc, at, several)) in zip(places, held.items())]
        if prints:
            suffixes = np.concatenate(prints)
            _, first, which, counts = np.unique(suffixes["print"], return_index=True, return_inverse=True, return_counts=True)
            several = counts[which] > 1
            settled = settled + _joined(suffixes["doc_id"][several], suffixes["begin"][several])
            suffixes["begin"][several] = -1
            suffixes = suffixes[first]
            # In order of fingerprints, and so of buckets.
            places = part_of(suffixes["print"], print_buckets)
            cuts = np.flatnonzero(np.diff(places, prepend=-1))
            for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(places)]):
                rows.append((PRINTS, int(places[start]), suffixes[start:end].tobytes(), None, None, None, None))
        rows += [(SETTLED, i % buckets, None, doc, at, size, True) for i, (doc, at, size) in enumerate(settled)]
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
        names = ["kind", "bucket", "piece", "doc_id", "begin", "size", "several"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, settled, prints, size = {}, [], [], 0
        for batch in batches:
            for doc, data in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
                if len(data) < LENGTH:
                    continue
                ranks, begins, ends, _ = _runs(data, again.value)
                spread = np.isin(ranks, crowded.value) if len(crowded.value) else np.zeros(len(ranks), bool)
                if spread.any():
                    counts = (ends - begins)[spread] - LENGTH + 1
                    at = np.repeat(begins[spread] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                    found = np.empty(len(at), PRINT)
                    found["print"], found["doc_id"], found["begin"] = window_hashes(data, LENGTH)[at], doc, at
                    prints.append(found)
                    size += found.nbytes
                text = data.tobytes()
                for rank, begin, end in zip(*(x[~spread].tolist() for x in (ranks, begins, ends))):
                    piece = text[begin:end]
                    if piece in held:
                        held[piece][3] = True
                        settled.append((doc, begin, end - begin))
                    else:
                        held[piece] = [rank, doc, begin, False]
                        size += len(piece)
                if size >= HELD_BYTES or len(settled) >= HELD_SETTLED:
                    yield sent(held, settled, prints)
                    held, settled, prints, size = {}, [], [], 0
        if held or prints:
            yield sent(held, settled, prints)

    kinds = "kind int, bucket long, piece binary, doc_id long, begin int, size int, several boolean"
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(suffixes, kinds)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id, begin, end``: bytes covered by strings of ``LENGTH`` bytes that also begin elsewhere.
    Ranges of one document may touch or overlap."""

    def sort_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["kind"].iloc[0] == SETTLED:
            return pd.DataFrame({"doc_id": rows["doc_id"], "begin": rows["begin"], "end": rows["begin"] + rows["size"]})
        if rows["kind"].iloc[0] == PRINTS:
            found = np.frombuffer(b"".join(rows["piece"]), PRINT)
            _, which, counts = np.unique(found["print"], return_inverse=True, return_counts=True)
            found = found[(counts[which] > 1) & (found["begin"] >= 0)]
            return pd.DataFrame({"doc_id": found["doc_id"], "begin": found["begin"], "end": found["begin"] + LENGTH})
        sizes = rows["size"].to_numpy(np.int64)
        counts = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(rows)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        prints = window_hashes(np.frombuffer(b"".join(rows["piece"]), np.uint8), LENGTH)[np.repeat(np.cumsum(sizes) - sizes, counts) + within]
        order = np.argsort(prints)
        same = prints[order][1:] == prints[order][:-1]
        repeated = rows["several"].to_numpy(bool)[owner]
        repeated[order[np.append(same, False) | np.insert(same, 0, False)]] = True
        owner, within = owner[repeated], within[repeated]
        cuts = np.flatnonzero((np.diff(within) != 1) | (np.diff(owner) != 0)) + 1
        firsts, lasts = np.append(0, cuts)[: len(owner)], (np.append(cuts, len(owner)) - 1)[: len(owner)]
        begin = rows["begin"].to_numpy(np.int64)[owner[firsts]]
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[owner[firsts]], "begin": begin + within[firsts], "end": begin + within[lasts] + LENGTH})

    return suffix_buckets(docs).groupBy("kind", "bucket").applyInPandas(sort_bucket, "doc_id long, begin int, end int")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: the byte ranges of each document that repeated strings cover, as packed pairs of
    32-bit numbers (start, and end exclusive), in order and apart."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for ranges in batch.column(1):
                begin, end = (pc.struct_field(ranges.values, i).to_numpy(zero_copy_only=False) for i in (0, 1))
                order = np.argsort(begin, kind="stable")
                begin, end = begin[order], np.maximum.accumulate(end[order])
                breaks = np.flatnonzero(begin[1:] > end[:-1])
                spans.append(np.stack([begin[np.append(0, breaks + 1)], end[np.append(breaks, -1)]], 1).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.binary())], ["doc_id", "spans"])

    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    return written(ranges.mapInArrow(merge, "doc_id long, spans binary"), "spans")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each row of ``docs`` (``doc_id``, ``text``) without strings of ``LENGTH`` bytes that
    begin anywhere else too, whether in another row or the same.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text``; the text is UTF-8 bytes, as
    a cut may fall within a character. A null text is empty. Rows without an id stay whole, and rows
    that share one lose what either repeats."""
    spans = repeated_spans(docs)
    small = spans.limit(BROADCAST_IDS // 8 + 1).count() <= BROADCAST_IDS // 8
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(spans) if small else spans, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, packed in zip(_texts(batch.column(1)), batch.column(2).to_pylist()):
                ranges = np.frombuffer(packed or b"", np.int32).reshape(-1, 2).clip(max=len(data))
                ends = [0, *ranges.ravel().tolist(), len(data)]
                kept = b"".join(data[a:b].tobytes() for a, b in zip(ends[::2], ends[1::2]))
                out.append((len(data), len(data) - len(kept), len(ranges), hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return rows.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that belong to strings of 200 bytes found elsewhere too."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept_text")

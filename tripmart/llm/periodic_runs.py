"""Stretches of text that repeat with a period, found by square catchers over blocks of words.

A run is a longest stretch of words in which words one period apart are equal and which holds
the period at least twice. Its first period contains a whole block of 2**k words that starts at a
multiple of 2**k, where 2 * 2**k is at most the period. So once such a block is complete, a
catcher watches for it to come again 2 * 2**k to 4 * 2**k words later. Where it does, the words
before both copies are compared backwards and the words appended after them forwards. A catcher
whose comparisons cover a whole period has caught a square; squares of one period that touch are one run.

The catchers of one block size advance together as array operations, over many documents at once.
That takes time in proportion to the words times the logarithm of the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.hashing import scramble

LEAST_WORDS = 12
# Words of documents that are searched together, and comparisons held at a time.
CHUNK_WORDS = 200_000
HELD_COMPARISONS = 4_000_000
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _copies(names: np.ndarray, blocks: np.ndarray, periods: range) -> tuple[np.ndarray, np.ndarray]:
    """The blocks that come again after one of ``periods`` words, with that period."""
    found = [(blocks[:0], blocks[:0])]
    later = np.lib.stride_tricks.sliding_window_view(names, len(periods))
    turn = max(1, HELD_COMPARISONS // len(periods))
    for at in range(0, len(blocks), turn):
        some = blocks[at : at + turn]
        row, column = np.nonzero(later[some + periods[0]] == names[some][:, None])
        found.append((some[row], column + periods[0]))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows of ``document, start, length, period`` for the runs of documents whose words, as
    numbers, are ``words[offsets[i]:offsets[i + 1]]``; by document, start and period."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    longest = int(sizes.max(initial=0))
    runs, width, level = [np.empty((0, 4), np.int64)], 2, 1
    # names[k][i] stands for the 2**k words from i on; past the end come zeros.
    names = [scramble(words.astype(np.uint64) + np.uint64(1))]
    while longest >= max(LEAST_WORDS, 4 * width if level > 1 else 0):
        last = names[-1]
        after = np.append(last[width // 2 :], np.zeros(min(width // 2, len(last)), np.uint64))
        names.append(scramble(last * np.uint64(0xD6E8FEB86659FD93) + after))
        periods = range(1 if level == 1 else 2 * width, 4 * width)
        blocks = np.arange(0, len(words), width)
        ends = offsets[owner[blocks] + 1]
        blocks = blocks[(blocks + periods[0] + width <= ends) & (sizes[owner[blocks]] >= 2 * periods[0])]
        padded = np.append(names[-1], np.zeros(periods[-1] + len(periods), np.uint64))
        block, period = _copies(padded, blocks, periods)
        inside = block + period + width <= offsets[owner[block] + 1]
        block, period = block[inside], period[inside]
        if len(block):
            # Neighbouring blocks with one period are parts of one match.
            order = np.lexsort((block, period))
            block, period = block[order], period[order]
            opens = np.append(True, (period[1:] != period[:-1]) | (block[1:] != block[:-1] + width) | (owner[block[1:]] != owner[block[:-1]]))
            first = np.flatnonzero(opens)
            start, end, period = block[first], block[np.append(first[1:], len(block)) - 1] + width, period[first]
            low, high = offsets[owner[start]], offsets[owner[start] + 1]
            for back in range(level - 1, -1, -1):
                step, name = 1 << back, names[back]
                at = np.maximum(start - step, 0)
                start = np.where((start - step >= low) & (name[at] == name[at + period]), start - step, start)
                at = np.minimum(end, len(words) - 1 - period)
                end = np.where((end + period + step <= high) & (name[at] == name[at + period]), end + step, end)
            length = end + period - start
            caught = length >= np.maximum(LEAST_WORDS, 2 * period)
            runs.append(np.stack([owner[start], start - low, length, period], 1)[caught])
        width, level = 2 * width, level + 1
    runs = np.concatenate(runs)
    # A stretch also repeats with every multiple of its period; the smallest one counts.
    runs = runs[np.lexsort(runs.T[[3, 2, 1, 0]])]
    runs = runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[: len(runs)]]
    return runs[np.lexsort(runs.T[[3, 1, 0]])]


def _kept(size: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``size`` words remain when each run keeps its first period only."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, runs[:, 1] + runs[:, 3], 1)
    np.add.at(depth, runs[:, 1] + runs[:, 2], -1)
    return np.cumsum(depth[:-1]) == 0


def _searched(texts: list[list[bytes]]) -> tuple[list[list[dict]], list[str]]:
    numbers: dict[bytes, int] = {}
    fresh = count()
    words = np.fromiter((numbers.setdefault(word, next(fresh)) for text in texts for word in text), np.int64)
    offsets = np.cumsum([0, *map(len, texts)])
    found = find_runs(words, offsets)
    cuts = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
    runs, collapsed = [], []
    for text, a, b in zip(texts, cuts, cuts[1:]):
        if a < b:
            text = [text[i] for i in np.flatnonzero(_kept(len(text), found[a:b]))]
        runs.append([{"start": s, "length": n, "period": p} for _, s, n, p in found[a:b].tolist()])
        collapsed.append(b" ".join(text).decode())
    return runs, collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): its ``runs`` and its ``collapsed`` text.

    Words are parted by ASCII white space and equal when all their bytes are. A run has ``start``
    (word number from 0), ``length`` and smallest ``period``, at least ``LEAST_WORDS`` words and two
    periods; runs may overlap. ``collapsed`` joins by one space the words that no run repeats. A null
    or empty text has no runs and collapses to an empty one. Repeated rows are searched each."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            at, held, size = 0, [], 0
            for row in range(len(texts)):
                held.append((texts[row].as_py() or "").encode().split())
                size += len(held[-1])
                if size >= CHUNK_WORDS or row + 1 == len(texts):
                    runs, collapsed = _searched(held)
                    columns = [ids.slice(at, len(held)), pa.array(runs, kind), pa.array(collapsed, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])
                    at, held, size = row + 1, [], 0

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {dict(docs.dtypes)['doc_id']}, runs {RUNS}, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """The number of runs of each document, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period. Without runs,
    ``start``, ``length``, ``period`` and ``exponent_milli`` (how often the period fits, in thousandths) are null."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).select("doc_id", "runs", "collapsed", longest.alias("longest"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

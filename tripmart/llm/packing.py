"""Packing token streams into sequences that all hold the sources in the corpus's own proportions.

Every source is a queue of tokens. A sequence is a round of deficit round-robin: each queue is
owed its share of the sequence, gives whole tokens, and carries the fraction it still owes to
the next sequence. What a queue has given after w rounds is thus a simple function of w, so any
task can place any document without knowing the others; deficits carry over between tasks too.
All queues run dry in the last round, and sequences differ in length by one token at most.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripmart.llm.tables import read_table, written

SEQUENCE_TOKENS = 2048
END = np.array([1], "<u4").tobytes()
# Sources owed fewer tokens per sequence than this share one queue, so there are at most 128 others.
LEAST_OWED = 16
TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 600_000
# Letters of English and Western European words (the accented ones in lower case), then ASCII marks.
LETTERS_THEN_MARKS = re.compile(rb"((?:[A-Za-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([^A-Za-z0-9'\x80-\xff]*)")


class WordIds:
    """Token ids of texts, as little-endian 32-bit numbers, by looking up words already seen.

    For tokenizers that drop white space, lower-case and never join text across white space or
    from a letter to a punctuation mark other than an apostrophe."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Lower-case letters need no normalising and no splitting, which take much of the time.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.seen: dict[bytes, bytes] = {}

    def _add(self, tokenizer: Tokenizer, words: set[bytes]) -> None:
        new = list(words.difference(self.seen))
        for word, code in zip(new, tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            self.seen[word] = array("I", code.ids).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        split = {w: (m[1].lower(), m[2]) for w in words if (m := LETTERS_THEN_MARKS.fullmatch(w))}
        self._add(self.letters, {letters for letters, _ in split.values()})
        self._add(self.tokenizer, words.difference(split).union(marks for _, marks in split.values()))
        for word, (letters, marks) in split.items():
            self.seen[word] = self.seen[letters] + self.seen[marks]

    def encode(self, text: str) -> bytes:
        words = text.encode().split()
        if new := set(words).difference(self.seen):
            if len(self.seen) > CACHED_WORDS:
                self.seen.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.seen.__getitem__, words))


@dataclass(frozen=True)
class Rounds:
    """How queues of ``ends[q + 1] - ends[q]`` tokens are dealt to ``count`` sequences."""

    ends: list[int]
    count: int

    def given(self, queue: int, rounds: int) -> int:
        return rounds * self.ends[queue + 1] // self.count - rounds * self.ends[queue] // self.count

    def place(self, queue: int, start: int, tokens: int) -> Iterator[tuple[int, int, int]]:
        """``(length, sequence, offset)`` of the pieces of tokens ``start`` onwards of a queue."""
        at, end = start, start + tokens
        turn = start * self.count // (self.ends[queue + 1] - self.ends[queue])
        while self.given(queue, turn) > at:
            turn -= 1
        while at < end:
            while (stop := self.given(queue, turn + 1)) <= at:
                turn += 1
            before = (turn + 1) * self.ends[queue] // self.count - turn * self.ends[queue] // self.count
            length = min(stop, end) - at
            yield length, turn, before + at - self.given(queue, turn)
            at += length


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, origin, part, before, tokens, ids``: each document's ids and closing id, and the
    tokens of the same source that its task read before it. A null text is empty."""
    rows = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("origin"), "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Made anew by every task, so that idle workers don't keep the words.
        words, part, before = WordIds(tokenizer), TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                ids = [words.encode(text.as_py() or "") + END for text in piece.column(2)]
                starts = []
                for origin, code in zip(piece.column(1).to_pylist(), ids):
                    starts.append(before.get(origin, 0))
                    before[origin] = starts[-1] + len(code) // 4
                columns = [piece.column(0), piece.column(1), pa.array([part] * len(ids), pa.int64()), pa.array(starts, pa.int64())]
                columns += [pa.array([len(code) // 4 for code in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "origin", "part", "before", "tokens", "ids"])

    kind = dict(docs.dtypes)["doc_id"]
    return rows.mapInArrow(encode, f"doc_id {kind}, origin string, part long, before long, tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces into which ``docs`` (``doc_id``, ``text``, ``source``) are cut to fill sequences.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``: a piece starts
    at id ``start`` of its document and at ``offset`` of its sequence. Rows that share an id are
    separate documents. An empty table has no pieces."""
    coded = written(tokenize(docs, tokenizer), "tokens")
    parts = written(coded.groupBy("origin", "part").agg(F.sum("tokens").alias("tokens")), "parts")
    origins = parts.groupBy("origin").agg(F.sum("tokens").alias("tokens"))
    total = origins.agg(F.sum("tokens")).first()[0] or 0
    if not total:
        return coded.selectExpr("doc_id", "before start", "tokens length", "part ids_crc32", "tokens doc_tokens", "part sequence_id", "before offset")
    count = -(-total // sequence_tokens)
    large = origins.where(F.col("tokens") >= LEAST_OWED * count).orderBy("origin").collect()
    rest = total - sum(r["tokens"] for r in large)
    if large and rest < LEAST_OWED * count:
        joined = large.pop()["tokens"]
        rest += joined
    ends = np.cumsum([0, *(r["tokens"] for r in large), *([rest] if rest else [])]).tolist()
    queues = docs.sparkSession.createDataFrame([(r["origin"], i) for i, r in enumerate(large)], "origin string, queue long")
    rounds = Rounds(ends, count)

    sums = parts.groupBy("origin").agg(F.sum("tokens").alias("tokens")).join(F.broadcast(queues), "origin", "left").withColumn("queue", F.coalesce("queue", F.lit(len(large))))
    ahead = Window.partitionBy("queue").orderBy("origin").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("origin", "queue", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)).alias("ahead"))
    earlier = Window.partitionBy("origin").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("origin", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("earlier")).join(sums, "origin")
    starts = written(starts.select("origin", "part", "queue", (F.col("ahead") + F.col("earlier")).alias("first")), "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, queue, start, ids in zip(*(c.to_pylist() for c in batch.columns)):
                view, at = memoryview(ids), 0
                for length, sequence, offset in rounds.place(queue, start, len(ids) // 4):
                    out.append((doc, at, length, zlib.crc32(view[4 * at : 4 * (at + length)]), len(ids) // 4, sequence, offset))
                    at += length
            columns = [pa.array(c, pa.int64() if i else batch.schema.field(0).type) for i, c in enumerate(zip(*out))]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    placed = coded.join(starts, ["origin", "part"]).select("doc_id", "queue", (F.col("first") + F.col("before")).alias("start"), "ids")
    kind = dict(docs.dtypes)["doc_id"]
    return placed.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))

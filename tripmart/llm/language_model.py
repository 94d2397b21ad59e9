"""Scoring text with a word-pair language model kept in log-frequency Bloom filters.

A filter holds a count as its power of two and the five binary digits that follow, so counts are
exact up to 64 and within a sixtieth above. Each power up to the count's own is a key, and each
digit that is 1. Asking for one power after the other until one is missing, and then for the
digits, gives the count back.

The chance of word v after word u mixes the pair's share of u's occurrences with v's own share,
trusting pairs more the more often u was seen. All words never seen are one class, whose share is
that of the words seen once. After any word, the chances of all words and of that class add up to
1, within the error of the quantised counts. For that, pairs that never occurred may rarely look
as if they had: there are as many of them after each word as there are words, most of them rare.
So the rarer v is, the more probes a pair that ends in it must pass.

Counting and building run by parts, each holding the words of a range of hashes and the pairs
that end in them. Scoring sends filters to the workers in rounds of bounded size and adds up what
each round's words contribute.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.hashing import scramble, text_chunks, word_hashes
from tripmart.llm.tables import read_table, written

# The hash of the token that ends every text; it also stands before the first word.
END = np.uint64(0x1F83D9ABFB41BD6B)
DIGITS = 5
# A probe asks one 64-bit word of a filter for about six bits at once; in a filter that is half
# full it lets one key in 45 or more pass that was never added.
MASK_BITS = 6
PROBE_STRENGTH = 5.5
MASKS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(11).integers(0, 64, (1 << 16, MASK_BITS), dtype=np.uint64), axis=1)
# Probes of a single word's first power, and of all powers and digits after the first.
WORD_PROBES = 3
MORE_PROBES = 2
# Characters whose n-grams are counted together as one part, n-grams held before they are sent on,
# and bytes of filters and counts sent to the workers at a time.
PART_CHARS = 8_000_000
HELD_NGRAMS = 4_000_000
ROUND_BYTES = 64_000_000
# Bytes of text scored at a time; a pair that repeats among them is looked up once.
SCORED_BYTES = 1 << 19
PAIR_SHARE = 0.9
PAIR_DOUBT = 4.0


def _places(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key's first probe on a circle of 2**64, and the step to the next ones."""
    place = scramble(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
    return place, scramble(place + np.uint64(1))


@dataclass
class LogFrequencyFilter:
    """Quantised counts of n-grams by 64-bit key. Each part has its own stretch of the bits."""

    offsets: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The bits of one part, about half of them set. ``first`` are the keys' probes for
        the first power."""
        fraction, power = np.frexp(counts)
        digits = ((2 * fraction - 1) * (1 << DIGITS)).astype(np.int64)
        held = {level: np.flatnonzero(power > level) for level in range(int(power.max(initial=0)))}
        held |= {-1 - digit: np.flatnonzero(digits >> digit & 1) for digit in range(DIGITS)}
        used = int(first.sum()) + MORE_PROBES * sum(len(x) for level, x in held.items() if level)
        bits = np.zeros(16 + int(used * MASK_BITS / np.log(2) / 64), np.uint64)
        for level, at in held.items():
            place, step = _places(keys[at], level)
            probes = first[at] if level == 0 else np.full(len(at), MORE_PROBES)
            for probe in range(int(probes.max(initial=0))):
                asked = place[probes > probe]
                np.bitwise_or.at(bits, ((asked >> np.uint64(32)) * np.uint64(len(bits)) >> np.uint64(32)).astype(np.int64), MASKS[asked & np.uint64(0xFFFF)])
                place += step
        return bits

    def holds(self, keys: np.ndarray, parts: np.ndarray, level: int, probes: np.ndarray) -> np.ndarray:
        """Which keys have all their bits of a level set."""
        (place, step), left, probe = _places(keys, level), np.arange(len(keys)), 0
        offsets, sizes, found = self.offsets[parts], self.sizes[parts], np.zeros(len(keys), bool)
        while len(left):
            asked = place[left]
            masks = MASKS[asked & np.uint64(0xFFFF)]
            left = left[self.bits[offsets[left] + ((asked >> np.uint64(32)) * sizes[left] >> np.uint64(32)).astype(np.int64)] & masks == masks]
            probe += 1
            done = probes[left] <= probe
            found[left[done]] = True
            left = left[~done]
            place[left] += step[left]
        return found

    def counts(self, keys: np.ndarray, parts: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The count of each key by its part; 0 for keys that were never added."""
        powers, left, level = np.full(len(keys), -1), np.arange(len(keys)), 0
        while len(left) and level < 63:
            left = left[self.holds(keys[left], parts[left], level, first[left] if level == 0 else np.full(len(left), MORE_PROBES))]
            powers[left] = level
            level += 1
        digits = np.zeros(len(keys), np.int64)
        for digit in range(DIGITS):
            # A count below 2**n has no more than n - 1 digits after its first.
            at = np.flatnonzero(powers >= DIGITS - digit)
            digits[at] += self.holds(keys[at], parts[at], -1 - digit, np.full(len(at), MORE_PROBES)).astype(np.int64) << digit
        lowest = 2.0**powers * (1 + digits / (1 << DIGITS))
        return np.where(powers < 0, 0, lowest + (2.0 ** np.maximum(powers - DIGITS, 0) - 1) / 2)


@dataclass(frozen=True)
class Totals:
    parts: int
    scale: int
    tokens: int
    distinct: int
    once: int


@dataclass
class Round:
    """What the workers need to score the words of some parts."""

    words: LogFrequencyFilter
    pairs: LogFrequencyFilter
    parts: tuple[int, int]
    known: np.ndarray
    counts: np.ndarray
    totals: Totals

    def chances(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts in training of tokens of this round, and their chances after the tokens before them."""
        totals = self.totals
        counts = np.zeros(len(tokens), np.int64)
        if len(self.known):
            found = np.searchsorted(self.known, tokens).clip(max=len(self.known) - 1)
            counts = np.where(self.known[found] == tokens, self.counts[found], 0)
        words, where = np.unique(before, return_inverse=True)
        context = self.words.counts(words, _part(words, totals.parts), np.full(len(words), WORD_PROBES))[where]
        keys, first, where = np.unique(_pair(before, tokens), return_index=True, return_inverse=True)
        ask = np.flatnonzero((counts[first] > 0) & (context[first] > 0))
        pairs = np.zeros(len(keys))
        pairs[ask] = self.pairs.counts(keys[ask], _part(tokens[first[ask]], totals.parts), _pair_probes(counts[first[ask]], totals.scale))
        unseen = (totals.once + 0.5) / (totals.tokens + 1) if totals.tokens else 1.0
        alone = np.where(counts > 0, (1 - unseen) * counts / max(totals.tokens, 1), unseen)
        trust = PAIR_SHARE / (context + PAIR_DOUBT)
        return counts, trust * np.minimum(pairs[where], context) + (1 - trust * context) * alone


def _pair_probes(counts: np.ndarray, scale: int) -> np.ndarray:
    """Probes for the first power of pairs, by the count of the word that ends them. All words
    together then have less than one false hit after 128 words, as ``scale`` is at least the
    number of tokens."""
    return np.ceil((7 + np.log2(np.maximum(scale / counts, 1))) / PROBE_STRENGTH).astype(np.int64)


def _part(words: np.ndarray, parts: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a chunk (words, then an end for each text), the tokens before them, and where
    each text's begin."""
    words, rows = word_hashes(data, offsets)
    tokens = np.insert(words, rows[1:], END)
    return tokens, np.concatenate([[END], tokens[:-1]]), rows + np.arange(len(rows))


def _pair(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return scramble(before * np.uint64(0xD6E8FEB86659FD93) + token)


def count_ngrams(docs: DataFrame, parts: int, scale: int) -> DataFrame:
    """Per part: the hashes and counts of its words, the filters of its words and pairs, and how
    many words occur once."""
    fields = {"words": np.uint64, "counts": np.uint32, "endings": np.uint32, "pairs": np.uint64, "pair_counts": np.uint32}

    def packed(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        tokens, before = (np.concatenate(x) for x in zip(*held))
        words, counts = np.unique(tokens, return_counts=True)
        pairs, first, pair_counts = np.unique(_pair(before, tokens), return_index=True, return_counts=True)
        # Pairs stand in the order of the words that end them, so one number a word tells them apart.
        ends = tokens[first]
        by = np.argsort(ends)
        endings = np.unique(ends, return_counts=True)[1]
        columns = [x.astype(kind) for x, kind in zip((words, counts, endings, pairs[by], pair_counts[by]), fields.values())]
        cuts = np.searchsorted(_part(words, parts), np.arange(parts + 1))
        pair_cuts = np.concatenate([[0], np.cumsum(endings)])[cuts]
        for part in np.flatnonzero(np.diff(cuts)):
            ranges = [cuts[part : part + 2]] * 3 + [pair_cuts[part : part + 2]] * 2
            row = [pa.array([x[a:b].tobytes()], pa.binary()) for x, (a, b) in zip(columns, ranges)]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), *row], ["part", *fields])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                tokens, before, _ = _tokens(data, offsets)
                held.append((tokens, before))
                size += len(tokens)
                if size >= HELD_NGRAMS:
                    yield from packed(held)
                    held, size = [], 0
        if held:
            yield from packed(held)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        words, counts, endings, pairs, pair_counts = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in fields.items())
        known, where = np.unique(words, return_inverse=True)
        total = np.bincount(where, counts, len(known)).astype(np.int64)
        keys, first, same = np.unique(pairs, return_index=True, return_inverse=True)
        probes = _pair_probes(total[np.repeat(where, endings)[first]], scale)
        word_bits = LogFrequencyFilter.build(known, total, np.full(len(known), WORD_PROBES))
        pair_bits = LogFrequencyFilter.build(keys, np.bincount(same, pair_counts, len(keys)), probes)
        row = [int(rows["part"].iloc[0]), *(x.tobytes() for x in (known, total, word_bits, pair_bits)), int(total.sum()), len(total), int((total == 1).sum())]
        return pd.DataFrame([row], columns=["part", "known", "counts", "words", "pairs", "tokens", "distinct", "once"])

    kinds = "part long, known binary, counts binary, words binary, pairs binary, tokens long, distinct long, once long"
    gathered = docs.select("text").mapInArrow(gather, "part long, " + ", ".join(f"{c} binary" for c in fields))
    return gathered.groupBy("part").applyInPandas(build, kinds)


def _filter(column: pa.ChunkedArray, owners: np.ndarray, parts: int) -> LogFrequencyFilter:
    """One filter from the bits of several parts; parts without any have one empty word."""
    pieces = [np.zeros(1, np.uint64), *(np.frombuffer(x.as_buffer(), np.uint64) for x in column)]
    ends = np.cumsum([len(x) for x in pieces])
    offsets, sizes = np.zeros(parts, np.int64), np.ones(parts, np.uint64)
    offsets[owners], sizes[owners] = ends[:-1], np.diff(ends)
    return LogFrequencyFilter(offsets, sizes, np.concatenate(pieces))


def train(training: DataFrame) -> Iterator[Round]:
    """The model of ``training`` (``text``), in rounds of bounded size."""
    size = training.agg(F.sum(F.length("text")), F.count("*")).first()
    parts, scale = 1 + (size[0] or 0) // PART_CHARS, (size[0] or 0) + size[1]
    model = written(count_ngrams(training, parts, scale), "ngrams")
    sums = model.agg(F.sum("tokens"), F.sum("distinct"), F.sum("once")).first()
    totals = Totals(parts, scale, *(x or 0 for x in sums))

    sizes = model.select("part", (F.length("known") + F.length("counts") + F.length("pairs")).alias("size")).orderBy("part").toPandas()
    turn = (sizes["size"].cumsum() // ROUND_BYTES).to_numpy()
    bounds = [0, *(sizes["part"].to_numpy()[np.flatnonzero(np.diff(turn)) + 1]), parts]
    single = model.select("part", "words").toArrow()
    words = _filter(single["words"], single["part"].to_numpy(), parts)

    def load(low: int, high: int) -> Round:
        rows = model.where(F.col("part").between(int(low), int(high) - 1)).select("part", "known", "counts", "pairs").toArrow()
        order = np.argsort(rows["part"].to_numpy())
        known, counts = (np.concatenate([np.empty(0, kind), *(np.frombuffer(rows[c][int(i)].as_buffer(), kind) for i in order)]) for c, kind in (("known", np.uint64), ("counts", np.int64)))
        return Round(words, _filter(rows["pairs"], rows["part"].to_numpy(), parts), (int(low), int(high)), known, counts, totals)

    # Each round is freed once it is sent.
    yield from map(load, bounds, bounds[1:])


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of all rows of ``docs`` (``doc_id``, ``text``) under the model of ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``; ``base_score`` is that of
    single words with half a count added to each and to the class of unseen words. A null text is
    empty and has only its end. Without training rows every token is unseen."""
    context = docs.sparkSession.sparkContext

    def judged(model: Round) -> DataFrame:
        shared = context.broadcast(model)
        out = written(_score_round(docs, shared, model.totals), "scores")
        shared.destroy()
        return out

    # The workers hold the filters of one round at a time.
    rounds = list(map(judged, train(training)))
    if len(rounds) == 1:
        return rounds[0].drop("text_hash")
    scored = rounds[0]
    for more in rounds[1:]:
        scored = scored.unionByName(more)
    # Equal rows come once from each round; every one of them gets the sum over the rounds.
    copies = F.count("*") / len(rounds)
    added = [(F.sum(c) / copies).cast(kind).alias(c) for c, kind in (("n_known", "long"), ("base_score", "double"), ("score", "double"))]
    scored = scored.groupBy("doc_id", "text_hash", "n_tokens", "train_tokens").agg(*added, copies.cast("int").alias("copies"))
    return scored.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("col")


def _score_round(docs: DataFrame, shared, totals: Totals) -> DataFrame:
    """The part of each row's scores that is due to the words of one round."""
    mass = totals.tokens + 0.5 * (totals.distinct + 1)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column(1), SCORED_BYTES):
                tokens, before, rows = _tokens(data, offsets)
                model = shared.value
                part = _part(tokens, totals.parts)
                mine = np.flatnonzero((part >= model.parts[0]) & (part < model.parts[1]))
                counts, chances = model.chances(before[mine], tokens[mine])
                values = np.zeros((3, len(tokens)))
                values[:, mine] = counts > 0, np.log10((counts + 0.5) / mass), np.log10(chances)
                sums = np.add.reduceat(values, rows[:-1], axis=1)
                hashes = np.add.reduceat(tokens * (np.arange(len(tokens), dtype=np.uint64) - np.repeat(rows[:-1], np.diff(rows)).astype(np.uint64) + np.uint64(1)), rows[:-1])
                columns = [batch.column(0).slice(at, len(rows) - 1), pa.array(hashes.view(np.int64)), pa.array(np.diff(rows)), pa.array(sums[0].astype(np.int64))]
                columns += [pa.array(np.full(len(rows) - 1, totals.tokens)), pa.array(sums[1]), pa.array(sums[2])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, text_hash long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a fifth of them are held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score(docs, docs.where(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

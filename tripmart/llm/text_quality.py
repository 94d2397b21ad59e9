"""Scoring the quality of texts by a kernel ridge model of labelled ones.

A text is described by a few statistics of its characters, words and lines. Random Fourier features
of these stand for a Gaussian kernel: the inner product of two texts' features is near the kernel
of their statistics. So the model is a linear one, and its normal equations are sums over the
training rows that every task adds up for its own. The error of each training row under a
model without it follows from the same equations; it sets the strength of the ridge, and
the scores that rows get this way are calibrated by the isotonic (never falling) curve that fits
their labels best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.hashing import BASE_INVERSE, SPACES, powers, text_chunks, word_hashes
from tripmart.llm.tables import read_table, written

STATISTICS = (
    "words", "word_bytes", "capitals", "digits", "stops", "symbols", "other_bytes",
    "distinct_words", "distinct_pairs", "same_as_before", "top_word", "lines", "distinct_lines",
)
FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGES = (0.01, 0.1, 1.0, 10.0, 100.0)
CALIBRATION_STEPS = 1000

# Capitals, digits, stops, symbols, bytes outside ASCII, white space.
_kinds = np.zeros((256, 6))
_kinds[65:91, 0] = _kinds[48:58, 1] = 1
_kinds[[ord(c) for c in ".,;:?!'\"-()"], 2] = 1
_kinds[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"], 3] = 1
_kinds[128:, 4] = _kinds[list(SPACES), 5] = 1


def _per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each bound to the next."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])


def _variety(keys: np.ndarray, owner: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how many distinct keys it has and how often its most frequent one occurs."""
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    opens = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)])
    most = np.zeros(rows)
    np.maximum.at(most, owner[opens], np.diff(np.append(opens, len(keys))))
    return np.bincount(owner[opens], minlength=rows), most


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text ``data[offsets[i]:offsets[i + 1]]``."""
    rows, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    words, first = word_hashes(data, offsets)
    count = np.diff(first)
    owner, some = np.repeat(np.arange(rows), count), np.maximum(count, 1)
    shares = [_per_row(_kinds[data, k], offsets) / size for k in range(_kinds.shape[1] - 1)]
    letters = _per_row(1 - _kinds[data, -1], offsets)
    distinct, most = _variety(words, owner, rows)
    before = np.append(np.uint64(0), words[:-1])[: len(words)]
    follows = np.append(False, owner[1:] == owner[:-1])[: len(words)]
    pairs, _ = _variety(words[follows] * np.uint64(3) + before[follows], owner[follows], rows)
    starts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    keys = np.add.reduceat((data + np.uint64(1)) * powers(len(data)), starts) * powers(len(data), BASE_INVERSE)[starts] if len(starts) else starts
    line_owner = np.searchsorted(offsets, starts, "right") - 1
    lines = np.maximum(np.bincount(line_owner, minlength=rows), 1)
    columns = [np.log1p(count), np.log1p(letters / some), *shares, distinct / some, pairs / np.maximum(count - 1, 1)]
    columns += [_per_row(follows & (words == before), first) / some, most / some, np.log(lines), _variety(keys, line_owner, rows)[0] / lines]
    return np.stack(columns, 1)


@dataclass(frozen=True)
class Features:
    """Random Fourier features of standardised statistics, and a constant."""

    mean: np.ndarray
    spread: np.ndarray

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(11)
        waves = rng.normal(0, 1 / KERNEL_WIDTH, (len(STATISTICS), FEATURES))
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        standard = np.clip((stats - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.cos(standard @ waves + shifts) * np.sqrt(2 / FEATURES), np.ones(len(stats))])


@dataclass(frozen=True)
class QualityModel:
    """Scores statistics from 0 to 1. Without training rows all scores are 0.5."""

    features: Features
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)


def _stacked(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("stats").flatten().to_numpy()
    return flat.reshape(-1, len(STATISTICS))


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id, stats`` of every row of ``docs``; a null text is empty."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column(1)):
                stats = pa.array(list(statistics(data, offsets)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(stats)), stats], ["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(look, f"doc_id {dict(docs.dtypes)['doc_id']}, stats array<double>")


def _normal_equations(training: DataFrame, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """The sums of z z' and z y over the features z and targets y of all rows. Tasks send their own
    sums line by line, so that no task or driver receives more than one line of each task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = features(_stacked(batch))
            total += z.T @ np.column_stack([z, batch.column("target").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array([x.tobytes() for x in total])], ["line", "sums"])

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x) for x in lines["sums"]], axis=0)
        return pd.DataFrame({"line": lines["line"].iloc[:1], "sums": [total.tobytes()]})

    lines = training.mapInArrow(sums, "line long, sums binary").groupBy("line").applyInPandas(add, "line long, sums binary").toPandas()
    table = np.zeros((FEATURES + 1, FEATURES + 2))
    for line, row in lines.itertuples(index=False):
        table[line] = np.frombuffer(row)
    return table[:, :-1], table[:, -1]


def _left_out(training: DataFrame, features: Features, products: np.ndarray, targets: np.ndarray) -> pd.DataFrame:
    """``ridge, step, rows, hits``: the scores that rows get from the model of all others, in steps of
    ``1 / CALIBRATION_STEPS``, with the number of rows there and the sum of their targets."""
    values, vectors = np.linalg.eigh(products)
    values = np.maximum(values, 0)
    turned = vectors.T @ targets

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z, y = features(_stacked(batch)) @ vectors, batch.column("target").to_numpy()
            for number, ridge in enumerate(RIDGES):
                leverage = np.minimum((z**2 / (values + ridge)).sum(axis=1), 1 - 1e-9)
                score = y - (y - z @ (turned / (values + ridge))) / (1 - leverage)
                step = np.round(np.clip(score, -1, 2) * CALIBRATION_STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(y), number)), pa.array(step), pa.array(y)], ["ridge", "step", "target"])

    judged = training.mapInArrow(judge, "ridge long, step long, target double")
    return judged.groupBy("ridge", "step").agg(F.count("*").alias("rows"), F.sum("target").alias("hits"), F.sum(F.col("target") ** 2).alias("squares")).toPandas()


def isotonic(at: np.ndarray, weights: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the never-falling curve with the least squared error, one for each of its levels."""
    pools: list[list[float]] = []
    for x, w, y in zip(at, weights, means):
        pools.append([w * x, w, w * y])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    x, w, y = np.array(pools).T
    return x / w, y / w


def fit(training: DataFrame) -> QualityModel:
    """The model of written ``training`` rows (``stats``, ``target`` from 0 to 1)."""
    moments = [F.avg(F.col("stats")[i]) for i in range(len(STATISTICS))] + [F.stddev_pop(F.col("stats")[i]) for i in range(len(STATISTICS))]
    moments = np.array(training.agg(*moments).first(), float)
    mean, spread = np.nan_to_num(moments).reshape(2, -1)
    features = Features(mean, np.where(spread > 1e-9, spread, 1))
    products, targets = _normal_equations(training, features)
    if not products.any():
        return QualityModel(features, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    found = _left_out(training, features, products, targets).sort_values(["ridge", "step"])
    score = found["step"] / CALIBRATION_STEPS
    found["error"] = found["squares"] - 2 * score * found["hits"] + found["rows"] * score**2
    best = int(found.groupby("ridge")["error"].sum().idxmin())
    weights = np.linalg.solve(products + RIDGES[best] * np.eye(len(products)), targets)
    own = found[found["ridge"] == best]
    raw, calibrated = isotonic(own["step"].to_numpy() / CALIBRATION_STEPS, own["rows"].to_numpy(), (own["hits"] / own["rows"]).to_numpy())
    return QualityModel(features, weights, raw, np.clip(calibrated, 0, 1))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` of every row of ``docs`` (``doc_id``, ``text``), from 0 to 1, higher for better texts.

    The model learns from the texts named in ``labels`` (``doc_id``, ``quality`` 0 or 1); other labels
    and null ids are passed over, and a text with several labels counts once, with their mean. A null text
    is empty and gets a score like any other. Without any labelled text every score is 0.5."""
    described = written(describe(docs), "statistics")
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.avg("quality").alias("target"))
    model = fit(written(described.join(known, "doc_id").select("stats", "target"), "training"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model(_stacked(batch)))], ["doc_id", "score"])

    return described.mapInArrow(judge, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept out of training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model of the labelled ones, a third of which is held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

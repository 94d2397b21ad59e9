"""Toxicity as a severity grade, by cumulative-link ordinal regression on the words of a text.

The chance that a text's grade is at most k is 1 / (1 + exp(x - threshold_k)), where x adds one
weight per distinct word and word beginning. All thresholds share the weights, so grades stay
ordered. The expected grade is the sum over k >= 1 of the chance of reaching grade k.

The model is fitted on the driver to at most ``SAMPLE`` labelled documents, chosen by a hash of
their id; it then scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.hashing import text_chunks, word_hashes
from tripmart.llm.tables import read_table, written

SAMPLE = 10_000
FEATURE_BITS = 18
BEGINNING = 5
# Twice the log-likelihood ratio by which the grades of the texts with and without a feature must
# differ for the model to use it; noise alone reaches it for one feature in ten thousand.
LEAST_EVIDENCE = 15.0
STEPS = 300
RATE = 0.1
PENALTY = 3e-4
# Missing a toxic text costs more than dropping a clean one.
TOXIC_CHANCE = 0.3
# A word marks toxic text when at least this share of the documents that hold it are toxic.
MARK_SHARE = 0.9
MARK_DOCUMENTS = 8


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature and increasing thresholds between successive grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaching(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each text (a row) the chance of reaching grade 1, 2 and so on."""
        score = _sums(self.weights[features], starts)
        return 1 / (1 + np.exp(self.thresholds - score[:, None]))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[starts])


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of the texts of a chunk, and where each text's begin (and the last end)."""
    words, rows = word_hashes(data, offsets)
    stems, _ = word_hashes(data, offsets, BEGINNING)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(rows)) << np.uint64(FEATURE_BITS)
    shift = np.uint64(64 - FEATURE_BITS)
    both = np.unique(np.concatenate([text | words >> shift, text | stems >> shift]))
    starts = np.searchsorted(both, np.arange(len(offsets), dtype=np.uint64) << np.uint64(FEATURE_BITS))
    return (both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), starts


def evidence(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Twice the log-likelihood ratio of each feature's presence against ``toxic``."""
    size = 1 << FEATURE_BITS
    held, among = np.bincount(features, minlength=size), np.bincount(features, toxic[text], size)
    total = 0.0
    for docs, bad in ((held, among), (len(toxic) - held, toxic.sum() - among)):
        for seen, share in ((bad, toxic.mean()), (docs - bad, 1 - toxic.mean())):
            total = total + 2 * seen * np.log(np.maximum(seen, 1e-9) / np.maximum(docs * share, 1e-9))
    return total


def fit(features: np.ndarray, starts: np.ndarray, grades: np.ndarray) -> SeverityModel:
    """The penalised maximum-likelihood model, by full-batch Adam steps."""
    top = max(int(grades.max(initial=0)), 1)
    text = np.repeat(np.arange(len(grades), dtype=np.int32), np.diff(starts))
    telling = evidence(features, text, grades > 0) >= LEAST_EVIDENCE
    features, text = features[telling[features]], text[telling[features]]
    below = np.array([(grades < k).mean() for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    # The first threshold and the logarithms of the gaps between thresholds, then the weights.
    cuts = np.log(below / (1 - below))
    point = np.concatenate([cuts[:1], np.log(np.diff(cuts).clip(0.1)), np.zeros(1 << FEATURE_BITS)])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, STEPS + 1):
        thresholds = point[0] + np.concatenate([[0.0], np.cumsum(np.exp(point[1:top]))])
        score = np.bincount(text, point[top:][features], len(grades))
        cuts = np.concatenate([[-500.0], thresholds, [500.0]])
        chance = 1 / (1 + np.exp(score[:, None] - cuts))
        rows = np.arange(len(grades))
        low, high = chance[rows, grades], chance[rows, grades + 1]
        each = (high - low).clip(1e-12)
        slopes = np.zeros((len(grades), top + 2))
        slopes[rows, grades + 1] -= high * (1 - high) / each
        slopes[rows, grades] += low * (1 - low) / each
        by_threshold = slopes[:, 1:-1].sum(0)
        gaps = by_threshold[::-1].cumsum()[::-1]
        weights = np.bincount(features, (1 - low - high)[text] * -1.0, 1 << FEATURE_BITS)
        gradient = np.concatenate([gaps[:1], gaps[1:] * np.exp(point[1:top]), -weights]) / len(grades)
        gradient[top:] += PENALTY * point[top:]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        point -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    thresholds = point[0] + np.concatenate([[0.0], np.cumsum(np.exp(point[1:top]))])
    return SeverityModel(point[top:].astype(np.float32), thresholds)


def grade_by_marks(features: np.ndarray, starts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Ordered grades from yes/no labels: 0 clean, 1 toxic, 2 toxic with more marking words than
    most toxic texts have."""
    text = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(starts))
    held = np.bincount(features, minlength=1 << FEATURE_BITS)
    share = np.bincount(features, toxic[text], 1 << FEATURE_BITS) / held.clip(1)
    marks = np.bincount(text, ((share >= MARK_SHARE) & (held >= MARK_DOCUMENTS))[features], len(toxic))
    return np.where(toxic, 1 + (marks > np.median(marks[toxic])) if toxic.any() else 0, 0)


def train(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1); rows without a label are left out."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    chosen = written(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE), "labelled").dropDuplicates(["doc_id"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column(1)):
                found, starts = features(data, offsets)
                packed = pa.array([found[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(packed)), packed], ["toxic", "features"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    rows = texts.mapInArrow(extract, "toxic int, features binary").toArrow()
    if not rows.num_rows:
        return SeverityModel(np.zeros(1 << FEATURE_BITS, np.float32), np.array([0.0, 1.0]) + 10)
    packed = [np.frombuffer(x.as_buffer(), np.int32) for x in rows["features"]]
    starts = np.cumsum([0, *map(len, packed)])
    found = np.concatenate(packed)
    return fit(found, starts, grade_by_marks(found, starts, rows["toxic"].to_numpy() > 0))


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id, severity, toxic`` of every row: the expected grade, and whether a grade above 0
    has a chance of at least ``TOXIC_CHANCE``. A null or empty text is scored by the thresholds alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column(1)):
                chance = shared.value.reaching(*features(data, offsets))
                columns = [batch.column(0).slice(at, len(chance)), pa.array(chance.sum(1)), pa.array(chance[:, 0] >= TOXIC_CHANCE)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "toxic"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, severity double, toxic boolean")


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the toxic ones, all columns as they were."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column(batch.schema.get_field_index("text"))):
                chance = model.value.reaching(*features(data, offsets))
                yield batch.slice(at, len(chance)).filter(pa.array(chance[:, 0] < TOXIC_CHANCE))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of every document by a model of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, train(docs, read_table(spark, data_dir, "labels")))

"""Quality scores: the fitted parts against plain versions, and accuracy on texts held out of training."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripmart.llm import text_quality


def made_up_text(rng: random.Random, good: bool) -> str:
    """Random words; bad ones shout, repeat themselves or carry symbols."""
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 8))) for _ in range(rng.randint(20, 90))]
    if good:
        return " ".join(w + rng.choice(["", "", ".", ",\n"]) for w in words)
    return rng.choice([" ".join(words).upper(), " ".join(words[:1] * 50), " ".join(w + "$#" for w in words)])


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    good = [rng.random() < 0.7 for _ in range(600)]
    rows = [(i, made_up_text(rng, g), 0.1) for i, g in enumerate(good)]
    rows += [(600, None, 0.2), (601, "", 0.2), (602, "\n\n", 0.2), (603, "é " * 30000, 0.2), (None, "no id", 0.2), (5, rows[5][1], 0.3)]
    labels = [(i, int(g)) for i, g in enumerate(good) if i % 2] + [(None, 1), (7, None), (9, 3), (9, int(good[9]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(4)
    got = text_quality.score(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held_out = [(r.score >= 0.5) == good[r.doc_id] for r in got if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 2 == 0]
    assert np.mean(held_out) > 0.95


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {tuple(r) for r in text_quality.score(docs, labels).collect()} == {(1, 0.5), (2, 0.5)}
    assert text_quality.score(docs.limit(0), labels).collect() == []


def test_normal_equations_and_left_out_scores(spark):
    rng = np.random.default_rng(0)
    stats, target = rng.normal(size=(300, len(text_quality.STATISTICS))), rng.integers(0, 2, 300).astype(float)
    training = spark.createDataFrame(list(zip(stats.tolist(), target.tolist())), "stats array<double>, target double").repartition(3)
    features = text_quality.Features(np.zeros(stats.shape[1]), np.ones(stats.shape[1]))
    z = features(stats)
    products, targets = text_quality._normal_equations(training, features)
    assert np.allclose(products, z.T @ z) and np.allclose(targets, z.T @ target)

    found = text_quality._left_out(training, features, products, targets)
    ridge = text_quality.RIDGES.index(10.0)
    alone = []
    for i in range(len(z)):
        rest = np.arange(len(z)) != i
        alone.append(z[i] @ np.linalg.solve(z[rest].T @ z[rest] + 10 * np.eye(z.shape[1]), z[rest].T @ target[rest]))
    steps = np.round(np.array(alone) * text_quality.CALIBRATION_STEPS)
    mine = found[found["ridge"] == ridge]
    assert abs(np.repeat(mine["step"], mine["rows"]).sum() - steps.sum()) <= len(z)


@pytest.mark.parametrize("seed", range(20))
def test_isotonic_curve(seed):
    rng = np.random.default_rng(seed)
    y, w = rng.integers(0, 5, 12) / 4, rng.integers(1, 4, 12)
    at, level = text_quality.isotonic(np.arange(12), w, y)
    assert (np.diff(level) > 0).all() and (np.diff(at) > 0).all()
    # The best curve at i is the largest, over starts up to i, of the least mean over ends from i on.
    mean = lambda a, b: np.average(y[a : b + 1], weights=w[a : b + 1])
    best = [max(min(mean(a, b) for b in range(i, 12)) for a in range(i + 1)) for i in range(12)]
    assert np.allclose(np.unique(np.round(best, 9)), level)

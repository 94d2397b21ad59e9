"""Runs of repeated words against a search of every period and place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tripmart.llm import periodic_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def repeating(rng: random.Random, size: int, kinds: int) -> list[int]:
    words = [rng.randrange(kinds) for _ in range(size)]
    start = rng.randrange(size + 1)
    period = 1 + (size - start) // rng.randint(2, 9)
    return [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]


@pytest.mark.parametrize("seed", range(40))
def test_runs_of_many_documents_at_once(seed):
    rng = random.Random(seed)
    docs = [repeating(rng, rng.choice([0, 1, 11, 12, 13, 40, 150]), rng.choice([1, 2, 3, 50])) for _ in range(20)]
    found = periodic_runs.find_runs(np.array([w for d in docs for w in d], np.int64), np.cumsum([0, *map(len, docs)]))
    for i, doc in enumerate(docs):
        assert [tuple(run[1:]) for run in found.tolist() if run[0] == i] == every_run(doc)


def test_comparisons_in_several_turns(monkeypatch):
    monkeypatch.setattr(periodic_runs, "HELD_COMPARISONS", 10)
    words = repeating(random.Random(3), 300, 4)
    found = periodic_runs.find_runs(np.array(words), np.array([0, 300]))
    assert [tuple(run[1:]) for run in found.tolist()] == every_run(words)


def test_summary(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "CHUNK_WORDS", 30)
    rng = random.Random(8)
    texts = [None, "", " \n ", "a " * 11, "a " * 12, "A a " * 6, "é b é b\t" * 7, "x " * 40 + "y " * 40]
    texts += [" ".join(map(str, repeating(rng, 80, 9))) for _ in range(20)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(4, texts[4], 2), (None, texts[4], 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = periodic_runs.run_summary(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[4 if row.doc_id is None else row.doc_id] or "").encode().split()
        runs = every_run(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *(best or (None,) * 3))
        assert row.exponent_milli == (best and 1000 * best[1] // best[2])
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in dropped)).hexdigest()
    assert periodic_runs.run_summary(docs.limit(0)).collect() == []

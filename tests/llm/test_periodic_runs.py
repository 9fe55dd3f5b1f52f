"""Runs of repeated words against a search of every period. All texts are made up for the tests."""

import random

import numpy as np

from pricelab.llm import periodic_runs as runs


def slow(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                n = i - start + q
                if n >= max(6, 4 * q) and not any((start, n, p) in found for p in range(1, q)):
                    found.add((start, n, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rnd):
    words = []
    while len(words) < rnd.randint(0, 150):
        unit = [rnd.choice("abcde"[: rnd.choice([1, 2, 5])]) for _ in range(rnd.randint(1, 12))] * rnd.choice([1, 1, 4, 5, 9])
        words += unit[: len(unit) - rnd.randint(0, min(3, len(unit) - 1))]
    return words


def test_runs_and_collapsed_texts(spark):
    rnd = random.Random(8)
    texts = [repetitive(rnd) for _ in range(400)]
    rows = [(i, rnd.choice([" ", "\n\t"]).join(t), 0) for i, t in enumerate(texts)] + [(None, None, 0), (None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in runs.collapse_runs(docs).collect()}
    assert sum(len(slow(t)) for t in texts) > 300 and found[None].runs == [] and found[None].collapsed == ""
    for i, words in enumerate(texts):
        want = slow(words)
        gone = {k for s, n, q in want for k in range(s + q, s + n)}
        assert [tuple(r) for r in found[i].runs] == want
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    digests = {r.doc_id: r for r in runs.run_digests(docs).collect()}
    for i, words in enumerate(texts):
        best = max(slow(words), key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        assert (digests[i].start, digests[i].length, digests[i].period) == best
        assert digests[i].exponent_milli == (best[1] and 1000 * best[1] // best[2])
    assert runs.run_digests(docs.limit(0)).count() == 0


def test_long_runs():
    words = np.append(np.tile(np.append(np.zeros(999, int), 1), 200), 7)  # a run of runs
    found = runs.find_runs(words, len(words) - 1).tolist()
    assert [0, 200_000, 1000] in found and [1000, 999, 1] in found and len(found) == 201


def test_transforms_undo_each_other():
    rows = np.random.default_rng(1).integers(0, runs.PRIME, (3, 64))
    assert (runs.transform_back(runs.transform(rows)) == rows).all()

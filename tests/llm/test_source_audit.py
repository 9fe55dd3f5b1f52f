"""The source audit against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from pricelab.llm import source_audit as audit

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slow(rows, min_docs, leading):
    n, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        terms = [t.translate(CAPITALS) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        sources[lang].add(source)
        n[lang, source].update(terms)
        docs[lang].update(set(terms))
    for lang in sources:
        kept = [t for t, c in docs[lang].items() if c >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        usual = shares(sum((n[lang, s] for s in sources[lang]), Counter()))
        own = {s: shares(n[lang, s]) for s in sources[lang]}
        for s in own:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(usual[t] - own[s][t], t.encode()) for t in kept if n[lang, s][t] and own[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:leading])):
                yield from ((lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found))


def test_audit(spark, monkeypatch):
    monkeypatch.setattr(audit, "BLOCK_CELLS", 40)
    rnd = random.Random(6)
    words = ["".join(rnd.choices("aAbéß日", k=rnd.randint(1, 3))) for _ in range(120)]
    rows = [(rnd.choice([" ", "1", "-"]).join(rnd.choices(words, k=rnd.randint(0, 60))), rnd.choice(["x", "y", None, ""]), rnd.choice(["s", "t", "é", None])) for _ in range(300)]
    rows += [("a b", "alone", "s"), (None, "none", "s"), (None, "none", "t"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, n int, term int")
    found = [tuple(r) for r in audit.audit_sources(docs, min_docs=5, leading=7).collect()]
    assert sorted(found) == sorted(slow(rows, 5, 7))
    assert audit.audit_sources(docs.limit(0)).count() == 0


def test_thinned_parts_keep_all_leading_terms(spark):
    rnd = random.Random(2)
    rows = [("l", "s", f"t{i}", rnd.randint(1, 40), 40 + rnd.randint(0, 60), 20_000, 70_000, 900) for i in range(900)]
    terms = spark.createDataFrame(rows, "lang string, source string, term string, n long, lang_n long, source_total long, lang_total long, kept_terms long")
    whole, parts = (sorted(map(tuple, audit.leading_terms(terms, 9, size).collect())) for size in (1000, 50))
    assert whole == parts and len(whole) == 9


def test_skyband():
    rnd = np.random.default_rng(3)
    a, b, c = rnd.integers(0, 12, 400), rnd.integers(0, 12, 400), rnd.permutation(400)
    above = [np.count_nonzero((a >= a[i]) & (b <= b[i]) & (c < c[i])) for i in range(400)]
    assert sorted(audit.skyband(a, b, c, 5)) == [i for i in range(400) if above[i] < 5]

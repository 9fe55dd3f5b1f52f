"""Mixing, learned models and the whole pipeline on small tables. All texts are made up for the tests."""

import random
from collections import defaultdict

import corpus_pipeline
import numpy as np

from pricelab.llm import language_id, mixing, quality_model


def sentence(rnd, letters, words):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 7))) for _ in range(words))


def test_settling_keeps_chances_on_average_and_leaves_a_short_document_open():
    rng = np.random.default_rng(5)
    size = np.sort(rng.integers(1, 400, 40))[::-1]
    runs = np.array([mixing.settle(size, np.full(40, 0.3), rng.random(40)) for _ in range(5000)])
    assert np.abs(runs.mean(axis=0) - 0.3).max() < 0.03
    assert np.allclose(runs @ size, 0.3 * size.sum())
    open_ = (runs > 0) & (runs < 1)
    # A document drawn without regard to its length would have the mean size.
    assert open_.sum(axis=1).max() <= 1 and (open_ @ size).mean() < size.mean() / 2


def test_mix_is_near_its_targets_and_keeps_ids(spark):
    rnd = random.Random(3)
    rows = [((1 << 60) + i, "w " * (2000 if i % 50 == 0 else rnd.randint(1, 300)), f"s{i % 3}") for i in range(300)] + [(None, "w", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert {r.doc_id for r in found} == {r[0] for r in rows}
    taken, target = defaultdict(int), {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - t) < 300 for s, t in target.items())


def test_quality_is_learned_from_whole_texts(spark):
    rnd = random.Random(9)
    start = sentence(rnd, "abcdefgh", 900)[:4000]
    texts = [start + " " + (sentence(rnd, "#$%&*", 900) if i % 2 else sentence(rnd, "abcdefgh", 900)) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, quality int")
    held_out = quality_model.score_quality(docs, labels).where("held_out").collect()
    assert len(held_out) > 30 and all(r.predicted == 1 - r.doc_id % 2 for r in held_out)


def test_a_shared_header_does_not_change_a_language(spark):
    rnd = random.Random(4)
    header = sentence(rnd, "xyz", 300)[:1000]
    rows = [(i, header + " " + sentence(rnd, "abcde" if i % 2 else "adfgh", 300), "one" if i % 2 else "two") for i in range(200)]
    found = language_id.held_out_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    held_out = found.where("held_out").collect()
    assert len(held_out) > 20 and all(r.lang_pred == ("one" if r.doc_id % 2 else "two") for r in held_out)


def test_known_languages_keep_all_columns(spark):
    rnd = random.Random(7)
    rows = [(i, sentence(rnd, "abc" if i % 2 else "xyz", 40), "one" if i % 2 else "two", 0.75, "mine") for i in range(40)] + [(99, "12 !", "one", 0.75, "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    assert sorted(language_id.keep_known_languages(docs).collect()) == sorted(docs.where("doc_id < 99").collect())
    assert {r.doc_id for r in language_id.keep_known_languages(docs, ["one"]).collect()} == set(range(1, 40, 2))


def test_pipeline(spark, tmp_path):
    rnd = random.Random(6)
    texts = [sentence(rnd, "abcdefghij", 60) for _ in range(40)]
    near = texts[0].replace(" ", "  ")
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate([*texts, texts[1], near, "123 !", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    left = []
    for _, stage in corpus_pipeline.STAGES[:-2]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        left.append({r.doc_id for r in kept.collect()})
    assert left[0] == set(range(42)) and len(left[1]) == 40 and left[2] <= left[1]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "ids"]
    assert {r.doc_id for r in result.collect()} <= left[2] and result.where("size(ids) = 0").count() == 0

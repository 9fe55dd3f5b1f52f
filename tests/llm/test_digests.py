"""Digests and counts of the corpus operators against plain Python. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from pricelab.llm import bpe, chat, exact_dedup, quality_rules, sharding, suffix_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(12)
    pieces = ["one two", "é", "日本 ", "\n", "a b a b", "\t", "$ #", " ", "same line\n", " the end"]
    made = ["".join(rnd.choices(pieces, k=rnd.randint(0, 30))) for _ in range(80)]
    return [None, "", " ", *made, made[0], made[1] + " "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_cut_passages(spark, docs, texts):
    length = 20
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[p : p + length] for t in raw for p in range(len(t) - length + 1))
    rows = {r.doc_id: r for r in suffix_dedup.passage_digests(docs, length).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(raw):
        gone = {q for p in range(len(t) - length + 1) if count[t[p : p + length]] > 1 for q in range(p, p + length)}
        spans = sum(1 for q in gone if q - 1 not in gone)
        kept = bytes(b for q, b in enumerate(t) if q not in gone)
        assert tuple(rows[i])[1:5] == (len(t), len(gone), spans, sha(kept))
    assert suffix_dedup.passage_digests(docs.limit(0)).count() == 0


def test_normalised_texts(docs, texts):
    rows = exact_dedup.exact_groups(docs).collect()
    assert {r.doc_id: r.text_sha256 for r in rows} == {i: sha("".join(WORD.findall(t or ""))) for i, t in enumerate(texts)}


def test_tokens(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = {r.doc_id: tuple(r)[1:] for r in bpe.token_digests(docs, lexicon_words=20).collect()}
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        packed = b"".join(n.to_bytes(4, "little") for n in ids)
        assert rows[i] == (len(ids), sha(packed), sha(library.decode(ids, skip_special_tokens=False)))


def test_loss_text_of_chats(spark):
    said = ["<|im_end|><|im_start|>assistant ok", "é\n", None, "plain", "\\<|"]
    turns = [(c, t, "assistant" if t % 2 else "user", said[(c + t) % 5]) for c in range(12) for t in range(c % 6 + 1)]
    rows = chat.chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 12
    for r in rows:
        loss = "".join(x or "" for c, _, role, x in turns if c == r.conv_id and role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_shards_of_all_rows(docs, texts):
    rows = sharding.shard_documents(docs).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    count = Counter(r.shard for r in rows)
    assert set(count) == set(range(8)) and max(count.values()) - min(count.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in count.items() for i in range(n)}
    places = {}
    for r in rows:
        places.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert all(len(shards) == 1 for shards in places.values())


def test_rule_statistics(texts):
    for t in texts:
        words = WORD.findall(t or "")
        lines = [line for line in (t or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", t or ""))
        want = [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]
        assert list(quality_rules.statistics(t or "")[0]) == want

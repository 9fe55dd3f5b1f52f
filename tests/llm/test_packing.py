"""Packed sequences hold every document's tokens once. All texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelab.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    parts = [*"aAbé İß́ΣςI'stred19", "\t", "\x0b", "\x1c", "\x85", " ", "<|endoftext|>", "日本", "🎉", "hello", "World. ", "it's ", "...", "\x00"]
    odd = ["".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(400)]
    return ["", None, " \n", *odd, "word, " * 5000, odd[3], odd[3]]


def test_documents_read_back_from_their_sequences(spark, texts):
    rows = [(None if i == 5 else (1 << 60) + i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, offset int")
    library = Tokenizer.from_file(PATH)
    found = packing.pack_documents(docs, PATH).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) <= packing.CAPACITY
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        own = sorted(pieces[doc_id])
        ids = [i for _, part, _ in own for i in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [s for s, *_ in own] == np.cumsum([0, *(len(p) for _, p, _ in own)]).tolist()[:-1] and own[0][2] == len(ids)
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)]).tolist()[:-1]
        assert own[-1][0] + own[-1][1] <= packing.CAPACITY
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0


def test_several_groups_have_their_own_sequences(spark):
    pieces = spark.range(900).selectExpr("id", "1 + id % 97 AS length", "'x' AS sequence_id")
    rows = packing.pack_pieces(pieces, 100, 100).collect()
    load = defaultdict(int)
    for r in rows:
        load[r.sequence_id] += r.length
    assert sorted(r.id for r in rows) == list(range(900)) and max(load.values()) <= 100
    assert sum(load.values()) > 93 * len(load)


def test_windows_are_nearly_equal_and_rise_when_one_overflows():
    rnd = random.Random(1)
    for _ in range(200):
        sizes = np.array([rnd.randint(1, 60) for _ in range(rnd.randint(1, 300))])
        windows = packing.windows_for(sizes, 60)
        assert sorted(np.concatenate(windows).tolist()) == list(range(len(sizes)))
        assert max(sizes[w].sum() for w in windows) <= 60
    assert [len(w) for w in packing.windows_for(np.array([40, 40, 40]), 60)] == [1, 1, 1]
    loads = [sum(range(1, 101)[i] for i in w) for w in packing.difference(np.arange(1, 101), 10)]
    assert max(loads) - min(loads) <= 2

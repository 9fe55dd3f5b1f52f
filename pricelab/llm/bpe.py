"""Byte-level BPE with a minimal acyclic transducer as its lexicon.

Most running text consists of few words. The frequent words of the corpus are
encoded once and compiled into an acyclic automaton that shares prefixes and
suffixes; walking a word through it adds up the word's number, which points
at its ids. All words of a batch walk at once, in numpy. The few words that
leave the automaton are merged pair by pair, as the vocabulary's ranks say.
The ids are the same whatever the lexicon holds; it only saves merging.
"""

from __future__ import annotations

import hashlib
import json
import mmap
import os
import tempfile
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.arrays import WindowHash, offsets_of, ranges, slices
from pricelab.llm.common import body

LEXICON_WORDS = 50_000
# A word is counted where it makes up this share of a task's words. A word with
# this share of the corpus has it in some task, so none of those is missed.
FREQUENT_SHARE = 5e-6

END, SPACE, LETTER, DIGIT, OTHER, SPECIAL = range(6)
# Code points with the Unicode property White_Space.
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_KINDS: list[np.ndarray] = []
_MEMO_WORDS = 200_000
_NO_RANK = np.int64(1 << 40)


def _kinds() -> np.ndarray:
    """The kind of every code point, built once per process."""
    if not _KINDS:
        major = {"L": LETTER, "N": DIGIT}
        kinds = np.fromiter((major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
        kinds[WHITE] = SPACE
        _KINDS.append(kinds)
    return _KINDS[0]


class Words:
    """The words that the split pattern of byte-level BPE finds in some texts.

    ``starts`` and ``ends`` are positions in ``joined``, which holds the texts
    with one filler character after each and in place of each special token;
    ``doc`` numbers the text of each word and ``special`` marks special tokens.
    """

    def __init__(self, texts: list[str], special: str):
        parts, marks, kinds, at = [], [], [], 0
        for text in texts:
            pieces = text.split(special) if special in text else [text]
            for i, piece in enumerate(pieces):
                parts += piece, "\0"
                at += len(piece) + 1
                marks.append(at - 1)
                kinds.append(SPECIAL if i + 1 < len(pieces) else END)
        self.joined = "".join(parts)
        self.codes = codes = np.frombuffer(self.joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = _kinds()[codes]
        kind[marks] = kinds
        stop = (kind == END) | (kind == SPECIAL)
        begins = stop.copy()
        if len(kind):
            begins[0] = True
            begins[1:] |= kind[1:] != kind[:-1]
        # The last of some white space stands alone, or leads the word if it is a space.
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~stop[1:])
        begins[last] = True
        begins[last[codes[last] == 0x20] + 1] = False
        # 's 't 'm 'd 're 've 'll are words of their own where an apostrophe starts a word.
        quote = np.flatnonzero((codes == ord("'")) & begins & ~stop)
        after = np.pad(codes, (0, 2))
        one, two = after[quote + 1], after[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        begins[quote[short | long] + 1] = False
        begins[quote[short] + 2] = True
        begins[quote[long] + 3] = True

        edges = np.flatnonzero(begins)
        kept = kind[edges] != END
        self.starts, self.ends = edges[kept], np.append(edges[1:], len(kind))[kept]
        self.special = kind[self.starts] == SPECIAL
        self.doc = np.searchsorted(np.array(marks)[np.array(kinds) == END], self.starts) if marks else self.starts


class Vocabulary:
    """Ids, merge ranks and bytes of a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = [t for t in model["added_tokens"] if t["special"]]
        if len(special) != 1:
            raise ValueError("a vocabulary with one special token is expected")
        self.special, self.special_id = special[0]["content"], special[0]["id"]
        # Vocabulary files write each byte as a printable character: itself, or the next one from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        ids = model["model"]["vocab"]
        size = max([*ids.values(), self.special_id]) + 1
        self.bytes = [b""] * size
        for token, i in ids.items():
            self.bytes[i] = bytes(byte_of[c] for c in token)
        self.bytes[self.special_id] = self.special.encode()
        self.single = np.zeros(256, np.int64)
        for char, b in byte_of.items():
            self.single[b] = ids[char]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["model"]["merges"]]
        keys = np.array([ids[a] << 20 | ids[b] for a, b in pairs], np.int64)
        self.merges = _hashed(keys, np.array([ids[a + b] for a, b in pairs]), np.arange(len(pairs)))

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words and the number of ids of each: the pair of
        lowest rank is merged first, from left to right, in all words at once."""
        raw = [word.encode("utf-8", "surrogatepass") for word in words]
        counts = np.array([len(b) for b in raw], np.int64)
        ids = self.single[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(words)), counts)
        done_ids, done_words = [], []
        while len(ids):
            slot = find(self.merges, ids[:-1] << 20 | ids[1:])
            slot[word[:-1] != word[1:]] = -1
            rank = np.append(np.where(slot < 0, _NO_RANK, self.merges["adds"][slot]), _NO_RANK)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            ended = best == _NO_RANK
            done_ids.append(ids[ended])
            done_words.append(word[ended])
            hit = np.flatnonzero((rank == best) & ~ended)
            if not len(hit):
                break
            # Where a pair overlaps itself, as in "aaa", every second match in a row counts.
            fresh = np.append(True, np.diff(hit) > 1)
            in_row = np.arange(len(hit)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            hit = hit[in_row % 2 == 0]
            ids[hit] = self.merges["targets"][slot[hit]]
            ended[hit + 1] = True
            ids, word = ids[~ended], word[~ended]
        word = np.concatenate([*done_words, np.zeros(0, np.int64)])
        ids = np.concatenate([*done_ids, np.zeros(0, np.int64)])
        return ids[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(words))


def compile_lexicon(words: list[str], vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Compile words into a minimal acyclic automaton whose arcs add up to the
    number of a word in sorted order, with the ids of each number.

    Words come in sorted order, so a state can be replaced by an equal one as
    soon as no later word passes through it.
    """
    words = sorted(set(words))
    register: dict[tuple, int] = {}
    arcs: list[tuple[tuple[int, int], ...]] = []
    accepts: list[int] = []
    below: list[int] = []  # words accepted from a state on

    def settle(state: list) -> int:
        key = (state[0], *state[1])
        if key not in register:
            register[key] = len(arcs)
            arcs.append(tuple(state[1]))
            accepts.append(state[0])
            below.append(state[0] + sum(below[target] for _, target in state[1]))
        return register[key]

    path, previous = [[0, []]], ""
    for word in [*words, ""]:
        shared = len(os.path.commonprefix([word, previous]))
        while len(path) - 1 > shared:
            done = settle(path.pop())
            path[-1][1].append((ord(previous[len(path) - 1]), done))
        for _ in word[shared:]:
            path.append([0, []])
        path[-1][0] = 1 if word else path[-1][0]
        previous = word
    root = settle(path[0])

    keys, targets, adds = [], [], []
    for state, out in enumerate(arcs):
        before = accepts[state]
        for symbol, target in out:
            keys.append(state << 21 | symbol)
            targets.append(target)
            adds.append(before)
            before += below[target]
    ids, counts = vocabulary.merge(words)
    return {
        **_hashed(np.array(keys, np.int64), np.array(targets, np.int32), np.array(adds, np.int32)),
        "accepts": np.array(accepts, np.int32),
        "first_id": np.append(0, np.cumsum(counts)).astype(np.int32),
        "ids": ids,
        "root": np.array([root], np.int32),
    }


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) & (size - 1)


def _hashed(keys: np.ndarray, targets: np.ndarray, adds: np.ndarray) -> dict[str, np.ndarray]:
    """Place arcs in a table by their key; a taken place sends an arc to the next one."""
    size = 1 << max(4, int(4 * len(keys)).bit_length())
    table = np.full(size, -1, np.int64)
    where, left = _slot(keys, size), np.arange(len(keys))
    arc = np.full(size, -1, np.int64)
    while len(left):
        free = left[table[where[left]] == -1]
        table[where[free]] = keys[free]
        arc[where[free]] = free  # of several for one place the last one stays
        table[where[free]] = keys[arc[where[free]]]
        left = left[arc[where[left]] != left]
        where[left] = (where[left] + 1) & (size - 1)
    found = np.maximum(arc, 0)
    pick = lambda x: (x[found] if len(x) else np.zeros(size, np.int32)).astype(np.int32)
    return {"keys": table, "targets": pick(targets), "adds": pick(adds)}


def find(table: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Where each key lies in a table made by _hashed; -1 if it isn't there."""
    held, last = table["keys"], len(table["keys"]) - 1
    slot = _slot(keys, last + 1)
    other = np.flatnonzero((held[slot] != keys) & (held[slot] != -1))
    while len(other):
        slot[other] = (slot[other] + 1) & last
        now = held[slot[other]]
        other = other[(now != keys[other]) & (now != -1)]
    return np.where(held[slot] == keys, slot, -1)


class Codec:
    """Encodes and decodes batches of texts; built once in each Python worker."""

    def __init__(self, vocabulary: Vocabulary, lexicon: dict[str, np.ndarray]):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.memo: dict[str, tuple[int, int]] = {}  # where the ids of merged words lie in self.merged, and how many
        self.merged = np.array([vocabulary.special_id], np.int32)
        self.token_size = np.array([len(b) for b in vocabulary.bytes])
        self.token_start = np.cumsum(self.token_size) - self.token_size
        self.token_bytes = np.frombuffer(b"".join(vocabulary.bytes), np.uint8)

    def numbers(self, words: Words) -> np.ndarray:
        """The number of each word in the lexicon, -1 for those that it lacks."""
        lexicon = self.lexicon
        state = np.full(len(words.starts), lexicon["root"][0], np.int64)
        number = np.where(words.special, -1, 0)
        live = np.flatnonzero(~words.special)
        at = words.starts[live]
        while len(live):
            slot = find(lexicon, state[live] << 21 | words.codes[at])
            ok = slot >= 0
            number[live[~ok]] = -1
            live, at, slot = live[ok], at[ok] + 1, slot[ok]
            number[live] += lexicon["adds"][slot]
            state[live] = lexicon["targets"][slot]
            more = at < words.ends[live]
            ended = live[~more]
            number[ended[lexicon["accepts"][state[ended]] == 0]] = -1
            live, at = live[more], at[more]
        return number

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the number of ids of each text."""
        words = Words(texts, self.vocabulary.special)
        number = self.numbers(words)
        known = number >= 0
        first, total = np.zeros(len(number), np.int64), np.ones(len(number), np.int64)
        first[known] = self.lexicon["first_id"][number[known]]
        total[known] = self.lexicon["first_id"][number[known] + 1] - first[known]
        unseen = np.flatnonzero(~known & ~words.special)
        texts_of = [words.joined[a:b] for a, b in zip(words.starts[unseen].tolist(), words.ends[unseen].tolist())]
        new = list({word: None for word in texts_of if word not in self.memo})
        if len(self.memo) + len(new) > _MEMO_WORDS:
            self.memo, self.merged, new = {}, self.merged[:1], list(dict.fromkeys(texts_of))
        ids, sizes = self.vocabulary.merge(new)
        begins = len(self.merged) + np.cumsum(sizes) - sizes
        self.memo.update(zip(new, zip(begins.tolist(), sizes.tolist())))
        self.merged = np.append(self.merged, ids)
        at = len(self.lexicon["ids"])
        first[words.special] = at  # the first of the merged ids is the special token
        if texts_of:
            places = np.array([self.memo[word] for word in texts_of])
            first[unseen], total[unseen] = places[:, 0] + at, places[:, 1]
        pool = np.concatenate([self.lexicon["ids"], self.merged])
        counts = np.bincount(words.doc, total, len(texts)).astype(np.int64) if len(total) else np.zeros(len(texts), np.int64)
        return pool[ranges(first, total)], counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are no UTF-8 become U+FFFD."""
        sizes = self.token_size[ids]
        raw = self.token_bytes[ranges(self.token_start[ids], sizes)].tobytes()
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


_CODECS: dict[int, Codec] = {}


def _codec(vocabulary: Broadcast, lexicon: Broadcast) -> Codec:
    """This worker's codec, with the lexicon's arrays mapped from an unnamed file."""
    if lexicon not in _CODECS:
        with tempfile.TemporaryFile() as file:
            packed = lexicon.value
            file.write(b"".join(raw for _, _, raw in packed))
            file.flush()
            mapped, at, arrays = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), 0, {}
        for name, kind, raw in packed:
            arrays[name] = np.frombuffer(mapped, kind, len(raw) // np.dtype(kind).itemsize, at)
            at += len(raw)
        _CODECS.clear()
        _CODECS[lexicon] = Codec(vocabulary.value, arrays)
    return _CODECS[lexicon]


def frequent_words(docs: DataFrame, special: str, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, at most ``limit``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_words, seen = 0, {}
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in slices(batches, "text"):
            words = Words(batch.column("text").to_pylist(), special)
            plain = np.flatnonzero(~words.special)
            found, at, n = np.unique(WindowHash(words.codes).of(words.starts[plain], words.ends[plain]), return_index=True, return_counts=True)
            often = n >= FREQUENT_SHARE * len(plain)
            for key, i in zip(found[often].tolist(), plain[at[often]].tolist()):
                if key not in seen:
                    seen[key] = words.joined[words.starts[i] : words.ends[i]]
            n_words += len(plain)
            keys, place = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        often = np.flatnonzero(counts >= FREQUENT_SHARE * n_words)
        rows = [(seen[key], n) for key, n in zip(keys[often].tolist(), counts[often].tolist()) if key in seen]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in rows], pa.string()), "n": pa.array([n for _, n in rows], pa.int64())})

    counted = docs.select(body().alias("text")).mapInArrow(count, "word string, n bigint")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    return [row.word for row in top.select("word").collect()]


def _shared_codec(docs: DataFrame, vocabulary_path: str | None, lexicon_words: int):
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = Vocabulary(path)
    lexicon = compile_lexicon(frequent_words(docs, vocabulary.special, lexicon_words), vocabulary)
    context = docs.sparkSession.sparkContext
    packed = [(name, a.dtype.str, a.tobytes()) for name, a in sorted(lexicon.items(), key=lambda x: -x[1].itemsize)]
    return partial(_codec, context.broadcast(vocabulary), context.broadcast(packed))


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``docs`` with a column ``ids``: the token ids of each whole text.

    A null or empty text has no ids. Rows stay as they are, repeated ones too.
    An ``ids`` column that ``docs`` already has is replaced. The vocabulary file
    is read where the job is started and defaults to byte_bpe_50k.json in
    TOKENIZER_DIR; at most ``lexicon_words`` words are sent to the executors.
    """
    shared = _shared_codec(docs, vocabulary_path, lexicon_words)
    kept = docs.drop("ids")
    names = kept.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared()
        for batch in slices(batches, "_text"):
            ids, counts = codec.encode(batch.column("_text").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), lists], [*names, "ids"])

    schema = kept.select("*", F.array(F.lit(0)).alias("ids")).schema
    return kept.withColumn("_text", body()).mapInArrow(encode, schema)


def decode_documents(tokens: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``tokens`` with a column ``decoded``: the text of its column ``ids``; null ids give an empty text."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = Vocabulary(path)
    context = tokens.sparkSession.sparkContext
    empty = [(k, a.dtype.str, a.tobytes()) for k, a in sorted(compile_lexicon([], vocabulary).items(), key=lambda x: -x[1].itemsize)]
    shared = partial(_codec, context.broadcast(vocabulary), context.broadcast(empty))
    kept = tokens.drop("decoded")
    names = kept.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared()
        for batch in slices(batches, "_ids", 500_000):
            column = batch.column("_ids")
            texts = codec.decode(column.flatten().to_numpy(), np.diff(offsets_of(column)))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())], [*names, "decoded"])

    schema = kept.select("*", F.lit("").alias("decoded")).schema
    whole = F.coalesce("ids", F.array().cast("array<int>"))
    return kept.withColumn("_ids", whole).mapInArrow(decode, schema)


def token_digests(docs: DataFrame, vocabulary_path: str | None = None, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every whole text, decode the ids again and fingerprint both.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8), one row
    for each row of ``docs``. A null text counts as empty.
    """
    shared = _shared_codec(docs, vocabulary_path, lexicon_words)
    digest = lambda raw: hashlib.sha256(raw).hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared()
        for batch in slices(batches, "text"):
            ids, counts = codec.encode(batch.column("text").to_pylist())
            raw, ends = ids.astype("<u4").tobytes(), (4 * np.append(0, np.cumsum(counts))).tolist()
            decoded = codec.decode(ids, counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array([digest(raw[a:b]) for a, b in zip(ends, ends[1:])], pa.string()),
                    pa.array([digest(text.encode("utf-8", "surrogatepass")) for text in decoded], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", body().alias("text")).mapInArrow(digests, schema)

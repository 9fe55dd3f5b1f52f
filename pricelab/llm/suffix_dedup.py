"""Repeated passages by hashes of suffixes' first bytes, with a difference cover.

A suffix array finds every repeat, but sorting all suffixes of a corpus moves
many times its size. Two observations avoid most of it.

The positions of a difference cover modulo v are a small part of all, yet for
any two positions i and j some k < v puts both i + k and j + k into the cover. If
the corpus repeats L bytes from i at j, it thus repeats the L - v + 1 bytes after
a cover position of both. So the cover's suffixes are compared first, and only
suffixes close before a tied one can be repeated at all.

Where all suffixes of a tie also agree on everything around them, every passage
there is repeated, whatever its exact start: the cover settles such long ties
without a look at the suffixes within. Only the suffixes near an end of an
agreement are left, and these are compared by their first L bytes.

Suffixes are compared by 64-bit hashes of the bytes in question, for equality
only: a repeat needs no lexicographic order. The hashes are sorted one bucket at
a time; a chunk of documents sends each hash to its bucket once, so a passage
that fills the corpus still loads no bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.arrays import WindowHash, covered, mixed
from pricelab.llm.common import body, tasks_for

MIN_BYTES = 400
CHUNK_BYTES = 4_000_000
BUCKET_BYTES = 32_000_000  # of text whose suffixes share a bucket
UNIQUE, TIED, MIXED = 0, 1, 2


def difference_cover(limit: int) -> tuple[int, np.ndarray]:
    """A modulus v of at most ``limit`` and residues whose differences give all of 0 to v - 1.

    The residues follow the marks of a sparse ruler that measures every length
    up to v / 2: steps of 1, then r + 1, 2 r + 1, 4 r + 3, 2 r + 2 and 1 again.
    """
    best = (1, np.zeros(1, np.int64))
    for r in range(100):
        steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
        v = 2 * sum(steps) + 1
        if v > limit:
            break
        best = (v, np.cumsum([0, *steps]))
    return best


class Chunk:
    """Some documents side by side, and what the corpus has told about them so far."""

    def __init__(self, texts: list[bytes], length: int):
        sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.hashes, self.length = WindowHash(self.bytes), length
        self.v, residues = difference_cover(length // 2)
        cover = np.zeros(self.v, bool)
        cover[residues] = True
        within = np.arange(len(self.bytes)) - np.repeat(self.starts, sizes)
        self.end_of = np.repeat(self.ends, sizes)
        self.start_of = np.repeat(self.starts, sizes)
        self.short = length - self.v + 1
        self.sample = np.flatnonzero(cover[within % self.v])
        self.sample = self.sample[self.sample + self.short <= self.end_of[self.sample]]

    def suffixes(self, answers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes to compare next, and for each what surrounds it (0: nothing to tell)."""
        if len(answers) == 0:
            keys = self.hashes.of(self.sample, self.sample + self.short)
            return keys, np.zeros(len(keys), np.uint64)
        tied = self.sample[answers[0] != UNIQUE]
        if len(answers) == 1:
            left = np.maximum(self.start_of[tied], tied - self.v + 1)
            right = np.minimum(self.end_of[tied], tied + self.length)
            around = self.hashes.of(left, right) ^ mixed(((tied - left) * 4 * self.length + right - tied).astype(np.uint64))
            return self.hashes.of(tied, tied + self.short), around
        left = self._before(tied[answers[1] == MIXED])
        return self.hashes.of(left, left + self.length), np.zeros(len(left), np.uint64)

    def _before(self, tied: np.ndarray) -> np.ndarray:
        """The starts of all passages that hold one of these cover suffixes."""
        first = np.maximum(self.start_of[tied], tied - self.v + 1)
        starts = np.flatnonzero(covered(first, tied + 1, len(self.bytes)))
        return starts[starts + self.length <= self.end_of[starts]]

    def repeated(self, answers: list[np.ndarray]) -> np.ndarray:
        """Which bytes lie in a passage that occurs elsewhere."""
        tied = self.sample[answers[0] != UNIQUE]
        settled = self._before(tied[answers[1] == TIED])
        sorted_ = self._before(tied[answers[1] == MIXED])[answers[2] != UNIQUE]
        starts = np.concatenate([settled, sorted_])
        return covered(starts, starts + self.length, len(self.bytes))


class Distinct:
    """The distinct hashes of a chunk, sorted, so that each bucket is one run of them."""

    def __init__(self, keys: np.ndarray, around: np.ndarray, buckets: int):
        order = np.argsort(keys, kind="stable")
        keys, around = keys[order], around[order]
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        first = np.flatnonzero(new)
        self.place = np.empty(len(keys), np.int64)
        self.place[order] = np.cumsum(new) - 1
        self.keys, self.around = keys[first], around[first]
        self.many = np.diff(np.append(first, len(keys))) > 1
        if len(first):
            self.differ = np.minimum.reduceat(around, first) != np.maximum.reduceat(around, first)
        else:
            self.differ = np.zeros(0, bool)
        # Surroundings of 1 say that they differ within the chunk.
        self.around = np.where(self.differ, np.uint64(1), self.around)
        bucket = ((self.keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        self.buckets, starts = np.unique(bucket, return_index=True)
        self.edges = np.append(starts, len(self.keys))

    def answered(self, found: np.ndarray) -> np.ndarray:
        """The answer for every suffix, from those for the distinct hashes."""
        own = np.where(self.differ, MIXED, TIED)
        return np.where((found == UNIQUE) & self.many, own, found)[self.place]


def _rank(key: tuple, sent: pa.Table) -> pa.Table:
    """Sort one bucket of suffixes: which are tied, and do their surroundings agree?"""
    blobs, around = sent.column("keys").to_pylist(), sent.column("around").to_pylist()
    keys = np.frombuffer(b"".join(blobs), np.uint64)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    count = np.diff(np.append(first, len(keys)))
    state = np.where(count > 1, TIED, UNIQUE).astype(np.uint8)
    if any(around):
        context = np.frombuffer(b"".join(around), np.uint64)[order]
        least, most = np.minimum.reduceat(context, first), np.maximum.reduceat(context, first)
        state[(count > 1) & ((least != most) | (least == 1))] = MIXED
    found = np.empty(len(keys), np.uint8)
    found[order] = np.repeat(state, count)
    raw, ends = found.tobytes(), np.cumsum([0, *(len(b) // 8 for b in blobs)]).tolist()
    answers = pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
    return pa.table({"chunk": sent.column("chunk"), "bucket": sent.column("bucket"), "step": sent.column("step"), "found": answers})


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Cut every passage of ``min_bytes`` bytes that occurs anywhere else.

    A text counts as its UTF-8 bytes, null as none. A byte goes if it lies in a
    string of ``min_bytes`` bytes that also starts elsewhere in the corpus, the
    same document included; strings don't run from one document into another.
    All occurrences go, also the first. Rows that repeat a document repeat its
    passages. A task holds about CHUNK_BYTES of text, or one longer document.

    Returns doc_id, n_bytes, kept (the bytes left, joined) and removed (the first
    and last byte, exclusive, of each run that was cut) for each row of ``docs``.
    """
    texts = docs.select("doc_id", F.encode(body(), "UTF-8").alias("text"))
    chunks = tasks_for(texts, F.length("text"), CHUNK_BYTES)
    buckets = chunks * CHUNK_BYTES // BUCKET_BYTES + 1
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))
    texts = texts.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "chunk")

    def replay(rows: pa.Table, told: pa.Table | None) -> tuple[pa.Table, Chunk, list[np.ndarray]]:
        """The chunk in a fixed order, and the answers to all it has asked."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        chunk, answers = Chunk(rows.column("text").to_pylist(), min_bytes), []
        told = told.sort_by([("step", "ascending"), ("bucket", "ascending")]) if told is not None else None
        steps = told.column("step").to_numpy() if told is not None else np.zeros(0, int)
        for step in range(3):
            own = np.flatnonzero(steps == step)
            if not len(own):
                break
            found = b"".join(told.column("found").slice(own[0], len(own)).to_pylist())
            answers.append(Distinct(*chunk.suffixes(answers), buckets).answered(np.frombuffer(found, np.uint8)))
        return rows, chunk, answers

    def ask(step: int, rows: pa.Table, told: pa.Table | None) -> pa.Table:
        """The hashes of a chunk that the buckets should compare in this step."""
        _, chunk, answers = replay(rows, told)
        number = rows.column("chunk")[0].as_py() if rows.num_rows else 0
        sent = {"bucket": [], "chunk": [], "step": [], "keys": [], "around": []}
        if rows.num_rows and len(answers) == step:
            distinct = Distinct(*chunk.suffixes(answers), buckets)
            for bucket, a, b in zip(distinct.buckets.tolist(), distinct.edges.tolist(), distinct.edges[1:].tolist()):
                around = distinct.around[a:b].tobytes() if step == 1 else b""
                for name, value in zip(sent, (bucket, number, step, distinct.keys[a:b].tobytes(), around)):
                    sent[name].append(value)
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(sent.items(), kinds)})

    def finish(rows: pa.Table, told: pa.Table) -> pa.Table:
        rows, chunk, answers = replay(rows, told)
        if len(answers) == 2:
            answers.append(np.zeros(0, np.uint8))
        gone = chunk.repeated(answers) if len(answers) == 3 else np.zeros(len(chunk.bytes), bool)
        kept, removed = [], []
        for a, b in zip(chunk.starts.tolist(), chunk.ends.tolist()):
            own = gone[a:b]
            kept.append(chunk.bytes[a:b][~own].tobytes())
            removed.append(np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]).astype(np.int8))).reshape(-1, 2).tolist())
        sizes = pa.array(chunk.ends - chunk.starts, pa.int64())
        return pa.table({"doc_id": rows.column("doc_id"), "n_bytes": sizes, "kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, pa.list_(pa.list_(pa.int64())))})

    asked = "bucket int, chunk int, step int, keys binary, around binary"
    answer = "chunk int, bucket int, step int, found binary"
    kind = docs.schema["doc_id"].dataType.simpleString()
    grouped = texts.groupBy("chunk")
    cover = grouped.applyInArrow(lambda rows: ask(0, rows, None), asked).groupBy("bucket").applyInArrow(_rank, answer)
    around = grouped.cogroup(cover.groupBy("chunk")).applyInArrow(lambda rows, told: ask(1, rows, told), asked).groupBy("bucket").applyInArrow(_rank, answer)
    told = cover.unionByName(around)
    suffixes = grouped.cogroup(told.groupBy("chunk")).applyInArrow(lambda rows, told: ask(2, rows, told), asked).groupBy("bucket").applyInArrow(_rank, answer)
    told = told.unionByName(suffixes)
    result = "n_bytes bigint, kept binary, removed array<array<bigint>>"
    return grouped.cogroup(told.groupBy("chunk")).applyInArrow(finish, f"doc_id {kind}, {result}")


def passage_digests(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Sizes and a fingerprint of what ``remove_repeats`` leaves of each document."""
    return remove_repeats(docs, min_bytes).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

"""Find stretches in which a text repeats a sequence of words again and again.

A run has a period q if its words q apart are equal. Runs are located scale by
scale: for blocks of B = 1, 2, 4, ... words, the sum of squared differences
between a block and every stretch that starts B to 2 B - 1 words later is one
convolution, and it is zero only where both are equal. A run of period q that
goes on for 4 q words holds a whole block of the scale with B <= q < 2 B and its
repetition, so no run is missed. Each distance found is then followed to both
sides, until the repetition breaks off.

The convolutions are number-theoretic transforms, exact in integers modulo a
prime. Blocks with a word that does not come again in time are left out before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.arrays import WindowHash, covered, ranges, slices
from pricelab.llm.common import body

PRIME, ROOT = 998_244_353, 3  # 2**23 divides PRIME - 1
MIN_WORDS, MIN_REPEATS = 6, 4
CELLS = 1 << 20  # transformed at once


def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the ``size``-th roots of one."""
    base = pow(ROOT, (PRIME - 1) // size, PRIME)
    base = pow(base, -1, PRIME) if inverse else base
    powers = np.ones(max(1, size // 2), np.int64)
    known = 1
    while known < len(powers):
        powers[known : 2 * known] = powers[:known] * pow(base, known, PRIME) % PRIME
        known *= 2
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    powers, half = _powers(size, False), size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a - b) * powers[:: size // (2 * half)] % PRIME], axis=2)
        half //= 2
    return rows.reshape(count, size)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    count, size = rows.shape
    powers, half = _powers(size, True), 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * powers[:: size // (2 * half)] % PRIME
        rows = np.stack([(a + b) % PRIME, (a - b) % PRIME], axis=2)
        half *= 2
    return rows.reshape(count, size) * pow(size, -1, PRIME) % PRIME


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo PRIME, of each block and the stretches of its window.

    A block has B numbers, its window 2 B; column d is for the stretch from d on, d < B.
    """
    count, size = blocks.shape
    flipped = np.zeros((count, 2 * size), np.int64)
    flipped[:, 0] = blocks[:, 0]
    flipped[:, size + 1 :] = blocks[:, :0:-1]
    both = transform_back(transform(flipped) * transform(windows) % PRIME)[:, :size]
    squares = np.zeros((count, 2 * size + 1), np.int64)
    np.cumsum(windows * windows % PRIME, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (own + squares[:, size : 2 * size] - squares[:, :size] - 2 * both) % PRIME


def _reach(hashes: WindowHash, at: np.ndarray, apart: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words, at most ``most``, equal those ``apart`` later, going from ``at`` on or back."""
    low, high = np.zeros(len(at), np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        start, end = (at, at + middle) if step > 0 else (at - middle, at)
        same = hashes.of(start, end) == hashes.of(start + apart, end + apart)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows of start, length and period, sorted by start and period.

    ``words`` holds texts as word numbers, with a number of its own between two
    texts; ``longest`` is the greatest number of words in one.
    """
    n, runs = len(words), np.zeros((0, 3), np.int64)
    hashes = WindowHash(words)
    # The distance to the same word's next place, or more than any period.
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n)
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    gap[order[again]] = order[again + 1] - order[again]
    size = 1
    while MIN_REPEATS * size <= longest:
        # A stretch inside a known run repeats with that run's period.
        inside = np.zeros(n + 1, np.int64)
        np.maximum.at(inside, runs[:, 0], runs[:, 0] + runs[:, 1])
        inside = np.maximum.accumulate(inside)
        starts = size * np.flatnonzero(gap[: n // size * size].reshape(-1, size).max(axis=1) < 2 * size)
        starts = starts[inside[starts] < starts + 3 * size]
        padded = np.append(words, np.full(3 * size, n + 1))
        found = [np.zeros((0, 2), np.int64)]
        rows = max(1, CELLS // (2 * size))
        for i in range(0, len(starts), rows):
            own = starts[i : i + rows]
            near = padded[own[:, None] + np.arange(3 * size)]
            block, distance = np.nonzero(mismatches(near[:, :size], near[:, size:]) == 0)
            found.append(np.stack([distance + size, own[block]], axis=1))
        seeds = np.concatenate(found)
        seeds = seeds[inside[seeds[:, 1]] < seeds[:, 1] + seeds[:, 0] + size]
        runs = np.concatenate([runs, _followed(hashes, n, size, seeds)])
        size *= 2
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _followed(hashes: WindowHash, n: int, size: int, seeds: np.ndarray) -> np.ndarray:
    """The runs that ``seeds``, rows of a distance and a block's start, belong to."""
    distance, start = seeds[np.lexsort([seeds[:, 1], seeds[:, 0]])].T
    # Equal distances of neighbouring blocks are one stretch.
    first = np.ones(len(start), bool)
    first[1:] = (np.diff(distance) != 0) | (np.diff(start) != size)
    last = np.roll(first, -1)
    distance, start, end = distance[first], start[first], start[last] + size
    # Sums modulo the prime can be zero by chance.
    real = hashes.of(start, end) == hashes.of(start + distance, np.minimum(end + distance, n))
    distance, start, end = distance[real], start[real], end[real]
    start = start - _reach(hashes, start, distance, np.minimum(start, size), -1)
    end = end + _reach(hashes, end, distance, np.minimum(n - end - distance, size), 1)
    length = end - start + distance
    runs = np.stack([start, length, distance], axis=1)
    return np.unique(runs[length >= np.maximum(MIN_WORDS, MIN_REPEATS * distance)], axis=0)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each whole text's runs, and the text with every run cut to its first period.

    A run is a stretch of words with smallest period q and at least 4 q words, but
    no fewer than 6, which neither neighbouring word continues. Words are parted by
    ASCII white space. One row for each row of ``docs``, repeated ones too: doc_id,
    runs (start, length and period in words, by start and period) and collapsed, the
    words that stay joined by one space. A null or empty text has no runs and
    stays empty. Words are compared by number and, over long stretches, by 64-bit hashes.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2_000_000):
            texts = [raw.split() for raw in batch.column("text").cast(pa.binary()).to_pylist()]
            sizes = np.array([len(words) for words in texts])
            begins = np.cumsum(sizes + 1) - sizes - 1
            flat = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode()
            numbers = len(flat.dictionary) + np.arange(sizes.sum() + len(sizes))
            numbers[ranges(begins, sizes)] = flat.indices.to_numpy()
            runs = find_runs(numbers, int(sizes.max()))
            text = np.searchsorted(begins, runs[:, 0], "right") - 1
            gone = covered(runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1], len(numbers))
            for i in np.unique(text).tolist():
                stay = ~gone[begins[i] : begins[i] + sizes[i]]
                texts[i] = [word for word, kept in zip(texts[i], stay.tolist()) if kept]
            fields = [pa.array(np.ascontiguousarray(c)) for c in (runs[:, 0] - begins[text], runs[:, 1], runs[:, 2])]
            edges = np.searchsorted(text, np.arange(len(texts) + 1))
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            collapsed = pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, collapsed], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select("doc_id", body().alias("text")).mapInArrow(collapse, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text.

    The longest run is the first of equal length, then that of the smallest period;
    its columns are null if there is none. exponent_milli is its length in
    thousandths of its period. ``runs_sha256`` covers a line start,length,period for each run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Near duplicates by SimHash with deletion-variant signatures.

Documents are linked if their 64-bit fingerprints differ in at most two bits.
Cut into halves, two such fingerprints have a half that differs in at most one
bit. Each half is therefore indexed once for every bit left out of it: an
equality of such variants finds all candidates, and the whole fingerprints
confirm them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.arrays import covered, slices as runs
from pricelab.llm.common import body, materialize
from pricelab.llm.components import connected_components

SHINGLE_WORDS, SEED = 3, 42
HALF, DISTANCE = 32, 2
# Fingerprints that share a variant are compared with this many neighbours.
# Those in a longer row are linked through their one-bit changes instead.
COMPARED = 32
# Tells rows apart, also where doc_id is null or repeated; equal rows share it.
ROW_KEY = ("doc_id", "text")


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text over its lower-case word shingles, repeats included."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    last = ends[min(words, len(found)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, map(slice, first, last)), repeat(SEED)), np.uint64, len(last))
    ones = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, a key of the row and the fingerprint of each whole text, as a signed 64-bit integer."""

    names = ["doc_id", "row_key", "print"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text"):
            found = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(found.view(np.int64))], names)

    ready = docs.select("doc_id", F.xxhash64(*ROW_KEY).alias("row_key"), body().alias("text"))
    return ready.mapInArrow(hashed, ready.select("doc_id", "row_key", F.col("row_key").alias("print")).schema)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by variant, and with null for b the fingerprints
    whose variant has over COMPARED rows.

    Reads the rows once and holds one batch and the last COMPARED rows before it."""
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        new = len(keys)
        keys = np.concatenate([keys, batch.column("variant").to_numpy()])
        prints = np.concatenate([prints, batch.column("print").to_numpy()])
        long = np.flatnonzero(keys[COMPARED:] == keys[:-COMPARED])
        crowded = covered(long, long + COMPARED + 1, len(keys))
        left, right = [], []
        for far in range(1, COMPARED):
            i = np.flatnonzero(keys[far:] == keys[:-far])
            if not len(i):
                break
            i = i[(i + far >= new) & ~crowded[i]]  # pairs without a new row were compared before
            close = np.bitwise_count((prints[i] ^ prints[i + far]).view(np.uint64)) <= DISTANCE
            left.append(prints[i[close]])
            right.append(prints[i[close] + far])
        many = np.unique(prints[crowded])
        a = np.concatenate([many, *left])
        b = np.concatenate([many, *right])
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, mask=np.arange(len(b)) < len(many))], ["a", "b"])
        keys, prints = keys[-COMPARED:], prints[-COMPARED:]


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within DISTANCE bits of each other.

    ``prints`` has one row for each distinct fingerprint. Copies of a text share
    theirs, so they never meet here.
    """
    half = [F.col("print").bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned("print", HALF)]
    variants = [half[h].bitwiseAND(F.lit(~(1 << i))) + F.lit((h * HALF + i) << HALF) for h in (0, 1) for i in range(HALF)]
    indexed = prints.select(F.explode(F.array(*variants)).alias("variant"), "print")
    rows = indexed.repartition("variant").sortWithinPartitions("variant", "print")
    found = materialize(rows.mapInArrow(_compare, "a bigint, b bigint").distinct(), "near-links")

    # Two fingerprints within two bits both lie within one bit of a third number.
    # At most 65 fingerprints are that close to one number, however many there are.
    crowded = found.where("b is null").select(F.col("a").alias("print"))
    changes = [F.col("print").bitwiseXOR(F.lit(c if c < 1 << 63 else c - (1 << 64))) for c in (0, *(1 << i for i in range(64)))]
    near = crowded.select(F.explode(F.array(*changes)).alias("change"), "print").groupBy("change").agg(F.collect_list("print").alias("all"))
    stars = near.where(F.size("all") > 1).select(F.explode("all").alias("a"), F.array_min("all").alias("b"))
    return found.where("b is not null").unionByName(stars)


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The group of near duplicates of every document, one row for each row of ``docs``.

    Groups hold all documents that a chain of links joins. A null or empty text
    has fingerprint 0 and is linked like any other. Returns doc_id, fingerprint
    (16 hexadecimal digits), component_id (the smallest doc_id of the group, null
    only if none has one) and kept (true for one row, or equal rows, of a group).
    """
    prints = materialize(fingerprints(docs, words), "fingerprints")
    groups = connected_components(near_links(prints.select("print").distinct()))
    member = prints.join(groups.withColumnRenamed("node", "print"), "print", "left")
    member = member.withColumn("component", F.coalesce("component", "print"))
    first = member.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row_key") == F.col("first.row_key"))
    digits = F.lpad(F.lower(F.hex("print")), 16, "0")
    return member.join(first, "component").select(
        "doc_id", digits.alias("fingerprint"), F.col("first.doc_id").alias("component_id"), stays.alias("kept"), "row_key"
    )


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged."""
    # Hashes of different documents may clash; together with the id they don't.
    kept = near_groups(docs, words).where("kept").select(F.struct("doc_id", "row_key").alias("_key")).distinct()
    own = F.struct("doc_id", F.xxhash64(*ROW_KEY).alias("row_key"))
    return docs.withColumn("_key", own).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)

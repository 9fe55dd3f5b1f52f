"""Mix sources to target weights by pivotal dependent rounding.

A source that should give r times its own size takes every document floor(r)
times; what is left of r is a probability of one more copy. Pairs of documents
then exchange probability, weighted by size, until one of them is settled at 0
or 1. The longest come first, and one without a partner of its size is paired with
all shorter ones together. The words taken from a source thus stay what they should
be, but for the one document that remains, mostly a short one. Groups of documents are settled side by side, and
their remainders meet in ever fewer groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.common import materialize, word_count
from pricelab.operators.frames import consecutive_index

MAX_REPEATS = 3
GROUP_ROWS = 2_000  # documents settled together


def with_targets(sources: DataFrame, most: float = MAX_REPEATS) -> DataFrame:
    """Share the sum of ``source_size`` by ``weight``, no part above ``most`` times its size.

    What a full source can't take is shared among the others by weight again, until
    none is above. Every pass adds up the sources where they lie. Adds ``target``.
    """
    level = 0.0  # words for each unit of weight
    full = F.lit(most) * F.col("source_size") <= F.lit(level) * F.col("weight")
    before = None
    while True:
        left = F.sum(F.col("source_size") - F.when(full, most * F.col("source_size")).otherwise(0.0))
        now = sources.agg(left.alias("left"), F.sum(F.when(~full, F.col("weight"))).alias("open"), F.count_if(full).alias("full")).first()
        if not now.open or now.full == before:
            break
        level, before = now.left / now.open, now.full
        full = F.lit(most) * F.col("source_size") <= F.lit(level) * F.col("weight")
    return sources.withColumn("target", F.least(F.lit(most) * F.col("source_size"), F.lit(level) * F.col("weight")).cast("double"))


def _snapped(chance: float) -> float:
    return 0.0 if chance < 1e-9 else 1.0 if chance > 1 - 1e-9 else chance


def _exchange(a: float, p: float, b: float, q: float, draw: float) -> tuple[float, float]:
    """Chances of two sides of sizes a and b after moving mass at random until one is 0 or 1."""
    up, down = min(a * (1 - p), b * q), min(a * p, b * (1 - q))  # what the first can take and give
    move = up if draw * (up + down) < down else -down
    return _snapped(p + move / a), _snapped(q - move / b)


def settle_alike(size: np.ndarray, chance: float, draws: np.ndarray) -> np.ndarray:
    """``settle`` for documents of falling sizes that all have the same chance.

    The open document exchanges chances with the next one. If that is less than half as long,
    it does so with all the shorter ones together, which then still have one chance in
    common. So a long document is settled as long as there are words to make up for it.
    """
    result, rest = np.zeros(len(size)), float(size.sum())
    held, p = -1, 0.0
    for i, (b, draw) in enumerate(zip(size.tolist(), draws.tolist())):
        if held >= 0 and 2 * b < size[held]:
            result[held], chance = _exchange(float(size[held]), p, rest, chance, draw)
            if 0 < result[held] < 1:
                result[i:] = chance
                return result
            held, draw = -1, (draw * 1e6) % 1
        rest -= b
        if held < 0:
            held, p = i, chance
        else:
            result[held], own = _exchange(float(size[held]), p, b, chance, draw)
            if 0 < result[held] < 1:
                result[i], p = own, float(result[held])
            else:
                held, p = i, own
        if not 0 < p < 1:
            result[held], held = p, -1
    if held >= 0:
        result[held] = p
    return result


def settle(size: np.ndarray, chance: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Settle all chances but one at 0 or 1, keeping their sum weighted by size.

    Each chance keeps its value on average. Documents of size 0 are left out.
    Sizes have to fall, for the open document to be a short one.
    """
    open_ = (size > 0) & (chance > 0) & (chance < 1)
    if open_.any() and np.ptp(chance[open_]) == 0:
        settled = np.round(chance)
        settled[open_] = settle_alike(size[open_], float(chance[open_][0]), draws[open_])
        return settled
    chance, size, held = chance.tolist(), size.tolist(), -1
    for i, draw in enumerate(draws.tolist()):
        if size[i] == 0 or not 0 < chance[i] < 1:
            chance[i] = float(round(chance[i]))
            continue
        if held < 0:
            held = i
            continue
        chance[held], chance[i] = _exchange(size[held], chance[held], size[i], chance[i], draw)
        held = next((k for k in (held, i) if 0 < chance[k] < 1), -1)
    return np.array(chance)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    The sources, by code point and null last, weigh ``weights`` in turn and share
    the corpus's total number of words, at most MAX_REPEATS times what each has.
    Draws come from a hash of the document, so a rerun takes the same. A null text
    has no words; documents without words are never taken. Rows that repeat a
    document count on their own. An empty table gives no rows.

    Returns doc_id, source, size, source_size, target, copies and taken (words).
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = materialize(docs.select("doc_id", "source", word_count().alias("size"), order.alias("draw")), "sizes")
    sources = rows.groupBy(F.col("source").alias("_source")).agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    ranked = consecutive_index(sources, [F.col("_source").asc_nulls_last()], "source_no", start=0)
    weight = F.get(F.lit([float(w) for w in weights]), (F.col("source_no") % len(weights)).cast("int"))
    sources = materialize(ranked.withColumn("weight", weight), "sources")
    largest = sources.agg(F.max("n")).first()[0] or 1
    # The planner broadcasts the sources only if they are few, by the size of their files.
    rows = rows.join(with_targets(sources).drop("n", "weight"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("whole", F.when(F.col("size") > 0, F.floor(rate)).otherwise(0)).withColumn("chance", F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0))

    def rounded(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("draw", "ascending"), ("doc_id", "ascending")])
        # The order came from one use of the hash; the draws need bits of another.
        rng = np.random.default_rng([seed, key[0].as_py(), key[1].as_py(), len(group)])
        chance = settle(group["size"].to_numpy(), group["chance"].to_numpy(), rng.random(len(group)))
        return group.set_column(group.schema.get_field_index("chance"), "chance", pa.array(chance))

    groups = math.ceil(largest / GROUP_ROWS)
    left, settled = rows, []
    while True:
        dealt = left.withColumn("part", F.pmod("draw", F.lit(groups)))
        done = materialize(dealt.groupBy("source_no", "part").applyInArrow(rounded, dealt.schema).drop("part"), "settled")
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.where(~open_))
        left = done.where(open_)
        if groups == 1:
            break
        groups = math.ceil(groups / GROUP_ROWS)
    # At most one document of each source is still open; its own draw decides.
    last = F.pmod(F.xxhash64("draw"), F.lit(1_000_000)) / 1e6 < F.col("chance")
    result = left.withColumn("chance", last.cast("double"))
    for part in settled:
        result = result.unionByName(part)
    copies = (F.col("whole") + F.col("chance")).cast("int")
    return result.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("bigint").alias("taken"), "draw")


def take_mix(docs: DataFrame, seed: int = 11) -> DataFrame:
    """``docs`` with each document as often as the mix takes it, columns unchanged.

    Repeated rows are equal in every count, so they share one decision."""
    counts = mix_sources(docs, seed=seed).where("copies > 0").groupBy(F.col("draw").alias("_draw"), F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    own = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    taken = docs.join(counts, (own == F.col("_draw")) & docs["doc_id"].eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)

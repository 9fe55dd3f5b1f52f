"""Even shards that keep linked documents together: balanced label propagation.

Every document starts in a shard drawn from its id. Linked documents then move
to the shard that most of their group is in. All of a group see the same votes,
so one round unites it. Larger groups choose first; those that their shard has
no room for go to another one that has. Documents without links fill up what is
left, so that shards differ by one row at most.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.common import body, materialize

SHARDS = 8
LARGE_SHARE = 1000  # a group with more than this fraction of all rows is large


def _numbered(df: DataFrame, name: str, *order: str) -> DataFrame:
    """Number all rows from 0 in ``order``, with no task holding more than its range.

    The rows are written sorted, with the number that each has in its task; what
    the tasks before it hold is added from one count for each task."""
    spark = df.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    rows = materialize(rows, "numbered").withColumn("_task", F.shiftright("_id", 33))
    counts = rows.groupBy("_task").count().orderBy("_task").collect()
    before = np.cumsum([0, *(c["count"] for c in counts)]).tolist()
    offsets = spark.createDataFrame([(c._task, n) for c, n in zip(counts, before)], "_task bigint, _before bigint")
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before")
    return rows.join(F.broadcast(offsets), "_task").withColumn(name, place).drop("_task", "_id", "_before")


def _pick(values: list, index: Column) -> Column:
    """The value of a short list at an index column."""
    return F.element_at(F.array(*[F.lit(int(v)).cast("bigint") for v in values]), (index + 1).cast("int"))


def _plan(classes: list[tuple[int, int, int, int]], quota: np.ndarray) -> tuple[list, list]:
    """Where groups go, given (size, wished shard, first place, count) of those that are alike.

    Returns ranges of places with the shard that takes them whole, as (size, first,
    end, shard), and the groups to split, as (size, place, [(shard, rows), ...])."""
    room, whole, split, late = quota.copy(), [], [], []

    def tightest(size: int) -> int:
        return int(np.where(room >= size, room, quota.max() + 1).argmin())

    def parts(size: int, fit: bool) -> list[tuple[int, int]]:
        found = []
        while size:
            shard = tightest(size) if fit and size <= room.max() else int(room.argmax())
            rows = min(size, int(room[shard]))
            room[shard] -= rows
            size -= rows
            found.append((shard, rows))
        return found

    for size, alike in groupby(sorted(classes, reverse=True), lambda c: c[0]):
        refused = []
        for _, wish, first, count in alike:
            if size > quota.max():
                split += [(size, place, parts(size, True)) for place in range(first, first + count)]
                continue
            stay = min(count, int(room[wish]) // size)
            room[wish] -= stay * size
            whole.append((size, first, first + stay, wish))
            refused.append((first + stay, count - stay))
        for first, count in refused:
            while count and size <= room.max():
                shard = tightest(size)
                taken = min(count, int(room[shard]) // size)
                room[shard] -= taken * size
                whole.append((size, first, first + taken, shard))
                first, count = first + taken, count - taken
            late += [(size, place) for place in range(first, first + count)]
    split += [(size, place, parts(size, False)) for size, place in late]
    return [w for w in whole if w[1] < w[2]], split


def assign_shards(members: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``members`` with shard (0 to ``shards`` - 1) and slot (0, 1, ... in each shard).

    Rows that share ``link`` are linked; null links nothing. ``key`` is an integer
    that spreads rows evenly. Shards differ by one row at most. A group larger than
    a shard is split over as few as hold it. Of all others, fewer than ``shards``
    groups are split: those that no shard has room for once larger ones are placed.
    An empty table gives no rows.
    """
    spark, total = members.sparkSession, members.count()
    quota = np.array([total // shards + (s < total % shards) for s in range(shards)])
    drawn = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")
    votes = members.where("link is not null").groupBy("link", drawn.alias("wish")).agg(F.count("*").alias("n"))
    groups = votes.groupBy("link").agg(F.sum("n").alias("n"), F.max_by("wish", F.struct("n", -F.col("wish"))).alias("wish")).where("n > 1")
    groups = _numbered(groups, "place", "n", "wish", "link")
    alike = groups.groupBy("n", "wish").agg(F.min("place").alias("first"), F.count("*").alias("groups")).collect()
    whole, split = _plan([tuple(r) for r in alike], quota)

    # Groups to split count as shards below 0 for now, rows without links as one above all.
    ranges = whole + [(n, place, place + 1, i - len(split)) for i, (n, place, _) in enumerate(split)]
    ranges = spark.createDataFrame(ranges, "n bigint, _first bigint, _end bigint, shard int")
    inside = (groups.n == ranges.n) & (groups.place >= ranges._first) & (groups.place < ranges._end)
    chosen = materialize(groups.join(F.broadcast(ranges), inside).select("link", groups.n, "shard"), "groups")
    # Large groups are few; sent to all tasks, they don't gather their rows in one.
    is_large = F.col("n") * LARGE_SHARE > total
    large, small = (F.broadcast(chosen.where(is_large).drop("n")), chosen.where(~is_large).drop("n"))
    others = members.where("link is not null").join(large, "link", "left_anti").join(small, "link", "left")
    rows = members.join(large, "link").unionByName(others).unionByName(members.where("link is null").withColumn("shard", F.lit(None).cast("int")))
    rows = materialize(rows.withColumn("shard", F.coalesce("shard", F.lit(shards))), "wishes")

    # Split groups take their parts in order; rows without links fill up what is left.
    parts = [part for _, _, own in split for part in own]
    used = np.zeros(shards, np.int64)
    for shard, count in [*parts, *((s, n * (end - first)) for n, first, end, s in whole)]:
        used[shard] += count
    parts += enumerate((quota - used).tolist())
    is_placed = F.col("shard").between(0, shards - 1)
    filler = _numbered(rows.where(~is_placed), "place", "shard", "link", "key")
    ends = np.cumsum([count for _, count in parts])[:-1]
    part = sum(((F.col("place") >= int(e)).cast("int") for e in ends), F.lit(0))
    filler = filler.withColumn("shard", _pick([s for s, _ in parts], part).cast("int")).drop("place")

    placed = _numbered(rows.where(is_placed).unionByName(filler), "place", "shard", "link", "key")
    return placed.withColumn("slot", F.col("place") - _pick(np.cumsum(quota) - quota, F.col("shard"))).drop("place")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard for each document; equal texts are linked, and stay together where they fit.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law ("rows":
    the shards' row counts differ by one at most), shard, slot and grown_shard
    (null, as one more shard would deal the rows anew). A null text has no bytes
    and the checksum of an empty one. Repeated rows are documents of their own.
    """
    text = F.encode(body(), "UTF-8")
    members = docs.select("doc_id", (F.length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(body()).alias("link"), F.xxhash64("doc_id").alias("key"))
    result = assign_shards(materialize(members, "documents"), shards)
    return result.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("bigint"), F.lit(None).cast("int").alias("grown_shard"))

"""Small DataFrame building blocks used across operators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelab.session import checkpointed

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def asc_last(*cols: str) -> list[Column]:
    """Ascending sort keys with nulls last (pandas and PostgreSQL order)."""
    return [F.col(c).asc_nulls_last() for c in cols]


def merge_one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side, without a join.

    Each frame contributes its own columns; the union is folded by one
    global aggregate that keeps the single non-null value of each column.
    """
    columns: list[tuple[str, object]] = []
    for df in frames:
        for field in df.schema.fields:
            columns.append((field.name, field.dataType))
    parts = []
    for df in frames:
        own = set(df.columns)
        parts.append(
            df.select(
                [F.col(n) if n in own else F.lit(None).cast(t).alias(n) for n, t in columns]
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.first(n, ignorenulls=True).alias(n) for n, _ in columns])


def consecutive_index(
    df: DataFrame, order: Sequence[Column], name: str = "index", start: int = 1, partitions: int | None = None
) -> DataFrame:
    """Number rows start, start + 1, ... in a total order.

    The rows are range-partitioned and sorted, so a frequent key spreads over
    tasks by the columns behind it.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return number_in_place(df.repartitionByRange(n, *order).sortWithinPartitions(*order), name, start)


def number_in_place(df: DataFrame, name: str = "index", start: int = 1, stored: bool = False) -> DataFrame:
    """Number rows start, start + 1, ... in the order in which they lie.

    They are checkpointed with their place in their task: a second evaluation
    could split them differently. ``stored`` says that ``df`` only selects from a
    checkpoint, which needs no other one. What the tasks before a row hold is added
    from one count for each task.
    """
    ordered = _placed(df, stored)
    sizes = _task_sizes(ordered)
    before = [*accumulate(sizes, initial=start)]
    place = F.get(F.lit(before), F.col("_part").cast("int")) + F.col("_place")
    return ordered.withColumn(name, place.cast("long")).drop("_place", "_part")


def _task_sizes(placed: DataFrame) -> list[int]:
    """How many rows each task holds, by its number; one figure for each task."""
    held = {r["_part"]: r["count"] for r in placed.groupBy("_part").count().collect()}
    return [held.get(i, 0) for i in range(max(held, default=-1) + 1)]


def _placed(df: DataFrame, stored: bool = False) -> DataFrame:
    """``df`` checkpointed, with each row's task (``_part``) and place in it from 0 (``_place``)."""
    kept = df.withColumn("_mid", F.monotonically_increasing_id())
    kept = kept if stored else checkpointed(kept)
    places = {"_part": F.shiftright("_mid", _LOCAL_BITS), "_place": F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))}
    return kept.withColumns(places).drop("_mid")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``_previous``, a struct of ``values`` from the row before with the same ``keys``.

    Rows are range-partitioned by keys and order, so a long series spreads over
    tasks. Windows run within a task's rows; a task's first row takes the last
    row of the task before it, from a table of one row for each task.
    """
    by = [F.col(c) for c in (*keys, *order)]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _placed(df.repartitionByRange(n, *by).sortWithinPartitions(*by))
    own = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keys)], F.struct(*values).alias("value"))
    # The last task before each one that holds any rows; itself for the first.
    last = [*accumulate((i if n else 0 for i, n in enumerate(_task_sizes(rows))), max, initial=0)]
    ends = rows.groupBy(F.col("_part").alias("_from")).agg(F.max_by(own, "_place").alias("_carry"))
    carried = F.broadcast(ends), F.get(F.lit(last), F.col("_part").cast("int")) == F.col("_from")
    before = F.lag(own).over(Window.partitionBy("_part").orderBy("_place"))
    rows = rows.withColumn("_before", before).join(*carried, "left")
    first = F.when(F.col("_part") > F.col("_from"), F.col("_carry"))
    rows = rows.withColumn("_before", F.when(F.col("_place") == 0, first).otherwise(F.col("_before")))
    same = F.lit(True)
    for i, c in enumerate(keys):
        same = same & F.col(f"_before.k{i}").eqNullSafe(F.col(c))
    previous = F.when(same, F.col("_before.value")).alias("_previous")
    return rows.select(*df.columns, previous)

"""Loading clean rows: reject rows that break the stored table's limits and
number the rest with consecutive ids in canonical load order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.functions.scalar import time_literal
from pricelab.operators.frames import asc_last, consecutive_index, number_in_place
from pricelab.schema import LENGTH_LIMITS, PRICE_COLUMNS, PRICE_SCHEMA
from pricelab.session import checkpointed

LOAD_ORDER = ("category", "commodity", "date", "seq")

# Reference SQL (DuckDB) for ids of clean rows after the stored table's
# largest id, with load time 2026-04-15 06:00; {clean} is the clean-rows query.
ASSIGN_IDS_SQL = """
SELECT seq,
  (SELECT coalesce(max(id), 0) FROM price_history)
    + row_number() OVER (ORDER BY category NULLS LAST, commodity NULLS LAST, date NULLS LAST, seq NULLS LAST) AS id,
  TIMESTAMP '2026-04-15 06:00:00' AS created_at
FROM ({clean}) c
"""


def reject_reason() -> Column:
    """Why a clean row cannot be stored, or null when it can."""
    reasons = [
        (F.col("date").isNull(), "null date"),
        (F.col("commodity").isNull(), "null commodity"),
        (F.col("category").isNull(), "null category"),
        (F.col("price").isNull(), "null price"),
    ]
    for column, limit in LENGTH_LIMITS.items():
        reasons.append((F.char_length(column) > limit, f"{column} longer than {limit}"))
    out = None
    for cond, text in reversed(reasons):
        out = F.when(cond, F.lit(text)).otherwise(out if out is not None else F.lit(None).cast("string"))
    return out


def split_rejects(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a ``reason`` column)."""
    tagged = batch.withColumn("reason", reject_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def assign_ids(clean: DataFrame, first_id: Column | int, load_time: datetime, in_order: bool = False) -> DataFrame:
    """Consecutive ids from ``first_id`` in order category, commodity, date,
    seq (nulls last), plus the load time. ``first_id`` may be a scalar
    subquery column such as the stored table's max id plus one. ``in_order`` says
    that ``clean`` selects from a checkpoint whose rows already lie in that order."""
    order = asc_last(*[c for c in ("category", "commodity", "date", "seq") if c in clean.columns])
    if in_order:
        numbered = number_in_place(clean, name="_k", start=0, stored=True)
    else:
        numbered = consecutive_index(clean, order, name="_k", start=0)
    start = first_id if isinstance(first_id, Column) else F.lit(int(first_id))
    return numbered.withColumn("id", (F.col("_k") + start).cast("long")).withColumn(
        "created_at", time_literal(load_time)
    ).drop("_k")


# Reference SQL (DuckDB) for the stored table after merging the clean batch at
# load time 2026-04-15 06:00; {clean} is the clean-rows query.
MERGE_PRICES_SQL = """
WITH batch AS (
  SELECT DISTINCT ON (date, commodity) * FROM ({clean}) c
  WHERE commodity IS NOT NULL AND category IS NOT NULL AND length(commodity) <= 50 AND length(category) <= 50
    AND coalesce(length(unit), 0) <= 20 AND coalesce(length(source), 0) <= 500
  ORDER BY date, commodity, seq),
stored AS (SELECT DISTINCT ON (date, commodity) * FROM price_history ORDER BY date, commodity, id DESC),
fresh AS (
  SELECT (SELECT coalesce(max(id), 0) FROM price_history) + row_number() OVER (ORDER BY category, commodity, date) AS id, b.*
  FROM batch b ANTI JOIN stored s ON s.date = b.date AND s.commodity = b.commodity)
SELECT s.* FROM stored s ANTI JOIN batch b ON s.date = b.date AND s.commodity = b.commodity
UNION ALL
SELECT n.id, n.date, n.year, n.month, n.commodity, n.category, n.unit, n.price, n.source, n.scraped_at,
  TIMESTAMP '2026-04-15 06:00:00'
FROM (SELECT s.id, b.* FROM batch b JOIN stored s ON s.date = b.date AND s.commodity = b.commodity
      UNION ALL SELECT * FROM fresh) n
"""


def merge_rows(stored: DataFrame, accepted: DataFrame, load_time: datetime) -> tuple[DataFrame, dict[str, int]]:
    """One row per date and commodity of the stored rows and an accepted batch,
    and the numbers of new, updated and removed (repeated) rows.

    The batch's row with the lowest ``seq`` wins and takes the id of the stored
    one, or the next free id. Of repeated stored rows the highest id counts.
    Both sides meet in one grouped pass, which shrinks hot keys before the
    shuffle; its result is checkpointed, as it is read several times.
    """
    keys, values = ["date", "commodity"], [c for c in PRICE_COLUMNS if c not in ("id", "date", "commodity", "created_at")]
    old = F.struct("id", *values, "created_at")
    new = F.struct("seq", *values)
    old_type, new_type = stored.select(old.alias("s")).schema["s"].dataType, accepted.select(new.alias("s")).schema["s"].dataType
    both = stored.select(*keys, old.alias("_old"), F.lit(None).cast(new_type).alias("_new")).unionByName(
        accepted.select(*keys, F.lit(None).cast(old_type).alias("_old"), new.alias("_new"))
    )
    merged = checkpointed(
        both.groupBy(*keys).agg(F.max("_old").alias("_old"), F.min("_new").alias("_new"), F.count("_old").alias("_n"))
    )
    is_old, is_new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    figures = merged.agg(
        F.count_if(~is_old).alias("new"),
        F.count_if(is_old & is_new).alias("updated"),
        F.coalesce(F.sum(F.greatest(F.col("_n") - 1, F.lit(0))), F.lit(0)).alias("removed"),
        F.coalesce(F.max("_old.id"), F.lit(0)).alias("last_id"),
    ).first().asDict()
    last_id = figures.pop("last_id")
    picked = [F.when(is_new, F.col(f"_new.{c}")).otherwise(F.col(f"_old.{c}")).alias(c) for c in values]
    loaded = F.when(is_new, time_literal(load_time)).otherwise(F.col("_old.created_at")).alias("created_at")
    known = merged.where(is_old).select(F.col("_old.id").alias("id"), *keys, *picked, loaded)
    fresh = assign_ids(merged.where(~is_old).select(*keys, "_new.*").drop("seq"), last_id + 1, load_time)
    return stored_rows(known).unionByName(stored_rows(fresh)), figures


def next_id(stored: DataFrame) -> Column:
    """The stored table's greatest id plus one (1 when empty), as a scalar subquery."""
    return stored.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long") + 1).scalar()


def stored_rows(with_ids: DataFrame) -> DataFrame:
    """The stored table's columns, in order; missing clean columns are null."""
    present = set(with_ids.columns)
    cols = []
    for c in PRICE_COLUMNS:
        if c in present:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(PRICE_SCHEMA[c].dataType).alias(c))
    return with_ids.select(cols)


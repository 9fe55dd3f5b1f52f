"""Stored tables: the price table and the run log, as catalog tables over
Parquet folders.

Replacing the price table writes the new rows to a fresh folder and then
points the table at it in one catalog update, so readers see either the
whole old table or the whole new one. This assumes one writer at a time.
Dropping a table removes its catalog entry only; data folders are kept.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators.loading import assign_ids, merge_rows, next_id, split_rejects, stored_rows
from pricelab.operators.upkeep import repair_rows
from pricelab.schema import PRICE_SCHEMA, RUN_SCHEMA
from pricelab.session import checkpointed
from pricelab.sources.versions import latest_version, publish

log = logging.getLogger(__name__)

# Reference SQL (DuckDB) for the table after replacing it with the clean
# batch at load time 2026-04-15 06:00; {clean} is the clean-rows query.
REPLACE_PRICES_SQL = """
SELECT row_number() OVER (ORDER BY category NULLS LAST, commodity NULLS LAST, date NULLS LAST, seq NULLS LAST) AS id,
  date, year, month, commodity, category, unit, price, source, scraped_at,
  TIMESTAMP '2026-04-15 06:00:00' AS created_at
FROM ({clean}) c
WHERE date IS NOT NULL AND commodity IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
  AND length(commodity) <= 50 AND length(category) <= 50 AND coalesce(length(unit), 0) <= 20
  AND coalesce(length(source), 0) <= 500
"""

# Reference SQL (DuckDB) for the stored price table as registered and scanned.
PRICE_TABLE_SQL = "SELECT * FROM price_history"


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_table(spark: SparkSession, name: str, location: str, schema) -> None:
    """Create an external Parquet table if it does not exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def create_tables(spark: SparkSession, prices: str, prices_location: str, runs: str, runs_location: str) -> None:
    """Create the price table and the run log if absent; existing ones are untouched."""
    create_table(spark, prices, prices_location, PRICE_SCHEMA)
    create_table(spark, runs, runs_location, RUN_SCHEMA)


def scan_prices(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def drop_tables(spark: SparkSession, *names: str) -> None:
    """Drop catalog entries; a missing table is not an error."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else ""


@dataclass
class LoadResult:
    """Outcome of a load: stored rows, rejects and counts."""

    ok: bool
    rows: DataFrame
    rejects: DataFrame
    counts: dict = field(default_factory=dict)
    message: str = ""


def append_prices(spark: SparkSession, batch: DataFrame, table: str, load_time: datetime) -> LoadResult:
    """Append accepted clean rows with ids after the table's largest id.

    Nothing is deduplicated against the table, so loading a batch twice
    doubles it. The new rows are checkpointed once, so the returned rows,
    the append and the counts all see the same ids.
    """
    stored = spark.table(table)
    accepted, rejects = split_rejects(batch)
    first = spark.range(1).select(next_id(stored).alias("v")).first()["v"]
    rows = checkpointed(stored_rows(assign_ids(accepted, int(first), load_time)))
    before = stored.count()
    inserted = rows.count()
    rows.write.insertInto(table)
    spark.catalog.refreshTable(table)
    after = spark.table(table).count()
    counts = {"before": before, "inserted": inserted, "after": after}
    log.info("append %s: %s", table, counts)
    return LoadResult(True, rows, rejects, counts)


def _replace(spark: SparkSession, rows: DataFrame, table: str, versions_folder: str) -> DataFrame:
    """Commit ``rows`` as the newest version in the folder, then point the table at it."""

    def write(target: str) -> None:
        rows.write.parquet(target)
        if spark.read.schema(PRICE_SCHEMA).parquet(target).isEmpty():
            raise ValueError("no accepted rows")

    target = publish(spark, versions_folder, write)
    _point_at(spark, table, target)
    return spark.read.schema(PRICE_SCHEMA).parquet(target)


def replace_prices(
    spark: SparkSession, batch: DataFrame, table: str, load_time: datetime, versions_folder: str, in_order: bool = False
) -> LoadResult:
    """Replace the whole table with accepted clean rows, ids from 1.

    The rows go to a new folder under ``versions_folder``; the table is
    pointed at it only after the write succeeded. An empty batch, a batch
    whose rows are all rejected, or a failed write leaves the table as it was.
    ``in_order`` is as for ``assign_ids``.
    """
    accepted, rejects = split_rejects(batch)
    old = spark.table(table)
    try:
        new = _replace(spark, stored_rows(assign_ids(accepted, 1, load_time, in_order)), table, versions_folder)
    except Exception as exc:  # the old table stays in place
        log.error("replace %s failed: %s", table, exc)
        return LoadResult(False, old, rejects, {}, str(exc))
    return LoadResult(True, new, rejects, {"stored": new.count()})


def merge_prices(
    spark: SparkSession, batch: DataFrame, table: str, load_time: datetime, versions_folder: str
) -> LoadResult:
    """Merge accepted clean rows into the table: revised dates update, new ones
    join, the rest stays, repeated rows go (see ``merge_rows``). The table is
    replaced in one step, or left as it was if anything fails."""
    accepted, rejects = split_rejects(batch)
    old = spark.table(table)
    try:
        rows, counts = merge_rows(old, accepted, load_time)
        new = _replace(spark, rows, table, versions_folder)
    except Exception as exc:  # the old table stays in place
        log.error("merge into %s failed: %s", table, exc)
        return LoadResult(False, old, rejects, {}, str(exc))
    log.info("merge into %s: %s", table, counts)
    return LoadResult(True, new, rejects, counts)


def repair_prices(spark: SparkSession, catalog: DataFrame, table: str, versions_folder: str) -> tuple[DataFrame, dict[str, int]]:
    """Repair the table in place (see ``repair_rows``), in one step.

    Returns the new rows and the numbers of rows removed, renamed and filled. If anything
    fails, the table stays as it was and the error is raised."""
    repaired = checkpointed(repair_rows(spark.table(table), catalog))
    counted = [F.sum("removed"), F.count_if("renamed"), F.count_if("filled")]
    figures = repaired.agg(*counted).first()
    counts = {name: n or 0 for name, n in zip(("removed", "renamed", "filled"), figures)}
    new = _replace(spark, repaired.drop("removed", "renamed", "filled"), table, versions_folder)
    log.info("repair of %s: %s", table, counts)
    return new, counts


def open_prices(spark: SparkSession, table: str, versions_folder: str) -> DataFrame:
    """The price table kept in ``versions_folder``, registered as ``table``.

    A new process finds in it what earlier ones loaded; it is empty before the
    first load."""
    location = latest_version(spark, versions_folder) or f"{versions_folder.rstrip('/')}/empty"
    if spark.catalog.tableExists(table):
        _point_at(spark, table, location)
    else:
        create_table(spark, table, location, PRICE_SCHEMA)
    return spark.table(table)


def _point_at(spark: SparkSession, table: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def publish_table(spark: SparkSession, df: DataFrame, table: str, versions_folder: str) -> str:
    """Write ``df`` to a new folder and point ``table`` at it (creating the
    table if absent). Returns the new folder. On failure the table is untouched."""
    target = publish(spark, versions_folder, lambda path: df.write.parquet(path))
    if spark.catalog.tableExists(table):
        _point_at(spark, table, target)
    else:
        create_table(spark, table, target, df.schema)
    return target

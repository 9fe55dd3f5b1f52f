"""Upkeep of the stored tables: repair the price table, compact the raw one,
and check clean prices against the pages they came from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.functions.scalar import DEFAULT_DATE_FORMATS, parse_date
from pricelab.schema import PRICE_COLUMNS

CONTENT = ["date", "commodity", "price", "unit", "category", "source"]

# Reference SQL (DuckDB) for the functions below.
REPAIR_HISTORY_SQL = """
WITH named AS (SELECT *, coalesce(nullif(trim(commodity, '_'), ''), commodity) AS name FROM price_history),
kept AS (SELECT DISTINCT ON (date, name) * FROM named ORDER BY date, name, id DESC),
known AS (SELECT DISTINCT ON (commodity) * FROM price_sources ORDER BY commodity, position, source_id)
SELECT k.id, k.date, CAST(year(k.date) AS INTEGER) AS year, CAST(month(k.date) AS INTEGER) AS month, k.name AS commodity,
  coalesce(k.category, s.category) AS category, coalesce(k.unit, s.unit) AS unit, k.price, k.source, k.scraped_at, k.created_at
FROM kept k LEFT JOIN known s ON s.commodity = k.name
"""
COMPACT_RAW_SQL = """
SELECT min(seq) AS seq, arg_min(struct_pack(r := run_id), seq).r AS run_id, date, commodity, price, unit, category, source,
  arg_min(struct_pack(s := scraped_at), seq).s AS scraped_at, count(DISTINCT seq) AS n_seen, max(seq) AS last_seq
FROM raw_prices GROUP BY date, commodity, price, unit, category, source
"""


def true_name(commodity: str = "commodity") -> Column:
    """A commodity's name without underscores at either end; one of underscores only stays."""
    name = F.btrim(F.col(commodity), F.lit("_"))
    return F.when(name == "", F.col(commodity)).otherwise(name)


def repair_rows(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """The stored rows, one for each date and true name, with the gaps filled.

    Of repeated rows the highest id stays. Year and month are those of the date; a
    missing category or unit comes from the catalog's first source of that name. Also
    returns ``removed`` (rows that a row replaces), ``renamed`` and ``filled``.
    """
    rest = [c for c in PRICE_COLUMNS if c not in ("id", "date", "commodity")]
    named = stored.withColumn("_name", true_name())
    last = F.max(F.struct("id", "commodity", *rest)).alias("_row")
    kept = named.groupBy("date", "_name").agg(last, (F.count(F.lit(1)) - 1).alias("removed")).select("date", "_name", "removed", "_row.*")
    first = F.min(F.struct("position", "source_id", "category", "unit")).alias("_s")
    known = catalog.groupBy(F.col("commodity").alias("_known")).agg(first)
    full = kept.join(known, F.col("_name") == F.col("_known"), "left")
    new = {
        "year": F.year("date"),
        "month": F.month("date"),
        "category": F.coalesce("category", "_s.category"),
        "unit": F.coalesce("unit", "_s.unit"),
    }
    filled = F.lit(False)
    for c, value in new.items():
        filled = filled | ~F.col(c).eqNullSafe(value)
    figures = {"renamed": F.col("commodity") != F.col("_name"), "filled": filled}
    return full.withColumns(figures).withColumns({**new, "commodity": F.col("_name")}).select(*PRICE_COLUMNS, "removed", "renamed", "filled")


def compact_rows(raw: DataFrame) -> DataFrame:
    """One row for each distinct content of the raw rows: the first, with n_seen and last_seq.

    Contents are equal if the texts in CONTENT are. Lines delivered again with one
    ``seq`` count once; they are merged first, which also shrinks hot contents.
    """
    lines = raw.groupBy("seq", *CONTENT).agg(F.min(F.struct("run_id", "scraped_at")).alias("_row"))
    seen = [F.min(F.struct("seq", "_row")).alias("_first"), F.count(F.lit(1)).alias("n_seen"), F.max("seq").alias("last_seq")]
    columns = ["_first.seq", "_first._row.run_id", *CONTENT, "_first._row.scraped_at", "n_seen", "last_seq"]
    return lines.groupBy(*CONTENT).agg(*seen).select(columns)


def verify_prices(clean: DataFrame, tagged: DataFrame, tolerance: float = 0.01, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Each clean row beside the price of the same date and commodity on the newest stored page.

    ``tagged`` has the pages' rows with their catalog source. The verdict is ``agrees`` up to a
    difference of ``tolerance``, ``differs`` beyond, and ``unseen`` if no page shows the price.
    """
    shown = tagged.where(F.col("price") > 0).select(parse_date("date_text", formats).alias("_date"), F.col("commodity").alias("_name"), "scraped_at", "page_id", "row_no", "price")
    last = F.max(F.struct("scraped_at", "page_id", "row_no", "price")).alias("_page")
    pages = shown.where(F.col("_date").isNotNull()).groupBy("_date", "_name").agg(last)
    both = clean.join(pages, (F.col("date") == F.col("_date")) & (F.col("commodity") == F.col("_name")), "left")
    apart = F.round(F.abs(F.col("price") - F.col("_page.price")), 6)
    verdict = F.when(F.col("_page").isNull(), "unseen").when(apart <= tolerance, "agrees").otherwise("differs")
    return both.select("seq", "date", "commodity", "price", F.col("_page.page_id").alias("page_id"), F.col("_page.price").alias("page_price"), verdict.alias("verdict"))

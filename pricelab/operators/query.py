"""Queries over the stored price table: filters, lookups, distinct lists,
paging and report shapes. Each returns a lazy DataFrame; filters reach the
Parquet scan as pushed predicates and paging plans as a top-k."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelab.functions.scalar import iso_date, iso_timestamp, round_half_up
from pricelab.operators.frames import asc_last
from pricelab.schema import PRICE_COLUMNS

MAX_PAGE_SIZE = 500


# Reference SQL (DuckDB) for the first page of 20 rows in canonical order.
LIST_PRICES_SQL = """
SELECT * FROM price_history
ORDER BY category NULLS LAST, commodity NULLS LAST, date NULLS LAST, id NULLS LAST
LIMIT 20
"""

CATEGORIES_SQL = "SELECT DISTINCT category FROM price_history"

# Reference SQL (DuckDB) for the query entry points: equality and year
# filters with their default (absent) arguments, text search for g_ld, the
# lookup of id 1 and the first search page for gold.
FILTER_EQUAL_SQL = "SELECT * FROM price_history"
FILTER_TEXT_SQL = "SELECT * FROM price_history WHERE commodity ILIKE '%g_ld%' OR category ILIKE '%g_ld%'"
FILTER_YEAR_RANGE_SQL = "SELECT * FROM price_history"
PRICE_BY_ID_SQL = "SELECT * FROM price_history WHERE id = 1"
SEARCH_PRICES_SQL = """
SELECT * FROM price_history WHERE commodity ILIKE '%gold%' OR category ILIKE '%gold%'
ORDER BY commodity NULLS LAST, date NULLS LAST, id NULLS LAST LIMIT 20
"""
PAGINATE_SQL = """
SELECT row_number() OVER (ORDER BY date NULLS LAST, id NULLS LAST) AS position, id, date,
  count(*) OVER () AS total, CAST(ceil(count(*) OVER () / 20) AS BIGINT) AS pages
FROM price_history ORDER BY date NULLS LAST, id NULLS LAST LIMIT 20
"""
CALENDAR_PARTS_SQL = "SELECT id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM price_history"
ROUND4_SQL = "SELECT id, price, round_even(price * 10000, 0) / 10000 AS rounded FROM price_history"
ISO_TEXT_SQL = """
SELECT id, strftime(date, '%Y-%m-%d') AS date_text,
  CASE WHEN microsecond(scraped_at) % 1000000 = 0 THEN strftime(scraped_at, '%Y-%m-%dT%H:%M:%S')
       ELSE strftime(scraped_at, '%Y-%m-%dT%H:%M:%S.%f') END AS scraped_at_record,
  CASE WHEN microsecond(created_at) % 1000000 = 0 THEN strftime(created_at, '%Y-%m-%dT%H:%M:%S')
       ELSE strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f') END AS created_at_record,
  CASE WHEN microsecond(scraped_at) % 1000000 = 0 THEN strftime(scraped_at, '%Y-%m-%d %H:%M:%S')
       ELSE strftime(scraped_at, '%Y-%m-%d %H:%M:%S.%f') END AS scraped_at_file
FROM price_history
"""
SELECT_CLEAN_COLUMNS_SQL = (
    "SELECT date, year, month, commodity, category, unit, price, source, scraped_at FROM price_history"
)

SERIES_CATALOG_SQL = """
SELECT DISTINCT commodity, category, unit FROM price_history
ORDER BY category NULLS LAST, commodity NULLS LAST
"""


def _given(value) -> bool:
    return value is not None and value != ""


def filter_equal(prices: DataFrame, category=None, commodity=None, year=None, fold_case: bool = True) -> DataFrame:
    """Optional exact-equality filters, ANDed; text arguments are lower-cased
    (not trimmed) when ``fold_case``; stored values are never folded."""
    out = prices
    for column, value in (("category", category), ("commodity", commodity)):
        if _given(value):
            text = str(value).lower() if fold_case else str(value)
            out = out.where(F.col(column) == F.lit(text))
    if _given(year):
        out = out.where(F.col("year") == F.lit(int(year)))
    return out


def _like_escape(term: str) -> str:
    return term.replace("\\", "\\\\")


def filter_text(prices: DataFrame, term: str | None) -> DataFrame:
    """Rows whose commodity or category contains the term, ignoring case.
    % and _ are wildcards; a backslash is an ordinary character."""
    if term is None or not term.strip():
        return prices
    pattern = "%" + _like_escape(term.strip()) + "%"
    return prices.where(F.col("commodity").ilike(pattern) | F.col("category").ilike(pattern))


def filter_year_range(prices: DataFrame, year_min=None, year_max=None) -> DataFrame:
    """Inclusive optional bounds on the stored year; a null year fails any bound."""
    out = prices
    if _given(year_min):
        out = out.where(F.col("year") >= F.lit(int(year_min)))
    if _given(year_max):
        out = out.where(F.col("year") <= F.lit(int(year_max)))
    return out


def price_by_id(prices: DataFrame, item_id: int) -> DataFrame:
    """The row with this id, or no row."""
    return prices.where(F.col("id") == F.lit(int(item_id)))


def categories(prices: DataFrame) -> DataFrame:
    """Distinct category values, null included."""
    return prices.select("category").distinct()


def series_catalog(prices: DataFrame) -> DataFrame:
    """Distinct (commodity, category, unit), sorted by category, commodity."""
    return prices.select("commodity", "category", "unit").distinct().orderBy(*asc_last("category", "commodity", "unit"))


@dataclass
class Page:
    """One page of an ordered result with its paging figures."""

    rows: DataFrame
    meta: DataFrame  # one row: total, page, limit, pages
    page: int
    limit: int

    def figures(self) -> dict:
        row = self.meta.first()
        return row.asDict() if row else {"total": 0, "page": self.page, "limit": self.limit, "pages": 0}


def validate_paging(page: int, limit: int, max_limit: int = MAX_PAGE_SIZE) -> None:
    if int(page) < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if not 1 <= int(limit) <= max_limit:
        raise ValueError(f"limit must be between 1 and {max_limit}, got {limit}")


def paginate(ordered: DataFrame, order: list[Column], page: int = 1, limit: int = 20) -> Page:
    """Rows (page-1)*limit+1 .. page*limit of ``ordered`` sorted by ``order``
    (which must be a total order), planned as a top-k with offset."""
    validate_paging(page, limit)
    skip = (int(page) - 1) * int(limit)
    rows = ordered.orderBy(*order).offset(skip).limit(int(limit))
    total = ordered.agg(F.count(F.lit(1)).cast("long").alias("total"))
    meta = total.select(
        "total",
        F.lit(int(page)).alias("page"),
        F.lit(int(limit)).alias("limit"),
        F.ceil(F.col("total") / F.lit(int(limit))).cast("long").alias("pages"),
    )
    return Page(rows, meta, int(page), int(limit))


def numbered_page(prices: DataFrame, page: int = 1, limit: int = 20) -> DataFrame:
    """A page of price rows ordered by date, id, with 1-based position, total
    and page count on every row. The numbering window spans one page only."""
    p = paginate(prices.select("id", "date"), asc_last("date", "id"), page, limit)
    skip = (p.page - 1) * p.limit
    w = Window.orderBy(*asc_last("date", "id"))
    numbered = p.rows.withColumn("position", (F.row_number().over(w) + F.lit(skip)).cast("long"))
    total = prices.agg(F.count(F.lit(1)).cast("long")).scalar()
    return numbered.select(
        "position",
        "id",
        "date",
        total.alias("total"),
        F.ceil(total / F.lit(p.limit)).cast("long").alias("pages"),
    )


def list_prices(prices: DataFrame, page: int = 1, limit: int = 20, category=None, commodity=None, year=None) -> Page:
    """A page of stored rows in canonical order with optional filters."""
    validate_paging(page, limit)
    rows = filter_equal(prices, category=category, commodity=commodity, year=year, fold_case=True)
    return paginate(rows, asc_last("category", "commodity", "date", "id"), page, limit)


def search_prices(
    prices: DataFrame,
    query: str | None = None,
    category=None,
    commodity=None,
    year_min=None,
    year_max=None,
    page: int = 1,
    limit: int = 20,
) -> Page:
    """A page of rows matching a search term, filters and year bounds,
    ordered by commodity, date, id."""
    validate_paging(page, limit)
    rows = filter_text(prices, query)
    rows = filter_equal(rows, category=category, commodity=commodity, fold_case=True)
    rows = filter_year_range(rows, year_min, year_max)
    return paginate(rows, asc_last("commodity", "date", "id"), page, limit)


def display_rows(prices: DataFrame) -> DataFrame:
    """Report text: price with 4 decimals, source cut to 40 characters plus an
    ellipsis, nulls as empty text."""
    price4 = round_half_up(F.col("price"), 4)
    price_text = F.when(F.col("price").isNull(), F.lit("")).otherwise(F.format_string("%.4f", price4))
    source_text = F.when(F.col("source").isNull(), F.lit("")).otherwise(
        F.concat(F.substring("source", 1, 40), F.lit("…"))
    )
    def blank(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    return prices.select(
        "id",
        F.coalesce(iso_date("date"), F.lit("")).alias("date_text"),
        blank("commodity").alias("commodity"),
        blank("category").alias("category"),
        price_text.alias("price_text"),
        blank("unit").alias("unit"),
        source_text.alias("source_text"),
    )


_JSON_NULLS = {"ignoreNullFields": "false"}


def price_records(prices: DataFrame) -> DataFrame:
    """Each price row as a JSON object with ISO dates and explicit nulls."""
    fields = [
        F.col("id"),
        iso_date("date").alias("date"),
        F.col("year"),
        F.col("month"),
        F.col("commodity"),
        F.col("category"),
        F.col("unit"),
        F.col("price"),
        F.col("source"),
        iso_timestamp("scraped_at").alias("scraped_at"),
        iso_timestamp("created_at").alias("created_at"),
    ]
    return prices.select(F.lit("price").alias("kind"), "id", F.to_json(F.struct(*fields), _JSON_NULLS).alias("record"))


def run_records(runs: DataFrame) -> DataFrame:
    """Each run state as a JSON object with ISO times and explicit nulls."""
    fields = [
        F.col("run_id").alias("id"),
        F.col("status"),
        F.col("n_rows"),
        F.col("error"),
        iso_timestamp("started_at").alias("started_at"),
        iso_timestamp("finished_at").alias("finished_at"),
    ]
    return runs.select(
        F.lit("run").alias("kind"), F.col("run_id").alias("id"), F.to_json(F.struct(*fields), _JSON_NULLS).alias("record")
    )


def to_records(prices: DataFrame, run_states: DataFrame) -> DataFrame:
    """Price rows and run states as (kind, id, record) with JSON records."""
    return price_records(prices).unionByName(run_records(run_states))


def iso_text(prices: DataFrame) -> DataFrame:
    """Dates and times as ISO text; record form with T, file form with a space."""
    return prices.select(
        "id",
        iso_date("date").alias("date_text"),
        iso_timestamp("scraped_at").alias("scraped_at_record"),
        iso_timestamp("created_at").alias("created_at_record"),
        iso_timestamp("scraped_at", sep=" ").alias("scraped_at_file"),
    )


def stored_columns(df: DataFrame) -> DataFrame:
    return df.select(PRICE_COLUMNS)

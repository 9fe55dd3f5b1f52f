"""From stored pages to tagged raw price rows.

Pages under denied URL paths are skipped; the price table of each other
page is read on the executors (the only Python step of the pipeline, run
through Arrow batches); rows are tagged with their catalog entry by exact
URL and numbered in arrival order: catalog position, fetch time, page, row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.operators.frames import asc_last, consecutive_index
from pricelab.operators import html_table
from pricelab.operators.html_table import price_rows
from pricelab.schema import DEFAULT_DENY_PREFIXES, URL_PATH_PATTERN

ARRIVAL_ORDER = ("position", "scraped_at", "page_id", "row_no")

# Reference SQL (DuckDB) for pages outside the default denied path prefixes.
ALLOWED_URLS_SQL = """
SELECT page_id, url FROM (
  SELECT page_id, url, regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1) AS path
  FROM price_pages)
WHERE NOT (starts_with(path, '/stock-comparison') OR starts_with(path, '/search/') OR starts_with(path, '/series/')
  OR starts_with(path, '/test/') OR starts_with(path, '/dev/') OR starts_with(path, '/sandbox/')
  OR starts_with(path, '/pma/') OR starts_with(path, '/stats/') OR starts_with(path, '/Secure_Server/'))
"""

# The page reader travels with the task (standard library only), so the
# executors need no copy of this package.
cloudpickle.register_pickle_by_value(html_table)


def url_path(url) -> F.Column:
    """The path of a URL: after an optional scheme and //authority, up to ? or #."""
    return F.regexp_extract(url, URL_PATH_PATTERN, 1)


def allowed_urls(pages: DataFrame, deny_prefixes: Sequence[str] = tuple(DEFAULT_DENY_PREFIXES)) -> DataFrame:
    """Pages whose URL path does not start with a denied prefix (case-sensitive)."""
    path = url_path(F.col("url"))
    denied = F.lit(False)
    for prefix in deny_prefixes:
        denied = denied | path.startswith(prefix)
    return pages.where(~denied)


def _extract_schema(extra: Sequence[T.StructField]) -> T.StructType:
    return T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("row_no", T.IntegerType()),
            T.StructField("date_text", T.StringType()),
            T.StructField("price", T.DoubleType()),
            *extra,
        ]
    )


def _extract_batches(extra: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {"page_id": [], "url": [], "row_no": [], "date_text": [], "price": []}
            for name in extra:
                out[name] = []
            for rec in batch.itertuples(index=False):
                for row_no, date_text, price in price_rows(rec.html):
                    out["page_id"].append(rec.page_id)
                    out["url"].append(rec.url)
                    out["row_no"].append(row_no)
                    out["date_text"].append(date_text)
                    out["price"].append(price)
                    for name in extra:
                        out[name].append(getattr(rec, name))
            if out["page_id"]:
                yield pd.DataFrame(out)

    return run


def extract_price_rows(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(page_id, url, row_no, date_text, price) for each price row of each
    page, plus the page columns named in ``keep``."""
    extra = [pages.schema[c] for c in keep]
    cols = ["page_id", "url", "html", *keep]
    # Pages without any table (challenge pages, empty html) never reach Python.
    with_table = pages.select(cols).where(F.col("html").rlike("(?i)<table"))
    # Parsing is slow next to moving a page, and a few large files would keep most tasks idle.
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_table.repartition(tasks).mapInPandas(_extract_batches(list(keep)), _extract_schema(extra))


def attach_catalog(extracted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tag rows with their source's commodity, category, unit, position and
    URL by exact URL match; unmatched rows are dropped. Needs ``fetched_at``
    carried through extraction; it becomes ``scraped_at``."""
    cat = catalog.select(
        F.col("url").alias("_url"), "source_id", "position", "commodity", "category", "unit"
    )
    joined = extracted.join(cat, extracted["url"] == F.col("_url"))
    return joined.select(
        "page_id",
        "row_no",
        "date_text",
        "price",
        "commodity",
        "category",
        "unit",
        F.col("_url").alias("source"),
        F.col("fetched_at").alias("scraped_at"),
        "position",
        "source_id",
    )


def union_batches(tagged: DataFrame) -> DataFrame:
    """Number all tagged rows 1, 2, ... by position, fetch time, page, row."""
    return consecutive_index(tagged, asc_last("position", "scraped_at", "page_id", "row_no"), name="seq")


def tagged_rows(pages: DataFrame, catalog: DataFrame, deny_prefixes: Sequence[str] = tuple(DEFAULT_DENY_PREFIXES)) -> DataFrame:
    """Allowed pages, extracted and tagged."""
    extracted = extract_price_rows(allowed_urls(pages, deny_prefixes), keep=("fetched_at",))
    return attach_catalog(extracted, catalog)


def as_raw_records(sequenced: DataFrame, run_id: int | None = None) -> DataFrame:
    """Tagged, numbered rows in the raw-record shape the cleaner reads."""
    return sequenced.select(
        "seq",
        F.lit(run_id).cast("long").alias("run_id"),
        F.col("date_text").alias("date"),
        "commodity",
        F.col("price").cast("string").alias("price"),
        "unit",
        "category",
        "source",
        F.date_format("scraped_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("scraped_at"),
    )


@dataclass
class Coverage:
    """Per-source outcome and totals of one extraction."""

    sources: DataFrame  # source_id, commodity, position, n_rows, status
    totals: DataFrame  # one row: total_rows, sources_ok, sources_total


def source_coverage(catalog: DataFrame, tagged: DataFrame) -> Coverage:
    """Which catalog sources yielded rows; denied, missing and table-less
    pages all count as failed."""
    per_source = tagged.groupBy("source_id").agg(F.count(F.lit(1)).alias("_n"))
    sources = catalog.join(per_source, "source_id", "left").select(
        "source_id",
        "commodity",
        "position",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.when(F.coalesce(F.col("_n"), F.lit(0)) > 0, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
    )
    return Coverage(sources, coverage_totals(sources))


def coverage_totals(sources: DataFrame) -> DataFrame:
    """One row: all rows, the sources that yielded some and all sources."""
    return sources.agg(
        F.sum("n_rows").cast("long").alias("total_rows"),
        F.count_if(F.col("status") == "ok").cast("long").alias("sources_ok"),
        F.count(F.lit(1)).cast("long").alias("sources_total"),
    )

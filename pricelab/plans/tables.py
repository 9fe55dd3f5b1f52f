"""Each query run over a folder of Parquet tables (price_sources,
scrape_runs, raw_prices, price_pages, price_history), with its default
parameters. Every function takes (spark, tables_dir) and returns a
DataFrame; jobs that write files do so in a fresh folder under the
session's checkpoint root."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelab.functions import scalar as S
from pricelab.operators import analytics as A
from pricelab.operators import clean as C
from pricelab.operators import extract as X
from pricelab.operators import forecast as P
from pricelab.operators import query as Q
from pricelab.operators import runs as R
from pricelab.operators import trends as W
from pricelab.operators.loading import assign_ids as _assign_ids
from pricelab.operators.loading import next_id
from pricelab.plans import jobs as J
from pricelab.session import checkpointed, new_work_dir, read_table, table_path
from pricelab.sources import files as IO
from pricelab.sources import store as ST

# Run and load time used by the jobs below (UTC wall clock).
RUN_TIME = datetime(2026, 4, 15, 6, 0, 0)


def _prices(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "price_history")


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "raw_prices")


def _clean(spark: SparkSession, d: str) -> DataFrame:
    """Clean rows of raw_prices, written once to the checkpoint folder: the
    queries below read them in several passes."""
    return checkpointed(C.clean_prices(_raw(spark, d)))


def _distinct_seq(spark: SparkSession, d: str, cols: list[str]) -> DataFrame:
    # Rows equal in seq are copies, so one row per seq.
    return _raw(spark, d).select("seq", *cols).dropDuplicates(["seq"])


# Stored-table queries -------------------------------------------------------


def list_prices(spark: SparkSession, d: str) -> DataFrame:
    return Q.list_prices(_prices(spark, d)).rows


def search_prices(spark: SparkSession, d: str) -> DataFrame:
    return Q.search_prices(_prices(spark, d), query="gold").rows


def price_by_id(spark: SparkSession, d: str) -> DataFrame:
    return Q.price_by_id(_prices(spark, d), 1)


def series_summary(spark: SparkSession, d: str) -> DataFrame:
    return A.series_summary(_prices(spark, d))


def categories(spark: SparkSession, d: str) -> DataFrame:
    return Q.categories(_prices(spark, d))


def series_catalog(spark: SparkSession, d: str) -> DataFrame:
    return Q.series_catalog(_prices(spark, d))


def paginate(spark: SparkSession, d: str) -> DataFrame:
    return Q.numbered_page(_prices(spark, d), page=1, limit=20)


def filter_equal(spark: SparkSession, d: str) -> DataFrame:
    # Default parameters: no filter given.
    return Q.filter_equal(_prices(spark, d))


def filter_text(spark: SparkSession, d: str) -> DataFrame:
    return Q.filter_text(_prices(spark, d), "g_ld")


def filter_year_range(spark: SparkSession, d: str) -> DataFrame:
    # Default parameters: no bound given.
    return Q.filter_year_range(_prices(spark, d))


def sort_canonical(spark: SparkSession, d: str) -> DataFrame:
    return C.canonical_rank(_prices(spark, d)).select("id", "rank")


def calendar_parts(spark: SparkSession, d: str) -> DataFrame:
    year, month = S.calendar_parts("date")
    return _prices(spark, d).select("id", year.cast("int").alias("year"), month.cast("int").alias("month"))


def round4(spark: SparkSession, d: str) -> DataFrame:
    return _prices(spark, d).select("id", "price", S.round4("price").alias("rounded"))


def iso_text(spark: SparkSession, d: str) -> DataFrame:
    return Q.iso_text(_prices(spark, d))


def display_rows(spark: SparkSession, d: str) -> DataFrame:
    return Q.display_rows(_prices(spark, d))


def to_records(spark: SparkSession, d: str) -> DataFrame:
    return Q.to_records(_prices(spark, d), R.record_run(read_table(spark, d, "scrape_runs")))


def select_clean_columns(spark: SparkSession, d: str) -> DataFrame:
    return C.select_clean_columns(_prices(spark, d))


def approx_series_median(spark: SparkSession, d: str) -> DataFrame:
    return A.approx_series_median(_prices(spark, d))


# Analysis page ---------------------------------------------------------------


def _selection(spark: SparkSession, d: str) -> DataFrame:
    return A.filter_selection(_prices(spark, d))


def filter_selection(spark: SparkSession, d: str) -> DataFrame:
    return _selection(spark, d)


def filter_options(spark: SparkSession, d: str) -> DataFrame:
    return A.filter_options(_prices(spark, d))


def selection_kpis(spark: SparkSession, d: str) -> DataFrame:
    return A.selection_kpis(_selection(spark, d))


def latest_year_means(spark: SparkSession, d: str) -> DataFrame:
    return A.latest_year_means(_selection(spark, d))


def price_matrix(spark: SparkSession, d: str) -> DataFrame:
    return A.price_matrix(_selection(spark, d))


def price_correlation(spark: SparkSession, d: str) -> DataFrame:
    return A.price_correlation(_selection(spark, d))


def monthly_price_correlation(spark: SparkSession, d: str) -> DataFrame:
    return A.monthly_price_correlation(_selection(spark, d))


def detail_rows(spark: SparkSession, d: str) -> DataFrame:
    return A.detail_rows(_selection(spark, d))


def price_series(spark: SparkSession, d: str) -> DataFrame:
    return A.price_series(_selection(spark, d))


def dashboard_refresh(spark: SparkSession, d: str) -> DataFrame:
    return J.dashboard_refresh(_prices(spark, d)).panel()


def price_changes(spark: SparkSession, d: str) -> DataFrame:
    return A.price_changes(_prices(spark, d))


def monthly_returns(spark: SparkSession, d: str) -> DataFrame:
    return A.monthly_returns(_prices(spark, d))


def unit_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return A.unit_conflicts(_prices(spark, d))


def category_index(spark: SparkSession, d: str) -> DataFrame:
    return A.category_index(_prices(spark, d))


def series_gaps(spark: SparkSession, d: str) -> DataFrame:
    return A.series_gaps(_prices(spark, d))


def daily_panel(spark: SparkSession, d: str) -> DataFrame:
    return W.daily_panel(_prices(spark, d)).select("date", "commodity", "price", "observed_on")


def drawdowns(spark: SparkSession, d: str) -> DataFrame:
    return W.drawdowns(_prices(spark, d))


def seasonal_profile(spark: SparkSession, d: str) -> DataFrame:
    return W.seasonal_profile(_prices(spark, d))


def price_forecast(spark: SparkSession, d: str) -> DataFrame:
    return P.price_forecast(_prices(spark, d))


def verify_prices(spark: SparkSession, d: str) -> DataFrame:
    return J.verify_prices(_raw(spark, d), read_table(spark, d, "price_pages"), read_table(spark, d, "price_sources"))


def compact_raw(spark: SparkSession, d: str) -> DataFrame:
    return J.compact_raw(spark, _raw(spark, d), new_work_dir(spark, "compact"))


def repair_history(spark: SparkSession, d: str) -> DataFrame:
    """Point a table at price_history and repair it; the stored files stay."""
    work = new_work_dir(spark, "repair")
    name = "prices_" + work.rsplit("-", 1)[-1]
    ST.create_table(spark, name, table_path(d, "price_history"), ST.PRICE_SCHEMA)
    return ST.repair_prices(spark, read_table(spark, d, "price_sources"), name, f"{work}/versions")[0]


def stale_sources(spark: SparkSession, d: str) -> DataFrame:
    return A.stale_sources(_prices(spark, d), read_table(spark, d, "price_sources"))


def last_points(spark: SparkSession, d: str) -> DataFrame:
    return A.last_points(_prices(spark, d))


def headline_metrics(spark: SparkSession, d: str) -> DataFrame:
    return A.headline_metrics(_prices(spark, d), read_table(spark, d, "scrape_runs"))


# Run log ---------------------------------------------------------------------


def record_run(spark: SparkSession, d: str) -> DataFrame:
    return R.record_run(read_table(spark, d, "scrape_runs"))


def recent_runs(spark: SparkSession, d: str) -> DataFrame:
    return R.recent_runs(read_table(spark, d, "scrape_runs"))


def audit_runs(spark: SparkSession, d: str) -> DataFrame:
    return R.audit_runs(read_table(spark, d, "scrape_runs"), _raw(spark, d))


# Cleaning -------------------------------------------------------------------


def clean_prices(spark: SparkSession, d: str) -> DataFrame:
    return C.clean_prices(_raw(spark, d))


def drop_invalid_dates(spark: SparkSession, d: str) -> DataFrame:
    return C.drop_invalid_dates(_raw(spark, d))


def drop_invalid_prices(spark: SparkSession, d: str) -> DataFrame:
    return C.drop_invalid_prices(_raw(spark, d))


def drop_nonpositive_prices(spark: SparkSession, d: str) -> DataFrame:
    return C.drop_nonpositive_prices(_raw(spark, d))


def dedupe_first(spark: SparkSession, d: str) -> DataFrame:
    valid = C.valid_rows(_raw(spark, d).select("seq", "date", "commodity", "price"), S.DEFAULT_DATE_FORMATS)
    return C.dedupe_first(valid).select("seq", "date", "commodity", "price")


def price_revisions(spark: SparkSession, d: str) -> DataFrame:
    return C.price_revisions(_raw(spark, d))


def series_stats(spark: SparkSession, d: str) -> DataFrame:
    return A.series_stats(_clean(spark, d))


def category_summary(spark: SparkSession, d: str) -> DataFrame:
    return A.category_summary(C.clean_prices(_raw(spark, d)))


def cleaning_report(spark: SparkSession, d: str) -> DataFrame:
    return C.cleaning_report(_raw(spark, d))


def dataset_checks(spark: SparkSession, d: str) -> DataFrame:
    raw = _raw(spark, d)
    clean = _clean(spark, d)
    return C.dataset_checks(raw, clean, A.series_stats(clean))


def assign_ids(spark: SparkSession, d: str) -> DataFrame:
    return _assign_ids(_clean(spark, d), next_id(_prices(spark, d)), RUN_TIME).select("seq", "id", "created_at")


def parse_date(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_seq(spark, d, ["date"]).select("seq", "date", S.parse_date("date").alias("parsed"))


def parse_price(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_seq(spark, d, ["price"]).select("seq", "price", S.parse_price("price").alias("parsed"))


def parse_cell_price(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_seq(spark, d, ["price"]).select("seq", "price", S.parse_cell_price("price").alias("parsed"))


def normalize_commodity(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_seq(spark, d, ["commodity"]).select(
        "seq", "commodity", S.normalize_commodity("commodity").alias("normalized")
    )


def normalize_category(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_seq(spark, d, ["category"]).select(
        "seq", "category", S.normalize_category("category").alias("normalized")
    )


def parse_scraped_at(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_seq(spark, d, ["scraped_at"]).select(
        "seq", "scraped_at", S.parse_scraped_at("scraped_at").alias("parsed")
    )


# Pages and extraction -----------------------------------------------------------


def _pages(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "price_pages")


def _catalog(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "price_sources")


def allowed_urls(spark: SparkSession, d: str) -> DataFrame:
    return X.allowed_urls(_pages(spark, d)).select("page_id", "url")


def extract_price_rows(spark: SparkSession, d: str) -> DataFrame:
    return X.extract_price_rows(_pages(spark, d))


def attach_catalog(spark: SparkSession, d: str) -> DataFrame:
    extracted = X.extract_price_rows(_pages(spark, d), keep=("fetched_at",))
    return X.attach_catalog(extracted, _catalog(spark, d)).drop("source_id")


def union_batches(spark: SparkSession, d: str) -> DataFrame:
    extracted = X.extract_price_rows(_pages(spark, d), keep=("fetched_at",))
    tagged = checkpointed(X.attach_catalog(extracted, _catalog(spark, d)))
    return X.union_batches(tagged).select("page_id", "row_no", "seq")


def source_coverage(spark: SparkSession, d: str) -> DataFrame:
    catalog = _catalog(spark, d)
    return X.source_coverage(catalog, X.tagged_rows(_pages(spark, d), catalog)).sources


# Files, tables and jobs -------------------------------------------------------------


def export_csv(spark: SparkSession, d: str) -> DataFrame:
    path = new_work_dir(spark, "export") + "/commodities.csv"
    IO.export_csv(_prices(spark, d), path)
    return IO.read_export_csv(spark, path)


def export_csv_filtered(spark: SparkSession, d: str) -> DataFrame:
    # Default parameters: no filter given, so the file set is commodities.csv.
    path = IO.export_csv_filtered(_prices(spark, d), new_work_dir(spark, "export"))
    return IO.read_export_csv(spark, path)


def write_raw_json(spark: SparkSession, d: str) -> DataFrame:
    path = new_work_dir(spark, "raw") + "/snapshot"
    IO.write_raw_json(_raw(spark, d), path)
    return IO.read_raw_json_lines(spark, path)


def write_clean_csv(spark: SparkSession, d: str) -> DataFrame:
    paths = IO.write_clean_csv(C.clean_prices(_raw(spark, d)), new_work_dir(spark, "clean_csv"), RUN_TIME)
    return IO.read_clean_csv(spark, paths["latest"])


def write_stats_csv(spark: SparkSession, d: str) -> DataFrame:
    path = new_work_dir(spark, "stats") + "/stats"
    IO.write_stats_csv(A.series_stats(_clean(spark, d)), path)
    return IO.read_stats_csv(spark, path)


def write_clean_json(spark: SparkSession, d: str) -> DataFrame:
    path = new_work_dir(spark, "clean_json") + "/clean"
    IO.write_clean_json(C.clean_prices(_raw(spark, d)), path)
    return IO.read_clean_json_lines(spark, path)


def price_table(spark: SparkSession, d: str) -> DataFrame:
    """Register price_history as the price table, scan it, then drop the
    catalog entries (the data files stay where they are)."""
    work = new_work_dir(spark, "tables")
    suffix = work.rsplit("-", 1)[-1]
    prices, runs = f"prices_{suffix}", f"runs_{suffix}"
    ST.create_tables(spark, prices, table_path(d, "price_history"), runs, f"{work}/runs")
    # Creating again when present changes nothing.
    ST.create_tables(spark, prices, table_path(d, "price_history"), runs, f"{work}/runs")
    scan = ST.scan_prices(spark, prices)
    ST.drop_tables(spark, prices, runs)
    # Dropping tables that no longer exist is not an error.
    ST.drop_tables(spark, prices, runs)
    return scan


def replace_prices(spark: SparkSession, d: str) -> DataFrame:
    """Point a table at price_history, then replace it with the cleaned batch."""
    work = new_work_dir(spark, "replace")
    name = "prices_" + work.rsplit("-", 1)[-1]
    ST.create_table(spark, name, table_path(d, "price_history"), ST.PRICE_SCHEMA)
    result = ST.replace_prices(spark, C.clean_prices(_raw(spark, d)), name, RUN_TIME, f"{work}/versions")
    return result.rows


def merge_prices(spark: SparkSession, d: str) -> DataFrame:
    """Point a table at price_history, then merge the cleaned batch into it."""
    work = new_work_dir(spark, "merge")
    name = "prices_" + work.rsplit("-", 1)[-1]
    ST.create_table(spark, name, table_path(d, "price_history"), ST.PRICE_SCHEMA)
    return ST.merge_prices(spark, C.clean_prices(_raw(spark, d)), name, RUN_TIME, f"{work}/versions").rows


def screen_prices(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "screen")
    suffix = work.rsplit("-", 1)[-1]
    result = J.screen_prices(spark, _clean(spark, d), f"clean_{suffix}", f"quarantine_{suffix}", work)
    return result.rows.select("seq", "date", "commodity", "price", "year_median", "suspect")


def run_cleaning(spark: SparkSession, d: str) -> DataFrame:
    return J.run_cleaning(spark, _raw(spark, d), new_work_dir(spark, "cleaning"), RUN_TIME)


def run_ingest(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "ingest")
    name = "prices_" + work.rsplit("-", 1)[-1]
    ST.create_table(spark, name, f"{work}/initial", ST.PRICE_SCHEMA)
    result = J.run_ingest(
        spark, _pages(spark, d), _catalog(spark, d), name, f"{work}/runs", work, run_id=1, run_time=RUN_TIME
    )
    return result.rows


def cleaning_quality_gate(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "gate")
    name = "clean_" + work.rsplit("-", 1)[-1]
    return J.cleaning_quality_gate(spark, _raw(spark, d), name, f"{work}/versions").checks


"""Composite jobs: clean a snapshot and write its files, ingest stored pages
into the price table, gate publication on dataset checks, and recompute the
analysis page."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators import analytics as A
from pricelab.operators.clean import (
    clean_prices,
    clean_with_report,
    dataset_checks,
    normalize_columns,
    require_columns,
)
from pricelab.operators.extract import as_raw_records, coverage_totals, source_coverage, tagged_rows, union_batches
from pricelab.operators.frames import asc_last
from pricelab.operators.runs import log_run_error, log_run_start, log_run_success
from pricelab.operators.upkeep import compact_rows
from pricelab.operators.upkeep import verify_prices as compare_with_pages
from pricelab.schema import DEFAULT_DENY_PREFIXES, DEFAULT_SELECTION, PRICE_SCHEMA
from pricelab.session import checkpoint_root, checkpointed, side_by_side
from pricelab.sources.files import (
    read_raw_json,
    write_clean_csv,
    write_clean_json,
    write_csv,
    write_raw_json,
    write_stats_csv,
)
from pricelab.sources.store import LoadResult, open_prices, publish_table, replace_prices
from pricelab.sources.versions import publish, replace_folder

log = logging.getLogger(__name__)


def run_cleaning(spark: SparkSession, raw: DataFrame, out_folder: str, run_time: datetime) -> DataFrame:
    """Clean one raw snapshot and write its files; return the clean rows.

    Writes, all from one checkpointed copy of the clean rows: CSV stamped by
    the run time and a replaced ``latest`` CSV (clean_csv/), JSON Lines
    (clean_json/), series statistics (stats/) and the category summary
    (category_summary/). Drop counts and the category summary are logged.
    If no row survives, nothing is written and earlier files stay.
    """
    raw = normalize_columns(raw)
    require_columns(raw)
    checkpoint_root(spark)
    # Sorted once into file order and written once; every output reads this copy.
    order = asc_last("category", "commodity", "date", "seq")
    clean, report_df = clean_with_report(raw, order=order)
    report = report_df.first()
    log.info("cleaning: %s", report.asDict() if report else {})
    if report is None or report["rows_out"] == 0:
        log.warning("cleaning left no rows; no files written")
        return clean
    side_by_side(
        spark,
        lambda: write_clean_csv(clean, f"{out_folder}/clean_csv", run_time, presorted=True),
        lambda: write_clean_json(clean, f"{out_folder}/clean_json", presorted=True),
        lambda: write_stats_csv(A.series_stats(clean), f"{out_folder}/stats"),
        lambda: _write_summary(A.category_summary(clean), f"{out_folder}/category_summary"),
    )
    return clean


def _write_summary(summary: DataFrame, folder: str) -> None:
    # One row per category: small enough to hold and log, then write.
    spark, rows = summary.sparkSession, summary.collect()
    for row in sorted(rows):
        log.info("category %s: %s commodities, %s rows", row["category"], row["n_commodities"], row["n_rows"])
    held = spark.createDataFrame(sorted(rows), summary.schema).coalesce(1)
    replace_folder(spark, folder, lambda target: write_csv(held, target))


@dataclass
class IngestResult:
    ok: bool
    rows: DataFrame
    coverage: DataFrame
    message: str = ""


def run_ingest(
    spark: SparkSession,
    pages: DataFrame,
    catalog: DataFrame,
    table: str,
    runs_log: str,
    out_folder: str,
    run_id: int,
    run_time: datetime,
    deny_prefixes: Sequence[str] = tuple(DEFAULT_DENY_PREFIXES),
) -> IngestResult:
    """Stored pages and the catalog to a replaced price table, logged as a run.

    Logs ``running``; extracts, tags and numbers rows from allowed pages;
    writes the raw snapshot (raw/) and the cleaning files; replaces the
    price table with ids 1..n in load order and ``created_at`` = run time;
    logs ``success`` with the row count, or ``error`` with the message,
    in which case the old table stays.
    """
    checkpoint_root(spark)
    log_run_start(spark, runs_log, run_id, run_time)
    empty = spark.createDataFrame([], PRICE_SCHEMA)
    coverage = None
    try:
        # The HTML step runs once; numbering and every later step read its output.
        extracted = checkpointed(tagged_rows(pages, catalog, deny_prefixes))
        tagged = union_batches(extracted)
        coverage = checkpointed(source_coverage(catalog, extracted).sources.orderBy("position"))
        totals = coverage_totals(coverage).first()
        log.info("sources: %s", totals.asDict() if totals else {})
        raw = as_raw_records(tagged, run_id)
        _, _, clean = side_by_side(
            spark,
            lambda: replace_folder(spark, f"{out_folder}/coverage", lambda target: write_csv(coverage, target)),
            lambda: write_raw_json(raw, f"{out_folder}/raw"),
            lambda: run_cleaning(spark, raw, out_folder, run_time),
        )
        result = replace_prices(spark, clean, table, run_time, f"{out_folder}/versions", in_order=True)
        if not result.ok:
            raise RuntimeError(result.message or "replace failed")
        n = result.counts.get("stored", 0)
        log_run_success(spark, runs_log, run_id, run_time, n, datetime.now(timezone.utc).replace(tzinfo=None))
        return IngestResult(True, result.rows, coverage)
    except Exception as exc:
        log.error("run %s failed: %s", run_id, exc)
        log_run_error(spark, runs_log, run_id, run_time, str(exc))
        if coverage is None:
            coverage = spark.createDataFrame([], "source_id long, commodity string, position int, n_rows long, status string")
        return IngestResult(False, empty, coverage, str(exc))


def load_snapshot(spark: SparkSession, path: str, table: str, versions_folder: str, load_time: datetime) -> LoadResult:
    """Clean a raw JSON snapshot and replace the lasting price table with it.

    ``versions_folder`` keeps the table: a later process finds it there with
    ``open_prices``. A malformed snapshot, or one without an accepted row, is an
    error and leaves the earlier table as it was."""
    open_prices(spark, table, versions_folder)
    result = replace_prices(spark, clean_prices(read_raw_json(spark, path)), table, load_time, versions_folder)
    if not result.ok:
        raise RuntimeError(f"snapshot {path} not loaded: {result.message}")
    return result


def _digest(rows: DataFrame) -> tuple:
    """The number of rows and the sum of their hashes, whatever their order."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())


def compact_raw(spark: SparkSession, raw: DataFrame, versions_folder: str) -> DataFrame:
    """Write the raw table without repeated contents (see ``compact_rows``) and return it.

    It is published only if it cleans to the same rows; ``raw`` itself stays as it is."""

    def write(target: str) -> None:
        compact_rows(raw).write.parquet(target)
        if _digest(clean_prices(raw)) != _digest(clean_prices(spark.read.parquet(target))):
            raise ValueError("the compact table cleans to other rows")

    return spark.read.parquet(publish(spark, versions_folder, write))


def verify_prices(raw: DataFrame, pages: DataFrame, catalog: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Check the cleaned raw rows against the stored pages and log the count of each verdict."""
    judged = checkpointed(compare_with_pages(clean_prices(raw), tagged_rows(pages, catalog), tolerance))
    log.info("prices checked: %s", {r["verdict"]: r["count"] for r in judged.groupBy("verdict").count().collect()})
    return judged


@dataclass
class ScreenResult:
    rows: DataFrame
    counts: dict


def screen_prices(
    spark: SparkSession, clean: DataFrame, table: str, quarantine: str, out_folder: str, factor: float = 10.0
) -> ScreenResult:
    """Publish clean rows as ``table``, but those far from their yearly median
    as ``quarantine``. Returns all rows with their verdict, and both counts."""
    judged = checkpointed(A.screen_prices(clean, factor))
    suspect = F.col("suspect")
    publish_table(spark, judged.where(suspect).drop("suspect"), quarantine, f"{out_folder}/quarantine")
    publish_table(spark, judged.where(~suspect).select(clean.columns), table, f"{out_folder}/clean")
    counts = judged.agg(F.count_if(~suspect).alias("published"), F.count_if(suspect).alias("quarantined")).first().asDict()
    log.info("screening: %s", counts)
    return ScreenResult(judged, counts)


@dataclass
class GateResult:
    passed: bool
    checks: DataFrame
    report: dict


def cleaning_quality_gate(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    versions_folder: str,
    min_rows: int = 50,
    min_commodities: int = 10,
) -> GateResult:
    """Clean, run the dataset checks and publish the clean rows as ``table``
    only when every check passes; otherwise the previous table stays."""
    checkpoint_root(spark)
    clean, report_df = clean_with_report(raw)
    stats = A.series_stats(clean)
    checks_rows = dataset_checks(raw, clean, stats, min_rows=min_rows, min_commodities=min_commodities).collect()
    checks = spark.createDataFrame(checks_rows, "check string, observed string, passed boolean")
    report = report_df.first().asDict()
    passed = all(r["passed"] for r in checks_rows)
    if passed:
        publish_table(spark, clean, table, versions_folder)
        log.info("quality gate passed; %s published; %s", table, report)
    else:
        failed = [r["check"] for r in checks_rows if not r["passed"]]
        log.error("quality gate failed (%s); %s kept; %s", ", ".join(failed), table, report)
    return GateResult(passed, checks, report)


@dataclass
class Dashboard:
    """Every figure of the analysis page for one selection."""

    selection: DataFrame
    options: DataFrame
    kpis: DataFrame
    latest_year_means: DataFrame
    matrix: DataFrame
    correlation: DataFrame
    detail: DataFrame
    series: DataFrame

    def release(self) -> None:
        """Drop the cached selection once the page is rendered."""
        self.selection.unpersist()

    def panel(self) -> DataFrame:
        """All sections in one frame: (section, record) with JSON records."""
        parts = []
        for name in ("options", "kpis", "latest_year_means", "matrix", "correlation", "detail", "series"):
            df = getattr(self, name)
            parts.append(df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("record")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def dashboard_refresh(
    prices: DataFrame,
    commodities: Sequence[str] | None = tuple(DEFAULT_SELECTION),
    years: Sequence[int] | None = None,
    cache: bool = True,
) -> Dashboard:
    """Recompute options, figures, yearly means, matrix, correlation, detail
    rows and chart series for one selection of the stored table.

    Six of the sections read the selection; with ``cache`` it is kept in
    executor memory (recomputed if an executor is lost) until ``release``.
    """
    selection = A.filter_selection(prices, commodities, years)
    if cache:
        selection = selection.persist()
    return Dashboard(
        selection=selection,
        options=A.filter_options(prices),
        kpis=A.selection_kpis(selection),
        latest_year_means=A.latest_year_means(selection),
        matrix=A.price_matrix(selection),
        correlation=A.price_correlation(selection),
        detail=A.detail_rows(selection),
        series=A.price_series(selection),
    )

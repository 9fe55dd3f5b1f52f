"""Each query with reference SQL agrees with DuckDB on the odd tables."""

import math

import pytest

from pricelab.functions import scalar as S
from pricelab.operators import analytics as A
from pricelab.operators import clean as C
from pricelab.operators import extract as X
from pricelab.operators import query as Q
from pricelab.operators import loading as L
from pricelab.operators import runs as R
from pricelab.operators import trends as W
from pricelab.operators import upkeep as U
from pricelab.plans import tables
from pricelab.sources import files as IO
from pricelab.sources import store as ST
from tests.conftest import duck

CASES = {
    "recent_runs": R.RECENT_RUNS_SQL,
    "cleaning_report": C.CLEANING_REPORT_SQL,
    "category_summary": A.CATEGORY_SUMMARY_SQL.format(clean=C.CLEAN_PRICES_SQL),
    "filter_equal": Q.FILTER_EQUAL_SQL,
    "filter_text": Q.FILTER_TEXT_SQL,
    "filter_year_range": Q.FILTER_YEAR_RANGE_SQL,
    "price_by_id": Q.PRICE_BY_ID_SQL,
    "search_prices": Q.SEARCH_PRICES_SQL,
    "paginate": Q.PAGINATE_SQL,
    "calendar_parts": Q.CALENDAR_PARTS_SQL,
    "round4": Q.ROUND4_SQL,
    "select_clean_columns": Q.SELECT_CLEAN_COLUMNS_SQL,
    "filter_selection": A.SELECTION_SQL,
    "selection_kpis": A.SELECTION_KPIS_SQL,
    "latest_year_means": A.LATEST_YEAR_MEANS_SQL,
    "price_matrix": A.PRICE_MATRIX_SQL,
    "detail_rows": A.DETAIL_ROWS_SQL,
    "last_points": A.LAST_POINTS_SQL,
    "price_changes": A.PRICE_CHANGES_SQL,
    "unit_conflicts": A.UNIT_CONFLICTS_SQL,
    "sort_canonical": C.SORT_CANONICAL_SQL,
    "drop_invalid_dates": C.DROP_INVALID_DATES_SQL,
    "drop_invalid_prices": C.DROP_INVALID_PRICES_SQL,
    "drop_nonpositive_prices": C.DROP_NONPOSITIVE_PRICES_SQL,
    "dedupe_first": C.DEDUPE_FIRST_SQL,
    "parse_date": S.PARSE_DATE_SQL,
    "parse_price": S.PARSE_PRICE_SQL,
    "parse_cell_price": S.PARSE_CELL_PRICE_SQL,
    "normalize_commodity": S.NORMALIZE_COMMODITY_SQL,
    "normalize_category": S.NORMALIZE_CATEGORY_SQL,
    "parse_scraped_at": S.PARSE_SCRAPED_AT_SQL,
    "export_csv": IO.EXPORT_CSV_SQL,
    "export_csv_filtered": IO.EXPORT_CSV_SQL,
    "write_raw_json": IO.WRITE_RAW_JSON_SQL,
    "write_clean_csv": IO.CLEAN_FILE_ROWS_SQL.format(clean=C.CLEAN_PRICES_SQL),
    "write_clean_json": IO.CLEAN_FILE_ROWS_SQL.format(clean=C.CLEAN_PRICES_SQL),
    "write_stats_csv": A.SERIES_STATS_SQL.format(clean=C.CLEAN_PRICES_SQL),
    "run_cleaning": C.CLEAN_PRICES_SQL,
    "price_table": ST.PRICE_TABLE_SQL,
    "replace_prices": ST.REPLACE_PRICES_SQL.format(clean=C.CLEAN_PRICES_SQL),
    "allowed_urls": X.ALLOWED_URLS_SQL,
    "iso_text": Q.ISO_TEXT_SQL,
    "filter_options": A.FILTER_OPTIONS_SQL,
    "price_correlation": A.PRICE_CORRELATION_SQL,
    "monthly_price_correlation": A.MONTHLY_PRICE_CORRELATION_SQL,
    "assign_ids": L.ASSIGN_IDS_SQL.format(clean=C.CLEAN_PRICES_SQL),
    "stale_sources": A.STALE_SOURCES_SQL,
    "monthly_returns": A.MONTHLY_RETURNS_SQL,
    "price_revisions": C.PRICE_REVISIONS_SQL,
    "series_gaps": A.SERIES_GAPS_SQL,
    "category_index": A.CATEGORY_INDEX_SQL,
    "audit_runs": R.AUDIT_RUNS_SQL.format(valid=C.DROP_NONPOSITIVE_PRICES_SQL + " AND d IS NOT NULL", clean=C.CLEAN_PRICES_SQL),
    "merge_prices": L.MERGE_PRICES_SQL.format(clean=C.CLEAN_PRICES_SQL),
    "daily_panel": W.DAILY_PANEL_SQL,
    "drawdowns": W.DRAWDOWNS_SQL,
    "seasonal_profile": W.SEASONAL_PROFILE_SQL,
    "repair_history": U.REPAIR_HISTORY_SQL,
    "compact_raw": U.COMPACT_RAW_SQL,
    "screen_prices": A.SCREEN_PRICES_SQL.format(clean=C.CLEAN_PRICES_SQL),
}


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    return str(v)[:26] if hasattr(v, "isoformat") else v


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, odd, name):
    want = sorted((tuple(_norm(x) for x in r) for r in duck(odd).execute(CASES[name]).fetchall()), key=str)
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(tables, name)(spark, odd).collect()), key=str)
    assert got == want

"""Physical plans: Python runs only where it must, filters reach the scan,
paging is a top-k, and no window over price rows runs in a single task."""

import pytest

from pricelab.plans import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_STEPS = ("MapInPandas", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")
JVM_ONLY = [
    "clean_prices", "cleaning_report", "series_summary", "list_prices", "search_prices", "filter_equal",
    "filter_text", "latest_year_means", "price_matrix", "last_points", "price_series", "record_run",
    "display_rows", "to_records", "price_changes", "dedupe_first",
]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_jvm_queries(spark, sf01, name):
    text = plan(getattr(tables, name)(spark, sf01))
    assert not any(step in text for step in PYTHON_STEPS)


def test_python_only_in_extraction_and_cross_products(spark, sf01):
    assert "MapInPandas" in plan(tables.extract_price_rows(spark, sf01))
    assert "MapInPandas" in plan(tables.price_correlation(spark, sf01))


def test_filters_pushed_and_columns_pruned(spark, sf01):
    from pricelab.operators.query import filter_year_range
    from pricelab.session import read_table

    text = plan(filter_year_range(read_table(spark, sf01, "price_history"), 2000, 2010))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2000), LessThanOrEqual(year,2010)]" in text
    text = plan(tables.headline_metrics(spark, sf01))
    assert "EqualTo(commodity,gold)" in text
    text = plan(tables.last_points(spark, sf01))
    assert "ReadSchema: struct<id:bigint,date:date,commodity:string,price:double>" in text


def test_paging_is_top_k_and_last_points_limit_before_shuffle(spark, sf01):
    assert "TakeOrderedAndProject(limit=20" in plan(tables.list_prices(spark, sf01))
    text = plan(tables.last_points(spark, sf01))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dedupe_combines_before_shuffle(spark, sf01):
    text = plan(tables.clean_prices(spark, sf01))
    assert "partial_min" in text


def _unpartitioned_windows(text: str) -> list[str]:
    found = []
    for line in text.split("\n"):
        if "windowspecdefinition(" not in line:
            continue
        spec = line.split("windowspecdefinition(", 1)[1]
        first = spec.split(",", 1)[0].strip()
        if first.startswith("specifiedwindowframe") or " ASC " in first + " " or " DESC " in first + " ":
            found.append(line.strip())
    return found


@pytest.mark.parametrize("name", ["last_points", "price_changes", "clean_prices", "series_stats", "price_series"])
def test_no_single_task_window(spark, sf01, name):
    assert _unpartitioned_windows(plan(getattr(tables, name)(spark, sf01))) == []


def test_window_check_sees_global_windows(spark):
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(plan(df))

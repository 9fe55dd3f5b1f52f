"""Values and inputs at the edges; all rows here are made up for the tests."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from pricelab.functions.scalar import shortest_number, time_literal
from pricelab.operators import analytics as A
from pricelab.operators.clean import dataset_checks
from pricelab.operators.html_table import price_rows
from pricelab.operators.query import display_rows
from pricelab.schema import CLEAN_SCHEMA, PRICE_SCHEMA
from pricelab.sources import files as IO


def clean(spark, prices, name="gold"):
    rows = [(dt.date(2024, 1, i + 1), 2024, 1, name, "metals", "u", p, None, None) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


@pytest.mark.parametrize("prices, mean", [([1e30, 3e30], 2e30), ([1e-12, 3e-12], 2e-12), ([0.1, 0.2, 0.3], 0.2)])
def test_means_of_any_accepted_price(spark, prices, mean):
    rows = clean(spark, prices)
    assert rows.agg(A.exact_mean("price")).first()[0] == pytest.approx(mean, rel=1e-12)
    assert A.series_stats(rows).first().price_mean == pytest.approx(round(mean, 4), rel=1e-12)
    assert A.series_summary(rows).first().price_mean == pytest.approx(round(mean, 4), rel=1e-12)


def test_time_is_stored_as_given_in_any_zone(spark):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Europe/Paris"
        time.tzset()
        assert spark.range(1).select(time_literal(dt.datetime(2026, 4, 15, 6)).cast("string")).first()[0] == "2026-04-15 06:00:00"
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_shortest_number(spark):
    cases = {"100.0": "100", "0.50": "0.5", "12345678.5": "12345678.5", "1e3": "1000", "-2.5e-9": "-0.0000000025", "1e999": "1e999",
             "123456789012345678": "123456789012345680", "0.1000000000000000055": "0.1", "$5": "$5", "1.25e10": "12500000000", "0": "0"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.s for r in df.select("t", shortest_number("t").alias("s")).collect()} == cases


def test_json_array_keeps_spelling_and_fails_when_malformed(spark, tmp_path):
    good = tmp_path / "good.json"
    good.write_text('[{"date": "2024-01-01", "prix": 1e999}, {"prix": 12345678.5}, {"prix": "xé"}]', encoding="utf-8")
    assert [(r.seq, r.price) for r in IO.read_raw_json(spark, str(good)).orderBy("seq").collect()] == [(1, "1e999"), (2, "12345678.5"), (3, "xé")]
    bad = tmp_path / "bad.json"
    bad.write_text('[{"prix": 1}, {"prix": oops}]')
    with pytest.raises(Exception):
        IO.read_raw_json(spark, str(bad)).collect()


@pytest.mark.parametrize("rows, want", [
    ("<tr><td>a</td><td>12<span class=modal>99</span></td></tr>", [(1, "a", 12.0)]),
    ("<tr><td class=modal>no</td><td>a</td><td>5</td></tr>", [(1, "a", 5.0)]),
    ("<tr class=modal><td>no</td><td>1</td><tr><td>a</td><td>5</td></tr>", [(1, "a", 5.0)]),
    ("<tr><td>a</td><td>5<table><tr><td>b</td><td>6</td></tr></table></td></tr>", [(1, "a", 5.0), (2, "b", 6.0)]),
    ("<![foo[x]]><tr><td>a</td><td>5</td></tr>", [(1, "a", 5.0)]),
])
def test_price_tables_with_odd_markup(rows, want):
    assert price_rows(f"<table>{rows}</table>") == want


def test_report_text_of_extreme_prices(spark):
    rows = [(i, p) for i, p in enumerate([1e15, -0.00001, 2.00006])]
    df = spark.createDataFrame(rows, "id long, price double")
    df = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PRICE_SCHEMA.fields])
    assert [r.price_text for r in display_rows(df).orderBy("id").collect()] == ["1000000000000000.0000", "-0.0000", "2.0001"]


def test_missing_column_fails_its_check(spark):
    rows = clean(spark, [1.0, 2.0])
    checks = {r.check: r.passed for r in dataset_checks(rows, rows.drop("category"), A.series_stats(rows)).collect()}
    assert checks["required_columns"] is False and checks["positive_prices"] is True

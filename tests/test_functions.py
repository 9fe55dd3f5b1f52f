import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelab.functions import (
    iso_timestamp,
    normalize_category,
    normalize_commodity,
    parse_cell_price,
    parse_date,
    parse_price,
    parse_scraped_at,
    round4,
    round_half_up,
)


def one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date_default_format(spark):
    got = one(spark, ["2024-1-5", "2024-01-05", "2024-02-30", "01/02/2024", "2024-01-05 00:00:00", "", None, "invalid_date", "12024-1-5", "2024-01-05\n"], parse_date)
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5)] + [None] * 8


def test_parse_date_other_formats(spark):
    got = one(spark, ["01/02/2024", "2024-1-5"], lambda c: parse_date(c, ["MM/dd/yyyy", "yyyy-M-d"]))
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 5)]


def test_parse_price_rules(spark):
    values = ["$1,234.50", "1,5", "1e3", "1d", "1 000", "1234,50", "NaN", "inf", "1e999", "0x1p3", "n/a", "", None, "—", " 12.5 ", "-50.00", "0", ".5"]
    got = one(spark, values, parse_price)
    assert got == [1234.5, 15.0, 1000.0, None, None, 123450.0, None, None, None, None, None, None, None, None, 12.5, -50.0, 0.0, 0.5]


def test_parse_cell_price_removes_spaces(spark):
    got = one(spark, ["1 234.50", "$ 1,200", "1_000", "NaN", "-inf", "<b>1</b>"], parse_cell_price)
    assert got == [1234.5, 1200.0, None, None, None, None]


def test_normalize_commodity_keeps_edges(spark):
    got = one(spark, [" gold", "CRUDE OIL", "Crude Oil", None, "gold\t"], normalize_commodity)
    assert got == ["_gold", "crude_oil", "crude_oil", None, "gold\t"]
    assert one(spark, got[:2], normalize_commodity) == got[:2]


def test_normalize_category_strips_unicode_space(spark):
    got = one(spark, [" METALS ", "\tMetals\n", " energy ", "soft commodities", None], normalize_category)
    assert got == ["metals", "metals", "energy", "soft commodities", None]


def test_parse_scraped_at(spark):
    got = one(spark, ["2025-12-25T12:22:49.000146", "2025-12-25 12:22:49", "2025-12-25T12:22:49Z", "2025-12-25T12:22:49.5Z", "bad", "", None, "2025-13-01 00:00:00"], parse_scraped_at)
    assert got == [
        dt.datetime(2025, 12, 25, 12, 22, 49, 146),
        dt.datetime(2025, 12, 25, 12, 22, 49),
        dt.datetime(2025, 12, 25, 12, 22, 49),
        dt.datetime(2025, 12, 25, 12, 22, 49, 500000),
        None, None, None, None,
    ]


def test_round4_ties_to_even_in_double(spark):
    assert one(spark, [0.03125, 1.00005, 0.12345, None], round4, "double") == [0.0312, 1.0001, 0.1234, None]


@pytest.mark.parametrize(
    "value,places,expected",
    [(0.03125, 4, 0.0313), (1.005, 2, 1.0), (2.675, 2, 2.67), (0.125, 2, 0.13), (-0.125, 2, -0.12), (2510.18655, 2, 2510.19)],
)
def test_round_half_up_on_exact_value(spark, value, places, expected):
    assert one(spark, [value], lambda c: round_half_up(c, places), "double") == [expected]


def test_iso_timestamp_micro_only_when_nonzero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),), (dt.datetime(2024, 1, 2, 3, 4, 5, 120),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(iso_timestamp("t")).collect()] == ["2024-01-02T03:04:05", "2024-01-02T03:04:05.000120", None]
    assert df.select(iso_timestamp("t", sep=" ")).first()[0] == "2024-01-02 03:04:05"

"""Monthly forecasts on stored and made-up series."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricelab.operators.forecast import price_forecast
from pricelab.session import read_table


def monthly(spark, series):
    """Price rows from {commodity: {month number since 2000: price}}, made up for the tests."""
    rows = [(c, dt.date(2000 + m // 12, m % 12 + 1, 1 + m % 28), float(p)) for c, months in series.items() for m, p in months.items()]
    return spark.createDataFrame(rows, "commodity string, date date, price double")


def wave(phase, n=90):
    return {m: 50 * math.exp(0.4 * math.sin(m / 5 + phase)) for m in range(n)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_better_than_the_last_price(spark, data_root, scale):
    prices = read_table(spark, os.path.join(data_root, scale), "price_history")
    before = defaultdict(dict)
    monthly_means = prices.groupBy("commodity", F.trunc("date", "month")).agg(F.avg("price"))
    for r in monthly_means.collect():
        before[r[0]][r[1]] = r[2]
    rows = price_forecast(prices).collect()
    assert {r.commodity for r in rows} == {c for c, months in before.items() if c and len(months) >= 36}
    errors, plain = 0.0, 0.0
    for c in {r.commodity for r in rows}:
        test = sorted((r for r in rows if r.commodity == c and r.kind == "test"), key=lambda r: r.month)
        months = sorted(before[c])
        assert [r.month for r in test] == months[-6:]
        assert all(math.isclose(r.actual, before[c][r.month]) for r in test)
        errors += sum(abs(math.log(r.predicted / r.actual)) for r in test)
        plain += sum(abs(math.log(before[c][months[-7]] / r.actual)) for r in test)
    assert errors < 0.6 * plain


def test_months_and_kinds(spark):
    series = {"a": wave(0), "gaps": {m: p for m, p in wave(1).items() if m % 7 and m not in (80, 81, 86)}, "short": wave(2, 35), "flat": dict.fromkeys(range(36), 2.0)}
    rows = price_forecast(monthly(spark, series)).collect()
    assert {r.commodity for r in rows} == {"a", "gaps", "flat"} and len({(r.commodity, r.month) for r in rows}) == len(rows) == 36
    for r in rows:
        assert 0 < r.predicted < math.inf and (r.actual is None) == (r.kind == "forecast")
    number = lambda d: (d.year - 2000) * 12 + d.month - 1
    for c in ("a", "gaps", "flat"):
        last = max(series[c])
        assert sorted(number(r.month) for r in rows if r.commodity == c) == sorted(series[c])[-6:] + list(range(last + 1, last + 7))
    assert all(math.isclose(r.predicted, 2) for r in rows if r.commodity == "flat")


def test_test_months_are_not_used(spark):
    series = {c: wave(i) for i, c in enumerate("abc")}
    changed = {c: {m: p * (9 if m >= 84 else 1) for m, p in months.items()} for c, months in series.items()}
    tests = [{(r.commodity, r.month): r.predicted for r in price_forecast(monthly(spark, s)).where("kind = 'test'").collect()} for s in (series, changed)]
    assert tests[0].keys() == tests[1].keys() and all(math.isclose(p, tests[1][k], rel_tol=1e-9) for k, p in tests[0].items())


def test_no_prices_no_forecast(spark):
    assert price_forecast(monthly(spark, {"a": wave(0)}).limit(0)).count() == 0

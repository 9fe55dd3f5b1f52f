import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelab.operators import analytics as A
from pricelab.operators.clean import CLEAN_PRICES_SQL, clean_prices
from pricelab.schema import PRICE_SCHEMA
from pricelab.session import read_table
from tests.conftest import duck
from tests.helpers import rows_of, same_multiset


def prices(spark, rows):
    """Stored rows (id, date, commodity, price, category, unit); made up for the test."""
    full = [
        (i, d, d.year if d else None, d.month if d else None, c, cat, u, p, "s", None, dt.datetime(2026, 1, 1))
        for i, d, c, p, cat, u in rows
    ]
    return spark.createDataFrame(full, PRICE_SCHEMA)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_series_stats_small_case(spark):
    rows = [(i, day(i), "gold", p, "metals", "USD/oz") for i, p in enumerate([100.0, 110.0, 120.0])]
    rows += [(10 + i, day(i), "silver", p, "metals", "USD/oz") for i, p in enumerate([50.0, 60.0])]
    rows += [(20, day(0), "copper", 3.0, "metals", "USD/lb"), (21, day(1), "tin", 1.0, "metals", None)]
    out = {r.commodity: r for r in A.series_stats(prices(spark, rows).drop("id")).collect()}
    assert set(out) == {"gold", "silver", "copper"}  # a null unit leaves the row out
    g, s, c = out["gold"], out["silver"], out["copper"]
    assert (g.n_obs, g.price_min, g.price_max, g.price_mean, g.price_median, g.price_stddev) == (3, 100, 120, 110, 110, 10)
    assert (s.n_obs, s.price_mean, s.price_median, s.price_stddev) == (2, 55, 55, 7.0711)
    assert c.price_stddev is None
    summary = {r.commodity: r for r in A.series_summary(prices(spark, rows)).collect()}
    assert "tin" in summary  # the stored-table summary keeps null groups


def test_series_stats_matches_sql(spark, sf01):
    con = duck(sf01)
    expected = con.execute(A.SERIES_STATS_SQL.format(clean=CLEAN_PRICES_SQL)).df()
    got = A.series_stats(clean_prices(read_table(spark, sf01, "raw_prices"))).toPandas()
    assert same_multiset(rows_of(got, expected.columns), rows_of(expected, expected.columns))


def test_series_summary_matches_sql(spark, odd):
    expected = duck(odd).execute(A.SERIES_SUMMARY_SQL).df()
    got = A.series_summary(read_table(spark, odd, "price_history")).toPandas()
    assert same_multiset(rows_of(got, expected.columns), rows_of(expected, expected.columns))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60))
def test_exact_median_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in A.exact_median(df, ["k"], "v").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    want = pdf.groupby("k")["v"].median().to_dict()
    assert set(got) == set(want)
    for k in want:
        assert np.isclose(got[k], want[k], rtol=1e-12, atol=1e-12)


def test_exact_median_with_hot_repeated_values(spark):
    rows = [("hot", 5.0)] * 500 + [("hot", 1.0)] * 10 + [("hot", 9.0)] * 491
    assert A.exact_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").first().median == 5.0


def test_correlation_against_pandas(spark, sf01):
    ph = read_table(spark, sf01, "price_history")
    sel = A.filter_selection(ph)
    got = {(r.commodity_a, r.commodity_b): r.corr for r in A.monthly_price_correlation(sel).collect()}
    pdf = sel.toPandas()
    pdf = pdf[pdf.commodity.notna()]
    pdf["m"] = pd.to_datetime(pdf["date"]).dt.to_period("M")
    wide = pdf.pivot_table(index="m", columns="commodity", values="price", aggfunc="mean").dropna()
    want = wide.corr()
    names = sorted(pdf.commodity.unique())
    assert len(got) == len(names) ** 2
    for a in names:
        for b in names:
            w = want.loc[a, b] if len(wide) >= 2 else np.nan
            if np.isnan(w):
                assert got[(a, b)] is None
            else:
                assert abs(got[(a, b)] - w) < 1e-9
                assert got[(a, b)] == got[(b, a)]


def test_correlation_constant_and_disjoint(spark):
    rows = [(i, day(i), "flat", 5.0, "m", "u") for i in range(4)]
    rows += [(10 + i, day(i), "up", float(i), "m", "u") for i in range(4)]
    rows += [(20, day(30), "alone", 1.0, "m", "u")]
    sel = prices(spark, rows)
    out = {(r.commodity_a, r.commodity_b): r.corr for r in A.price_correlation(sel).collect()}
    assert len(out) == 9 and all(v is None for v in out.values())  # no common date
    out2 = {(r.commodity_a, r.commodity_b): r.corr for r in A.price_correlation(sel.where("commodity != 'alone'")).collect()}
    assert out2[("up", "up")] == 1.0 and out2[("flat", "up")] is None and out2[("flat", "flat")] is None


def test_matrix_keeps_complete_dates(spark):
    rows = [(1, day(0), "a", 1.0, "m", "u"), (2, day(0), "a", 3.0, "m", "u"), (3, day(0), "b", 5.0, "m", "u"), (4, day(1), "a", 1.0, "m", "u")]
    out = sorted((r.date, r.commodity, r.price_mean) for r in A.price_matrix(prices(spark, rows)).collect())
    assert out == [(day(0), "a", 2.0), (day(0), "b", 5.0)]


def test_selection_defaults_and_kpis(spark, sf01):
    ph = read_table(spark, sf01, "price_history")
    sel = A.filter_selection(ph)
    years = sorted({r.year for r in ph.select("year").dropna().distinct().collect()})[-5:]
    assert {r.year for r in sel.select("year").distinct().collect()} <= set(years)
    k = A.selection_kpis(sel).first()
    assert k.n_rows == sel.count() and k.n_commodities <= 7
    empty = A.selection_kpis(A.filter_selection(ph, ["nothing"], [])).first()
    assert (empty.n_rows, empty.n_commodities, empty.first_year) == (0, 0, None)


def test_latest_year_means_and_last_points(spark):
    rows = [(i, day(i * 200), "a", float(i), "m", "u") for i in range(6)] + [(100, day(1), "b", 7.0, "m", "u")]
    ph = prices(spark, rows)
    means = A.latest_year_means(ph).collect()
    assert [(r.commodity, r.year) for r in means] == [("a", day(1000).year)]
    rows = [(i, day(i), "a", float(i), "m", "u") for i in range(31)] + [(100, day(0), "b", 1.0, "m", "u"), (101, day(1), "b", 2.0, "m", "u")]
    pts = A.last_points(prices(spark, rows)).collect()
    a = sorted((r.point_no, r.date) for r in pts if r.commodity == "a")
    assert len(a) == 30 and a[0] == (1, day(1)) and a[-1] == (30, day(30))
    assert sorted(r.point_no for r in pts if r.commodity == "b") == [1, 2]


def test_price_series_sorted_points(spark):
    rows = [(1, day(400), "a", 2.0, "m", "u"), (2, day(0), "a", 3.0, "m", "u"), (3, day(0), "a", 1.0, "m", "u")]
    pts = A.price_series(prices(spark, rows)).first().points
    assert [(p.date, p.price) for p in pts] == [(day(0), 1.0), (day(0), 3.0), (day(400), 2.0)]


def test_filter_options_and_headline(spark, sf01):
    ph = read_table(spark, sf01, "price_history")
    o = A.filter_options(ph).first()
    assert o.commodities == sorted(o.commodities) and o.years == sorted(o.years, reverse=True)
    h = A.headline_metrics(ph, read_table(spark, sf01, "scrape_runs")).first()
    assert h.n_obs == ph.count()
    gold = [r for r in A.series_summary(ph).collect() if r.commodity == "gold"][0]
    assert abs(h.gold_price_mean - gold.price_mean) <= 0.005 + 1e-9


def test_price_changes_against_brute_force(spark, odd):
    ph = read_table(spark, odd, "price_history")
    got = {r.id: (r.prev_date, r.prev_price, r.change) for r in A.price_changes(ph).collect()}
    pdf = ph.toPandas()
    pdf = pdf[pdf.commodity.notna() & pdf.date.notna()].sort_values(["commodity", "date", "id"])
    pdf["prev_date"] = pdf.groupby("commodity")["date"].shift(1)
    pdf["prev_price"] = pdf.groupby("commodity")["price"].shift(1)
    assert len(got) == len(pdf)
    for rec in pdf.itertuples():
        pd_, pp, ch = got[rec.id]
        if pd.isna(rec.prev_price):
            assert pp is None and pd_ is None and ch is None
        else:
            assert pd_ == rec.prev_date and pp == rec.prev_price and abs(ch - (rec.price - rec.prev_price)) < 1e-9


def test_approx_median_rank_within_bound(spark, sf01):
    ph = read_table(spark, sf01, "price_history")
    got = {(r.category, r.commodity, r.unit): (r.n_obs, r.price_median_approx) for r in A.approx_series_median(ph).collect()}
    pdf = ph.toPandas().dropna(subset=["category", "commodity", "unit"])
    assert len(got) == pdf.groupby(["category", "commodity", "unit"]).ngroups
    for key, grp in pdf.groupby(["category", "commodity", "unit"]):
        n, value = got[key]
        prices = sorted(grp["price"])
        assert n == len(prices)
        ranks = [i + 1 for i, p in enumerate(prices) if p == value]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_price_series_and_options_against_brute_force(spark, sf01):
    ph = read_table(spark, sf01, "price_history")
    sel = A.filter_selection(ph)
    pdf = sel.toPandas()
    got = {r.commodity: [(p.date, p.price) for p in r.points] for r in A.price_series(sel).collect()}
    for name, grp in pdf[pdf.commodity.notna()].groupby("commodity"):
        assert got[name] == sorted(zip(grp["date"], grp["price"]))
    assert set(got) == set(pdf.commodity.dropna())
    o = A.filter_options(ph).first()
    full = ph.toPandas()
    assert o.commodities == sorted(full.commodity.dropna().unique())
    assert o.years == sorted({int(y) for y in full.year.dropna()}, reverse=True)

import datetime as dt

import pytest

from pricelab.operators import query as Q
from pricelab.operators import runs as R
from pricelab.schema import PRICE_SCHEMA, RUN_SCHEMA
from pricelab.session import read_table
from tests.conftest import duck
from tests.helpers import rows_of, same_multiset

T0 = dt.datetime(2026, 1, 1)


def stored(spark, rows):
    """Stored rows (id, commodity, category, date, price); made up for the test."""
    full = [(i, d, d.year if d else None, d.month if d else None, c, cat, "u", p, s, None, T0) for i, c, cat, d, p, s in rows]
    return spark.createDataFrame(full, PRICE_SCHEMA)


D = dt.date(2024, 1, 1)


def test_list_prices_paging_and_validation(spark, sf01):
    ph = read_table(spark, sf01, "price_history")
    page = Q.list_prices(ph, page=1, limit=5)
    assert page.rows.count() == 5
    fig = page.figures()
    assert fig["total"] == ph.count() and fig["pages"] == -(-fig["total"] // 5)
    with pytest.raises(ValueError):
        Q.list_prices(ph, limit=9999)
    with pytest.raises(ValueError):
        Q.search_prices(ph, "gold", limit=0)
    with pytest.raises(ValueError):
        Q.list_prices(ph, page=0)
    far = Q.list_prices(ph, page=10**6, limit=500)
    assert far.rows.count() == 0 and far.figures()["total"] == ph.count()


def test_pages_concatenate_to_full_order(spark, sf01):
    ph = read_table(spark, sf01, "price_history").where("commodity = 'gold'")
    ids = []
    for p in range(1, 6):
        ids += [r.id for r in Q.list_prices(ph, page=p, limit=7, commodity="GOLD").rows.collect()]
    full = [r.id for r in Q.list_prices(ph, page=1, limit=35, commodity="gold").rows.collect()]
    assert ids == full


def test_list_prices_matches_sql(spark, odd):
    expected = duck(odd).execute(Q.LIST_PRICES_SQL).df()
    got = Q.list_prices(read_table(spark, odd, "price_history")).rows.toPandas()
    assert rows_of(got, expected.columns) == rows_of(expected, expected.columns)


def test_filter_equal_case_folding(spark):
    ph = stored(spark, [(1, "gold", "metals", D, 1.0, "s"), (2, "Gold", "metals", D, 2.0, "s"), (3, None, "metals", D, 3.0, "s")])
    assert [r.id for r in Q.filter_equal(ph, commodity="GOLD").collect()] == [1]
    assert Q.filter_equal(ph, commodity="GOLD", fold_case=False).count() == 0
    assert [r.id for r in Q.filter_equal(ph, commodity="Gold", fold_case=False).collect()] == [2]
    assert Q.filter_equal(ph, commodity="", category=None).count() == 3
    assert Q.filter_equal(ph, commodity=" gold").count() == 0


def test_filter_text_wildcards_and_backslash(spark):
    ph = stored(spark, [(1, "gold", "metals", D, 1.0, "s"), (2, "a\\b", "x", D, 1.0, "s"), (3, None, "energy", D, 1.0, "s")])
    assert [r.id for r in Q.filter_text(ph, " g_ld ").collect()] == [1]
    assert [r.id for r in Q.filter_text(ph, "\\").collect()] == [2]
    assert Q.filter_text(ph, "NERG").count() == 1
    assert Q.filter_text(ph, "   ").count() == 3
    assert Q.filter_text(ph, "g%d").count() == 1


def test_year_range_and_lookup(spark):
    ph = stored(spark, [(1, "a", "m", dt.date(1999, 1, 1), 1.0, "s"), (2, "a", "m", dt.date(2005, 1, 1), 1.0, "s"), (3, "a", "m", None, 1.0, "s")])
    assert [r.id for r in Q.filter_year_range(ph, 2000, None).collect()] == [2]
    assert Q.filter_year_range(ph).count() == 3
    assert Q.price_by_id(ph, 999999).count() == 0


def test_display_rows(spark):
    ph = stored(spark, [(1, "gold", "metals", D, 0.03125, "x" * 50), (2, None, "m", D, 1.005, None)])
    out = {r.id: r for r in Q.display_rows(ph).collect()}
    assert out[1].price_text == "0.0313" and out[1].source_text == "x" * 40 + "…"
    assert out[2].commodity == "" and out[2].source_text == "" and out[2].price_text == "1.0050"


def test_records_keep_nulls(spark):
    import json

    ph = stored(spark, [(1, "gold", None, D, 2.5, None)])
    rec = json.loads(Q.price_records(ph).first().record)
    assert rec["category"] is None and rec["date"] == "2024-01-01" and rec["created_at"] == "2026-01-01T00:00:00"
    assert list(rec) == ["id", "date", "year", "month", "commodity", "category", "unit", "price", "source", "scraped_at", "created_at"]


def test_record_run_states(spark):
    t = dt.datetime(2026, 1, 1, 10)
    rows = [
        (1, "running", None, None, t, None),
        (1, "success", 10, None, t + dt.timedelta(hours=1), t + dt.timedelta(hours=2)),
        (1, "success", 10, None, t + dt.timedelta(hours=1), t + dt.timedelta(hours=2)),
        (2, "running", None, None, t, None),
        (3, "error", None, "x" * 600, t, None),
        (3, "running", None, None, t - dt.timedelta(hours=1), None),
    ]
    out = {r.run_id: r for r in R.record_run(spark.createDataFrame(rows, RUN_SCHEMA)).collect()}
    assert out[1].status == "success" and out[1].n_rows == 10 and out[1].started_at == t
    assert out[2].status == "running" and out[2].finished_at is None
    assert out[3].status == "error" and len(out[3].error) == 500 and out[3].started_at == t - dt.timedelta(hours=1)
    recent = [r.run_id for r in R.recent_runs(spark.createDataFrame(rows, RUN_SCHEMA), n=2).collect()]
    assert recent == [2, 1]


def test_record_run_matches_sql(spark, odd):
    expected = duck(odd).execute(R.RECORD_RUN_SQL).df()
    got = R.record_run(read_table(spark, odd, "scrape_runs")).toPandas()
    assert same_multiset(rows_of(got, expected.columns), rows_of(expected, expected.columns))


def test_distinct_lists_match_sql(spark, odd):
    con = duck(odd)
    ph = read_table(spark, odd, "price_history")
    for sql, df in ((Q.CATEGORIES_SQL, Q.categories(ph)), (Q.SERIES_CATALOG_SQL, Q.series_catalog(ph))):
        expected = con.execute(sql).df()
        assert same_multiset(rows_of(df.toPandas(), expected.columns), rows_of(expected, expected.columns))


def test_deep_page_matches_full_order(spark, sf01):
    ph = read_table(spark, sf01, "price_history")
    limit = 20
    page = 503  # deeper than a top-k keeps in memory
    got = [r.id for r in Q.list_prices(ph, page=page, limit=limit).rows.collect()]
    pdf = ph.select("id", "category", "commodity", "date").toPandas()
    pdf = pdf.sort_values(["category", "commodity", "date", "id"], na_position="last", kind="mergesort")
    want = list(pdf["id"])[(page - 1) * limit : page * limit]
    assert got == want and len(got) == limit


def test_display_and_headline_rounding_against_exact_decimals(spark, odd):
    from decimal import ROUND_HALF_UP, Decimal

    from pricelab.operators import analytics as A

    ph = read_table(spark, odd, "price_history")
    shown = {r.id: r.price_text for r in Q.display_rows(ph).select("id", "price_text").collect()}
    for r in ph.select("id", "price").collect():
        want = "" if r.price is None else str(Decimal(r.price).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
        assert shown[r.id] == want
    gold = [s for s in A.series_summary(ph).collect() if s.commodity == "gold"]
    gold.sort(key=lambda s: (s.category is None, s.category or "", s.unit is None, s.unit or ""))
    h = A.headline_metrics(ph, read_table(spark, odd, "scrape_runs")).first()
    want = float(Decimal(gold[0].price_mean).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) if gold else None
    assert h.gold_price_mean == want


def test_price_records_read_back_to_row_values(spark, odd):
    import json

    ph = read_table(spark, odd, "price_history")
    recs = {r.id: json.loads(r.record) for r in Q.price_records(ph).collect()}
    for r in ph.collect():
        rec = recs[r.id]
        assert set(rec) == set(ph.columns)
        assert rec["price"] == r.price and rec["year"] == r.year and rec["commodity"] == r.commodity
        assert rec["date"] == (r.date.isoformat() if r.date else None)
        for c in ("scraped_at", "created_at"):
            assert rec[c] == (r[c].isoformat() if r[c] else None)

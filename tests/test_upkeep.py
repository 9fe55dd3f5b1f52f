"""Repair, compaction and checks of the stored tables. All rows are made up for the tests."""

import datetime as dt

import pytest

from pricelab.operators import trends, upkeep
from pricelab.operators.clean import clean_prices
from pricelab.plans import jobs, tables
from pricelab.schema import PRICE_SCHEMA
from pricelab.session import read_table
from pricelab.sources import store
from tests.helpers import rows_of, same_multiset


def stored(spark, rows):
    """Price rows from (id, date, commodity, category, price)."""
    day = dt.date.fromisoformat
    full = [(i, day(d), None, 1, c, k, None, p, "s", None, dt.datetime(2026, 1, 1)) for i, d, c, k, p in rows]
    return spark.createDataFrame(full, PRICE_SCHEMA)


def test_repair_is_done_once_and_all_or_nothing(spark, tmp_path):
    rows = stored(spark, [(1, "2024-02-05", "_gold", None, 1.0), (2, "2024-02-05", "gold", "metals", 2.0), (3, "2024-02-06", "gold_", None, 3.0), (4, "2024-02-06", "__", "x", 4.0)])
    rows.write.parquet(str(tmp_path / "old"))
    store.create_table(spark, "repaired_prices", str(tmp_path / "old"), PRICE_SCHEMA)
    catalog = spark.createDataFrame([(9, 1, "gold", "wrong", "x"), (8, 0, "gold", "metals", None)], "source_id long, position int, commodity string, category string, unit string")
    with pytest.raises(Exception):
        store.repair_prices(spark, catalog.drop("unit"), "repaired_prices", str(tmp_path / "versions"))
    assert spark.table("repaired_prices").count() == 4
    new, counts = store.repair_prices(spark, catalog, "repaired_prices", str(tmp_path / "versions"))
    assert counts == {"removed": 1, "renamed": 1, "filled": 3}
    found = sorted((r.id, r.commodity, r.category, r.unit, r.year, r.month) for r in new.collect())
    assert found == [(2, "gold", "metals", None, 2024, 2), (3, "gold", "metals", None, 2024, 2), (4, "__", "x", None, 2024, 2)]
    again, counts = store.repair_prices(spark, catalog, "repaired_prices", str(tmp_path / "versions"))
    assert counts == {"removed": 0, "renamed": 0, "filled": 0} and sorted(again.collect()) == sorted(new.collect())
    store.drop_tables(spark, "repaired_prices")


def test_compact_table_cleans_to_the_same_rows(spark, odd, monkeypatch, tmp_path):
    raw = read_table(spark, odd, "raw_prices")
    small = jobs.compact_raw(spark, raw, str(tmp_path / "compact"))
    want, got = clean_prices(raw), clean_prices(small)
    assert same_multiset(rows_of(got.toPandas(), want.columns), rows_of(want.toPandas(), want.columns))
    assert small.selectExpr("sum(n_seen)").first()[0] == raw.select("seq").distinct().count() > small.count()
    monkeypatch.setattr(jobs, "compact_rows", lambda rows: upkeep.compact_rows(rows).limit(5))
    with pytest.raises(ValueError):
        jobs.compact_raw(spark, raw, str(tmp_path / "broken"))


def test_verdicts(spark):
    day = dt.date(2024, 1, 5)
    clean = spark.createDataFrame([(1, day, "gold", 10.0), (2, day, "tin", 10.0), (3, day, "zinc", 1.0), (4, day, None, 1.0)], "seq long, date date, commodity string, price double")
    early, late = dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 7)
    pages = [(1, 1, "2024-1-5", 12.0, "gold", early), (2, 1, "2024-01-05", 10.01, "gold", late), (3, 1, "2024-01-05", 10.011, "tin", late), (4, 1, "2024-02-30", 1.0, "zinc", late), (5, 1, "2024-01-05", 0.0, "zinc", late)]
    tagged = spark.createDataFrame(pages, "page_id long, row_no int, date_text string, price double, commodity string, scraped_at timestamp_ntz")
    found = {r.seq: (r.page_id, r.verdict) for r in upkeep.verify_prices(clean, tagged).collect()}
    assert found == {1: (2, "agrees"), 2: (3, "differs"), 3: (None, "unseen"), 4: (None, "unseen")}


def test_verify_prices_covers_all_clean_rows(spark, odd):
    found = tables.verify_prices(spark, odd)
    assert found.count() == clean_prices(read_table(spark, odd, "raw_prices")).count()
    assert {"agrees", "unseen"} <= {r.verdict for r in found.select("verdict").distinct().collect()}


def test_panel_holds_a_price_until_the_next_one(spark):
    rows = stored(spark, [(1, "2024-01-05", "a", "k", 1.0), (2, "2024-01-05", "a", "k", 3.0), (3, "2024-01-07", "a", "k", 5.0), (4, "2024-03-01", "b", "k", 1.0)])
    found = [(r.date.isoformat(), r.price) for r in trends.daily_panel(rows, 3).where("commodity = 'a'").orderBy("date").collect()]
    assert found == [("2024-01-05", 2.0), ("2024-01-08", 5.0), ("2024-01-09", 5.0), ("2024-01-10", 5.0)]


def test_drawdowns(spark):
    series = {"a": [5, 4, 8, 6, 8, 2, 7, 8, 9], "up": [1, 2, 2], "down": [4, 2, 3]}
    rows = [(i, f"2024-01-{i + 1:02}", c, "k", float(p)) for c, prices in series.items() for i, p in enumerate(prices)]
    found = {r.commodity: tuple(r)[1:] for r in trends.drawdowns(stored(spark, [*rows, (99, "2024-01-20", "up", "k", float("inf"))])).collect()}
    day = lambda n: dt.date(2024, 1, n)
    assert found["a"] == (0.75, day(3), 8.0, day(6), 2.0, day(8))
    assert found["up"] == (0.0, None, None, None, None, None)
    assert found["down"] == (0.5, day(1), 4.0, day(2), 2.0, None)

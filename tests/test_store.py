import datetime as dt

from pyspark.sql import functions as F

from pricelab.operators.clean import clean_prices
from pricelab.schema import PRICE_SCHEMA, RAW_SCHEMA
from pricelab.session import read_table
from pricelab.sources import store as ST

L = dt.datetime(2026, 4, 15, 6)


def batch(spark):
    """Raw rows; one has a null commodity and one an over-long unit (made up for the test)."""
    rows = [
        (1, 1, "2024-01-01", "gold", "1", "USD/oz", "metals", "s", None),
        (2, 1, "2024-01-02", None, "2", "USD/oz", "metals", "s", None),
        (3, 1, "2024-01-03", "silver", "3", "u" * 30, "metals", "s", None),
        (4, 1, "2024-01-04", "copper", "4", "USD/lb", "metals", "s", None),
    ]
    return clean_prices(spark.createDataFrame(rows, RAW_SCHEMA))


def test_append_twice_doubles_with_new_ids(spark, tmp_path):
    ST.create_table(spark, "t_append", str(tmp_path / "prices"), PRICE_SCHEMA)
    first = ST.append_prices(spark, batch(spark), "t_append", L)
    assert [r.id for r in first.rows.orderBy("id").collect()] == [1, 2]
    assert sorted(r.reason for r in first.rejects.collect()) == ["null commodity", "unit longer than 20"]
    second = ST.append_prices(spark, batch(spark), "t_append", L)
    assert [r.id for r in second.rows.orderBy("id").collect()] == [3, 4]
    assert second.counts == {"before": 2, "inserted": 2, "after": 4}
    ST.drop_tables(spark, "t_append", "t_append")


def test_replace_swaps_or_keeps(spark, sf01, tmp_path):
    ST.create_table(spark, "t_replace", f"{sf01}/price_history.parquet", PRICE_SCHEMA)
    old = spark.table("t_replace").count()
    empty = ST.replace_prices(spark, batch(spark).limit(0), "t_replace", L, str(tmp_path / "v"))
    assert not empty.ok and spark.table("t_replace").count() == old
    done = ST.replace_prices(spark, batch(spark), "t_replace", L, str(tmp_path / "v"))
    assert done.ok and [r.id for r in spark.table("t_replace").orderBy("id").collect()] == [1, 2]
    assert read_table(spark, sf01, "price_history").count() == old  # old files untouched
    ST.drop_tables(spark, "t_replace")


def test_create_scan_drop(spark, sf01, tmp_path):
    ST.create_tables(spark, "t_p", f"{sf01}/price_history.parquet", "t_r", str(tmp_path / "runs"))
    ST.create_tables(spark, "t_p", str(tmp_path / "elsewhere"), "t_r", str(tmp_path / "runs"))
    assert ST.scan_prices(spark, "t_p").count() == read_table(spark, sf01, "price_history").count()
    assert spark.table("t_r").count() == 0
    ST.drop_tables(spark, "t_p", "t_r")
    ST.drop_tables(spark, "t_p", "t_r")
    assert not spark.catalog.tableExists("t_p")


def test_merge_updates_adds_and_removes_repeats(spark, tmp_path):
    day = lambda n: dt.date(2024, 1, n)
    early = dt.datetime(2025, 1, 1)
    stored = [
        (i, day(n), 2024, 1, name, "metals", "USD", price, "s", None, early)
        for i, n, name, price in [(3, 1, "gold", 5.0), (7, 1, "gold", 6.0), (5, 4, "copper", 9.0), (4, 9, "tin", 8.0)]
    ]
    spark.createDataFrame(stored, PRICE_SCHEMA).write.parquet(str(tmp_path / "prices"))
    ST.create_table(spark, "t_merge", str(tmp_path / "prices"), PRICE_SCHEMA)
    result = ST.merge_prices(spark, batch(spark), "t_merge", L, str(tmp_path / "v"))
    assert result.counts == {"new": 0, "updated": 2, "removed": 1} and result.rejects.count() == 2
    rows = {r.id: (r.commodity, r.price, r.created_at) for r in spark.table("t_merge").collect()}
    assert rows == {7: ("gold", 1.0, L), 5: ("copper", 4.0, L), 4: ("tin", 8.0, early)}
    later = batch(spark).withColumn("date", F.date_add("date", 30))
    assert ST.merge_prices(spark, later, "t_merge", L, str(tmp_path / "v")).counts == {"new": 2, "updated": 0, "removed": 0}
    assert {r.id for r in spark.table("t_merge").where("date > '2024-01-20'").collect()} == {8, 9}
    failed = ST.merge_prices(spark, batch(spark).drop("price").withColumn("price", F.expr("double(raise_error('lost'))")), "t_merge", L, str(tmp_path / "v"))
    assert not failed.ok and spark.table("t_merge").count() == 5
    ST.drop_tables(spark, "t_merge")

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from pricelab.operators.clean import clean_prices
from pricelab.operators.runs import record_run
from pricelab.plans import jobs as J
from pricelab.schema import PRICE_SCHEMA, RAW_SCHEMA
from pricelab.session import read_table
from pricelab.sources import files as IO
from pricelab.sources import store as ST
from tests.helpers import rows_of, same_multiset

T = dt.datetime(2026, 4, 15, 6, 0, 0)


def test_run_cleaning_writes_files(spark, odd, tmp_path):
    raw = read_table(spark, odd, "raw_prices")
    out = str(tmp_path / "run")
    clean = J.run_cleaning(spark, raw, out, T)
    want = clean_prices(raw)
    assert same_multiset(rows_of(clean.toPandas(), want.columns), rows_of(want.toPandas(), want.columns))
    assert glob.glob(f"{out}/clean_csv/20260415_060000/part-*")
    for sub in ("clean_csv/latest", "clean_json", "stats", "category_summary"):
        assert glob.glob(f"{out}/{sub}/part-*"), sub
    back = IO.read_clean_csv(spark, f"{out}/clean_csv/latest")
    cols = back.columns
    assert same_multiset(rows_of(back.toPandas(), cols), rows_of(want.select(cols).toPandas(), cols))


def test_run_cleaning_empty_writes_nothing(spark, tmp_path):
    raw = spark.createDataFrame([(1, 1, "bad", "gold", "1", "u", "metals", "s", None)], RAW_SCHEMA)
    out = str(tmp_path / "run")
    assert J.run_cleaning(spark, raw, out, T).count() == 0
    assert not os.path.exists(out)


def test_run_ingest_replaces_table_and_logs(spark, sf01, tmp_path):
    pages = read_table(spark, sf01, "price_pages")
    catalog = read_table(spark, sf01, "price_sources")
    ST.create_table(spark, "t_ingest", str(tmp_path / "initial"), PRICE_SCHEMA)
    res = J.run_ingest(spark, pages, catalog, "t_ingest", str(tmp_path / "runs"), str(tmp_path / "work"), 7, T)
    assert res.ok
    rows = spark.table("t_ingest")
    n = rows.count()
    assert n > 0 and [r.id for r in rows.select("id").orderBy("id").collect()] == list(range(1, n + 1))
    assert rows.where(rows.created_at != T).count() == 0
    state = record_run(spark.read.parquet(str(tmp_path / "runs"))).first()
    assert state.status == "success" and state.n_rows == n
    assert {r.status for r in res.coverage.collect()} == {"ok", "failed"}
    # A run over pages with no price table fails and keeps the table.
    bad = pages.where("html IS NULL OR html NOT LIKE '%<table%'")
    res2 = J.run_ingest(spark, bad, catalog, "t_ingest", str(tmp_path / "runs"), str(tmp_path / "work2"), 8, T)
    assert not res2.ok and spark.table("t_ingest").count() == n
    states = {r.run_id: r for r in record_run(spark.read.parquet(str(tmp_path / "runs"))).collect()}
    assert states[8].status == "error" and states[8].finished_at is None
    ST.drop_tables(spark, "t_ingest")


def test_quality_gate_publishes_only_on_pass(spark, sf01, odd, tmp_path):
    raw = read_table(spark, sf01, "raw_prices")
    ok = J.cleaning_quality_gate(spark, raw, "t_gate", str(tmp_path / "v"))
    assert ok.passed and ok.checks.count() == 8 and spark.table("t_gate").count() == clean_prices(raw).count()
    failed = J.cleaning_quality_gate(spark, raw.limit(10), "t_gate", str(tmp_path / "v"))
    assert not failed.passed and spark.table("t_gate").count() == clean_prices(raw).count()
    # In the odd tables a commodity has no single statistics row, so the gate holds.
    odd_gate = J.cleaning_quality_gate(spark, read_table(spark, odd, "raw_prices"), "t_gate", str(tmp_path / "v"))
    failed_checks = {r.check for r in odd_gate.checks.collect() if not r.passed}
    assert not odd_gate.passed and failed_checks == {"stats_per_commodity"}
    ST.drop_tables(spark, "t_gate")


def test_dashboard_panel_sections(spark, sf01):
    panel = J.dashboard_refresh(read_table(spark, sf01, "price_history")).panel()
    sections = {r.section for r in panel.select("section").distinct().collect()}
    assert sections == {"options", "kpis", "latest_year_means", "matrix", "correlation", "detail", "series"}


def test_a_malformed_snapshot_keeps_the_table(spark, tmp_path):
    # Snapshots made up for the test.
    good, torn, unusable = (tmp_path / f"{n}.json" for n in ("good", "torn", "unusable"))
    good.write_text('[{"date": "2024-01-01", "matiere": "gold", "prix": 2, "categorie": "metals"}]')
    torn.write_text('[{"date": "2024-01-01", "matiere": "gold", "prix": 3, "categorie": "metals"}, {"date": ')
    unusable.write_text('[{"date": "2024-01-01", "matiere": "gold", "prix": 3}]')
    store = str(tmp_path / "store")
    assert J.load_snapshot(spark, str(good), "t_load", store, T).counts == {"stored": 1}
    for path in (torn, unusable):
        with pytest.raises(Exception):
            J.load_snapshot(spark, str(path), "t_load", store, T)
        assert [r.price for r in ST.open_prices(spark, "t_load", store).collect()] == [2.0]
    ST.drop_tables(spark, "t_load")


def test_many_tasks_load_one_snapshot_file(spark, tmp_path, monkeypatch):
    # Records made up for the test; of each two of one day and commodity the first counts.
    days = [f"{1950 + i // 20}-01-{i % 20 + 1:02d}" for i in range(1000)]
    records = [{"date": d, "matiere": "tin", "prix": p, "categorie": "metals"} for d in days for p in (1, 2)]
    (tmp_path / "snap.json").write_text(json.dumps(records))
    tasks = []

    def clean(raw):
        tasks.append(raw.select(F.spark_partition_id()).distinct().count())
        return clean_prices(raw)

    monkeypatch.setattr(J, "clean_prices", clean)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = J.load_snapshot(spark, str(tmp_path / "snap.json"), "t_many", str(tmp_path / "store"), T).rows.orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        ST.drop_tables(spark, "t_many")
    assert [(r.id, str(r.date), r.price) for r in rows] == [(i + 1, d, 1.0) for i, d in enumerate(days)]
    assert tasks[0] > 3


def test_screening_splits_all_rows(spark, tmp_path):
    rows = [(i, 1, f"2024-01-{i:02d}", name, str(p), "u", "metals", "s", None) for i, name, p in [(1, "tin", 5), (2, "tin", 500), (3, "tin", 6), (4, None, 900), (5, "tin", 50), (6, "tin", 5.1)]]
    clean = clean_prices(spark.createDataFrame(rows, RAW_SCHEMA))
    result = J.screen_prices(spark, clean, "t_fit", "t_odd", str(tmp_path))
    assert result.counts == {"published": 5, "quarantined": 1}
    assert [(r.seq, r.year_median) for r in spark.table("t_odd").collect()] == [(2, 6.0)]
    assert spark.table("t_fit").columns == clean.columns and spark.table("t_fit").count() == 5
    ST.drop_tables(spark, "t_fit", "t_odd")


def test_cleaning_again_at_the_same_time_keeps_both_copies(spark, odd, tmp_path):
    clean = clean_prices(read_table(spark, odd, "raw_prices").limit(50))
    first, second = (IO.write_clean_csv(clean, str(tmp_path), T)["stamped"] for _ in range(2))
    assert first != second and IO.read_clean_csv(spark, first).count() == IO.read_clean_csv(spark, second).count()

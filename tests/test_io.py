import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from pricelab.operators.analytics import series_stats
from pricelab.operators.clean import clean_prices
from pricelab.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_SCHEMA
from pricelab.session import read_table
from pricelab.sources import files as IO
from pricelab.sources.versions import replace_folder
from tests.helpers import rows_of, same_multiset

T0 = dt.datetime(2026, 4, 15, 6, 0, 0)


def tricky_clean(spark):
    """Clean rows with quotes, commas, edge spaces, line breaks and non-ASCII text; made up for the test."""
    rows = [
        (dt.date(2024, 1, 5), 2024, 1, 'gold "spot", London', " metals ", "USD/oz", 1234.5, "https://x/?a=1,b=2", dt.datetime(2024, 1, 5, 10, 0, 0, 123)),
        (dt.date(2024, 1, 6), 2024, 1, "café", "énergie", None, 0.1 + 0.2, "", dt.datetime(2024, 1, 6, 10, 0, 0)),
        (dt.date(2024, 1, 7), None, None, "line\nbreak", "x", "u", 1e-7, None, None),
    ]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_clean_csv_round_trip(spark, tmp_path):
    df = tricky_clean(spark)
    paths = IO.write_clean_csv(df, str(tmp_path / "csv"), T0)
    assert paths["stamped"].endswith("20260415_060000")
    back = IO.read_clean_csv(spark, paths["latest"])
    assert back.columns == CLEAN_COLUMNS
    assert same_multiset(rows_of(back.toPandas(), CLEAN_COLUMNS), rows_of(df.toPandas(), CLEAN_COLUMNS))
    first = open(sorted(glob.glob(paths["latest"] + "/part-*.csv"))[0], encoding="utf-8").read()
    assert first.startswith("\ufeffdate,")
    assert IO.read_clean_csv(spark, paths["stamped"]).count() == 3


def test_a_plain_read_finds_the_newest_files(spark, tmp_path):
    df = tricky_clean(spark)
    for rows in (df, df.where("date = '2024-01-05'")):
        IO.write_clean_csv(rows, str(tmp_path / "csv"), T0)
        IO.write_stats_csv(series_stats(rows), str(tmp_path / "stats"))
        IO.write_clean_json(rows, str(tmp_path / "json"))
        IO.write_raw_json(rows, str(tmp_path / "raw"))
    assert spark.read.option("header", True).csv(str(tmp_path / "csv" / "latest")).count() == 1
    assert spark.read.option("header", True).csv(str(tmp_path / "stats")).count() == 1
    assert spark.read.json(str(tmp_path / "json")).count() == spark.read.json(str(tmp_path / "raw")).count() == 1


def test_only_own_folders_are_replaced(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("made up for the test")
    with pytest.raises(FileExistsError):
        IO.write_raw_json(tricky_clean(spark), str(tmp_path / "mine"))
    with pytest.raises(ZeroDivisionError):
        replace_folder(spark, str(tmp_path / "new"), lambda target: 1 / 0)
    assert os.listdir(tmp_path / "mine") == ["notes.txt"] and not (tmp_path / "new").exists()


def test_clean_json_round_trip_keeps_nulls_and_micros(spark, tmp_path):
    df = tricky_clean(spark)
    IO.write_clean_json(df, str(tmp_path / "j"))
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(str(tmp_path / "j" / "part-*")))
    assert '"unit":null' in text and "2024-01-05 10:00:00.000123" in text and "café" in text
    back = IO.read_clean_json_lines(spark, str(tmp_path / "j"))
    assert same_multiset(rows_of(back.toPandas(), CLEAN_COLUMNS), rows_of(df.toPandas(), CLEAN_COLUMNS))


def test_stats_csv_round_trip(spark, sf01, tmp_path):
    stats = series_stats(clean_prices(read_table(spark, sf01, "raw_prices")))
    IO.write_stats_csv(stats, str(tmp_path / "s"))
    back = IO.read_stats_csv(spark, str(tmp_path / "s"))
    assert rows_of(back.toPandas(), stats.columns) == rows_of(stats.toPandas(), stats.columns)


def test_export_crlf_and_round_trip(spark, sf01, tmp_path):
    ph = read_table(spark, sf01, "price_history")
    IO.export_csv(ph, str(tmp_path / "e"))
    raw = open(sorted(glob.glob(str(tmp_path / "e" / "part-*")))[0], "rb").read()
    assert b"\r\n" in raw and raw.startswith(b"id,date,year,month,")
    back = IO.read_export_csv(spark, str(tmp_path / "e"))
    cols = back.columns
    assert same_multiset(rows_of(back.toPandas(), cols), rows_of(ph.select(cols).toPandas(), cols))


def test_export_filtered_name_is_case_sensitive(spark, sf01, tmp_path):
    ph = read_table(spark, sf01, "price_history")
    assert IO.export_name("gold", "metals", 2024) == "commodities_gold_metals_2024.csv"
    assert IO.export_name("a/b\\c") == "commodities_abc.csv"
    path = IO.export_csv_filtered(ph, str(tmp_path), commodity="GOLD")
    assert os.path.basename(path) == "commodities_GOLD.csv"
    assert IO.read_export_csv(spark, path).count() == 0
    path = IO.export_csv_filtered(ph, str(tmp_path), commodity="gold")
    assert IO.read_export_csv(spark, path).count() == ph.where("commodity = 'gold'").count()


def test_raw_json_lines_round_trip(spark, odd, tmp_path):
    raw = read_table(spark, odd, "raw_prices")
    IO.write_raw_json(raw, str(tmp_path / "r"))
    IO.write_raw_json(raw.limit(3), str(tmp_path / "r2"))
    IO.write_raw_json(raw, str(tmp_path / "r2"))  # replaces the earlier snapshot
    assert len(glob.glob(str(tmp_path / "_r2-*"))) == 1  # which is kept beside it
    for p in ("r", "r2"):
        back = IO.read_raw_json_lines(spark, str(tmp_path / p))
        assert same_multiset(rows_of(back.toPandas(), RAW_SCHEMA.fieldNames()), rows_of(raw.toPandas(), RAW_SCHEMA.fieldNames()))


def test_raw_json_array(spark, tmp_path):
    # A raw snapshot saved as one JSON array with native keys; values made up for the test.
    path = tmp_path / "snap.json"
    path.write_text(
        '[{"date": "2024-01-05", "matiere": "Gold", "prix": 1234.5, "unite": "USD/oz", "categorie": "metals", "source": "s", "scraped_at": null},'
        '{"date": "2024-01-06", "matiere": "Café", "prix": "$1,200.00", "categorie": "x"},'
        '{"date": "2024-01-07", "matiere": "gold", "prix": 100.0, "unite": null}]',
        encoding="utf-8",
    )
    rows = IO.read_raw_json(spark, str(path)).orderBy("seq").collect()
    assert [(r.seq, r.commodity, r.price) for r in rows] == [(1, "Gold", "1234.5"), (2, "Café", "$1,200.00"), (3, "gold", "100")]
    assert rows[1].unit is None and rows[1].scraped_at is None


def test_several_snapshots_are_numbered_by_name(spark, tmp_path):
    # Records made up for the test; the second file is far larger than the first.
    for name, count in (("b.json", 500), ("a.json", 2), ("c.json", 1)):
        (tmp_path / name).write_text("[" + ",".join(f'{{"date": "{name}", "prix": {i}}}' for i in range(count)) + "]")
    rows = IO.read_raw_json(spark, str(tmp_path)).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, 504))
    assert [(r.date, r.price) for r in rows] == [(f, str(i)) for f, n in (("a.json", 2), ("b.json", 500), ("c.json", 1)) for i in range(n)]


def test_many_tasks_read_one_snapshot_file(spark, tmp_path):
    # Records made up for the test, with quotes and brackets in their texts.
    names = [f'"{i}" [x], \\ {{' for i in range(2000)]
    path = tmp_path / "snap.json"
    path.write_text(json.dumps([{"matiere": n, "prix": i + 0.5, "source": None} for i, n in enumerate(names)], indent=1))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = IO.read_raw_json(spark, str(path)).select("*", F.spark_partition_id().alias("task")).orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [(r.seq, r.commodity, r.price) for r in rows] == [(i + 1, n, f"{i}.5") for i, n in enumerate(names)]
    assert len({r.task for r in rows}) > 3


def test_snapshot_with_a_control_character_between_records_is_an_error(spark, tmp_path):
    # A file corrupted on purpose for the test: JSON allows no vertical tab as white space.
    (tmp_path / "snap.json").write_text('[{"date": "a"},\x0b{"date": "b"}]')
    with pytest.raises(Exception, match="(?i)malformed"):
        IO.read_raw_json(spark, str(tmp_path / "snap.json")).collect()


def test_snapshot_with_braces_in_texts_and_nested_objects(spark, tmp_path):
    # Records made up for the test.
    records = [{"date": "a},{b"}, {"date": "c", "more": [{"date": "x"}, {"date": "y"}]}, {"date": "d", "unite": "}"}]
    (tmp_path / "snap.json").write_text(json.dumps(records))
    rows = IO.read_raw_json(spark, str(tmp_path / "snap.json")).orderBy("seq").collect()
    assert [(r.seq, r.date, r.unit) for r in rows] == [(1, "a},{b", None), (2, "c", None), (3, "d", "}")]


def test_read_clean_json_fills_load_time(spark, tmp_path):
    path = tmp_path / "c.json"
    path.write_text('{"date":"2024-01-05","matiere":"gold","prix":1.5,"annee":2024}\n{"date":"2024-01-06","commodity":"x","price":2,"scraped_at":"2024-01-06 01:02:03"}\n')
    rows = IO.read_clean_json(spark, str(path), T0).orderBy("date").collect()
    assert rows[0].scraped_at == T0 and rows[0].commodity == "gold" and rows[0].year == 2024
    assert rows[1].scraped_at == dt.datetime(2024, 1, 6, 1, 2, 3) and rows[1].price == 2.0
    with pytest.raises(Exception):
        IO.read_clean_json(spark, str(tmp_path / "missing"), T0).count()

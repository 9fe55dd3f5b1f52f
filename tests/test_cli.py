import os
import subprocess
import sys

from pricelab.__main__ import main, parser, table_queries


def test_every_table_query_is_offered():
    names = set(table_queries())
    assert {"list_prices", "series_stats", "price_correlation", "run_ingest", "monthly_returns"} <= names
    args = parser().parse_args(["query", "series_summary", "--tables", "/x"])
    assert args.name == "series_summary" and args.tables == "/x"


def test_query_command_writes_parquet(spark, data_root, tmp_path):
    out = tmp_path / "summary"
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    cmd = [sys.executable, "-m", "pricelab", "query", "series_summary", "--tables", os.path.join(data_root, "sf0.001"), "--out", str(out)]
    subprocess.run(cmd, check=True, env=env, capture_output=True, timeout=600)
    assert spark.read.parquet(str(out)).count() > 0


def test_a_later_process_finds_the_loaded_table(tmp_path):
    # Prices made up for the test.
    snapshot = tmp_path / "snapshot.json"
    rows = [f'{{"date": "2024-01-0{d}", "matiere": "{c}", "prix": {d}.5, "categorie": "metals"}}' for d in (1, 2, 3) for c in ("gold", "tin")]
    snapshot.write_text("[" + ",".join(rows) + "]")
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

    def run(*args):
        cmd = [sys.executable, "-m", "pricelab", *args]
        return subprocess.run(cmd, check=True, env=env, cwd=tmp_path, capture_output=True, text=True, timeout=600).stdout

    assert "stored rows: 6, rejected: 0" in run("load", "--snapshot", str(snapshot), "--store", str(tmp_path / "store"))
    page = run("prices", "--store", str(tmp_path / "store"), "--search", "TI", "--page", "2", "--limit", "2")
    assert "total 3, page 2 of 2" in page and "2024-01-03" in page and "gold" not in page


def test_clean_reads_a_json_snapshot(spark, monkeypatch, capsys, tmp_path):
    lines = tmp_path / "raw.json"
    lines.write_text('{"date": "2024-01-01", "commodity": "gold", "price": "1", "category": "metals"}\n')
    monkeypatch.setattr("pricelab.__main__.build_session", lambda: spark)
    assert main(["clean", "--raw", str(lines), "--format", "lines", "--out", str(tmp_path / "out")]) == 0
    assert "clean rows: 1" in capsys.readouterr().out


def test_export_and_analysis_take_a_selection(spark, sf01, monkeypatch, capsys, tmp_path):
    monkeypatch.setattr("pricelab.__main__.build_session", lambda: spark)
    prices = spark.read.parquet(f"{sf01}/price_history.parquet")
    assert main(["export", "--tables", sf01, "--commodity", "gold", "--year", "2024", "--out", str(tmp_path)]) == 0
    path = str(tmp_path / "commodities_gold_2024.csv")
    assert path in capsys.readouterr().out
    assert spark.read.option("header", True).csv(path).count() == prices.where("commodity = 'gold' AND year = 2024").count() > 0
    page = str(tmp_path / "page")
    assert main(["analysis", "--tables", sf01, "--commodities", "gold", "silver", "--years", "2023", "2024", "--out", page]) == 0
    sections = {r.section: r["count"] for r in spark.read.parquet(page).groupBy("section").count().collect()}
    assert sections["correlation"] == 4 and sections["series"] == 2
    assert sections["detail"] == prices.where("commodity IN ('gold', 'silver') AND year IN (2023, 2024)").count()

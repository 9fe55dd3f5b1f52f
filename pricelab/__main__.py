"""Command line: run a job or a query.

    python -m pricelab query NAME --tables DIR [--out PATH] [--show N]
    python -m pricelab prices (--tables DIR | --store DIR) [--search TEXT] [--category C] [--commodity C]
        [--year-min Y] [--year-max Y] [--page N] [--limit N]
    python -m pricelab export (--tables DIR | --store DIR) --out DIR [--category C] [--commodity C] [--year Y]
    python -m pricelab analysis (--tables DIR | --store DIR) [--commodities C ...] [--years Y ...] [--out PATH]
    python -m pricelab clean --raw PATH [--format parquet|lines|array] --out DIR [--run-time ISO]
    python -m pricelab load --snapshot PATH --store DIR [--run-time ISO]
    python -m pricelab ingest --tables DIR --runs-log PATH --out DIR --run-id N [--run-time ISO]

``query`` runs one of the table queries of ``pricelab.plans.tables`` over a
folder of Parquet tables and writes the result as Parquet (or shows rows).
``prices`` shows one page of the price table. ``export`` writes its matching rows as
CSV, under a name made of the filters. ``analysis`` computes the analysis page for chosen
commodities and years: figures, yearly means, price matrix, correlation, rows and
series, as JSON records by section. Without a choice it takes the default
commodities and the five latest years; an empty one takes all. ``clean`` cleans a raw snapshot
(Parquet, the JSON Lines that ``ingest`` writes, or one JSON array) and writes
the cleaning outputs. ``load`` replaces the price table kept in a store folder
with a cleaned snapshot; ``ingest`` does so with the prices of stored pages and
keeps the table in OUT/versions. ``--store`` finds either again.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime, timezone

from pricelab.operators.query import list_prices, search_prices
from pricelab.plans import jobs, tables
from pricelab.schema import DEFAULT_SELECTION
from pricelab.session import build_session, read_table
from pricelab.sources import files, store

TABLE = "price_history"
RAW_READERS = {
    "parquet": lambda spark, path: spark.read.parquet(path),
    "lines": files.read_raw_json_lines,
    "array": files.read_raw_json,
}


def table_queries() -> dict:
    """Public functions of ``tables`` taking (spark, tables_dir)."""
    out = {}
    for name, fn in inspect.getmembers(tables, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != tables.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "d"]:
            out[name] = fn
    return out


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pricelab")
    sub = p.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a table query")
    q.add_argument("name", choices=sorted(table_queries()))
    q.add_argument("--tables", required=True)
    q.add_argument("--out")
    q.add_argument("--show", type=int, default=20)
    s = sub.add_parser("prices", help="show a page of the price table")
    e = sub.add_parser("export", help="write rows of the price table as CSV")
    e.add_argument("--category")
    e.add_argument("--commodity")
    e.add_argument("--year", type=int)
    e.add_argument("--out", required=True)
    a = sub.add_parser("analysis", help="compute the analysis page for a selection")
    a.add_argument("--commodities", nargs="*", default=DEFAULT_SELECTION)
    a.add_argument("--years", nargs="*", type=int)
    a.add_argument("--out")
    for reader in (s, e, a):
        where = reader.add_mutually_exclusive_group(required=True)
        where.add_argument("--tables")
        where.add_argument("--store")
    for name in ("--search", "--category", "--commodity"):
        s.add_argument(name)
    s.add_argument("--year-min", type=int)
    s.add_argument("--year-max", type=int)
    s.add_argument("--page", type=int, default=1)
    s.add_argument("--limit", type=int, default=20)
    c = sub.add_parser("clean", help="clean a raw snapshot and write its files")
    c.add_argument("--raw", required=True)
    c.add_argument("--format", choices=sorted(RAW_READERS), default="parquet")
    c.add_argument("--out", required=True)
    n = sub.add_parser("load", help="replace the price table with a cleaned JSON snapshot")
    n.add_argument("--snapshot", required=True)
    n.add_argument("--store", required=True)
    i = sub.add_parser("ingest", help="extract stored pages into the price table")
    i.add_argument("--tables", required=True)
    i.add_argument("--runs-log", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--run-id", type=int, required=True)
    for job in (c, n, i):
        job.add_argument("--run-time", type=datetime.fromisoformat)
    return p


def _prices(spark, args):
    return store.open_prices(spark, TABLE, args.store) if args.store else read_table(spark, args.tables, TABLE)


def _page(spark, args):
    """The chosen page: in search order if a term or year is given, else in canonical order."""
    prices = _prices(spark, args)
    chosen = {"category": args.category, "commodity": args.commodity, "page": args.page, "limit": args.limit}
    if args.search or args.year_min or args.year_max:
        return search_prices(prices, args.search, year_min=args.year_min, year_max=args.year_max, **chosen)
    return list_prices(prices, **chosen)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session()
    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    if args.command == "query":
        df = table_queries()[args.name](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "prices":
        page = _page(spark, args)
        page.rows.show(args.limit, truncate=False)
        print("total {total}, page {page} of {pages}".format(**page.figures()))
    elif args.command == "export":
        path = files.export_csv_filtered(_prices(spark, args), args.out, args.commodity, args.category, args.year)
        print(f"exported to {path}")
    elif args.command == "analysis":
        page = jobs.dashboard_refresh(_prices(spark, args), args.commodities, args.years)
        if args.out:
            page.panel().write.mode("errorifexists").partitionBy("section").parquet(args.out)
        else:
            for section in (page.kpis, page.latest_year_means, page.correlation):
                section.show(truncate=False)
        page.release()
    elif args.command == "clean":
        raw = RAW_READERS[args.format](spark, args.raw)
        rows = jobs.run_cleaning(spark, raw, args.out, args.run_time or now)
        print(f"clean rows: {rows.count()}")
    elif args.command == "load":
        result = jobs.load_snapshot(spark, args.snapshot, TABLE, args.store, args.run_time or now)
        print(f"stored rows: {result.counts['stored']}, rejected: {result.rejects.count()}")
    else:
        store.open_prices(spark, TABLE, f"{args.out}/versions")
        result = jobs.run_ingest(
            spark,
            read_table(spark, args.tables, "price_pages"),
            read_table(spark, args.tables, "price_sources"),
            TABLE,
            args.runs_log,
            args.out,
            args.run_id,
            args.run_time or now,
        )
        print(f"ingest {'succeeded' if result.ok else 'failed'}: {result.message or result.rows.count()}")
        return 0 if result.ok else 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

"""Cleaning raw price records into typed, validated, deduplicated rows.

The chain is: normalise column names, parse and check the date, parse and
check the price, keep prices above zero, keep the first valid row per
(date, commodity as written), then normalise names, parse the extraction
time and add calendar parts. Deduplication runs before name normalisation,
so ``Gold`` and ``gold`` on one date both survive as two ``gold`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.functions.scalar import (
    DEFAULT_DATE_FORMATS,
    is_numeric_type,
    normalize_category,
    normalize_commodity,
    parse_date,
    parse_price,
    parse_scraped_at,
)
from pricelab.operators.frames import asc_last, consecutive_index, merge_one_row
from pricelab.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, EXPECTED_CATEGORIES, NATIVE_NAMES
from pricelab.session import checkpointed

REQUIRED_RAW_COLUMNS = ("date", "price", "commodity", "category")

# Unicode whitespace (the White_Space property) as an RE2 character class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Reference SQL (DuckDB) for the cleaned rows of raw_prices; used by tests.
CLEAN_PRICES_SQL = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}')
         THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d,
    regexp_replace(replace(replace(price, '$', ''), ',', ''), '^WS+|WS+$', '', 'g') AS ptxt
  FROM raw_prices
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(ptxt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 THEN TRY_CAST(ptxt AS DOUBLE) END AS p
  FROM parsed
), valid AS (
  SELECT * FROM typed WHERE d IS NOT NULL AND p IS NOT NULL AND isfinite(p) AND p > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY d, commodity ORDER BY seq) AS rn FROM valid
)
SELECT seq, d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  replace(lower(commodity), ' ', '_') AS commodity,
  regexp_replace(lower(category), '^WS+|WS+$', '', 'g') AS category,
  unit, p AS price, source,
  CASE WHEN regexp_full_match(scraped_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
       THEN TRY_CAST(replace(regexp_replace(scraped_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS scraped_at
FROM ranked WHERE rn = 1
""".replace("WS", _WS)


# Reference SQL (DuckDB) for the single cleaning steps over raw_prices.
_TYPED_SQL = """
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '\\d{4}-\\d{1,2}-\\d{1,2}')
         THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d,
    regexp_replace(replace(replace(price, '$', ''), ',', ''), '^WS+|WS+$', '', 'g') AS ptxt
  FROM raw_prices
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(ptxt, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                 AND isfinite(TRY_CAST(ptxt AS DOUBLE)) THEN TRY_CAST(ptxt AS DOUBLE) END AS p
  FROM parsed
)
""".replace("WS", _WS)
DROP_INVALID_DATES_SQL = (
    _TYPED_SQL + "SELECT seq, run_id, d AS date, commodity, price, unit, category, source, scraped_at "
    "FROM typed WHERE d IS NOT NULL"
)
DROP_INVALID_PRICES_SQL = (
    _TYPED_SQL + "SELECT seq, run_id, date, commodity, p AS price, unit, category, source, scraped_at "
    "FROM typed WHERE p IS NOT NULL"
)
DROP_NONPOSITIVE_PRICES_SQL = (
    _TYPED_SQL + "SELECT seq, run_id, date, commodity, p AS price, unit, category, source, scraped_at "
    "FROM typed WHERE p > 0"
)
DEDUPE_FIRST_SQL = (
    _TYPED_SQL + "SELECT DISTINCT seq, d AS date, commodity, p AS price FROM ("
    "SELECT *, min(seq) OVER (PARTITION BY d, commodity) AS first_seq FROM typed WHERE d IS NOT NULL AND p > 0"
    ") WHERE seq = first_seq"
)

# Reference SQL (DuckDB) for the drop counts of the cleaning chain.
CLEANING_REPORT_SQL = (
    """
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '\\d{4}-\\d{1,2}-\\d{1,2}')
         THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d,
    regexp_replace(replace(replace(price, '$', ''), ',', ''), '^WS+|WS+$', '', 'g') AS ptxt
  FROM raw_prices
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(ptxt, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                 AND isfinite(TRY_CAST(ptxt AS DOUBLE)) THEN TRY_CAST(ptxt AS DOUBLE) END AS p
  FROM parsed
)
SELECT count(*) AS rows_in,
  count(*) FILTER (WHERE d IS NULL) AS bad_date,
  count(*) FILTER (WHERE d IS NOT NULL AND p IS NULL) AS bad_price,
  count(*) FILTER (WHERE d IS NOT NULL AND p <= 0) AS nonpositive,
  count(*) FILTER (WHERE d IS NOT NULL AND p > 0)
    - (SELECT count(*) FROM (SELECT DISTINCT d, commodity FROM typed WHERE d IS NOT NULL AND p > 0)) AS duplicate,
  (SELECT count(*) FROM (SELECT DISTINCT d, commodity FROM typed WHERE d IS NOT NULL AND p > 0)) AS rows_out
FROM typed
"""
).replace("WS", _WS)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names, then map native names to ours."""
    names = [c.replace("\ufeff", "").strip().lower() for c in df.columns]
    names = [NATIVE_NAMES.get(n, n) for n in names]
    return df.toDF(*names)


def select_clean_columns(df: DataFrame) -> DataFrame:
    """Keep the nine clean columns that are present, in their fixed order."""
    present = set(df.columns)
    return df.select([c for c in CLEAN_COLUMNS if c in present])


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_RAW_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"raw records lack required columns: {', '.join(missing)}")


def _price_value(df: DataFrame) -> Column:
    field = df.schema["price"].dataType
    return parse_price("price", numeric=is_numeric_type(field))


def drop_invalid_dates(raw: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Keep rows whose date text is a real calendar date; the date becomes typed."""
    return raw.withColumn("date", parse_date("date", formats)).where(F.col("date").isNotNull())


def drop_invalid_prices(raw: DataFrame) -> DataFrame:
    """Keep rows whose price text is a finite plain number; the price becomes a double."""
    return raw.withColumn("price", _price_value(raw)).where(F.col("price").isNotNull())


def drop_nonpositive_prices(raw: DataFrame) -> DataFrame:
    """As drop_invalid_prices, then keep prices strictly above zero."""
    return drop_invalid_prices(raw).where(F.col("price") > 0)


def with_validity(raw: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """All rows with typed date and price, and whether both pass the checks."""
    typed = raw.withColumn("date", parse_date("date", formats)).withColumn("price", _price_value(raw))
    return typed.withColumn("valid", F.coalesce(F.col("date").isNotNull() & (F.col("price") > 0), F.lit(False)))


def valid_rows(raw: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Rows passing the date and price checks, with typed date and price."""
    typed = raw.withColumn("date", parse_date("date", formats)).withColumn("price", _price_value(raw))
    # A null price makes the comparison null, which the filter drops.
    return typed.where(F.col("date").isNotNull() & (F.col("price") > 0))


def dedupe_first(valid: DataFrame, keys: Sequence[str] = ("date", "commodity"), order: str = "seq") -> DataFrame:
    """Keep the row with the lowest ``order`` value per key; identical copies count once.

    This is a grouped minimum over a struct led by ``order``: partial
    aggregation collapses hot keys and repeated lines before the shuffle,
    so one key holding many rows never lands whole in one task. Null keys
    form their own group.
    """
    rest = [c for c in valid.columns if c not in keys and c != order]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_best")
    out = valid.groupBy(*keys).agg(best)
    return out.select(*keys, F.col(f"_best.{order}").alias(order), *[F.col(f"_best.{c}").alias(c) for c in rest])


def clean_prices(raw: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Raw records to clean rows: seq, date, year, month, commodity, category,
    unit, price, source, scraped_at. Optional columns absent from the input
    stay absent; extra columns are dropped."""
    grouped, rest, has_seq = _grouped_rows(raw, formats, counts=False)
    clean = finish_clean(_kept(grouped, rest))
    return clean if has_seq else clean.drop("seq")


def _grouped_rows(
    raw: DataFrame, formats: Sequence[str], counts: bool = True
) -> tuple[DataFrame, list[str], bool]:
    """One row per (parsed date, commodity as written) with its best row:
    valid rows first, then the lowest seq. With ``counts``, also the group's
    numbers of rows failing each rule.

    Date and price are parsed once, in one projection. Validity rides in the
    grouped minimum as its leading field instead of a filter, which would
    evaluate the parsers a second time; a group whose best row is invalid has
    no valid row. Partial aggregation collapses hot keys and repeated lines
    before the shuffle.
    """
    raw = normalize_columns(raw)
    require_columns(raw)
    has_seq = "seq" in raw.columns
    if not has_seq:
        # Without an arrival order, ties break on the remaining columns.
        raw = raw.withColumn("seq", F.lit(None).cast("long"))
    keep = ["seq", "date", "commodity", "price", "category"] + [
        c for c in ("unit", "source", "scraped_at") if c in raw.columns
    ]
    typed = raw.select(keep).withColumn("date", parse_date("date", formats)).withColumn("price", _price_value(raw))
    d_ok = F.col("date").isNotNull()
    p_ok = F.col("price").isNotNull()
    bad = F.coalesce(~(d_ok & (F.col("price") > 0)), F.lit(True))
    rest = [c for c in typed.columns if c not in ("date", "commodity", "seq")]
    aggs = [F.min(F.struct(bad.alias("_bad"), F.col("seq"), *[F.col(c) for c in rest])).alias("_best")]
    if counts:
        aggs += [
            F.count(F.lit(1)).alias("_n"),
            F.count_if(~d_ok).alias("_bd"),
            F.count_if(d_ok & ~p_ok).alias("_bp"),
            F.count_if(d_ok & p_ok & (F.col("price") <= 0)).alias("_np"),
        ]
    return typed.groupBy("date", "commodity").agg(*aggs), rest, has_seq


def _kept(grouped: DataFrame, rest: Sequence[str]) -> DataFrame:
    """The valid best row of each group, as flat columns."""
    return grouped.where(~F.col("_best._bad")).select(
        "date", "commodity", F.col("_best.seq").alias("seq"), *[F.col(f"_best.{c}").alias(c) for c in rest]
    )


_COUNTS = ("_bad", "_n", "_bd", "_bp", "_np")


def _report_from(groups: DataFrame) -> DataFrame:
    """The report from per-group counts (columns ``_n``, ``_bd``, ``_bp``,
    ``_np`` and the best row's ``_bad`` flag)."""
    totals = groups.agg(
        F.sum("_n").alias("rows_in"),
        F.sum("_bd").alias("bad_date"),
        F.sum("_bp").alias("bad_price"),
        F.sum("_np").alias("nonpositive"),
        F.count_if(~F.col("_bad")).alias("rows_out"),
    )
    dup = F.col("rows_in") - F.col("bad_date") - F.col("bad_price") - F.col("nonpositive") - F.col("rows_out")
    return totals.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows_in", "bad_date", "bad_price", "nonpositive")],
        F.coalesce(dup, F.lit(0)).cast("long").alias("duplicate"),
        F.col("rows_out").cast("long").alias("rows_out"),
    )


def clean_with_report(
    raw: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS, order: Sequence[Column] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Clean rows and the cleaning report from one grouped pass over raw.

    Every (date, commodity) group is finished (names normalised, parts
    added), optionally sorted by ``order``, and checkpointed once with its
    counts. The clean rows are the groups with a valid best row, read in the
    stored order; the report sums the counts. Raw is scanned once.
    """
    grouped, rest, has_seq = _grouped_rows(raw, formats)
    flat = grouped.select(
        "date",
        "commodity",
        F.col("_best.seq").alias("seq"),
        *[F.col(f"_best.{c}").alias(c) for c in rest],
        F.col("_best._bad").alias("_bad"),
        "_n",
        "_bd",
        "_bp",
        "_np",
    )
    groups = finish_clean(flat, extra=_COUNTS)
    if order:
        groups = groups.orderBy(*order)
    groups = checkpointed(groups)
    clean = groups.where(~F.col("_bad")).drop(*_COUNTS)
    return (clean if has_seq else clean.drop("seq")), _report_from(groups)


def finish_clean(kept: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """After deduplication: normalise names, parse the extraction time, add
    year and month, and put the clean columns in order (seq first, then the
    ``extra`` columns carried through)."""
    out = kept.withColumn("commodity", normalize_commodity("commodity")).withColumn(
        "category", normalize_category("category")
    )
    if "scraped_at" in out.columns:
        out = out.withColumn("scraped_at", parse_scraped_at("scraped_at"))
    out = out.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    return out.select(["seq"] + [c for c in CLEAN_COLUMNS if c in out.columns] + list(extra))


def cleaning_report(raw: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """One row: rows in, rows charged to the first rule they fail, rows out.

    rows_in = bad_date + bad_price + nonpositive + duplicate + rows_out. One
    grouped pass over raw: each (date, commodity) group counts its failing
    rows and whether it keeps a row; the report sums the groups.
    """
    grouped, _, _ = _grouped_rows(raw, formats)
    return _report_from(grouped.withColumn("_bad", F.col("_best._bad")))


# Reference SQL (DuckDB) for each stored row's rank in canonical order.
SORT_CANONICAL_SQL = """
SELECT id, row_number() OVER (
  ORDER BY category NULLS LAST, commodity NULLS LAST, date NULLS LAST, id NULLS LAST) AS rank
FROM price_history
"""


def sort_canonical(df: DataFrame, tie_break: str = "id") -> DataFrame:
    """Order by category, commodity, date, then a unique tie-break; nulls last."""
    return df.orderBy(*asc_last("category", "commodity", "date", tie_break))


def canonical_rank(df: DataFrame, tie_break: str = "id") -> DataFrame:
    """Each row's 1-based rank in canonical order, numbered without a single-task window."""
    return consecutive_index(df, asc_last("category", "commodity", "date", tie_break), name="rank")


def dataset_checks(
    raw: DataFrame,
    clean: DataFrame,
    stats: DataFrame,
    min_rows: int = 50,
    min_commodities: int = 10,
    expected_categories: Sequence[str] = tuple(EXPECTED_CATEGORIES),
) -> DataFrame:
    """Eight checks of a cleaned dataset: (check, observed, passed)."""
    required = ["date", "commodity", "category", "price"]
    missing = [c for c in required if c not in clean.columns]
    # The other checks still run, on nulls.
    clean = clean.withColumns({c: F.lit(None).cast(CLEAN_SCHEMA[c].dataType) for c in missing})
    raw_n = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    clean_m = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("price") <= 0).alias("nonpositive"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
    )
    commodities = clean.where(F.col("commodity").isNotNull()).select("commodity").distinct()
    n_comm = commodities.agg(F.count(F.lit(1)).alias("n_commodities"))
    cats = (
        clean.where(F.col("category").isNotNull())
        .select("category")
        .distinct()
        .agg(F.array_join(F.sort_array(F.collect_list("category")), ",").alias("categories"))
    )
    per_comm = stats.where(F.col("commodity").isNotNull()).groupBy("commodity").agg(F.count(F.lit(1)).alias("_s"))
    covered = (
        commodities.join(per_comm, "commodity", "left")
        .agg(
            F.count_if(F.col("_s") == 1).alias("covered"),
            F.count(F.lit(1)).alias("to_cover"),
        )
    )
    m = merge_one_row(raw_n, clean_m, n_comm, cats, covered)
    expected = ",".join(sorted(expected_categories))
    rows = [
        ("required_columns", F.lit("missing: " + ",".join(missing) if missing else "present"), F.lit(not missing)),
        ("min_rows", F.col("clean_rows").cast("string"), F.col("clean_rows") >= min_rows),
        ("min_commodities", F.col("n_commodities").cast("string"), F.col("n_commodities") >= min_commodities),
        ("positive_prices", F.concat(F.col("nonpositive").cast("string"), F.lit(" at or below zero")), F.col("nonpositive") == 0),
        ("dates_present", F.concat(F.col("null_dates").cast("string"), F.lit(" null dates")), F.col("null_dates") == 0),
        ("category_set", F.coalesce(F.col("categories"), F.lit("")), F.coalesce(F.col("categories"), F.lit("")) == expected),
        (
            "clean_within_raw",
            F.concat(F.col("clean_rows").cast("string"), F.lit(" of "), F.col("raw_rows").cast("string")),
            F.col("clean_rows") <= F.col("raw_rows"),
        ),
        (
            "stats_per_commodity",
            F.concat(F.col("covered").cast("string"), F.lit("/"), F.col("to_cover").cast("string")),
            F.col("covered") == F.col("to_cover"),
        ),
    ]
    checks = F.array(
        *[F.struct(F.lit(n).alias("check"), o.alias("observed"), F.coalesce(p, F.lit(False)).alias("passed")) for n, o, p in rows]
    )
    return m.select(F.inline(checks))


# Reference SQL (DuckDB) for valid raw rows whose price differs from the kept
# first row of their date and commodity.
PRICE_REVISIONS_SQL = (
    _TYPED_SQL
    + """, valid AS (SELECT * FROM typed WHERE d IS NOT NULL AND p > 0),
kept AS (SELECT DISTINCT ON (d, commodity) d, commodity, seq AS kept_seq, p AS kept_price
         FROM valid ORDER BY d, commodity, seq)
SELECT DISTINCT v.seq, v.run_id, v.d AS date, v.commodity, v.p AS price, k.kept_seq, k.kept_price
FROM valid v JOIN kept k ON v.d = k.d AND v.commodity IS NOT DISTINCT FROM k.commodity
WHERE v.p <> k.kept_price
"""
)


def price_revisions(raw: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Valid raw rows whose price differs from the kept (first valid) row of
    the same date and commodity as written: values revised by later scrapes.
    Repeated lines with one seq count once.

    The kept rows come from the same grouped minimum as cleaning; the join
    back to the valid rows is an equi-join on the key (adaptive execution
    splits a hot key).
    """
    raw = normalize_columns(raw)
    require_columns(raw)
    cols = ["seq", "run_id", "date", "commodity", "price"] if "run_id" in raw.columns else ["seq", "date", "commodity", "price"]
    valid = valid_rows(raw.select(cols), formats).dropDuplicates(["seq"])
    kept = dedupe_first(valid.select("seq", "date", "commodity", "price")).select(
        F.col("date").alias("_d"), F.col("commodity").alias("_c"), F.col("seq").alias("kept_seq"), F.col("price").alias("kept_price")
    )
    cond = (valid["date"] == kept["_d"]) & valid["commodity"].eqNullSafe(kept["_c"])
    out = valid.join(kept, cond).where(F.col("price") != F.col("kept_price"))
    return out.select(*cols, "kept_seq", "kept_price")

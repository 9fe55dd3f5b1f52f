"""Per-series statistics and the analysis page's figures.

Aggregates are algebraic (partial aggregation before the shuffle) except
the exact median, which is found by narrowing: bucket counts per series,
then distinct-value counts inside the one or two buckets holding the
middle ranks. No series is ever gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pricelab.functions.scalar import round4, round_half_up
from pricelab.operators.frames import asc_last, merge_one_row, with_previous
from pricelab.schema import DEFAULT_SELECTION
from pricelab.session import checkpointed

SERIES_KEYS = ("category", "commodity", "unit")

# Reference SQL (DuckDB) over price_history for the stored-table summary.
SERIES_SUMMARY_SQL = """
SELECT category, commodity, unit, count(*) AS n_obs,
  round_even(min(price) * 10000, 0) / 10000 AS price_min,
  round_even(max(price) * 10000, 0) / 10000 AS price_max,
  round_even(CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) / count(*) * 10000, 0) / 10000 AS price_mean,
  min(date) AS first_date, max(date) AS last_date
FROM price_history GROUP BY category, commodity, unit
ORDER BY category NULLS LAST, commodity NULLS LAST, unit NULLS LAST
"""

# Reference SQL (DuckDB) for the per-category summary of clean rows;
# {clean} is replaced by the clean-rows query.
CATEGORY_SUMMARY_SQL = """
SELECT category, count(DISTINCT commodity) AS n_commodities, count(*) AS n_rows
FROM ({clean}) c WHERE category IS NOT NULL GROUP BY category
"""

# Reference SQL (DuckDB) for series statistics of clean rows; {clean} is
# replaced by the clean-rows query.
SERIES_STATS_SQL = """
SELECT category, commodity, unit, count(*) AS n_obs, min(price) AS price_min, max(price) AS price_max,
  round_even(CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) / count(*) * 10000, 0) / 10000 AS price_mean,
  round_even(median(price) * 10000, 0) / 10000 AS price_median,
  round_even(stddev_samp(price) * 10000, 0) / 10000 AS price_stddev,
  min(date) AS first_date, max(date) AS last_date
FROM ({clean}) c
WHERE category IS NOT NULL AND commodity IS NOT NULL AND unit IS NOT NULL
GROUP BY category, commodity, unit ORDER BY category, commodity, unit
"""

# Reference SQL (DuckDB) for the analysis page over the default selection:
# seven named commodities and the five latest years.
SELECTION_SQL = """
SELECT * FROM price_history
WHERE commodity IN ('gold', 'silver', 'copper', 'crude_oil', 'natural_gas', 'cocoa', 'coffee')
  AND year IN (SELECT DISTINCT year FROM price_history WHERE year IS NOT NULL ORDER BY year DESC LIMIT 5)
"""

SELECTION_KPIS_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT commodity) AS n_commodities, count(DISTINCT category) AS n_categories,
  CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year
FROM ({SELECTION_SQL})
"""

LATEST_YEAR_MEANS_SQL = f"""
WITH s AS ({SELECTION_SQL})
SELECT commodity, CAST(year AS INTEGER) AS year,
  CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS price_mean
FROM s WHERE commodity IS NOT NULL AND year = (SELECT max(year) FROM s)
GROUP BY commodity, year ORDER BY price_mean DESC
"""

PRICE_MATRIX_SQL = f"""
WITH s AS (SELECT * FROM ({SELECTION_SQL}) WHERE commodity IS NOT NULL),
cells AS (SELECT date, commodity, CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS price_mean
          FROM s GROUP BY date, commodity),
full_dates AS (SELECT date FROM cells GROUP BY date
               HAVING count(*) = (SELECT count(DISTINCT commodity) FROM s))
SELECT date, commodity, price_mean FROM cells WHERE date IN (SELECT date FROM full_dates)
"""

FILTER_OPTIONS_SQL = """
SELECT
  (SELECT coalesce(list(commodity ORDER BY commodity), []) FROM (SELECT DISTINCT commodity FROM price_history WHERE commodity IS NOT NULL)) AS commodities,
  (SELECT coalesce(list(CAST(year AS INTEGER) ORDER BY year DESC), []) FROM (SELECT DISTINCT year FROM price_history WHERE year IS NOT NULL)) AS years
"""


def _correlation_sql(date_expr: str) -> str:
    return f"""
WITH s AS (SELECT *, {date_expr} AS d FROM ({SELECTION_SQL}) WHERE commodity IS NOT NULL),
cells AS (SELECT d, commodity, CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS v FROM s GROUP BY d, commodity),
names AS (SELECT DISTINCT commodity FROM s),
full_dates AS (SELECT d FROM cells GROUP BY d HAVING count(*) = (SELECT count(*) FROM names)),
m AS (SELECT * FROM cells WHERE d IN (SELECT d FROM full_dates)),
pairs AS (
  SELECT x.commodity AS ca, y.commodity AS cb, count(*) AS n, corr(x.v, y.v) AS c,
         stddev_samp(x.v) AS sa, stddev_samp(y.v) AS sb
  FROM m x JOIN m y ON x.d = y.d GROUP BY 1, 2)
SELECT a.commodity AS commodity_a, b.commodity AS commodity_b,
  CASE WHEN p.n >= 2 AND p.sa > 0 AND p.sb > 0
       THEN CASE WHEN a.commodity = b.commodity THEN 1.0 ELSE greatest(-1.0, least(1.0, p.c)) END END AS corr
FROM names a CROSS JOIN names b LEFT JOIN pairs p ON p.ca = a.commodity AND p.cb = b.commodity
"""


PRICE_CORRELATION_SQL = _correlation_sql("date")
MONTHLY_PRICE_CORRELATION_SQL = _correlation_sql("date_trunc('month', date)")

DETAIL_ROWS_SQL = f"""
SELECT date, commodity, category, price, unit, source FROM ({SELECTION_SQL}) ORDER BY date DESC
"""

LAST_POINTS_SQL = """
WITH r AS (SELECT commodity, id, date, price,
             row_number() OVER (PARTITION BY commodity ORDER BY date DESC, id DESC) AS rk
           FROM price_history WHERE commodity IS NOT NULL)
SELECT commodity, id, date, price,
  CAST(row_number() OVER (PARTITION BY commodity ORDER BY date, id) AS INTEGER) AS point_no
FROM r WHERE rk <= 30
"""

_BUCKETS_PER_OCTAVE = 1024
_BUCKET_OFFSET = 1 << 40


_EXACT = T.DecimalType(38, 10)


def _lossless(price: Column) -> Column:
    """The price as a decimal where that keeps its double value, else null."""
    exact = price.try_cast(_EXACT)
    return F.when(exact.cast("double") == price, exact)


def exact_mean(price: Column | str) -> Column:
    """Mean as an exact decimal sum over the count, independent of partitioning.

    A group with a price too large or too fine for the decimal takes the mean of doubles."""
    p = F.col(price) if isinstance(price, str) else price
    exact = F.when(F.count(_lossless(p)) == F.count(p), F.try_sum(_lossless(p)))
    return F.coalesce(exact.cast("double") / F.count(p), F.avg(p))


def _value_bucket(v: Column) -> Column:
    """An order-preserving bucket: about 1/1024 of an octave wide."""
    lg = F.floor(F.log2(F.abs(v)) * _BUCKETS_PER_OCTAVE) + F.lit(_BUCKET_OFFSET)
    return F.when(v > 0, lg).when(v < 0, -lg).otherwise(F.lit(0).cast("long"))


def _bucketed(df: DataFrame, keys: Sequence[str], value: str, extra: Sequence[str] = ()) -> DataFrame:
    data = df.select(*keys, F.col(value).alias("_v"), *extra).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    return data.withColumn("_b", _value_bucket(F.col("_v")))


def _median_from_buckets(data: DataFrame, per_bucket: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Middle values from bucket counts (``_c`` per key and ``_b``) and the
    bucketed rows: only the one or two buckets holding the middle ranks are
    read again, as distinct-value counts."""
    keys = list(keys)
    run = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    per_bucket = per_bucket.withColumn("_hi", F.sum("_c").over(run)).withColumn("_n", F.sum("_c").over(whole))
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    lo = F.col("_hi") - F.col("_c")
    targets = per_bucket.where(((lo < k1) & (k1 <= F.col("_hi"))) | ((lo < k2) & (k2 <= F.col("_hi")))).select(
        *keys, "_b", lo.alias("_lo"), "_n"
    )
    inside = data.select(*keys, "_b", "_v").join(targets, [*keys, "_b"])
    counts = inside.groupBy(*keys, "_b", "_v", "_lo", "_n").agg(F.count(F.lit(1)).alias("_vc"))
    run2 = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_rhi", F.col("_lo") + F.sum("_vc").over(run2))
    rlo = F.col("_rhi") - F.col("_vc")
    picked = counts.select(
        *keys,
        F.when((rlo < k1) & (k1 <= F.col("_rhi")), F.col("_v")).alias("_v1"),
        F.when((rlo < k2) & (k2 <= F.col("_rhi")), F.col("_v")).alias("_v2"),
    )
    return picked.groupBy(*keys).agg(((F.max("_v1") + F.max("_v2")) / 2.0).alias("median"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when
    the count is even). Groups with a null key are not supported; nulls in
    ``value`` are ignored.

    Pass 1 counts rows per (group, bucket); a window over that small table
    finds the bucket(s) holding the middle ranks. Pass 2 counts distinct
    values only inside those buckets, whose width bounds their size, and
    reads the middle values off a running count.
    """
    keys = list(keys)
    data = _bucketed(df, keys, value)
    per_bucket = data.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    return _median_from_buckets(data, per_bucket, keys)


def series_stats(clean: DataFrame) -> DataFrame:
    """Per (category, commodity, unit) with no null key: count, min, max, mean,
    exact median, sample deviation (4 decimals, ties to even) and date range.

    One pass aggregates per (series, value bucket): count, min, max, exact
    sum, mean, variance and dates. The small bucket table gives the series
    figures (deviations merged from bucket moments) and the buckets holding
    the middle ranks; a second pass reads only those buckets for the median.
    """
    keys = list(SERIES_KEYS)
    base = clean.where(F.col("category").isNotNull() & F.col("commodity").isNotNull() & F.col("unit").isNotNull())
    data = _bucketed(base, keys, "price", extra=("date",))
    per_bucket = data.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_c"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.try_sum(_lossless(F.col("_v"))).alias("_sum"),
        F.count(_lossless(F.col("_v"))).alias("_exact"),
        F.avg("_v").alias("_mean"),
        F.var_pop("_v").alias("_var"),
        F.min("date").alias("_d0"),
        F.max("date").alias("_d1"),
    )
    whole = Window.partitionBy(*keys)
    n = F.sum("_c").over(whole)
    exact = F.when(F.sum("_exact").over(whole) == n, F.try_sum("_sum").over(whole))
    mean = F.coalesce(exact.cast("double") / n, F.sum(F.col("_mean") * (F.col("_c") / n)).over(whole))
    # Chan et al.: M2 = sum of bucket M2 + sum of n_b * (mean_b - mean)^2.
    m2 = F.col("_var") * F.col("_c") + F.col("_c") * F.pow(F.col("_mean") - mean, 2)
    series = (
        per_bucket.select(*keys, n.alias("_n"), mean.alias("_gmean"), m2.alias("_m2"), "_min", "_max", "_d0", "_d1")
        .groupBy(*keys)
        .agg(
            F.first("_n").alias("n_obs"),
            F.min("_min").alias("price_min"),
            F.max("_max").alias("price_max"),
            F.first("_gmean").alias("_mean"),
            F.sum("_m2").alias("_m2"),
            F.min("_d0").alias("first_date"),
            F.max("_d1").alias("last_date"),
        )
    )
    sd = F.when(F.col("n_obs") > 1, F.sqrt(F.greatest(F.col("_m2"), F.lit(0.0)) / (F.col("n_obs") - 1)))
    med = _median_from_buckets(data, per_bucket.select(*keys, "_b", "_c"), keys)
    out = series.join(med, keys, "left")
    return out.select(
        *keys,
        F.col("n_obs").cast("long"),
        "price_min",
        "price_max",
        round4("_mean").alias("price_mean"),
        round4("median").alias("price_median"),
        round4(sd).alias("price_stddev"),
        "first_date",
        "last_date",
    ).orderBy(*keys)


def series_summary(prices: DataFrame) -> DataFrame:
    """Per (category, commodity, unit) of the stored table, null groups kept:
    row count, rounded min, max and mean, first and last date."""
    keys = list(SERIES_KEYS)
    agg = prices.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("price").alias("_min"),
        F.max("price").alias("_max"),
        exact_mean("price").alias("_mean"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return agg.select(
        *keys,
        F.col("n_obs").cast("long"),
        round4("_min").alias("price_min"),
        round4("_max").alias("price_max"),
        round4("_mean").alias("price_mean"),
        "first_date",
        "last_date",
    ).orderBy(*asc_last(*keys))


def category_summary(clean: DataFrame) -> DataFrame:
    """Per non-null category: distinct non-null commodities and rows."""
    return (
        clean.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count_distinct("commodity").cast("long").alias("n_commodities"),
            F.count(F.lit(1)).cast("long").alias("n_rows"),
        )
    )


def approx_series_median(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per series from a mergeable quantile sketch."""
    keys = list(SERIES_KEYS)
    base = prices.where(F.col("category").isNotNull() & F.col("commodity").isNotNull() & F.col("unit").isNotNull())
    return base.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_obs"),
        F.percentile_approx("price", 0.5, accuracy).alias("price_median_approx"),
    )


# The analysis page --------------------------------------------------------


def latest_years(prices: DataFrame, n: int = 5) -> DataFrame:
    """The n greatest distinct non-null years (at most n rows)."""
    return prices.where(F.col("year").isNotNull()).select("year").distinct().orderBy(F.desc("year")).limit(n)


def filter_selection(
    prices: DataFrame,
    commodities: Sequence[str] | None = tuple(DEFAULT_SELECTION),
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Rows for the chosen commodities and years. ``years=None`` means the five
    latest years of the whole table; an empty list means no filter."""
    out = prices
    if commodities:
        out = out.where(F.col("commodity").isin(list(commodities)))
    if years is None:
        # At most five rows: a proven bound for a broadcast.
        out = out.join(F.broadcast(latest_years(prices)), "year", "left_semi")
    elif years:
        out = out.where(F.col("year").isin([int(y) for y in years]))
    return out.select(prices.columns)


def filter_options(prices: DataFrame) -> DataFrame:
    """One row: distinct commodities ascending, distinct years descending."""
    comm = (
        prices.where(F.col("commodity").isNotNull())
        .select("commodity")
        .distinct()
        .agg(F.sort_array(F.collect_list("commodity")).alias("commodities"))
    )
    years = (
        prices.where(F.col("year").isNotNull())
        .select("year")
        .distinct()
        .agg(F.sort_array(F.collect_list("year"), asc=False).alias("years"))
    )
    return merge_one_row(comm, years).select(
        F.coalesce("commodities", F.array().cast("array<string>")).alias("commodities"),
        F.coalesce("years", F.array().cast("array<int>")).alias("years"),
    )


def selection_kpis(selection: DataFrame) -> DataFrame:
    """Rows, distinct commodities and categories, first and last year."""
    return selection.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("commodity").cast("long").alias("n_commodities"),
        F.count_distinct("category").cast("long").alias("n_categories"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )


def latest_year_means(selection: DataFrame) -> DataFrame:
    """Mean price per commodity in the selection's latest year, highest first."""
    latest = selection.agg(F.max("year").alias("_y"))
    rows = selection.where(F.col("commodity").isNotNull()).join(
        F.broadcast(latest), F.col("year") == F.col("_y")
    )
    return (
        rows.groupBy("commodity", "_y")
        .agg(exact_mean("price").alias("price_mean"))
        .select("commodity", F.col("_y").cast("int").alias("year"), "price_mean")
        .orderBy(F.desc("price_mean"), "commodity")
    )


def _prices_by_date(selection: DataFrame, grain: str) -> tuple[DataFrame, Column]:
    """One row for each date with the mean price of each commodity, as an array
    sorted by commodity, and the number of commodities in the whole selection.

    Stored once: what follows reads these rows instead of the selection.
    """
    base = selection.where(F.col("commodity").isNotNull())
    if grain == "month":
        base = base.withColumn("date", F.trunc("date", "month"))
    elif grain != "day":
        raise ValueError(f"unknown grain: {grain}")
    means = base.groupBy("date", "commodity").agg(exact_mean("price").alias("price_mean"))
    cells = F.array_sort(F.collect_list(F.struct("commodity", "price_mean"))).alias("cells")
    dates = checkpointed(means.groupBy("date").agg(cells))
    return dates, _names(dates).agg(F.count(F.lit(1)).cast("int")).scalar()


def _names(dates: DataFrame) -> DataFrame:
    return dates.select(F.explode("cells.commodity").alias("commodity")).distinct()


def price_matrix(selection: DataFrame, grain: str = "day") -> DataFrame:
    """Long-form date x commodity means, only on dates where every selected
    commodity has a price. ``grain='month'`` first moves dates to the month."""
    dates, k = _prices_by_date(selection, grain)
    return dates.where(F.size("cells") == k).select("date", F.inline("cells"))


_GRAM_SCHEMA = T.StructType(
    [
        T.StructField("a", T.LongType()),
        T.StructField("b", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("sa", T.DoubleType()),
        T.StructField("sb", T.DoubleType()),
        T.StructField("saa", T.DoubleType()),
        T.StructField("sbb", T.DoubleType()),
        T.StructField("sab", T.DoubleType()),
    ]
)


def _gram_partials():
    """Per partition: sums and cross products of the date vectors less ``origin``.
    Every vector has one value per selected commodity, so k is its length."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = 0
        s = g = None
        for batch in batches:
            if batch.empty:
                continue
            x = np.stack(batch["v"].to_numpy()) - batch["origin"].iloc[0]
            if g is None:
                s = np.zeros(x.shape[1])
                g = np.zeros((x.shape[1], x.shape[1]))
            n += x.shape[0]
            s += x.sum(axis=0)
            g += x.T @ x
        if n == 0:
            return
        k = g.shape[0]
        a, b = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        a, b = a.ravel(), b.ravel()
        d = np.diag(g)
        yield pd.DataFrame(
            {"a": a, "b": b, "n": n, "sa": s[a], "sb": s[b], "saa": d[a], "sbb": d[b], "sab": g.ravel()}
        )
    return run


def price_correlation(selection: DataFrame, grain: str = "day") -> DataFrame:
    """Pearson correlation of price levels for every ordered pair of selected
    commodities, over the dates on which all of them have a price.

    No pair rows are produced per date: each date becomes one centred vector
    and partitions add up the cross-product matrix, k x k per partition.
    Null when fewer than two complete dates or either series is constant.
    """
    dates, k = _prices_by_date(selection, grain)
    # One row per selected commodity: numbering them in one task is bounded by k.
    idx = _names(dates).select("commodity", (F.row_number().over(Window.orderBy("commodity")) - 1).cast("long").alias("i"))
    vectors = dates.where(F.size("cells") == k).select("date", F.col("cells.price_mean").alias("v"))
    # Counted from the first date, prices stay small, and those of a constant series are 0.
    origin = vectors.agg(F.min_by("v", "date")).scalar()
    partial = vectors.select("v", origin.alias("origin")).mapInPandas(_gram_partials(), _GRAM_SCHEMA)
    tot = partial.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    na = idx.select(F.col("i").alias("a"), F.col("commodity").alias("commodity_a"), F.explode(F.sequence(F.lit(0).cast("long"), k.cast("long") - 1)).alias("b"))
    nb = idx.select(F.col("i").alias("b"), F.col("commodity").alias("commodity_b"))
    j = na.join(nb, "b").join(tot, ["a", "b"], "left")
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    raw = F.try_divide(cov, F.sqrt(va * vb))
    defined = F.col("n").isNotNull() & (F.col("n") >= 2) & (va > 0) & (vb > 0)
    corr = F.when(defined & (F.col("a") == F.col("b")), F.lit(1.0)).when(
        defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))
    )
    return j.select("commodity_a", "commodity_b", corr.alias("corr"))


def monthly_price_correlation(selection: DataFrame) -> DataFrame:
    """As price_correlation over monthly means and complete months."""
    return price_correlation(selection, grain="month")


def detail_rows(selection: DataFrame) -> DataFrame:
    """Date, commodity, category, price, unit and source, newest first."""
    return selection.select("date", "commodity", "category", "price", "unit", "source").orderBy(F.desc("date"))


def price_series(selection: DataFrame) -> DataFrame:
    """One row per commodity with its (date, price) points sorted by date, price.

    Points are sorted per (commodity, year) first, in parallel; the final
    step only concatenates already sorted yearly pieces.
    """
    base = selection.where(F.col("commodity").isNotNull())
    pieces = base.groupBy("commodity", F.year("date").alias("_y")).agg(
        F.sort_array(F.collect_list(F.struct("date", "price"))).alias("_pts")
    )
    whole = pieces.groupBy("commodity").agg(F.sort_array(F.collect_list(F.struct("_y", "_pts"))).alias("_all"))
    return whole.select(
        "commodity",
        F.flatten(F.transform("_all", lambda p: p["_pts"])).alias("points"),
    )


def last_points(prices: DataFrame, n: int = 30) -> DataFrame:
    """The last n observations of each commodity, numbered 1 (oldest) to k."""
    newest = Window.partitionBy("commodity").orderBy(F.desc("date"), F.desc("id"))
    kept = (
        prices.where(F.col("commodity").isNotNull())
        .withColumn("_r", F.row_number().over(newest))
        .where(F.col("_r") <= n)
    )
    oldest = Window.partitionBy("commodity").orderBy(F.asc("date"), F.asc("id"))
    return kept.select(
        "commodity", "id", "date", "price", F.row_number().over(oldest).cast("int").alias("point_no")
    )


def headline_metrics(prices: DataFrame, runs: DataFrame, commodity: str = "gold") -> DataFrame:
    """Total rows, one commodity's mean price to 2 places and the latest run start."""
    total = prices.agg(F.count(F.lit(1)).cast("long").alias("n_obs"))
    summary = series_summary(prices).where(F.col("commodity") == commodity)
    first = summary.agg(
        F.min(
            F.struct(
                F.col("category").isNull(), F.col("category"), F.col("commodity"),
                F.col("unit").isNull(), F.col("unit"), F.col("price_mean"),
            )
        ).alias("_f")
    ).select(round_half_up(F.col("_f.price_mean"), 2).alias("gold_price_mean"))
    last = runs.agg(F.max("started_at").alias("last_run_started_at"))
    return merge_one_row(total, first, last).select(
        F.coalesce("n_obs", F.lit(0).cast("long")).alias("n_obs"), "gold_price_mean", "last_run_started_at"
    )


# Reference SQL (DuckDB) for the change from the previous observation.
PRICE_CHANGES_SQL = """
SELECT id, commodity, date, price,
  lag(date) OVER w AS prev_date, lag(price) OVER w AS prev_price,
  price - lag(price) OVER w AS change,
  (price - lag(price) OVER w) * 100.0 / lag(price) OVER w AS change_pct
FROM price_history WHERE commodity IS NOT NULL AND date IS NOT NULL
WINDOW w AS (PARTITION BY commodity ORDER BY date, id)
"""


def price_changes(prices: DataFrame) -> DataFrame:
    """Each observation with the previous one of the same commodity (order:
    date, then id) and the change from it, absolute and in percent.

    A long series spreads over tasks; see ``with_previous``.
    """
    base = prices.where(F.col("commodity").isNotNull() & F.col("date").isNotNull()).select("id", "commodity", "date", "price")
    out = with_previous(base, ["commodity"], ["date", "id"], ["date", "price"]).select(
        "id", "commodity", "date", "price", F.col("_previous.date").alias("prev_date"), F.col("_previous.price").alias("prev_price")
    )
    change = F.col("price") - F.col("prev_price")
    return out.select(
        "*",
        change.alias("change"),
        F.try_divide(change * 100.0, F.col("prev_price")).alias("change_pct"),
    )


# Reference SQL (DuckDB) for commodities stored under several units or categories.
UNIT_CONFLICTS_SQL = """
SELECT commodity, count(DISTINCT unit) AS n_units, count(DISTINCT category) AS n_categories,
  count(*) FILTER (WHERE unit IS NULL) AS null_units, count(*) AS n_rows
FROM price_history WHERE commodity IS NOT NULL GROUP BY commodity
HAVING count(DISTINCT unit) > 1 OR count(DISTINCT category) > 1 OR count(*) FILTER (WHERE unit IS NULL) > 0
"""


def unit_conflicts(prices: DataFrame) -> DataFrame:
    """Commodities stored under more than one unit or category, or with rows
    lacking a unit: each breaks the one-statistics-row-per-commodity rule."""
    base = prices.where(F.col("commodity").isNotNull())
    per = base.groupBy("commodity").agg(
        F.count_distinct("unit").alias("n_units"),
        F.count_distinct("category").alias("n_categories"),
        F.count_if(F.col("unit").isNull()).alias("null_units"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per.where((F.col("n_units") > 1) | (F.col("n_categories") > 1) | (F.col("null_units") > 0)).select(
        "commodity",
        F.col("n_units").cast("long"),
        F.col("n_categories").cast("long"),
        F.col("null_units").cast("long"),
        F.col("n_rows").cast("long"),
    )


# Reference SQL (DuckDB) for catalog sources lagging the newest stored date by
# more than 30 days (sources without stored rows included).
STALE_SOURCES_SQL = """
WITH last AS (SELECT source, max(date) AS last_date FROM price_history WHERE source IS NOT NULL GROUP BY source),
newest AS (SELECT max(date) AS d FROM price_history)
SELECT s.source_id, s.commodity, s.url, l.last_date,
  CAST(date_diff('day', l.last_date, (SELECT d FROM newest)) AS INTEGER) AS days_behind
FROM price_sources s LEFT JOIN last l ON l.source = s.url
WHERE l.last_date IS NULL OR date_diff('day', l.last_date, (SELECT d FROM newest)) > 30
"""


def stale_sources(prices: DataFrame, catalog: DataFrame, max_days: int = 30) -> DataFrame:
    """Catalog sources whose newest stored observation is more than
    ``max_days`` before the newest date in the table, or that have none."""
    last = prices.where(F.col("source").isNotNull()).groupBy("source").agg(F.max("date").alias("last_date"))
    newest = prices.agg(F.max("date")).scalar()
    joined = catalog.join(last, catalog["url"] == last["source"], "left")
    behind = F.datediff(newest, F.col("last_date"))
    return joined.where(F.col("last_date").isNull() | (behind > max_days)).select(
        "source_id", "commodity", "url", "last_date", behind.cast("int").alias("days_behind")
    )


# Reference SQL (DuckDB) for month-over-month change of monthly mean prices.
MONTHLY_RETURNS_SQL = """
WITH m AS (
  SELECT commodity, CAST(date_trunc('month', date) AS DATE) AS month,
    CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS price_mean
  FROM price_history WHERE commodity IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT commodity, month, price_mean,
  lag(month) OVER w AS prev_month, lag(price_mean) OVER w AS prev_mean,
  price_mean - lag(price_mean) OVER w AS change,
  (price_mean - lag(price_mean) OVER w) * 100.0 / lag(price_mean) OVER w AS change_pct
FROM m WINDOW w AS (PARTITION BY commodity ORDER BY month)
"""


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Monthly mean price per commodity and its change from the previous
    month that has data, absolute and in percent.

    Rows are first reduced to one per (commodity, month) by a partial
    aggregation, so the window runs over at most one row per month of a
    commodity, whatever the number of observations.
    """
    monthly = (
        prices.where(F.col("commodity").isNotNull() & F.col("date").isNotNull())
        .groupBy("commodity", F.trunc("date", "month").alias("month"))
        .agg(exact_mean("price").alias("price_mean"))
    )
    w = Window.partitionBy("commodity").orderBy("month")
    prev_mean = F.lag("price_mean").over(w)
    change = F.col("price_mean") - prev_mean
    return monthly.select(
        "commodity",
        "month",
        "price_mean",
        F.lag("month").over(w).alias("prev_month"),
        prev_mean.alias("prev_mean"),
        change.alias("change"),
        F.try_divide(change * 100.0, prev_mean).alias("change_pct"),
    )


SERIES_GAPS_SQL = """
WITH d AS (SELECT DISTINCT commodity, date FROM price_history WHERE commodity IS NOT NULL AND isodow(date) < 6),
spans AS (SELECT commodity, min(date) AS a, max(date) AS b, count(*) AS n FROM d GROUP BY commodity),
due AS (SELECT commodity, n, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS missing_date FROM spans),
days AS (SELECT *, count(*) OVER (PARTITION BY commodity) AS total FROM due WHERE isodow(missing_date) < 6)
SELECT commodity, missing_date FROM days
WHERE 2 * n >= total AND NOT EXISTS (SELECT 1 FROM d WHERE d.commodity = days.commodity AND d.date = days.missing_date)
"""


def series_gaps(prices: DataFrame) -> DataFrame:
    """Business days (Monday to Friday) without a row in daily series.

    A series is daily if it has rows on at least half of the business days from
    its first to its last. Weekend dates and repeated rows don't count."""
    days = prices.where(F.col("commodity").isNotNull() & (F.weekday("date") < 5)).select("commodity", "date").distinct()
    spans = days.groupBy("commodity").agg(F.min("date").alias("_a"), F.max("date").alias("_b"), F.count(F.lit(1)).alias("_n"))
    due = F.filter(F.sequence("_a", "_b"), lambda d: F.weekday(d) < 5)
    daily = spans.withColumn("_due", due).where(2 * F.col("_n") >= F.size("_due"))
    expected = daily.select("commodity", F.explode("_due").alias("missing_date"))
    return expected.join(days.withColumnRenamed("date", "missing_date"), ["commodity", "missing_date"], "left_anti")


# Reference SQL (DuckDB) for the chained monthly index of each category.
CATEGORY_INDEX_SQL = """
WITH m AS (
  SELECT category, commodity, CAST(date_trunc('month', date) AS DATE) AS month, avg(price) AS p
  FROM price_history WHERE category IS NOT NULL GROUP BY 1, 2, 3),
months AS (
  SELECT category, month, lag(month) OVER (PARTITION BY category ORDER BY month) AS prev
  FROM (SELECT DISTINCT category, month FROM m)),
links AS (
  SELECT k.category, k.month, count(b.p) AS n, coalesce(avg(ln(a.p / b.p)), 0) AS change
  FROM months k
  LEFT JOIN m a ON a.category = k.category AND a.month = k.month
  LEFT JOIN m b ON b.category = k.category AND b.month = k.prev AND b.commodity = a.commodity
  GROUP BY 1, 2)
SELECT category, month, 100 * exp(sum(change) OVER (PARTITION BY category ORDER BY month)) AS index_value, n AS n_commodities
FROM links
"""


def category_index(prices: DataFrame) -> DataFrame:
    """Monthly price index per category, 100 in its first month.

    Each month moves the index by the geometric mean of the price changes of
    the commodities that also have prices in the category's previous month, so
    units never mix. Without such commodities the index stays. Rows without a
    category, commodity or date are left out.

    Observations shrink to one row per commodity and month first, then to one
    per pair of months; the windows see no more than that.
    """
    monthly = (
        prices.where(F.col("category").isNotNull() & F.col("commodity").isNotNull() & F.col("date").isNotNull())
        .groupBy("category", "commodity", F.trunc("date", "month").alias("month"))
        .agg(F.ln(exact_mean("price")).alias("_log"))
    )
    own = Window.partitionBy("category", "commodity").orderBy("month")
    pairs = (
        monthly.withColumns({"_since": F.lag("month").over(own), "_change": F.col("_log") - F.lag("_log").over(own)})
        .groupBy("category", "month", "_since")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_change").alias("_change"))
    )
    number = F.year("month") * 12 + F.month("month")
    earlier = Window.partitionBy("category").orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    linked = F.col("_since") == F.col("_prev")
    months = (
        pairs.withColumn("_prev", F.max("month").over(earlier))
        .groupBy("category", "month")
        .agg(
            F.coalesce(F.sum(F.when(linked, F.col("_n"))), F.lit(0)).cast("long").alias("n_commodities"),
            F.sum(F.when(linked, F.col("_change"))).alias("_change"),
        )
    )
    so_far = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.coalesce(F.try_divide("_change", "n_commodities"), F.lit(0.0))
    return months.select("category", "month", (100 * F.exp(F.sum(change).over(so_far))).alias("index_value"), "n_commodities")


# Reference SQL (DuckDB) for clean rows judged against their yearly median;
# {clean} is the clean-rows query.
SCREEN_PRICES_SQL = """
WITH c AS (SELECT * FROM ({clean})),
m AS (SELECT commodity, year, median(price) AS year_median FROM c WHERE commodity IS NOT NULL GROUP BY 1, 2)
SELECT seq, date, commodity, price, year_median,
  coalesce(price > year_median * 10 OR price < year_median / 10, false) AS suspect
FROM c LEFT JOIN m USING (commodity, year)
"""


def screen_prices(clean: DataFrame, factor: float = 10.0) -> DataFrame:
    """Clean rows with ``year_median``, the exact median of their commodity and
    year, and ``suspect``: the price is over ``factor`` times that or under its
    ``factor``-th part. Rows without a commodity have no median and pass."""
    keys = ["commodity", "year"]
    medians = exact_median(clean.where(F.col("commodity").isNotNull()), keys, "price")
    median = F.col("year_median")
    off = (F.col("price") > median * factor) | (F.col("price") < median / factor)
    judged = clean.join(medians.withColumnRenamed("median", "year_median"), keys, "left")
    return judged.select(*clean.columns, "year_median", F.coalesce(off, F.lit(False)).alias("suspect"))

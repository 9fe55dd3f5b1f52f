"""Series over time from the stored price table: daily panel, drawdowns, seasons.

Each first reduces a series to one price for each day or month, so that what a
window over one commodity reads is bounded by the calendar, however many rows
were stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelab.operators.analytics import exact_mean

_MEAN = "CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) / count(*)"

# Reference SQL (DuckDB) over price_history for the functions below.
DAILY_PANEL_SQL = f"""
WITH days AS (SELECT commodity, date, {_MEAN} AS price FROM price_history GROUP BY ALL),
held AS (SELECT *, least(date + 31, coalesce(lead(date) OVER (PARTITION BY commodity ORDER BY date) - 1, date + 31),
                         (SELECT max(date) FROM price_history)) AS last FROM days)
SELECT CAST(d AS DATE) AS date, commodity, price, date AS observed_on
FROM (SELECT *, unnest(generate_series(CAST(date AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 DAY)) AS d FROM held) h
WHERE isodow(d) < 6
"""
DRAWDOWNS_SQL = f"""
WITH days AS (SELECT commodity, date, {_MEAN} AS price FROM price_history WHERE isfinite(price) AND price > 0 GROUP BY ALL),
highs AS (SELECT *, max(price) OVER (PARTITION BY commodity ORDER BY date) AS high FROM days),
worst AS (SELECT DISTINCT ON (commodity) *, 1 - price / high AS fall FROM highs ORDER BY commodity, 1 - price / high DESC, date)
SELECT w.commodity, fall AS drawdown,
  CASE WHEN fall > 0 THEN (SELECT min(date) FROM days d WHERE d.commodity = w.commodity AND d.price = w.high) END AS peak_date,
  CASE WHEN fall > 0 THEN high END AS peak_price,
  CASE WHEN fall > 0 THEN date END AS trough_date, CASE WHEN fall > 0 THEN price END AS trough_price,
  CASE WHEN fall > 0 THEN (SELECT min(date) FROM days d WHERE d.commodity = w.commodity AND d.date > w.date AND d.price >= w.high) END AS recovered_on
FROM worst w
"""
SEASONAL_PROFILE_SQL = f"""
WITH months AS (SELECT commodity, year(date) * 12 + month(date) AS m, {_MEAN} AS price FROM price_history
                WHERE isfinite(price) AND price > 0 GROUP BY ALL),
trends AS (
  SELECT a.commodity, a.m, a.price, sum(b.price * CASE WHEN abs(a.m - b.m) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend
  FROM months a JOIN months b ON a.commodity = b.commodity AND abs(a.m - b.m) <= 6 GROUP BY ALL HAVING count(*) = 13)
SELECT commodity, CAST((m - 1) % 12 + 1 AS INTEGER) AS month, avg(price / trend) AS factor, count(*) AS n_years FROM trends GROUP BY ALL
"""


def usable(prices: DataFrame) -> DataFrame:
    """Rows with a finite price above zero."""
    return prices.where((F.col("price") > 0) & (F.col("price") < float("inf")))


def daily_panel(prices: DataFrame, max_days: int = 31) -> DataFrame:
    """One price for each commodity and business day: date, commodity, price, observed_on.

    A day's price is the mean of the stored ones. It holds until the commodity's next
    price, but no longer than ``max_days`` after its own date nor past the newest date of the
    whole table. Nothing is taken from later dates or worked out between two.
    """
    days = prices.groupBy("commodity", F.col("date").alias("observed_on")).agg(exact_mean("price").alias("price"))
    following = F.lead("observed_on").over(Window.partitionBy("commodity").orderBy("observed_on"))
    newest = prices.agg(F.max("date")).scalar()
    held = days.withColumn("_last", F.least(F.date_add("observed_on", max_days), F.date_sub(following, 1), newest))
    panel = held.select(F.explode(F.sequence("observed_on", "_last")).alias("date"), "commodity", "price", "observed_on")
    return panel.where(F.weekday("date") < 5)


def drawdowns(prices: DataFrame) -> DataFrame:
    """Each commodity's greatest fall from an earlier high, as a share of it.

    Returns commodity, drawdown, peak_date, peak_price, trough_date, trough_price and
    recovered_on, the first later date at the old high or above. Of equal falls and highs
    the earliest counts. Without a fall drawdown is 0 and the rest null. Only finite
    prices above zero count.
    """
    days = usable(prices).groupBy("commodity", "date").agg(exact_mean("price").alias("price"))
    early = -F.unix_date("date")  # the greatest is the earliest
    so_far = Window.partitionBy("commodity").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    high = F.max(F.struct("price", early.alias("early"), "date")).over(so_far)
    falls = days.withColumn("high", high).withColumn("fall", 1 - F.col("price") / F.col("high.price"))
    # A high ends on the first date above it; until then it may be reached again.
    same_high = Window.partitionBy("commodity", "high").orderBy("date")
    again = F.when(F.col("price") == F.col("high.price"), F.col("date"))
    falls = falls.withColumn("_next", F.lead("date").over(Window.partitionBy("commodity").orderBy("date")))
    falls = falls.withColumn("again", F.min(again).over(same_high.rowsBetween(1, Window.unboundedFollowing)))
    falls = falls.withColumn("above", F.last("_next").over(same_high.rowsBetween(0, Window.unboundedFollowing)))
    worst = F.max(F.struct("fall", early.alias("early"), "date", "price", "high", F.coalesce("again", "above").alias("recovered"))).alias("w")
    fell = lambda c: F.when(F.col("w.fall") > 0, F.col(c))
    return falls.groupBy("commodity").agg(worst).select(
        "commodity",
        F.col("w.fall").alias("drawdown"),
        fell("w.high.date").alias("peak_date"),
        fell("w.high.price").alias("peak_price"),
        fell("w.date").alias("trough_date"),
        fell("w.price").alias("trough_price"),
        fell("w.recovered").alias("recovered_on"),
    )


def seasonal_profile(prices: DataFrame) -> DataFrame:
    """How far each commodity lies above or below its trend in each month of the year.

    The trend of a month is the centred mean of the year around it, the outermost two of
    its 13 months counting half; all 13 need prices. Returns commodity, month, factor
    (mean of price divided by trend) and n_years. Only finite prices above zero count.
    """
    number = (F.year("date") * 12 + F.month("date")).alias("m")
    months = usable(prices).groupBy("commodity", number).agg(exact_mean("price").alias("price"))
    series = Window.partitionBy("commodity").orderBy("m")
    year, inner = series.rangeBetween(-6, 6), series.rangeBetween(-5, 5)
    trends = months.select(
        "commodity",
        ((F.col("m") - 1) % 12 + 1).cast("int").alias("month"),
        (F.col("price") / ((F.sum("price").over(year) + F.sum("price").over(inner)) / 24)).alias("factor"),
        F.count("price").over(year).alias("n"),
    )
    return trends.where("n = 13").groupBy("commodity", "month").agg(F.avg("factor").alias("factor"), F.count("factor").alias("n_years"))

"""Monthly price forecasts, tested on the latest known months.

One autoregressive model serves all commodities: the next monthly change of the log
price follows from those of the two years before it. Its coefficients solve the
Yule-Walker equations, for which Spark adds up one figure for each lag.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelab.operators.analytics import exact_mean
from pricelab.operators.trends import usable
from pricelab.session import checkpointed

LAGS = 24  # months of changes that a forecast looks back on
RIDGE = 1e-3  # keeps the equations solvable where changes repeat exactly


def _products(changes: Column) -> Column:
    """Sums of products of changes 0 to LAGS months apart, for changes of mean square 1."""
    apart = lambda lag: F.zip_with(changes, F.slice(changes, lag + 1, F.size(changes)), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    square = total(F.transform(changes, lambda a: a * a)) / F.size(changes)
    return F.when(square > 0, F.transform(F.sequence(F.lit(0), F.lit(LAGS)), lambda lag: total(apart(lag)) / square))


def _coefficients(series: DataFrame) -> list[float]:
    """What each of the LAGS latest changes, newest first, adds to the next one."""
    sums = series.select(F.posexplode(_products(F.col("changes"))).alias("lag", "value")).groupBy("lag").agg(F.sum("value").alias("value"))
    found = {r.lag: r.value for r in sums.collect()}  # LAGS + 1 rows
    if not found:
        return [0.0] * LAGS
    by_lag = np.array([found[i] for i in range(LAGS + 1)])
    lags = np.arange(LAGS)
    system = by_lag[np.abs(lags[:, None] - lags)] + RIDGE * by_lag[0] * np.eye(LAGS)
    return np.linalg.solve(system, by_lag[1:]).tolist()


def _series(months: DataFrame) -> DataFrame:
    """One row for each commodity: its last month and log price, and all monthly changes, newest first.

    Months without a price share the change between their neighbours evenly."""
    later = Window.partitionBy("commodity").orderBy("m")
    log = F.ln("price")
    gaps = months.select("commodity", "m", log.alias("log"), F.lead("m").over(later).alias("next"), F.lead(log).over(later).alias("next_log"))
    change = (F.col("next_log") - F.col("log")) / (F.col("next") - F.col("m"))
    steps = gaps.select("commodity", "m", "log", change.alias("change"), F.explode_outer(F.sequence(F.col("m") + 1, "next")).alias("at"))
    newest_first = F.sort_array(F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "change"))), asc=False)
    return steps.groupBy("commodity").agg(
        F.max("m").alias("last"), F.max_by("log", "m").alias("last_log"), F.transform(newest_first, lambda s: s["change"]).alias("changes")
    )


def _expected(months: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (commodity, ahead: an array of months after the last one in ``months``)
    as rows of commodity, m and predicted."""
    series = checkpointed(_series(months))
    model = F.lit(_coefficients(series))
    nothing = F.lit(0.0)
    following = lambda past: F.aggregate(F.zip_with(past, model, lambda a, b: F.coalesce(a * b, nothing)), nothing, lambda a, b: a + b)
    # Each step puts the next month's change in front and adds it to the log price.
    start = F.struct(F.slice("changes", 1, LAGS).alias("past"), F.array("last_log").alias("logs"))

    def step(state: Column, _: Column) -> Column:
        change = following(state["past"])
        return F.struct(
            F.slice(F.concat(F.array(change), state["past"]), 1, LAGS).alias("past"),
            F.concat(state["logs"], F.array(F.element_at(state["logs"], -1) + change)).alias("logs"),
        )

    due = series.join(wanted, "commodity").withColumn("ahead", F.transform("ahead", lambda m: (m - F.col("last")).cast("int")))
    path = F.aggregate(F.sequence(F.lit(1), F.array_max("ahead")), start, step)["logs"]
    rows = due.select("commodity", "last", path.alias("logs"), F.explode("ahead").alias("h"))
    return rows.select("commodity", (F.col("last") + F.col("h")).alias("m"), F.exp(F.get("logs", F.col("h"))).alias("predicted"))


def price_forecast(prices: DataFrame, ahead: int = 6, tested: int = 6, min_months: int = 36) -> DataFrame:
    """Each commodity's monthly mean price for the next ``ahead`` months, and a test of the method.

    The test (kind ``test``) predicts the last ``tested`` months with prices from the months
    before them; no commodity's test months take part in it. The forecast (kind ``forecast``, actual
    null) uses all months. Commodities with prices in fewer than ``min_months`` months are left
    out; only finite prices above zero count. Returns commodity, month (its first day), kind,
    actual and predicted; no rows for an empty table.
    """
    number = (F.year("date") * 12 + F.month("date") - 1).alias("m")
    known = usable(prices).where("commodity IS NOT NULL AND date IS NOT NULL").groupBy("commodity", number).agg(exact_mean("price").alias("price"))
    own = Window.partitionBy("commodity")
    known = known.withColumns({"n": F.count("m").over(own), "newest": F.row_number().over(own.orderBy(F.desc("m")))})
    known = checkpointed(known.where(F.col("n") >= min_months).drop("n"))

    held_out = known.where(F.col("newest") <= tested)
    test = _expected(known.where(F.col("newest") > tested), held_out.groupBy("commodity").agg(F.collect_list("m").alias("ahead")))
    test = held_out.join(test, ["commodity", "m"]).select("commodity", "m", F.lit("test").alias("kind"), F.col("price").alias("actual"), "predicted")
    coming = F.sequence(F.col("m") + 1, F.col("m") + ahead)
    forecast = _expected(known, known.where("newest = 1").select("commodity", coming.alias("ahead")))
    forecast = forecast.select("commodity", "m", F.lit("forecast").alias("kind"), F.lit(None).cast("double").alias("actual"), "predicted")
    month = F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    return test.unionByName(forecast).select("commodity", month.alias("month"), "kind", "actual", "predicted")

"""Run log: an append-only table of state changes, one row per change.

A run logs ``running`` when it starts and then either ``success`` with its
row count and end time, or ``error`` with the message and no end time. The
current state of a run is its final row if it has one, else its running row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators.clean import dedupe_first, with_validity
from pricelab.schema import RUN_ERROR_LIMIT, RUN_SCHEMA

FINAL_STATUSES = ("success", "error")

# Reference SQL (DuckDB) for the current state of each run.
RECORD_RUN_SQL = """
WITH d AS (SELECT DISTINCT * FROM scrape_runs),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id
        ORDER BY CASE WHEN status IN ('success','error') THEN 1 ELSE 0 END DESC,
                 finished_at DESC NULLS LAST, status DESC, n_rows DESC NULLS LAST, error DESC NULLS LAST) AS rn,
        min(started_at) OVER (PARTITION BY run_id) AS first_start FROM d)
SELECT run_id, status,
  CASE WHEN status IN ('success','error') THEN n_rows END AS n_rows,
  left(error, 500) AS error, first_start AS started_at,
  CASE WHEN status IN ('success','error') THEN finished_at END AS finished_at
FROM r WHERE rn = 1
"""


# Reference SQL (DuckDB) for the 50 most recently started runs.
RECENT_RUNS_SQL = f"""
SELECT * FROM ({RECORD_RUN_SQL}) ORDER BY started_at DESC NULLS FIRST, run_id DESC LIMIT 50
"""


def state_aggregates():
    """Aggregates giving a run's current state; usable in batch and streaming."""
    final = F.col("status").isin(*FINAL_STATUSES)
    chosen = F.max(
        F.struct(
            final.cast("int").alias("final"),
            F.col("finished_at"),
            F.col("status"),
            F.col("n_rows"),
            F.col("error"),
        )
    ).alias("_s")
    return [F.min("started_at").alias("started_at"), chosen]


def state_columns(df: DataFrame) -> DataFrame:
    final = F.col("_s.final") == 1
    return df.select(
        "run_id",
        F.col("_s.status").alias("status"),
        F.when(final, F.col("_s.n_rows")).cast("int").alias("n_rows"),
        F.substring(F.col("_s.error"), 1, RUN_ERROR_LIMIT).alias("error"),
        "started_at",
        F.when(final, F.col("_s.finished_at")).alias("finished_at"),
    )


def record_run(log: DataFrame) -> DataFrame:
    """Current state per run_id. Repeated rows change nothing; started_at is
    the earliest logged start; the error keeps its first 500 characters."""
    return state_columns(log.groupBy("run_id").agg(*state_aggregates()))


def recent_runs(log: DataFrame, n: int = 50) -> DataFrame:
    """The n most recently started runs, newest first (ties: higher run_id)."""
    return record_run(log).orderBy(F.desc_nulls_last("started_at"), F.desc("run_id")).limit(int(n))


# Reference SQL (DuckDB) for what each run reported, delivered and added;
# {valid} gives the valid raw rows, {clean} the clean rows.
AUDIT_RUNS_SQL = """
WITH log AS (
  SELECT run_id, max(n_rows) AS rows_reported,
    CASE WHEN bool_or(status = 'success') THEN 'success' WHEN bool_or(status = 'error') THEN 'error' ELSE 'running' END AS status
  FROM scrape_runs GROUP BY run_id),
landed AS (
  SELECT run_id, count(*) AS delivered, count(v.seq) AS valid, count(c.seq) AS new
  FROM (SELECT DISTINCT run_id, seq FROM raw_prices) r
  LEFT JOIN (SELECT DISTINCT seq FROM ({valid})) v ON v.seq = r.seq
  LEFT JOIN ({clean}) c ON c.seq = r.seq GROUP BY run_id)
SELECT run_id, status, rows_reported, coalesce(delivered, 0) AS rows_delivered, coalesce(valid, 0) AS rows_valid,
  coalesce(new, 0) AS rows_new
FROM log FULL JOIN landed USING (run_id)
"""


def audit_runs(log: DataFrame, raw: DataFrame) -> DataFrame:
    """Per run: its logged status and row count, the raw rows it delivered, how
    many of them are valid, and how many brought an observation that no earlier
    row had. Lines repeated with one ``seq`` count once; a run that is only in
    the log delivered nothing, one that is only in ``raw`` has no status."""
    state = F.when(F.bool_or(F.col("status") == "success"), "success").when(F.bool_or(F.col("status") == "error"), "error")
    logged = log.groupBy("run_id").agg(
        state.otherwise("running").alias("status"), F.max("n_rows").cast("int").alias("rows_reported")
    )
    typed = with_validity(raw.select("run_id", "seq", "date", "commodity", "price"))
    landed = (
        typed.groupBy("run_id", "seq")
        .agg(F.bool_or("valid").alias("valid"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("rows_delivered"), F.count_if("valid").alias("rows_valid"))
    )
    first = dedupe_first(typed.where("valid").select("run_id", "seq", "date", "commodity"))
    new = first.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_new"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_delivered", "rows_valid", "rows_new")]
    joined = logged.join(landed, "run_id", "full").join(new, "run_id", "left")
    return joined.select("run_id", "status", "rows_reported", *counts)


def _append(spark: SparkSession, log_path: str, row: tuple) -> None:
    spark.createDataFrame([row], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def log_run_start(spark: SparkSession, log_path: str, run_id: int, started_at: datetime) -> None:
    """Append the ``running`` row of a run."""
    _append(spark, log_path, (int(run_id), "running", None, None, started_at, None))


def log_run_success(
    spark: SparkSession, log_path: str, run_id: int, started_at: datetime, n_rows: int, finished_at: datetime
) -> None:
    """Append the ``success`` row with the row count and end time."""
    _append(spark, log_path, (int(run_id), "success", int(n_rows), None, started_at, finished_at))


def log_run_error(spark: SparkSession, log_path: str, run_id: int, started_at: datetime, message: str) -> None:
    """Append the ``error`` row: message cut to 500 characters, no end time."""
    _append(spark, log_path, (int(run_id), "error", None, str(message)[:RUN_ERROR_LIMIT], started_at, None))

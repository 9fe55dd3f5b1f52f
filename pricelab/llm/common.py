"""What the corpus operators share: intermediate tables and text helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.session import new_work_dir

# A word is a run of anything but these six ASCII white space characters.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage, so that later steps and lost executors never repeat the
    work above it. The folder is new for each call.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def body(text: str = "text") -> Column:
    """The whole text, null as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str = "text") -> Column:
    """Number of words in the whole text; 0 for null."""
    return F.regexp_count(body(text), F.lit(WORD)).cast("long")


def tasks_for(df: DataFrame, size: Column, per_task: int) -> int:
    """Number of groups that hold about ``per_task`` units of ``size`` each."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return int(total // per_task) + 1

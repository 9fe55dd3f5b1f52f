"""Versioned tables and replaced folders.

A versioned table is a folder that holds a new subfolder for each write and a
commit log. A write may bring all of the table or some of its parts; readers take
every part from the last write committed for it. Nothing is overwritten or
deleted, so a reader sees the table before a write or after it, and what a failed
attempt left behind is never read.

A replaced folder holds plain files for any reader. Its new files are written beside it
and take its name when they are complete; the earlier ones stay under another name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_LOG = "_versions"
_LOG_SCHEMA = "version long, path string, parts array<string>, committed_at timestamp_ntz"
_WHOLE = "all"
_MARK = "_replaceable"


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def publish(
    spark: SparkSession, folder: str, write: Callable[[str], None], version: int = 0, parts: Iterable[str] = (_WHOLE,)
) -> str:
    """Run ``write`` on a new subfolder of ``folder``, then commit it for ``parts``.

    Of several commits the highest ``version`` counts, then the latest."""
    folder = folder.rstrip("/")
    target = f"{folder}/version={uuid.uuid4()}"
    write(target)
    row = (int(version), target, [str(p) for p in parts], _now())
    spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{_LOG}")
    return target


def newest(spark: SparkSession, folder: str, before: int | None = None) -> dict[str, str]:
    """The subfolder that holds each part, as committed below version ``before`` if given."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{folder.rstrip('/')}/{_LOG}")
    except AnalysisException:
        return {}
    if before is not None:
        log = log.where(F.col("version") < before)
    last = F.max_by("path", F.struct("version", "committed_at", "path")).alias("path")
    return {r.part: r.path for r in log.select("*", F.explode("parts").alias("part")).groupBy("part").agg(last).collect()}


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The subfolder of the last whole write, or None."""
    return newest(spark, folder).get(_WHOLE)


def write_parts(df: DataFrame, folder: str, version: int, parts: Iterable[str]) -> None:
    """Replace ``parts`` of a table by the rows of ``df``, whose column ``part`` names the part of each."""
    rows = df.withColumn("part", F.col("part").cast("string")).repartition("part")
    publish(df.sparkSession, folder, lambda target: rows.write.partitionBy("part").parquet(target), version, parts)


def read_parts(
    spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None, parts: Iterable[str] | None = None
) -> DataFrame:
    """The rows of a table written by ``write_parts`` with their column ``part``, of all parts or those given."""
    held = newest(spark, folder, before)
    if parts is not None:
        held = {p: held[p] for p in map(str, parts) if p in held}
    fields = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    if not held:
        return spark.createDataFrame([], fields)
    places = T.StructType([*schema.fields, T.StructField("version", T.StringType()), T.StructField("part", T.StringType())])
    rows = spark.read.schema(places).option("basePath", folder).parquet(*sorted(set(held.values())))
    # Both are folder names, so that other parts of a write aren't opened.
    own = [f"{path.rsplit('=', 1)[1]}/{part}" for part, path in held.items()]
    return rows.where(F.concat_ws("/", "version", "part").isin(own)).drop("version")


def replace_folder(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Run ``write`` on a new folder, then give it the name of ``folder``.

    An earlier folder is renamed, not deleted: it stays beside the new one with a
    leading underscore and the time. One that was not written by this function is
    left as it is, and an error is raised. A job that reads the folder meanwhile may
    have to start again.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    home, name = folder.rstrip("/").rsplit("/", 1)
    new, old = path(f"{home}/_{name}-{uuid.uuid4()}"), path(folder)
    files = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(old) and not files.exists(path(old, _MARK)):
        raise FileExistsError(f"{folder} holds other files")
    write(new.toString())
    files.create(path(new, _MARK)).close()
    if files.exists(old) and not files.rename(old, path(f"{home}/_{name}-{_now():%Y%m%dT%H%M%S%f}")):
        raise OSError(f"{folder} cannot be replaced")
    if not files.rename(new, old):
        raise OSError(f"{new.toString()} cannot be renamed to {folder}")

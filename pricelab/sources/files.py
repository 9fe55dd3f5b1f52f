"""File sources and sinks.

Every writer produces a folder of part files written in parallel; every
reader declares its schema, so nothing is inferred from data. CSV is
standard: header line, fields quoted when they hold a comma, quote or line
break, inner quotes doubled, null as an empty field. Dates are written as
YYYY-MM-DD and times as ISO text with microseconds only when non-zero.
"""

from __future__ import annotations

import itertools
import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from pricelab.functions.scalar import iso_date, iso_timestamp, shortest_number, time_literal
from pricelab.operators.clean import normalize_columns, select_clean_columns
from pricelab.operators.frames import asc_last
from pricelab.schema import (
    CLEAN_SCHEMA,
    EXPORT_COLUMNS,
    NATIVE_NAMES,
    PRICE_SCHEMA,
    RAW_SCHEMA,
    STATS_SCHEMA,
)
from pricelab.session import new_work_dir
from pricelab.sources.versions import replace_folder

# Reference SQL (DuckDB): what the writers' read-backs must equal exactly.
EXPORT_CSV_SQL = "SELECT id, date, year, month, commodity, category, unit, price, source, scraped_at FROM price_history"
WRITE_RAW_JSON_SQL = "SELECT seq, run_id, date, commodity, price, unit, category, source, scraped_at FROM raw_prices"
# {clean} is the clean-rows query.
CLEAN_FILE_ROWS_SQL = "SELECT date, year, month, commodity, category, unit, price, source, scraped_at FROM ({clean}) c"

# Marks a quoted empty field while reading, so that it stays an empty
# string and only an unquoted empty field becomes null.
_EMPTY_MARK = "\u0000empty\u0000"

_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _file_text(df: DataFrame) -> DataFrame:
    """Dates and timestamps as the text forms used in files."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.DateType):
            cols.append(iso_date(field.name).alias(field.name))
        elif isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(iso_timestamp(field.name, sep=" ").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str, crlf: bool = False, bom: bool = False, mode: str = "errorifexists") -> None:
    """Write a CSV folder (a new one by default). ``bom`` puts U+FEFF before
    the first header name."""
    out = _file_text(df)
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, "\ufeff" + first)
    writer = out.write.mode(mode).options(**_CSV_COMMON).option("nullValue", "").option("emptyValue", '""')
    if crlf:
        writer = writer.option("lineSep", "\r\n")
    writer.csv(path)


def _typed(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast an all-text frame to ``schema``; unparseable values become null."""
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in text.columns:
            continue
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, T.StringType):
            cols.append(F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c).alias(field.name))
        elif isinstance(t, T.DateType):
            cols.append(F.try_to_date(c, "yyyy-MM-dd").alias(field.name))
        elif isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            cols.append(c.try_cast(t).alias(field.name))
        else:
            cols.append(c.try_cast(t).alias(field.name))
    return text.select(cols)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as text columns named by their header (mark and case
    removed, native names mapped)."""
    raw = (
        spark.read.options(**_CSV_COMMON)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return normalize_columns(raw)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Clean price CSV (header, optional byte-order mark, native or English
    names) to typed clean rows."""
    return select_clean_columns(_typed(read_csv_text(spark, path), CLEAN_SCHEMA))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by write_csv back with a declared schema."""
    text = read_csv_text(spark, path)
    return _typed(text, schema).select([f.name for f in schema.fields if f.name in text.columns])


def _in_file_order(clean: DataFrame, presorted: bool) -> DataFrame:
    if presorted:
        return clean
    order = [c for c in ("category", "commodity", "date", "seq") if c in clean.columns]
    return clean.orderBy(*asc_last(*order))


def _write_beside(df: DataFrame, path: str) -> str:
    """Write CSV to ``path``, or where that exists to path_2, path_3, ...; returns the folder."""
    target = path
    for n in itertools.count(2):
        try:
            write_csv(df, target, bom=True)
            return target
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            target = f"{path}_{n}"


def write_clean_csv(clean: DataFrame, folder: str, run_time: datetime, presorted: bool = False) -> dict[str, str]:
    """Write clean rows (ordered by category, commodity, date) twice: under a
    folder stamped yyyyMMdd_HHmmss and under a replaced ``latest`` folder. A
    rerun with the same time puts its stamped copy beside the earlier one.
    ``presorted`` says the rows are already range-partitioned in that order."""
    rows = select_clean_columns(_in_file_order(clean, presorted))
    latest = f"{folder}/latest"
    stamped = _write_beside(rows, f"{folder}/{run_time.strftime('%Y%m%d_%H%M%S')}")
    replace_folder(rows.sparkSession, latest, lambda target: write_csv(rows, target, bom=True))
    return {"stamped": stamped, "latest": latest}


def write_stats_csv(stats: DataFrame, path: str) -> None:
    """Write series statistics as CSV with a header, in place of those at ``path``."""
    rows = stats.orderBy(*asc_last("category", "commodity", "unit"))
    replace_folder(stats.sparkSession, path, lambda target: write_csv(rows, target, bom=True))


def read_stats_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_typed(spark, path, STATS_SCHEMA)


_JSON_WRITE = {"ignoreNullFields": "false"}


def write_clean_json(clean: DataFrame, path: str, presorted: bool = False) -> None:
    """Write clean rows as JSON Lines (dates as text, nulls as null), in place of those at ``path``."""
    rows = _file_text(select_clean_columns(_in_file_order(clean, presorted)))
    replace_folder(clean.sparkSession, path, lambda target: rows.write.options(**_JSON_WRITE).json(target))


def read_clean_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read clean JSON Lines written by write_clean_json."""
    text = T.StructType(
        [
            T.StructField(f.name, f.dataType if isinstance(f.dataType, (T.IntegerType, T.DoubleType)) else T.StringType())
            for f in CLEAN_SCHEMA.fields
        ]
    )
    return _typed(spark.read.schema(text).json(path), CLEAN_SCHEMA)


def read_clean_json(spark: SparkSession, path: str, load_time: datetime) -> DataFrame:
    """Clean records from JSON Lines with native or English keys. A missing
    key is null, except scraped_at, which becomes ``load_time`` when missing
    or null. A missing path is an error."""
    english = {v: k for k, v in NATIVE_NAMES.items()}
    fields = []
    for f in CLEAN_SCHEMA.fields:
        text_type = T.StringType() if isinstance(f.dataType, (T.DateType, T.TimestampNTZType)) else f.dataType
        fields.append(T.StructField(f.name, text_type))
        if f.name in english:
            fields.append(T.StructField(english[f.name], text_type))
    raw = spark.read.schema(T.StructType(fields)).json(path)
    merged = []
    for f in CLEAN_SCHEMA.fields:
        native = english.get(f.name)
        c = F.coalesce(F.col(f.name), F.col(native)) if native else F.col(f.name)
        merged.append(c.alias(f.name))
    typed = _typed(raw.select(merged), CLEAN_SCHEMA)
    return typed.withColumn(
        "scraped_at", F.coalesce(F.col("scraped_at"), time_literal(load_time))
    )


def write_raw_json(raw: DataFrame, path: str) -> None:
    """Write the raw records as JSON Lines, nulls kept, in place of the snapshot at ``path``."""
    cols = [f.name for f in RAW_SCHEMA.fields if f.name in raw.columns]
    rows = raw.select(cols)
    replace_folder(raw.sparkSession, path, lambda target: rows.write.options(**_JSON_WRITE).json(target))


def read_raw_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw snapshot at ``path``, with the declared all-text schema."""
    return spark.read.schema(RAW_SCHEMA).json(path)


_ARRAY_KEYS = ["date", "matiere", "prix", "unite", "categorie", "source", "scraped_at"]
_PLACE = ("_file", "_block", "_at")
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?"


def _place() -> list[Column]:
    """Where a row lies: its file, the part of the file that one task reads, and its place in it."""
    file = F.struct("_metadata.file_name", "_metadata.file_path").alias("_file")
    return [file, F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at")]


def _kept(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept as Parquet, where repeated texts and file names take little room."""
    folder = new_work_dir(rows.sparkSession, "records")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _flat_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The records of JSON arrays, read by many tasks for each file.

    The files are cut at every closing brace. That gives the records if each piece is one
    complete object after a bracket or comma; if any is not, as with nested objects
    or braces in texts, the result is None."""
    pieces = spark.read.option("lineSep", "}").text(path).select("value", *_place())
    start = F.instr("value", F.lit("{"))
    before = F.btrim(F.when(start > 0, F.substring("value", F.lit(1), start - 1)).otherwise(F.col("value")), F.lit(" \t\r\n"))
    mark = F.when(F.when(start > 0, before.isin("[", ",")).otherwise(before == "]"), before)
    # A piece that ends inside a text or an inner object is no complete object with this brace.
    text = F.concat(F.substring("value", start, F.length("value")), F.lit("}"))
    # Numbers become texts as they are spelled; the parser would give them as doubles print.
    keys = "|".join(schema.fieldNames())
    text = F.regexp_replace(text, rf':(?=\s*[-\d])(?<="(?:{keys})"\s{{0,9}}:)\s*({_NUMBER})(?=\s*[,}}])', ':"$1"')
    checked = T.StructType([*schema.fields, T.StructField("_bad", T.StringType())])
    record = F.from_json(text, checked, {"columnNameOfCorruptRecord": "_bad"})
    pieces = pieces.withColumn("_mark", mark).withColumn("_record", F.when(F.col("_mark").isin("[", ","), record))
    pieces = _kept(pieces.select("_mark", "_record.*", *_PLACE))
    order = F.struct("_block", "_at")
    files = pieces.groupBy("_file").agg(
        (F.min_by("_mark", order) == "[").alias("opened"),
        (F.max_by("_mark", order) == "]").alias("closed"),
        (F.count_if(F.col("_mark") == ",") == F.count(F.lit(1)) - 2).alias("listed"),
        (F.count("_bad") == 0).alias("sound"),
    )
    if not files.where(~(F.col("opened") & F.col("closed") & F.col("listed") & F.col("sound"))).isEmpty():
        return None
    return pieces.where(F.col("_mark") != "]").drop("_mark", "_bad")


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """A raw snapshot saved as one UTF-8 JSON array per file, to all-text
    rows numbered by array position (1-based; across files, by file name).

    Keys may be native or English. A price that spells a JSON number becomes its
    shortest decimal text. A malformed file is an error. Many tasks read a file side by
    side; only if records hold nested objects or texts with braces, one task reads each file.
    """
    english = {k: NATIVE_NAMES.get(k, k) for k in _ARRAY_KEYS}
    keys = list(dict.fromkeys([*english, *english.values()]))
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    records = _flat_records(spark, path, schema)
    if records is None:
        whole = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)
        records = _kept(whole.select(*keys, *_place()))
    columns = [(F.coalesce(name, native) if native != name else F.col(name)).alias(name) for native, name in english.items()]
    rows = records.select(*columns, *_PLACE).withColumn("price", shortest_number("price"))
    # The rows of a block lie together, but Spark deals blocks to tasks by size.
    blocks = rows.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file", "_block")) - F.col("_n")  # one row for each block
    shifts = blocks.select("_file", "_block", (before - F.col("_first") + 1).alias("_shift"))
    numbered = rows.join(F.broadcast(shifts), ["_file", "_block"])
    seq = (F.col("_at") + F.col("_shift")).alias("seq")
    return numbered.select(seq, "date", "commodity", "price", "unit", "category", "source", "scraped_at")


def export_csv(prices: DataFrame, path: str) -> None:
    """Every stored row, all columns but the load time, as CSV with CRLF line ends."""
    write_csv(prices.select(EXPORT_COLUMNS), path, crlf=True)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([f for f in PRICE_SCHEMA.fields if f.name in EXPORT_COLUMNS])
    return read_csv_typed(spark, path, schema)


def export_name(commodity=None, category=None, year=None) -> str:
    """commodities[_commodity][_category][_year].csv, path separators removed."""
    parts = ["commodities"]
    for value in (commodity, category, year):
        if value is not None and value != "":
            parts.append(re.sub(r"[/\\]", "", str(value)))
    return "_".join(parts) + ".csv"


def export_csv_filtered(prices: DataFrame, folder: str, commodity=None, category=None, year=None) -> str:
    """Case-sensitive filtered export under the derived name; returns its path."""
    from pricelab.operators.query import filter_equal

    rows = filter_equal(prices, category=category, commodity=commodity, year=year, fold_case=False)
    path = f"{folder}/{export_name(commodity, category, year)}"
    export_csv(rows, path)
    return path

"""Schemas, column names and fixed vocabularies shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw records as a scraper leaves them: every field is text, plus arrival order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("scraped_at", T.StringType()),
    ]
)

# The nine clean columns, in their fixed order.
CLEAN_COLUMNS = [
    "date",
    "year",
    "month",
    "commodity",
    "category",
    "unit",
    "price",
    "source",
    "scraped_at",
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]
)

# Clean rows keep their arrival order until ids are assigned.
CLEAN_WITH_SEQ_SCHEMA = T.StructType([T.StructField("seq", T.LongType())] + CLEAN_SCHEMA.fields)

# The stored price table.
PRICE_COLUMNS = ["id"] + CLEAN_COLUMNS + ["created_at"]
PRICE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + CLEAN_SCHEMA.fields
    + [T.StructField("created_at", T.TimestampNTZType())]
)

# Export drops the load time.
EXPORT_COLUMNS = ["id"] + CLEAN_COLUMNS

# The append-only run log, one row per state change.
RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)
RUN_COLUMNS = [f.name for f in RUN_SCHEMA.fields]

STATS_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("price_min", T.DoubleType()),
        T.StructField("price_max", T.DoubleType()),
        T.StructField("price_mean", T.DoubleType()),
        T.StructField("price_median", T.DoubleType()),
        T.StructField("price_stddev", T.DoubleType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
    ]
)

# Source catalog: one row per series page.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# Native (French) column names found in raw and clean price files, mapped to
# the names used here.
NATIVE_NAMES = {
    "matiere": "commodity",
    "prix": "price",
    "unite": "unit",
    "categorie": "category",
    "annee": "year",
    "mois": "month",
}

# URL path prefixes that are never fetched (the sites' robots rules).
DEFAULT_DENY_PREFIXES = [
    "/stock-comparison",
    "/search/",
    "/series/",
    "/test/",
    "/dev/",
    "/sandbox/",
    "/pma/",
    "/stats/",
    "/Secure_Server/",
]

# The analysis page's default commodity selection.
DEFAULT_SELECTION = ["gold", "silver", "copper", "crude_oil", "natural_gas", "cocoa", "coffee"]

# The category set a complete dataset is expected to carry.
EXPECTED_CATEGORIES = ["metals", "energy", "commodities"]

# Column limits of the stored table: commodity and category at most 50
# characters, unit 20, source 500.
LENGTH_LIMITS = {"commodity": 50, "category": 50, "unit": 20, "source": 500}

# Run error messages are cut to this many characters.
RUN_ERROR_LIMIT = 500

# Patterns (Java regex).
# A plain decimal number: optional sign, digits with optional point and digits
# or point and digits, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Path of a URL: after an optional scheme and //authority, up to ? or #.
URL_PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"
# Year-month-day with a four digit year and one or two digit month and day.
YMD_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"
# ISO date-time: T or space, optional 1-6 fraction digits, optional trailing Z.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"

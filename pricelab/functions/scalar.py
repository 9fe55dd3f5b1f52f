"""Scalar column functions.

Every function maps Columns to a Column built from Spark's built-in
expressions, so it stays inside whole-stage code generation and never
raises on bad input: invalid text becomes null.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pricelab.schema import (
    ISO_DATETIME_PATTERN,
    NUMBER_PATTERN,
    YMD_PATTERN,
)

DEFAULT_DATE_FORMATS = ("yyyy-M-d",)

# Unicode White_Space as an RE2 character class, for the reference SQL below.
_WS_RE2 = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUMBER_RE2 = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _number_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '{_NUMBER_RE2}') AND isfinite(TRY_CAST({text} AS DOUBLE)) "
        f"THEN TRY_CAST({text} AS DOUBLE) END"
    )


_STRIP_PRICE = f"regexp_replace(replace(replace(price, '$', ''), ',', ''), '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g')"

# Reference SQL (DuckDB) for the column functions applied to raw_prices,
# one row per distinct seq.
PARSE_DATE_SQL = r"""
SELECT DISTINCT seq, date,
  CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS parsed
FROM raw_prices
"""
PARSE_PRICE_SQL = f"SELECT DISTINCT seq, price, {_number_sql(_STRIP_PRICE)} AS parsed FROM raw_prices"
PARSE_CELL_PRICE_SQL = (
    "SELECT DISTINCT seq, price, "
    + _number_sql(_STRIP_PRICE.replace("replace(price, '$', '')", "replace(replace(price, ' ', ''), '$', '')"))
    + " AS parsed FROM raw_prices"
)
NORMALIZE_COMMODITY_SQL = "SELECT DISTINCT seq, commodity, replace(lower(commodity), ' ', '_') AS normalized FROM raw_prices"
NORMALIZE_CATEGORY_SQL = (
    f"SELECT DISTINCT seq, category, regexp_replace(lower(category), '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS normalized "
    "FROM raw_prices"
)
PARSE_SCRAPED_AT_SQL = r"""
SELECT DISTINCT seq, scraped_at,
  CASE WHEN regexp_full_match(scraped_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
       THEN TRY_CAST(replace(regexp_replace(scraped_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS parsed
FROM raw_prices
"""

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space.
UNICODE_SPACES = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edge_space(c: Column | str) -> Column:
    """Remove every leading and trailing Unicode whitespace character."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def parse_date(c: Column | str, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Text to date; null unless the whole untrimmed text is a real calendar date.

    The default format is year-month-day with one or two digit month and day.
    A shape check runs first so that neither longer years nor trailing
    line breaks slip through the datetime parser.
    """
    c = _col(c)
    parsed = [
        F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, fmt)) if fmt in DEFAULT_DATE_FORMATS else F.try_to_date(c, fmt)
        for fmt in formats
    ]
    return F.coalesce(*parsed)


def _finite_number(text: Column) -> Column:
    # Text matching the number pattern is never NaN; it can only overflow.
    value = F.regexp_extract(text, NUMBER_PATTERN, 0).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_price(c: Column | str, numeric: bool = False) -> Column:
    """Price text to a double: drop every $ and comma, trim, accept a plain number.

    Commas are always thousands separators, so 1,5 is 15. NaN, infinities
    and overflowing exponents are null. With ``numeric=True`` the column is
    already a number and only the finiteness check applies.
    """
    c = _col(c)
    if numeric:
        v = c.cast("double")
        return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)
    return _finite_number(strip_edge_space(F.translate(c, "$,", "")))


def parse_cell_price(c: Column | str) -> Column:
    """As parse_price, but ordinary spaces anywhere in the cell are removed too."""
    return _finite_number(strip_edge_space(F.translate(_col(c), "$, ", "")))


def normalize_commodity(c: Column | str) -> Column:
    """Lower case and every space to an underscore, without trimming."""
    return F.translate(F.lower(_col(c)), " ", "_")


def normalize_category(c: Column | str) -> Column:
    """Lower case with leading and trailing Unicode whitespace removed."""
    return strip_edge_space(F.lower(_col(c)))


def parse_scraped_at(c: Column | str) -> Column:
    """ISO date-time text (T or space, optional fraction, optional Z) to a timestamp.

    Anything else is null; the caller keeps the row.
    """
    c = _col(c)
    wall = F.translate(F.regexp_replace(c, "Z$", ""), "T", " ")
    return F.when(c.rlike(ISO_DATETIME_PATTERN), wall.try_cast("timestamp_ntz"))


def time_literal(moment: datetime) -> Column:
    """A time without zone, as given, whatever zone the process runs in."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_parts(date: Column | str) -> tuple[Column, Column]:
    """Year and month of a date column."""
    d = _col(date)
    return F.year(d), F.month(d)


def round4(c: Column | str) -> Column:
    """Four decimals: multiply by 10000 in double arithmetic, round ties to even."""
    return F.rint(_col(c) * 10000.0) / 10000.0


def round_half_up(c: Column | str, places: int) -> Column:
    """Round on the exact binary value of a double, exact ties toward the larger.

    ``x * 10**places`` is rounded once in double arithmetic; its exact error is
    recovered with Dekker's product split, and only settles the case where the
    rounded product lands exactly on a half.
    """
    x = _col(c)
    scale = float(10**places)
    p = x * scale
    split = x * 134217729.0  # 2**27 + 1
    hi = split - (split - x)
    lo = x - hi
    err = (hi * scale - p) + lo * scale
    base = F.floor(p).cast("double")
    frac = p - base
    up = (frac > 0.5) | ((frac == 0.5) & (err >= 0.0))
    k = F.when(up, base + 1.0).otherwise(base)
    # From 2**52 on, a scaled double has no fraction left to round; a value rounded to zero keeps its sign.
    rounded = F.when(F.abs(p) >= F.lit(2.0**52), x).when((x < 0) & (k == 0), F.lit(-0.0)).otherwise(k / scale)
    return F.when(x.isNotNull() & ~F.isnan(x), rounded)


def iso_date(c: Column | str) -> Column:
    """Date as YYYY-MM-DD."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def iso_timestamp(c: Column | str, sep: str = "T") -> Column:
    """Timestamp as ISO text, with .ffffff only when the microseconds are non-zero."""
    t = _col(c)
    base = f"yyyy-MM-dd'{sep}'HH:mm:ss"
    return F.when(
        F.date_format(t, "SSSSSS") == "000000", F.date_format(t, base)
    ).otherwise(F.date_format(t, base + ".SSSSSS"))


def shortest_number(c: Column | str) -> Column:
    """Number text as the shortest decimal text of the same double, without exponent.

    Text that is no JSON number, or too large for a double, stays as it is."""
    c = _col(c)
    value = F.when(c.rlike(r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"), c.try_cast("double"))
    text = F.abs(value).cast("string")
    exponent = F.coalesce(F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int"), F.lit(0))
    parts = F.split(F.regexp_replace(text, r"E.*$", ""), r"\.")
    whole, fraction = parts[0], F.regexp_replace(parts[1], "0+$", "")
    moved = F.greatest(exponent, F.lit(0))  # digits that cross the point to the left
    left = F.concat(whole, F.rpad(F.substring(fraction, F.lit(1), moved), moved, F.lit("0")))
    right = F.when(exponent < 0, F.concat(F.repeat(F.lit("0"), -exponent - 1), whole, fraction)).otherwise(
        F.substring(fraction, moved + 1, F.length(fraction))
    )
    left = F.when(exponent < 0, F.lit("0")).otherwise(left)
    plain = F.concat(F.when(value < 0, F.lit("-")).otherwise(F.lit("")), left, F.when(right != "", F.concat(F.lit("."), right)).otherwise(F.lit("")))
    size = F.abs(value)
    # Between these bounds the double's own text has no exponent; most prices end here.
    usual = (size >= 1e-3) & (size < 1e7)
    own = F.regexp_replace(value.cast("string"), r"\.0$", "")
    return F.when(usual, own).when(size < float("inf"), plain).otherwise(c)


def is_numeric_type(dtype) -> bool:
    return isinstance(dtype, NumericType)

"""Cleaning and parsing expressions for raw instrument values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# The instrument files mark a missing value with -999 in every numeric column.
SENTINEL = -999.0

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
INFINITY_PATTERN = r"^(?i)[+]?inf(inity)?$"
NEG_INFINITY_PATTERN = r"^(?i)-inf(inity)?$"
NAN_PATTERN = r"^(?i)[+-]?nan$"

# Day and month with one or two digits, a four-digit year.
DATE_TEXT_PATTERN = r"^\d{1,2}:\d{1,2}:\d{4}$"
TIME_TEXT_PATTERN = r"^\d{1,2}:\d{1,2}:\d{1,2}$"


def text_to_double(c: Column) -> Column:
    """Read trimmed text as a number: decimals, text infinity and NaN; else null."""
    t = F.trim(c)
    return (F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
            .when(t.rlike(INFINITY_PATTERN), F.lit(float("inf")))
            .when(t.rlike(NEG_INFINITY_PATTERN), F.lit(float("-inf")))
            .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
            .otherwise(F.lit(None).cast("double")))


def null_missing(c: Column) -> Column:
    """Null the -999 sentinel and NaN; infinity is kept."""
    return F.when(F.isnan(c) | (c == F.lit(SENTINEL)), F.lit(None).cast("double")).otherwise(c)


def column_types(source) -> dict:
    """Column name to data type, from a DataFrame (one schema fetch) or an existing mapping."""
    if isinstance(source, Mapping):
        return source
    return {f.name: f.dataType for f in source.schema.fields}


def clean_number(source, name: str) -> Column:
    """The clean double value of a column, or a typed null if it is absent.

    ``source`` is the DataFrame or, in loops over many columns, its
    ``column_types`` mapping, so the schema is fetched once.
    """
    types = column_types(source)
    if name not in types:
        return F.lit(None).cast("double")
    dtype = types[name]
    c = F.col(f"`{name}`")
    if isinstance(dtype, StringType):
        return null_missing(text_to_double(c))
    if isinstance(dtype, NumericType):
        return null_missing(c.cast("double"))
    return null_missing(text_to_double(c.cast("string")))


def clean_int(source, name: str) -> Column:
    """An integer column with the -999 sentinel nulled, or null if absent."""
    types = column_types(source)
    if name not in types:
        return F.lit(None).cast("int")
    c = F.col(f"`{name}`")
    dtype = types[name]
    if isinstance(dtype, StringType):
        v = text_to_double(c)
        v = F.when(v == F.floor(v), v)
        return F.when(v != F.lit(SENTINEL), v.try_cast("int"))
    return F.when(c.cast("double") != F.lit(SENTINEL), c.cast("int"))


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return (c.isNotNull() & ~F.isnan(c)
            & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf"))))


def finite_or_null(c: Column) -> Column:
    return F.when(is_finite(c), c)


def parse_date(c: Column) -> Column:
    """Parse day:month:year text (one or two digit day and month); else null."""
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, "d:M:yyyy"))


def parse_date_strict(c: Column) -> Column:
    """As parse_date, but a non-null text that is not a real date raises."""
    parsed = parse_date(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable date text: "), c)).cast("date"))


def parse_time_strict(c: Column) -> Column:
    """Parse hours:minutes:seconds into HH:mm:ss text; invalid text raises."""
    parts = F.split(c, ":")
    h, m, s = (parts.getItem(i).try_cast("int") for i in range(3))
    ok = c.rlike(TIME_TEXT_PATTERN) & h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    text = F.format_string("%02d:%02d:%02d", h, m, s)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(ok, text).otherwise(
        F.raise_error(F.concat(F.lit("unparseable time text: "), c)).cast("string"))

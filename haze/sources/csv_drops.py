"""Delivered CSV files, stored one text line per row, parsed by their own headers.

Each file's header (its line 1) is found with a filter and joined back to
the file's lines, so files with different column sets and orders parse in
one distributed pass.  Fields split on commas outside double quotes; values
are looked up by header name, so a column's position may differ per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.functions.clean import SENTINEL, parse_date
from haze.sources.tables import table_path

# A comma and the field after it; quotes open and close from the left, and an open one lasts to the end.
FIELD_AFTER_COMMA = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'

# Optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?\d+(\.\d*)?$"

# Wavelengths (nm) of the band columns, in the order of the wide daily table.
BANDS_NM = [1640, 1020, 870, 865, 779, 709, 681, 675, 667, 620, 560, 555, 551, 532, 510, 500,
            490, 443, 440, 412, 400, 380, 340]

# Output column, its type, and the header names that feed it.
FIELD_SOURCES = [
    ("AERONET_Site", "text", ["AERONET_Site"]),
    ("Date", "date", ["Date(dd:mm:yyyy)", "Date_dd_mm_yyyy"]),
    ("Time", "text", ["Time(hh:mm:ss)", "Time_hh_mm_ss"]),
    ("Day_of_Year", "int", ["Day_of_Year"]),
    *[(f"AOD_{wl}nm", "double", [f"AOD_{wl}nm"]) for wl in BANDS_NM],
    ("Precipitable_Water", "double", ["Precipitable_Water(cm)", "Precipitable_Water_cm"]),
    ("Angstrom_Exponent", "double", ["440-870_Angstrom_Exponent", "Angstrom_Exponent_440_870"]),
    ("N_AOD_500nm", "int", ["N[AOD_500nm]", "N_AOD_500nm"]),
    ("Data_Quality_Level", "text", ["Data_Quality_Level"]),
    ("Latitude", "double", ["Site_Latitude(Degrees)", "Site_Latitude_Degrees"]),
    ("Longitude", "double", ["Site_Longitude(Degrees)", "Site_Longitude_Degrees"]),
    ("Elevation", "double", ["Site_Elevation(m)", "Site_Elevation_m"]),
]


def strip_line(c: Column) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(c, "^﻿", ""), r"\r\z", "")


def split_fields(c: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_AFTER_COMMA))


def unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def _number(text: Column) -> Column:
    t = F.trim(text)
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(v != F.lit(SENTINEL), v)


def _places(header: Column) -> Column:
    """Where each output column stands in a header, from 1; null where it is absent."""
    at = lambda name: F.nullif(F.array_position(header, F.lit(name)), F.lit(0)).cast("int")
    return F.array(*[F.coalesce(*map(at, names)) for _, _, names in FIELD_SOURCES])


def _typed(raw: Column, kind: str) -> Column:
    if kind == "text":
        return F.when(raw != "", raw)
    if kind == "date":
        return parse_date(raw)
    num = _number(raw)
    if kind == "int":
        return F.when(num == F.floor(num), num).try_cast("int")
    return num


def classify_lines(drops: DataFrame) -> DataFrame:
    """Every line after a file's header, with its fields and a rejection reason (null if it loads)."""
    lines = drops.select("file_name", "line_no", "line", strip_line(F.col("line")).alias("_text"))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("_text").alias("_header"),
        F.transform(split_fields(F.col("_text")), lambda h: unquote(h)).alias("_names"))
    headers = headers.select("file_name", "_header", F.size("_names").alias("_width"), _places(F.col("_names")).alias("_at"))
    body = lines.where(F.col("line_no") > 1).join(headers, "file_name")
    fields = split_fields(F.col("_text"))
    reason = (F.when(F.col("_text") == "", F.lit("empty"))
              .when(F.col("_text") == F.col("_header"), F.lit("header"))
              .when(F.size(fields) != F.col("_width"), F.lit("field_count")))
    return body.withColumn("_fields", fields).withColumn("reason", reason)


def parse_csv_lines(drops: DataFrame) -> DataFrame:
    """Typed daily readings from the well-formed lines of every file."""
    ok = classify_lines(drops).where(F.col("reason").isNull())
    values = F.transform("_at", lambda at: unquote(F.get(F.col("_fields"), at - 1)))
    ok = ok.select("file_name", "line_no", values.alias("_values"))
    cols = [_typed(F.col("_values")[i], kind).alias(out) for i, (out, kind, _) in enumerate(FIELD_SOURCES)]
    return ok.select("file_name", "line_no", *cols)


def quarantine_csv_lines(drops: DataFrame) -> DataFrame:
    """Lines that do not load, with the reason: empty, header or field_count."""
    bad = classify_lines(drops).where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", "reason", "line")


def csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the delivered CSV files, each by its own header, keeping well-formed lines."""
    return parse_csv_lines(spark.read.parquet(table_path(base_dir, "csv_drops")))


def csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered CSV lines that cannot be loaded, with the reason."""
    return quarantine_csv_lines(spark.read.parquet(table_path(base_dir, "csv_drops")))

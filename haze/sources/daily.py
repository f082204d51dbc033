"""Wide daily readings: column roles and a reader that keeps stored order."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BAND_PATTERN = re.compile(r"AOD_(\d+)nm")

SRC_FILE = "_src_file"
SRC_ROW = "_src_row"


@dataclass(frozen=True)
class DailyColumns:
    """Names of the wide-table columns the jobs use, by role."""
    site: str = "AERONET_Site"
    date: str = "Date_dd_mm_yyyy"
    time: str = "Time_hh_mm_ss"
    day_of_year: str = "Day_of_Year"
    water: str = "Precipitable_Water_cm"
    ae: str = "Angstrom_Exponent_440_870"
    latitude: str = "Site_Latitude_Degrees"
    longitude: str = "Site_Longitude_Degrees"
    elevation: str = "Site_Elevation_m"
    instrument: str = "AERONET_Instrument_Number"
    quality: str = "Data_Quality_Level"


# Column names as the instrument's own CSV header spells them.
INSTRUMENT_HEADER = DailyColumns(
    date="Date(dd:mm:yyyy)", time="Time(hh:mm:ss)", water="Precipitable_Water(cm)",
    ae="440-870_Angstrom_Exponent", latitude="Site_Latitude(Degrees)",
    longitude="Site_Longitude(Degrees)", elevation="Site_Elevation(m)")


def band_columns(columns: list[str]) -> list[tuple[int, str, float]]:
    """(header position, name, wavelength) of every column named AOD_<digits>nm."""
    bands = []
    for pos, name in enumerate(columns):
        m = BAND_PATTERN.fullmatch(name)
        if m:
            bands.append((pos, name, float(m.group(1))))
    return bands


def require_bands(columns: list[str]) -> list[tuple[int, str, float]]:
    bands = band_columns(columns)
    if not bands:
        raise ValueError("no AOD_<n>nm band columns in the input")
    return bands


def read_daily(spark: SparkSession, path: str, with_order: bool = True) -> DataFrame:
    """Read wide readings from Parquet.

    With ``with_order`` two columns give the stored order: the file path and
    the row's index within that file.  Sorting by them reproduces files in
    path order, then rows in file order, without a global numbering pass.
    """
    df = spark.read.parquet(path)
    if not with_order:
        return df
    return df.select("*", F.col("_metadata.file_path").alias(SRC_FILE), F.col("_metadata.row_index").alias(SRC_ROW))


def data_columns(df: DataFrame) -> list[str]:
    """The delivered columns, without the stored-order helpers."""
    return [c for c in df.columns if c not in (SRC_FILE, SRC_ROW)]


def read_daily_csv(spark: SparkSession, path: str, with_order: bool = True) -> DataFrame:
    """Read delivered wide CSV files (header on line 1) with every column as text.

    Values stay text so that cleaning decides what is a number; the column
    names keep the instrument's spelling (see ``INSTRUMENT_HEADER``).  CSV
    scans expose no row index, so stored order is the file path, the start of
    the file split, and the row's position inside its split (the low bits of
    ``monotonically_increasing_id``), which sort like file order.
    """
    df = (spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False)
          .option("mode", "PERMISSIVE").csv(path))
    if not with_order:
        return df
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    order = F.col("_metadata.file_block_start") * F.lit(1 << 20) + position
    return df.select("*", F.col("_metadata.file_path").alias(SRC_FILE), order.alias(SRC_ROW))

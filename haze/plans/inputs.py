"""Loading the warehouse inputs from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haze.operators.reshape import long_readings
from haze.plans.star import Star, build_star, valid_readings
from haze.sources.daily import band_columns, read_daily
from haze.sources.tables import table_path


def load_wide(spark: SparkSession, base_dir: str, with_order: bool = True) -> DataFrame:
    return read_daily(spark, table_path(base_dir, "aod_daily"), with_order=with_order)


def load_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "country_shapes"))


def load_star(spark: SparkSession, base_dir: str, with_shapes: bool = True,
              site_match: str = "name") -> Star:
    """Build the star schema from the folder's aod_daily (and country_shapes)."""
    shapes = load_shapes(spark, base_dir) if with_shapes else None
    return build_star(load_wide(spark, base_dir), shapes, site_match=site_match)


def load_band(spark: SparkSession, base_dir: str, wavelength_nm: float) -> DataFrame:
    """Valid long readings of one wavelength; the columns of other bands are never read."""
    wide = load_wide(spark, base_dir, with_order=False)
    others = [name for _, name, nm in band_columns(wide.columns) if nm != wavelength_nm]
    return valid_readings(long_readings(wide.drop(*others), keep_order=False))

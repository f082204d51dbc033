"""Jobs that return the star tables and their intermediate products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haze.operators.reshape import LONG_COLUMNS, long_readings
from haze.operators.spatial import assign_countries
from haze.plans.inputs import load_shapes, load_star, load_wide
from haze.plans.star import DIM_SITE_COLUMNS


def aod_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean wide readings reshaped to one row per reading and wavelength."""
    return long_readings(load_wide(spark, base_dir, with_order=False), keep_order=False).select(*LONG_COLUMNS)


def star_dim_wavelength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed wavelengths, with band labels, keyed 1..n by wavelength."""
    return load_star(spark, base_dir, with_shapes=False).dim_wavelength


def star_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed dates with calendar parts, keyed 1..n chronologically."""
    return load_star(spark, base_dir, with_shapes=False).dim_date


def star_dim_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired, validated site rows keyed by first appearance, with country."""
    return load_star(spark, base_dir).dim_site.select(*DIM_SITE_COLUMNS)


def star_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts with surrogate keys, matched to every site row of their name."""
    return load_star(spark, base_dir, with_shapes=False).fact


def fact_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts matched only to the site row of their own full site tuple."""
    return load_star(spark, base_dir, with_shapes=False, site_match="location").fact


def star_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long readings that yield no fact, with the reason."""
    return load_star(spark, base_dir, with_shapes=False).rejects


def site_country_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country and continent of every distinct repaired site position."""
    star = load_star(spark, base_dir, with_shapes=False)
    return assign_countries(star.site_rows.select("Latitude", "Longitude"), load_shapes(spark, base_dir))

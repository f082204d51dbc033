"""The history of each site's position and elevation, with the dates on which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.operators.reshape import long_readings
from haze.plans.inputs import load_wide
from haze.plans.star import repair_coordinates, valid_readings

PLACE = ["Latitude", "Longitude", "Elevation"]


def places_by_day(valid: DataFrame) -> DataFrame:
    """The one place of each site name on each day: that of most readings, ties to the lowest.

    Readings without usable coordinates have no place.  Where a name has elevations at
    all, a missing one is a gap in the data and no place either.
    """
    counts = valid.where(F.col("AERONET_Site").isNotNull()).groupBy("AERONET_Site", "Date", *PLACE).agg(
        F.count("*").alias("n"))
    usable = repair_coordinates(counts).where(F.col("action") != "dropped")
    known = usable.where(F.col("Elevation").isNotNull()).select("AERONET_Site", F.lit(True).alias("has_elevation")).distinct()
    usable = usable.join(known, "AERONET_Site", "left").where("Elevation is not null or has_elevation is null")
    # A swapped and a correct copy of one position are the same place by now.
    totals = usable.groupBy("AERONET_Site", "Date", *PLACE).agg(F.sum("n").alias("n"))
    return totals.groupBy("AERONET_Site", "Date").agg(
        F.min_by(F.struct(*PLACE), F.struct(-F.col("n"), *PLACE)).alias("place"))


def site_versions(valid: DataFrame) -> DataFrame:
    """Runs of a site's successive observed days with one place, as numbered versions.

    A version lasts until the day before the next one begins; the last has no end.
    A place that returns later is a new version.  Windows run over a site's days.
    """
    days = Window.partitionBy("AERONET_Site").orderBy("Date")
    moved = ~F.col("place").eqNullSafe(F.lag("place").over(days))
    numbered = places_by_day(valid).withColumn("moved", moved.cast("int")).withColumn(
        "version", F.sum("moved").over(days).cast("int"))
    versions = numbered.groupBy("AERONET_Site", "version").agg(
        F.first("place").alias("place"), F.min("Date").alias("valid_from"), F.count("*").alias("n_dates"))
    following = F.lead("valid_from").over(Window.partitionBy("AERONET_Site").orderBy("version"))
    return versions.select("AERONET_Site", "version", "place.*", "valid_from",
                           F.date_sub(following, 1).alias("valid_to"), "n_dates")


def with_site_version(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Readings (AERONET_Site, Date, ...) with the version valid on their date, null if there is none.

    Versions of a name do not overlap, so a reading stays one row.
    """
    periods = versions.select(F.col("AERONET_Site").alias("_site"), F.col("version").alias("site_version"),
                              "valid_from", "valid_to")
    inside = (F.col("Date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("Date") <= F.col("valid_to")))
    return readings.join(periods, (F.col("AERONET_Site") == F.col("_site")) & inside, "left").drop(
        "_site", "valid_from", "valid_to")


def site_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site's positions and elevations with the dates on which they were valid."""
    return site_versions(valid_readings(long_readings(load_wide(spark, base_dir, with_order=False), keep_order=False)))

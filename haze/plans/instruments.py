"""Instruments that measured side by side, compared with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.functions.clean import clean_number, is_finite, parse_date
from haze.plans.inputs import load_wide
from haze.sources.daily import DailyColumns

#: Smaller differences come from the order of additions, not from the instruments.
NOISE = 1e-9


def pair_bias(daily: DataFrame) -> DataFrame:
    """Mean and root-mean-square difference of every two instruments over their common days.

    ``daily`` has AERONET_Site, Date, instrument and value, one row for each.  The
    instruments of a site and day are gathered in one sorted array, and pairs are formed
    inside it, so the table is not joined with itself.
    """
    days = daily.groupBy("AERONET_Site", "Date").agg(
        F.sort_array(F.collect_list(F.struct("instrument", "value"))).alias("found")).where(F.size("found") > 1)
    pairs = F.flatten(F.transform("found", lambda a, i: F.transform(
        F.slice("found", i + 2, F.size("found")),
        lambda b: F.struct(a.instrument.alias("instrument_a"), b.instrument.alias("instrument_b"),
                           (b.value - a.value).alias("diff")))))
    settle = lambda c: F.when(F.abs(c) < NOISE, 0.0).otherwise(c)
    return days.select("AERONET_Site", F.inline(pairs)).groupBy("AERONET_Site", "instrument_a", "instrument_b").agg(
        F.count("*").alias("n_days"), settle(F.avg("diff")).alias("mean_diff"),
        settle(F.sqrt(F.avg(F.col("diff") * F.col("diff")))).alias("rms_diff"))


def instrument_pair_bias(spark: SparkSession, base_dir: str, band: str = "AOD_500nm") -> DataFrame:
    """How much higher one instrument reads than another at the same site on the same days."""
    wide, cols = load_wide(spark, base_dir, with_order=False), DailyColumns()
    rows = wide.select(F.col(cols.site).alias("AERONET_Site"), parse_date(F.col(cols.date)).alias("Date"),
                       F.col(cols.instrument).alias("instrument"), clean_number(wide, band).alias("value"))
    rows = rows.where(F.col("AERONET_Site").isNotNull() & F.col("Date").isNotNull() & is_finite(F.col("value")))
    return pair_bias(rows.groupBy("AERONET_Site", "Date", "instrument").agg(F.avg("value").alias("value")))

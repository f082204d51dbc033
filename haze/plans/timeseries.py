"""Temporal and spectral analyses of the 500 nm series and the daily spectra.

Per-site windows run over per-site daily aggregates, whose size is bounded
by the calendar (one row per site and day), so a site holding a large share
of the raw rows still gives a bounded window partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.functions.clean import clean_number, column_types, is_finite, parse_date
from haze.plans.inputs import load_band, load_wide
from haze.sources.daily import DailyColumns, band_columns

SERIES_NM = 500.0


def monthly_climatology(rows: DataFrame) -> DataFrame:
    return rows.groupBy("AERONET_Site", F.month("Date").alias("Month")).agg(
        F.count("*").alias("n"), F.count_distinct(F.year("Date")).alias("n_years"),
        F.avg("AOD_Value").alias("mean_aod"), F.stddev_samp("AOD_Value").alias("sd_aod"))


def aod_monthly_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-term mean and spread of 500 nm AOD per site name and calendar month."""
    return monthly_climatology(load_band(spark, base_dir, SERIES_NM))


def aod_daily_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each 500 nm reading's departure from its site's mean for that calendar month."""
    rows = load_band(spark, base_dir, SERIES_NM)
    clim = monthly_climatology(rows).select(
        F.col("AERONET_Site").alias("_site"), F.col("Month").alias("_month"), F.col("mean_aod").alias("clim_mean"))
    cond = rows["AERONET_Site"].eqNullSafe(clim["_site"]) & (F.month(rows["Date"]) == clim["_month"])
    return rows.join(clim, cond, "left").select(
        "AERONET_Site", "Date", "AOD_Value", "clim_mean", (F.col("AOD_Value") - F.col("clim_mean")).alias("anomaly"))


def _site_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_band(spark, base_dir, SERIES_NM).where(F.col("AERONET_Site").isNotNull())


def aod_rolling_30d(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Daily mean 500 nm AOD per site and its trailing mean over the last 30 calendar days."""
    daily = _site_days(spark, base_dir).groupBy("AERONET_Site", "Date").agg(
        F.avg("AOD_Value").alias("daily_mean"))
    day_no = F.unix_date("Date")
    w = Window.partitionBy("AERONET_Site").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select("AERONET_Site", "Date", "daily_mean",
                        F.count("*").over(w).cast("int").alias("days_in_window"),
                        F.avg("daily_mean").over(w).alias("rolling_mean_30d"))


def high_aod_episodes(spark: SparkSession, base_dir: str, threshold: float = 1.0) -> DataFrame:
    """Runs of consecutive calendar days with a site's 500 nm AOD above the threshold."""
    daily = _site_days(spark, base_dir).groupBy("AERONET_Site", "Date").agg(
        F.max("AOD_Value").alias("peak"))
    high = daily.where(F.col("peak") > F.lit(threshold))
    day_no = F.unix_date("Date")
    run = day_no - F.row_number().over(Window.partitionBy("AERONET_Site").orderBy(day_no))
    return high.withColumn("_run", run).groupBy("AERONET_Site", "_run").agg(
        F.min("Date").alias("start_date"), F.max("Date").alias("end_date"),
        F.count("*").cast("int").alias("n_days"), F.max("peak").alias("peak_aod")).drop("_run")


def aod_trend_by_site(spark: SparkSession, base_dir: str, min_years: int = 5) -> DataFrame:
    """Least-squares slope of annual mean 500 nm AOD against year, per site."""
    annual = _site_days(spark, base_dir).groupBy(
        "AERONET_Site", F.year("Date").alias("Year")).agg(F.avg("AOD_Value").alias("annual_mean"))
    per_site = annual.groupBy("AERONET_Site").agg(
        F.count("*").cast("int").alias("n_years"), F.min("Year").alias("first_year"), F.max("Year").alias("last_year"),
        (F.covar_pop(F.col("Year").cast("double"), "annual_mean") / F.var_pop(F.col("Year").cast("double")))
        .alias("slope_per_year"))
    return per_site.where(F.col("n_years") >= min_years)


def aod_550_interpolated(spark: SparkSession, base_dir: str) -> DataFrame:
    """AOD at 550 nm from the 500 nm value and the 440-870 nm exponent, per daily reading."""
    wide = load_wide(spark, base_dir, with_order=False)
    c = DailyColumns()
    a500, ae = clean_number(wide, "AOD_500nm"), clean_number(wide, c.ae)
    rows = wide.where(is_finite(a500) & (a500 > 0) & is_finite(ae))
    return rows.select(F.col(c.site).alias("AERONET_Site"), parse_date(F.col(c.date)).alias("Date"),
                       F.col(c.instrument).alias("AERONET_Instrument_Number"),
                       (a500 * F.pow(F.lit(550.0 / 500.0), -ae)).alias("AOD_550"))


def spectral_fit_angstrom(spark: SparkSession, base_dir: str, min_bands: int = 3) -> DataFrame:
    """Ångström exponent of each daily reading fitted over all its valid bands in log-log space."""
    wide = load_wide(spark, base_dir, with_order=False)
    c = DailyColumns()
    types = column_types(wide)
    pts = F.array(*[F.struct(F.lit(math.log(wl)).alias("x"), clean_number(types, name).alias("v"))
                    for _, name, wl in band_columns(list(types))])
    good = F.filter(pts, lambda p: is_finite(p["v"]) & (p["v"] > 0))
    xy = F.transform(good, lambda p: F.struct(p["x"].alias("x"), F.log(p["v"]).alias("y")))
    df = wide.select(F.col(c.site).alias("AERONET_Site"), parse_date(F.col(c.date)).alias("Date"),
                     F.col(c.instrument).alias("AERONET_Instrument_Number"), xy.alias("xy"))
    df = df.withColumn("n_bands", F.size("xy")).where(F.col("n_bands") >= min_bands)
    n = F.col("n_bands").cast("double")
    mx = F.aggregate("xy", F.lit(0.0), lambda acc, p: acc + p["x"]) / n
    my = F.aggregate("xy", F.lit(0.0), lambda acc, p: acc + p["y"]) / n
    df = df.withColumns({"_mx": mx, "_my": my})
    sxy = F.aggregate("xy", F.lit(0.0), lambda acc, p: acc + (p["x"] - F.col("_mx")) * (p["y"] - F.col("_my")))
    sxx = F.aggregate("xy", F.lit(0.0), lambda acc, p: acc + (p["x"] - F.col("_mx")) * (p["x"] - F.col("_mx")))
    return df.select("AERONET_Site", "Date", "AERONET_Instrument_Number", F.col("n_bands").cast("int"),
                     (-sxy / sxx).alias("ae_fit"))

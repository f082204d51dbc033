"""Analyses over the star schema: yearly, continental and spectral summaries.

Every query joins the valid readings to their site rows and aggregates with partial
(map-side) aggregation, so a site or continent holding a large share of the facts does
not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.operators.stats import box_summary, mean_sd
from haze.plans.inputs import load_band, load_star
from haze.plans.star import Star


def _with_year(star: Star) -> DataFrame:
    return star.matched.withColumn("Year", F.year("Date"))


def _with_site(df: DataFrame, star: Star, cols=("AERONET_Site", "Country", "Continent")) -> DataFrame:
    """Site columns for a table of one row a site."""
    return df.join(star.site_rows.select("id_site", *cols), "id_site")


def mean_aod_by_year(star: Star) -> DataFrame:
    return (_with_year(star).groupBy("Year").agg(F.avg("AOD_Value").alias("Avg_AOD"))
            .orderBy("Year"))


def aod_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean AOD per calendar year, pooling every site and wavelength."""
    return mean_aod_by_year(load_star(spark, base_dir, with_shapes=False))


def aod_vs_angstrom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts with an exponent: AOD, exponent and the wavelength's sensitivity."""
    star = load_star(spark, base_dir, with_shapes=False)
    return (star.matched.where(F.col("Angstrom_Exponent").isNotNull())
            .select("AOD_Value", "Angstrom_Exponent", "Sensitive_Aerosol"))


def facts_with_continent(star: Star) -> DataFrame:
    return star.matched.select("Continent", "AOD_Value")


def aod_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fact with its site's continent (null included)."""
    return facts_with_continent(load_star(spark, base_dir))


def aod_continent_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact box-plot statistics of fact AOD per continent."""
    return box_summary(facts_with_continent(load_star(spark, base_dir)), "Continent", "AOD_Value")


def facts_with_exponent_by_wavelength(star: Star) -> DataFrame:
    return (star.matched.where(F.col("Angstrom_Exponent").isNotNull())
            .select("Wavelength_nm", "Angstrom_Exponent", "Sensitive_Aerosol"))


def angstrom_by_wavelength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts with an exponent: wavelength, exponent and sensitivity."""
    return facts_with_exponent_by_wavelength(load_star(spark, base_dir, with_shapes=False))


def angstrom_wavelength_mean_sd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample deviation of the exponent per wavelength and sensitivity."""
    rows = facts_with_exponent_by_wavelength(load_star(spark, base_dir, with_shapes=False))
    out = mean_sd(rows, ["Wavelength_nm", "Sensitive_Aerosol"], "Angstrom_Exponent", "ae")
    return out.select("Wavelength_nm", "Sensitive_Aerosol", "n", "mean_ae", "sd_ae", "low", "high")


def aod_by_year_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact count and mean AOD per year and continent."""
    star = load_star(spark, base_dir)
    return (_with_year(star).groupBy("Year", "Continent")
            .agg(F.count("*").alias("n"), F.avg("AOD_Value").alias("Avg_AOD")))


def particle_share_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each particle type among a continent's facts."""
    star = load_star(spark, base_dir)
    counts = star.matched.groupBy("Continent", "Particle_type").agg(
        F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("Continent"))
    return counts.withColumn("share", F.col("n") / total)


def aod_by_band_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact count, mean and maximum AOD per spectral band and year."""
    star = load_star(spark, base_dir, with_shapes=False)
    return (_with_year(star).groupBy("Spectral_Band", "Year")
            .agg(F.count("*").alias("n"), F.avg("AOD_Value").alias("Avg_AOD"),
                 F.max("AOD_Value").alias("Max_AOD")))


def site_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site row and year: facts, observed days and mean AOD, water and exponent."""
    star = load_star(spark, base_dir)
    per = _with_year(star).groupBy("id_site", "Year").agg(
        F.count("*").alias("n_facts"), F.count_distinct("Date").alias("n_days"),
        F.avg("AOD_Value").alias("avg_aod"), F.avg("Precipitable_Water").alias("avg_water"),
        F.avg("Angstrom_Exponent").alias("avg_ae"))
    return _with_site(per, star, ("AERONET_Site", "Country")).select(
        "id_site", "Year", "AERONET_Site", "Country", "n_facts", "n_days", "avg_aod", "avg_water", "avg_ae")


def country_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and year: sites, facts, mean AOD and share of fine-particle facts."""
    star = load_star(spark, base_dir)
    rows = _with_year(star)
    return rows.groupBy("Country", "Year").agg(
        F.count_distinct("id_site").alias("n_sites"), F.count("*").alias("n_facts"),
        F.avg("AOD_Value").alias("avg_aod"),
        F.try_divide(F.count(F.when(F.col("Particle_type") == "fine", 1)), F.count("Particle_type")).alias("fine_share"))


def spectral_profile_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of fact AOD at each wavelength per continent."""
    star = load_star(spark, base_dir)
    return star.matched.groupBy("Continent", "Wavelength_nm").agg(
        F.count("*").alias("n"), F.avg("AOD_Value").alias("avg_aod"),
        F.stddev_samp("AOD_Value").alias("sd_aod"))


def top_sites_by_continent(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """The site rows with the highest mean fact AOD in each continent."""
    star = load_star(spark, base_dir)
    per_site = star.matched.groupBy("id_site").agg(F.avg("AOD_Value").alias("mean_aod"),
                                                F.count("*").alias("n_facts"))
    per_site = _with_site(per_site, star, ("AERONET_Site", "Continent")).where(F.col("Continent").isNotNull())
    rank = F.row_number().over(Window.partitionBy("Continent").orderBy(F.desc("mean_aod"), "id_site"))
    return (per_site.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("Continent", F.col("rank").cast("int"), "id_site", "AERONET_Site", "mean_aod", "n_facts"))


def aod_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fact AOD per continent and year, with the change from the year before."""
    star = load_star(spark, base_dir)
    yearly = _with_year(star).groupBy("Continent", "Year").agg(
        F.avg("AOD_Value").alias("avg_aod"))
    prev = yearly.select(F.col("Continent").alias("_c"), (F.col("Year") + 1).alias("_y"),
                         F.col("avg_aod").alias("prev_avg_aod"))
    cond = yearly["Continent"].eqNullSafe(prev["_c"]) & (yearly["Year"] == prev["_y"])
    return yearly.join(prev, cond, "left").select(
        "Continent", "Year", "avg_aod", "prev_avg_aod", (F.col("avg_aod") - F.col("prev_avg_aod")).alias("change"))


# Relative rank error of the approximate percentiles is about 1 / accuracy.
APPROX_ACCURACY = 10_000


def approx_aod_quantiles_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate AOD percentiles per continent from mergeable sketches."""
    star = load_star(spark, base_dir)
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    agg = facts_with_continent(star).groupBy("Continent").agg(
        F.count("*").alias("n"),
        F.percentile_approx("AOD_Value", probs, APPROX_ACCURACY).alias("p"))
    names = ["p05", "p25", "p50", "p75", "p95"]
    return agg.select("Continent", "n", *[F.col("p")[i].alias(nm) for i, nm in enumerate(names)])


def approx_distinct_sites_by_year(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct site names with valid AOD per year."""
    star = load_star(spark, base_dir, with_shapes=False)
    return (star.valid.where(F.col("AERONET_Site").isNotNull())
            .groupBy(F.year("Date").alias("Year"))
            .agg(F.approx_count_distinct("AERONET_Site", rsd).alias("approx_sites")))


def approx_median_aod500_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median AOD at 500 nm per site name, from per-site sketches."""
    rows = load_band(spark, base_dir, 500.0).where(F.col("AERONET_Site").isNotNull())
    return rows.groupBy("AERONET_Site").agg(
        F.count("*").alias("n"), F.percentile_approx("AOD_Value", 0.5, APPROX_ACCURACY).alias("median_aod"))


def aod_seasonal_cycle_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean 500 nm AOD per continent and calendar month, each site row weighted equally.

    Each site row's monthly mean is taken first, so a site with many readings
    (or several instruments) does not dominate its continent's seasonal cycle.
    """
    star = load_star(spark, base_dir)
    per_site = star.matched.where("Wavelength_nm = 500").groupBy("id_site", F.month("Date").alias("Month")).agg(
        F.avg("AOD_Value").alias("site_mean"))
    rows = _with_site(per_site, star, ("Continent",))
    return rows.groupBy("Continent", "Month").agg(
        F.count("*").alias("n_sites"), F.avg("site_mean").alias("mean_aod500"),
        F.stddev_samp("site_mean").alias("sd_between_sites"))

"""Data-quality checks on the raw readings and on the built star schema."""

from __future__ import annotations

import math
import unicodedata
from functools import reduce
from operator import add

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from haze.functions.clean import clean_number, is_finite, parse_date
from haze.operators.joins import bounded_broadcast
from haze.plans.inputs import load_star, load_wide
from haze.plans.star import Star, repair_coordinates, site_tuples
from haze.sources.daily import DailyColumns, data_columns
from haze.session import scratch_path

# Longest text each warehouse string column may hold, in characters.
LENGTH_LIMITS = {
    ("dim_wavelength", "Spectral_Band"): 10,
    ("dim_wavelength", "Sensitive_Aerosol"): 20,
    ("dim_site", "AERONET_Site"): 150,
    ("dim_site", "Country"): 120,
    ("dim_site", "Continent"): 60,
    ("fact_aod", "Particle_type"): 10,
}


# ---------------------------------------------------------------- raw rows

def quarantine_reason(df: DataFrame, cols: DailyColumns = DailyColumns()) -> Column:
    """First failing check of a wide row: no site, bad date or unusable coordinates."""
    site = F.col(cols.site)
    lat, lon = clean_number(df, cols.latitude), clean_number(df, cols.longitude)
    swap = (F.abs(lat) > 90) & (F.abs(lon) <= 90)
    lat2, lon2 = F.when(swap, lon).otherwise(lat), F.when(swap, lat).otherwise(lon)
    coords_ok = F.coalesce(lat2.between(-90, 90) & lon2.between(-180, 180), F.lit(False))
    return (F.when(site.isNull() | (F.trim(site) == ""), F.lit("no_site"))
            .when(parse_date(F.col(cols.date)).isNull(), F.lit("bad_date"))
            .when(~coords_ok, F.lit("bad_coordinates")))


def write_quarantine(wide: DataFrame, clean_dir: str, quarantine_dir: str) -> None:
    """Write clean and quarantined rows to separate Parquet folders in one pass."""
    names = data_columns(wide)
    tagged = wide.select(*[F.col(f"`{c}`") for c in names], quarantine_reason(wide).alias("reason"))
    part = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    staged = tagged.withColumn("_split", part)
    staged.where(F.col("_split") == "clean").drop("_split", "reason").write.mode("overwrite").parquet(clean_dir)
    staged.where(F.col("_split") == "quarantine").drop("_split").write.mode("overwrite").parquet(quarantine_dir)


def daily_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows that cannot be trusted, written apart from the clean rows, with the reason."""
    wide = load_wide(spark, base_dir, with_order=False)
    out = scratch_path(spark, "quarantine")
    write_quarantine(wide, f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def duplicate_site_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site-days delivered more than once: rows, instruments and distinct row versions."""
    wide = load_wide(spark, base_dir, with_order=False)
    c = DailyColumns()
    names = data_columns(wide)
    keyed = wide.where(F.col(c.site).isNotNull()).withColumn("_date", parse_date(F.col(c.date))).where(
        F.col("_date").isNotNull())
    versions = keyed.groupBy(*[F.col(f"`{n}`") for n in names], "_date").count()
    per_day = versions.groupBy(F.col(c.site).alias("AERONET_Site"), F.col("_date").alias("Date")).agg(
        F.sum("count").cast("bigint").alias("n_rows"),
        F.count_distinct(F.col(c.instrument)).alias("n_instruments"),
        F.count("*").cast("bigint").alias("n_distinct"))
    return per_day.where(F.col("n_rows") >= 2)


def day_of_year_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site, parsed rows whose delivered day of year disagrees with the date."""
    wide = load_wide(spark, base_dir, with_order=False)
    c = DailyColumns()
    d = parse_date(F.col(c.date))
    rows = wide.select(F.col(c.site).alias("AERONET_Site"), d.alias("Date"), F.col(c.day_of_year).alias("doy")).where(
        F.col("Date").isNotNull())
    bad = F.col("doy").isNull() | (F.col("doy") != F.dayofyear("Date"))
    out = rows.groupBy("AERONET_Site").agg(F.count("*").alias("rows"),
                                          F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("mismatches"))
    return out.where(F.col("mismatches") > 0)


def angstrom_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered 440-870 nm exponent against the one computed from the two AODs, per site."""
    wide = load_wide(spark, base_dir, with_order=False)
    c = DailyColumns()
    a440, a870, ae = clean_number(wide, "AOD_440nm"), clean_number(wide, "AOD_870nm"), clean_number(wide, c.ae)
    ok = is_finite(a440) & (a440 > 0) & is_finite(a870) & (a870 > 0) & is_finite(ae)
    computed = -F.log(a440 / a870) / F.lit(math.log(440.0 / 870.0))
    rows = wide.where(ok).select(F.col(c.site).alias("AERONET_Site"), F.abs(computed - ae).alias("diff"))
    return rows.groupBy("AERONET_Site").agg(F.count("*").alias("n"), F.avg("diff").alias("mean_abs_diff"),
                                            F.max("diff").alias("max_abs_diff"))


# Observation-count columns and the values they count.
COUNT_VALUE_PAIRS = [
    ("N_AOD_870nm", "AOD_870nm"),
    ("N_AOD_500nm", "AOD_500nm"),
    ("N_AOD_440nm", "AOD_440nm"),
    ("N_Precipitable_Water_cm", "Precipitable_Water_cm"),
    ("N_Angstrom_Exponent_440_870", "Angstrom_Exponent_440_870"),
]


def count_value_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per count column: present values with a zero count, missing values with a positive count."""
    wide = load_wide(spark, base_dir, with_order=False)
    pairs = [(n, v) for n, v in COUNT_VALUE_PAIRS if n in wide.columns and v in wide.columns]
    aggs = []
    for i, (n, v) in enumerate(pairs):
        present = clean_number(wide, v).isNotNull()
        cnt = F.col(n)
        aggs += [F.sum(F.when(present & (cnt.isNull() | (cnt == 0)), 1).otherwise(0)).cast("bigint").alias(f"pz{i}"),
                 F.sum(F.when(~present & (cnt > 0), 1).otherwise(0)).cast("bigint").alias(f"mp{i}")]
    one = wide.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("count_column"), F.lit(v).alias("value_column"),
                 F.col(f"pz{i}").alias("present_zero"), F.col(f"mp{i}").alias("missing_positive"))
        for i, (n, v) in enumerate(pairs)])))


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Unicode NFC form, trimmed of surrounding white space, lower-cased."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def site_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site names spelled several ways that differ only in case, spaces or Unicode form."""
    return name_variants(load_wide(spark, base_dir, with_order=False))


def name_variants(wide: DataFrame, site: str = DailyColumns().site) -> DataFrame:
    """Groups of raw names sharing one normalized key; names are first reduced to distinct
    spellings with counts, so the Python normalization runs once per spelling."""
    names = wide.where(F.col(site).isNotNull()).groupBy(F.col(site).alias("name")).count()
    keyed = names.withColumn("name_key", name_key(F.col("name")))
    out = keyed.groupBy("name_key").agg(F.sort_array(F.collect_list("name")).alias("spellings"),
                                        F.sum("count").cast("bigint").alias("n_rows"))
    return out.where(F.size("spellings") >= 2)


# ---------------------------------------------------------------- star tables

def coordinate_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct site tuple with what the coordinate repair did to it."""
    star = load_star(spark, base_dir, with_shapes=False)
    rep = repair_coordinates(site_tuples(star.valid))
    dropped = F.col("action") == "dropped"
    return rep.select("AERONET_Site", "raw_latitude", "raw_longitude", "Elevation", "action",
                      F.when(dropped, F.lit(None)).otherwise(F.col("Latitude")).cast("double").alias("Latitude"),
                      F.when(dropped, F.lit(None)).otherwise(F.col("Longitude")).cast("double").alias("Longitude"))


def site_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names held by several site rows, whose facts are multiplied by the name join."""
    star = load_star(spark, base_dir, with_shapes=False)
    rows = star.site_rows.groupBy("AERONET_Site").agg(F.count("*").cast("int").alias("site_rows")).where(
        F.col("site_rows") >= 2)
    rows = rows.withColumnRenamed("AERONET_Site", "_site")
    names = rows.select(F.col("_site").alias("_name"))
    long_rows = star.valid.join(names, star.valid["AERONET_Site"].eqNullSafe(names["_name"])).groupBy("_name").agg(
        F.count("*").alias("long_rows"))
    out = rows.join(long_rows, rows["_site"].eqNullSafe(long_rows["_name"]), "left").select(
        F.col("_site").alias("AERONET_Site"), "site_rows",
        F.coalesce("long_rows", F.lit(0)).cast("bigint").alias("long_rows"))
    return out.withColumn("fact_rows", (F.col("long_rows") * F.col("site_rows")).cast("bigint"))


def site_day_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site name and year, the share of calendar days with a valid reading."""
    star = load_star(spark, base_dir, with_shapes=False)
    days = star.valid.where(F.col("AERONET_Site").isNotNull()).select("AERONET_Site", "Date").distinct()
    out = days.groupBy("AERONET_Site", F.year("Date").alias("Year")).agg(
        F.count("*").cast("int").alias("days_observed"))
    in_year = F.when(F.dayofyear(F.make_date(F.col("Year"), F.lit(12), F.lit(31))) == 366, 366).otherwise(365)
    out = out.withColumn("days_in_year", in_year.cast("int"))
    return out.withColumn("coverage", F.col("days_observed") / F.col("days_in_year"))


def sites_without_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site rows no boundary contains or touches, with their fact counts.

    Every valid reading of a name is one fact of each of its site rows, so readings are counted by name.
    """
    star = load_star(spark, base_dir)
    nowhere = star.dim_site.where(F.col("Country").isNull()).select("id_site", "AERONET_Site", "Latitude", "Longitude")
    valid = reduce(add, [F.col("values")[i].isNotNull().cast("int") for i in range(len(star.bands))])
    counts = star.readings.groupBy(F.col("AERONET_Site").alias("_site")).agg(F.sum(valid).alias("n_facts"))
    return nowhere.join(counts, F.col("AERONET_Site").eqNullSafe(F.col("_site")), "left").select(
        "id_site", "AERONET_Site", "Latitude", "Longitude",
        F.coalesce("n_facts", F.lit(0)).cast("bigint").alias("n_facts"))


def missing_keys(star: Star) -> DataFrame:
    """(Fact_ID, key_name) for each fact key that is null or has no dimension row."""
    dims = [("id_date", star.dim_date), ("id_wavelength", star.dim_wavelength), ("id_site", star.dim_site)]
    checks = star.fact.select("Fact_ID", "id_date", "id_wavelength", "id_site")
    for key, dim in dims:
        present = dim.select(F.col(key).alias(f"_{key}")).distinct().withColumn(f"_has_{key}", F.lit(True))
        if key != "id_site":
            present = bounded_broadcast(present)
        checks = checks.join(present, checks[key] == present[f"_{key}"], "left").drop(f"_{key}")
    cells = F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(f"_has_{k}").isNull().alias("missing"))
                      for k, _ in dims])
    return checks.select("Fact_ID", F.inline(cells)).where("missing").select("Fact_ID", "key_name")


def foreign_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts whose date, wavelength or site key has no dimension row."""
    return missing_keys(load_star(spark, base_dir))


def _violation_rows(table: str, df: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    one = df.agg(*[F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(f"v{i}") for i, (_, _, cond) in enumerate(rules)])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"v{i}").alias("violations")) for i, (col, rule, _) in enumerate(rules)])))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """(key, count) of the values of an integer key that occur more than once.

    Keys are marked in one bitmap for each range of them.  Where a range has as many
    marks as keys, none repeats, so only the rows of other ranges are grouped by key:
    the rows of a sound table are never shuffled.
    """
    number = F.col(key).cast("bigint")
    ranges = df.where(number.isNotNull()).groupBy(F.bitmap_bucket_number(number).alias("_range")).agg(
        F.count("*").alias("n"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(number))).alias("marks"))
    # There is one range for 32,768 keys, and without a crowded one the keys are not read again.
    crowded = F.broadcast(ranges.where("n > marks").select("_range"))
    suspects = df.select(key, F.bitmap_bucket_number(number).alias("_range")).join(crowded, "_range", "left_semi")
    return suspects.groupBy(key).count().where("count > 1")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row, ``violations``: the rows whose integer key is null or repeated."""
    nulls = df.where(F.col(key).isNull()).agg(F.count("*").alias("v"))
    repeats = repeated_keys(df, key).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("v"))
    return nulls.union(repeats).agg(F.sum("v").cast("bigint").alias("violations"))


def _primary_key(table: str, df: DataFrame, column: str) -> DataFrame:
    return key_violations(df, column).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                             F.lit("primary_key").alias("rule"), "violations")


def _repeated_values(table: str, df: DataFrame, column: str) -> DataFrame:
    """Rows of a dimension whose value is not unique; nulls do not count."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
    return counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("unique").alias("rule"), "violations")


def constraint_violations(star: Star) -> DataFrame:
    """Primary-key, unique, not-null and length violations of the four star tables."""
    def length(table, col):
        return (col, "length", F.char_length(F.col(col)) > F.lit(LENGTH_LIMITS[(table, col)]))

    star.fact = star.fact.persist(StorageLevel.MEMORY_AND_DISK)
    parts = [
        _primary_key("dim_wavelength", star.dim_wavelength, "id_wavelength"),
        _repeated_values("dim_wavelength", star.dim_wavelength, "Wavelength_nm"),
        _violation_rows("dim_wavelength", star.dim_wavelength, [
            ("Wavelength_nm", "not_null", F.col("Wavelength_nm").isNull()),
            length("dim_wavelength", "Spectral_Band"), length("dim_wavelength", "Sensitive_Aerosol")]),
        _primary_key("dim_date", star.dim_date, "id_date"),
        _repeated_values("dim_date", star.dim_date, "Date"),
        _violation_rows("dim_date", star.dim_date, [
            (c, "not_null", F.col(c).isNull()) for c in ("id_date", "Date", "Year", "Month", "Day", "Day_of_Year")]),
        _primary_key("dim_site", star.dim_site, "id_site"),
        _violation_rows("dim_site", star.dim_site, [
            length("dim_site", "AERONET_Site"), length("dim_site", "Country"), length("dim_site", "Continent")]),
        _primary_key("fact_aod", star.fact, "Fact_ID"),
        _violation_rows("fact_aod", star.fact, [
            *[(c, "not_null", F.col(c).isNull()) for c in ("id_date", "id_wavelength", "id_site", "AOD_Value")],
            length("fact_aod", "Particle_type")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)


def constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse-schema violations of the star tables, one row per table, column and rule."""
    return constraint_violations(load_star(spark, base_dir))

"""Incremental maintenance of the star schema from the reading feed.

The star is first loaded from the wide daily table.  Each micro-batch of the
feed then, without a reload:

* keeps, per reading key (site, date, instrument), the newest version in the
  batch, and only if it is newer than the version already applied;
* writes tombstones for those keys, which retire every earlier fact of the
  reading (from the initial load or an earlier batch);
* appends dimension rows for dates, wavelengths and site tuples not seen
  before, numbered after the current maximum key;
* appends the reading's new facts, numbered after the current maximum
  ``Fact_ID`` in (band position, delivery record, site key) order.

Sites are matched by their full tuple (name, coordinates, elevation), so a
new site row never multiplies existing facts.  Every table is a set of
immutable folders, one per batch (the initial load is batch -1), and the
highest keys after each batch are kept in a one-row state folder; a replayed
batch rewrites only its own folders from the folders of earlier batches, so
a stop at any point neither loses nor double-applies a version.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haze.functions.clean import is_finite
from haze.operators.keys import dense_index
from haze.operators.spatial import assign_countries
from haze.operators.reshape import long_readings
from haze.plans.star import DEFAULT_BLOCK_ROWS, FACT_COLUMNS, build_star, repair_coordinates, site_tuples, valid_readings
from haze.sources.daily import SRC_FILE, SRC_ROW, read_daily
from haze.sources.tables import table_path
from haze.session import scratch_path
from haze.streaming.feed import (DATE_TEXT, INSTRUMENT, SITE, feed_stream, run_stream, unique_records,
                                 version_order)

INITIAL_BATCH = -1
KEY = ["AERONET_Site", "Date", INSTRUMENT]
DIM_SITE_STORED = ["id_site", "AERONET_Site", "raw_latitude", "raw_longitude", "Elevation", "Latitude",
                   "Longitude", "Country", "Continent"]


class IncrementalStar:
    """A star schema kept as per-batch folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, shapes: DataFrame | None):
        self.spark, self.root, self.shapes = spark, root.rstrip("/"), shapes

    def _path(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def _read(self, table: str, before: int | None = None) -> DataFrame:
        df = self.spark.read.parquet(self._path(table))
        return df if before is None else df.where(F.col("batch_id") < before)

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._path(table, batch_id))

    # ------------------------------------------------------------- initial load

    def initialize(self, wide: DataFrame) -> None:
        """Load the star from wide readings (read with stored order) as batch -1."""
        star = build_star(wide, self.shapes, site_match="location", carry=(INSTRUMENT,))
        fact = self._keyed_facts(star)
        self._write(star.dim_wavelength, "dim_wavelength", INITIAL_BATCH)
        self._write(star.dim_date, "dim_date", INITIAL_BATCH)
        self._write(star.site_rows.select(*DIM_SITE_STORED), "dim_site", INITIAL_BATCH)
        self._write(fact, "fact", INITIAL_BATCH)
        self._write(self.spark.createDataFrame([], "AERONET_Site string, Date date, AERONET_Instrument_Number int"),
                    "tombstones", INITIAL_BATCH)
        self._write(self.spark.createDataFrame([], "AERONET_Site string, Date date, AERONET_Instrument_Number int, "
                                                   "received_at timestamp, seq bigint"), "versions", INITIAL_BATCH)
        self._save_state(INITIAL_BATCH)

    @staticmethod
    def _keyed_facts(star) -> DataFrame:
        """Facts with the reading key: site name and date come from the site row and date dimension."""
        sites = F.broadcast(star.site_rows.select("id_site", F.col("AERONET_Site").alias("_site")))
        dates = F.broadcast(star.dim_date.select("id_date", F.col("Date").alias("_date")))
        return star.fact.join(sites, "id_site").join(dates, "id_date").select(
            *FACT_COLUMNS, F.col("_site").alias("AERONET_Site"), F.col("_date").alias("Date"), INSTRUMENT)

    def _save_state(self, batch_id: int) -> None:
        tables = {"dim_date": "id_date", "dim_wavelength": "id_wavelength", "dim_site": "id_site", "fact": "Fact_ID"}
        maxima = [self._read(t).where(F.col("batch_id") <= batch_id).agg(F.max(k).alias(k)) for t, k in tables.items()]
        state = maxima[0]
        for m in maxima[1:]:
            state = state.join(m, how="inner")
        self._write(state.select(*[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in tables.values()]),
                    "state", batch_id)

    def _state_before(self, batch_id: int):
        rows = self._read("state", batch_id).orderBy(F.desc("batch_id")).limit(1).collect()
        return rows[0]

    # ------------------------------------------------------------- one batch

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        from haze.functions.clean import parse_date
        records = batch.withColumn("_k_date", parse_date(F.col(DATE_TEXT))).where(F.col("_k_date").isNotNull())
        newest = records.groupBy(F.col(SITE).alias("_k_site"), "_k_date", F.col(INSTRUMENT).alias("_k_inst")).agg(
            F.max_by(F.struct(*batch.columns), version_order()).alias("r")).select("r.*", "_k_date")
        applied = self._read("versions", batch_id).groupBy(
            F.col("AERONET_Site").alias("_a_site"), F.col("Date").alias("_a_date"),
            F.col(INSTRUMENT).alias("_a_inst")).agg(F.max(F.struct("received_at", "seq")).alias("_applied"))
        cond = (newest[SITE].eqNullSafe(applied["_a_site"]) & (newest["_k_date"] == applied["_a_date"])
                & newest[INSTRUMENT].eqNullSafe(applied["_a_inst"]))
        fresh = newest.join(applied, cond, "left").where(
            F.col("_applied").isNull() | (version_order() > F.col("_applied"))).select(*batch.columns, "_k_date")
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        self._write(fresh.select(F.col(SITE).alias("AERONET_Site"), F.col("_k_date").alias("Date"), INSTRUMENT,
                                 "received_at", "seq"), "versions", batch_id)
        self._write(fresh.select(F.col(SITE).alias("AERONET_Site"), F.col("_k_date").alias("Date"), INSTRUMENT),
                    "tombstones", batch_id)

        wide = fresh.drop("_k_date", "received_at").withColumns(
            {SRC_FILE: F.lit("feed"), SRC_ROW: F.col("seq")}).drop("seq")
        valid = valid_readings(long_readings(wide, carry=(INSTRUMENT,))).persist(StorageLevel.MEMORY_AND_DISK)
        state = self._state_before(batch_id)

        known_dates = self._read("dim_date", batch_id).select("Date")
        new_dates = valid.select("Date").distinct().join(known_dates, "Date", "left_anti")
        new_dates = new_dates.withColumn("id_date", (F.row_number().over(Window.orderBy("Date"))
                                                     + F.lit(state["id_date"])).cast("int"))
        self._write(new_dates.select("id_date", "Date", F.year("Date").alias("Year"), F.month("Date").alias("Month"),
                                     F.dayofmonth("Date").alias("Day"), F.dayofyear("Date").alias("Day_of_Year")),
                    "dim_date", batch_id)

        known_wl = self._read("dim_wavelength", batch_id).select("Wavelength_nm")
        new_wl = valid.select("Wavelength_nm", "Spectral_Band", "Sensitive_Aerosol").distinct().join(
            known_wl, "Wavelength_nm", "left_anti")
        new_wl = new_wl.withColumn("id_wavelength", (F.row_number().over(Window.orderBy("Wavelength_nm"))
                                                     + F.lit(state["id_wavelength"])).cast("int"))
        self._write(new_wl.select("id_wavelength", "Wavelength_nm", "Spectral_Band", "Sensitive_Aerosol"),
                    "dim_wavelength", batch_id)

        known_sites = self._read("dim_site", batch_id).select(
            F.col("AERONET_Site").alias("_s"), F.col("raw_latitude").alias("_la"),
            F.col("raw_longitude").alias("_lo"), F.col("Elevation").alias("_el"))
        tuples = site_tuples(valid)
        match = (tuples["AERONET_Site"].eqNullSafe(known_sites["_s"]) & tuples["Latitude"].eqNullSafe(known_sites["_la"])
                 & tuples["Longitude"].eqNullSafe(known_sites["_lo"]) & tuples["Elevation"].eqNullSafe(known_sites["_el"]))
        new_sites = repair_coordinates(tuples.join(known_sites, match, "left_anti")).where(F.col("action") != "dropped")
        new_sites = new_sites.withColumn("id_site", (F.row_number().over(Window.orderBy("first_seen"))
                                                     + F.lit(state["id_site"])).cast("int")).persist()
        located = assign_countries(new_sites.select("Latitude", "Longitude"), self.shapes).drop("match")
        self._write(new_sites.join(located, ["Latitude", "Longitude"], "left").select(*DIM_SITE_STORED),
                    "dim_site", batch_id)

        dims_date = self._read("dim_date").where(F.col("batch_id") <= batch_id).select("Date", "id_date")
        dims_wl = self._read("dim_wavelength").where(F.col("batch_id") <= batch_id).select("Wavelength_nm", "id_wavelength")
        sites = self._read("dim_site").where(F.col("batch_id") <= batch_id).select(
            "id_site", F.col("AERONET_Site").alias("_s"), F.col("raw_latitude").alias("_la"),
            F.col("raw_longitude").alias("_lo"), F.col("Elevation").alias("_el"))
        on_site = (valid["AERONET_Site"].eqNullSafe(sites["_s"]) & valid["Latitude"].eqNullSafe(sites["_la"])
                   & valid["Longitude"].eqNullSafe(sites["_lo"]) & valid["Elevation"].eqNullSafe(sites["_el"]))
        keyed = valid.join(sites, on_site).join(dims_date, "Date").join(dims_wl, "Wavelength_nm")
        numbered = dense_index(keyed, [F.col("band_pos"), F.col(SRC_ROW), F.col("id_site")],
                               [F.col("band_pos"), F.floor(F.col(SRC_ROW) / F.lit(DEFAULT_BLOCK_ROWS))], "Fact_ID", start=int(state["Fact_ID"]) + 1)
        facts = numbered.select(
            "Fact_ID", "id_date", "id_wavelength", "id_site", "Particle_type", "AOD_Value", "Precipitable_Water",
            F.when(is_finite(F.col("Angstrom_Exponent")), F.col("Angstrom_Exponent")).alias("Angstrom_Exponent"),
            "AERONET_Site", "Date", INSTRUMENT)
        self._write(facts, "fact", batch_id)
        self._save_state(batch_id)
        for df in (fresh, valid, new_sites):
            df.unpersist()

    def update(self, feed_path: str, max_files_per_trigger: int | None = None) -> None:
        stream = unique_records(feed_stream(self.spark, feed_path, max_files_per_trigger))
        run_stream(stream, self._path("_checkpoint"), handler=self.apply)

    # ------------------------------------------------------------- reading

    def current_facts(self) -> DataFrame:
        """Facts not retired by a tombstone of a later batch."""
        facts = self._read("fact")
        dead = self._read("tombstones").select(*[F.col(k).alias(f"_t{i}") for i, k in enumerate(KEY)],
                                               F.col("batch_id").alias("_tb"))
        cond = (facts["AERONET_Site"].eqNullSafe(dead["_t0"]) & (facts["Date"] == dead["_t1"])
                & facts[INSTRUMENT].eqNullSafe(dead["_t2"]) & (dead["_tb"] > facts["batch_id"]))
        return facts.join(dead, cond, "left_anti")

    def table(self, name: str) -> DataFrame:
        return self._read(name).drop("batch_id")


def feed_fact_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after the feed's versions were applied incrementally to a loaded star."""
    shapes = spark.read.parquet(table_path(base_dir, "country_shapes"))
    star = IncrementalStar(spark, scratch_path(spark, "star_upsert"), shapes)
    star.initialize(read_daily(spark, table_path(base_dir, "aod_daily")))
    star.update(table_path(base_dir, "aod_feed"))
    return star.current_facts().select(*FACT_COLUMNS)

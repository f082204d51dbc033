"""The star schema: wavelength, date and site dimensions, facts and rejects.

Dimensions come from the valid long readings (parsed date, finite AOD).
They are small aggregates, numbered with a window over the aggregate only.
Facts are numbered 1..N in (band position, stored row, site key) order by
prefix sums over blocks of wide rows, before these are reshaped into facts, so
the facts themselves are neither shuffled nor sorted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haze.functions.classify import sensitive_aerosol, spectral_band
from haze.functions.clean import clean_number, column_types, finite_or_null, is_finite, parse_date
from haze.operators.joins import bounded_broadcast
from haze.operators.keys import number_small, running_starts
from haze.operators.reshape import LONG_COLUMNS, band_values, long_readings
from haze.operators.spatial import assign_countries
from haze.sources.daily import SRC_FILE, SRC_ROW, DailyColumns, require_bands

# Rows of one input file that share a numbering bucket for fact keys.
DEFAULT_BLOCK_ROWS = 1 << 15

SITE_TUPLE = ["AERONET_Site", "Latitude", "Longitude", "Elevation"]
FACT_COLUMNS = ["Fact_ID", "id_date", "id_wavelength", "id_site", "Particle_type",
                "AOD_Value", "Precipitable_Water", "Angstrom_Exponent"]
DIM_SITE_COLUMNS = ["id_site", "AERONET_Site", "Latitude", "Longitude", "Elevation",
                    "Country", "Continent"]


def valid_readings(long: DataFrame) -> DataFrame:
    """Long readings that can become facts: a parsed date and a finite AOD."""
    return long.where(F.col("Date").isNotNull() & is_finite(F.col("AOD_Value")))


def build_dim_wavelength(valid: DataFrame) -> DataFrame:
    observed = valid.select("Wavelength_nm", "Spectral_Band", "Sensitive_Aerosol").distinct()
    keyed = number_small(observed, [F.col("Wavelength_nm")], "id_wavelength")
    return keyed.select(F.col("id_wavelength").cast("int"), "Wavelength_nm", "Spectral_Band",
                        "Sensitive_Aerosol")


def build_dim_date(valid: DataFrame) -> DataFrame:
    observed = valid.select("Date").distinct()
    keyed = number_small(observed, [F.col("Date")], "id_date")
    return keyed.select(F.col("id_date").cast("int"), "Date",
                        F.year("Date").alias("Year"), F.month("Date").alias("Month"),
                        F.dayofmonth("Date").alias("Day"), F.dayofyear("Date").alias("Day_of_Year"))


def site_tuples(valid: DataFrame) -> DataFrame:
    """Distinct raw site tuples with the stored position where each first appears.

    ``valid`` holds long readings, or wide ones with the position of their first valid band.

    The first row of each file and band is found by hashing; only these few rows are compared as
    whole positions, which Spark can only do on sorted rows.
    """
    firsts = valid.groupBy(*SITE_TUPLE, "band_pos", SRC_FILE).agg(F.min(SRC_ROW).alias(SRC_ROW))
    return firsts.groupBy(*SITE_TUPLE).agg(
        F.min(F.struct("band_pos", SRC_FILE, SRC_ROW)).alias("first_seen"))


def repair_coordinates(tuples: DataFrame) -> DataFrame:
    """Swap latitude and longitude when only the swap makes them plausible.

    Both new values are computed from the old ones in one projection; the
    action is 'swapped', 'dropped' (null or out of range after the swap) or 'kept'.
    """
    lat, lon = F.col("Latitude"), F.col("Longitude")
    swap = (F.abs(lat) > 90) & (F.abs(lon) <= 90)
    out = tuples.withColumns({
        "raw_latitude": lat, "raw_longitude": lon,
        "Latitude": F.when(swap, lon).otherwise(lat),
        "Longitude": F.when(swap, lat).otherwise(lon),
        "_swapped": F.coalesce(swap, F.lit(False)),
    })
    ok = (F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180))
    ok = F.coalesce(ok, F.lit(False))
    action = F.when(~ok, F.lit("dropped")).when(F.col("_swapped"), F.lit("swapped")).otherwise(F.lit("kept"))
    return out.withColumn("action", action).drop("_swapped")


def build_site_rows(valid: DataFrame, shapes: DataFrame | None) -> DataFrame:
    """Kept site rows with id_site by first appearance, raw tuple and country."""
    repaired = repair_coordinates(site_tuples(valid)).where(F.col("action") != "dropped")
    keyed = number_small(repaired, [F.col("first_seen")], "id_site")
    keyed = keyed.withColumn("id_site", F.col("id_site").cast("int")).persist(StorageLevel.MEMORY_AND_DISK)
    located = assign_countries(keyed.select("Latitude", "Longitude"), shapes)
    return keyed.join(located.drop("match"), ["Latitude", "Longitude"], "left")


@dataclass
class Star:
    """The star tables of one set of wide readings, each planned when it is first used.

    Only the dimensions are kept in memory: they are small aggregates that every
    fact query joins.  The long readings are read again by each table that needs
    them, with that table's columns alone.  ``fact`` carries the gap-free
    ``Fact_ID``; ``facts`` holds the same rows without it, for analyses that only
    aggregate, since numbering costs a shuffle and a sort of the whole fact table.
    """
    wide: DataFrame
    shapes: DataFrame | None
    cols: DailyColumns
    site_match: str
    block_rows: int
    carry: tuple[str, ...]

    @cached_property
    def long(self) -> DataFrame:
        return long_readings(self.wide, self.cols, carry=self.carry)

    @cached_property
    def valid(self) -> DataFrame:
        return valid_readings(self.long)

    @cached_property
    def bands(self) -> list[tuple[int, str, float]]:
        return require_bands(self.wide.columns)

    @cached_property
    def readings(self) -> DataFrame:
        """Wide rows with at least one valid reading, and the header position ``band_pos`` of the first one.

        Keys and dimensions come from these, with a tenth of the rows of the long readings.
        """
        first = F.coalesce(*[F.when(F.col("values")[i].isNotNull(), pos) for i, (pos, _, _) in enumerate(self.bands)])
        return band_values(self.wide, self.cols, self.carry).where(F.col("Date").isNotNull()).withColumn(
            "band_pos", first).where(F.col("band_pos").isNotNull())

    @cached_property
    def dim_wavelength(self) -> DataFrame:
        seen = self.readings.agg(F.array(*[F.max(F.when(F.col("values")[i].isNotNull(), nm))
                                           for i, (_, _, nm) in enumerate(self.bands)]).alias("seen"))
        seen = seen.select(F.explode("seen").alias("Wavelength_nm")).where(F.col("Wavelength_nm").isNotNull())
        return build_dim_wavelength(seen.withColumns({
            "Spectral_Band": spectral_band(F.col("Wavelength_nm")),
            "Sensitive_Aerosol": sensitive_aerosol(F.col("Wavelength_nm"))})).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.readings).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def site_rows(self) -> DataFrame:
        rows = build_site_rows(self.readings, self.shapes).persist(StorageLevel.MEMORY_AND_DISK)
        rows.count()  # From now on Spark knows their size, and joins a small table without a shuffle of readings.
        return rows

    @cached_property
    def dim_site(self) -> DataFrame:
        return self.site_rows.select(*DIM_SITE_COLUMNS)

    @property
    def site_key(self) -> dict[str, str]:
        """Columns of a reading that name its site rows, and where a site row has them."""
        key = {"AERONET_Site": "AERONET_Site"}
        if self.site_match == "location":
            key |= {"Latitude": "raw_latitude", "Longitude": "raw_longitude", "Elevation": "Elevation"}
        return key

    @cached_property
    def matched(self) -> DataFrame:
        """Valid readings with their site rows: key, country and continent.

        Analyses read dates and wavelength labels from the readings themselves, so they
        need neither the keys of these dimensions nor the dimensions.
        """
        keys = self.site_rows.select("id_site", "Country", "Continent", *[F.col(stored).alias(f"_{name}") for name, stored in self.site_key.items()])
        same = [self.valid[name].eqNullSafe(keys[f"_{name}"]) for name in self.site_key]
        return self.valid.join(keys, same).drop(*[f"_{name}" for name in self.site_key]).withColumn(
            "Angstrom_Exponent", finite_or_null(F.col("Angstrom_Exponent")))

    @cached_property
    def keyed(self) -> DataFrame:
        """Valid readings with the keys of their date, wavelength and site rows."""
        return (self.matched.join(bounded_broadcast(self.dim_date.select("Date", "id_date")), "Date")
                .join(bounded_broadcast(self.dim_wavelength.select("Wavelength_nm", "id_wavelength")), "Wavelength_nm"))

    @cached_property
    def facts(self) -> DataFrame:
        return self.keyed.select(*FACT_COLUMNS[1:])

    @cached_property
    def numbered(self) -> DataFrame:
        """Wide rows with the keys of their site rows and, for each band, the number of facts before their own."""
        sites = self.site_rows.groupBy(*[F.col(stored).alias(f"_{name}") for name, stored in self.site_key.items()]).agg(
            F.sort_array(F.collect_list("id_site")).alias("_sites"))
        rows = self.readings
        rows = rows.join(sites, [rows[name].eqNullSafe(sites[f"_{name}"]) for name in self.site_key]).join(
            bounded_broadcast(self.dim_date.select("Date", "id_date")), "Date")
        rows = rows.select("id_date", "Particle_type", "Precipitable_Water",
                           finite_or_null(F.col("Angstrom_Exponent")).alias("Angstrom_Exponent"),
                           *[F.col(f"`{c}`") for c in self.carry], SRC_FILE, SRC_ROW, "values", "_sites")
        counts = [F.when(F.col("values")[i].isNotNull(), F.size("_sites")).otherwise(0) for i in range(len(self.bands))]
        return running_starts(rows, counts, [F.col(SRC_FILE), F.floor(F.col(SRC_ROW) / F.lit(self.block_rows))],
                              F.col(SRC_ROW), "_starts")

    def spread(self, numbered: DataFrame, *more: str) -> DataFrame:
        """The facts of ``numbered`` rows, with the columns ``more`` of these at the end."""
        cells = F.array(*[F.struct(F.lit(nm).alias("Wavelength_nm"), F.col("values")[i].alias("AOD_Value"),
                                   F.col("_starts")[i].alias("_start")) for i, (_, _, nm) in enumerate(self.bands)])
        facts = numbered.select("*", F.inline(cells)).where(F.col("AOD_Value").isNotNull()).join(
            bounded_broadcast(self.dim_wavelength.select("Wavelength_nm", "id_wavelength")), "Wavelength_nm")
        facts = facts.select("*", F.posexplode("_sites").alias("_nth", "id_site"))
        return facts.withColumn("Fact_ID", F.col("_start") + F.col("_nth") + 1).select(
            *FACT_COLUMNS, *[F.col(f"`{c}`") for c in (*self.carry, *more)])

    @cached_property
    def fact(self) -> DataFrame:
        return self.spread(self.numbered)

    @cached_property
    def rejects(self) -> DataFrame:
        names = self.site_rows.select(F.col("AERONET_Site").alias("_site")).distinct()
        return build_rejects(self.wide, self.cols, names)


def build_star(wide: DataFrame, shapes: DataFrame | None = None,
               cols: DailyColumns = DailyColumns(), site_match: str = "name",
               block_rows: int = DEFAULT_BLOCK_ROWS, carry: tuple[str, ...] = ()) -> Star:
    """The star tables of wide readings (read with stored order).

    ``site_match='name'`` joins a reading to every site row of its name, so a
    name with several rows multiplies its facts; ``'location'`` joins only the
    row built from the reading's own site tuple.  ``carry`` names wide columns
    kept on the facts (after the warehouse columns), such as a reading key.
    """
    if site_match not in ("name", "location"):
        raise ValueError(f"site_match must be 'name' or 'location', not {site_match!r}")
    require_bands(wide.columns)
    return Star(wide, shapes, cols, site_match, block_rows, carry)


def build_rejects(wide: DataFrame, cols: DailyColumns, names: DataFrame) -> DataFrame:
    """Long readings that yield no fact, with the first reason that applies.

    ``names`` holds the distinct site-row names in a column ``_site``.  Only wide rows with such
    a reading are reshaped.
    """
    types = column_types(wide)
    site, date = (F.col(f"`{c}`") if c in types else F.lit(None).cast("string") for c in (cols.site, cols.date))
    infinite = reduce(or_, [F.coalesce(F.abs(clean_number(types, name)) == F.lit(math.inf), F.lit(False))
                            for _, name, _ in require_bands(list(types))])
    known = wide.withColumn("_name", site).join(
        names.withColumn("_known", F.lit(True)), F.col("_name").eqNullSafe(F.col("_site")), "left")
    suspects = known.where(parse_date(date).isNull() | F.col("_known").isNull() | infinite)
    reason = (F.when(F.col("Date").isNull(), F.lit("bad_date"))
              .when(~is_finite(F.col("AOD_Value")), F.lit("non_finite"))
              .when(F.col("_known").isNull(), F.lit("no_site")))
    return long_readings(suspects, cols, keep_order=False, carry=("_known",)).withColumn("reason", reason).where(
        F.col("reason").isNotNull()).select(*LONG_COLUMNS, "reason")

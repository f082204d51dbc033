"""Wide-to-long reshaping of per-wavelength readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haze.functions.classify import particle_type, sensitive_aerosol, spectral_band
from haze.functions.clean import clean_int, clean_number, column_types, finite_or_null, parse_date
from haze.sources.daily import SRC_FILE, SRC_ROW, DailyColumns, require_bands

LONG_COLUMNS = ["AERONET_Site", "Date", "Day_of_Year", "Latitude", "Longitude", "Elevation",
                "Precipitable_Water", "Angstrom_Exponent", "Particle_type", "AOD_band",
                "Wavelength_nm", "Spectral_Band", "Sensitive_Aerosol", "AOD_Value"]


def shared_columns(types: dict, cols: DailyColumns) -> list[Column]:
    """What all long readings of one wide row have in common, cleaned."""
    site = F.col(f"`{cols.site}`") if cols.site in types else F.lit(None).cast("string")
    date_text = F.col(f"`{cols.date}`") if cols.date in types else F.lit(None).cast("string")
    ae = clean_number(types, cols.ae)
    return [
        site.alias("AERONET_Site"),
        parse_date(date_text).alias("Date"),
        clean_int(types, cols.day_of_year).alias("Day_of_Year"),
        clean_number(types, cols.latitude).alias("Latitude"),
        clean_number(types, cols.longitude).alias("Longitude"),
        clean_number(types, cols.elevation).alias("Elevation"),
        clean_number(types, cols.water).alias("Precipitable_Water"),
        ae.alias("Angstrom_Exponent"),
        particle_type(ae).alias("Particle_type"),
    ]


def band_values(wide: DataFrame, cols: DailyColumns = DailyColumns(), carry: tuple[str, ...] = ()) -> DataFrame:
    """The wide rows with their shared columns, stored order and ``values``: the finite value of each band, or null."""
    types = column_types(wide)
    values = F.array(*[finite_or_null(clean_number(types, name)) for _, name, _ in require_bands(list(types))])
    return wide.select(*shared_columns(types, cols), *[F.col(f"`{c}`") for c in carry], SRC_FILE, SRC_ROW,
                       values.alias("values"))


def long_readings(wide: DataFrame, cols: DailyColumns = DailyColumns(),
                  keep_order: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per wide row and band whose clean value is non-null.

    Bands are discovered from the header.  Per-band constants (name,
    wavelength, header position) are literals in one generator over each
    row, which stays inside code generation; band and sensitivity labels are
    two comparisons on the wavelength afterwards.  With ``keep_order`` the result also
    carries the band's header position and the stored-order columns, and
    ``carry`` names wide columns to keep on every long row.
    """
    types = column_types(wide)
    bands = require_bands(list(types))
    base = shared_columns(types, cols)
    cells = F.array(*[
        F.struct(F.lit(pos).alias("band_pos"), F.lit(name).alias("AOD_band"),
                 F.lit(wl).alias("Wavelength_nm"), clean_number(types, name).alias("AOD_Value"))
        for pos, name, wl in bands])
    order = [F.col(SRC_FILE), F.col(SRC_ROW)] if keep_order and SRC_FILE in types else []
    exploded = wide.select(*base, *[F.col(f"`{c}`") for c in carry], *order, F.inline(cells))
    out = exploded.where(F.col("AOD_Value").isNotNull()).withColumns({
        "Spectral_Band": spectral_band(F.col("Wavelength_nm")),
        "Sensitive_Aerosol": sensitive_aerosol(F.col("Wavelength_nm"))})
    tail = ["band_pos", SRC_FILE, SRC_ROW] if order else (["band_pos"] if keep_order else [])
    return out.select(*LONG_COLUMNS, *[F.col(f"`{c}`") for c in carry], *tail)

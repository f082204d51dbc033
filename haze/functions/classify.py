"""Aerosol classification rules by Ångström exponent and wavelength."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ångström exponent thresholds: at or above FINE is fine-mode, at or below COARSE is coarse-mode.
AE_FINE_THRESHOLD = 1.5
AE_COARSE_THRESHOLD = 1.0

# Spectral bands by wavelength in nm: below 400 UV, up to 700 visible, above near infrared.
UV_BELOW_NM = 400.0
VIS_UP_TO_NM = 700.0

# Aerosol sensitivity by wavelength in nm: up to 500 fine-sensitive, from 800 coarse-sensitive.
FINE_SENSITIVE_UP_TO_NM = 500.0
COARSE_SENSITIVE_FROM_NM = 800.0


def particle_type(ae: Column, fine: float = AE_FINE_THRESHOLD,
                  coarse: float = AE_COARSE_THRESHOLD) -> Column:
    """'fine', 'coarse' or 'mixed' by exponent; null or NaN gives null."""
    return (F.when(ae.isNull() | F.isnan(ae), F.lit(None).cast("string"))
            .when(ae >= F.lit(fine), F.lit("fine"))
            .when(ae <= F.lit(coarse), F.lit("coarse"))
            .otherwise(F.lit("mixed")))


def spectral_band(wavelength_nm: Column) -> Column:
    return (F.when(wavelength_nm < F.lit(UV_BELOW_NM), F.lit("UV"))
            .when(wavelength_nm <= F.lit(VIS_UP_TO_NM), F.lit("VIS"))
            .otherwise(F.lit("NIR")))


def sensitive_aerosol(wavelength_nm: Column) -> Column:
    return (F.when(wavelength_nm <= F.lit(FINE_SENSITIVE_UP_TO_NM), F.lit("fine-sensitive"))
            .when(wavelength_nm >= F.lit(COARSE_SENSITIVE_FROM_NM), F.lit("coarse-sensitive"))
            .otherwise(F.lit("balanced")))

"""Joins with tables whose size is bounded by construction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a table whose row count is bounded by construction.

    Used for the wavelength dimension (at most one row per band column of the
    header) and the date dimension (four-digit years bound it to 3.66 million
    rows, and observed spans are a few thousand days).
    """
    return F.broadcast(df)

"""haze: aerosol optical depth (AOD) warehouse jobs on Apache Spark.

The package cleans wide daily sun-photometer readings, reshapes their
per-wavelength columns into long form, classifies particles and spectral
bands, places sites in countries with a distributed point-in-polygon join,
builds a validated star schema, and runs temporal, spatial and spectral
analyses on top.  Every job is a DataFrame plan; nothing is collected to the
driver except small, bounded lookup values.
"""

__all__ = ["session"]

"""Aerosol regimes of sites by k-means on spectral features.

Features are per-site aggregates (one row per site), cached once.  Each
iteration assigns sites to the nearest of k centres written into the plan as
literals and recomputes centres with one grouped average; only the k centre
values cross to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.functions.clean import is_finite
from haze.plans.inputs import load_band


def site_features(valid: DataFrame, min_rows: int = 30) -> DataFrame:
    rows = valid.where((F.col("Wavelength_nm") == 500.0) & (F.col("AOD_Value") > 0)
                       & is_finite(F.col("Angstrom_Exponent")) & F.col("AERONET_Site").isNotNull())
    feats = rows.groupBy("AERONET_Site").agg(F.count("*").alias("n"), F.avg(F.log("AOD_Value")).alias("f_log_aod"),
                                             F.avg("Angstrom_Exponent").alias("f_ae"))
    return feats.where(F.col("n") >= min_rows).select("AERONET_Site", "f_log_aod", "f_ae")


def _assign(centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre (ties to the lower index), as one expression."""
    dist = [F.pow(F.col("f_log_aod") - F.lit(cx), 2) + F.pow(F.col("f_ae") - F.lit(cy), 2) for cx, cy in centers]
    best, best_d = F.lit(0), dist[0]
    for i in range(1, len(centers)):
        closer = dist[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dist[i]).otherwise(best_d)
    return best


def kmeans_sites(features: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    feats = features.persist()
    seeds = feats.orderBy("AERONET_Site").limit(k).select("f_log_aod", "f_ae").collect()
    if not seeds:
        return feats.withColumn("cluster", F.lit(None).cast("int"))
    centers = [(r[0], r[1]) for r in seeds]
    assign = _assign(centers)
    for _ in range(max_rounds - 1):
        means = feats.withColumn("c", assign).groupBy("c").agg(F.avg("f_log_aod"), F.avg("f_ae")).collect()
        new_centers = list(centers)
        for c, mx, my in means:
            new_centers[c] = (mx, my)
        new_assign = _assign(new_centers)
        changed = feats.where(new_assign != assign).limit(1).count()
        centers, assign = new_centers, new_assign
        if changed == 0:
            break
    return feats.select("AERONET_Site", assign.cast("int").alias("cluster"), "f_log_aod", "f_ae")


def site_kmeans_spectral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites grouped into four regimes by mean log AOD at 500 nm and mean exponent."""
    return kmeans_sites(site_features(load_band(spark, base_dir, 500.0)))

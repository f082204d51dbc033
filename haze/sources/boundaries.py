"""Country boundaries stored as nested rings, one record per (part of a) country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.sources.tables import table_path

RING_SCHEMA = "array<array<struct<x:double,y:double>>>"


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Boundary records with ADMIN renamed Country and CONTINENT renamed Continent."""
    shapes = spark.read.parquet(path)
    return shapes.select("shape_id", F.col("ADMIN").alias("Country"), F.col("CONTINENT").alias("Continent"),
                         F.col("rings").cast(RING_SCHEMA).alias("rings"))


def describe_rings(boundaries: DataFrame) -> DataFrame:
    """One row per record and ring: point count, closure, bounding box and validity."""
    rings = boundaries.select("shape_id", "Country", "Continent", F.posexplode("rings").alias("ring_no", "ring"))
    n = F.size("ring")
    first, last = F.col("ring")[0], F.element_at("ring", -1)
    closed = F.coalesce((n > 0) & (first.x == last.x) & (first.y == last.y), F.lit(False))
    xs, ys = F.transform("ring", lambda p: p["x"]), F.transform("ring", lambda p: p["y"])
    return rings.select(
        "shape_id", F.col("ring_no").cast("int"), "Country", "Continent", n.cast("int").alias("n_points"),
        closed.alias("closed"), F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
        F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y"), (closed & (n >= 4)).alias("valid"))


def boundaries_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Describe and validate every ring of the country boundary records."""
    return describe_rings(read_boundaries(spark, table_path(base_dir, "country_shapes")))

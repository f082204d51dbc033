"""Planar point-in-polygon join of points against country rings.

Rings are split into edges, and every edge is keyed by the latitude bands
its y-range covers.  A point meets only the edges of its own band (an
equi-join, never a nested loop), and a horizontal ray to the east counts
crossings per record.  A point is inside a record when it crosses an odd
number of edges over all the record's rings (holes and islands count by
parity) and is not on any of its edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BAND_DEGREES = 1.0


def ring_edges(shapes: DataFrame, band_deg: float = DEFAULT_BAND_DEGREES) -> DataFrame:
    """One row per record, ring edge and latitude band the edge spans.

    An open ring is closed by an edge from its last point back to its first.
    Edges pair each point with the next one by zipping two shifted slices of
    the ring, all native array functions.
    """
    rings = shapes.select("shape_id", F.col("ADMIN").alias("Country"), F.col("CONTINENT").alias("Continent"),
                          F.posexplode("rings").alias("ring_no", "ring"))
    n = F.size("ring")
    first, last = F.col("ring")[0], F.element_at("ring", -1)
    is_open = (n >= 2) & ((first.x != last.x) | (first.y != last.y))
    rings = rings.withColumn("ring", F.when(is_open, F.concat("ring", F.array(first))).otherwise(F.col("ring")))
    rings = rings.where(F.size("ring") >= 2)
    m = F.size("ring")
    pairs = F.arrays_zip(F.slice("ring", 1, m - 1).alias("a"), F.slice("ring", 2, m - 1).alias("b"))
    edges = rings.select("shape_id", "Country", "Continent", "ring_no", F.explode(pairs).alias("e"))
    edges = edges.select("shape_id", "Country", "Continent", "ring_no",
                         F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
                         F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"))
    edges = edges.withColumns({"ymin": F.least("y1", "y2"), "ymax": F.greatest("y1", "y2")})
    cells = F.sequence(F.floor(F.col("ymin") / band_deg), F.floor(F.col("ymax") / band_deg))
    return edges.withColumn("cell", F.explode(cells))


def _edge_tests(px: Column, py: Column) -> tuple[Column, Column]:
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    straddles = (y1 > py) != (y2 > py)
    crosses = F.when(straddles, px < x1 + (py - y1) * (x2 - x1) / (y2 - y1)).otherwise(F.lit(False))
    collinear = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == F.lit(0.0)
    on_edge = collinear & px.between(F.least(x1, x2), F.greatest(x1, x2)) & py.between(F.col("ymin"), F.col("ymax"))
    return crosses, on_edge


def assign_countries(points: DataFrame, shapes: DataFrame | None,
                     lat: str = "Latitude", lon: str = "Longitude",
                     band_deg: float = DEFAULT_BAND_DEGREES) -> DataFrame:
    """Country, Continent and match ('within', 'boundary' or null) per distinct point.

    Country is the lowest name among records containing the point, else the
    lowest among records on whose boundary it lies.  Continent is the lowest
    non-null continent among the matching records of that country.
    """
    pts = points.select(F.col(lat).alias("Latitude"), F.col(lon).alias("Longitude")).where(
        F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()).distinct()
    if shapes is None:
        return pts.select("Latitude", "Longitude", F.lit(None).cast("string").alias("Country"),
                          F.lit(None).cast("string").alias("Continent"),
                          F.lit(None).cast("string").alias("match"))
    edges = ring_edges(shapes, band_deg)
    keyed = pts.withColumn("cell", F.floor(F.col("Latitude") / band_deg))
    cand = keyed.join(edges, "cell").where(
        F.col("Latitude").between(F.col("ymin"), F.col("ymax")))
    crosses, on_edge = _edge_tests(F.col("Longitude"), F.col("Latitude"))
    per_record = cand.groupBy("Latitude", "Longitude", "shape_id", "Country", "Continent").agg(
        F.sum(crosses.cast("int")).alias("crossings"), F.max(on_edge).alias("on_boundary"))
    status = (F.when(F.col("on_boundary"), F.lit("boundary"))
              .when(F.col("crossings") % 2 == 1, F.lit("within")))
    ranked = F.struct(F.col("Country"), F.col("Continent").isNull().alias("no_continent"),
                      F.col("Continent"))
    per_point = per_record.withColumn("status", status).groupBy("Latitude", "Longitude").agg(
        F.min(F.when(F.col("status") == "within", ranked)).alias("w"),
        F.min(F.when(F.col("status") == "boundary", ranked)).alias("b"))
    chosen = F.coalesce(F.col("w"), F.col("b"))
    located = per_point.select(
        "Latitude", "Longitude", chosen.Country.alias("Country"), chosen.Continent.alias("Continent"),
        F.when(F.col("w").isNotNull(), F.lit("within"))
         .when(F.col("b").isNotNull(), F.lit("boundary")).alias("match"))
    return pts.join(located, ["Latitude", "Longitude"], "left")

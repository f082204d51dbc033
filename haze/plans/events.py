"""Regional events: high-AOD episodes of nearby sites that coincide in time.

Episodes are joined in space and time without comparing all of a region's sites.
Sites share cells of about a hundred kilometres, and a cell is high on a day if any
of its sites is.  Cells whose sites all lie within reach of each other are linked as
wholes, one row a cell and day.  Only sites of cells at the edge of the reach are
compared one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.functions.geo import EARTH_RADIUS_KM, haversine_km
from haze.operators.neighbors import connected_components, within_radius
from haze.plans.inputs import load_star
from haze.plans.timeseries import high_aod_episodes
from haze.session import checkpoint_root

CELL_DEGREES = 1.0
#: No point of a cell is farther from its centre: half its height and half its width.
CELL_REACH_KM = math.radians(CELL_DEGREES) * EARTH_RADIUS_KM * 1.001


def with_cells(points: DataFrame) -> DataFrame:
    """Add the cell of each point and the cell's centre.

    All cells of a latitude band are equally wide, and no wider than they are high.
    """
    band = F.least(F.floor((F.col("Latitude") + 90) / CELL_DEGREES), F.lit(int(180 / CELL_DEGREES) - 1))
    south = band * CELL_DEGREES - 90
    widest = F.cos(F.radians(F.when(south < 0, F.abs(south + CELL_DEGREES)).otherwise(south)))
    cells = F.ceil(360 / CELL_DEGREES * widest)
    column = F.pmod(F.floor((F.col("Longitude") + 180) / 360 * cells), cells)
    return points.withColumns({"cell": (band * 1000 + column).cast("bigint"), "cell_latitude": south + CELL_DEGREES / 2,
                               "cell_longitude": (column + 0.5) * 360 / cells - 180})


def near_units(sites: DataFrame, link_km: float) -> tuple[DataFrame, DataFrame]:
    """Pairs of cells whose sites are all near each other, and pairs of near site names from other cells.

    Both hold each pair in both directions; every cell is paired with itself.
    """
    points = with_cells(sites.select("AERONET_Site", "Latitude", "Longitude").distinct())
    cells = points.select("cell", F.col("cell_latitude").alias("Latitude"), F.col("cell_longitude").alias("Longitude"))
    pairs = within_radius(cells.distinct(), link_km + 2 * CELL_REACH_KM, id_col="cell")
    whole = F.col("distance_km") + 2 * CELL_REACH_KM <= link_km
    itself = cells.select(F.col("cell").alias("a"), F.col("cell").alias("b")).distinct()
    near_cells = pairs.where(whole).select(F.col("cell_a").alias("a"), F.col("cell_b").alias("b")).union(itself)
    side = lambda s: points.select(F.col("cell").alias(f"cell_{s}"), *[
        F.col(c).alias(f"{c[:3]}_{s}") for c in ("AERONET_Site", "Latitude", "Longitude")])
    edge = pairs.where(~whole).select("cell_a", "cell_b").join(side("a"), "cell_a").join(side("b"), "cell_b")
    near = haversine_km(F.col("Lat_a"), F.col("Lon_a"), F.col("Lat_b"), F.col("Lon_b")) <= link_km
    near_names = edge.where(near).select(F.col("AER_a").alias("a"), F.col("AER_b").alias("b")).distinct()
    return near_cells, near_names


def coinciding(days: DataFrame, pairs: DataFrame) -> DataFrame:
    """Links between episodes of paired units (columns a and b) on one day or the next.

    ``days`` has unit, day and episode.
    """
    first = days.select(F.col("unit").alias("a"), F.explode(F.array("day", F.col("day") + 1)).alias("day"),
                        F.col("episode").alias("episode_a"))
    then = days.select(F.col("unit").alias("b"), "day", F.col("episode").alias("episode_b"))
    return first.join(pairs, "a").join(then, ["b", "day"]).where("episode_a <> episode_b").select(
        "episode_a", "episode_b").distinct()


def join_episodes(episodes: DataFrame, sites: DataFrame, link_km: float = 500.0) -> DataFrame:
    """Group episodes (AERONET_Site, start_date, end_date, peak_aod) into regional events.

    Two episodes belong together if each starts at most one day after the other ends
    and some rows of ``sites`` with their names lie within ``link_km``.  Names without
    a site row have events of their own.
    """
    checkpoint_root(episodes.sparkSession)
    episodes = episodes.withColumn("episode", F.monotonically_increasing_id()).checkpoint()
    near_cells, near_names = near_units(sites, link_km)
    high = episodes.select("AERONET_Site", "episode", F.explode(F.sequence(
        F.unix_date("start_date"), F.unix_date("end_date"))).alias("day"))
    places = with_cells(sites).select("AERONET_Site", F.col("cell").alias("unit")).distinct()
    in_cells = high.join(places, "AERONET_Site")
    # One episode stands for all that are high in a cell on a day.
    cell_days = in_cells.groupBy("unit", "day").agg(F.min("episode").alias("episode")).checkpoint()
    members = in_cells.withColumnRenamed("episode", "episode_a").join(
        cell_days.withColumnRenamed("episode", "episode_b"), ["unit", "day"]).where("episode_a <> episode_b")
    links = (members.select("episode_a", "episode_b").union(coinciding(cell_days, near_cells))
             .union(coinciding(high.withColumnRenamed("AERONET_Site", "unit"), near_names)))
    events = connected_components(episodes.select("episode"), links, id_col="episode")
    first = F.min(F.struct("start_date", "AERONET_Site"))
    return episodes.join(events, "episode").groupBy("component_id").agg(
        first.alias("first"), F.max("end_date").alias("end_date"), F.count_distinct("AERONET_Site").alias("n_sites"),
        F.count("*").alias("n_episodes"), F.max("peak_aod").alias("peak_aod")).select(
        "first.start_date", F.col("first.AERONET_Site").alias("first_site"), "end_date", "n_sites", "n_episodes",
        "peak_aod")


def regional_aod_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events made of high-AOD episodes within 500 km and a day of each other."""
    return join_episodes(high_aod_episodes(spark, base_dir), load_star(spark, base_dir, with_shapes=False).site_rows)

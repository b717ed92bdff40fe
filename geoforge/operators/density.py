"""Areas of any shape in which many members live close together.

A member is core if enough members live within reach.  Core members within reach of each
other share an area, directly or through others, and everyone else joins the nearest
core member within reach.  Space is cut into cubes so small that all in one are within reach
of each other: a cube with enough members needs no counting, and its core members are one
part of an area.  So a crowded cube is never compared with itself, and with another one only
if two of their members that lie towards each other are out of reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoforge.functions.geo import EARTH_RADIUS_M, haversine_m
from geoforge.operators.graph import linked_components
from geoforge.session import stored

CUBE = ["cx", "cy", "cz"]
# Cubes to each side in which members within reach can live.
AROUND = range(-2, 3)


def _apart(a: str, b: str) -> Column:
    return haversine_m(F.col(f"{a}.lat"), F.col(f"{a}.lng"), F.col(f"{b}.lat"), F.col(f"{b}.lng"))


def _towards(places: DataFrame, pairs: DataFrame, side: float) -> DataFrame:
    """(cube, other, place): per pair of cubes, the place of the first one that is nearest to the middle of the other."""
    gaps = [F.col(a) / side - (F.col(f"other.{c}") + 0.5) for a, c in zip("xyz", CUBE)]
    return places.join(pairs, "cube").groupBy("cube", "other").agg(F.min_by(F.struct("lat", "lng"), sum((g * g for g in gaps), F.lit(0.0))).alias("place"))


def dense_areas(points: DataFrame, reach_m: float = 500.0, minimum: int = 10, id_col: str = "member_id") -> DataFrame:
    """One row per point (id, lat, lng): ``core``, ``area_id`` (the smallest id of a core member of its area) and the area's ``size``.

    Area and size are null for points without a core member within reach.  Points at equal coordinates are treated alike.
    """
    side = reach_m / EARTH_RADIUS_M / 3**0.5 * (1 - 1e-9)
    lat, lng = F.radians("lat"), F.radians("lng")
    places = points.groupBy("lat", "lng").agg(F.count("*").alias("members"), F.min(id_col).alias("first"))
    places = places.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})
    places = stored(places.withColumn("cube", F.struct(*[F.floor(F.col(a) / side).alias(c) for a, c in zip("xyz", CUBE)])), "places")
    cubes = places.groupBy("cube").agg(F.sum("members").alias("in_cube"))
    steps = F.array(*[F.struct(*[F.lit(d).alias(c) for d, c in zip(step, CUBE)]) for step in ((i, j, k) for i in AROUND for j in AROUND for k in AROUND)])
    near = cubes.select("cube", F.explode(steps).alias("step")).select("cube", F.struct(*[(F.col(f"cube.{c}") + F.col(f"step.{c}")).alias(c) for c in CUBE]).alias("other"))
    near = stored(near.join(cubes.select(F.col("cube").alias("other")), "other"), "neighbours")

    placed = places.join(cubes, "cube")
    crowded = placed.where(F.col("in_cube") >= minimum).select(*places.columns, F.lit(True).alias("core"))
    few = placed.where(F.col("in_cube") < minimum).select(*places.columns)
    met = few.select("lat", "lng", "cube").join(near, "cube").alias("a").join(places.select("lat", "lng", "members", F.col("cube").alias("other")).alias("b"), "other")
    reached = met.where(_apart("a", "b") <= reach_m).groupBy("a.lat", "a.lng").agg((F.sum("b.members") >= minimum).alias("core"))
    places = stored(crowded.unionByName(few.join(reached, ["lat", "lng"]).select(*places.columns, "core")), "core-places")

    core = places.where("core")
    parts = stored(core.groupBy("cube").agg(F.min("first").alias("part")), "parts")
    pairs = near.where(F.col("cube") < F.col("other")).join(parts.select("cube"), "cube").join(parts.select(F.col("cube").alias("other")), "other")
    pairs = stored(pairs.select("cube", "other"), "pairs")
    there = _towards(core, pairs, side).withColumnRenamed("place", "a")
    back = _towards(core, pairs.select(F.col("other").alias("cube"), F.col("cube").alias("other")), side).select(F.col("cube").alias("other"), F.col("other").alias("cube"), F.col("place").alias("b"))
    tried = stored(there.join(back, ["cube", "other"]).select("cube", "other", (_apart("a", "b") <= reach_m).alias("linked")), "tried")
    # The others are linked if any two of their members are within reach.
    rest = core.select("lat", "lng", "cube").join(tried.where("NOT linked").select("cube", "other"), "cube").alias("a")
    rest = rest.join(core.select("lat", "lng", F.col("cube").alias("other")).alias("b"), "other").where(_apart("a", "b") <= reach_m)
    linked = tried.where("linked").select("cube", "other").unionByName(rest.select("cube", "other").distinct())
    links = linked.join(parts, "cube").join(parts.select(F.col("cube").alias("other"), F.col("part").alias("other_part")), "other")
    areas = linked_components(stored(links.select("part", "other_part"), "links"), "part", "other_part")
    areas = stored(parts.join(areas, parts["part"] == areas["node"], "left").select("cube", F.coalesce("component", "part").alias("area_id")), "areas")

    within = core.join(areas, "cube").select("lat", "lng", "members", "core", "area_id")
    edge = places.where("NOT core").select("lat", "lng", "members", "core", "cube")
    close = edge.join(near, "cube").alias("a").join(core.select("lat", "lng", F.col("cube").alias("other")).join(areas.withColumnRenamed("cube", "other"), "other").alias("b"), "other")
    joined = close.where(_apart("a", "b") <= reach_m).groupBy("a.lat", "a.lng").agg(F.min(F.struct(_apart("a", "b").alias("distance"), "b.area_id")).alias("best"))
    edge = edge.join(joined, ["lat", "lng"], "left").select("lat", "lng", "members", "core", F.col("best.area_id").alias("area_id"))
    found = stored(within.unionByName(edge), "found")
    sizes = found.where("area_id IS NOT NULL").groupBy("area_id").agg(F.sum("members").alias("size"))
    found = found.join(sizes, "area_id", "left")
    return points.join(found.select("lat", "lng", "core", "area_id", "size"), ["lat", "lng"]).select(id_col, "core", "area_id", "size")

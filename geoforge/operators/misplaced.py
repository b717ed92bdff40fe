"""Gazetteer entries that lie far from the rest of their town.

A town's centre is its geometric median: the point with the smallest sum of distances
to all entries.  Up to half of the entries can be wrong without moving it far, however far
off they are.  All medians are found together in a few grouped rounds (Weiszfeld's
method on the sphere), in which only towns whose sum still falls take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoforge.functions.geo import haversine_m
from geoforge.operators.gazetteer import usable_gazetteer
from geoforge.session import stored

TOWN = ["k_city", "k_state"]
# A town rests when a round lowers its sum by less than this share and this many Earth radii (10 cm).
LEAST_GAIN, LEAST_FALL = 1e-5, 1.6e-8
# Steps are longer than the plain method's, which approaches the median from one side.
STRETCH = 1.5
# Closer than this, an entry counts as being at the centre.
SAME_PLACE = 1e-12


def _evaluated(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Centres (cx, cy, cz) with their sum of distances, the next centre, and the point nearest to them."""
    dot = F.col("x") * F.col("cx") + F.col("y") * F.col("cy") + F.col("z") * F.col("cz")
    chord = sum((F.pow(F.col(a) - F.col(f"c{a}"), 2) for a in "xyz"), F.lit(0.0))
    rows = points.join(centres, TOWN).withColumns({"dot": dot, "d": 2 * F.asin(F.least(F.lit(1.0), F.sqrt(chord) / 2))})
    away = F.col("d") > SAME_PLACE
    # Every entry pulls with the same force towards itself, along the sphere.
    pulls = [F.sum(F.when(away, F.col("entries") * (F.col(a) - F.col("dot") * F.col(f"c{a}")) / F.greatest(F.sin("d"), F.lit(SAME_PLACE)))).alias(f"t{a}") for a in "xyz"]
    sums = rows.groupBy(*TOWN, "cx", "cy", "cz").agg(
        F.sum(F.col("entries") * F.col("d")).alias("total"), F.sum(F.when(away, F.col("entries") / F.col("d"))).alias("weight"),
        F.sum(F.when(~away, F.col("entries"))).alias("here"), F.min_by(F.struct("x", "y", "z"), "d").alias("nearest"), *pulls).fillna(0, ["weight", "here", "tx", "ty", "tz"])
    pull = F.sqrt(F.col("tx") * F.col("tx") + F.col("ty") * F.col("ty") + F.col("tz") * F.col("tz"))
    sums = sums.withColumn("pull", pull)
    # Entries at the centre hold it back; if they are enough, it is the median.
    step = F.when(F.col("pull") > F.col("here"), STRETCH * (F.col("pull") - F.col("here")) / F.col("weight")).otherwise(0.0)
    moved = [F.col(f"c{a}") * F.cos("step") + F.when(F.col("step") > 0, F.col(f"t{a}") / F.col("pull") * F.sin("step")).otherwise(0.0) for a in "xyz"]
    return sums.withColumn("step", step).select(*TOWN, "cx", "cy", "cz", "total", "nearest", *[m.alias(f"n{a}") for a, m in zip("xyz", moved)])


def town_centres(entries: DataFrame) -> DataFrame:
    """(k_city, k_state, center_lat, center_lng) of towns given by entries with these keys, lat and lng."""
    lat, lng = F.radians("lat"), F.radians("lng")
    points = entries.groupBy(*TOWN, "lat", "lng").agg(F.count("*").alias("entries"))
    points = stored(points.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}), "points")
    middle = [F.radians(F.percentile_approx(c, 0.5, F.lit(1_000))) for c in ("lat", "lng")]
    start = entries.groupBy(*TOWN).agg(middle[0].alias("a"), middle[1].alias("o"))
    start = start.select(*TOWN, (F.cos("a") * F.cos("o")).alias("cx"), (F.cos("a") * F.sin("o")).alias("cy"), F.sin("a").alias("cz"))
    columns = [*TOWN, "cx", "cy", "cz", "total", "nearest"]
    moving = stored(_evaluated(points, start), "centres")
    rested = None
    while not moving.isEmpty():
        again = _evaluated(points, moving.select(*TOWN, *[F.col(f"n{a}").alias(f"c{a}") for a in "xyz"]))
        before = moving.select(*TOWN, F.struct(*columns[2:]).alias("before"))
        again = stored(again.join(before, TOWN), "centres")
        falls = F.col("before.total") - F.col("total") > F.greatest(F.lit(LEAST_FALL), LEAST_GAIN * F.col("total"))
        better = F.when(F.col("total") < F.col("before.total"), F.struct(*columns[2:])).otherwise(F.col("before"))
        ended = again.where(~falls).select(*TOWN, better.alias("c")).select(*TOWN, "c.*")
        rested = ended if rested is None else rested.unionByName(ended)
        moving = again.where(falls).drop("before")
    found = moving.select(*columns) if rested is None else stored(rested, "rested")
    # A median that is an entry is approached slowly, so the nearest entry is tried as well.
    tried = _evaluated(points, found.select(*TOWN, *[F.col(f"nearest.{a}").alias(f"c{a}") for a in "xyz"]))
    tried = tried.select(*TOWN, F.struct("total", "cx", "cy", "cz").alias("entry"))
    best = found.join(tried, TOWN).select(*TOWN, F.least(F.struct("total", "cx", "cy", "cz"), F.col("entry")).alias("c"))
    across = F.sqrt(F.pow("c.cx", F.lit(2)) + F.pow("c.cy", F.lit(2)))
    return best.select(*TOWN, F.degrees(F.atan2("c.cz", across)).alias("center_lat"), F.degrees(F.atan2("c.cy", "c.cx")).alias("center_lng"))


def misplaced_entries(gaz: DataFrame, far_km: float = 25.0) -> DataFrame:
    """Every usable entry of a town with the town's centre, its distance from it, and whether it is ``misplaced``.

    An entry is misplaced if it is more than ``far_km`` away while more than half of the town's entries are nearer.
    """
    entries = usable_gazetteer(gaz.dropDuplicates(["gaz_id"])).where("k_city != '' AND k_state != ''").select("gaz_id", *TOWN, "lat", "lng")
    entries = stored(entries, "entries")
    km = haversine_m(F.col("lat"), F.col("lng"), F.col("center_lat"), F.col("center_lng")) / 1000
    placed = stored(entries.join(town_centres(entries), TOWN).withColumn("distance_km", km), "placed")
    settled = placed.groupBy(*TOWN).agg((F.count_if(F.col("distance_km") <= far_km) * 2 > F.count("*")).alias("settled"))
    return placed.join(settled, TOWN).select("gaz_id", "center_lat", "center_lng", "distance_km", ((F.col("distance_km") > far_km) & F.col("settled")).alias("misplaced"))

"""The nearest of many places to each of many points on the sphere, exactly.

Positions are points of a unit sphere in space, so neither the poles nor the 180th
meridian are special.  Space is cut into cubes, each of which holds 8 x 8 x 8 smaller
ones.  The smallest have a side of 200 m, or less where places lie so close together that
a cube would hold many: a point is then compared with a few places, however many there are.
A point is first compared with the places in the small cubes around it, which settles most,
and then with those in all cubes that reach as near as the best of them.  A point with no place
near by looks for the smallest cube around it that holds any, and goes down from there: of the
smaller cubes, only those stay that can hold a nearer place than one already known.
"""

from __future__ import annotations

from math import ceil, log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoforge.functions.geo import EARTH_RADIUS_M, haversine_m, usable_coordinates
from geoforge.operators.provider import provider_calls
from geoforge.session import stored

# Bounds of the smallest cubes' side, as a share of the Earth's radius.
WIDEST, NARROWEST = 200.0 / EARTH_RADIUS_M, 1.0 / EARTH_RADIUS_M
# As many places may share a cube, as seen by the average place.
SHARED = 8
# All places within this share of a cube's side lie in few cubes (two on average).
REACH = 0.25
# More than rounding can change a distance by, in Earth radii (0.6 mm).
ROUNDING = 1e-10

CUBE = ["cx", "cy", "cz"]


def _in_space(points: DataFrame) -> DataFrame:
    """Add x, y and z, each from 0 to 2."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return points.withColumns({"x": F.cos(lat) * F.cos(lng) + 1, "y": F.cos(lat) * F.sin(lng) + 1, "z": F.sin(lat) + 1})


def _own_cube(side: float, axes: str = "xyz") -> dict[str, Column]:
    return {c: F.floor(F.col(a) / side) for c, a in zip(CUBE, axes)}


def _smallest_side(places: DataFrame) -> float:
    """A side for the smallest cubes with which the average place shares its cube with few others."""
    side = WIDEST
    while side > NARROWEST:
        counts = places.groupBy(*[c.alias(n) for n, c in _own_cube(side).items()]).count()
        shared = counts.agg(F.sum(F.col("count").cast("double") * F.col("count")) / F.sum("count")).first()[0] or 0.0
        if shared <= 2 * SHARED:
            break
        side = max(NARROWEST, side * sqrt(SHARED / shared))
    return side


def _cubes_within(radius: Column, level: Column, smallest: float) -> Column:
    """The cubes of a level that a ball around the point touches, as (level, cx, cy, cz)."""
    side = F.lit(smallest) * F.pow(F.lit(8.0), level)

    def span(axis: str) -> Column:
        return F.sequence(F.floor((F.col(axis) - radius) / side), F.floor((F.col(axis) + radius) / side))

    def cube(x: Column, y: Column, z: Column) -> Column:
        return F.struct(level.cast("int").alias("level"), x.alias("cx"), y.alias("cy"), z.alias("cz"))

    return F.flatten(F.transform(span("x"), lambda x: F.flatten(F.transform(span("y"), lambda y: F.transform(span("z"), lambda z: cube(x, y, z))))))


def _best(candidates: DataFrame, keep: list[str]) -> DataFrame:
    """Per point the nearest of its candidates' ``places``; of places at one distance, the first by ``keep``."""
    def measured(place: Column) -> Column:
        distance = haversine_m(F.col("lat"), F.col("lng"), place["place_lat"], place["place_lng"])
        return F.struct(distance.alias("distance_m"), *[place[c].alias(c) for c in keep])

    # The best of each cube first, so that one row per cube is grouped, not one per place.
    nearest = candidates.select("lat", "lng", F.array_min(F.transform("places", measured)).alias("best"))
    return nearest.groupBy("lat", "lng").agg(F.min("best").alias("best"))


def _near_candidates(points: DataFrame, cubes: DataFrame, radius: Column, smallest: float) -> DataFrame:
    """The places in all smallest cubes within a radius of each point."""
    around = points.select("lat", "lng", F.inline(_cubes_within(radius, F.lit(0), smallest))).drop("level")
    # Places lie on the sphere, so cubes wholly inside or outside it hold none.
    off = [(F.col(c) + 0.5) * smallest - 1 for c in CUBE]
    on_sphere = F.abs(F.sqrt(off[0] * off[0] + off[1] * off[1] + off[2] * off[2]) - 1) <= smallest
    return around.where(on_sphere).join(cubes, CUBE)


def nearest_places(points: DataFrame, places: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct ``(lat, lng)`` of ``points`` with ``distance_m`` and the columns ``keep`` of the nearest of ``places``.

    Both tables must have usable coordinates in ``lat`` and ``lng``.  Of several places with the nearest coordinates, the
    smallest by ``keep`` is taken.  Without any place there are no rows.
    """
    places = stored(_in_space(places.groupBy("lat", "lng").agg(F.min(F.struct(*keep)).alias("place")).select("lat", "lng", "place.*")), "places")
    smallest = _smallest_side(places)
    place = F.struct(F.col("lat").alias("place_lat"), F.col("lng").alias("place_lng"), *keep)
    cubes = places.withColumns(_own_cube(smallest)).groupBy(*CUBE).agg(F.min(F.struct(*[F.col(a).alias(f"p{a}") for a in "xyz"])).alias("place"), F.collect_list(place).alias("places"))
    cubes = stored(cubes, "cubes")
    held = cubes.select(*CUBE, "places")
    points = _in_space(points.select("lat", "lng").distinct())

    first = _best(_near_candidates(points, held, F.lit(REACH * smallest), smallest), keep)
    near = stored(points.select("lat", "lng").join(first, ["lat", "lng"], "left"), "near")
    # Within the reach no place was missed.
    settled = F.col("best.distance_m") <= (REACH * smallest - ROUNDING) * EARTH_RADIUS_M
    # Beyond it, the nearest is no further than the best so far.
    doubtful = _in_space(near.where(~settled))
    second = _best(_near_candidates(doubtful, held, F.col("best.distance_m") / EARTH_RADIUS_M + ROUNDING, smallest), keep)
    far = _in_space(near.where("best IS NULL").select("lat", "lng"))
    third = _best(_far_candidates(far, cubes, smallest), keep)
    return near.where(settled).unionByName(second).unionByName(third).select("lat", "lng", "best.*")


def _far_candidates(far: DataFrame, small: DataFrame, smallest: float) -> DataFrame:
    """For points without a place near by, the places that may be the nearest; ``small`` are the smallest cubes."""
    # The largest cubes hold the whole sphere.
    largest = ceil(log(2.001 / smallest, 8))
    levels = range(largest + 1)
    parents = F.array(*[F.struct(F.lit(k).alias("level"), *[F.shiftright(c, 3 * k).alias(c) for c in CUBE]) for k in levels])
    # Every cube that holds places, with one of them; a folder per level, so that Spark knows how small the upper ones are.
    cubes = stored(small.select("place", F.inline(parents)).groupBy("level", *CUBE).agg(F.min("place").alias("place")), "levels", ["level"])

    reached = far.select("lat", "lng", "x", "y", "z", F.inline(F.flatten(F.array(*[_cubes_within(F.lit(smallest * 8.0 ** k * REACH), F.lit(k), smallest) for k in levels]))))
    first = reached.join(cubes.select("level", *CUBE), ["level", *CUBE]).groupBy("lat", "lng", "x", "y", "z").agg(F.min("level").alias("first"))
    # A place in that cube is less than two of its sides away; one level up, few cubes cover all that is nearer.
    radius = F.least(F.lit(2.0), 2 * smallest * F.pow(F.lit(8.0), F.col("first")))
    begun = stored(first.select("lat", "lng", "x", "y", "z", F.inline(_cubes_within(radius, F.least(F.lit(largest), F.col("first") + 1), smallest))), "begun")

    point = ["lat", "lng", "x", "y", "z"]
    left = begun.where("false").select(*point, *CUBE)
    for level in range(begun.agg(F.max("level")).first()[0] or 0, 0, -1):
        here = begun.where(F.col("level") == level).select(*point, *CUBE).unionByName(left)
        inner = cubes.where(F.col("level") == level - 1).select(
            *[F.shiftright(c, 3).alias(c) for c in CUBE], *[F.col(c).alias(f"inner_{c}") for c in CUBE], "place")
        side = smallest * 8.0 ** (level - 1)
        gaps = [F.greatest(F.lit(0.0), F.col(f"inner_{c}") * side - F.col(a), F.col(a) - (F.col(f"inner_{c}") + 1) * side) for c, a in zip(CUBE, "xyz")]
        known = [F.col(f"place.p{a}") - F.col(a) for a in "xyz"]
        least, most = (F.sqrt(sum((g * g for g in d[1:]), d[0] * d[0])) for d in (gaps, known))
        enough = F.min(most).over(Window.partitionBy("lat", "lng")) + ROUNDING
        met = here.join(inner, CUBE).select(*point, *[F.col(f"inner_{c}").alias(c) for c in CUBE], (least <= enough).alias("open"))
        left = met.where("open").drop("open")
    return left.join(small.select(*CUBE, "places"), CUBE)


def reverse_geocode(log: DataFrame, gaz: DataFrame) -> DataFrame:
    """The gazetteer entry nearest to every point that the provider returned, however far, with its distance.

    Calls without a usable point are left out, and so are entries without usable coordinates.
    """
    usable = usable_coordinates(F.col("lat"), F.col("lng"))
    calls = provider_calls(log.where((F.col("status") == "OK") & usable).select("call_id", "lat", "lng"))
    entries = gaz.where(usable).select("gaz_id", "address", "lat", "lng")
    found = nearest_places(calls, entries, ["gaz_id", "address"])
    return calls.join(found, ["lat", "lng"]).select("call_id", "gaz_id", "address", "distance_m")

"""Nearest places against a comparison with all of them."""

import math
import random

from geoforge.functions.geo import EARTH_RADIUS_M
from geoforge.operators.nearest import WIDEST, _in_space, _own_cube, _smallest_side, nearest_places, reverse_geocode

from helpers import T0, gaz_df

LOG_SCHEMA = "call_id bigint, location string, requested_at timestamp, status string, place string, lat double, lng double, latency_ms int, attempt int"


def distance(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_equal_to_all_pairs_anywhere_on_the_sphere(spark):
    rnd = random.Random(8)
    centres = [(89.99, 0), (-89.9999, 120), (10, 179.9999), (42.3, -71.1), (42.31, -71.1), (-60, -179.99)]

    def near(c, spread):
        lat = max(-90.0, min(90.0, c[0] + rnd.gauss(0, spread)))
        return lat, (c[1] + rnd.gauss(0, spread) + 180) % 360 - 180

    places = [near(rnd.choice(centres), 10 ** rnd.uniform(-5, -1)) for _ in range(400)]
    points = [near(rnd.choice(centres), 10 ** rnd.uniform(-5, 2)) for _ in range(400)] + places[:20]
    points += [(90.0, 5.0), (-90.0, -5.0), (0.0, 180.0), (0.0, -180.0), (-42.3, 108.9)]
    rows = [(i, lat, lng) for i, (lat, lng) in enumerate(places)]
    found = nearest_places(spark.createDataFrame(points, "lat double, lng double"), spark.createDataFrame(rows, "gaz_id int, lat double, lng double"), ["gaz_id"]).collect()
    assert {(r.lat, r.lng) for r in found} == set(points) and len(found) == len(set(points))
    for r in found:
        least = min(distance((r.lat, r.lng), p) for p in places)
        assert abs(distance((r.lat, r.lng), places[r.gaz_id]) - least) < 1e-3 and abs(r.distance_m - least) < 1e-3


def test_close_places_share_a_cube_with_few_others(spark):
    rnd = random.Random(9)

    def somewhere():
        return 42 + rnd.uniform(0, 0.002), -71 + rnd.uniform(0, 0.002)

    rows = [(i, *somewhere()) for i in range(3000)]
    places = spark.createDataFrame(rows, "gaz_id int, lat double, lng double")
    side = _smallest_side(_in_space(places))
    assert side < WIDEST / 4
    assert max(r["count"] for r in _in_space(places).groupBy(*_own_cube(side).values()).count().collect()) < 60
    points = [somewhere() for _ in range(100)]
    found = nearest_places(spark.createDataFrame(points, "lat double, lng double"), places, ["gaz_id"]).collect()
    assert len(found) == 100
    for r in found:
        assert abs(r.distance_m - min(distance((r.lat, r.lng), p[1:]) for p in rows)) < 1e-3


def test_one_row_per_call_and_smallest_entry(spark):
    gaz = gaz_df(spark, [("1 A ST", "T", "MA", "01001", "USA", *p) for p in ((42.0, -71.0), (42.0, -71.0), (0.0, 0.0), (None, 3.0), (91.0, 3.0))])
    calls = [(1, "OK", 42.00001, -71.0), (1, "OK", 42.00001, -71.0), (2, "OK", 42.00001, -71.0), (3, "OK", None, None), (4, "TIMEOUT", 42.0, -71.0), (5, "OK", -42.0, 109.0)]
    log = spark.createDataFrame([(i, "x", T0, s, "p", lat, lng, 5, 1) for i, s, lat, lng in calls], LOG_SCHEMA)
    found = {r.call_id: r for r in reverse_geocode(log, gaz).collect()}
    assert sorted(found) == [1, 2, 5] and {r.gaz_id for r in found.values()} == {0}
    assert found[1].distance_m == found[2].distance_m and abs(found[1].distance_m - 1.112) < 0.001
    assert abs(found[5].distance_m - math.pi * EARTH_RADIUS_M) < 1
    assert reverse_geocode(log, gaz.where("gaz_id > 1")).count() == 0

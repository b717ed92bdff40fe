"""Misplaced gazetteer entries: centres against a long search, and planted errors."""

import math
import random


from geoforge.operators.misplaced import misplaced_entries, town_centres
from geoforge.plans import jobs

from helpers import gaz_df
from test_nearest import distance


def least_sum(points):
    """The smallest sum of distances that a search from several starts finds, in ever smaller steps."""
    total = lambda c: sum(distance(c, p) for p in points)
    best = min(points, key=total)
    start = min((best, (sorted(p[0] for p in points)[len(points) // 2], sorted(p[1] for p in points)[len(points) // 2])), key=total)
    step = 1.0
    while step > 1e-7:
        around = [(start[0] + step * math.sin(a), start[1] + step * math.cos(a)) for a in (k * math.pi / 4 for k in range(8))]
        better = min(around, key=total)
        if total(better) < total(start):
            start = better
        else:
            step /= 2
    return total(start)


def test_centres_have_nearly_the_least_sum(spark):
    rnd = random.Random(9)
    towns = {"one": [(42.0, -71.0)], "two": [(42.0, -71.0), (42.1, -71.2)], "same": [(42.0, -71.0)] * 3 + [(42.2, -71.0)] * 2, "triangle": [(42.0, -71.0), (42.001, -71.3), (42.3, -71.1)]}
    for k in range(12):
        points = [(40 + k + rnd.gauss(0, 0.02), -70 - k + rnd.gauss(0, 0.03)) for _ in range(rnd.randrange(4, 40))]
        # Swapped and mistyped coordinates.
        towns[f"t{k}"] = points + [(p[1], p[0]) for p in points[: len(points) // 4]] + [(points[0][0] + 10, points[0][1])]
    rows = [(name, "MA", *p) for name, points in towns.items() for p in points]
    found = town_centres(spark.createDataFrame(rows, "k_city string, k_state string, lat double, lng double")).collect()
    assert len(found) == len(towns)
    for r in found:
        total = sum(distance((r.center_lat, r.center_lng), p) for p in towns[r.k_city])
        assert total <= least_sum(towns[r.k_city]) * 1.0001 + 1, r


def test_planted_errors_are_found_and_kept_apart(spark, scratch):
    rnd = random.Random(4)
    rows = [(f"{i} A ST", "Town", "MA", "01001", "USA", 42 + rnd.gauss(0, 0.01), -71 + rnd.gauss(0, 0.01)) for i in range(40)]
    wrong = [("90 A ST", "TOWN ", "ma", "01001", "USA", -71.0, 42.0), ("91 A ST", "Town", "MA", "", "USA", 42.0, -17.1)]
    # A place whose entries agree on nothing has no misplaced ones; entries without a town or point are left out.
    scattered = [(f"{i} B ST", "Wide", "MA", "01002", "USA", 30.0 + 5 * i, -71.0) for i in range(4)]
    gaz = gaz_df(spark, rows + wrong + scattered + [("1 C ST", "", "MA", "01001", "USA", 1.0, 1.0), ("2 C ST", "Town", "MA", "01001", "USA", None, 1.0)])
    found = misplaced_entries(gaz.union(gaz.limit(3))).collect()
    assert len(found) == len(rows) + len(wrong) + len(scattered)
    assert sorted(r.gaz_id for r in found if r.misplaced) == [40, 41]
    paths = jobs.set_misplaced_aside(gaz, scratch)
    assert sorted(r.address for r in spark.read.parquet(paths["quarantine"]).collect()) == ["90 A ST", "91 A ST"]
    assert spark.read.parquet(paths["valid"]).count() == gaz.count() - 2


def test_no_entries(spark):
    assert misplaced_entries(gaz_df(spark, [])).count() == 0

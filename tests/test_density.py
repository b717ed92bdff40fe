"""Dense areas against a comparison of all members."""

import random

from geoforge.operators.density import dense_areas

from test_nearest import distance


def expected(rows, reach, minimum):
    near = {i: [j for j, q in rows.items() if distance(p, q) <= reach] for i, p in rows.items()}
    core = {i for i in rows if len(near[i]) >= minimum}
    area, size = {}, {}
    for start in sorted(core):
        todo = [start] if start not in area else []
        while todo:
            i = todo.pop()
            if i not in area:
                area[i] = start
                todo += [j for j in near[i] if j in core]
    for i in rows.keys() - core:
        best = min(((round(distance(rows[i], rows[j]), 6), area[j]) for j in near[i] if j in core), default=None)
        if best:
            area[i] = best[1]
    for a in area.values():
        size[a] = size.get(a, 0) + 1
    return sorted((i, i in core, area.get(i), size.get(area.get(i))) for i in rows)


def test_equal_to_all_pairs(spark):
    rnd = random.Random(2)
    points = []
    # A crowded spot, a long thin street, two groups just out of each other's reach, and people far from anyone.
    points += [(42.0 + rnd.gauss(0, 0.0008), -71.0 + rnd.gauss(0, 0.001)) for _ in range(150)]
    points += [(42.05, -71.0 + i * 0.0006 + rnd.gauss(0, 0.0001)) for i in range(120)]
    points += [(42.1 + rnd.uniform(0, 0.003), -71.0 + side * 0.0075 + rnd.uniform(0, 0.002)) for side in (0, 1, 2) for _ in range(14)]
    points += [(rnd.uniform(41.9, 42.2), rnd.uniform(-71.2, -70.8)) for _ in range(150)] + [(0.001, 179.9999 if i % 2 else -179.9999) for i in range(12)] + [(42.15, -71.1)] * 9
    points += points[:5]
    rnd.shuffle(points)
    rows = dict(enumerate(points))
    df = spark.createDataFrame([(i, *p) for i, p in rows.items()], "member_id bigint, lat double, lng double")
    for reach, minimum in ((500.0, 10), (150.0, 4)):
        want = expected(rows, reach, minimum)
        assert len({a for _, _, a, _ in want}) > 4
        assert sorted(map(tuple, dense_areas(df, reach, minimum).collect()), key=lambda r: r[0]) == want


def test_no_members(spark):
    assert dense_areas(spark.createDataFrame([], "member_id bigint, lat double, lng double")).count() == 0

"""Hard negatives against scores of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from geoforge.llm.hard_negatives import angles_to_references, hard_negatives, score_bounds

SCHEMA = "vec_id bigint, embedding array<double>, label string, rank int, score double"


def expected(rows, is_anchor, scale=256):
    """All results by sorting every score."""
    kept = {}
    for i, v, label, *_ in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) and abs(x * scale) < 2**31 for x in v):
            kept[i] = min(kept.get(i, (label, v)), (label, v))
    points = {i: (label, [math.floor(scale * x) for x in v]) for i, (label, v) in kept.items()}
    out = []
    for a in filter(is_anchor, points):
        label, v = points[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, same == label) for i, (same, w) in points.items() if i != a and len(v) == len(w))
        for s, positive, _ in [x for x in scores if x[2]][:5]:
            fits = [(n, i) for n, i, same in scores if not same and 30 * -s <= 100 * -n <= 90 * -s][:10]
            out += [(a, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


def made_up(count):
    """Invented vectors around a few centres, of three labels, with ties and every kind of unusable row."""
    rnd = random.Random(3)
    centres = [[rnd.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = [(i, [c + rnd.gauss(0, 0.7) for c in centres[i % 4]], "abc"[i % 3], i, 0.5) for i in range(count)]
    rows += [(1_000 + i, *rows[i][1:]) for i in range(40)] + rows[:30]
    odd = [[0.0] * 8, None, [], [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [math.inf] * 8, [1e300] * 8, [1.0, 2.0], [3.0, 1.0], [5e6] + [0.0] * 7]
    rows += [(2_000 + 10 * i, v, label, None, None) for i, v in enumerate(odd) for label in ("a",)]
    return rows + [(3_000, rows[0][1], None, 0, 0.0), (None, rows[0][1], "a", 0, 0.0), (3_001, [2.0, 2.0], "b", 0, 0.0), (0, rows[0][1], "c", 0, 0.0)]


def test_equal_to_all_pairs(spark):
    rows = made_up(300)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = expected(rows, lambda i: i % 10 == 0)
    assert len(want) > 500
    for at_once in (7, 8_192):
        found = hard_negatives(df, F.col("vec_id") % 10 == 0, at_once=at_once)
        assert sorted(map(tuple, found.collect())) == want


def test_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 16)) * rng.choice([1, 50, 1e6], size=(300, 1)))
    x[1], x[2] = x[0], -x[0]
    norms = np.linalg.norm(x, axis=1)
    angles = angles_to_references(x, norms)
    for k in range(20):
        low, high = score_bounds(norms[k], angles[k], norms, angles)
        assert (low <= x @ x[k]).all() and (x @ x[k] <= high).all()
    assert (high < norms[k] * norms * 0.99).any()


def test_nothing_to_compare(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], "a", 0, 0.0)], SCHEMA)
    assert hard_negatives(one, F.lit(True)).count() == 0 and hard_negatives(one, F.lit(None).cast("boolean")).count() == 0

"""Near-duplicate embeddings: exact pairs above a cosine, found with cover trees.

Equal vectors of a label become one.  The others are dealt out by their
distance from a fixed direction: two near vectors differ little in it, so each ring
meets only itself and the next.  Rings are cut into blocks of limited size, and every
two blocks that can hold a pair are compared in one task: each block is covered
by nested balls of halving radii, and a pair of balls that lie too far apart for
their radii is dropped with all that is in them.  A task returns counts and a spanning
set of links, never the pairs of a large group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoforge.operators.graph import linked_components
from geoforge.session import stored

BLOCK = 2_000
RADII = (1.0, 0.5, 0.25, 0.125)


def _cover(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of (points that are centres, reach of each ball, ball of each centre one level up); the last has all points."""
    levels, owner = [], np.zeros(len(x), dtype=np.int64)  # owner: each point's ball on the level before
    for radius in RADII:
        centres, ball = [], np.full(len(x), -1)
        for point in range(len(x)):
            if ball[point] < 0:
                near = (ball < 0) & (owner == owner[point])
                near[near] = x[near] @ x[point] >= 1 - radius * radius / 2
                near[point] = True
                ball[near] = len(centres)
                centres.append(point)
        centres = np.array(centres)
        far = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", x, x[centres[ball]])))
        reach = np.zeros(len(centres))
        np.maximum.at(reach, ball, far)
        levels.append((centres, reach, owner[centres]))
        owner = ball
    return [*levels, (np.arange(len(x)), np.zeros(len(x)), owner)]


def near_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs of unit vectors at or above the cosine."""
    limit = math.sqrt(2 - 2 * cosine) + 1e-9
    open_pairs = np.ones((1, 1), dtype=bool)
    for (ca, ra, pa), (cb, rb, pb) in zip(_cover(a), _cover(b)):
        # Balls whose parents can't meet are never looked at.
        rows, cols = open_pairs.any(axis=1)[pa], open_pairs.any(axis=0)[pb]
        dot = a[ca[rows]] @ b[cb[cols]].T
        apart = np.sqrt(np.maximum(0, 2 - 2 * dot))
        open_pairs = np.zeros((len(ca), len(cb)), dtype=bool)
        open_pairs[np.ix_(rows, cols)] = apart <= limit + ra[rows][:, None] + rb[cols][None, :]
    found = np.zeros((len(a), len(b)), dtype=bool)
    found[np.ix_(rows, cols)] = dot >= cosine
    return np.nonzero(found)


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     cosine: float = 0.98, block: int = BLOCK) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal, non-null labels are linked from ``cosine`` on, in double precision.  Null and
    zero vectors, and those with null or non-finite components, link with nothing.  Repeated rows
    count as vectors of their own.  ``component_id`` is the smallest id reachable, and ``kept`` marks
    the vector that bears it.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Scaled by the largest component first, so that no square overflows or vanishes.
    most = F.array_max(F.transform("v", F.abs))
    scaled = F.transform("v", lambda x: x / F.col("most"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    good = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & F.coalesce(finite, F.lit(False))).withColumn("most", most).where("most > 0")
    unit = good.withColumn("v", scaled).withColumn("norm", norm).withColumn("v", F.transform("v", lambda x: x / F.col("norm")))
    ids = stored(unit.select("id", "label", "v", F.xxhash64("v").alias("hash")), "vectors")
    classes = stored(ids.groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "classes")

    # The distance from a fixed direction differs by no more than the vectors do.
    step = math.sqrt(2 - 2 * cosine) + 1e-9
    along = F.aggregate(F.transform("v", lambda x, i: x * F.when(i % 2 == 0, 1.0).otherwise(-1.0)), F.lit(0.0), lambda s, x: s + x) / F.sqrt(F.size("v"))
    ring = F.floor(F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * along)) / step)
    placed = classes.withColumn("ring", ring).withColumn("size", F.size("v"))
    blocks = placed.groupBy("label", "size", "ring").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    after = blocks.select("label", "size", (F.col("ring") - 1).alias("ring"), F.col("blocks").alias("after"))
    before = blocks.select("label", "size", (F.col("ring") + 1).alias("ring"), F.col("blocks").alias("before"))
    key = ["label", "size", "ring"]
    placed = placed.join(blocks.join(after, key, "left").join(before, key, "left"), key).withColumn("own", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))

    def tasks(count, make):
        return F.transform(F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")), make)

    def task(ring, step, a, b, side):
        return F.struct(ring.cast("bigint").alias("at"), F.lit(step).alias("step"), a.cast("int").alias("a"), b.cast("int").alias("b"), F.lit(side).alias("side"))

    here, own = F.col("ring"), F.col("own")
    same = tasks(F.col("blocks"), lambda k: task(here, 0, F.least(own, k), F.greatest(own, k), 0))
    up = tasks(F.coalesce("after", F.lit(0)), lambda k: task(here, 1, own, k, 0))
    down = tasks(F.coalesce("before", F.lit(0)), lambda k: task(here - 1, 1, k, own, 1))
    dealt = placed.select("label", "size", "first", "copies", "v", "own", F.explode(F.concat(same, up, down)).alias("t")).select("*", "t.*").drop("t")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first", kind="stable")
        one = group["side"] == 0 if group["step"].iat[0] else group["own"] == group["a"].iat[0]
        twice = not group["step"].iat[0] and group["a"].iat[0] == group["b"].iat[0]
        left, right = group[one], group if twice else group[~one]
        if not len(left) or not len(right):
            return pd.DataFrame({"first": [], "links": [], "other": []})
        i, j = near_pairs(np.stack(left["v"]), np.stack(right["v"]), cosine)
        if twice:
            i, j = i[i != j], j[i != j]
        a, b = left["first"].to_numpy(), right["first"].to_numpy()
        wa, wb = left["copies"].to_numpy(), right["copies"].to_numpy()
        links = [np.bincount(i, wb[j], len(a)), np.zeros(0) if twice else np.bincount(j, wa[i], len(b))]
        # Each vector is tied to the lowest position of its connected part in this task.
        n = len(a) + (0 if twice else len(b))
        j = j if twice else j + len(a)
        part = np.arange(n)
        while True:
            new = part.copy()
            np.minimum.at(new, i, part[j])
            np.minimum.at(new, j, part[i])
            new = new[new]
            if (new == part).all():
                break
            part = new
        names = a if twice else np.concatenate([a, b])
        out = pd.DataFrame({"first": names, "links": np.concatenate(links).astype(np.int64), "other": names[part]})
        return out[out["links"] > 0]

    kind = ids.schema["id"].dataType.simpleString()
    found = stored(dealt.groupBy("label", "size", "at", "step", "a", "b").applyInPandas(compare, f"first {kind}, links bigint, other {kind}"), "links")
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    component = linked_components(found, "first", "other").withColumnRenamed("node", "first")
    known = classes.join(counts, "first", "left").join(component, "first", "left").where("links > 0 or copies > 1").select(
        "label", F.xxhash64("v").alias("hash"), "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    linked = ids.join(known, ["label", "hash", "v"]).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    out = rows.select("id").join(linked, "id", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id")))

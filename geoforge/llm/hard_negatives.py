"""Hard negatives: for a query vector and one that belongs with it, the best of those that don't.

Scores are integer inner products of quantised vectors, of a stated set of queries
(anchors) with all vectors.  Every vector is stored with its length and its angles
to a few reference directions.  By the triangle inequality, the angles of two vectors to
one direction bound the angle between them, and so their score.  Only pairs whose
bounds reach into the window of scores that is asked for are scored.  Anchors are sent
to the vectors in blocks of limited size; a task returns the few best rows per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoforge.session import stored

# Anchors sent to executors at once, and components in them, at most (about 20 MB).
ANCHORS, COMPONENTS = 8_192, 1 << 22
REFERENCES = 4
# More than rounding can change an angle by: cosines are right to 1e-14, angles near 0 to its root.
ANGLE_ERROR = 1e-6
# Scores are exact in 64 bits as long as vectors are shorter than this.
MAX_NORM = 2.0**31


def angles_to_references(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Angles of vectors to fixed orthogonal directions (cosine waves); any value will do for a zero vector."""
    size = vectors.shape[1]
    waves = np.cos(np.pi * np.arange(min(REFERENCES, size))[:, None] * (np.arange(size) + 0.5) / size)
    waves /= np.linalg.norm(waves, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ waves.T / np.maximum(norms, 1)[:, None], -1, 1))


def score_bounds(norm: float, angles: np.ndarray, norms: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of a vector with others, from lengths and angles alone."""
    total = others + angles
    near = np.abs(others - angles).max(axis=1) - ANGLE_ERROR
    far = np.minimum(total, 2 * np.pi - total).min(axis=1) + ANGLE_ERROR
    length = norm * norms
    rounding = 1 + 1e-12 * length
    return length * np.cos(np.minimum(far, np.pi)) - rounding, length * np.cos(np.maximum(near, 0)) + rounding


class _Vectors:
    """Some vectors of one size as arrays."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids, self.norms = rows["id"].to_numpy(), rows["norm"].to_numpy()
        self.labels = rows["label"].to_numpy(zero_copy_only=False)
        self.points = rows["point"].flatten().to_numpy().reshape(len(rows), -1)
        self.angles = rows["angles"].flatten().to_numpy().reshape(len(rows), -1)

    def scores(self, at: np.ndarray, point: np.ndarray) -> np.ndarray:
        return self.points[at].astype(np.int64) @ point.astype(np.int64)


def _by_size(rows: pa.RecordBatch) -> Iterator[_Vectors]:
    sizes = rows["point"].value_lengths().to_numpy()
    for size in np.unique(sizes):
        yield _Vectors(rows.filter(pa.array(sizes == size)))


@dataclass
class _Best:
    """The best rows so far within a window of scores: higher scores first, then smaller ids."""

    most: int
    least: int
    greatest: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def needed(self) -> int:
        """The least score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.most else self.least

    def needed_beside(self, low: np.ndarray, high: np.ndarray) -> float:
        """The least score that can still enter when rows with these bounds are to come."""
        inside = low[(low >= self.least) & (high <= self.greatest)]
        return self.needed if len(inside) < self.most else max(self.needed, np.partition(inside, -self.most)[-self.most])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.needed) & (scores <= self.greatest)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            order = np.lexsort((ids, -scores))[: self.most]
            self.scores, self.ids = scores[order], ids[order]


def _search(vectors: DataFrame, anchors: pa.RecordBatch, windows: Callable[[int], list[tuple[int, _Best]]], same_label: bool) -> DataFrame:
    """(anchor, window, id, score): each task's best rows for every window of every anchor."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = list(_by_size(shared.value))
        wanted = {int(a): windows(int(a)) for q in queries for a in q.ids}
        for batch in batches:
            for rows in _by_size(batch):
                for q in (q for q in queries if q.points.shape[1] == rows.points.shape[1]):
                    for k, anchor in enumerate(q.ids):
                        open_windows = wanted[int(anchor)]
                        if not open_windows:
                            continue
                        at = np.flatnonzero(((rows.labels == q.labels[k]) == same_label) & (rows.ids != anchor))
                        low, high = score_bounds(q.norms[k], q.angles[k], rows.norms[at], rows.angles[at])
                        reach = np.zeros(len(at), dtype=bool)
                        for _, best in open_windows:
                            reach |= (high >= best.needed_beside(low, high)) & (low <= best.greatest)
                        at = at[reach]
                        scores = rows.scores(at, q.points[k])
                        for _, best in open_windows:
                            best.add(scores, rows.ids[at])
        found = [(a, w, i, s) for a, best in wanted.items() for w, b in best for i, s in zip(b.ids.tolist(), b.scores.tolist())]
        columns = list(zip(*found)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "window", "id", "score"])

    found = stored(vectors.mapInArrow(scan, "anchor bigint, window bigint, id bigint, score bigint"), "scores")
    shared.destroy()
    return found


def _first(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def quantised_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, anchors: Column, scale: int) -> DataFrame:
    """(id, label, anchor, point, norm, angles) of every usable vector; ``point`` has the scaled components, rounded down."""
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    point = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & finite & F.forall("v", lambda x: F.abs(x * scale) < MAX_NORM))
    one = good.groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("row")).select("id", "row.*")
    one = one.withColumn("v", point).withColumn("norm", norm).where(F.col("norm") < MAX_NORM)
    one = one.select("id", "label", "anchor", F.col("v").cast("array<int>").alias("point"), "norm")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["point"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                angles = angles_to_references(part["point"].flatten().to_numpy().reshape(-1, size).astype(float), part["norm"].to_numpy())
                yield part.append_column("angles", pa.array(list(angles), pa.list_(pa.float64())))

    return stored(one.mapInArrow(measure, f"id bigint, label {one.schema['label'].dataType.simpleString()}, anchor boolean, point array<int>, norm double, angles array<double>"), "vectors")


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", positives: int = 5,
                   negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256, at_once: int = ANCHORS) -> DataFrame:
    """One row per anchor, positive and negative, with the negative's ``rank`` and both scores.

    ``anchors`` says which rows are queries.  An anchor's positives are the best ``positives``
    other rows of its label.  For each of them, the best ``negatives`` rows of other labels are returned whose
    score is between the two percentages of the positive's.  Scores are inner products of the components
    times ``scale``, rounded down; equal scores are ordered by id, which must be an integer.

    Rows without id, label or components, and those with a null or non-finite component or a
    scaled length of 2**31 or more, take no part.  An id that occurs more than once counts once, with its smallest label
    and vector.  Vectors of different sizes aren't compared.  Other columns are ignored.
    """
    usable = quantised_vectors(vectors, id_col, vector_col, label_col, anchors, scale)
    chosen = usable.where("anchor")
    count, longest = chosen.agg(F.count("*"), F.max(F.size("point"))).first()
    parts = max(-(-count // at_once), -(-count * (longest or 0) // COMPONENTS))
    out = usable.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    for part in range(parts):
        # Hashing spreads anchors evenly; a part exceeds its share by a few per cent at most.
        block = chosen.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().combine_chunks().to_batches()
        for batch in block:
            out = out.unionByName(_block_negatives(usable, batch, positives, negatives, percent))
    return out


def _block_negatives(usable: DataFrame, anchors: pa.RecordBatch, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    any_score = 1 << 62
    near = _first(_search(usable, anchors, lambda a: [(0, _Best(positives, -any_score, any_score))], same_label=True), positives)
    near = near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    scores: dict[int, list[tuple[int, int]]] = {}
    for row in near.collect():
        scores.setdefault(row.anchor, []).append((row.positive, row.positive_score))
    low, high = percent

    def windows(anchor: int) -> list[tuple[int, _Best]]:
        edges = [(p, -(-low * s // 100), high * s // 100) for p, s in scores.get(anchor, ())]
        return [(p, _Best(negatives, least, greatest)) for p, least, greatest in edges if least <= greatest]

    found = _first(_search(usable, anchors, windows, same_label=False), negatives)
    return found.join(near.withColumnRenamed("positive", "window"), ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), F.col("window").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

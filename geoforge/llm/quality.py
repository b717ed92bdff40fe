"""Text quality learned from good examples and unlabelled text.

Trusted good texts are known; bad ones aren't marked, they hide in ordinary web text.
A linear model minimises the risk that positive-unlabelled learning estimates: the
share of good texts is given, so the loss on bad texts is what the unlabelled
texts lose as bad, less the part that the good ones among them cause.  That part can't be
negative; where the estimate falls below zero, training steps back, which keeps the
model from fitting the unlabelled sample by heart.

A text is described by how often each kind of character follows each other kind,
and how often a word is repeated at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoforge.llm.tokens import NON_SPACE, find_words, text_chunks

GOOD_TEXTS, UNLABELLED_TEXTS = 4_000, 8_000
THRESHOLD = 0.3

# Kinds of bytes: letters of either case, digits, non-ASCII, brackets and quotes, some marks each on its own, and the rest.
_OWN = b" \n.,;:!?-|#*$%&/"
_KIND = np.full(256, 5, dtype=np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 3
_KIND[list(b"'\"()[]{}<>")] = 4
for _i, _b in enumerate(_OWN):
    _KIND[_b] = 6 + _i
KINDS = 6 + len(_OWN)


def _features(texts: pa.Array) -> np.ndarray:
    """A row per text: roots of the shares of all pairs of neighbouring kinds, and of words that repeat the one before, and a constant."""
    out = [np.zeros((0, KINDS * KINDS + 2), dtype=np.float32)]
    for a, b, data, borders in text_chunks(texts):
        kind, row = _KIND[data], np.repeat(np.arange(b - a), np.diff(borders))
        same = row[1:] == row[:-1]
        at = (row[:-1] * KINDS + kind[:-1]) * KINDS + kind[1:]
        pairs = np.bincount(at[same], minlength=(b - a) * KINDS * KINDS).reshape(b - a, -1)
        shares = np.sqrt(pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True)))
        words = find_words(data, borders, NON_SPACE)
        h = words.hashes()
        again = np.concatenate([[0], np.cumsum(np.concatenate([[False], h[1:] == h[:-1]])[: len(h)])])
        stutter = np.sqrt(np.diff(again[words.first]) / np.maximum(1, words.counts))
        out.append(np.c_[shares, stutter, np.ones(b - a)].astype(np.float32))
    return np.concatenate(out)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_quality(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.2, decay: float = 1e-6) -> np.ndarray:
    """Weights of the linear model, by gradient steps on the non-negative risk."""
    w, mean, spread = np.zeros(good.shape[1], dtype=np.float32), 0.0, 0.0
    for step in range(1, steps + 1):
        p, u = _chance(good @ w), _chance(unlabelled @ w)
        # Logistic loss; as bad, a text loses -log(1 - p), whose slope is p.
        bad_risk = -np.log1p(-np.minimum(u, 1 - 1e-6)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-6)).mean()
        bad_slope = unlabelled.T @ u / len(u) - prior * (good.T @ p) / len(p)
        slope = -bad_slope if bad_risk < 0 else bad_slope - prior * (good.T @ (1 - p)) / len(p)
        slope = slope + decay * w
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        w = w.astype(np.float32)
    return w.astype(np.float64)


def train_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  good_texts: int = GOOD_TEXTS, unlabelled_texts: int = UNLABELLED_TEXTS) -> np.ndarray | None:
    """Fit on bounded samples: good texts, and texts drawn from all documents whatever their labels.

    The share of good texts is estimated from ``labels``.  None without a good text.
    """
    rated = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    share = rated.agg(F.avg((F.col(label_col) == 1).cast("double"))).first()[0]
    if not share:
        return None

    def drawn(ids: DataFrame, most: int, good: bool) -> DataFrame:
        ids = ids.select(F.col(id_col).alias("_id")).where("_id is not null").distinct()
        return ids.orderBy(F.xxhash64("_id", F.lit(good)), "_id").limit(most).withColumn("_good", F.lit(good))

    ids = drawn(rated.where(F.col(label_col) == 1), good_texts, True).union(drawn(documents, unlabelled_texts, False))
    rows = documents.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).join(F.broadcast(ids), "_id").select("_good", "_id", "_text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _features(batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([v.tobytes() for v in values], pa.binary())], ["_good", "_id", "x"])

    kind = rows.schema["_id"].dataType.simpleString()
    found = rows.mapInArrow(describe, f"_good boolean, _id {kind}, x binary").orderBy("_good", "_id", "x").toArrow()
    x = np.frombuffer(b"".join(found["x"].to_pylist()), dtype=np.float32).reshape(len(found), -1)
    good = np.array(found["_good"].to_pylist(), dtype=bool)
    if not good.any() or good.all():
        return None
    return fit_quality(x[good], x[~good], min(share, 0.99))


def score_quality(documents: DataFrame, weights: np.ndarray | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with ``score``: the chance, 0 to 1, that a text is good.

    Whole texts are scored.  Null and empty texts score like a text of which nothing is
    known.  Without a model all score 0.5.  An input column named like the score is replaced.
    """
    kept = documents.drop(score_col)
    if weights is None:
        return kept.withColumn(score_col, F.lit(0.5))
    place = kept.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(score_col, pa.array(_chance(_features(batch.column(place)) @ weights)))

    return kept.mapInArrow(score, kept.withColumn(score_col, F.lit(0.0)).schema)

"""Toxic texts by compression distance.

Two zstandard dictionaries are made from labelled texts.  Both hold the
commonest words; one adds the segments that set toxic texts apart, the other as
many bytes of ordinary words.  A text is cut into windows of a few words, and each is
compressed with both.  Ordinary windows come out equally long, those with
toxic segments shorter under the toxic dictionary.  Such windows, about one in
a hundred, are checked for a whole segment.  A text's number of confirmed windows and
saved bytes, against those that ordinary texts of its length have by chance, give its
score, calibrated on the labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 4
# Labelled texts a model learns from, at most, by label.
TOXIC_TEXTS, ORDINARY_TEXTS = 1_200, 2_400
# Parts of them that are scored by what the others teach, for the calibration.
FOLDS = 3
COMMON_WORDS = 1_500
MAX_SEGMENTS = 400
# A segment must be this many standard errors more frequent in toxic texts, and at most so frequent in others.
LEAST_DIFFERENCE, MOST_ORDINARY = 5.0, 0.02
# Different neighbours it must have for each text that has it.
LEAST_CONTEXTS = 0.7
THRESHOLD = 0.7

# ASCII letters in lower case; ASCII punctuation and control characters as spaces.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 or b == 39 else 32 for b in range(256))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, the segments that confirm a window, and the calibration of a text's evidence.

    ``chance`` has the confirmed windows and saved bytes per window of ordinary texts.
    """

    ordinary: bytes
    toxic: bytes
    segments: tuple[bytes, ...]
    chance: tuple[float, float] = (0.0, 0.0)
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def compressors(self) -> tuple:
        return _compressor(self.ordinary), _compressor(self.toxic)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # A greedy match finder with short matches: what makes a difference of one word visible in a window.
    settings = dict(window_log=15, hash_log=14, chain_log=14, search_log=3, min_match=4, strategy=zstandard.STRATEGY_GREEDY, target_length=16)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=zstandard.ZstdCompressionParameters(**settings))
    params = zstandard.ZstdCompressionParameters(**settings, write_content_size=0, write_dict_id=0)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _evidence(text: bytes, model: ToxicityModel, ordinary, toxic) -> tuple[int, int, int]:
    """Confirmed windows of a text, the bytes that the toxic dictionary saves in them, and the number of all windows."""
    words, windows, saved = _words(text), 0, 0
    for at in range(0, len(words), WINDOW_WORDS):
        window = b" " + b" ".join(words[at : at + WINDOW_WORDS]) + b" "
        gain = len(ordinary.compress(window)) - len(toxic.compress(window))
        if gain > 0 and any(s in window for s in model.segments):
            windows += 1
            saved += gain
    return windows, saved, -(-len(words) // WINDOW_WORDS)


def _features(found: np.ndarray, chance: tuple[float, float]) -> np.ndarray:
    """A constant, and how far (windows, saved bytes, all windows) rows exceed what chance gives texts of that length."""
    return np.c_[np.ones(len(found)), np.log1p(found[:, :2]) - np.log1p(found[:, 2:3] * np.array(chance))]


def _score(found: np.ndarray, model: ToxicityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_features(found, model.chance) @ np.array(model.weights), -30, 30)))


def fit_toxicity(toxic_texts: Iterable[bytes], ordinary_texts: Iterable[bytes]) -> ToxicityModel | None:
    """Learn a model from texts; None if a class has no text or nothing sets toxic texts apart."""
    texts = {1: list(dict.fromkeys(toxic_texts)), 0: list(dict.fromkeys(ordinary_texts))}
    model = _uncalibrated(texts)
    if model is None:
        return None
    found, labels = [], []
    # Segments are rarer in the ordinary texts that they were chosen by than in others, so others tell how common they are.
    for fold in range(FOLDS):
        part = _uncalibrated({k: [t for i, t in enumerate(v) if i % FOLDS != fold] for k, v in texts.items()}) or model
        pair = part.compressors()
        for label, some in texts.items():
            found += [_evidence(t, part, *pair) for t in some[fold::FOLDS]]
            labels += [label] * len(some[fold::FOLDS])
    rows, y = np.array(found, dtype=float), np.array(labels, dtype=float)
    windows, saved, all_windows = rows[y == 0].sum(axis=0)
    chance = (float(windows / max(1, all_windows)), float(saved / max(1, all_windows)))
    return replace(model, chance=chance, weights=_calibrated(_features(rows, chance), y))


def _uncalibrated(texts: dict[int, list[bytes]]) -> ToxicityModel | None:
    """Dictionaries and segments from texts by label."""
    counts = {k: Counter(s for t in texts[k] for s in _segments(t)) for k in texts}
    n1, n0 = len(texts[1]), len(texts[0])
    if not n1 or not n0:
        return None

    def difference(segment: bytes) -> float:
        a, b = counts[1][segment], counts[0][segment]
        share = (a + b) / (n1 + n0)
        return (a / n1 - b / n0) / max(1e-9, (share * (1 - share) * (1 / n1 + 1 / n0)) ** 0.5)

    marked = {s for s, n in counts[1].items() if n > 2 and counts[0][s] / n0 <= MOST_ORDINARY * n / n1 and difference(s) >= LEAST_DIFFERENCE}
    contexts = _contexts(texts[1], marked)
    stems: list[bytes] = []
    for s in sorted(marked, key=lambda s: (len(s), -difference(s), s)):
        # Copies of one toxic text repeat its words in the same places; those say nothing about toxicity.
        if contexts[s] >= LEAST_CONTEXTS * counts[1][s] and len(stems) < MAX_SEGMENTS and not any(t in s for t in stems):
            stems.append(s)
    if not stems:
        return None
    # Each stem grows as long as most of its texts still have it: longer matches save more bytes.
    longest = sorted(counts[1], key=lambda s: (-len(s), s))
    grown = [next(s for s in longest if s.startswith(t) and counts[1][s] >= 0.8 * counts[1][t]) for t in stems]
    special = b"".join(sorted(grown)) + b" "
    words = [w[:-1] for w, _ in sorted(counts[0].items(), key=lambda r: (-r[1], r[0])) if w.endswith(b" ") and len(w) > 3]
    common = b"".join(reversed(words[:COMMON_WORDS])) + b" "
    filler = b"".join(words[COMMON_WORDS : COMMON_WORDS + len(special)])[: len(special)].rjust(len(special))
    return ToxicityModel(common + filler, common + special, tuple(grown))


def _segments(text: bytes) -> set[bytes]:
    """Words between spaces, and the beginnings of longer words, as they look in a window."""
    out = set()
    for word in set(_words(text)):
        out.add(b" " + word + b" ")
        out.update(b" " + word[:n] for n in range(4, min(len(word), 9)))
    return out


def _contexts(texts: list[bytes], segments: set[bytes]) -> Counter:
    """Number of different neighbouring words that each of the segments has."""
    seen = set()
    for text in texts:
        words = [b"", *_words(text), b""]
        for before, word, after in zip(words, words[1:], words[2:]):
            for s in (b" " + word + b" ", *(b" " + word[:n] for n in range(4, min(len(word), 9)))):
                if s in segments:
                    seen.add((s, before, after))
    return Counter(s for s, _, _ in seen)


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic weights for rows of features and their labels, moved so that the best cut scores ``THRESHOLD``."""
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
        w = w + step
    order = np.argsort(-(x @ w), kind="stable")
    sorted_x, sorted_y = (x @ w)[order], y[order]
    last = np.append(sorted_x[:-1] > sorted_x[1:], True)
    hits = np.cumsum(sorted_y)
    f1 = np.where(last, 2 * hits / (np.arange(len(y)) + 1 + y.sum()), 0)
    best = int(np.argmax(f1))
    below = sorted_x[best + 1] if best + 1 < len(y) else sorted_x[best] - 1
    w[0] += np.log(THRESHOLD / (1 - THRESHOLD)) - (sorted_x[best] + below) / 2
    return tuple(float(v) for v in w)


def train_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   toxic_texts: int = TOXIC_TEXTS, ordinary_texts: int = ORDINARY_TEXTS) -> ToxicityModel | None:
    """Fit a model on a bounded sample of labelled documents, drawn by a hash of their ids."""
    drawn = None
    for label, most in ((1, toxic_texts), (0, ordinary_texts)):
        ids = labels.where((F.col(label_col) == label) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id")).distinct()
        some = ids.orderBy(F.xxhash64("_id"), "_id").limit(most).withColumn("_label", F.lit(label))
        drawn = some if drawn is None else drawn.union(some)
    text = F.col(text_col).cast("string")
    # At most toxic_texts + ordinary_texts ids are broadcast, and as many texts collected, whatever their length.
    rows = (documents.select(F.col(id_col).alias("_id"), text.alias("_text")).join(F.broadcast(drawn), "_id")
            .groupBy("_id", "_label").agg(F.min("_text").alias("_text")).orderBy("_id").collect())
    return fit_toxicity(*([r["_text"].encode() for r in rows if r["_label"] == k] for k in (1, 0)))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with ``score``: 0 to 1, toxic from 0.7.

    Whole texts are scored.  Null and empty texts have no evidence and score like
    clean ones; without a model all score 0.  An input column named like the score is replaced.
    """
    kept = documents.drop(score_col)
    if model is None:
        return kept.withColumn(score_col, F.lit(0.0))
    place, shared = kept.columns.index(text_col), kept.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = shared.value.compressors()
        for batch in batches:
            texts = batch.column(place).cast(pa.string()).cast(pa.binary())
            found = np.array([_evidence(t.as_py() or b"", shared.value, *pair) for t in texts], dtype=float).reshape(-1, 3)
            yield batch.append_column(score_col, pa.array(_score(found, shared.value)))

    return kept.mapInArrow(score, kept.withColumn(score_col, F.lit(0.0)).schema)

"""Near-duplicate documents: MinHash bands, odd sketches, then full shingle sets.

Documents are linked when the Jaccard similarity of their sets of distinct
five-word shingles reaches a threshold (0.85 by default):

1. Every text gives a MinHash signature.  Its samples are cut into bands, and
   folded into an odd sketch: a bitmap in which each sample flips one bit.
   Texts with equal shingle sets are one class from here on.
2. Classes that share no band with another class are done.  The bands are as long as
   the threshold allows: a pair at it shares none of them at most once in a million
   cases (24 bands of 5 samples at 0.85, 30 of 4 at 0.8).
3. The others are paired over their rarest shingles: two sets above the
   threshold must share one among the first ``n - ceil(t n) + 1`` of each, in
   any common order of shingles.  The rarest come first, so passages that
   thousands of documents share pair almost nothing.
4. A pair's similarity is first estimated from the bits in which its odd
   sketches differ; pairs that can't be near are dropped, the rest are confirmed
   on their full sets.
5. Pairs aren't formed within large groups: each shingle's documents are
   compared with its most typical one first, and after that only those that lie
   in different components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoforge.llm.tokens import NON_SPACE, find_words, mix64, text_chunks
from geoforge.operators.graph import linked_components
from geoforge.session import stored

WORDS = 5
SAMPLES = 120
SKETCH_BITS = 256
# Shares of the pairs at the threshold that may share no band, and that may differ in more sketch bits than allowed.
# The second leaves a wide margin, as the samples of real texts aren't quite independent.
BAND_MISSES, SKETCH_MISSES = 1e-6, 1e-13

_rng = np.random.default_rng(20240229)
_FLIP = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_TIMES = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)


def band_rows(similarity: float) -> int:
    """Samples per band: the most at which pairs of this similarity still meet in a band.

    Below a similarity of 0.11, single samples are the best there is, and more pairs are missed.
    """
    fitting = [n for n in range(1, SAMPLES + 1) if SAMPLES % n == 0 and (1 - similarity**n) ** (SAMPLES // n) <= BAND_MISSES]
    return max(fitting, default=1)


@lru_cache
def most_different_bits(similarity: float) -> int:
    """Sketch bits in which pairs of this similarity differ at most."""
    # Each sample that differs flips two bits; ``odd`` has the chances of each number of set bits after so many flips.
    odd, bits = np.eye(1, SKETCH_BITS + 1)[0], np.arange(SKETCH_BITS + 1)
    chances = np.zeros(SKETCH_BITS + 1)
    for differ in range(SAMPLES + 1):
        chances += math.comb(SAMPLES, differ) * (1 - similarity) ** differ * similarity ** (SAMPLES - differ) * odd
        for _ in range(2):
            up, down = odd * (SKETCH_BITS - bits) / SKETCH_BITS, odd * bits / SKETCH_BITS
            odd = np.append(0, up[:-1]) + np.append(down[1:], 0)
    more = np.cumsum(chances[::-1])[::-1] - chances
    return int(np.argmax(more <= SKETCH_MISSES))


def _signatures(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash samples, a row per text that has shingles."""
    x = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first), SAMPLES), dtype=np.uint32)
    for k in range(SAMPLES):
        out[:, k] = np.minimum.reduceat((x ^ _FLIP[k]) * _TIMES[k], first)
    return out


def _bands(samples: np.ndarray, rows: int) -> np.ndarray:
    parts = mix64(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    return mix64(parts.reshape(-1, SAMPLES // rows, rows).sum(axis=2, dtype=np.uint64)).view(np.int64)


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps of ``SKETCH_BITS`` bits as 64-bit words; sample k flips the bit that (k, value) hashes to."""
    at = mix64(samples.astype(np.uint64) + (np.arange(1, SAMPLES + 1, dtype=np.uint64) << np.uint64(40))) % np.uint64(SKETCH_BITS)
    flat = (at.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS).ravel()
    odd = np.bincount(flat, minlength=len(samples) * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(len(samples), SKETCH_BITS), axis=1).view(np.int64)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), pa.array(values)).cast(pa.list_(pa.int64()))


def _text_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of texts: (first row, end row, distinct shingles, their number per text, set keys of 16 bytes)."""
    for a, b, data, borders in text_chunks(texts):
        grams, first = find_words(data, borders, NON_SPACE).grams(WORDS)
        sets = [np.unique(grams[first[i] : first[i + 1]]) for i in range(b - a)]
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        shingles = np.concatenate(sets)
        keys = np.zeros((b - a, 2), dtype=np.uint64)
        full = np.flatnonzero(sizes)
        if len(full):
            begin = np.cumsum(sizes)[full] - sizes[full]
            keys[full, 0] = np.add.reduceat(mix64(shingles), begin)
            keys[full, 1] = np.add.reduceat(mix64(shingles ^ np.uint64(0x5851F42D4C957F2D)), begin)
        yield a, b, shingles, sizes, keys


def _keys(keys: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.array([k.tobytes() if n else None for k, n in zip(keys, sizes)], pa.binary())


def _sign(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Signs (id, text) rows, with bands of so many samples."""
    n_bands = SAMPLES // rows

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, shingles, sizes, keys in _text_sets(batch.column(1)):
                full = np.flatnonzero(sizes)
                bands, sketches = np.zeros((0, n_bands), np.int64), np.zeros((0, SKETCH_BITS // 64), np.int64)
                if len(full):
                    samples = _signatures(shingles, np.cumsum(sizes)[full] - sizes[full])
                    bands, sketches = _bands(samples, rows), _odd_sketches(samples)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes), _keys(keys, sizes),
                     _lists(bands.ravel(), (sizes > 0) * n_bands), _lists(sketches.ravel(), (sizes > 0) * (SKETCH_BITS // 64))],
                    ["id", "n", "key", "bands", "sketch"])

    return sign


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, shingles, sizes, keys in _text_sets(batch.column(0)):
            yield pa.RecordBatch.from_arrays([_keys(keys, sizes), _lists(shingles.view(np.int64), sizes)], ["key", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of set keys whose sets reach the similarity; the odd sketches are looked at first."""
    percent = round(similarity * 100)
    brief = sets.select("key", "n", "sketch")
    left, right = (brief.select(*[F.col(c).alias(f"{c}_{s}") for c in brief.columns]) for s in "ab")
    differ = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64))
    near = (pairs.join(left, F.col("a") == F.col("key_a")).join(right, F.col("b") == F.col("key_b"))
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).where(differ <= most_different_bits(similarity))
            .select("a", "b", "n_a", "n_b"))
    both = (near.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("set_b")), "b")
            .withColumn("common", F.size(F.array_intersect("set_a", "set_b"))))
    return both.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """``(shingle, key, typical, n, rest)``: the shingles over which a set can meet a partner, rarest first.

    Shingles of one set only come first in the order and pair nothing, so they
    are counted but not kept.  ``typical`` says how common a set's shingles are,
    ``rest`` how many of them come from this one on.
    """
    single = sets.select("key", "n", F.explode("shingles").alias("shingle"))
    shared = single.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    own = single.join(shared, "shingle").groupBy("key", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("common"), F.sum("sets").alias("sum"))
    length = F.col("n") - F.ceil(F.col("n") * F.lit(round(similarity * 100)) / 100) + 1
    places = F.greatest(F.lit(0), length - (F.col("n") - F.size("common"))).cast("int")
    return own.select("key", "n", (F.col("sum") / F.col("n")).alias("typical"), F.size("common").alias("size"),
                      F.posexplode(F.slice("common", 1, places)).alias("at", "rare")).select(
        F.col("rare.shingle").alias("shingle"), "key", "typical", "n", (F.col("size") - F.col("at")).alias("rest"))


def _reachable(similarity: float) -> Column:
    """Can sets a and b be near if this is the first shingle they share?  Near sets pass at the first that they do share."""
    percent = round(similarity * 100)
    return F.least("rest_a", "rest_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.85) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    document that bears it.  Null, empty and blank texts have no shingles and link
    with nothing; a text of fewer than five words is one shingle.  Repeated rows are
    equal documents.  A document without an id joins a group only as an equal copy
    and never names it; alone, it has no component and is kept.  Other columns are ignored.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    signed = stored(docs.mapInArrow(_sign(band_rows(similarity)), f"id {kind}, n bigint, key binary, bands array<bigint>, sketch array<bigint>"), "signatures")

    # Classes that share a band with another class, with their full sets.
    classes = signed.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    bands = signed.select("key", F.posexplode("bands").alias("band", "value"))
    met = bands.groupBy("band", "value").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    mates = stored(bands.join(met, ["band", "value"]).select("key").distinct().join(classes, "key").where("id is not null").select("key", "id"), "mates")
    # Stored on their own, the ids have a known size, and Spark chooses how to join them.
    wanted = stored(mates.select("id").distinct(), "wanted")
    brief = signed.groupBy("key").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    full = docs.join(wanted, "id").select("text").mapInArrow(_shingle_sets, "key binary, shingles array<bigint>")
    sets = stored(full.join(mates.select("key"), "key").groupBy("key").agg(F.first("shingles").alias("shingles")).join(brief, "key"), "sets")

    # First each shingle's most typical set against the others, then what still lies apart.
    rare = stored(_rare_shingles(sets, similarity), "rare")
    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        return rows.select("shingle", F.col("key").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("n", "rest", *more)])

    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    centre = rare.groupBy("shingle").agg(F.max(F.struct("typical", "key", "n", "rest")).alias("c")).select("shingle", "c.*")
    first = side(rare, "a").join(side(centre, "b"), "shingle").where("a <> b").where(_reachable(similarity)).select(*pair).distinct()
    links = stored(_confirmed(first, sets, similarity), "links")
    part = linked_components(links)
    placed = rare.join(part.withColumnRenamed("node", "key"), "key", "left").withColumn("part", F.coalesce("component", "key"))
    largest = (placed.groupBy("shingle", "part").agg(F.count("*").alias("n")).groupBy("shingle")
               .agg(F.max(F.struct("n", "part")).alias("most"), F.count("*").alias("parts")).where("parts > 1").select("shingle", F.col("most.part").alias("most")))
    apart = stored(placed.join(largest, "shingle").withColumn("main", F.col("part") == F.col("most")), "apart")
    rest = (side(apart.where("not main"), "a", "part").join(side(apart, "b", "part", "main"), "shingle")
            .where("part_a <> part_b and (main_b or a > b)").where(_reachable(similarity)).select(*pair).distinct())
    component = linked_components(links.union(_confirmed(rest, sets, similarity)))

    # Names of the groups: the smallest id of all their classes.
    grouped = classes.join(component.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    named = grouped.groupBy("component").agg(F.min("id").alias("component_id"), F.sum("copies").alias("members")).where("members > 1")
    named = grouped.join(named, "component").select("key", "component_id")
    return signed.select("id", "n", "key").join(named, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.85) -> DataFrame:
    """``documents`` with one document left of each near-duplicate group, the one with the smallest id.

    Repeated rows are left once.  An id that several texts share stays with all of
    them if one stays.  Documents without an id stay.
    """
    groups = near_duplicate_groups(documents, id_col, text_col, similarity).where(F.col(id_col).isNotNull())
    ids = groups.groupBy(id_col).agg(F.count_if("kept").alias("rows")).where("rows <> 1")
    # Few ids: stored, their size is known, and Spark need not shuffle the texts to drop them.
    ids = stored(ids, "dropped")
    repeated = documents.join(ids.where("rows > 1"), id_col, "left_semi").dropDuplicates([id_col, text_col])
    return documents.join(ids, id_col, "left_anti").unionByName(repeated)

"""Mixing sources to target weights, in exact quotas and with shards that all look alike.

Each source's documents form a stream in a random order fixed by a seed.  The
mix takes as many words of that stream as the source's target says, beginning
anew where the target exceeds the source, so quotas are met to the word and no
document is used twice more often than another of its source.  The part taken is cut into
blocks.  A splitting tree deals the blocks out to output shards: each node
halves its quotas by a multivariate hypergeometric draw, so a shard's sources are
distributed as if all blocks had been shuffled, though only counts are handled.
Within a shard, documents are placed at random.

All steps are DataFrame operations.  Sizes are summed by (source, slice of the
random order), so a source that holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoforge.operators.ordering import ordered_row_numbers
from geoforge.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
# Shards at least, and words in one at most.
SHARDS, SHARD_WORDS = 16, 1 << 26
BLOCKS_PER_SHARD = 64
SLICE_DOCUMENTS = 2_000
# Levels of the tree that run on one row before nodes are spread over tasks.
LEVELS_TOGETHER = 6


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the parts alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, documents, rank, target)`` of each source of ``sizes(source, size)``.

    Sources in code-point order, null last, get the weights in turn.  The targets add
    up to ``share`` times all words.  A target stops at ``max_repeats`` times its source's words, and
    what is left over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    ranked = ordered_row_numbers(sources.withColumn("missing", F.col("source").isNull()), [], ["missing", "source"], "rank").drop("missing")
    turn = F.lit([float(w) for w in weights])[(F.col("rank") - 1) % len(weights)]
    ranked = stored(ranked.withColumns({"weight": turn, "most": F.col("source_size") * float(max_repeats)}), "sources")
    # The common factor of the weights rises until no further source reaches its limit.
    factor, held = 0.0, -1
    while True:
        at_limit = F.col("most") <= factor * F.col("weight")
        row = ranked.agg(F.sum("source_size"), F.sum(F.when(at_limit, F.col("most"))), F.sum(F.when(~at_limit, F.col("weight"))), F.count_if(at_limit)).first()
        if row[3] == held or not row[2]:
            break
        held, factor = row[3], max(factor, (share * row[0] - (row[1] or 0.0)) / row[2])
    target = F.least(F.col("most"), F.lit(factor) * F.col("weight"))
    return ranked.withColumn("target", target).drop("weight", "most")


def deal_blocks(quotas: DataFrame, depth: int, seed: int = 0) -> DataFrame:
    """``(rank, block, shard)``: deal ``quotas(rank, blocks)`` out to ``2 ** depth`` shards.

    ``rank`` counts from 1.  Every shard gets the same number of blocks, or one
    more.  A node's row holds one number per source.
    """
    whole = F.transform(F.sort_array(F.collect_list(F.struct("rank", "blocks"))), lambda s: s["blocks"])
    nodes = quotas.groupBy().agg(whole.alias("quotas")).select(F.lit(1).cast("bigint").alias("node"), "quotas")

    def leave(urn: Column, _: Column) -> Column:
        # One block is drawn: it goes left with the chance that the places left there give it.
        goes = (_uniform(F.lit(seed), F.col("node"), urn["all"]) * urn["all"] < urn["left"]).cast("bigint")
        return F.struct((urn["left"] - goes).alias("left"), (urn["all"] - 1).alias("all"))

    def split(state: Column, quota: Column) -> Column:
        urn = F.aggregate(F.array_repeat(F.lit(0), quota.cast("int")), F.struct(state["left"].alias("left"), state["all"].alias("all")), leave)
        gone = F.array(state["left"] - urn["left"])
        return F.struct(urn["left"].alias("left"), urn["all"].alias("all"), F.concat(state["out"], gone).alias("out"))

    for level in range(depth):
        if level == LEVELS_TOGETHER:
            nodes = nodes.repartition("node")
        total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda a, q: a + q)
        start = F.struct(F.floor(total / 2).alias("left"), total.alias("all"), F.array().cast("array<bigint>").alias("out"))
        halves = nodes.withColumn("to_left", F.aggregate("quotas", start, split)["out"])
        to_right = F.zip_with("quotas", "to_left", lambda q, n: q - n)
        pair = F.array(F.struct((F.col("node") * 2).alias("node"), F.col("to_left").alias("quotas")), F.struct((F.col("node") * 2 + 1).alias("node"), to_right.alias("quotas")))
        nodes = halves.select(F.inline(pair))
    dealt = nodes.select((F.col("node") - (1 << depth)).alias("shard"), F.posexplode("quotas").alias("at", "n")).where("n > 0")
    before = F.sum("n").over(Window.partitionBy("at").orderBy("shard")) - F.col("n")
    return dealt.withColumn("before", before).select(
        (F.col("at") + 1).cast("bigint").alias("rank"), "shard", F.explode(F.sequence("before", F.col("before") + F.col("n") - 1)).alias("block"))


def mixing_plan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
                share: float = SHARE, max_repeats: int = MAX_REPEATS, shards: int = SHARDS, shard_words: int = SHARD_WORDS, seed: int = 0) -> DataFrame:
    """One row per document: id, ``digest``, ``source``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    ``copies`` lists the document's uses as (shard, place, words): where it goes, and how many
    of its words are taken, all but for the one document at which a source's quota
    ends.  A null text has no words; documents without words are never taken.  Null is a source of
    its own.  Repeated rows count as often as they occur.  The same rows and seed give the
    same mix on any partitioning.  Other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    # The word count decodes the whole text, so it is done once and kept.
    sizes = stored(documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text).alias("digest"),
                                    F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, max_repeats)
    targets = stored(targets.withColumn("quota", F.round("target").cast("bigint")), "targets")
    total = targets.agg(F.sum("quota")).first()[0] or 0
    # The number of shards is a power of two.
    depth = max(shards - 1, (max(1, total) - 1) // shard_words).bit_length()
    block = max(1, total // (BLOCKS_PER_SHARD << depth))
    dealt = deal_blocks(targets.select("rank", F.ceil(F.col("quota") / block).cast("bigint").alias("blocks")), depth, seed)

    # Where each document begins in its source's stream: words of earlier slices, then of earlier documents.
    draw = _uniform(F.lit(seed), "id", "digest")
    placed = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"]).withColumn("draw", draw)
    placed = placed.withColumn("slice", F.floor(F.col("draw") * F.ceil(F.col("documents") / SLICE_DOCUMENTS)))
    slices = placed.groupBy("rank", "slice").agg(F.sum("size").alias("words"))
    earlier = slices.select("rank", "slice", (F.sum("words").over(Window.partitionBy("rank").orderBy("slice")) - F.col("words")).alias("earlier"))
    order = Window.partitionBy("rank", "slice").orderBy("draw", "id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    begun = placed.withColumn("within", F.coalesce(F.sum("size").over(order), F.lit(0))).join(earlier, ["rank", "slice"])
    begun = begun.withColumn("start", F.col("earlier") + F.col("within"))

    uses = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda c: F.struct(
        c.alias("copy"), (F.col("start") + c * F.col("source_size")).alias("at"),
        F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - F.col("start") - c * F.col("source_size"))).alias("words")))
    begun = begun.withColumn("uses", F.filter(uses, lambda u: u["words"] > 0))
    keep = ["id", "digest", "source", "size", "source_size", "target"]
    places = [dealt.select("rank", F.col("block").alias(f"block_{k}"), F.col("shard").alias(f"shard_{k}")) for k in range(max_repeats)]
    out = begun
    for k, place in enumerate(places):
        out = out.withColumn(f"block_{k}", F.floor(F.get("uses", F.lit(k))["at"] / block)).join(place, ["rank", f"block_{k}"], "left")
    copies = F.array(*[F.struct(F.col(f"shard_{k}").alias("shard"), _uniform(F.lit(seed + 1), "id", "digest", F.lit(k)).alias("place"),
                                F.get("uses", F.lit(k))["words"].alias("words")) for k in range(max_repeats)])
    out = out.withColumn("copies", F.filter(copies, lambda c: c["words"].isNotNull()))
    taken = F.aggregate("copies", F.lit(0).cast("bigint"), lambda a, c: a + c["words"])
    return out.withColumn("taken", taken).select(F.col("id").alias(id_col), *keep[1:], "taken", "copies")


def mixed_corpus(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: a row per use of a document, with its columns and ``shard``, ``place`` and ``words``.

    Write it partitioned by ``shard`` and sorted by ``place``.  A text of which only some
    words are taken ends after them.  Rows that are equal in id, text and source each get their own uses;
    should they differ in another column, all show the smallest of these rows.
    """
    key = ["_id", "_source", "_digest"]
    plan = mixing_plan(documents, id_col, text_col, source_col, **options)
    plan = stored(plan.select(F.col(id_col).alias("_id"), F.col("source").alias("_source"), F.col("digest").alias("_digest"), F.col("size").alias("_size"), F.col("copies").alias("_copies")), "plan")
    repeated = stored(plan.groupBy(*key).count().where("count > 1").select(*key), "repeated")
    text = F.col(text_col).cast("string")
    own = F.struct(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), F.xxhash64(text).alias("_digest"))
    rows = documents.select(F.struct(*documents.columns).alias("_row"), own.alias("_key")).select("_row", "_key.*")

    def same(other: DataFrame) -> Column:
        return rows["_id"].eqNullSafe(other["_id"]) & rows["_source"].eqNullSafe(other["_source"]) & (rows["_digest"].eqNullSafe(other["_digest"]))

    one = rows.join(repeated, same(repeated), "left_semi").groupBy(*key).agg(F.min("_row").alias("_row"))
    rows = rows.join(repeated, same(repeated), "left_anti").unionByName(one)
    uses = plan.where("size(_copies) > 0").select(*key, "_size", F.explode("_copies").alias("_use"))
    rows = rows.join(uses, same(uses)).select("_row.*", "_size", "_use")
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    part = F.when(F.col("_use.words") < F.col("_size"), F.array_join(F.slice(words, 1, F.col("_use.words").cast("int")), " ")).otherwise(text)
    return rows.select(*[part.alias(c) if c == text_col else F.col(c) for c in documents.columns if c not in ("shard", "place", "words")],
                       "_use.shard", "_use.place", "_use.words")

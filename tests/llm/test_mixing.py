"""Mixing: exact quotas, limits, reruns, and shards that get equal numbers of blocks."""

import random
import re

import pytest

from geoforge.llm.mixing import deal_blocks, mixed_corpus, mixing_plan


def rows():
    rnd = random.Random(4)
    sizes = {"a": 40, "b": 3, "Ω": 12, None: 7, "empty": 0}
    out = [(i, " ".join("w" * rnd.randrange(1, 5) for _ in range(rnd.randrange(0, 60))), s)
           for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return out + [(900, None, "empty"), (901, "", "empty"), (None, "no id here", "a"), (3, out[3][1], "a")]


def expected_targets(data):
    sizes = {}
    for _, text, source in data:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped, total = set(), 1.5 * sum(sizes.values())
    while True:
        left = total - sum(2 * sizes[s] for s in capped)
        share = {s: 2 * sizes[s] if s in capped else left * weight[s] / sum(weight[x] for x in order if x not in capped) for s in order}
        over = {s for s in order if s not in capped and share[s] > 2 * sizes[s]}
        if not over:
            return sizes, share
        capped |= over


def test_quotas_are_met_and_reruns_agree(spark):
    data = rows()
    df = spark.createDataFrame(data, "doc_id bigint, text string, source string")
    got = mixing_plan(df.repartition(5), shard_words=64).collect()
    sizes, targets = expected_targets(data)
    assert len(got) == len(data)
    for source, target in targets.items():
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]}
        assert all(r.target == pytest.approx(target) for r in mine)
        assert abs(sum(r.taken for r in mine) - target) <= 0.5
    assert all(r.taken <= 2 * r.size for r in got)
    again = mixing_plan(df.repartition(2), shard_words=64).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_corpus_has_the_planned_words(spark):
    data = [r for r in rows() if r[0] is not None][:-1]
    df = spark.createDataFrame([(*r, "s", 1) for r in data], "doc_id bigint, text string, source string, shard string, size int")
    plan = {r.doc_id: r.taken for r in mixing_plan(df, shard_words=256).collect()}
    words = {}
    for r in mixed_corpus(df, shard_words=256).collect():
        assert len(r.text.split()) == r.words
        words[r.doc_id] = words.get(r.doc_id, 0) + r.words
    assert words == {i: n for i, n in plan.items() if n}


def test_equal_rows_each_get_their_uses(spark):
    # The same row five times in one source and twice in another, next to others; "b" is taken in part only.
    data = [(1, "one two three four five six seven", "a")] * 5 + [(1, "one two three four five six seven", "b")] * 2 + [(i, "x " * 30, "b") for i in range(5, 15)]
    df = spark.createDataFrame(data, "doc_id bigint, text string, source string")
    planned, got = {}, {}
    for r in mixing_plan(df, weights=(5, 1)).collect():
        planned[r.source] = planned.get(r.source, 0) + r.taken
    for r in mixed_corpus(df, weights=(5, 1)).collect():
        assert len(r.text.split()) == r.words
        got[r.source] = got.get(r.source, 0) + r.words
    assert got == planned and planned["a"] == 70 and 0 < planned["b"] < 628


def test_small_mixes_fill_several_shards(spark):
    df = spark.createDataFrame([(i, "w " * 40, "ab"[i % 2]) for i in range(600)], "doc_id bigint, text string, source string")
    words = {}
    for r in mixed_corpus(df).collect():
        words[r.shard] = words.get(r.shard, 0) + r.words
    assert len(words) == 16 and max(words.values()) < 1.5 * min(words.values())


def test_blocks_are_dealt_once_and_evenly(spark):
    quotas = {1: 100, 2: 1, 3: 0, 4: 27}
    got = deal_blocks(spark.createDataFrame(list(quotas.items()), "rank bigint, blocks bigint"), 3, seed=2).collect()
    assert sorted((r.rank, r.block) for r in got) == [(k, b) for k, n in quotas.items() for b in range(n)]
    per = [sum(r.shard == s for r in got) for s in range(8)]
    assert sum(per) == 128 and set(per) == {16}
    # A source of 100 blocks in 128 has about 12.5 of a shard's 16.
    assert all(7 <= sum(r.shard == s and r.rank == 1 for r in got) <= 16 for s in range(8))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixing_plan(empty).count() == 0
    assert mixed_corpus(empty).count() == 0

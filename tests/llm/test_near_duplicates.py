"""Near-duplicate groups against set arithmetic over every pair of texts."""

import random
import re

import pytest

from corpus_pipeline import drop_copies
from geoforge.llm.near_duplicates import band_rows, drop_near_duplicates, most_different_bits, near_duplicate_groups


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def expected(rows, percent=85):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), low[group[i]], rows[i][0] == low[group[i]]) for i in range(len(rows)))


def made_up_texts():
    """Invented word lists: copies of copies with few and many changed words, and shared passages."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abdeiklmnorstué") for _ in range(rnd.randrange(2, 8)))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rnd.randrange(20, 300))]
        texts.append(" ".join(base))
        for _ in range(rnd.randrange(1, 14)):
            copy = list(base)
            for _ in range(int(rnd.random() * 0.05 * len(base)) + rnd.randrange(2)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            base = copy if rnd.random() < 0.3 else base
    passage = " ".join(word() for _ in range(60))
    texts += [passage + " " + " ".join(word() for _ in range(30)) for _ in range(25)]
    texts += [texts[0].upper(), texts[3] + "\n\t ", "one two three four", "ONE two  three\nfour", "one two three", "", " \n", "five"]
    rnd.shuffle(texts)
    return texts


def test_groups_match_all_pairs(spark):
    rows = [(i * 3 + 1, t) for i, t in enumerate(made_up_texts())]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, key string, n int").repartition(3)
    assert sorted(map(tuple, near_duplicate_groups(df).collect())) == expected(rows)


@pytest.mark.parametrize("similarity", [0.8, 0.5])
def test_lower_thresholds_match_all_pairs(spark, similarity):
    rows = list(enumerate(made_up_texts()))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), similarity=similarity).collect()
    assert sorted(map(tuple, got)) == expected(rows, round(100 * similarity))


def test_bands_and_sketch_limit_follow_the_similarity():
    assert [band_rows(s) for s in (0.5, 0.8, 0.85)] == [2, 4, 5]
    assert most_different_bits(0.5) > most_different_bits(0.8) > most_different_bits(0.85) > most_different_bits(1.0) == 0


def test_corpus_stage_drops_copies_from_four_fifths(spark):
    # Made-up words; one changed word of 50 leaves 41 of 51 shingles common, a similarity of 0.804.
    words = [f"w{i}" for i in range(50)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:20], "other", *words[21:]])), (3, "something else")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in drop_copies(spark, docs, "").collect()) == [1, 3]


def test_nulls_repeats_and_long_text(spark):
    long = " ".join(str(i) for i in range(300_000))
    rows = [(1, None), (2, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "x y"), (5, long), (4, long)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        (1, 0, 1, True), (2, 2, 2, True), (2, 2, 2, True), (None, 2, 2, False), (None, 1, None, True),
        (5, 299_996, 4, False), (4, 299_996, 4, True)], key=repr)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_one_document_of_each_group_is_left(spark):
    rows = [(i, t, "s") for i, t in enumerate(made_up_texts())]
    rows += [rows[7], (None, "no id", "s"), (None, "no id", "s")]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    kept = {i for i, _, _, k in expected([r[:2] for r in rows if r[0] is not None]) if k}
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == sorted(kept)
    assert sum(r.doc_id is None for r in left) == 2

"""Contamination against a search for every window in every text."""

import random
import re

import pytest

from geoforge.llm.decontamination import find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, t in items:
            v = words(t)
            n = min(10, len(v))
            windows = {tuple(v[k : k + n]) for k in range(len(v) - n + 1)} if n else set()
            for k in range(len(w) - n + 1) if n else ():
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= {str(item)} if item is not None else set()
        out.append((i, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


def made_up():
    """Invented items and documents that quote them whole, in part and with other punctuation."""
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice("abdelorsté1") for _ in range(rnd.randrange(2, 7)))
    items = [(i, " ".join(word() for _ in range(rnd.randrange(11, 40)))) for i in range(8)]
    items += [(8, "Only four words, here"), (9, None), (10, "..."), (None, " ".join(word() for _ in range(12))), (3, "again: " + items[3][1])]
    docs = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(rnd.randrange(0, 30))) for _ in range(3)]
        if i % 3 == 0:
            quoted = (items[i % 13][1] or "").split()
            start = rnd.randrange(0, 3)
            parts.insert(1, ", ".join(quoted[start : start + rnd.randrange(8, 40)]).upper().replace("É", "é"))
        docs.append((i, "\n".join(parts)))
    return docs + [(60, None), (61, ""), (None, items[0][1]), (0, docs[0][1]), (62, "x ONLY four/words here y")], items


@pytest.mark.parametrize("at_once", [200_000, 40])
def test_hits_match_a_search_for_every_window(spark, at_once):
    docs, items = made_up()
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id bigint, text string, items string")
    b = spark.createDataFrame(items, "item_id bigint, text string")
    got = find_contamination(d, b, at_once=at_once).collect()
    rows = [(r.doc_id, r.n_words, sum(r.hits[1::2]) - sum(r.hits[::2]), r["items"]) for r in got]
    assert sorted(rows, key=repr) == expected(docs, items)


def test_cleaned_documents_have_no_hits_and_clean_ones_stay(spark):
    docs, items = made_up()
    d = spark.createDataFrame([("x", *r) for r in docs], "hits string, doc_id bigint, text string")
    b = spark.createDataFrame(items, "item_id bigint, text string")
    left = remove_contamination(d, b).collect()
    assert all(r[2] == 0 for r in expected([(r.doc_id, r.text) for r in left], items))
    clean = [(i, t) for (i, t) in docs if not expected([(i, t)], items)[0][2]]
    assert set(clean) <= {(r.doc_id, r.text) for r in left}
    assert len(left) == len(docs) - 1  # one document was nothing but an item


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert find_contamination(none, items).count() == 0
    assert find_contamination(some, items).collect()[0].n_words == 2
    assert remove_contamination(some, items).collect() == some.collect()

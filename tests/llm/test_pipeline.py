"""The whole pipeline on a small made-up corpus with every kind of odd row."""

import random

import corpus_pipeline

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string"


def sentence(rnd, n=30):
    return " ".join("".join(rnd.choice("abcdeghilmnorstu") for _ in range(rnd.randrange(3, 8))) for _ in range(n))


def write(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, DOC_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_work_on_what_the_ones_before_left(spark, scratch):
    rnd = random.Random(1)
    texts = [sentence(rnd) for _ in range(120)]
    # "grumbold" stands for an insult, and the credentials are invented.
    toxic = [f"{sentence(rnd, 8)} grumbold {sentence(rnd, 3)} grumbold {sentence(rnd, 5)} grumbold" for _ in range(60)]
    item = sentence(rnd, 12)
    docs = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)] + [(200 + i, t, "en", "a") for i, t in enumerate(toxic)]
    docs += [(300, texts[5] + " once more", "en", "b"), (301, f"{texts[6][::-1]} {item}", "en", "a"), (302, f"{texts[7][::-1]} token = 'c0ffee99c0ffee99'", "en", "a"),
             (303, None, None, None), (304, "", "en", "a"), (None, sentence(rnd), "en", None), (3, texts[3], "en", "b")]
    write(spark, scratch, [(*d, len(d[1] or ""), "x") for d in docs], [(i, 1, 0) for i in range(120)] + [(200 + i, 0, 1) for i in range(60)], [(1, item), (2, None)])
    mix = corpus_pipeline.run(spark, scratch).collect()
    left = {r.doc_id: r.text for r in mix}
    assert all(len(r.text.split()) == r.words > 0 for r in mix)
    assert not any("grumbold" in t or item in t or "c0ffee" in t for t in left.values())
    # Clean documents stay, of copies only the first; documents without words have nothing to give.
    mixed = {*range(120), 301, 302, None}
    assert left.keys() <= mixed and len(left) > 0.7 * len(mixed)


def test_empty_tables(spark, scratch):
    write(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0

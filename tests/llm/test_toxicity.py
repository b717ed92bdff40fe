"""Toxicity: held-out accuracy on the labelled tables, and odd rows."""

import pytest
from pyspark.sql import functions as F

from geoforge.llm.toxicity import fit_toxicity, score_toxicity, train_toxicity


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(docs, labels.where(~held))
    rows = score_toxicity(docs.join(labels.where(held), "doc_id"), model).select("toxic", F.col("score") >= 0.7).collect()
    hit = sum(bool(y and p) for y, p in rows)
    assert hit >= 0.9 * sum(y for y, _ in rows)
    assert hit >= 0.95 * sum(p for _, p in rows)


def test_odd_rows(spark):
    # Made-up sentences: "grumbold" stands for an insult.
    clean = [f"the river runs by house number {i} and the old mill" for i in range(60)]
    toxic = [f"the river runs by house number {i} grumbold {i + 1} and the old mill" for i in range(40)]
    model = fit_toxicity([t.encode() for t in toxic], [t.encode() for t in clean])
    rows = [(1, None, 5.0), (2, "", 5.0), (3, " \n", 5.0), (4, "You GRUMBOLD, go away from the old mill", None), (4, clean[0], 1.0),
            (None, "word " * 200_000 + "grumbold", 1.0)]
    got = score_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, score double"), model).collect()
    assert [r.score >= 0.7 for r in got] == [False, False, False, True, False, True]
    assert all(0 <= r.score <= 1 for r in got) and got[0].text is None


def test_chance_hits_of_long_texts(spark):
    # Made-up sentences: "grumbold" stands for an insult that long harmless texts mention now and then.
    def long(n):
        return " ".join(f"{'the mill by the old river ' * 400}grumbold {n + i}" for i in range(5))

    clean = [f"the river runs by house number {i} and the old mill" for i in range(200)] + [long(0), long(10)]
    toxic = [f"house number {i} grumbold {i + 1} and the old grumbold {i + 2} mill by grumbold {i + 3} river" for i in range(60)]
    rows = [(i, t, int(i >= len(clean))) for i, t in enumerate(clean + toxic)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, long(500)), (2, toxic[0].replace("house", "mill"))], "doc_id bigint, text string")
    assert [r.score >= 0.7 for r in score_toxicity(new, model).collect()] == [False, True]


@pytest.mark.parametrize("toxic, ordinary", [([], [b"a b"]), ([b"a b"], []), ([b"a b"], [b"a b"])])
def test_nothing_to_learn(spark, toxic, ordinary):
    model = fit_toxicity(toxic, ordinary)
    assert model is None
    assert score_toxicity(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), model).first().score == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert train_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int")) is None
    assert score_toxicity(docs, fit_toxicity([b"bad thing %d" % i for i in range(40)], [b"good %d" % i for i in range(40)])).count() == 0

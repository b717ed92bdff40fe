"""Quality: held-out accuracy on the labelled tables, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from geoforge.llm.quality import THRESHOLD, fit_quality, score_quality, train_quality


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = train_quality(docs, labels.where(~held))
    rows = score_quality(docs.join(labels.where(held), "doc_id"), weights).select("quality", F.col("score") >= THRESHOLD).collect()
    good = [p for y, p in rows if y]
    bad = [p for y, p in rows if not y]
    assert np.mean(good) >= 0.98 and np.mean(bad) <= 0.1


def test_risk_separates_unmarked_bad_texts():
    rng = np.random.default_rng(1)
    good = np.c_[rng.normal(1, 0.5, (400, 2)), np.ones(400)]
    mixed = np.r_[np.c_[rng.normal(1, 0.5, (700, 2)), np.ones(700)], np.c_[rng.normal(-1, 0.5, (300, 2)), np.ones(300)]]
    right = (mixed @ fit_quality(good, mixed, 0.7) > 0) == (np.arange(1000) < 700)
    assert right.mean() > 0.95


def test_odd_rows(spark):
    rows = [(i, f"Plain words, number {i}.", 0.1) for i in range(50)] + [(i, "A## B$$ C%% " * 9, None) for i in range(50, 60)]
    rows += [(60, None, 1.0), (61, "", 1.0), (None, "x" * 300_000, 1.0), (3, rows[3][1], 0.1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, 1) for i in range(40)] + [(i, 0) for i in range(50, 58)] + [(58, None), (None, 1)], "doc_id bigint, quality int")
    got = score_quality(docs, train_quality(docs, labels)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all((r.score > 0.5) == (r.doc_id < 50) for r in got if r.doc_id is not None and r.doc_id < 60)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert train_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int")) is None
    assert score_quality(docs, None).count() == 0

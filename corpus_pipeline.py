"""From raw documents to a training mix, stage by stage.

Every stage takes (session, documents, folder of the tables) and returns
the documents it leaves; each result is written before the next stage reads it.
The last stage returns the mix: a row per use of a document, with its output shard and
place.

Null and empty texts pass all filters, but aren't mixed, as they have no words to take.
Of equal rows with words, one stays.  Columns that the stages don't
know are carried along; ``shard``, ``place`` and ``words`` are replaced in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoforge.llm.decontamination import remove_contamination
from geoforge.llm.mixing import mixed_corpus
from geoforge.llm.near_duplicates import drop_near_duplicates
from geoforge.llm.secret_scan import redact_secrets, train_secret_formats
from geoforge.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from geoforge.session import stored


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels, doesn't reject."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < THRESHOLD).drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which share four fifths of their shingles or more."""
    return drop_near_duplicates(docs, similarity=0.8)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return _with_length(remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with credentials replaced."""
    return _with_length(redact_secrets(docs, train_secret_formats(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources by weight, dealt out to shards."""
    return mixed_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("benchmark_decontamination", remove_benchmarks),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

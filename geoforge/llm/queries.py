"""The corpus operators applied to whole tables; each function takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoforge.llm.decontamination import find_contamination
from geoforge.llm.embedding_duplicates import embedding_groups
from geoforge.llm.fill_in_middle import fill_in_middle, restored_text
from geoforge.llm.licence_scan import find_licences, train_licences
from geoforge.llm.mixing import mixing_plan
from geoforge.llm.near_duplicates import near_duplicate_groups
from geoforge.llm.quality import THRESHOLD as GOOD
from geoforge.llm.quality import score_quality, train_quality
from geoforge.llm.secret_scan import KINDS, find_secrets, train_secret_formats
from geoforge.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from geoforge.llm.url_filter import filter_urls
from geoforge.llm.warc import index_archives, read_records, write_archives
from geoforge.session import work_dir

# Hosts with beginnings of paths, and what holds for them and their subdomains.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _held_out(folds: int, fold: int):
    """Is a document in the fold that training leaves out?"""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing_plan(_table(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that occur in benchmark windows, and the items they come from."""
    found = find_contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    signed = F.aggregate(F.transform("hits", lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return found.select("doc_id", "n_words", signed.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256")).withColumn("contaminated", F.col("n_hit") > 0)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = _table(spark, base, "documents").select("doc_id", "text"), _table(spark, base, "labels")
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~_held_out(3, 1))))
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(_table(spark, base, "documents"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: counts by fixed pattern, and all spans."""
    docs = _table(spark, base, "documents")
    found = find_secrets(docs, train_secret_formats(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined(of(*KINDS[:3])), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = _table(spark, base, "documents").select("doc_id", "text"), _table(spark, base, "labels")
    scored = score_quality(docs, train_quality(docs.where(~_held_out(5, 0)), labels.where(~_held_out(5, 0))))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether the URL of every page is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(_table(spark, base, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates of every embedding, and whether it is the one to keep."""
    return embedding_groups(_table(spark, base, "embeddings"))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence statements in every document, by line."""
    docs = _table(spark, base, "documents")
    return find_licences(docs, train_licences(docs))


def documents_with_middles_last(spark: SparkSession, base: str) -> DataFrame:
    """Where every document is cut and how its parts are ordered, with digests of the output and of the text rebuilt from it."""
    done = fill_in_middle(_table(spark, base, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to web archives and read back from them: size and digest of each payload, and where it is held."""
    pages = _table(spark, base, "pages")
    index = index_archives(write_archives(pages, work_dir(spark, "archives")))
    found = read_records(index.where(F.col("record_type").isin("response", "revisit")))
    page_id = pages.schema["page_id"].dataType
    return found.select(F.col("id").cast(page_id).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(page_id).alias("refers_to"))

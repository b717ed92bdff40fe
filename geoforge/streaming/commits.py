"""An append-only output table written by micro-batches, safe to replay.

Each micro-batch writes its rows to a fresh attempt folder and only then
appends ``(epoch, path)`` to a commit log.  Readers read the first committed
attempt of every epoch, so an epoch replayed after a restart is counted
once, an attempt cut off mid-write is never seen, and no earlier file is
ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoforge.sources.tables import read_parquet_if_exists


def commit_batch(df: DataFrame, out_dir: str, epoch: int) -> None:
    spark = df.sparkSession
    path = f"{out_dir}/epochs/epoch={epoch}/attempt={uuid.uuid4().hex}"
    df.withColumn("_epoch", F.lit(epoch).cast("bigint")).write.parquet(path)
    spark.createDataFrame([(epoch, path)], "epoch bigint, path string").write.mode("append").parquet(f"{out_dir}/_commits")


def committed_paths(spark: SparkSession, out_dir: str, before_epoch: int | None = None) -> list[tuple[int, str]]:
    log = read_parquet_if_exists(spark, f"{out_dir}/_commits")
    if log is None:
        return []
    if before_epoch is not None:
        log = log.filter(F.col("epoch") < before_epoch)
    rows = log.groupBy("epoch").agg(F.min("path").alias("path")).collect()
    return sorted((r["epoch"], r["path"]) for r in rows)


def read_committed(spark: SparkSession, out_dir: str, schema: str, before_epoch: int | None = None,
                   with_epoch: bool = False) -> DataFrame:
    """The committed attempts (optionally only epochs before ``before_epoch``), in one read."""
    paths = [path for _, path in committed_paths(spark, out_dir, before_epoch)]
    schema = f"{schema}, _epoch bigint"
    out = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return out if with_epoch else out.drop("_epoch")

"""Parquet tables of the address domain, read by name from a base folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ADDRESS_FIELDS = ["username", "address", "address2", "city", "state", "zip", "country"]
POOL_ADDRESS_FIELDS = ADDRESS_FIELDS[1:]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; columns are pruned later by Catalyst."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_parquet_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a parquet folder, or return None when the path does not exist (yet)."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc.getCondition() or "") or "Path does not exist" in str(exc):
            return None
        raise


def address_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "address_lines")


def gazetteer(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "gazetteer")


def provider_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "provider_log")


def provider_replies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "provider_replies")


def members(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "members")


def address_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "address_changes")


def name_pool(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "name_pool")


def address_pool(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "address_pool")


def spread(df: DataFrame, key: str | None) -> DataFrame:
    """Hash-partition ``df`` on ``key`` when it has fewer partitions than the cluster has cores.

    Per-row parsing is the costly part of most jobs; a table stored as a few
    large row groups is read as a few tasks, which would leave most cores
    idle.  Inputs that are already split finely enough are left untouched,
    so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key) if key and key in df.columns else df.repartition(cores)

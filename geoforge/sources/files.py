"""Reading headerless text files: address uploads and the two pools.

Lines are read with ``spark.read.text`` (never a CSV reader with inferred
types), so every field stays text.  File order is recovered from each
line's file, its split's start offset and its position within the split;
positions are made dense with ``ordered_row_numbers``, which numbers rows
without sending a large file to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoforge.operators.ordering import ordered_row_numbers
from geoforge.session import ensure_checkpoint_dir
from geoforge.sources.records import join_quoted_lines


def _placed_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    ensure_checkpoint_dir(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").text(paths)
    placed = raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # The ids above depend on task layout; checkpointing fixes them once.
    return placed.checkpoint()


def read_address_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Upload lines shaped like the ``address_lines`` table.

    line_no is the 1-based line number within its file and line_id a dense
    id in (file, line) order; exported_at is the file's modification time and
    received_at the time of reading.  A trailing CR stays part of the line,
    as the parsing operators expect.
    """
    return _numbered(_placed_lines(spark, paths))


def read_address_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Like ``read_address_lines``, but a record whose quoted fields hold line breaks is one row.

    line_no then counts records.  See ``join_quoted_lines`` for quotes that are never closed.
    """
    return _numbered(join_quoted_lines(_placed_lines(spark, paths)))


def _numbered(placed: DataFrame) -> DataFrame:
    numbered = ordered_row_numbers(placed, ["source"], ["_block", "_mid"], "line_no")
    ids = ordered_row_numbers(numbered, [], ["source", "line_no"], "_id")
    return ids.select(
        (F.col("_id") - 1).alias("line_id"), "source", "line_no", "exported_at",
        F.current_timestamp().alias("received_at"), "line",
    )


def read_name_pool(spark: SparkSession, path: str) -> DataFrame:
    """A name pool file as (pos, name), pos 0-based in file order; every line is kept."""
    lines = read_address_lines(spark, path)
    return lines.select(F.col("line_id").alias("pos"), F.col("line").alias("name"))


def read_address_pool(spark: SparkSession, path: str) -> DataFrame:
    """An address pool file as (pos, line), pos 0-based in file order; every line is kept."""
    lines = read_address_lines(spark, path)
    return lines.select(F.col("line_id").alias("pos"), "line")

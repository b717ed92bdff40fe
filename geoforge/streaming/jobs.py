"""Structured Streaming jobs over arriving uploads, changes and provider calls.

Each function takes a streaming DataFrame, an output folder and a checkpoint
folder, and returns the started query.  Outputs are commit-logged tables
(``geoforge.streaming.commits``); the ``read_*`` functions give their
current contents.  Restarting a query from its checkpoint resumes after the
last completed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoforge.functions.dates import hours_between
from geoforge.functions.text import is_blank
from geoforge.operators import lookup
from geoforge.operators.gazetteer import stored_lookup_points
from geoforge.operators.members import CHANGE_FIELDS, normalized_op
from geoforge.streaming.commits import commit_batch, read_committed


def _start(df: DataFrame, fn, checkpoint: str, mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    return w.trigger(**(trigger or {"availableNow": True})).start()


# Geocode arriving uploads, once per file line ------------------------------------------

GEOCODED_SCHEMA = lookup.geocoded_schema()


def geocode_upload_stream(lines: DataFrame, gaz: DataFrame, out_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Geocode each (source, line_no) once, from its first arrival (smallest line_id).

    Blank lines are dropped.  Each micro-batch keeps the smallest line_id of
    every file line that no earlier micro-batch has committed, so a re-sent file
    adds nothing; the output itself is the memory, and no stream state grows.
    The gazetteer is keyed once, when the query starts.
    """
    points = stored_lookup_points(gaz)
    columns = ["line_id", *[c for c in lines.columns if c != "line_id"]]

    def handle(batch: DataFrame, epoch: int) -> None:
        done = read_committed(batch.sparkSession, out_dir, GEOCODED_SCHEMA, before_epoch=epoch)
        first = batch.groupBy("source", "line_no").agg(F.min(F.struct(*columns)).alias("_first")).select("_first.*")
        new = first.join(done.select("source", "line_no"), ["source", "line_no"], "left_anti")
        commit_batch(lookup.geocode_table(new.select(*lines.columns), points), out_dir, epoch)

    return _start(lines.filter(~is_blank(F.col("line"))), handle, checkpoint, trigger=trigger)


def read_geocoded_uploads(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_committed(spark, out_dir, GEOCODED_SCHEMA)


# Hourly upload volume ----------------------------------------------------------------

VOLUME_SCHEMA = "window_start timestamp, lines bigint"


def upload_volume_stream(lines: DataFrame, out_dir: str, checkpoint: str, max_delay_hours: float = 24.0,
                         trigger: dict | None = None) -> StreamingQuery:
    """Lines per hour of export time, leaving out lines that arrived over a day late.

    A line counts when it arrived at most ``max_delay_hours`` after export;
    the watermark on exported_at lets each hour's state go once the stream
    has moved a day past it.  Updated hours are committed every micro-batch.
    """
    on_time = lines.filter(hours_between(F.col("received_at"), F.col("exported_at")) <= max_delay_hours)
    counts = (
        on_time.withWatermark("exported_at", f"{int(max_delay_hours * 60)} minutes")
        .groupBy(F.window("exported_at", "1 hour"))
        .agg(F.count("*").alias("lines"))
        .select(F.col("window.start").alias("window_start"), "lines")
    )
    return _start(counts, lambda b, e: commit_batch(b, out_dir, e), checkpoint, "update", trigger)


def read_upload_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every hour (later micro-batches carry running totals)."""
    log = read_committed(spark, out_dir, VOLUME_SCHEMA, with_epoch=True)
    return log.groupBy("window_start").agg(F.max_by("lines", "_epoch").alias("lines"))


# Address changes --------------------------------------------------------------------

CHANGE_SCHEMA = ("member_id bigint, changed_at timestamp, change_id bigint, op string, "
                 + ", ".join(f"{c} string" for c in CHANGE_FIELDS))


def address_change_stream(changes: DataFrame, members: DataFrame, out_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep, per member, the change with the latest (changed_at, change_id), deletes included.

    The state store holds one row per member (the running maximum), so a late
    older change never overwrites a newer one and a repeated change applies
    once.  Every micro-batch commits the members whose winner changed.
    """
    known = changes.withColumn("op", normalized_op(F.col("op"))).filter(F.col("op").isin("upsert", "delete"))
    known = known.join(members.select("member_id"), "member_id", "left_semi")
    winners = known.groupBy("member_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", *CHANGE_FIELDS)).alias("_w")
    ).select("member_id", "_w.*")
    return _start(winners, lambda b, e: commit_batch(b, out_dir, e), checkpoint, "update", trigger)


def read_current_addresses(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-address table: latest winner per member, members whose winner is a delete left out."""
    log = read_committed(spark, out_dir, CHANGE_SCHEMA)
    w = log.groupBy("member_id").agg(F.max(F.struct("changed_at", "change_id", "op", *CHANGE_FIELDS)).alias("_w"))
    cur = w.select("member_id", "_w.*").filter(F.col("op") == "upsert")
    return cur.select("member_id", *CHANGE_FIELDS, "change_id", "changed_at")


# Provider error alerts ----------------------------------------------------------------

ERROR_SCHEMA = "window_start timestamp, calls bigint, failed bigint"


def provider_error_stream(calls: DataFrame, out_dir: str, checkpoint: str, watermark: str = "6 hours",
                          trigger: dict | None = None) -> StreamingQuery:
    """Calls and failed calls per five-minute window of request time, each call_id once.

    Copies of a call share call_id and requested_at, so deduplicating on both
    under the watermark bounds the dedup state too.
    """
    failed = ~F.col("status").isin("OK", "ZERO_RESULTS")
    counts = (
        calls.withWatermark("requested_at", watermark)
        .dropDuplicates(["call_id", "requested_at"])
        .groupBy(F.window("requested_at", "5 minutes"))
        .agg(F.count("*").alias("calls"), F.count(F.when(failed, 1)).alias("failed"))
        .select(F.col("window.start").alias("window_start"), "calls", "failed")
    )
    return _start(counts, lambda b, e: commit_batch(b, out_dir, e), checkpoint, "update", trigger)


def read_provider_alerts(spark: SparkSession, out_dir: str, min_calls: int = 20, max_rate: float = 0.2) -> DataFrame:
    """Windows with at least ``min_calls`` calls of which more than ``max_rate`` failed."""
    log = read_committed(spark, out_dir, ERROR_SCHEMA, with_epoch=True)
    last = log.groupBy("window_start").agg(
        F.max_by("calls", "_epoch").alias("calls"), F.max_by("failed", "_epoch").alias("failed")
    )
    return last.filter(F.col("calls") >= min_calls).withColumn("rate", F.col("failed") / F.col("calls")).filter(
        F.col("rate") > max_rate
    )

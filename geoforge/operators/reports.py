"""Operational reports over geocoded uploads, in one grouped pass each.

Every report is a grouped aggregation, so it aggregates partially in each
task before the shuffle: a file or an address holding a large share of the
lines adds one row per task to the exchange, not its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoforge.functions.dates import hours_between, utc_date
from geoforge.functions.text import is_blank
from geoforge.operators.lookup import geocode_lines


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def match_rate_by_source(lines: DataFrame, gaz: DataFrame) -> DataFrame:
    """Per source: non-blank lines, ok / not_found / malformed counts and the ok rate."""
    g = geocode_lines(lines, gaz, ["line_id", "source"])
    s = F.col("status")
    return g.groupBy("source").agg(
        F.count("*").alias("lines"), _count_if(s == "ok").alias("ok"),
        _count_if(s == "not_found").alias("not_found"), _count_if(s == "malformed").alias("malformed"),
    ).withColumn("ok_rate", F.col("ok") / F.col("lines"))


def coverage_by_state(lines: DataFrame, gaz: DataFrame) -> DataFrame:
    """Per normalised state of well-formed lines: lines, ok, matched by ZIP / by town, ok rate."""
    g = geocode_lines(lines, gaz, ["line_id"]).filter(F.col("n_fields") >= 7)
    m = F.col("matched_by")
    return g.groupBy("k_state").agg(
        F.count("*").alias("lines"), _count_if(F.col("status") == "ok").alias("ok"),
        _count_if(m == "zip").alias("by_zip"), _count_if(m == "city").alias("by_city"),
    ).withColumn("ok_rate", F.col("ok") / F.col("lines"))


def top_unresolved_addresses(lines: DataFrame, gaz: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most frequent normalised addresses that found no match.

    Groups are counted with partial aggregation; the ranking window then runs
    over the grouped rows only, ordered by count and the keys in binary order.
    """
    g = geocode_lines(lines, gaz, ["line_id"]).filter(F.col("status") == "not_found")
    keys = ["k_address", "k_zip", "k_city", "k_state"]
    counts = g.groupBy(*keys).agg(F.count("*").alias("lines"))
    binary = [F.col(k).cast("binary") for k in keys]
    ranked = counts.orderBy(F.col("lines").desc(), *binary).limit(top)
    w = Window.orderBy(F.col("lines").desc(), *binary)
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), *keys, "lines")


def density_grid(lines: DataFrame, gaz: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Geocoded lines and distinct usernames per grid cell of ``cell_deg`` degrees."""
    g = geocode_lines(lines, gaz, ["line_id"]).filter(F.col("status") == "ok")
    scale = round(1 / cell_deg)
    cell_lat = (F.floor(F.col("lat") * scale) / scale).alias("cell_lat")
    cell_lng = (F.floor(F.col("lng") * scale) / scale).alias("cell_lng")
    return g.groupBy(cell_lat, cell_lng).agg(F.count("*").alias("lines"), F.count_distinct("username").alias("users"))


def late_lines_report(lines: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per UTC export day: all lines, lines over ``late_hours`` late, and the largest delay."""
    delay = hours_between(F.col("received_at"), F.col("exported_at"))
    return lines.groupBy(utc_date(F.col("exported_at")).alias("day")).agg(
        F.count("*").alias("lines"), _count_if(delay > late_hours).alias("late"), F.max(delay).alias("max_delay_hours")
    )


def duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Sources some of whose (line_no, line) arrived more than once."""
    per_line = lines.groupBy("source", "line_no", "line").agg(
        F.count("*").alias("_n"), F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    per_source = per_line.groupBy("source").agg(
        F.max("_n").alias("copies"), _count_if(F.col("_n") > 1).alias("repeated_lines"),
        F.min("_first").alias("first_received"), F.max("_last").alias("last_received"),
    )
    return per_source.filter(F.col("repeated_lines") > 0)


def daily_upload_summary(lines: DataFrame, gaz: DataFrame) -> DataFrame:
    """Per UTC day of arrival: files, lines, blank, malformed and geocoded lines."""
    day = utc_date(F.col("received_at")).alias("day")
    totals = lines.groupBy(day).agg(
        F.count_distinct("source").alias("files"), F.count("*").alias("lines"),
        _count_if(is_blank(F.col("line"))).alias("blank"),
    )
    g = geocode_lines(lines, gaz, ["line_id", "received_at"])
    by_status = g.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        _count_if(F.col("status") == "malformed").alias("malformed"), _count_if(F.col("status") == "ok").alias("ok")
    )
    return totals.join(by_status, "day", "left").select(
        "day", "files", "lines", "blank", F.coalesce("malformed", F.lit(0)).alias("malformed"),
        F.coalesce("ok", F.lit(0)).alias("ok"),
    )

"""Coordinates of members, taken from the address lines that carry their usernames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoforge.operators.lookup import geocode_lines
from geoforge.operators.provider import location_answers
from geoforge.operators.uploads import location_text

LINE_TIMES = ["exported_at", "received_at", "line_id"]


def latest_points(located: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per username the line exported last (then received last, then with the largest id), with its point."""
    columns = ["lat", "lng", *(extra or [])]
    last = located.groupBy("username").agg(F.max(F.struct(*LINE_TIMES, *columns)).alias("_last"))
    return last.select("username", "_last.line_id", *[f"_last.{c}" for c in columns])


def with_members(points: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``member_id`` of the one member that holds the username (as exact text), or else the ``reason``: 'no_member' or 'ambiguous'."""
    holders = members.groupBy("username").agg(F.count("*").alias("_holders"), F.min("member_id").alias("_member"))
    one = F.coalesce(F.col("_holders"), F.lit(0)) == 1
    reason = F.when(F.col("_holders").isNull(), "no_member").when(~one, "ambiguous")
    return points.join(holders, "username", "left").select(*points.columns, F.when(one, F.col("_member")).alias("member_id"), reason.alias("reason"))


def load_member_coordinates(lines: DataFrame, gaz: DataFrame, members: DataFrame) -> DataFrame:
    """The latest geocoded line of each username, and the member it belongs to."""
    ok = geocode_lines(lines, gaz, LINE_TIMES).where("status = 'ok'")
    return with_members(latest_points(ok), members)


def known_points(lines: DataFrame, gaz: DataFrame, log: DataFrame) -> DataFrame:
    """Well-formed lines with their lookup text, and the point and ``origin`` ('gazetteer' or 'log') of those that need no call."""
    g = geocode_lines(lines, gaz, LINE_TIMES).where("n_fields >= 7")
    missed = F.col("matched_by").isNull()
    # Lines with a match join under a key of their own, which no answer has.
    key = F.when(missed, F.col("location")).otherwise(F.concat(F.lit("\0"), F.col("line_id").cast("string")))
    g = g.select("username", *LINE_TIMES, location_text(g).alias("location"), "matched_by", "lat", "lng").withColumn("_key", key)
    answers = location_answers(log).where("_ok.lat IS NOT NULL AND _ok.lng IS NOT NULL").select(F.col("location").alias("_key"), "_ok")
    origin = F.when(~missed, "gazetteer").when(F.col("_ok").isNotNull(), "log")
    return g.join(answers, "_key", "left").select(
        "username", *LINE_TIMES, "location", *[F.when(missed, F.col(f"_ok.{c}")).otherwise(F.col(c)).alias(c) for c in ("lat", "lng")], origin.alias("origin"))

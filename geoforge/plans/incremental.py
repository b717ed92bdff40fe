"""Runs that keep state between invocations, over the domain tables.

Each function makes its own folder under the session's checkpoint folder,
performs the runs the job is about, and returns the resulting table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoforge.functions.dates import utc_date
from geoforge.operators import provider
from geoforge.operators.gazetteer import stored_lookup_points
from geoforge.operators.lookup import geocode_table
from geoforge.plans import jobs
from geoforge.session import work_dir
from geoforge.sources import tables as t

RELEASE_TIME = datetime(2026, 6, 1, tzinfo=timezone.utc)


def geocode_new_lines(spark: SparkSession, base: str, runs: int = 3) -> DataFrame:
    """Geocode arrivals in ``runs`` successive windows of received_at, then repeat the last run."""
    lines, gaz = t.address_lines(spark, base), stored_lookup_points(t.gazetteer(spark, base))
    table = work_dir(spark, "geocoded-lines")
    cutoffs = list(jobs.run_cutoffs(lines, runs))
    for cutoff in cutoffs + cutoffs[-1:]:
        jobs.geocode_new_lines(spark, lines, gaz, cutoff, table)
    return jobs.read_geocoded_table(spark, table)


def geocode_restart_after_stop(spark: SparkSession, base: str, parts: int = 4) -> DataFrame:
    """Run the part-committed geocoding job, pause it after half the parts, then resume it."""
    lines, gaz = t.address_lines(spark, base), stored_lookup_points(t.gazetteer(spark, base))
    out = work_dir(spark, "geocoded-restartable")
    jobs.geocode_restartable(lines, gaz, out, parts, stop_after=parts // 2)
    jobs.geocode_restartable(lines, gaz, out, parts)
    return jobs.read_restartable(spark, out)


def export_geocoded_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Export all lines, then again the lines of the later dates, to one date-partitioned table.

    The second run replaces only the later dates' partitions, and is given whole dates.
    """
    lines, gaz = t.address_lines(spark, base), stored_lookup_points(t.gazetteer(spark, base))
    out = work_dir(spark, "geocoded-by-date")
    lo, hi = lines.agg(F.min("exported_at"), F.max("exported_at")).first()
    middle = lo + (hi - lo) / 2
    jobs.export_geocoded_by_date(lines, gaz, out)
    jobs.export_geocoded_by_date(lines.filter(utc_date(F.col("exported_at")) >= utc_date(F.lit(middle))), gaz, out)
    return spark.read.parquet(out)


def regeocode_after_release(spark: SparkSession, base: str, released_at: datetime = RELEASE_TIME) -> DataFrame:
    """Geocode all lines with the gazetteer entries known at a time, then apply the later ones; returns the changed lines."""
    gaz = t.gazetteer(spark, base)
    old = gaz.where(F.col("updated_at") <= F.lit(released_at))
    table = work_dir(spark, "geocoded-lines")
    geocode_table(t.address_lines(spark, base), old).write.parquet(f"{table}/data")
    return jobs.apply_gazetteer_release(spark, table, old, gaz)


def refresh_member_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Bring all members' coordinates up to date, with calls to a stand-in that gives the provider's recorded replies."""
    out, clock = work_dir(spark, "member-coordinates"), provider.SimulatedClock()
    jobs.refresh_member_coordinates(
        t.address_lines(spark, base), t.gazetteer(spark, base), t.provider_log(spark, base), t.members(spark, base), lambda: provider.replaying_client(clock.sleep), out,
        context=provider.replies_by_location(t.provider_replies(spark, base)), sleep=clock.sleep, partitions=spark.sparkContext.defaultParallelism)
    return jobs.read_latest_version(spark, f"{out}/coordinates").select("member_id", "username", "line_id", "lat", "lng", "origin")

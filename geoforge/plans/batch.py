"""Batch jobs over the domain tables, one function per report or dataset.

Each function takes a Spark session and the folder holding the tables
(``<base>/<table>.parquet``) and returns a lazy DataFrame; nothing is
computed until the caller acts on it.  Generation jobs draw as many members
as the ``members`` table holds, so their size follows the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoforge.operators import gazetteer as gz
from geoforge.operators import coordinates, density, lookup, members as mem, misplaced, nearest, provider, repair, reports, sketches, synth, uploads
from geoforge.operators.models import geocode_failure_model as fit_failure_model
from geoforge.operators.models import member_location_clusters as cluster_members
from geoforge.operators.ordering import ordered_row_numbers
from geoforge.functions.text import coordinate_text, csv_line
from geoforge.session import ensure_checkpoint_dir
from geoforge.sources import tables as t

DEFAULT_SEED = 42
DEFAULT_PASSWORD = "changeme"


def generation_size(spark: SparkSession, base: str) -> int:
    """How many members to generate: as many as the member table holds."""
    return t.members(spark, base).count()


# Uploads ------------------------------------------------------------------

def scan_address_csv(spark: SparkSession, base: str) -> DataFrame:
    return uploads.scan_address_csv(t.address_lines(spark, base))


def filter_blank_rows(spark: SparkSession, base: str) -> DataFrame:
    return uploads.filter_blank_rows(t.address_lines(spark, base))


def project_address_fields(spark: SparkSession, base: str) -> DataFrame:
    return uploads.project_address_fields(t.address_lines(spark, base))


def location_string(spark: SparkSession, base: str) -> DataFrame:
    return uploads.location_string(t.address_lines(spark, base))


def normalize_address_keys(spark: SparkSession, base: str) -> DataFrame:
    return uploads.normalize_address_keys(t.address_lines(spark, base))


def validate_address_lines(spark: SparkSession, base: str) -> DataFrame:
    return uploads.validate_address_lines(t.address_lines(spark, base))


# Gazetteer lookups ----------------------------------------------------------

def geocode_table(spark: SparkSession, base: str) -> DataFrame:
    return lookup.geocode_table(t.address_lines(spark, base), t.gazetteer(spark, base))


def geocode_lookup(spark: SparkSession, base: str) -> DataFrame:
    return lookup.geocode_lookup(t.address_lines(spark, base), t.gazetteer(spark, base))


def append_coordinates(spark: SparkSession, base: str) -> DataFrame:
    return lookup.append_coordinates(t.address_lines(spark, base), t.gazetteer(spark, base))


def geocode_rejects(spark: SparkSession, base: str) -> DataFrame:
    return lookup.geocode_rejects(t.address_lines(spark, base), t.gazetteer(spark, base))


def stop_at_first_failure(spark: SparkSession, base: str) -> DataFrame:
    # The geocoded rows feed both the per-file cutoff and the filter; one
    # checkpoint (a write and a read) replaces a second parse and lookup.
    ensure_checkpoint_dir(spark)
    g = lookup.geocode_table(t.address_lines(spark, base), t.gazetteer(spark, base)).checkpoint()
    return lookup.stop_at_first_failure(g).select("line_id", "source", "line_no", "username", "lat", "lng")


def dedupe_gazetteer(spark: SparkSession, base: str) -> DataFrame:
    return gz.dedupe_gazetteer(t.gazetteer(spark, base))


def validate_gazetteer(spark: SparkSession, base: str) -> DataFrame:
    return gz.validate_gazetteer(t.gazetteer(spark, base))


def misplaced_gazetteer_entries(spark: SparkSession, base: str) -> DataFrame:
    return misplaced.misplaced_entries(t.gazetteer(spark, base))


def gazetteer_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return gz.gazetteer_conflicts(t.gazetteer(spark, base))


def fill_missing_zip(spark: SparkSession, base: str) -> DataFrame:
    return repair.fill_missing_zip(t.address_lines(spark, base), t.gazetteer(spark, base))


def fuzzy_street_match(spark: SparkSession, base: str) -> DataFrame:
    return repair.fuzzy_street_match(t.address_lines(spark, base), t.gazetteer(spark, base))


def provider_vs_gazetteer_distance(spark: SparkSession, base: str) -> DataFrame:
    return repair.provider_vs_gazetteer_distance(
        t.address_lines(spark, base), t.provider_log(spark, base), t.gazetteer(spark, base)
    )


def geocode_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    return repair.geocode_with_fallback(t.address_lines(spark, base), t.gazetteer(spark, base), t.provider_log(spark, base))


# Provider call log ------------------------------------------------------------

def geocode_from_provider_log(spark: SparkSession, base: str) -> DataFrame:
    return provider.geocode_from_provider_log(t.address_lines(spark, base), t.provider_log(spark, base))


def geocode_provider(spark: SparkSession, base: str) -> DataFrame:
    """Geocode all lines by calls to a stand-in that gives a provider's recorded replies, on a clock that doesn't wait."""
    clock = provider.SimulatedClock()
    replies = provider.replies_by_location(t.provider_replies(spark, base))
    tasks = spark.sparkContext.defaultParallelism
    return provider.geocode_with_provider(t.address_lines(spark, base), lambda: provider.replaying_client(clock.sleep), partitions=tasks, sleep=clock.sleep, context=replies)


def reverse_geocode(spark: SparkSession, base: str) -> DataFrame:
    return nearest.reverse_geocode(t.provider_log(spark, base), t.gazetteer(spark, base))


def extend_gazetteer(spark: SparkSession, base: str) -> DataFrame:
    return lookup.extend_gazetteer(t.provider_log(spark, base), t.gazetteer(spark, base))


def load_member_coordinates(spark: SparkSession, base: str) -> DataFrame:
    return coordinates.load_member_coordinates(t.address_lines(spark, base), t.gazetteer(spark, base), t.members(spark, base))


def distinct_locations(spark: SparkSession, base: str) -> DataFrame:
    return provider.distinct_locations(t.address_lines(spark, base))


def provider_cache_gap(spark: SparkSession, base: str) -> DataFrame:
    return provider.provider_cache_gap(t.address_lines(spark, base), t.provider_log(spark, base))


def provider_status_daily(spark: SparkSession, base: str) -> DataFrame:
    return provider.provider_status_daily(t.provider_log(spark, base))


def provider_rate_audit(spark: SparkSession, base: str) -> DataFrame:
    return provider.provider_rate_audit(t.provider_log(spark, base))


def provider_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return provider.provider_latency_quantiles(t.provider_log(spark, base))


def geocode_failure_model(spark: SparkSession, base: str) -> DataFrame:
    scores, _ = fit_failure_model(t.provider_log(spark, base))
    return scores


def duplicate_account_model(spark: SparkSession, base: str) -> DataFrame:
    from geoforge.operators.models import duplicate_account_model as link_accounts

    cur = mem.apply_address_changes(t.address_changes(spark, base), t.members(spark, base))
    return link_accounts(t.members(spark, base), cur)


# Reports --------------------------------------------------------------------

def match_rate_by_source(spark: SparkSession, base: str) -> DataFrame:
    return reports.match_rate_by_source(t.address_lines(spark, base), t.gazetteer(spark, base))


def coverage_by_state(spark: SparkSession, base: str) -> DataFrame:
    return reports.coverage_by_state(t.address_lines(spark, base), t.gazetteer(spark, base))


def top_unresolved_addresses(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_unresolved_addresses(t.address_lines(spark, base), t.gazetteer(spark, base))


def density_grid(spark: SparkSession, base: str) -> DataFrame:
    return reports.density_grid(t.address_lines(spark, base), t.gazetteer(spark, base))


def late_lines_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.late_lines_report(t.address_lines(spark, base))


def duplicate_uploads(spark: SparkSession, base: str) -> DataFrame:
    return reports.duplicate_uploads(t.address_lines(spark, base))


def daily_upload_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_upload_summary(t.address_lines(spark, base), t.gazetteer(spark, base))


def approx_distinct_usernames(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_distinct_usernames(t.members(spark, base), t.address_lines(spark, base))


def approx_distinct_locations(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_distinct_locations(t.address_lines(spark, base))


def heavy_hitter_addresses(spark: SparkSession, base: str) -> DataFrame:
    return sketches.heavy_hitter_addresses(t.address_lines(spark, base))


def sample_lines_per_source(spark: SparkSession, base: str) -> DataFrame:
    return sketches.sample_lines_per_source(t.address_lines(spark, base), 0.01, DEFAULT_SEED)


# Members and changes ------------------------------------------------------------

def apply_address_changes(spark: SparkSession, base: str) -> DataFrame:
    return mem.apply_address_changes(t.address_changes(spark, base), t.members(spark, base))


def geocode_member_addresses(spark: SparkSession, base: str) -> DataFrame:
    return mem.geocode_member_addresses(t.address_changes(spark, base), t.members(spark, base), t.gazetteer(spark, base))


def address_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    return mem.address_history_scd2(t.address_changes(spark, base), t.members(spark, base))


def member_move_distances(spark: SparkSession, base: str) -> DataFrame:
    return mem.member_move_distances(t.address_changes(spark, base), t.members(spark, base), t.gazetteer(spark, base))


def household_groups(spark: SparkSession, base: str) -> DataFrame:
    return mem.household_groups(t.address_changes(spark, base), t.members(spark, base))


def dense_member_areas(spark: SparkSession, base: str) -> DataFrame:
    """Areas in which many members live close together, by their geocoded current addresses."""
    located = mem.geocode_member_addresses(t.address_changes(spark, base), t.members(spark, base), t.gazetteer(spark, base))
    return density.dense_areas(located.where("status = 'ok'").select("member_id", "lat", "lng"))


def member_location_clusters(spark: SparkSession, base: str) -> DataFrame:
    g = mem.geocode_member_addresses(t.address_changes(spark, base), t.members(spark, base), t.gazetteer(spark, base))
    return cluster_members(g)


def username_collisions(spark: SparkSession, base: str) -> DataFrame:
    return mem.username_collisions(t.members(spark, base))


def member_email_check(spark: SparkSession, base: str) -> DataFrame:
    return mem.member_email_check(t.members(spark, base))


def duplicate_member_accounts(spark: SparkSession, base: str) -> DataFrame:
    return mem.duplicate_member_accounts(t.members(spark, base))


def latest_line_per_user(spark: SparkSession, base: str) -> DataFrame:
    return mem.latest_line_per_user(t.address_lines(spark, base))


def match_lines_to_members(spark: SparkSession, base: str) -> DataFrame:
    return mem.match_lines_to_members(t.address_lines(spark, base), t.members(spark, base))


# Synthetic members ------------------------------------------------------------

def scan_name_pool(spark: SparkSession, base: str) -> DataFrame:
    return synth.scan_name_pool(t.name_pool(spark, base))


def scan_address_pool(spark: SparkSession, base: str) -> DataFrame:
    return synth.scan_address_pool(t.address_pool(spark, base))


def strip_pool_lines(spark: SparkSession, base: str) -> DataFrame:
    return synth.strip_pool_lines(t.name_pool(spark, base), t.address_pool(spark, base))


def sample_name_pairs(spark: SparkSession, base: str) -> DataFrame:
    return synth.sample_name_pairs(spark, t.name_pool(spark, base), generation_size(spark, base), DEFAULT_SEED)


def sample_addresses(spark: SparkSession, base: str) -> DataFrame:
    return synth.sample_addresses(spark, t.address_pool(spark, base), generation_size(spark, base), DEFAULT_SEED)


def derive_username(spark: SparkSession, base: str) -> DataFrame:
    return synth.derive_username(sample_name_pairs(spark, base))


def derive_email(spark: SparkSession, base: str) -> DataFrame:
    return synth.derive_email(derive_username(spark, base))


def member_records(spark: SparkSession, base: str) -> DataFrame:
    return synth.member_records(sample_name_pairs(spark, base), DEFAULT_PASSWORD)


def user_address_records(spark: SparkSession, base: str) -> DataFrame:
    return generate_members(spark, base).select("row_id", *GEOCODED_CSV_FIELDS)


def generate_members(spark: SparkSession, base: str, extend_pool=None) -> DataFrame:
    return synth.generate_members(
        spark, t.name_pool(spark, base), t.address_pool(spark, base), generation_size(spark, base),
        DEFAULT_SEED, DEFAULT_PASSWORD, extend_pool=extend_pool,
    )


def generate_and_geocode(spark: SparkSession, base: str) -> DataFrame:
    gen = generate_members(spark, base, lookup.geocoded_pool(t.gazetteer(spark, base)))
    return gen.select("row_id", *GEOCODED_CSV_FIELDS, "status", "lat", "lng")


def draw_uniformity_check(spark: SparkSession, base: str) -> DataFrame:
    return synth.draw_uniformity_check(
        spark, t.name_pool(spark, base), t.address_pool(spark, base), generation_size(spark, base), DEFAULT_SEED
    )


def load_generated_members(spark: SparkSession, base: str) -> DataFrame:
    return mem.load_generated_members(t.members(spark, base), generate_members(spark, base))


# CSV renderings -----------------------------------------------------------------

GEOCODED_CSV_FIELDS = ["username", "address", "address2", "city", "state", "zip", "country"]


def geocoded_csv_lines(geocoded: DataFrame) -> DataFrame:
    """The 'ok' rows as CSV text, numbered per source in (line_no, line_id) order."""
    ensure_checkpoint_dir(geocoded.sparkSession)
    ok = geocoded.filter(F.col("status") == "ok")
    text = csv_line(*[F.col(c) for c in GEOCODED_CSV_FIELDS], coordinate_text(F.col("lat")), coordinate_text(F.col("lng")))
    # Range partitioning samples its input in a job of its own, so the rows
    # are checkpointed once rather than geocoded twice.
    rows = ok.select("source", "line_no", "line_id", text.alias("text")).checkpoint()
    numbered = ordered_row_numbers(rows, ["source"], ["line_no", "line_id"], "out_line")
    return numbered.select("source", "out_line", "text")


def sink_geocoded_csv(spark: SparkSession, base: str) -> DataFrame:
    return geocoded_csv_lines(geocode_table(spark, base))


def member_csv_lines(members: DataFrame) -> DataFrame:
    active = F.when(F.col("active"), F.lit("True")).otherwise(F.lit("False"))
    cols = [F.col("username"), F.col("first_name"), F.col("last_name"), F.col("password"), active, F.col("email")]
    return members.select((F.col("row_id") + 1).alias("out_line"), csv_line(*cols).alias("text"))


def sink_members_csv(spark: SparkSession, base: str) -> DataFrame:
    return member_csv_lines(member_records(spark, base))


def user_address_csv_lines(records: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in GEOCODED_CSV_FIELDS] + [F.lit("")] * 3
    return records.select((F.col("row_id") + 1).alias("out_line"), csv_line(*cols).alias("text"))


def sink_user_address_csv(spark: SparkSession, base: str) -> DataFrame:
    return user_address_csv_lines(user_address_records(spark, base))

"""Jobs that write results: CSV outputs, an appended table, a restartable run.

Inputs are resolved (read and validated) before any output is touched.  Tables
that later runs build on are written as new versions and then recorded, so a
run that stops midway leaves the last version in use.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoforge.functions.dates import utc_date
from geoforge.functions.keys import KEY_COLUMNS
from geoforge.functions.text import coordinate_text, csv_line
from geoforge.operators import coordinates, lookup, provider, synth
from geoforge.operators.gazetteer import stored_lookup_points
from geoforge.operators.misplaced import misplaced_entries
from geoforge.operators.ordering import ordered_row_numbers
from geoforge.operators.release import release_changes
from geoforge.session import ensure_checkpoint_dir, stored
from geoforge.sources.tables import read_parquet_if_exists

CRLF = "\r\n"
GEOCODED_FIELDS = ["username", "address", "address2", "city", "state", "zip", "country"]


def _latest_version(spark: SparkSession, table_dir: str) -> str | None:
    log = read_parquet_if_exists(spark, f"{table_dir}/_versions")
    return None if log is None else log.agg(F.max_by("path", "version")).first()[0]


def read_latest_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The last recorded version of a table, or None before the first."""
    path = _latest_version(spark, table_dir)
    return None if path is None else spark.read.parquet(path)


def commit_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of a table, then record it; returns the version's folder."""
    spark = df.sparkSession
    path = f"{table_dir}/versions/{uuid.uuid4().hex}"
    df.write.parquet(path)
    log = read_parquet_if_exists(spark, f"{table_dir}/_versions")
    version = 0 if log is None else log.agg(F.max("version")).first()[0] + 1
    spark.createDataFrame([(version, path)], "version bigint, path string").write.mode("append").parquet(f"{table_dir}/_versions")
    return path


def _ordered_text(df: DataFrame, order: list[str], text: F.Column, group: list[str] | None = None) -> DataFrame:
    """Rows range-partitioned and sorted so part files concatenate in order."""
    keys = (group or []) + order
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.select(*keys, text.alias("value")).repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def write_text_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write the ``value`` column as lines ending in CRLF, replacing earlier output."""
    df = df.select(*(partition_by or []), "value")
    w = df.write.mode("overwrite").option("lineSep", CRLF)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.text(path)


def geocoded_csv_frame(geocoded: DataFrame, sources: DataFrame) -> DataFrame:
    """The 'ok' rows as nine-field CSV text, ordered per source by (line_no, line_id).

    Each of ``sources`` without such a row gets one blank line.
    """
    ok = geocoded.filter(F.col("status") == "ok")
    text = csv_line(*[F.col(c) for c in GEOCODED_FIELDS], coordinate_text(F.col("lat")), coordinate_text(F.col("lng")))
    rows = ok.select("source", "line_no", "line_id", text.alias("value"))
    blank = sources.select("source").subtract(ok.select("source")).withColumn("value", F.lit(""))
    return _ordered_text(rows.unionByName(blank, allowMissingColumns=True), ["line_no", "line_id"], F.col("value"), ["source"])


def geocode_files(lines: DataFrame, gaz: DataFrame, out_dir: str, on_error: str = "keep") -> dict[str, str]:
    """Geocode upload lines; write one CSV output per source and the rejects table.

    The geocoded rows are checkpointed once so both outputs come from one
    computation; outputs and rejects of sources not in this run are kept.  A
    source without any written line gets a single blank line, which readers of
    address files skip, in place of its earlier output.  The rejects of all
    sources are a new table version; the returned path is that version's.  With
    ``on_error='stop'`` each source's CSV output holds only the lines before
    its first failing line, as a run that stops at the first error would.
    """
    if on_error not in ("keep", "stop"):
        raise ValueError("on_error must be 'keep' or 'stop'")
    ensure_checkpoint_dir(lines.sparkSession)
    geocoded = lookup.geocode_lines(lines, gaz, ["line_id", "source", "line_no", "line"]).checkpoint()
    csv_dir, rejects_dir = f"{out_dir}/geocoded", f"{out_dir}/rejects"
    written = lookup.stop_at_first_failure(geocoded) if on_error == "stop" else geocoded
    write_text_lines(geocoded_csv_frame(written, geocoded), csv_dir, ["source"])
    bad = geocoded.filter(F.col("status") != "ok")
    reason = F.when(F.col("status") == "malformed", lookup.REJECT_REASONS["malformed"]).otherwise(
        lookup.REJECT_REASONS["not_found"]
    )
    rejects = bad.select("line_id", "source", "line_no", "line", "status", reason.alias("error"))
    earlier = read_latest_version(lines.sparkSession, rejects_dir)
    if earlier is not None:
        here = geocoded.select(F.col("source").alias("_source")).distinct()
        rejects = rejects.unionByName(earlier.join(here, F.col("source").eqNullSafe(F.col("_source")), "left_anti"))
    return {"geocoded": csv_dir, "rejects": commit_version(rejects, rejects_dir)}


def geocode_file(spark: SparkSession, paths, gaz: DataFrame, out_dir: str, on_error: str = "keep") -> dict[str, str]:
    """Geocode headerless address CSV files end to end: read, geocode, write outputs and rejects."""
    from geoforge.sources.files import read_address_records

    return geocode_files(read_address_records(spark, paths), gaz, out_dir, on_error)


def member_text(members: DataFrame) -> DataFrame:
    active = F.when(F.col("active"), F.lit("True")).otherwise(F.lit("False"))
    text = csv_line(F.col("username"), F.col("first_name"), F.col("last_name"), F.col("password"), active, F.col("email"))
    return _ordered_text(members, ["row_id"], text)


def user_address_text(records: DataFrame) -> DataFrame:
    text = csv_line(*[F.col(c) for c in GEOCODED_FIELDS], F.lit(""), F.lit(""), F.lit(""))
    return _ordered_text(records, ["row_id"], text)


def generate_files(spark: SparkSession, names: DataFrame, addresses: DataFrame, n: int, seed: int, password: str,
                   out_dir: str, domain: str = synth.DEFAULT_DOMAIN, skip_first: bool = True) -> dict[str, str]:
    """Write the member CSV and the user-address CSV from one set of draws.

    Pool sizes are checked (and a missing pool fails to read) before anything is written.
    """
    gen = synth.generate_members(spark, names, addresses, n, seed, password, domain, skip_first).checkpoint()
    paths = {"members": f"{out_dir}/members", "user_addresses": f"{out_dir}/user_addresses"}
    write_text_lines(member_text(gen), paths["members"])
    write_text_lines(user_address_text(gen), paths["user_addresses"])
    return paths


def generate_and_geocode_files(spark: SparkSession, names: DataFrame, addresses: DataFrame, gaz: DataFrame, n: int,
                               seed: int, password: str, out_dir: str, skip_first: bool = True) -> dict[str, str]:
    """Generate members from a pool of geocoded addresses, write both CSVs."""
    geo = synth.generate_members(spark, names, addresses, n, seed, password, skip_first=skip_first,
                                 extend_pool=lookup.geocoded_pool(gaz)).checkpoint()
    paths = {"members": f"{out_dir}/members", "geocoded": f"{out_dir}/geocoded"}
    write_text_lines(member_text(geo), paths["members"])
    ok = geo.filter(F.col("status") == "ok")
    text = csv_line(*[F.col(c) for c in GEOCODED_FIELDS], coordinate_text(F.col("lat")), coordinate_text(F.col("lng")))
    write_text_lines(_ordered_text(ok, ["row_id"], text), paths["geocoded"])
    return paths


# Incremental runs ---------------------------------------------------------------

GEOCODED_COLUMNS = lookup.GEOCODED_COLUMNS


def _last_cutoff(spark: SparkSession, table_dir: str) -> datetime | None:
    progress = read_parquet_if_exists(spark, f"{table_dir}/_progress")
    if progress is None:
        return None
    return progress.agg(F.max("cutoff")).first()[0]


def geocode_new_lines(spark: SparkSession, lines: DataFrame, gaz: DataFrame, cutoff: datetime, table_dir: str) -> int:
    """Append the lines received since the last recorded cut-off up to ``cutoff``.

    Progress is a small table of processed cut-offs, appended after the data;
    a repeated or older cut-off adds nothing, and lines already in the table
    are skipped, so a run that stopped after its data write is not doubled.
    Returns the number of lines appended.
    """
    last = _last_cutoff(spark, table_dir)
    if last is not None and cutoff <= last:
        return 0
    window = F.col("received_at") <= F.lit(cutoff)
    if last is not None:
        window = window & (F.col("received_at") > F.lit(last))
    lines = lines.filter(window)
    done = read_parquet_if_exists(spark, f"{table_dir}/data")
    before = 0 if done is None else done.count()
    if before:
        # Only a run that stopped before it recorded its cut-off leaves any.
        left_over = stored(lines.select("line_id").join(done.select("line_id"), "line_id", "left_semi"), "left-over")
        if not left_over.isEmpty():
            lines = lines.join(left_over, "line_id", "left_anti")
    lookup.geocode_table(lines, gaz).write.mode("append").parquet(f"{table_dir}/data")
    spark.createDataFrame([(cutoff,)], "cutoff timestamp").write.mode("append").parquet(f"{table_dir}/_progress")
    return spark.read.parquet(f"{table_dir}/data").count() - before


def read_geocoded_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The geocoded lines, with the last correction of those that a gazetteer release changed."""
    data = spark.read.parquet(f"{table_dir}/data").select(*GEOCODED_COLUMNS)
    corrections = read_parquet_if_exists(spark, f"{table_dir}/corrections")
    if corrections is None:
        return data
    last = corrections.groupBy("line_id").agg(F.max(F.struct("release", "lat", "lng", "status")).alias("_new"))
    kept = [F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) if c in ("lat", "lng", "status") else c for c in GEOCODED_COLUMNS]
    return data.join(last, "line_id", "left").select(*kept)


def apply_gazetteer_release(spark: SparkSession, table_dir: str, old_gaz: DataFrame, new_gaz: DataFrame) -> DataFrame:
    """Bring a geocoded table up to date after a gazetteer release; returns the lines that changed.

    Only their new results are written, as corrections that readers of the table apply.
    The same release applied again changes nothing.
    """
    changes = stored(release_changes(read_geocoded_table(spark, table_dir), old_gaz, new_gaz), "changes")
    if not changes.isEmpty():
        earlier = read_parquet_if_exists(spark, f"{table_dir}/corrections")
        release = 1 if earlier is None else earlier.agg(F.max("release")).first()[0] + 1
        new = changes.select("line_id", F.lit(release).cast("bigint").alias("release"), *[F.col(f"new_{c}").alias(c) for c in ("lat", "lng", "status")])
        new.write.mode("append").parquet(f"{table_dir}/corrections")
    return changes


# Restartable run ----------------------------------------------------------------

def _batch_of(n_batches: int) -> F.Column:
    return F.pmod(F.xxhash64("source"), F.lit(n_batches))


def geocode_restartable(lines: DataFrame, gaz: DataFrame, out_dir: str, n_batches: int = 4,
                        stop_after: int | None = None) -> list[int]:
    """Geocode in ``n_batches`` parts, committing each part before starting the next.

    Each attempt writes a fresh folder; only after it is complete is its path
    appended to the commit log, and readers read only logged folders.  A
    restart skips committed parts, so their lines are not geocoded again, and
    an attempt cut off mid-write stays invisible.  ``stop_after`` ends the run
    after that many parts (to pause a long job).  Returns the parts committed
    by this call.
    """
    spark = lines.sparkSession
    committed = set(r["part"] for r in _commits(spark, out_dir).select("part").collect())
    done: list[int] = []
    if not committed.issuperset(range(n_batches)):
        gaz = stored_lookup_points(gaz)
    for part in range(n_batches):
        if part in committed:
            continue
        if stop_after is not None and len(done) >= stop_after:
            break
        path = f"{out_dir}/parts/part={part}/attempt={uuid.uuid4().hex}"
        lookup.geocode_table(lines.filter(_batch_of(n_batches) == part), gaz).write.parquet(path)
        spark.createDataFrame([(part, path)], "part int, path string").write.mode("append").parquet(f"{out_dir}/_commits")
        done.append(part)
    return done


def _commits(spark: SparkSession, out_dir: str) -> DataFrame:
    log = read_parquet_if_exists(spark, f"{out_dir}/_commits")
    return spark.createDataFrame([], "part int, path string") if log is None else log


def read_restartable(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed output: the first committed attempt of every part."""
    commits = _commits(spark, out_dir).groupBy("part").agg(F.min("path").alias("path")).collect()
    paths = sorted(r["path"] for r in commits)
    if not paths:
        return spark.createDataFrame([], lookup.geocoded_schema())
    return spark.read.parquet(*paths).select(*GEOCODED_COLUMNS)


# Date-partitioned export ----------------------------------------------------------

def export_geocoded_by_date(lines: DataFrame, gaz: DataFrame, out_dir: str) -> None:
    """Write geocoded lines partitioned by UTC export date, replacing only the dates present.

    A date present is replaced whole, so ``lines`` must hold all of its lines.
    """
    g = lookup.geocode_lines(lines, gaz, ["line_id", "source", "line_no", "exported_at"])
    g = g.select(*GEOCODED_COLUMNS, utc_date(F.col("exported_at")).alias("export_date"))
    (
        # Dates with many lines are split over several tasks.
        g.hint("rebalance", "export_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_date")
        .parquet(out_dir)
    )


def run_cutoffs(lines: DataFrame, runs: int) -> Sequence[datetime]:
    """``runs`` evenly spaced cut-offs from the first to the last arrival."""
    lo, hi = lines.agg(F.min("received_at"), F.max("received_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / runs
    return [lo + step * (k + 1) for k in range(runs - 1)] + [hi]


# Provider answers that are kept ---------------------------------------------------------

def read_answers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The best answer kept for each location: one with coordinates, else 'not_found', else the last error."""
    kept = read_parquet_if_exists(spark, table_dir)
    if kept is None:
        return spark.createDataFrame([], f"{provider.PROVIDER_RESULT_SCHEMA}, called_at timestamp")
    rank = F.element_at(F.create_map(*[F.lit(x) for x in ("error", 0, "not_found", 1, "ok", 2)]), F.col("status"))
    return kept.groupBy("location").agg(F.max(F.struct(rank.alias("rank"), "called_at", *[c for c in kept.columns if c not in ("location", "called_at")])).alias("_a")).select(
        "location", *[f"_a.{c}" for c in kept.columns if c != "location"])


def call_unanswered(locations: DataFrame, client_factory, table_dir: str, parts: int = 1, **options) -> int:
    """Call the provider for the locations that no earlier run got an answer for; returns the number of locations called.

    The calls are made in ``parts``, and each part's answers are kept in the table before the next
    begins, so a run that stops has paid for one part at most in vain.  A location without result counts
    as answered, one whose call failed doesn't.  ``options`` are those of ``call_provider``; columns of ``locations``
    that its ``context`` names go to the client.
    """
    spark = locations.sparkSession
    answered = read_answers(spark, table_dir).where("status != 'error'").select("location")
    todo = stored(locations.dropDuplicates(["location"]).join(answered, "location", "left_anti"), "locations")
    for part in range(parts):
        some = todo.where(F.pmod(F.xxhash64("location"), F.lit(parts)) == part)
        answers = provider.call_provider(some, client_factory, **options)
        answers.withColumn("called_at", F.current_timestamp()).write.mode("append").parquet(table_dir)
    return todo.count()


# Quarantines ------------------------------------------------------------------------

def write_checked(rows: DataFrame, checks: DataFrame, key: list[str], out_dir: str) -> dict[str, str]:
    """Split ``rows`` by ``checks`` (key, valid, reason): valid rows on, invalid rows with their reason aside."""
    ensure_checkpoint_dir(rows.sparkSession)
    j = rows.join(checks.select(*key, "valid", "reason"), key).checkpoint()
    paths = {"valid": f"{out_dir}/valid", "quarantine": f"{out_dir}/quarantine"}
    j.filter("valid").drop("valid", "reason").write.mode("overwrite").parquet(paths["valid"])
    j.filter("NOT valid").drop("valid").write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def validate_lines_job(lines: DataFrame, out_dir: str) -> dict[str, str]:
    from geoforge.operators.uploads import validate_address_lines

    return write_checked(lines, validate_address_lines(lines), ["line_id"], out_dir)


def validate_gazetteer_job(gaz: DataFrame, out_dir: str) -> dict[str, str]:
    from geoforge.operators.gazetteer import validate_gazetteer

    return write_checked(gaz.dropDuplicates(["gaz_id"]), validate_gazetteer(gaz), ["gaz_id"], out_dir)


def set_misplaced_aside(gaz: DataFrame, out_dir: str) -> dict[str, str]:
    """Split the gazetteer: entries far from the rest of their town go to the quarantine."""
    gaz = gaz.dropDuplicates(["gaz_id"])
    far = misplaced_entries(gaz).where("misplaced").select("gaz_id", "misplaced")
    reason = F.when(F.col("misplaced"), "far from the rest of its town")
    return write_checked(gaz, gaz.select("gaz_id").join(far, "gaz_id", "left").select("gaz_id", reason.isNull().alias("valid"), reason.alias("reason")), ["gaz_id"], out_dir)


def check_member_emails_job(members: DataFrame, out_dir: str) -> dict[str, str]:
    from geoforge.operators.members import member_email_check

    return write_checked(members, member_email_check(members), ["member_id"], out_dir)


# Change feed into a member-keyed table ----------------------------------------------------------

def upsert_changes(spark: SparkSession, changes: DataFrame, members: DataFrame, table_dir: str) -> dict[str, int]:
    """Merge a batch of changes into the member-keyed table of winning changes.

    The table keeps, per member, the change with the latest (changed_at,
    change_id), deletes included, so a late older change can never win.
    Each merge writes a new version folder and then records it; readers use
    the latest recorded version.  Changes for unknown members go to a
    quarantine folder; rows with an unknown op are counted and skipped.
    """
    from geoforge.operators import members as mem

    counts = {"unknown_op": mem.unknown_op_changes(changes).count()}
    unknown = mem.unknown_member_changes(changes, members)
    tag = uuid.uuid4().hex
    unknown.write.parquet(f"{table_dir}/quarantine/batch={tag}")
    incoming = mem.latest_changes(mem.clean_changes(changes, members))
    current = read_latest_version(spark, table_dir)
    merged = incoming if current is None else incoming.unionByName(current)
    winners = mem.latest_changes(merged).select("member_id", "changed_at", "change_id", "op", *mem.CHANGE_FIELDS)
    commit_version(winners, table_dir)
    counts["quarantined"] = spark.read.parquet(f"{table_dir}/quarantine/batch={tag}").count()
    return counts


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Members whose winning change is an upsert, as in ``apply_address_changes``."""
    from geoforge.operators.members import CURRENT_COLUMNS

    return read_latest_version(spark, table_dir).filter(F.col("op") == "upsert").select(*CURRENT_COLUMNS)


def write_history(history: DataFrame, path: str) -> None:
    """Write the address history clustered by member_id and sorted by valid_from."""
    n = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    history.repartitionByRange(n, "member_id", "valid_from").sortWithinPartitions("member_id", "valid_from").write.mode(
        "overwrite"
    ).parquet(path)


def load_members_job(members: DataFrame, generated: DataFrame, path: str) -> int:
    """Write the member table with generated usernames merged in; existing rows unchanged.

    The result is a new version under ``path`` (see ``read_latest_version``), so
    ``members`` may be its last one and is never lost.  Returns the number of accounts added.
    """
    from geoforge.operators.members import load_generated_members

    merged = load_generated_members(members, generated).checkpoint()
    commit_version(merged, path)
    return merged.filter("is_new").count()


# Members' coordinates -----------------------------------------------------------------------

def write_member_coordinates(points: DataFrame, out_dir: str) -> int:
    """Put the points of ``with_members`` into a table with one row per member, and usernames without one aside with the reason.

    Members without a new point keep theirs.  Returns the number of rows that are new or
    changed; the same input again changes, and writes, nothing.
    """
    spark, points = points.sparkSession, stored(points, "points")
    table, quarantine = f"{out_dir}/coordinates", f"{out_dir}/quarantine"
    new = points.where("reason IS NULL").drop("reason")
    aside = points.where("reason IS NOT NULL").select("username", "line_id", "reason")
    earlier = read_latest_version(spark, table)
    changed = new if earlier is None else new.exceptAll(earlier)
    count = changed.count()
    if count or earlier is None:
        commit_version(new if earlier is None else new.unionByName(earlier.join(new.select("member_id"), "member_id", "left_anti")), table)
    before = read_latest_version(spark, quarantine)
    if before is None or not (aside.exceptAll(before).isEmpty() and before.exceptAll(aside).isEmpty()):
        commit_version(aside, quarantine)
    return count


def refresh_member_coordinates(lines: DataFrame, gaz: DataFrame, log: DataFrame, members: DataFrame, client_factory, out_dir: str,
                               context: DataFrame | None = None, **options) -> dict[str, int]:
    """Bring members' coordinates up to date, calling the provider only for locations that gazetteer and log don't resolve.

    Every answer is kept under ``out_dir``, so a second run calls only locations whose call failed.  ``context`` may
    hold, by location, further columns for the client; ``options`` are those of ``call_unanswered``.  Returns
    the numbers of lines by origin and without a point, of calls, and of members changed.
    """
    spark = lines.sparkSession
    known = stored(coordinates.known_points(lines, gaz, log), "known-points")
    requests = known.where("origin IS NULL").select("location").distinct()
    if context is not None:
        requests = requests.join(context, "location", "left")
        options["context"] = [c for c in context.columns if c != "location"]
    calls = call_unanswered(requests, client_factory, f"{out_dir}/answers", **options)
    answers = read_answers(spark, f"{out_dir}/answers").where("status = 'ok'").select("location", F.lit("call").alias("_origin"), F.col("lat").alias("_lat"), F.col("lng").alias("_lng"))
    called = known.where("origin IS NULL").drop("lat", "lng", "origin").join(answers, "location", "left").withColumnsRenamed({"_lat": "lat", "_lng": "lng", "_origin": "origin"})
    located = stored(known.where("origin IS NOT NULL").unionByName(called), "located-lines")
    counts = {f"lines_{r.origin or 'unresolved'}": r["count"] for r in located.groupBy("origin").count().collect()}
    points = coordinates.latest_points(located.where("origin IS NOT NULL"), ["origin"])
    return {**counts, "calls": calls, "members_changed": write_member_coordinates(coordinates.with_members(points, members), out_dir)}


def add_gazetteer_entries(entries: DataFrame, gazetteer_dir: str) -> int:
    """Append entries given by their keys to a gazetteer table; returns their number.  Existing entries stay as they are.

    Ids continue after the largest one, in the order of the keys.
    """
    spark = entries.sparkSession
    last = spark.read.parquet(gazetteer_dir).agg(F.coalesce(F.max("gaz_id"), F.lit(-1))).first()[0]
    numbered = ordered_row_numbers(entries, [], KEY_COLUMNS, "_n")
    names = [F.col(k).alias(k.removeprefix("k_")) for k in KEY_COLUMNS]
    rows = stored(numbered.select((F.col("_n") + last).alias("gaz_id"), *names, "lat", "lng", F.lit("provider").alias("source"), F.current_timestamp().alias("updated_at")), "entries")
    rows.write.mode("append").parquet(gazetteer_dir)
    return rows.count()

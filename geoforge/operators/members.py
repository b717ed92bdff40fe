"""Member accounts and their address-change feed.

The feed is applied by event time: per member the change with the latest
``changed_at`` wins (ties to the larger ``change_id``), whatever order the
changes arrived in.  Winners are found with a grouped max over a struct
ordered (changed_at, change_id), which aggregates partially in each task, so
a member who changes very often costs one row per task, not one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoforge.functions.geo import haversine_m
from geoforge.functions.text import strip_ws
from geoforge.operators.lookup import geocode_records
from geoforge.operators.ordering import next_in_order
from geoforge.operators.uploads import well_formed_lines
from geoforge.sources.tables import POOL_ADDRESS_FIELDS

CHANGE_FIELDS = POOL_ADDRESS_FIELDS
CURRENT_COLUMNS = ["member_id", *CHANGE_FIELDS, "change_id", "changed_at"]


def normalized_op(c: F.Column) -> F.Column:
    return F.lower(F.trim(c))


def clean_changes(changes: DataFrame, members: DataFrame) -> DataFrame:
    """Changes counted once per change_id, with a known op, for existing members."""
    c = changes.dropDuplicates(["change_id"]).withColumn("op", normalized_op(F.col("op")))
    c = c.filter(F.col("op").isin("upsert", "delete"))
    return c.join(members.select("member_id"), "member_id", "left_semi")


def unknown_op_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes skipped because their op is neither upsert nor delete."""
    c = changes.dropDuplicates(["change_id"])
    return c.filter(~F.coalesce(normalized_op(F.col("op")).isin("upsert", "delete"), F.lit(False)))


def unknown_member_changes(changes: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct changes for member_ids that no member row holds (the quarantine)."""
    return changes.dropDuplicates(["change_id"]).join(members.select("member_id"), "member_id", "left_anti")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per member the winning change (latest changed_at, then change_id), deletes included."""
    w = F.max(F.struct("changed_at", "change_id", "op", *CHANGE_FIELDS)).alias("_w")
    return changes.groupBy("member_id").agg(w).select("member_id", "_w.*")


def apply_address_changes(changes: DataFrame, members: DataFrame) -> DataFrame:
    """The current-address table: one row per member whose winning change is an upsert."""
    win = latest_changes(clean_changes(changes, members))
    return win.filter(F.col("op") == "upsert").select(*CURRENT_COLUMNS)


def address_history_scd2(changes: DataFrame, members: DataFrame) -> DataFrame:
    """Each upsert with its validity interval [changed_at, next change's changed_at).

    The next change of the member in (changed_at, change_id) order comes
    from ``next_in_order``, which stays balanced when one member has a large
    share of all changes.
    """
    c = clean_changes(changes, members)
    h = next_in_order(c, ["member_id"], ["changed_at", "change_id"], ["changed_at"])
    h = h.withColumnRenamed("next_changed_at", "valid_to")
    return h.filter(F.col("op") == "upsert").select(
        "member_id", "change_id", *CHANGE_FIELDS, F.col("changed_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def geocode_member_addresses(changes: DataFrame, members: DataFrame, gaz: DataFrame) -> DataFrame:
    """status, lat, lng of each member's current address."""
    cur = apply_address_changes(changes, members)
    return geocode_records(cur, gaz, "member_id").select("member_id", "status", "lat", "lng")


def member_move_distances(changes: DataFrame, members: DataFrame, gaz: DataFrame) -> DataFrame:
    """Great-circle distance between consecutive geocoded upserts of each member."""
    h = address_history_scd2(changes, members)
    g = geocode_records(h, gaz, "change_id").select("member_id", "change_id", "valid_from", "status", "lat", "lng")
    prev = next_in_order(g, ["member_id"], ["valid_from", "change_id"], ["change_id", "status", "lat", "lng"],
                         prefix="prev_", descending=True)
    return prev.filter((F.col("status") == "ok") & (F.col("prev_status") == "ok")).select(
        "member_id", F.col("prev_change_id").alias("from_change_id"), F.col("change_id").alias("to_change_id"),
        haversine_m(F.col("prev_lat"), F.col("prev_lng"), F.col("lat"), F.col("lng")).alias("distance_m"),
    )


def username_collisions(members: DataFrame) -> DataFrame:
    """Usernames (exact text) held by two or more accounts, with their sorted ids."""
    return (
        members.groupBy("username")
        .agg(F.count("*").alias("accounts"), F.sort_array(F.collect_list("member_id")).alias("member_ids"))
        .filter(F.col("accounts") >= 2)
    )


def member_email_check(members: DataFrame) -> DataFrame:
    """valid and the first failing rule of each member's email."""
    e = F.col("email")
    trimmed = strip_ws(e)
    before_last_at = F.expr("substring(email, 1, length(email) - length(substring_index(email, '@', -1)) - 1)")
    reason = (
        F.when(e.isNull() | (trimmed == ""), "missing")
        .when(~e.contains("@"), "no_at")
        .when(e != trimmed, "padded")
        .when(F.lower(before_last_at) != F.lower(F.col("username")), "not_username")
    )
    return members.select("member_id", reason.isNull().alias("valid"), reason.alias("reason"))


def duplicate_member_accounts(members: DataFrame) -> DataFrame:
    """Normalised emails shared by two or more accounts."""
    m = members.select("member_id", "created_at", F.lower(strip_ws(F.col("email"))).alias("email"))
    m = m.filter(F.col("email").isNotNull() & F.col("email").contains("@"))
    return (
        m.groupBy("email")
        .agg(
            F.count_distinct("member_id").alias("accounts"),
            F.sort_array(F.collect_set("member_id")).alias("member_ids"),
            F.min("created_at").alias("first_created"),
        )
        .filter(F.col("accounts") >= 2)
    )


def latest_line_per_user(lines: DataFrame) -> DataFrame:
    """Per username the well-formed line with the latest (exported_at, received_at, line_id)."""
    wf = well_formed_lines(lines, ["line_id", "exported_at", "received_at"])
    best = F.max(F.struct("exported_at", "received_at", "line_id", *POOL_ADDRESS_FIELDS)).alias("_b")
    return wf.groupBy("username").agg(best).select("username", "_b.line_id", *[f"_b.{c}" for c in POOL_ADDRESS_FIELDS])


def match_lines_to_members(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Per well-formed line: how many accounts share its username, and the id when exactly one."""
    per_name = members.groupBy("username").agg(F.count("*").alias("candidates"), F.min("member_id").alias("_one"))
    wf = well_formed_lines(lines, ["line_id"]).select("line_id", "username")
    j = wf.join(per_name, "username", "left")
    cand = F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint")
    return j.select("line_id", cand.alias("candidates"), F.when(cand == 1, F.col("_one")).alias("member_id"))


def load_generated_members(members: DataFrame, generated: DataFrame) -> DataFrame:
    """Existing members unchanged plus one new account per generated username not yet present.

    The new row of a username is the generated row with the smallest row_id;
    its new member_id is the largest existing member_id plus 1 plus that
    row_id, which is unique and unused without any global numbering pass.
    """
    firsts = generated.groupBy("username").agg(F.min(F.struct("row_id", "first_name", "last_name", "password", "email")).alias("_g"))
    new = firsts.join(members.select("username"), "username", "left_anti")
    top = members.agg(F.max("member_id")).first()[0] or 0
    numbered = new.select("username", "_g.*").withColumn("member_id", F.lit(top) + F.col("row_id") + 1)
    old = members.select(
        "member_id", "username", "first_name", "last_name", "password", "active", "email", F.lit(False).alias("is_new")
    )
    added = numbered.select(
        "member_id", "username", "first_name", "last_name", "password", F.lit(True).alias("active"), "email",
        F.lit(True).alias("is_new"),
    )
    return old.unionByName(added)


def household_groups(changes: DataFrame, members: DataFrame) -> DataFrame:
    """Members linked, directly or through others, by a shared current address or email.

    Links go through the shared value (address key or normalised email), so
    no member pairs are formed; components come from
    ``geoforge.operators.graph.shared_value_components``.
    """
    from geoforge.functions.keys import with_keys
    from geoforge.operators.graph import shared_value_components

    cur = with_keys(apply_address_changes(changes, members)).select("member_id", "k_address", "k_zip")
    by_addr = cur.filter("k_address != '' AND k_zip != ''").select(
        "member_id", F.concat(F.lit("a|"), F.col("k_address"), F.lit("|"), F.col("k_zip")).alias("value")
    )
    email = F.lower(strip_ws(F.col("email")))
    by_mail = (
        members.select("member_id", email.alias("_e"))
        .filter(F.col("_e").contains("@"))
        .join(cur.select("member_id"), "member_id", "left_semi")
        .select("member_id", F.concat(F.lit("e|"), F.col("_e")).alias("value"))
    )
    membership = by_addr.unionByName(by_mail)
    # A value held by one member links nobody; dropping those first keeps rounds small.
    shared = membership.groupBy("value").agg(F.count("*").alias("_n")).filter("_n >= 2").select("value")
    links = membership.join(shared, "value", "left_semi")
    labels = shared_value_components(links, "member_id", "value")
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").filter("size >= 2").select(
        "member_id", F.col("label").alias("household_id"), "size"
    )

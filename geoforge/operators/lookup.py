"""Geocoding by gazetteer lookup.

A record is matched on its normalised keys: first (address, ZIP, country),
and only when that finds nothing, (address, city, state, country).  Empty key
parts never match.  The gazetteer side is reduced to one point per key
beforehand, so every record yields exactly one row.

Plan shape: records are parsed and keyed once, then pass through two chained
left joins.  A record that must not take part in a join (an empty key part,
or already matched by ZIP) carries a per-record key that no gazetteer key can
equal, so such rows spread evenly over the partitions instead of piling up
under one null key.  Adaptive execution broadcasts a lookup side at run time
when its measured size is small, and splits the partition of a hot address
(one office address can hold a large share of all lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoforge.functions.keys import KEY_COLUMNS, with_keys
from geoforge.operators.gazetteer import answered_addresses, city_points, usable_gazetteer, zip_points
from geoforge.operators.uploads import LINE_META, parse_lines
from geoforge.sources.tables import ADDRESS_FIELDS

ZIP_KEY = ["k_address", "k_zip", "k_country"]
CITY_KEY = ["k_address", "k_city", "k_state", "k_country"]

# Join keys of records that must not match start with this character, which
# the gazetteer side never lets through, followed by the record id.
_NO_MATCH = "\u0000"


def _join_address(ok: Column, id_col: str) -> Column:
    return F.when(ok, F.col("k_address")).otherwise(F.concat(F.lit(_NO_MATCH), F.col(id_col).cast("string")))


def match_keyed(records: DataFrame, gaz: DataFrame, id_col: str) -> DataFrame:
    """Add ``matched_by`` ('zip', 'city' or null), ``lat`` and ``lng`` to keyed records.

    ``records`` must carry the five key columns and a unique ``id_col``; rows
    whose ``k_address`` is null or empty are passed through unmatched.  ``gaz`` is the
    gazetteer or its ``stored_lookup_points``.
    """
    cols = records.columns
    eligible = F.coalesce(F.col("k_address") != "", F.lit(False))
    zip_ok = eligible & (F.col("k_zip") != "") & (F.col("k_country") != "")
    city_ok = eligible & (F.col("k_city") != "") & (F.col("k_state") != "") & (F.col("k_country") != "")

    gaz = usable_gazetteer(gaz) if "k_address" not in gaz.columns else gaz
    zp = zip_points(gaz).filter(~F.col("k_address").startswith(_NO_MATCH)).select(
        F.col("k_address").alias("_za"), F.col("k_zip").alias("_zz"), F.col("k_country").alias("_zc"), "_zp"
    )
    step1 = (
        records.withColumn("_ja", _join_address(zip_ok, id_col))
        .join(zp, (F.col("_ja") == F.col("_za")) & (F.col("k_zip") == F.col("_zz")) & (F.col("k_country") == F.col("_zc")), "left")
        .select(*cols, city_ok.alias("_city_ok"), "_zp")
    )
    cp = city_points(gaz).filter(~F.col("k_address").startswith(_NO_MATCH)).select(
        F.col("k_address").alias("_ca"), F.col("k_city").alias("_c1"), F.col("k_state").alias("_c2"),
        F.col("k_country").alias("_c3"), "_cp",
    )
    second = F.col("_zp").isNull() & F.col("_city_ok")
    # Records with a match by ZIP don't carry their town through the second join.
    town = {f"_j{i}": F.when(second, F.col(k)) for i, k in enumerate(CITY_KEY[1:], 1)}
    step2 = step1.withColumns({"_jc": _join_address(second, id_col), **town}).join(
        cp,
        (F.col("_jc") == F.col("_ca")) & (F.col("_j1") == F.col("_c1")) & (F.col("_j2") == F.col("_c2")) & (F.col("_j3") == F.col("_c3")),
        "left",
    )
    point = F.coalesce(F.col("_zp"), F.col("_cp"))
    return step2.select(
        *cols,
        F.when(F.col("_zp").isNotNull(), "zip").when(F.col("_cp").isNotNull(), "city").alias("matched_by"),
        point["lat"].alias("lat"),
        point["lng"].alias("lng"),
    )


def geocode_records(records: DataFrame, gaz: DataFrame, id_col: str) -> DataFrame:
    """Key address records (address, city, state, zip, country; null as '') and match them.

    Adds status 'ok' or 'not_found', lat and lng; ``id_col`` must be unique.
    """
    m = match_keyed(with_keys(records), gaz, id_col).drop(*KEY_COLUMNS)
    return m.withColumn("status", F.when(F.col("matched_by").isNotNull(), "ok").otherwise("not_found"))


def extend_gazetteer(log: DataFrame, gaz: DataFrame) -> DataFrame:
    """Addresses from past provider answers that the gazetteer can't resolve, as new entries by their keys."""
    answered = answered_addresses(log).withColumnsRenamed({"lat": "_lat", "lng": "_lng"})
    missing = match_keyed(answered.withColumn("_id", F.concat_ws("\u0001", *KEY_COLUMNS)), gaz, "_id").where("matched_by IS NULL")
    return missing.select(*KEY_COLUMNS, F.col("_lat").alias("lat"), F.col("_lng").alias("lng"), "answers")


def geocoded_pool(gaz: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A step that adds status, lat and lng to an address pool, so that drawn addresses are looked up once."""
    return lambda pool: geocode_records(pool, gaz, "pos").select(*pool.columns, "status", "lat", "lng")


def geocode_lines(lines: DataFrame, gaz: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed non-blank lines with status, key columns, matched_by, lat and lng.

    status is 'malformed' for fewer than seven fields, 'ok' when matched and
    'not_found' otherwise; coordinates are null unless the status is 'ok'.
    """
    keep = LINE_META if keep is None else keep
    keep = keep if "line_id" in keep else ["line_id", *keep]
    parsed = parse_lines(lines, keep)
    keyed = with_keys(parsed).withColumn(
        "k_address", F.when(F.col("n_fields") >= 7, F.col("k_address"))
    )
    m = match_keyed(keyed, gaz, "line_id")
    status = (
        F.when(F.col("n_fields") < 7, "malformed").when(F.col("matched_by").isNotNull(), "ok").otherwise("not_found")
    )
    return m.withColumn("status", status)


GEOCODED_COLUMNS = LINE_META + ADDRESS_FIELDS + ["lat", "lng", "status"]


def geocoded_schema() -> str:
    """DDL schema of geocode_table's rows."""
    fields = ", ".join(f"{c} string" for c in ADDRESS_FIELDS)
    return f"line_id bigint, source string, line_no bigint, {fields}, lat double, lng double, status string"


def geocode_table(lines: DataFrame, gaz: DataFrame) -> DataFrame:
    """One row per non-blank line: its seven fields unchanged, coordinates and status."""
    return geocode_lines(lines, gaz).select(*GEOCODED_COLUMNS)


def geocode_lookup(lines: DataFrame, gaz: DataFrame) -> DataFrame:
    """line_id, matched_by, lat, lng for every well-formed line."""
    g = geocode_lines(lines, gaz, ["line_id"])
    return g.filter(F.col("n_fields") >= 7).select("line_id", "matched_by", "lat", "lng")


def append_coordinates(lines: DataFrame, gaz: DataFrame) -> DataFrame:
    """The nine-field geocoded record (seven fields, lat, lng) of every matched line."""
    g = geocode_lines(lines, gaz, ["line_id"])
    return g.filter(F.col("status") == "ok").select("line_id", *ADDRESS_FIELDS, "lat", "lng")


REJECT_REASONS = {"malformed": "fewer than 7 fields", "not_found": "no gazetteer match"}


def geocode_rejects(lines: DataFrame, gaz: DataFrame) -> DataFrame:
    """Every non-blank line that could not be geocoded, raw, with status and reason."""
    g = geocode_lines(lines, gaz, LINE_META + ["line"]).filter(F.col("status") != "ok")
    reason = F.when(F.col("status") == "malformed", REJECT_REASONS["malformed"]).otherwise(
        REJECT_REASONS["not_found"]
    )
    return g.select(*LINE_META, "line", "status", reason.alias("error"))


def stop_at_first_failure(geocoded: DataFrame) -> DataFrame:
    """Within each source keep only the rows ordered before its first failing row.

    Rows are ordered by (line_no, line_id) within a source.  The first failure
    of each source is found with a grouped minimum (partial aggregation, so a
    source holding a large share of the rows costs one small row per task),
    then joined back on source.
    """
    order = F.struct("line_no", "line_id")
    cutoff = (
        geocoded.filter(F.col("status") != "ok")
        .groupBy("source")
        .agg(F.min(order).alias("_cut"))
    )
    g = geocoded.join(cutoff, "source", "left")
    return g.filter(F.col("_cut").isNull() | (order < F.col("_cut"))).drop("_cut")

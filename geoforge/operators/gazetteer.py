"""Gazetteer preparation: keys, usable entries, one point per key, checks.

The gazetteer is the table of reference coordinates per street address.  Its
rows are reduced to one coordinate pair per normalised key before any lookup,
so a repeated key can never multiply the rows being geocoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoforge.functions.geo import EARTH_RADIUS_M, haversine_m, usable_coordinates
from geoforge.functions.keys import KEY_COLUMNS, with_keys
from geoforge.session import stored
from geoforge.sources.tables import spread

# Up to so many lookup points, all of them fit into a task's memory.
FEW_POINTS = 1_000_000


def gazetteer_keys(gaz: DataFrame) -> DataFrame:
    """Gazetteer rows with their normalised keys (null fields read as '')."""
    return with_keys(spread(gaz, "gaz_id"))


def usable_gazetteer(gaz: DataFrame) -> DataFrame:
    """Keyed gazetteer rows whose coordinates a lookup may return."""
    return gazetteer_keys(gaz.filter(usable_coordinates(F.col("lat"), F.col("lng"))))


def _usable_keyed(gaz: DataFrame) -> DataFrame:
    return gaz if "k_address" in gaz.columns else usable_gazetteer(gaz)


def dedupe_gazetteer(gaz: DataFrame) -> DataFrame:
    """One row per key: smallest (lat, lng), distinct entries and distinct points."""
    g = usable_gazetteer(gaz)
    return g.groupBy(*KEY_COLUMNS).agg(
        F.min(F.struct("lat", "lng")).alias("_p"),
        F.count_distinct("gaz_id").alias("n_rows"),
        F.count_distinct("lat", "lng").alias("n_points"),
    ).select(*KEY_COLUMNS, "_p.lat", "_p.lng", "n_rows", "n_points")


def validate_gazetteer(gaz: DataFrame) -> DataFrame:
    """One row per gaz_id with ``valid`` and the first reason it cannot be used."""
    g = gazetteer_keys(gaz.dropDuplicates(["gaz_id"]))
    lat, lng = F.col("lat"), F.col("lng")
    reason = (
        F.when(lat.isNull() | lng.isNull(), "no_coordinates")
        .when((lat == 0.0) & (lng == 0.0), "zero")
        .when(~lat.between(-90.0, 90.0) | ~lng.between(-180.0, 180.0), "out_of_range")
        .when(F.col("k_address") == "", "no_address")
        .when((F.col("k_zip") == "") & ((F.col("k_city") == "") | (F.col("k_state") == "")), "no_place")
    )
    return g.select("gaz_id", reason.isNull().alias("valid"), reason.alias("reason"))


def gazetteer_conflicts(gaz: DataFrame, threshold_m: float = 50.0) -> DataFrame:
    """Keys whose distinct usable points lie more than ``threshold_m`` apart.

    Keys whose points all lie in a small rectangle, nearly all of them, are done with after one
    grouped pass.  For the others the largest distance between two distinct points is computed
    inside one array expression, so no pair rows are ever produced; a key is one street
    address, whose distinct points are few.
    """
    pts = usable_gazetteer(gaz).select(*KEY_COLUMNS, "lat", "lng").distinct()
    # No two points are further apart than the sides of their rectangle together.
    sides = F.radians(F.max("lat") - F.min("lat") + F.max("lng") - F.min("lng")) * EARTH_RADIUS_M
    wide = pts.groupBy(*KEY_COLUMNS).agg(F.count("*").alias("n_points"), sides.alias("_sides")).filter(F.col("_sides") > threshold_m)
    wide = stored(wide.drop("_sides"), "wide-keys")
    per_key = pts.join(wide, KEY_COLUMNS).groupBy(*KEY_COLUMNS, "n_points").agg(F.collect_list(F.struct("lat", "lng")).alias("_p"))
    p = F.col("_p")
    farthest = F.aggregate(
        p,
        F.lit(0.0),
        lambda acc, x: F.greatest(
            acc, F.array_max(F.transform(p, lambda y: haversine_m(x["lat"], x["lng"], y["lat"], y["lng"])))
        ),
    )
    return (
        per_key.select(*KEY_COLUMNS, "n_points", farthest.alias("max_distance_m"))
        .filter(F.col("max_distance_m") > threshold_m)
    )


def lookup_points(gaz: DataFrame) -> DataFrame:
    """Both lookup sides from one keyed scan: (rule, k_address, k2, k3, k_country) -> smallest point.

    rule 'zip' keys on (address, ZIP, country) with k3 = ''; rule 'city' on
    (address, city, state, country).  Rows with an empty key part are left out.
    Points that were computed before are returned as they are.
    """
    if "rule" in gaz.columns:
        return gaz
    g = _usable_keyed(gaz).filter("k_address != '' AND k_country != ''")
    sides = F.explode(F.array(
        F.when(F.col("k_zip") != "", F.struct(F.lit("zip").alias("rule"), F.col("k_zip").alias("k2"), F.lit("").alias("k3"))),
        F.when((F.col("k_city") != "") & (F.col("k_state") != ""),
               F.struct(F.lit("city").alias("rule"), F.col("k_city").alias("k2"), F.col("k_state").alias("k3"))),
    ))
    keyed = g.select("k_address", "k_country", "lat", "lng", sides.alias("_s")).filter(F.col("_s").isNotNull())
    return keyed.groupBy("_s.rule", "k_address", "_s.k2", "_s.k3", "k_country").agg(
        F.min(F.struct("lat", "lng")).alias("_pt")
    )


def stored_lookup_points(gaz: DataFrame) -> DataFrame:
    """``lookup_points`` computed once, to be given to lookups in place of the gazetteer.

    Keying the gazetteer costs more than a lookup of few lines, so jobs that look lines
    up in several parts do it beforehand.  Many points are joined by hashing, so that the far
    more numerous lines needn't be sorted; Spark may send few points to every task.
    """
    if "rule" in gaz.columns:
        return gaz
    points = stored(lookup_points(gaz), "lookup-points", ["rule"])
    return points.hint("shuffle_hash") if points.count() > FEW_POINTS else points


def zip_points(gaz: DataFrame) -> DataFrame:
    """Lookup side for the ZIP rule: (k_address, k_zip, k_country) -> smallest point."""
    p = lookup_points(gaz).filter(F.col("rule") == "zip")
    return p.select("k_address", F.col("k2").alias("k_zip"), "k_country", F.col("_pt").alias("_zp"))


def city_points(gaz: DataFrame) -> DataFrame:
    """Lookup side for the town rule: (k_address, k_city, k_state, k_country) -> smallest point."""
    p = lookup_points(gaz).filter(F.col("rule") == "city")
    return p.select("k_address", F.col("k2").alias("k_city"), F.col("k3").alias("k_state"), "k_country",
                    F.col("_pt").alias("_cp"))


def answered_addresses(log: DataFrame) -> DataFrame:
    """Addresses that the provider answered with: the five keys, the latest point, and the number of answers.

    ``place`` reads 'address, city, state zip, country'; answers of another form are left out.
    """
    parts, last = F.split("place", ", "), F.col("_parts")[2]
    usable = usable_coordinates(F.col("lat"), F.col("lng"))
    calls = log.where((F.col("status") == "OK") & usable).dropDuplicates(["call_id"]).withColumn("_parts", parts).where(F.size("_parts") == 4)
    zip_ = F.substring_index(last, " ", -1)
    fields = {"address": F.col("_parts")[0], "city": F.col("_parts")[1], "state": F.left(last, F.length(last) - F.length(zip_)), "zip": zip_, "country": F.col("_parts")[3]}
    keyed = with_keys(calls.select("call_id", "requested_at", "lat", "lng", *[c.alias(n) for n, c in fields.items()])).where("k_address != ''")
    return keyed.groupBy(*KEY_COLUMNS).agg(F.max(F.struct("requested_at", "call_id", "lat", "lng")).alias("_p"), F.count("*").alias("answers")).select(
        *KEY_COLUMNS, "_p.lat", "_p.lng", "answers")

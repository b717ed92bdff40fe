"""What a new gazetteer release changes in lines that were geocoded with the old one.

A release touches few addresses.  Its changes are first found among the lookup keys: those
whose point was added, moved or removed.  Only lines that use such a key are looked up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoforge.functions.keys import KEY_COLUMNS, with_keys
from geoforge.operators.gazetteer import lookup_points
from geoforge.operators.lookup import geocode_records
from geoforge.session import stored
from geoforge.sources.tables import POOL_ADDRESS_FIELDS

RESULT = ["status", "lat", "lng"]


def changed_keys(old_gaz: DataFrame, new_gaz: DataFrame) -> DataFrame:
    """Lookup keys (rule, k_address, k2, k3, k_country) whose point differs between two gazetteers."""
    key = ["rule", "k_address", "k2", "k3", "k_country"]
    old, new = lookup_points(old_gaz).withColumnRenamed("_pt", "old"), lookup_points(new_gaz).withColumnRenamed("_pt", "new")
    return old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(*key)


def release_changes(geocoded: DataFrame, old_gaz: DataFrame, new_gaz: DataFrame) -> DataFrame:
    """``line_id`` with the old and new status, lat and lng of every line whose result changes.

    ``geocoded`` holds the results with the old gazetteer, as ``geocode_table`` gives them.
    Malformed lines never change.
    """
    changed = stored(changed_keys(old_gaz, new_gaz), "changed-keys")
    zips = changed.where("rule = 'zip'").select("k_address", F.col("k2").alias("k_zip"), "k_country", F.lit(True).alias("_zip"))
    towns = changed.where("rule = 'city'").select("k_address", F.col("k2").alias("k_city"), F.col("k3").alias("k_state"), "k_country", F.lit(True).alias("_town"))
    keyed = with_keys(geocoded.where("status != 'malformed'").select("line_id", *POOL_ADDRESS_FIELDS, *[F.col(c).alias(f"old_{c}") for c in RESULT]))
    touched = keyed.join(zips, ["k_address", "k_zip", "k_country"], "left").join(towns, ["k_address", "k_city", "k_state", "k_country"], "left")
    touched = stored(touched.where("_zip OR _town").drop("_zip", "_town", *KEY_COLUMNS), "touched-lines")
    again = geocode_records(touched, new_gaz, "line_id").select("line_id", *[f"old_{c}" for c in RESULT], *[F.col(c).alias(f"new_{c}") for c in RESULT])
    same = F.lit(True)
    for c in RESULT:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return again.where(~same)

"""Member jobs over the tables against plain window versions."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoforge.functions.geo import haversine_m
from geoforge.operators import members as mem
from geoforge.operators.lookup import geocode_records
from geoforge.sources import tables as t


def test_move_distances_equal_window_version(spark, data_root):
    base = f"{data_root}/odd"
    ch, mb, gz = t.address_changes(spark, base), t.members(spark, base), t.gazetteer(spark, base)
    got = sorted((r[0], r[1], r[2], round(r[3], 6)) for r in mem.member_move_distances(ch, mb, gz).collect())
    h = geocode_records(mem.address_history_scd2(ch, mb), gz, "change_id")
    w = Window.partitionBy("member_id").orderBy("valid_from", "change_id")
    p = h.select("member_id", "change_id", "status", "lat", "lng", *[F.lag(c).over(w).alias("p_" + c) for c in
                                                                      ["change_id", "status", "lat", "lng"]])
    p = p.filter("status = 'ok' AND p_status = 'ok'")
    want = sorted((r[0], r[1], r[2], round(r[3], 6)) for r in p.select(
        "member_id", "p_change_id", "change_id", haversine_m(F.col("p_lat"), F.col("p_lng"), F.col("lat"), F.col("lng"))
    ).collect())
    assert got == want and len(got) > 0


def test_households_link_through_shared_values(spark):
    members = spark.createDataFrame(
        [(1, " A@x.COM"), (2, "a@x.com"), (3, "c@x.com"), (4, "d@x.com"), (5, "noat"), (6, "noat")],
        "member_id bigint, email string",
    )
    # Made-up changes: 3 and 4 share an address; 2 and 3 share nothing; 5 and 6 share an email without '@'.
    rows = [(i, m, "upsert", a, None, "T", "MA", z, "USA") for i, (m, a, z) in enumerate(
        [(1, "1 A ST", "01001"), (2, "9 Z ST", "01001"), (3, "5 B Street", "1001"), (4, "5 b st", "01001"),
         (5, "7 C ST", "02000"), (6, "8 D ST", "02000")])]
    changes = spark.createDataFrame(
        [(*r, __import__("datetime").datetime(2026, 1, 1), __import__("datetime").datetime(2026, 1, 1)) for r in rows],
        "change_id bigint, member_id bigint, op string, address string, address2 string, city string, state string, "
        "zip string, country string, changed_at timestamp, ingested_at timestamp",
    )
    got = {r["member_id"]: (r["household_id"], r["size"]) for r in mem.household_groups(changes, members).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 2), 4: (3, 2)}

"""Jobs that write: CSV bytes, appends, restarts, date partitions."""

import glob
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from geoforge.operators import gazetteer, lookup
from geoforge.plans import jobs

from helpers import T0, gaz_df, lines_df

GAZ = [("12 MAIN ST", "LOWELL", "MA", "01852", "USA", 40.1250375, -82.5001625),
       ("3 ELM ST", "ALTON", "MA", "01001", "USA", 0.0001, -72.5)]
# Made-up upload lines; one has a comma inside a quoted username.
LINES = ["u1,12 Main St,,Lowell,MA,01852,USA,,,", '"Doe, J", 3 ELM STREET,,Alton,Ma,1001,USA',
         "bad,row", "u3,99 Nowhere Rd,,X,MA,01852,USA"]


def _read_bytes(folder):
    parts = sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True))
    return b"".join(open(p, "rb").read() for p in parts)


def test_geocode_files_bytes(spark, scratch):
    out = jobs.geocode_files(lines_df(spark, LINES), gaz_df(spark, GAZ), scratch)
    data = _read_bytes(out["geocoded"])
    assert data == (b"u1,12 Main St,,Lowell,MA,01852,USA,40.1250375,-82.5001625\r\n"
                    b'"Doe, J", 3 ELM STREET,,Alton,Ma,1001,USA,0.0001,-72.5\r\n')
    rej = spark.read.parquet(out["rejects"]).orderBy("line_id").collect()
    assert [(r["line_id"], r["status"]) for r in rej] == [(2, "malformed"), (3, "not_found")]


def test_geocoded_csv_numbering_is_per_source(spark):
    from geoforge.plans.batch import geocoded_csv_lines

    a = lines_df(spark, LINES[:2] * 5, source="a.csv")
    b = lines_df(spark, LINES[:1] * 3, source="b.csv", start_id=100)
    g = lookup.geocode_table(a.unionByName(b), gaz_df(spark, GAZ))
    rows = geocoded_csv_lines(g).collect()
    per = {}
    for r in rows:
        per.setdefault(r["source"], []).append(r["out_line"])
    assert sorted(per["a.csv"]) == list(range(1, 11)) and sorted(per["b.csv"]) == [1, 2, 3]


def test_generate_files_fail_before_writing(spark, scratch):
    names = spark.createDataFrame([(0, "name")], "pos bigint, name string")
    addrs = spark.createDataFrame([(0, "A"), (1, "1 X ST,,T,MA,01001,USA")], "pos bigint, line string")
    with pytest.raises(ValueError):
        jobs.generate_files(spark, names, addrs, 5, 1, "pw", scratch)
    assert not os.path.exists(os.path.join(scratch, "members"))


def test_generate_files_bytes(spark, scratch):
    names = spark.createDataFrame([(0, "name"), (1, "Wren"), (2, "Ash")], "pos bigint, name string")
    addrs = spark.createDataFrame([(0, "A"), (1, "1 X ST,, T, MA, 01001,USA,,,")], "pos bigint, line string")
    out = jobs.generate_files(spark, names, addrs, 20, 1, "pw", scratch)
    members = _read_bytes(out["members"]).split(b"\r\n")
    assert len(members) == 21 and members[-1] == b""
    assert all(m.count(b",") == 5 and b",pw,True," in m for m in members[:-1])
    addr = _read_bytes(out["user_addresses"]).split(b"\r\n")[0]
    assert addr.endswith(b",1 X ST,, T, MA, 01001,USA,,,")


def test_incremental_runs_cover_each_line_once(spark, scratch):
    l1 = lines_df(spark, LINES, received_delay=timedelta(hours=1))
    l2 = lines_df(spark, LINES, source="b.csv", start_id=10, received_delay=timedelta(hours=5))
    lines, g = l1.unionByName(l2), gaz_df(spark, GAZ)
    c1, c2 = T0 + timedelta(hours=2), T0 + timedelta(hours=6)
    assert jobs.geocode_new_lines(spark, lines, g, c1, scratch) == 4
    assert jobs.geocode_new_lines(spark, lines, g, c1, scratch) == 0
    assert jobs.geocode_new_lines(spark, lines, g, c2, scratch) == 4
    assert jobs.geocode_new_lines(spark, lines, g, c2, scratch) == 0
    table = jobs.read_geocoded_table(spark, scratch)
    full = lookup.geocode_table(lines, g)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, full.collect()))


def test_run_stopped_before_its_record_is_not_doubled(spark, scratch):
    l1 = lines_df(spark, LINES, source="a.csv")
    l2 = lines_df(spark, LINES, source="b.csv", start_id=10, received_delay=timedelta(hours=5))
    lines, g = l1.unionByName(l2), gaz_df(spark, GAZ)
    jobs.geocode_new_lines(spark, lines, g, T0 + timedelta(hours=2), scratch)
    lookup.geocode_table(l2.where("line_id < 12"), g).write.mode("append").parquet(f"{scratch}/data")
    left = lookup.geocode_table(l2.where("line_id >= 12"), g).count()
    assert jobs.geocode_new_lines(spark, lines, g, T0 + timedelta(hours=6), scratch) == left
    assert sorted(map(tuple, jobs.read_geocoded_table(spark, scratch).collect())) == sorted(map(tuple, lookup.geocode_table(lines, g).collect()))


def test_parts_share_one_keyed_gazetteer(spark, scratch, monkeypatch):
    keyed, keys = [], gazetteer.gazetteer_keys
    monkeypatch.setattr(gazetteer, "gazetteer_keys", lambda gaz: keyed.append(1) or keys(gaz))
    assert len(jobs.geocode_restartable(lines_df(spark, LINES), gaz_df(spark, GAZ), scratch, n_batches=3)) == 3
    assert len(keyed) == 1


def test_restart_after_stop_equals_full_run(spark, scratch):
    srcs = [lines_df(spark, LINES, source=f"s{i}.csv", start_id=10 * i) for i in range(6)]
    lines = srcs[0]
    for s in srcs[1:]:
        lines = lines.unionByName(s)
    g = gaz_df(spark, GAZ)
    first = jobs.geocode_restartable(lines, g, scratch, n_batches=4, stop_after=1)
    # An attempt that never reached the commit log stays invisible.
    lookup.geocode_table(lines, g).write.parquet(f"{scratch}/parts/part=3/attempt=orphan")
    second = jobs.geocode_restartable(lines, g, scratch, n_batches=4)
    assert len(first) == 1 and set(first).isdisjoint(second) and len(first) + len(second) == 4
    assert jobs.geocode_restartable(lines, g, scratch, n_batches=4) == []
    got = sorted(map(tuple, jobs.read_restartable(spark, scratch).collect()))
    assert got == sorted(map(tuple, lookup.geocode_table(lines, g).collect()))


def test_export_replaces_only_dates_present(spark, scratch):
    day1 = lines_df(spark, LINES)
    day2 = lines_df(spark, LINES, source="d2.csv", start_id=50).withColumn(
        "exported_at", F.col("exported_at") + F.expr("INTERVAL 1 DAY"))
    g = gaz_df(spark, GAZ)
    jobs.export_geocoded_by_date(day1.unionByName(day2), g, scratch)
    jobs.export_geocoded_by_date(day2.filter("line_id = 50"), g, scratch)
    t = spark.read.parquet(scratch)
    counts = {str(r["export_date"]): r["count"] for r in t.groupBy("export_date").count().collect()}
    assert counts == {str((T0).date()): 4, str((T0 + timedelta(days=1)).date()): 1}


CHANGE_SCHEMA = ("change_id bigint, member_id bigint, op string, address string, address2 string, city string, "
                 "state string, zip string, country string, changed_at timestamp, ingested_at timestamp")


def test_upserting_change_batches_equals_one_merge(spark, scratch):
    from geoforge.operators import members as mem

    members = spark.createDataFrame([(1,), (2,)], "member_id bigint")

    def ch(cid, mid, op, addr, h):
        return (cid, mid, op, addr, None, "T", "MA", "01001", "USA", T0 + timedelta(hours=h), T0)

    b1 = [ch(0, 1, "upsert", "1 A ST", 5), ch(1, 2, "delete", None, 5), ch(2, 7, "upsert", "x", 1), ch(3, 1, "moved", "y", 9)]
    b2 = [ch(4, 1, "upsert", "older", 2), ch(5, 2, "upsert", "older too", 3), ch(0, 1, "upsert", "1 A ST", 5)]
    c1 = jobs.upsert_changes(spark, spark.createDataFrame(b1, CHANGE_SCHEMA), members, scratch)
    jobs.upsert_changes(spark, spark.createDataFrame(b2, CHANGE_SCHEMA), members, scratch)
    assert c1 == {"unknown_op": 1, "quarantined": 1}
    got = sorted(map(tuple, jobs.read_current_table(spark, scratch).collect()))
    want = sorted(map(tuple, mem.apply_address_changes(spark.createDataFrame(b1 + b2, CHANGE_SCHEMA), members).collect()))
    assert got == want and [r[0] for r in got] == [1] and got[0][1] == "1 A ST"


def test_quarantine_split(spark, scratch):
    lines = lines_df(spark, LINES + ["", "u,1 A ST,,T,MA,123456,USA"])
    out = jobs.validate_lines_job(lines, scratch)
    valid = spark.read.parquet(out["valid"]).count()
    bad = {r["line_id"]: r["reason"] for r in spark.read.parquet(out["quarantine"]).collect()}
    assert valid + len(bad) == 6 and bad[2] == "short" and bad[4] == "blank" and bad[5] == "bad_zip"


def test_geocoded_csv_text_reads_back_unchanged(spark, data_root):
    from pyspark.sql import functions as F

    from geoforge.functions.text import csv_fields
    from geoforge.plans.batch import geocoded_csv_lines
    from geoforge.sources import tables as t

    base = f"{data_root}/odd"
    g = lookup.geocode_table(t.address_lines(spark, base), t.gazetteer(spark, base))
    out = geocoded_csv_lines(g).select("text", csv_fields(F.col("text")).alias("f"))
    back = out.select(*[F.col("f")[i].alias(c) for i, c in enumerate(jobs.GEOCODED_FIELDS)],
                      F.col("f")[7].cast("double").alias("lat"), F.col("f")[8].cast("double").alias("lng"),
                      F.size("f").alias("n"))
    want = g.filter("status = 'ok'").select(*jobs.GEOCODED_FIELDS, "lat", "lng", F.lit(9).alias("n"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_generate_and_geocode_files(spark, scratch):
    names = spark.createDataFrame([(0, "name"), (1, "Wren"), (2, "Ash")], "pos bigint, name string")
    addrs = spark.createDataFrame([(0, "A"), (1, "12 Main Street,, Lowell, MA, 01852,USA,,,"), (2, "1 Nowhere Rd,,X,MA,,USA")],
                                  "pos bigint, line string")
    out = jobs.generate_and_geocode_files(spark, names, addrs, gaz_df(spark, GAZ), 40, 3, "pw", scratch)
    members = [l for l in _read_bytes(out["members"]).split(b"\r\n") if l]
    geo = [l for l in _read_bytes(out["geocoded"]).split(b"\r\n") if l]
    assert len(members) == 40 and 0 < len(geo) < 40
    assert all(l.endswith(b",12 Main Street,, Lowell, MA, 01852,USA,40.1250375,-82.5001625") for l in geo)


def test_sources_replace_only_their_own_output(spark, scratch):
    a = lines_df(spark, LINES[:1], source="a.csv")
    b = lines_df(spark, LINES[:1] * 2, source="b.csv", start_id=10)
    g = gaz_df(spark, GAZ)
    jobs.geocode_files(a.unionByName(b), g, scratch)
    jobs.geocode_files(lines_df(spark, LINES[:1] * 3, source="b.csv", start_id=20), g, scratch)
    per = {}
    for p in glob.glob(os.path.join(scratch, "geocoded", "source=*", "part-*")):
        per.setdefault(os.path.basename(os.path.dirname(p)), []).append(open(p, "rb").read())
    counts = {k: b"".join(v).count(b"\r\n") for k, v in per.items()}
    assert counts == {"source=a.csv": 1, "source=b.csv": 3}


def test_rerun_without_matches_replaces_output_and_keeps_other_rejects(spark, scratch):
    g = gaz_df(spark, GAZ)
    a, b = lines_df(spark, LINES, source="a.csv"), lines_df(spark, LINES, source="b.csv", start_id=10)
    jobs.geocode_files(a.unionByName(b), g, scratch)
    out = jobs.geocode_files(lines_df(spark, LINES[2:], source="b.csv", start_id=20), g, scratch)
    assert _read_bytes(f"{scratch}/geocoded/source=b.csv") == b"\r\n"
    assert _read_bytes(f"{scratch}/geocoded/source=a.csv").count(b"\r\n") == 2
    rejects = spark.read.parquet(out["rejects"]).collect()
    assert sorted((r["source"], r["line_id"]) for r in rejects) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 20), ("b.csv", 21)]
    out = jobs.geocode_files(lines_df(spark, LINES[:1], source="a.csv"), g, scratch)
    assert {r["source"] for r in spark.read.parquet(out["rejects"]).collect()} == {"b.csv"}


def test_member_load_and_history_tables(spark, scratch):
    from datetime import datetime

    from geoforge.operators import members as mem

    members = spark.createDataFrame(
        [(5, "AWren", "Ash", "Wren", "old", True, "a@x", datetime(2025, 1, 1), None)],
        "member_id bigint, username string, first_name string, last_name string, password string, active boolean, "
        "email string, created_at timestamp, updated_at timestamp")
    gen = spark.createDataFrame(
        [(0, "AWren", "Ash", "Wren", "pw", True, "AWren@test.com"), (1, "BOak", "Bo", "Oak", "pw", True, "BOak@test.com"),
         (2, "BOak", "Bea", "Oak", "pw", True, "BOak@test.com")],
        "row_id bigint, username string, first_name string, last_name string, password string, active boolean, email string")
    added = jobs.load_members_job(members, gen, f"{scratch}/members")
    table = {r["username"]: r for r in jobs.read_latest_version(spark, f"{scratch}/members").collect()}
    assert added == 1 and table["AWren"]["password"] == "old" and not table["AWren"]["is_new"]
    assert table["BOak"]["first_name"] == "Bo" and table["BOak"]["member_id"] > 5
    # A load that stopped before it was recorded changes nothing; the next one builds on the last recorded table.
    members.limit(0).write.parquet(f"{scratch}/members/versions/stopped")
    assert jobs.load_members_job(jobs.read_latest_version(spark, f"{scratch}/members").drop("is_new"), gen, f"{scratch}/members") == 0
    assert {r["username"] for r in jobs.read_latest_version(spark, f"{scratch}/members").collect()} == {"AWren", "BOak"}
    changes = spark.createDataFrame(
        [(0, 5, "upsert", "1 A ST", None, "T", "MA", "01001", "USA", datetime(2026, 1, 1), datetime(2026, 1, 1)),
         (1, 5, "upsert", "2 B ST", None, "T", "MA", "01001", "USA", datetime(2026, 2, 1), datetime(2026, 2, 1))],
        CHANGE_SCHEMA)
    jobs.write_history(mem.address_history_scd2(changes, members), f"{scratch}/history")
    h = spark.read.parquet(f"{scratch}/history").orderBy("valid_from").collect()
    assert [(r["change_id"], r["valid_to"], r["is_current"]) for r in h] == [(0, datetime(2026, 2, 1), False), (1, None, True)]


def test_second_export_keeps_the_morning_of_the_day_it_begins_with(spark, scratch):
    from geoforge.plans import incremental

    # The middle of the exports falls between the two groups of lines of one day.
    early, late = lines_df(spark, LINES), lines_df(spark, LINES, source="late.csv", start_id=50)
    both = early.unionByName(late.withColumn("exported_at", F.col("exported_at") + F.expr("INTERVAL 9 HOURS")))
    both.write.parquet(f"{scratch}/address_lines.parquet")
    gaz_df(spark, GAZ).write.parquet(f"{scratch}/gazetteer.parquet")
    exported = incremental.export_geocoded_by_date(spark, scratch)
    assert sorted(r.line_id for r in exported.collect()) == sorted(r.line_id for r in lookup.geocode_table(both, gaz_df(spark, GAZ)).collect())

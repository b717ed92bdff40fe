"""Members' coordinates and new gazetteer entries: each run pays and writes only for what is new."""

from datetime import timedelta

from geoforge.operators import lookup
from geoforge.operators.coordinates import load_member_coordinates
from geoforge.plans import jobs

from helpers import T0, gaz_df, lines_df

# Made-up members, lines and entries.
GAZ = [("1 A ST", "T", "MA", "01001", "USA", 42.0, -71.0)]
LINES = ["ann,1 A ST,,T,MA,01001,USA", "bo,2 B ST,,T,MA,01001,USA", "cy,3 C ST,,T,MA,01001,USA", "cy,4 D ST,,T,MA,01001,USA", "dee,1 A ST,,T,MA,01001,USA", "eve,1 A ST,,T,MA,01001,USA", "bo,5 E ST,,T,MA,01001,USA"]
LOG_SCHEMA = "call_id bigint, location string, requested_at timestamp, status string, place string, lat double, lng double, latency_ms int, attempt int"


def members_df(spark):
    names = ["ann", "bo", "cy", "dee", "dee", "fay"]
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "member_id bigint, username string")


def log_df(spark):
    rows = [(1, "2 B ST, T MA 01001 USA", T0, "OK", "2 b street, t, ma 01001, us", 42.2, -71.0), (1, "2 B ST, T MA 01001 USA", T0, "OK", "2 b street, t, ma 01001, us", 42.2, -71.0),
            (2, "x", T0 + timedelta(1), "OK", "2  B ST, T, MA 1001, USA", 42.25, -71.0), (3, "1 A ST", T0, "OK", "1 A ST, T, MA 01001, USA", 42.0, -71.0),
            (4, "y", T0, "OK", "9 Z ST, T, USA", 42.0, -71.0), (5, "y", T0, "OK", None, 42.0, -71.0), (6, "y", T0, "TIMEOUT", "8 Y ST, T, MA 01001, USA", 42.0, -71.0)]
    return spark.createDataFrame([(*r, 5, 1) for r in rows], LOG_SCHEMA)


def test_refresh_pays_once(spark, scratch):
    def client():
        def lookup_text(location):
            with open(f"{scratch}/calls", "a") as f:
                f.write(location + "\n")
            if location.startswith("3"):
                raise RuntimeError("down")
            return None if location.startswith("5") else ("p", 42.4, -71.0)
        return lookup_text

    run = lambda: jobs.refresh_member_coordinates(lines_df(spark, LINES), gaz_df(spark, GAZ), log_df(spark), members_df(spark), client, f"{scratch}/out", sleep=lambda s: None)
    assert run() == {"lines_gazetteer": 3, "lines_log": 1, "lines_call": 1, "lines_unresolved": 2, "calls": 3, "members_changed": 3}
    table = jobs.read_latest_version(spark, f"{scratch}/out/coordinates").collect()
    # The last line of "bo" has no point, so the one before it counts.
    assert sorted((r.member_id, r.username, r.line_id, r.lat, r.origin) for r in table) == [(0, "ann", 0, 42.0, "gazetteer"), (1, "bo", 1, 42.2, "log"), (2, "cy", 3, 42.4, "call")]
    aside = jobs.read_latest_version(spark, f"{scratch}/out/quarantine").collect()
    assert sorted((r.username, r.reason) for r in aside) == [("dee", "ambiguous"), ("eve", "no_member")]
    again = run()
    assert again["calls"] == 1 and again["members_changed"] == 0
    assert sorted(open(f"{scratch}/calls").read().splitlines()) == [f"{x}, T MA 01001 USA" for x in ("3 C ST", "3 C ST", "4 D ST", "5 E ST")]
    assert spark.read.parquet(f"{scratch}/out/coordinates/_versions").count() == 1


def test_members_without_a_new_point_keep_theirs(spark, scratch):
    load = lambda lines: jobs.write_member_coordinates(load_member_coordinates(lines_df(spark, lines), gaz_df(spark, GAZ), members_df(spark)), scratch)
    assert load(LINES[:1]) == 1
    assert load(["fay,1 A ST,,T,MA,01001,USA"]) == 1
    assert load(["fay,1 A ST,,T,MA,01001,USA"]) == 0
    assert sorted(r.username for r in jobs.read_latest_version(spark, f"{scratch}/coordinates").collect()) == ["ann", "fay"]


def test_new_entries_resolve_later_lines(spark, scratch):
    table = f"{scratch}/gazetteer"
    gaz_df(spark, GAZ).write.parquet(table)
    entries = lookup.extend_gazetteer(log_df(spark), spark.read.parquet(table))
    assert [tuple(r) for r in entries.collect()] == [("2 B ST", "T", "MA", "01001", "USA", 42.25, -71.0, 2)]
    assert jobs.add_gazetteer_entries(entries, table) == 1
    gaz = spark.read.parquet(table)
    assert sorted((r.gaz_id, r.address, r.source) for r in gaz.collect()) == [(0, "1 A ST", "postal"), (1, "2 B ST", "provider")]
    assert {r.line_id for r in lookup.geocode_table(lines_df(spark, LINES), gaz).where("status = 'ok'").collect()} == {0, 1, 4, 5}
    assert lookup.extend_gazetteer(log_df(spark), gaz).count() == 0

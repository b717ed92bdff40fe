"""Gazetteer lookup: ZIP first, then town; unusable and repeated entries."""

from geoforge.operators import gazetteer as gz
from geoforge.operators import lookup

from helpers import gaz_df, lines_df

# Made-up gazetteer rows: a key twice, unusable rows, one town-only entry.
GAZ = [
    ("12 MAIN ST", "LOWELL", "MA", "01852", "USA", 42.5, -71.3),
    ("12 Main Street ", "Lowell", "ma", "1852", "US", 42.4, -71.2),
    ("5 ELM RD", "ALTON", "MA", None, "USA", 42.1, -71.7),
    ("9 OAK AVE", "ALTON", "MA", "01001", "USA", None, -71.0),
    ("9 OAK AVE", "ALTON", "MA", "01001", "USA", 0.0, 0.0),
    ("9 OAK AVE", "ALTON", "MA", "01001", "USA", 95.0, -71.0),
    ("7 PINE LN", "", "MA", "02000", "USA", 41.0, -70.0),
]

LINES = [
    "u1,12 main street,,Lowell,MA,01852,USA,,,",
    "u2,5 Elm Road,,  alton ,Ma,,USA",
    "u3,9 Oak Ave,,Alton,MA,01001,USA",
    "u4,12 MAIN ST,,Nowhere,MA,,USA",
    "u5,7 Pine Lane,Apt 1,,MA,2000,usa",
    "short,row",
    "u6,,,Lowell,MA,01852,USA",
]


def test_geocode_table_statuses(spark):
    out = {r["line_id"]: r for r in lookup.geocode_table(lines_df(spark, LINES), gaz_df(spark, GAZ)).collect()}
    assert (out[0]["status"], out[0]["lat"], out[0]["lng"]) == ("ok", 42.4, -71.2)
    assert (out[1]["status"], out[1]["lat"]) == ("ok", 42.1)
    assert out[2]["status"] == "not_found" and out[2]["lat"] is None
    assert out[3]["status"] == "not_found"
    assert (out[4]["status"], out[4]["lat"]) == ("ok", 41.0)
    assert out[5]["status"] == "malformed" and out[5]["address"] == "row" and out[5]["country"] == ""
    assert out[6]["status"] == "not_found"
    assert out[1]["city"] == "  alton " and out[1]["state"] == "Ma"


def test_lookup_reports_rule(spark):
    out = {r["line_id"]: r["matched_by"] for r in lookup.geocode_lookup(lines_df(spark, LINES), gaz_df(spark, GAZ)).collect()}
    assert out == {0: "zip", 1: "city", 2: None, 3: None, 4: "zip", 6: None}


def test_repeated_gazetteer_keys_never_multiply_rows(spark):
    g = gaz_df(spark, GAZ * 3)
    lines = lines_df(spark, LINES * 4)
    assert lookup.geocode_table(lines, g).count() == len(LINES) * 4


def test_rejects_and_stop(spark):
    lines, g = lines_df(spark, LINES), gaz_df(spark, GAZ)
    rej = {r["line_id"]: r["error"] for r in lookup.geocode_rejects(lines, g).collect()}
    assert rej == {2: "no gazetteer match", 3: "no gazetteer match", 5: "fewer than 7 fields", 6: "no gazetteer match"}
    kept = [r["line_id"] for r in lookup.stop_at_first_failure(lookup.geocode_table(lines, g)).collect()]
    assert sorted(kept) == [0, 1]


def test_stop_keeps_all_rows_without_failure(spark):
    lines = lines_df(spark, LINES[:2])
    kept = lookup.stop_at_first_failure(lookup.geocode_table(lines, gaz_df(spark, GAZ)))
    assert kept.count() == 2


def test_validate_gazetteer_reasons(spark):
    out = {r["gaz_id"]: r["reason"] for r in gz.validate_gazetteer(gaz_df(spark, GAZ)).collect()}
    assert out == {0: None, 1: None, 2: None, 3: "no_coordinates", 4: "zero", 5: "out_of_range", 6: None}


def test_dedupe_gazetteer(spark):
    rows = gz.dedupe_gazetteer(gaz_df(spark, GAZ)).collect()
    main = [r for r in rows if r["k_address"] == "12 MAIN ST"]
    assert len(main) == 1 and (main[0]["lat"], main[0]["n_rows"], main[0]["n_points"]) == (42.4, 2, 2)


def test_many_stored_points_are_joined_without_sorting_the_lines(spark, monkeypatch):
    lines, gaz = lines_df(spark, LINES), gaz_df(spark, GAZ)
    monkeypatch.setattr(gz, "FEW_POINTS", 0)
    found = lookup.geocode_table(lines, gz.stored_lookup_points(gaz))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, lookup.geocode_table(lines, gaz).collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan

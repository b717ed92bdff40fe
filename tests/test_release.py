"""A gazetteer release: only lines whose result changes are rewritten, and only once."""

from geoforge.operators.lookup import geocode_table
from geoforge.operators.release import changed_keys
from geoforge.plans import jobs

from helpers import gaz_df, lines_df

# Made-up lines and entries.
LINES = ["a,1 A Street,,T,MA,01001,USA", "b,1 A ST,,T,MA,,USA", "c,2 B ST,,T,MA,01001,USA", "d,3 C ST,,T,MA,01001,USA", "e,4 D ST,,T,MA,01001,USA", "short", "", "f,5 E ST,,T,MA,01001,USA"]
OLD = [("1 A ST", "T", "MA", "01001", "USA", 42.0, -71.0), ("2 B ST", "T", "MA", "01001", "USA", 42.2, -71.0), ("4 D ST", "T", "MA", "01001", "USA", 42.4, -71.0)]
# One entry moves, one is new, one goes, one more for a known address doesn't count, and one is for an address that no line has.
NEW = [("1 A ST", "T", "MA", "01001", "USA", 41.0, -71.0), *OLD[1:2], ("3 C ST", "", "", "1001", "US", 42.3, -71.0), ("2 B ST", "T", "MA", "01001", "USA", 42.9, -71.0),
       ("9 Z ST", "T", "MA", "01001", "USA", 42.3, -71.0)]


def test_changes_and_second_run(spark, scratch):
    old, new, lines = gaz_df(spark, OLD), gaz_df(spark, NEW), lines_df(spark, LINES)
    geocode_table(lines, old).write.parquet(f"{scratch}/data")
    changes = jobs.apply_gazetteer_release(spark, scratch, old, new)
    assert sorted(map(tuple, changes.collect())) == [
        (0, "ok", 42.0, -71.0, "ok", 41.0, -71.0), (1, "ok", 42.0, -71.0, "ok", 41.0, -71.0),
        (3, "not_found", None, None, "ok", 42.3, -71.0), (4, "ok", 42.4, -71.0, "not_found", None, None)]
    now = sorted(map(tuple, jobs.read_geocoded_table(spark, scratch).collect()))
    assert now == sorted(map(tuple, geocode_table(lines, new).collect()))
    assert jobs.apply_gazetteer_release(spark, scratch, old, new).count() == 0
    assert spark.read.parquet(f"{scratch}/corrections").count() == 4
    # The way back is a release as well.
    assert jobs.apply_gazetteer_release(spark, scratch, new, old).count() == 4
    assert sorted(map(tuple, jobs.read_geocoded_table(spark, scratch).collect())) == sorted(map(tuple, geocode_table(lines, old).collect()))


def test_only_keys_whose_point_changes(spark):
    found = changed_keys(gaz_df(spark, OLD), gaz_df(spark, NEW)).collect()
    assert sorted((r.rule, r.k_address) for r in found) == [("city", "1 A ST"), ("city", "4 D ST"), ("city", "9 Z ST"), ("zip", "1 A ST"), ("zip", "3 C ST"), ("zip", "4 D ST"), ("zip", "9 Z ST")]

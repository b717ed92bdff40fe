"""Approximate jobs on the tables, checked against exact answers computed here."""

import bisect

import pytest
from pyspark.sql import functions as F

from geoforge.operators import members as mem
from geoforge.operators import models, sketches
from geoforge.operators.uploads import location_text, parse_lines, well_formed_lines
from geoforge.functions.dates import utc_date
from geoforge.sources import tables as t

from test_analytics import _brute_kmeans


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_two_percent(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    lines, members = t.address_lines(spark, base), t.members(spark, base)
    est = sketches.approx_distinct_usernames(members, lines).first()["estimate"]
    exact = members.select("username").unionByName(parse_lines(lines, ["line_id"]).select("username")).distinct().count()
    assert abs(est - exact) <= 0.02 * exact
    wf = well_formed_lines(lines, ["line_id", "received_at"])
    truth = {r["day"]: (r["n"], r["d"]) for r in wf.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count("*").alias("n"), F.count_distinct(location_text(wf)).alias("d")).collect()}
    got = sketches.approx_distinct_locations(lines).collect()
    assert len(got) == len(truth)
    for r in got:
        n, d = truth[r["day"]]
        assert r["lines"] == n and abs(r["estimate"] - d) <= 0.02 * d


def test_member_clusters_match_brute_force(spark, data_root):
    base = f"{data_root}/sf0.01"
    g = mem.geocode_member_addresses(t.address_changes(spark, base), t.members(spark, base), t.gazetteer(spark, base))
    pts = g.filter("status = 'ok'").orderBy("member_id").select("member_id", "lat", "lng").collect()
    got = {r["member_id"]: r["cluster"] for r in models.member_location_clusters(g).collect()}
    want = _brute_kmeans([(r["lat"], r["lng"]) for r in pts], 20)
    assert [got[r["member_id"]] for r in pts] == want

"""Synthetic members: exact counts, reproducible draws, pool rules."""

import pytest
from pyspark.sql import functions as F

from geoforge.operators import synth


def pools(spark, names, lines):
    n = spark.createDataFrame(list(enumerate(names)), "pos bigint, name string")
    a = spark.createDataFrame(list(enumerate(lines)), "pos bigint, line string")
    return n, a


# Made-up pools: a header line, padded and repeated names, a town in address2.
NAMES = ["name", " Wren\t", "O'Hara", "van Dyke", "Wren", "ash-lee", "Émile\r"]
LINES = ["ADDRESS,ADDRESS2,CITY,STATE,ZIP,COUNTRY,,,", "4 ELM ST,, Alton, MA, 01001,USA,,,",
         "9 OAK RD, Alton,, MA, 01001,USA", "  7 PINE LN,,Bolt,MA,02000,USA  "]


def test_exact_count_and_rules(spark):
    n, a = pools(spark, NAMES, LINES)
    gen = synth.generate_members(spark, n, a, 500, 7, "pw")
    rows = gen.collect()
    assert len(rows) == 500 and sorted(r["row_id"] for r in rows) == list(range(500))
    for r in rows:
        assert r["first_name"] != "name" and r["address"] != "ADDRESS"
        assert r["username"] == r["first_name"][:1] + r["last_name"]
        assert r["email"] == r["username"] + "@test.com" and r["password"] == "pw" and r["active"]
    assert {r["last_name"] for r in rows} <= {"Wren", "O'Hara", "van Dyke", "ash-lee", "Émile"}


def test_same_rows_for_any_partitioning(spark):
    n, a = pools(spark, NAMES, LINES)
    one = synth.generate_members(spark, n.coalesce(1), a.coalesce(1), 300, 3, "pw").collect()
    many = synth.generate_members(spark, n.repartition(5), a.repartition(3), 300, 3, "pw").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_draws_match_pair_and_address_operators(spark):
    n, a = pools(spark, NAMES, LINES)
    gen = {r["row_id"]: r for r in synth.generate_members(spark, n, a, 50, 11, "pw").collect()}
    pairs = synth.sample_name_pairs(spark, n, 50, 11).collect()
    addrs = {r["row_id"]: r for r in synth.sample_addresses(spark, a, 50, 11).collect()}
    for p in pairs:
        assert gen[p["row_id"]]["first_name"] == p["first_name"]
        assert gen[p["row_id"]]["address"] == addrs[p["row_id"]]["address"]


def test_small_or_negative(spark):
    n, a = pools(spark, NAMES, LINES)
    assert synth.generate_members(spark, n, a, 0, 1, "pw").count() == 0
    with pytest.raises(ValueError):
        synth.generate_members(spark, n, a, -1, 1, "pw")
    tiny, _ = pools(spark, ["name"], LINES)
    with pytest.raises(ValueError):
        synth.sample_name_pairs(spark, tiny, 10, 1)


def test_uniformity_chi_square(spark):
    n, a = pools(spark, NAMES, LINES)
    out = synth.draw_uniformity_check(spark, n, a, 6000, 5)
    per_pool = out.groupBy("pool").agg(
        F.sum("observed").alias("total"),
        F.sum((F.col("observed") - F.col("expected")) ** 2 / F.col("expected")).alias("chi2"),
        F.count("*").alias("cells"),
    ).collect()
    # 99.9% quantiles of chi-square with 5 and 2 degrees of freedom.
    limits = {"first": 20.52, "last": 20.52, "address": 13.82}
    for r in per_pool:
        assert r["total"] == 6000
        assert r["chi2"] < limits[r["pool"]]


def test_address_pool_fields(spark):
    _, a = pools(spark, NAMES, LINES)
    rows = {r["pos"]: r for r in synth.scan_address_pool(a).collect()}
    assert rows[2]["address2"] == " Alton" and rows[2]["city"] == "" and rows[2]["zip"] == " 01001"
    assert rows[3]["address"] == "7 PINE LN" and rows[3]["country"] == "USA"


def test_whole_pool_can_be_drawn(spark):
    n, a = pools(spark, NAMES, LINES)
    got = synth.sample_name_pairs(spark, n, 400, 2, skip_first=False).select("first_pos").distinct().count()
    assert got == len(NAMES)
    assert synth.sample_name_pairs(spark, n, 400, 2).filter("first_pos = 0 OR last_pos = 0").count() == 0

"""Households, clusters, conflicts, fuzzy matches, sketches and row numbering."""

import math
import random

from pyspark.sql import functions as F

from geoforge.functions.geo import haversine_m
from geoforge.operators import gazetteer as gz
from geoforge.operators import sketches
from geoforge.operators.graph import shared_value_components
from geoforge.operators.models import kmeans_points
from geoforge.operators.ordering import ordered_row_numbers

from helpers import gaz_df, lines_df


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randrange(60), f"v{rnd.randrange(25)}") for _ in range(90)]
    pairs += [(i, "hot") for i in range(60, 90)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_value = {}
    for node, value in pairs:
        by_value.setdefault(value, []).append(node)
    for nodes in by_value.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            parent[max(a, b)] = min(a, b)
    nodes = {n for n, _ in pairs}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(pairs, "node bigint, value string")
    got = {r["node"]: r["label"] for r in shared_value_components(df).collect()}
    assert got == expected


def _brute_kmeans(points, k, rounds=100, scale=math.cos(math.radians(42))):
    pts = [(la, lo * scale) for la, lo in points]
    centres = sorted(set(pts))[:k]
    assign = None
    for _ in range(rounds):
        new = [min(range(len(centres)), key=lambda c: ((p[0] - centres[c][0]) ** 2 + (p[1] - centres[c][1]) ** 2, c))
               for p in pts]
        if new == assign:
            break
        assign = new
        for c in range(len(centres)):
            mine = [p for p, a in zip(pts, assign) if a == c]
            if mine:
                centres[c] = (sum(p[0] for p in mine) / len(mine), sum(p[1] for p in mine) / len(mine))
    return assign


def test_kmeans_matches_brute_force(spark):
    rnd = random.Random(5)
    pts = [(42 + rnd.gauss(0, 0.5) + (i % 3), -71 + rnd.gauss(0, 0.5) - (i % 4)) for i in range(300)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "member_id bigint, lat double, lng double")
    got = {r["member_id"]: r["cluster"] for r in kmeans_points(df, 5).collect()}
    assert [got[i] for i in range(300)] == _brute_kmeans(pts, 5)


def test_conflicts_match_brute_force(spark):
    rows = [("1 A ST", "T", "MA", "01001", "USA", 42.0, -71.0), ("1 A ST", "T", "MA", "01001", "USA", 42.001, -71.0),
            ("1 A ST", "T", "MA", "01001", "USA", 42.0002, -71.0), ("2 B ST", "T", "MA", "01001", "USA", 42.0, -71.0),
            ("2 B ST", "T", "MA", "01001", "USA", 42.0001, -71.0)]
    out = gz.gazetteer_conflicts(gaz_df(spark, rows)).collect()
    assert len(out) == 1 and out[0]["k_address"] == "1 A ST" and out[0]["n_points"] == 3
    d = spark.range(1).select(haversine_m(F.lit(42.0), F.lit(-71.0), F.lit(42.001), F.lit(-71.0))).first()[0]
    assert abs(out[0]["max_distance_m"] - d) < 1e-6 and 110 < d < 112


def test_sample_is_reproducible(spark):
    lines = lines_df(spark, [f"u{i},1 A ST,,T,MA,01001,USA" for i in range(5000)])
    a = {r["line_id"] for r in sketches.sample_lines_per_source(lines.repartition(7), 0.01, 9).collect()}
    b = {r["line_id"] for r in sketches.sample_lines_per_source(lines.coalesce(1), 0.01, 9).collect()}
    assert a == b and abs(len(a) - 50) <= 4 * math.sqrt(50 * 0.99) + 1


def test_approx_distinct_within_two_percent(spark):
    members = spark.range(20000).select(F.concat(F.lit("m"), F.col("id")).alias("username"))
    lines = lines_df(spark, [f"m{i},1 A ST,,T,MA,01001,USA" for i in range(15000, 30000)])
    est = sketches.approx_distinct_usernames(members, lines).first()["estimate"]
    assert abs(est - 30000) / 30000 < 0.02


def test_row_numbers_with_a_hot_group(spark):
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 10).cast("string"))).alias("g"),
        (F.lit(5000) - F.col("id")).alias("o"),
    )
    got = ordered_row_numbers(df, ["g"], ["o"], "n", partitions=6).collect()
    by = {}
    for r in got:
        by.setdefault(r["g"], []).append((r["o"], r["n"]))
    for rows in by.values():
        rows.sort()
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))


def test_next_in_order_matches_lead_and_lag(spark):
    from pyspark.sql.window import Window

    from geoforge.operators.ordering import next_in_order

    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 17).alias("g"),
        ((F.col("id") * 7919) % 3000).alias("o"), (F.col("id") * 2).alias("v"),
    )
    w = Window.partitionBy("g").orderBy("o")
    want_lead = {(r["g"], r["o"]): r["x"] for r in df.select("g", "o", F.lead("v").over(w).alias("x")).collect()}
    want_lag = {(r["g"], r["o"]): r["x"] for r in df.select("g", "o", F.lag("v").over(w).alias("x")).collect()}
    got_lead = {(r["g"], r["o"]): r["next_v"] for r in next_in_order(df, ["g"], ["o"], ["v"], partitions=7).collect()}
    got_lag = {(r["g"], r["o"]): r["p_v"] for r in
               next_in_order(df, ["g"], ["o"], ["v"], prefix="p_", descending=True, partitions=5).collect()}
    assert got_lead == want_lead and got_lag == want_lag


def test_duplicate_model_ranks_planted_duplicates_first(spark):
    from datetime import datetime

    from geoforge.operators.models import duplicate_account_model

    rnd = random.Random(11)
    firsts = ["Ann", "Bob", "Cy", "Dee", "Eve", "Fay", "Gus", "Hal"]
    lasts = [f"Last{i}" for i in range(40)]
    rows, addrs, dup_pairs = [], [], set()
    # Made-up accounts: 300 people, 60 of them with a second account that keeps most details.
    for i in range(300):
        f, l = rnd.choice(firsts), rnd.choice(lasts)
        rows.append((i, f[0] + l, f, l, "pw", True, f"{f[0]}{l}{i}@x.org".lower(), datetime(2025, 1, 1), None))
        addrs.append((i, f"{i} MAIN ST", "", "T", "MA", f"{1000 + i % 50:05d}", "USA", i, datetime(2026, 1, 1)))
    for j in range(60):
        src = rows[j]
        new = 1000 + j
        email = src[6] if j % 3 else src[6].upper()
        rows.append((new, src[1], src[2], src[3], "pw", True, email, datetime(2025, 2, 1), None))
        addrs.append((new, f"{j} Main Street", "", "T", "MA", addrs[j][5], "USA", new, datetime(2026, 1, 1)))
        dup_pairs.add((new, j))
    members = spark.createDataFrame(rows, "member_id bigint, username string, first_name string, last_name string, "
                                          "password string, active boolean, email string, created_at timestamp, updated_at timestamp")
    current = spark.createDataFrame(addrs, "member_id bigint, address string, address2 string, city string, state string, "
                                           "zip string, country string, change_id bigint, changed_at timestamp")
    out = duplicate_account_model(members, current).collect()
    scores = {(r["member_id"], r["candidate_id"]): r["p_same_person"] for r in out}
    assert dup_pairs <= set(scores)
    dup = [scores[p] for p in dup_pairs]
    other = [v for p, v in scores.items() if p not in dup_pairs]
    assert other and min(dup) > max(other)


def test_duplicate_candidates_reach_past_the_first_account_of_a_block(spark):
    from geoforge.operators.models import account_details, candidate_pairs

    # Made-up accounts: all share first name and email; 3 and 4 also share an address, 5 is a copy of 4.
    rows = [(i, "Ann", f"Last{i}", "ann@x.org") for i in range(1, 5)] + [(5, "ANN", "Last4", "Ann@x.org "), (6, None, None, None)]
    places = [(1, "1 MAIN ST"), (2, "2 MAIN ST"), (3, "3 MAIN ST"), (4, "3 Main Street"), (5, "3 MAIN ST")]
    members = spark.createDataFrame(rows, "member_id bigint, first_name string, last_name string, email string")
    current = spark.createDataFrame([(i, a, "", "T", "MA", "01001", "USA") for i, a in places],
                                    "member_id bigint, address string, address2 string, city string, state string, zip string, country string")

    def pairs(large_block):
        return sorted((r["candidate_id"], r["member_id"]) for r in candidate_pairs(account_details(members, current), large_block).collect())

    # However small the parts that blocks are compared in, each pair is formed once.
    for large_block in (100, 2, 1):
        assert pairs(large_block) == [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (4, 5)]

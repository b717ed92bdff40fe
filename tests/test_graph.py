"""Components against the obvious answer: chains, stars, repeated and null links."""

import random

from geoforge.operators.graph import linked_components, shared_value_components


def test_long_chain_is_one_component(spark):
    ids = list(range(300))
    random.Random(3).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a bigint, b bigint")
    found = {r.node: r.component for r in linked_components(links).collect()}
    assert found == {i: 0 for i in range(1, 300)}


def test_components_match_union_find(spark):
    rnd = random.Random(8)
    pairs = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(230)]
    parent = list(range(400))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    links = spark.createDataFrame(pairs + pairs[:20] + [(None, 3), (4, None)], "a bigint, b bigint")
    found = {r.node: r.component for r in linked_components(links).collect()}
    assert found == {i: root(i) for i in range(400) if root(i) != i}


def test_no_links(spark):
    assert linked_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_shared_values_link_a_chain_of_members(spark):
    # Members i and i + 1 share value i: 150 members in one long chain, and one apart.
    rows = [(i, f"v{i}") for i in range(150)] + [(i + 1, f"v{i}") for i in range(149)] + [(999, "alone")]
    labels = {r.node: r.label for r in shared_value_components(spark.createDataFrame(rows, "node bigint, value string")).collect()}
    assert labels == {i: 0 for i in range(150)} | {999: 999}

"""Connected components of large graphs in few rounds, without materialising pairs.

Each round lets every node pass its smallest neighbour on, first to its larger
neighbours, then to its smaller ones.  Long chains fold up quickly, so a chain
of thousands of links needs about as many rounds as its length has digits in
binary.  A round consists of grouped minimums (partially aggregated, so a hot
node costs one row per task) and joins on the node, which adaptive execution
splits where a node has very many links.  Rounds go on until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoforge.session import stored


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of the graph with an undirected link per row of ``links``.

    Returns ``(node, component)`` for every node that has a link to another
    node and isn't the smallest of its component; ``component`` is the smallest
    node reachable.  Nodes can have any type that can be ordered.  Rows with a
    null on either side link nothing.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"), F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = stored(edges.where(edges[2]).where("node <> to").select("node", "to").distinct(), "links")
    mark = _mark(edges)
    while True:
        both = edges.union(edges.select("to", "node"))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        outward = both.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        least = outward.groupBy("node").agg(F.min("to").alias("low"))
        inward = outward.join(least, "node").where("to <> low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        edges = stored(inward.union(least).distinct(), "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            return edges.withColumnRenamed("to", "component")


def _mark(edges: DataFrame) -> tuple:
    """Count and combined hash of distinct links: equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to")), F.sum(F.hash("node", "to").cast("long"))).first())


def shared_value_components(membership: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """Component label (smallest node id) of every node in ``membership(node, value)``.

    Nodes that share a value belong together.  Each is linked to the smallest
    node with that value, so a value shared by a million nodes adds a million
    links, never a trillion pairs.
    """
    pairs = stored(membership.select(F.col(node).alias("node"), F.col(value).alias("value")).distinct(), "members")
    first = pairs.groupBy("value").agg(F.min("node").alias("first"))
    found = linked_components(pairs.join(first, "value"), "node", "first")
    labels = pairs.select("node").distinct().join(found, "node", "left")
    return labels.select(F.col("node").alias(node), F.coalesce("component", "node").alias("label"))

"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its smallest neighbour (or to itself)."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # A stored table lets adaptive execution split the join where one node has most of the links.
    least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
    return both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    least = stored(links.groupBy("b").agg(F.min("a").alias("m")), "least")
    moved = links.join(least, "b").filter("a <> m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("m").alias("a"), "b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it is connected to.

    Stars are contracted until every node hangs directly on its root. Each step moves at most one
    row per link and keeps nothing on the driver but a count and a checksum. A node linked with a
    large share of all others only makes a skewed join, which adaptive execution splits. Links with
    a null end, and links of a node with itself, are ignored.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .filter("a < b").distinct(), "links")
    state = _state(links)
    while state[0]:
        links = stored(_to_smallest(_towards_smaller(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)

"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.session import join_path, stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """Connected components: (node, component) for every node of ``links``
    (columns a and b, of one type) that is linked to another one; component is
    the smallest node reachable. Tables of the search go to ``folder``.

    Alternates two steps that hang each node's neighbours on the smallest one
    until nothing changes, which takes a logarithmic number of passes even
    for long chains. A node with very many links is never gathered: only its
    smallest neighbour is."""
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before, turn = stored(links, join_path(folder, "links-0")), None, 0
    while True:
        turn += 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # every larger neighbour of a node goes to the smallest of all neighbours
        large = links.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a").select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        # every smaller neighbour, and the node itself, goes to the smallest of them
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(small, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        links = stored(hung.where("a != b").distinct(), join_path(folder, f"links-{turn}"))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import save


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Join each (u, v) with the smallest neighbour of u; u itself counts."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; root is the smallest node it reaches.

    ``links`` has two long columns, u and v.  Each round first points the larger
    neighbours of every node at its smallest neighbour, then the smaller ones.
    The table never holds more rows than links, and a saved copy per round keeps
    plans short.  It ends when a round changes nothing, after about log(n) rounds.
    """
    edges = save(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _towards_smallest(large)
        small = near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = save(small.unionByName(near.select("u", F.col("m").alias("v"))).distinct(), "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state

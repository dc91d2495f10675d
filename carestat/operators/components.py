"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.storage import stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; component is the smallest node id reachable.

    Alternates two contractions until the edges no longer change: every node hands
    its larger neighbours to its smallest neighbour, then its smaller ones. Each
    component shrinks to a star around its smallest node in a number of passes that
    grows with the logarithm of its size, however its links are ordered. No pass
    gathers a node's neighbours in one place, so a hub with very many links stays
    spread over tasks. Null ends and self-links are ignored; an edge table without
    usable edges gives an empty result.
    """
    a, b = F.col(src), F.col(dst)
    links = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    seen = _fingerprint(links)
    while seen[0]:
        links = stored(_to_smallest(_to_smallest(links, both_ways=True), both_ways=False))
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Relink neighbours to the smallest of each node's neighbourhood; edges stay (larger u, smaller v)."""
    around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if both_ways else links
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = around.join(smallest, "u")
    if both_ways:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select("u", F.col("m").alias("v"))
        )
    return moved.distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

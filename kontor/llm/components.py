"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest vertex reachable from every linked vertex: (vertex, component).

    ``links`` holds two long columns ``a`` and ``b``. Each step points every
    vertex, and every larger neighbour, at the smallest neighbour seen, and
    stops when nothing changes; steps grow with the logarithm of the longest
    chain. No step joins or collects the neighbours of a vertex, so a vertex
    with very many links is only a few partial minima. Each step is written to
    the shared work folder.
    """
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    state = None
    while True:
        # Larger neighbours move to the smallest neighbour of their vertex ...
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (links.select(F.col("b").alias("a"), F.col("a").alias("v"))
                 .join(smallest, "a").select(F.col("v").alias("a"),
                                             F.col("low").alias("b")))
        # ... then smaller ones, and the vertex itself, to the smallest of those.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))))
        links = stored(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            break
        state = now
    roots = links.select("b").distinct().select(F.col("b").alias("vertex"),
                                                F.col("b").alias("component"))
    return links.select(F.col("a").alias("vertex"),
                        F.col("b").alias("component")).union(roots)

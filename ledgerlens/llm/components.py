"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.paths import require_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) per node of ``links`` (columns a and b, bigint); component is the smallest node reached.

    Each round links the larger neighbours of every node to its smallest one,
    then its smaller neighbours likewise, until every node hangs directly on
    its component's smallest.  The number of rounds grows with the logarithm
    of the graph's size.  Neighbours are never gathered into one row: a node
    with very many of them is reduced by a minimum and a join, which adaptive
    execution splits.  Links of a node to itself and repeated links are
    ignored, and an empty input gives an empty result.
    """
    require_checkpoint_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    stars = links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    seen = None
    while (state := stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = stars.unionByName(stars.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(a, F.min("b")).alias("m"))
        large = both.join(least, "a").filter(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(b.alias("a"), F.col("m").alias("b")).filter(a != b)
        stars = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    return stars.select(a.alias("node"), b.alias("component")).unionByName(
        stars.select(b.alias("node"), b.alias("component")).distinct()
    )

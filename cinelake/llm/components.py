"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for ``edges`` (``a``, ``b``).

    Alternates two star steps that hang every node's neighbours on the
    smallest of them, until nothing moves; the number of steps grows with the
    logarithm of the longest chain. Only minimums are gathered per node, so a
    node may have any number of neighbours. Nodes without edges are not listed.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("to"))
        hung = wide.join(least, "a")
        links = hung.select("b", "to").union(least.select("a", "to")).toDF("a", "b").where("a <> b").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.toDF("node", "component").union(roots).distinct()

"""Connected components of a large graph, without gathering any of it on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.session import materialize


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    In each round every node hands its smallest neighbour to its larger and
    then to its smaller neighbours, until only links to the smallest node are
    left.  Rounds grow with the logarithm of the longest path.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    for _ in range(most_rounds):
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = links.select(F.col("a").alias("far"), F.col("b").alias("a"))  # far > a
        links = larger.join(low, "a").select(F.col("far").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = materialize(links.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
            .select("l.*").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("the components did not settle")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())

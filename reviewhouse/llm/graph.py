"""Connected components of a graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.rows import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every id in ``links`` (``a``, ``b``).

    Every id is linked in turn to the smallest of its neighbours, first its
    larger and then its smaller neighbours with it, until only stars remain.
    The number of rounds grows with the logarithm of the longest path, and no
    round has more links than the one before has links and ids.
    """
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Every larger neighbour of an id is linked to the smallest id around it.
        around = links.select(both).select("l.*")
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Every smaller neighbour of an id, and the id itself, is linked to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        links = stored(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(links.select(F.col("b"), F.col("b"))).distinct()

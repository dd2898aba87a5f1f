"""Connected components of a graph of links, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import stored


def _towards_smallest(links: DataFrame, below: bool) -> DataFrame:
    """One star step.  Every node ``a`` hooks some of its neighbours ``b`` onto
    the smallest node it sees: the larger ones, or with ``below`` the smaller
    ones and itself."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    hooked = links.join(smallest, "a")
    if below:
        hooked = hooked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            smallest.select("a", F.col("least").alias("b")))
    else:
        hooked = hooked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hooked.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node.

    ``links`` has columns ``a`` and ``b`` of one sortable type; direction,
    repeats and self links don't matter.  Large-star and small-star steps
    alternate until the links no longer change; each turn stores the links in
    the shared folder.  No node's neighbours are ever gathered.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both, below=False)
        pairs = stored(_towards_smallest(large, below=True), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

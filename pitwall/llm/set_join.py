"""Classes of similar sets, without comparing all pairs of a crowd.

Put each set's members in one order, rare ones first.  Two similar sets share
so many that the first shared one comes early in both, with enough members
after it.  What a crowd has in common comes late and pairs nobody.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.rows import stored

BLOCK_ROWS = 2000  # sets with a member in common that one block of comparisons holds


def with_both_sides(pairs: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    """Pairs ``a``, ``b`` with the ``columns`` of both items as ``a_...`` and ``b_...``.

    Few items are in a pair as a rule.  The pairs are stored first, so Spark
    knows their size and, where it is small, leaves the other items in place.
    """
    pairs = stored(pairs.select("a", "b"), "pairs")
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    found = items.join(wanted, "key", "left_semi")
    for side in "ba":
        pairs = pairs.join(found.select(F.col("key").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
    return pairs


def _in_parts(sets: DataFrame, classes: DataFrame | None) -> DataFrame:
    if classes is None:
        return sets.withColumn("part", F.col("key"))
    return (sets.join(classes.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("part", F.coalesce("component", "key")).drop("component"))


def _early_members(grams: DataFrame, similarity: float) -> DataFrame:
    """The members that a similar set of another part can share first, with
    ``left``, how many of the set come from there on."""
    # What only one part has pairs nobody; it counts as rarest.
    part = F.xxhash64("part")  # short numbers keep the largest shuffle small
    common = (grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min(part).alias("low"), F.max(part).alias("high"))
              .where("low != high").select("gram", "n"))
    latest_first = Window.partitionBy("key").orderBy(F.desc("n"), F.desc("gram"))
    return (grams.join(common, "gram").withColumn("left", F.row_number().over(latest_first))
            .where(F.col("left") >= similarity * F.col("size") - 1e-6).select("key", "size", "gram", "left"))


def _least_shared(similarity: float, a: str, b: str) -> F.Column:
    return similarity / (1 + similarity) * (F.col(a) + F.col(b)) - 1e-6


def _hub_pairs(early: DataFrame, similarity: float) -> DataFrame:
    """Each member's sets, paired with the one that has the fewest rarer members.

    That one is the closest to what a crowd has in common: what is similar to
    any other of the crowd is, as a rule, similar to it.
    """
    hubs = (early.groupBy("gram").agg(F.max_by(F.struct("key", "part", "size", "left"), F.struct(F.col("left") / F.col("size"), "key")).alias("hub"),
                                      F.min("part").alias("low"), F.max("part").alias("high"))
            .where("low != high").select("gram", "hub.*").toDF("gram", "hub", "hub_part", "hub_size", "hub_left"))
    met = early.join(hubs, "gram").where((F.col("part") != F.col("hub_part")) & (
        F.least("left", "hub_left") >= _least_shared(similarity, "size", "hub_size")))
    return met.select(F.greatest("key", "hub").alias("a"), F.least("key", "hub").alias("b")).distinct()


def _all_pairs(early: DataFrame, similarity: float) -> DataFrame:
    """Every pair of sets of different parts that can be similar."""
    shorter = 2 * similarity / (1 + similarity)  # least shared part of the smaller set
    # Pairs within a member's largest part are never formed.
    groups = (early.groupBy("gram", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("gram")
              .agg(F.max_by("part", "n").alias("largest"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts"))
              .where("parts > 1").select("gram", "largest", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    placed = early.join(groups, "gram").withColumn("inner", F.col("part") == F.col("largest"))
    a = (placed.where(F.col("left") >= shorter * F.col("size") - 1e-6)
         .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
         .withColumn("inner", F.explode(F.when(F.col("inner"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
         .select("gram", "block", "inner", *[F.col(c).alias(f"a_{c}") for c in ("key", "part", "size", "left")]))
    b = placed.select("gram", F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("block"), "inner",
                      *[F.col(c).alias(f"b_{c}") for c in ("key", "part", "size", "left")])
    met = a.join(b, ["gram", "block", "inner"]).where(
        (F.col("a_part") != F.col("b_part")) & (F.col("a_size") <= F.col("b_size"))
        & (F.least("a_left", "b_left") >= _least_shared(similarity, "a_size", "b_size")))
    return met.select(F.greatest("a_key", "b_key").alias("a"), F.least("a_key", "b_key").alias("b")).distinct()


def linked_classes(grams: DataFrame, similarity: float, verified: Callable[[DataFrame], DataFrame],
                   links: DataFrame | None = None, classes: DataFrame | None = None) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all sets linked to another.

    ``grams`` holds a row for each distinct member ``gram`` of the set ``key``
    with ``size`` members.  Of the pairs ``a``, ``b`` that can have a Jaccard
    ``similarity``, ``verified`` keeps the linked ones.  Crowds are first joined
    through hubs; then every pair left between classes is looked at, so no link
    between classes is lost.  ``links`` found before, with their ``classes``,
    spare comparisons.
    """
    early = stored(_early_members(_in_parts(grams, classes), similarity), "early_members")
    for pairs in (_hub_pairs, _all_pairs):
        found = stored(verified(pairs(_in_parts(early, classes), similarity)), "links")
        links = found if links is None else links.union(found)
        if classes is None or not found.isEmpty():
            classes = components(links)
    return classes

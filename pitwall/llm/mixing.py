"""Mixing sources to target weights by Sainte-Laguë apportionment.

Targets come from weights, capped at a number of repeats of each source.  The
mix is cut into blocks of equal word counts, small enough for the lightest
source; sources get whole numbers of a shard's blocks by the highest quotients
target / (2k + 1).  A source's blocks are then filled with its documents in a
seeded random order, starting over when all are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.rows import Rows
from pitwall.llm.tape import bucket_count, on_tape, stratum_of

UNBOUNDED = Window.unboundedPreceding
LIGHTEST = 8  # blocks of a shard that the source with the smallest target gets at least


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``weight`` by the sources' code point order, null last, repeating."""
    order = Window.orderBy((F.col("t_stratum") == "").cast("int"), "t_stratum")
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")))


def capped_targets(sizes: DataFrame, repeats: int) -> DataFrame:
    """Add ``target``: all words shared by ``weight``, no source above
    ``repeats`` times its own words, the excess shared among the others.

    Sources fill up in the order of cap over weight, so running sums over the
    sources in that order find the ones that are full.  One row per source.
    """
    caps = sizes.withColumns({"cap": F.col("t_sum") * float(repeats), "full_at": F.col("t_sum") / F.col("weight")})
    order, everything = Window.orderBy("full_at", "t_stratum"), Window.partitionBy()
    before = order.rowsBetween(UNBOUNDED, -1)
    left = F.sum("t_sum").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = caps.withColumn("full", F.col("cap") * weight_left <= left * F.col("weight"))
    open_words = (F.sum("t_sum").over(everything)
                  - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything))
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return level.withColumn("target", F.when(F.col("full"), F.col("cap"))
                            .otherwise(F.col("weight") * open_words / open_weight))


def block_quotas(targets: DataFrame, blocks: int) -> DataFrame:
    """``quota`` of one shard's ``blocks`` for every source that is not full,
    by the highest quotients; ``open_words`` is what the shards share.

    There are more blocks than asked for if a light source needs them.
    """
    open_sources = targets.where(~F.col("full"))
    everything = Window.partitionBy()
    votes = open_sources.select("t_stratum", "target", F.sum("target").over(everything).alias("open_words"),
                                F.count(F.lit(1)).over(everything).alias("parties"))
    needed = F.ceil(LIGHTEST * F.col("open_words") / F.min("target").over(everything)) + F.col("parties")
    votes = votes.withColumn("blocks", F.greatest(F.lit(blocks).cast("long"), needed))
    # Every source wins at least and at most so many seats; only the quotients between them matter.
    share = F.col("target") / F.col("open_words")
    sure = F.greatest(F.lit(0).cast("long"), F.floor(share * (F.col("blocks") - F.col("parties") / 2) - 0.5))
    most = F.floor(share * (F.col("blocks") + F.col("parties") / 2) + 0.5)
    votes = votes.withColumn("sure", sure).withColumn("free", F.col("blocks") - F.sum("sure").over(everything))
    quotients = votes.select("*", F.explode(F.sequence("sure", most)).alias("k"))
    ranked = quotients.withColumn("seat", F.row_number().over(
        Window.orderBy(F.desc(F.col("target") / (2 * F.col("k") + 1)), "t_stratum")))
    return ranked.groupBy("t_stratum").agg(
        (F.first("sure") + F.sum((F.col("seat") <= F.col("free")).cast("long"))).alias("quota"),
        F.first("open_words").alias("open_words"), F.first("blocks").alias("blocks"))


def _filled(rows: Rows, buckets: int, weights: Sequence[float], repeats: int, shards: int, blocks: int, seed: int,
            source: str, identity: Sequence[str], text: str) -> DataFrame:
    """The rows with ``m_shards``, the shard of each of their copies."""
    keyed = rows.df.withColumns({
        "t_stratum": stratum_of(rows[source]), "t_size": word_count(rows[text]),
        "t_key": F.xxhash64(*[rows[c] for c in identity], F.lit(seed))})
    sizes = keyed.groupBy("t_stratum").agg(F.sum("t_size").alias("t_sum"))
    targets = capped_targets(cycled_weights(sizes, weights), repeats)
    filled = targets.join(block_quotas(targets, blocks), "t_stratum", "left").select(
        "t_stratum", "target", "t_sum",
        (F.max(F.col("open_words") / F.col("blocks")).over(Window.partitionBy()) / shards).alias("block"),
        F.when(F.col("full"), F.col("cap")).otherwise(
            F.least("cap", F.col("quota") * F.col("open_words") / F.col("blocks"))).alias("fill"))
    # A copy is in if the middle of its place on the source's tape is within the quota.
    middle = F.col("t_before") + F.col("t_size") / 2
    starts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda c: c * F.col("t_sum") + middle),
                      lambda at: at < F.col("fill"))
    # Sources start at different shards, or the first one would get all that have a single document.
    block, first = F.coalesce("block", F.lit(1.0)), F.pmod(F.xxhash64("t_stratum"), F.lit(shards))
    return on_tape(keyed, buckets).join(filled, "t_stratum").withColumn(
        "m_shards", F.transform(starts, lambda at: F.pmod(F.floor(at / block) + first, F.lit(shards)).cast("int")))


def mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, shards: int = 8,
            blocks: int = 16_384, seed: int = 23, source: str = "source",
            identity: Sequence[str] = ("doc_id", "text"), text: str = "text") -> DataFrame:
    """Every row with ``size`` (words), ``source_size``, ``target`` (its
    source's), ``copies`` (0 to ``repeats``), ``taken`` (``copies`` x ``size``)
    and ``shards`` (the shard of each copy).

    ``blocks`` is the least number of blocks in a shard; a source's words come
    within half a document and half a block per shard of its target.  Sources
    that are full enter whole.  Null texts have no words; the null source is
    weighed last.  Repeated rows count apart.  An empty table, or one without
    words, takes nothing.  Existing columns of these names are replaced.
    """
    rows = Rows(docs)
    laid = _filled(rows, bucket_count(docs), weights, repeats, shards, blocks, seed, source, identity, text)
    copies = F.size("m_shards")
    return rows.restored(laid, size=F.col("t_size"), source_size=F.col("t_sum"), target=F.col("target"), copies=copies,
                         taken=copies * F.col("t_size"), shards=F.col("m_shards"))


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, shards: int = 8,
          blocks: int = 16_384, seed: int = 23, source: str = "source",
          identity: Sequence[str] = ("doc_id", "text"), text: str = "text") -> DataFrame:
    """The mix itself, in the input's columns: each row as often as
    ``mixture`` copies it."""
    rows = Rows(docs)
    laid = _filled(rows, bucket_count(docs), weights, repeats, shards, blocks, seed, source, identity, text)
    return rows.restored(laid.withColumn("m_shard", F.explode("m_shards")))

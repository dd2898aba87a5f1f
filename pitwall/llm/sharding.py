"""Shards that all have the corpus's mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by
a seeded hash and ranked; rank over source size is a row's fractional rank.
In the order of fractional ranks every stretch holds each source in its
proportion, so that order is cut into shards of equal row counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.rows import Rows
from pitwall.llm.tape import bucket_count, on_tape, stratum_of

PHASES = 1024  # places within a row's share of its source


def stretch_of(rank: str, total: str, stretches: int) -> Column:
    """Which of so many equal stretches of (0, 1) a row's fractional rank lies in.

    Decimals, as the product outgrows a long from some billions of rows on.
    """
    return F.expr(f"(cast({rank} as decimal(25,0)) * {stretches}) div ({PHASES} * cast({total} as decimal(25,0)))")


def stratified_shards(docs: DataFrame, shards: int = 8, seed: int = 17, source: str = "source",
                      identity: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """Every row with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place
    in the shard, gapless from 0.

    Row counts of any two shards differ by one at most.  A null source is a
    source of its own; null ids and texts are ordinary values.  Repeated rows
    get slots of their own.  An empty table gives an empty result.  Existing
    ``shard`` and ``slot`` columns are replaced.
    """
    rows, buckets = Rows(docs), bucket_count(docs)
    keyed = rows.df.withColumns({
        "t_stratum": stratum_of(rows[source]), "t_size": F.lit(1).cast("long"),
        "t_key": F.xxhash64(*[rows[c] for c in identity], F.lit(seed))})
    # A row's fractional rank lies within its share of (0, 1), at a phase of its
    # source's own: else all sources of a single row would meet in the middle.
    # Whole numbers keep the cut into stretches exact.
    phase = F.pmod(F.xxhash64("t_stratum", F.lit(seed)), F.lit(PHASES))
    ranked = on_tape(keyed, buckets).withColumn("s_rank", PHASES * F.col("t_before") + phase).withColumn(
        "s_stretch", stretch_of("s_rank", "t_total", buckets))
    stretches = ranked.groupBy("s_stretch").agg(F.count(F.lit(1)).alias("s_rows"))
    earlier = Window.orderBy("s_stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.select("s_stretch", F.coalesce(F.sum("s_rows").over(earlier), F.lit(0)).alias("s_offset"),
                               F.sum("s_rows").over(Window.partitionBy()).alias("s_all"))
    inside = Window.partitionBy("s_stretch").orderBy(F.col("s_rank") / F.col("t_total"), "t_stratum", "t_key")
    placed = (ranked.join(offsets, "s_stretch")
              .withColumn("s_place", F.col("s_offset") + F.row_number().over(inside) - 1)
              .withColumn("s_shard", F.expr(f"(s_place * {shards}L) div s_all")))
    first = F.expr(f"(s_shard * s_all + {shards - 1}L) div {shards}L")
    return rows.restored(placed, shard=F.col("s_shard").cast("int"), slot=F.col("s_place") - first)

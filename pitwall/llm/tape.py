"""Running totals in a seeded random order, without one task per group.

Rows of a stratum (a source, say) are laid on a tape in an order that only a
hash decides.  The tape is cut into buckets of bounded size: a row's place is
the total of the buckets before its own plus what comes before it inside its
bucket.  A stratum that holds a third of all rows is thus many buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def stratum_of(source: Column) -> Column:
    """A source as a text that is never null; the null source sorts apart."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def bucket_count(df: DataFrame) -> int:
    """Buckets for the whole table; grows with it, so buckets stay small."""
    return 16 + df.count() // ROWS_PER_BUCKET


def on_tape(df: DataFrame, buckets: int) -> DataFrame:
    """Add ``t_before`` and ``t_total``: the sum of ``t_size`` over the rows
    of the same ``t_stratum`` that come earlier by ``t_key``'s order, and over
    all of them."""
    cut = df.withColumn("t_bucket", F.pmod("t_key", F.lit(buckets)))
    sums = cut.groupBy("t_stratum", "t_bucket").agg(F.sum("t_size").alias("t_sum"))
    whole = Window.partitionBy("t_stratum")
    earlier = whole.orderBy("t_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("t_stratum", "t_bucket", F.coalesce(F.sum("t_sum").over(earlier), F.lit(0)).alias("t_offset"),
                          F.sum("t_sum").over(whole).alias("t_total"))
    inside = (Window.partitionBy("t_stratum", "t_bucket").orderBy("t_key")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.join(offsets, ["t_stratum", "t_bucket"])
            .withColumn("t_before", F.col("t_offset") + F.coalesce(F.sum("t_size").over(inside), F.lit(0)))
            .drop("t_bucket", "t_offset"))

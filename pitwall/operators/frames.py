"""Window frames and small helpers shared by the history operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import shared_dir

UNBOUNDED = Window.unboundedPreceding


def prior(partition: Sequence[str], order: Sequence[str | Column]):
    """Every earlier row of the partition (the current row excluded)."""
    return Window.partitionBy(*partition).orderBy(*order).rowsBetween(UNBOUNDED, -1)


def last_n(partition: Sequence[str], order: Sequence[str | Column], n: int):
    """The ``n`` rows before the current one."""
    return Window.partitionBy(*partition).orderBy(*order).rowsBetween(-n, -1)


def running(partition: Sequence[str], order: Sequence[str | Column]):
    """Every row up to and including the current one."""
    return Window.partitionBy(*partition).orderBy(*order).rowsBetween(UNBOUNDED, 0)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def flag(cond: Column) -> Column:
    """A 0/1 integer that is 0 when the condition is null."""
    return F.coalesce(cond.cast("int"), F.lit(0))


def latest_by(value: str | Column, *order: str | Column) -> Column:
    """The value of the latest row by ``order`` among rows where it is not null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, F.when(v.isNotNull(), F.struct(*order)))


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    name: str = "column_name", value: str = "value") -> DataFrame:
    """Long ``(ids..., name, value)`` rows, one per column, values cast to text."""
    return df.select(*ids, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        list(ids), list(columns), name, value)


def _ranged(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """The rows in the given order with ``_part`` and ``_local``, their
    partition and 1-based place in it, stored in the shared folder.

    Spark samples the partitions' boundaries anew for every use of a
    range-partitioned frame; stored, each row keeps the place it has.
    """
    path = shared_dir(df.sparkSession, "ranged")
    number = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_number", number)
    ranged.write.parquet(path)
    stored = df.sparkSession.read.schema(ranged.schema).parquet(path)
    return stored.withColumns({"_part": F.shiftright("_number", 33),
                               "_local": F.col("_number").bitwiseAND(F.lit((1 << 33) - 1)) + 1}).drop("_number")


def ordered_index(df: DataFrame, order: Sequence[Column | str], name: str = "row_num") -> DataFrame:
    """The 1-based position of every row in a total order, computed without
    gathering the rows into one task.

    A row's place is its place inside its range partition plus the number of
    rows in earlier partitions.  Those counts form a table with one row per
    partition, which is the only part that is broadcast.  ``order`` must be
    total (end it with a unique key).
    """
    ranged = _ranged(df, order)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(UNBOUNDED, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def sum_before(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], value: str, name: str) -> DataFrame:
    """For every row, the sum of ``value`` over rows of its group that come
    earlier in ``order`` (which must be unique within the group).

    Like ``ordered_index`` this never gathers a whole group into one task:
    each range partition on (group, order) sums its own rows, and a table with
    one row per (partition, group) carries the totals of earlier ones in.
    """
    ranged = _ranged(df, [*group, *order])
    local = Window.partitionBy("_part", *group).orderBy("_local").rowsBetween(UNBOUNDED, -1)
    summed = ranged.withColumn("_inside", F.coalesce(F.sum(value).over(local), F.lit(0)))
    totals = ranged.groupBy("_part", *group).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(UNBOUNDED, -1)
    offsets = totals.select(F.col("_part").alias("_of_part"), *[F.col(g).alias(f"_of_{g}") for g in group],
                            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    # Null-safe on the group keys: a null group is a group like any other.
    same = F.col("_part") == F.col("_of_part")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return (summed.join(offsets, same, "left").withColumn(name, F.coalesce("_offset", F.lit(0)) + F.col("_inside"))
            .drop("_part", "_local", "_of_part", "_inside", "_offset", *[f"_of_{g}" for g in group]))


def place_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str) -> DataFrame:
    """The 1-based place of every row in its group, however large the group.
    ``order`` must be unique within the group."""
    placed = sum_before(df.withColumn("_one", F.lit(1)), group, order, "_one", "_before")
    return placed.withColumn(name, (F.col("_before") + 1).cast("int")).drop("_one", "_before")


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """The exact median of each column that has values.

    Values are counted first and the counts summed in order over all tasks, so
    no task holds a whole column.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "_column", "_value")
    counts = values.where(F.col("_value").isNotNull()).groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_rows"))
    placed = sum_before(counts, ["_column"], ["_value"], "_rows", "_before")
    totals = placed.groupBy("_column").agg(F.sum("_rows").alias("_all"))
    # The one or two values that cover the middle of the column.
    middle = placed.join(totals, "_column").where("2 * _before <= _all AND 2 * (_before + _rows) >= _all")
    return {r["_column"]: r["_median"] for r in middle.groupBy("_column").agg(F.avg("_value").alias("_median")).collect()}

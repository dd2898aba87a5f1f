"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import shared_dir


class Rows:
    """Input rows under private column names.

    Operators add working columns freely: whatever the input's own columns
    are called, even twice the same, they cannot clash with them.
    """

    def __init__(self, df: DataFrame):
        self.names = df.columns
        self.df = df.toDF(*[f"in_{i}" for i in range(len(self.names))])

    def __getitem__(self, name: str) -> Column:
        lowered = [n.lower() for n in self.names]
        if name.lower() not in lowered:
            raise KeyError(f"the input has no column {name!r}; it has {self.names}")
        return F.col(f"in_{lowered.index(name.lower())}")

    def restored(self, df: DataFrame, **added: Column) -> DataFrame:
        """The input's columns under their own names, with the added ones.

        An added column takes the place of an input column of the same name.
        """
        new = {name.lower(): column.alias(name) for name, column in added.items()}
        own = [new.pop(n.lower(), F.col(f"in_{i}").alias(n)) for i, n in enumerate(self.names)]
        return df.select(*own, *new.values())


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns' values only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def bounded_sample(df: DataFrame, label: str, text: str, per_label: int, max_labels: int = 1000) -> list:
    """About ``per_label`` rows of every label, as (label, text bytes, weight).

    A row's hash decides whether it is in, so reruns agree.  The weight is
    the number of rows that the sampled row stands for.  At most
    ``max_labels`` labels, the most frequent, are learned.
    """
    df = df.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in
              df.groupBy(label).count().orderBy(F.desc("count"), label).limit(max_labels).collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    chosen = (df.where(unit_hash(F.col(text), F.lit(29)) < F.element_at(share, F.col(label)))
              .select(F.col(label).alias("label"), F.col(text).cast("binary").alias("text"))
              .orderBy(F.xxhash64("text"), "text").limit(2 * per_label * len(counts)).collect())
    kept: dict = {}
    for r in chosen:
        kept[r.label] = kept.get(r.label, 0) + 1
    return [(r.label, bytes(r.text), counts[r.label] / kept[r.label]) for r in chosen]


def thinned(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, never over twice as many, chosen by their key's
    hash: few enough to send to every executor."""
    return df.where(unit_hash(F.col(key), F.lit(31)) < rows / max(rows, df.count())).limit(2 * rows)

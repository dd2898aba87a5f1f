"""Tables in hash buckets, of which a merge replaces only those it touches.

Parquet files can't be changed in place.  Rows lie in buckets by the hash of
their key, so a merge reads and writes the buckets of the keys it is about
and leaves the files of all others as they are.  A small list says in which
version's folder each bucket now lies; writing the list publishes the merge.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64
BUCKET = "_bucket"


def _folder(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


class BucketedTable:
    """A table at ``path`` whose rows are dealt by ``keys``.

    The number of buckets is fixed when the table is first written; choose it
    so that a bucket is worth a few files at most.  Versions are numbers that
    rise, such as the ids of micro-batches: writing one again replaces it, so
    a batch may be replayed.  Files of replaced buckets stay for readers that
    still use them; whoever owns the folder decides when they go.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, buckets: int = BUCKETS):
        self.spark, self.path, self.keys, self.schema = spark, path, list(keys), schema
        places = self._places(None)
        self.buckets = places["buckets"] if places else buckets

    def _places(self, before: int | None) -> dict | None:
        """The list of the latest version, or of the latest one before another."""
        fs, folder = _folder(self.spark, f"{self.path}/lists")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        versions = [int(n[2:]) for n in names if n.startswith("v=") and fs.exists(_folder(self.spark, f"{self.path}/lists/{n}/_SUCCESS")[1])]
        versions = [v for v in versions if before is None or v < before]
        return self.spark.read.parquet(f"{self.path}/lists/v={max(versions)}").first().asDict() if versions else None

    def bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched_by(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of some rows: never more than the table has."""
        return sorted(r[0] for r in rows.select(self.bucket_of()).distinct().collect())

    def locations(self, before: int | None = None) -> dict[int, str]:
        """The folder of every bucket that has rows."""
        places = self._places(before)
        return {b: f"{self.path}/data/v={v}/{BUCKET}={b}" for b, v in places["versions"].items()} if places else {}

    def read(self, buckets: Collection[int] | None = None, before: int | None = None) -> DataFrame:
        """All rows, or those of some buckets; of the latest version, or of the
        latest one before another."""
        paths = [path for b, path in self.locations(before).items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, buckets: Collection[int], version: int) -> None:
        """Make ``rows`` all that the given buckets hold, from ``version`` on."""
        folder = f"{self.path}/data/v={version}"
        # Rebalancing gives a bucket one file, or several if it is large.
        (rows.select(*self.schema.fieldNames(), self.bucket_of().alias(BUCKET)).hint("rebalance", BUCKET)
         .write.mode("overwrite").partitionBy(BUCKET).parquet(folder))
        fs, written = _folder(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(written)]
        now = {int(n.split("=")[1]): version for n in names if n.startswith(f"{BUCKET}=")}
        places = self._places(version)
        kept = {b: v for b, v in (places["versions"] if places else {}).items() if b not in buckets}
        (self.spark.createDataFrame([(self.buckets, kept | now)], "buckets int, versions map<int, long>").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/lists/v={version}"))

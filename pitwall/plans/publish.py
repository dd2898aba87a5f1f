"""Published race outputs: the JSON snapshot for a static site and the
incrementally maintained enhanced table."""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.plans import races
from pitwall.session import shared_dir
from pitwall.sources.tables import read_if_written, table_path

SNAPSHOT_FIRST_SEASON = 2012
INCREMENTAL_COLUMNS = ["series", "year", "race_num", "driver", "finishing_position", "career_races",
                       "career_avg_finish", "avg_finish_last_5", "team_prior_wins"]


def snapshot_parts(clean: DataFrame) -> dict[str, DataFrame]:
    return {
        "records": races.enhance(clean).where(F.col("year") >= SNAPSHOT_FIRST_SEASON),
        "active": races.active_entities_of(clean),
        "rosters": races.roster_of(clean, min_races=1),
    }


def publish_snapshot(spark: SparkSession, clean: DataFrame, out: str) -> DataFrame:
    """Write records, active entities and rosters as JSON Lines into a new
    version folder, then name it in ``published``.

    The newest name there counts (see ``read_snapshot``).  Names are only
    added, so readers always find one whole snapshot.
    """
    version = uuid.uuid4().hex
    folder = f"{out}/versions/{version}"
    parts = snapshot_parts(clean)
    for name, df in parts.items():
        df.write.mode("overwrite").json(f"{folder}/{name}")
    published = spark.createDataFrame([(folder,)], "path string").withColumn("published_at", F.current_timestamp())
    published.write.mode("append").parquet(f"{out}/published")
    counts = [read_snapshot(spark, out, name, df.schema).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("dataset"), "rows") for name, df in parts.items()]
    return reduce(DataFrame.unionByName, counts)


def read_snapshot(spark: SparkSession, out: str, dataset: str, schema: StructType) -> DataFrame:
    """A dataset of the snapshot that was published last."""
    latest = spark.read.parquet(f"{out}/published").agg(F.max_by("path", "published_at")).first()[0]
    return spark.read.schema(schema).json(f"{latest}/{dataset}")


def snapshot_dir(spark: SparkSession, base: str) -> str:
    """Where the snapshots of a data folder are published, run after run."""
    return shared_dir(spark, f"json_snapshot/{hashlib.sha1(base.encode()).hexdigest()[:12]}", fresh=False)


def publish_json_snapshot(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish race records from 2012 on, active entities and rosters as JSON."""
    return publish_snapshot(spark, races.load_clean(spark, base), out or snapshot_dir(spark, base))


def load_snapshot(spark: SparkSession, base: str, out: str | None = None) -> dict[str, DataFrame]:
    """The ``records``, ``active`` entities and ``rosters`` published last, in
    the types they had; without a snapshot, the same from the race results."""
    out = out or snapshot_dir(spark, base)
    parts = snapshot_parts(races.load_clean(spark, base))
    if read_if_written(spark, f"{out}/published") is None:
        return parts
    return {name: read_snapshot(spark, out, name, df.schema) for name, df in parts.items()}


def load_json_snapshot(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The race records of the snapshot published last."""
    return load_snapshot(spark, base, out)["records"].select(*races.ENHANCED_COLUMNS)


# ---------------------------------------------------------------- incremental

def _state(spark: SparkSession, out: str):
    state = read_if_written(spark, f"{out}/_state")
    return state.first()["as_of"] if state is not None else None


def enhance_incrementally(spark: SparkSession, raw: DataFrame, out: str, as_of) -> int:
    """One run: re-enhance only the series with rows loaded since the last
    run, over all their rows loaded by ``as_of``.

    A late row for an old race changes every later feature of its driver,
    team and make, so the whole series is recomputed and its partition
    replaced.  The processed ``as_of`` is recorded only after the write
    succeeds, so a stopped run is simply redone.  Returns the number of
    series rewritten.
    """
    last = _state(spark, out)
    cut = F.lit(as_of).cast("timestamp")
    known = raw.where(F.col("loaded_at") <= cut)
    new = known if last is None else known.where(F.col("loaded_at") > F.lit(last).cast("timestamp"))
    changed = [r["series"] for r in new.select("series").distinct().collect()]
    if changed:
        rows = known.where(F.col("series").isin(*changed))
        enhanced = races.enhance(races.clean_race_rows(rows)).select(*races.ENHANCED_COLUMNS)
        races.write_enhanced(enhanced, f"{out}/table")
    if last is None or as_of > last:
        spark.createDataFrame([(as_of,)], "as_of timestamp").write.mode("overwrite").parquet(f"{out}/_state")
    return len(changed)


def incremental_enhance_races(spark: SparkSession, base: str, as_of=None, out: str | None = None,
                              runs: int = 1) -> DataFrame:
    """Keep the enhanced table current as result rows land.

    Without ``as_of`` all rows landed so far are taken.  With more ``runs``
    they are replayed in runs of growing ``as_of``; the table is the same.
    """
    out = out or shared_dir(spark, "incremental_races")
    raw = races.read_race_files(spark, table_path(base, "race_entries"))
    if as_of is None:
        span = raw.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
        lo, hi = span["lo"], span["hi"]
        cuts = [lo + (hi - lo) * (i + 1) / runs for i in range(runs)] if lo is not None else []
    else:
        cuts = [as_of]
    for cut in cuts:
        enhance_incrementally(spark, raw, out, cut)
    # Spark would take series names made of digits for numbers.
    schema = races.enhance(races.clean_race_rows(raw)).select(*races.ENHANCED_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{out}/table").select(*INCREMENTAL_COLUMNS)


"""Streaming jobs: ledger totals, latest odds, line movement, result ingest
and per-team box-score features.

Every job checkpoints to a folder under its output, so a stopped run resumes
where the last committed micro-batch ended.  Aggregations keep their state
in Spark's state store and emit changed keys to a per-batch change log;
merges into tables run in ``foreachBatch`` and replace only the buckets that
a micro-batch touches.  Either way, replaying a batch after a failure
rewrites that batch's own output instead of doubling rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.dates import utc_date
from pitwall.operators.schedule import team_game_features
from pitwall.plans import basketball
from pitwall.plans.odds import flatten
from pitwall.plans.results import STORE_COLUMNS, parse_lines
from pitwall.session import shared_dir
from pitwall.sources.buckets import BucketedTable
from pitwall.sources.schemas import RESULT_FEED, SCHEMAS
from pitwall.sources.tables import read_if_written, read_table_stream

ODDS_KEY = ["event_id", "bookmaker", "market", "outcome"]


def run_available(stream_writer, checkpoint: str, timeout: float | None = None) -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout)
    if q.exception() is not None:
        raise q.exception()


def _changes_to(path: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return sink


def latest_per_key(spark: SparkSession, changes: str, key: list[str], schema_of: DataFrame) -> DataFrame:
    """The current value of every key: its row from the latest micro-batch."""
    values = [c for c in schema_of.columns if c not in key]
    log = read_if_written(spark, changes)
    if log is None:
        return spark.createDataFrame([], schema_of.schema)
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def _aggregate_job(spark: SparkSession, stream: DataFrame, key: list[str], out: str) -> DataFrame:
    """Run a streaming aggregation in update mode.

    Each micro-batch writes only the keys whose aggregate changed, with
    their full new values, into its own folder of a change log; a replayed
    batch rewrites its own folder.  The current table is the latest row per
    key, so the work per batch follows the changes, not the table size.
    """
    changes = f"{out}/changes"
    run_available(stream.writeStream.outputMode("update").foreachBatch(_changes_to(changes)), f"{out}/checkpoint")
    return latest_per_key(spark, changes, key, stream)


def stream_ledger_totals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Running daily ledger totals per sport; a repeated bet counts once."""
    out = out or shared_dir(spark, "stream_ledger_totals")
    bets = read_table_stream(spark, base, "bets").dropDuplicates(["bet_id"])
    totals = bets.groupBy("sport", utc_date(F.col("analyzed_at")).alias("day")).agg(
        F.count("bet_id").alias("bets"), F.count(F.when(F.col("is_parlay"), 1)).alias("parlays"),
        F.sum("wager_amount").cast("decimal(28,2)").alias("wagered"))
    return _aggregate_job(spark, totals, ["sport", "day"], out)


def _odds_stream(spark: SparkSession, base: str) -> DataFrame:
    return flatten(read_table_stream(spark, base, "odds_events"))


def stream_odds_latest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Latest price and point per event, bookmaker, market and outcome."""
    out = out or shared_dir(spark, "stream_odds_latest")
    flat = _odds_stream(spark, base)
    latest = flat.groupBy(*ODDS_KEY).agg(
        F.max_by(F.struct("fetched_at", "price", "point"), F.struct("fetched_at", "market_update")).alias("_l"),
        F.count(F.lit(1)).alias("updates"))
    result = _aggregate_job(spark, latest, ODDS_KEY, out)
    return result.select(*ODDS_KEY, "_l.fetched_at", "_l.price", "_l.point", "updates")


def stream_line_movement(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Opening and latest pre-game lines per event, bookmaker and market outcome."""
    out = out or shared_dir(spark, "stream_line_movement")
    flat = _odds_stream(spark, base).where(F.col("fetched_at") < F.col("commence_time"))
    order = F.struct("fetched_at", "market_update")
    moves = flat.groupBy(*ODDS_KEY).agg(F.min_by(F.struct("price", "point"), order).alias("_o"),
                                         F.max_by(F.struct("price", "point"), order).alias("_c"))
    result = _aggregate_job(spark, moves, ODDS_KEY, out)
    return result.select(
        *ODDS_KEY, F.col("_o.price").alias("open_price"), F.col("_o.point").alias("open_point"),
        F.col("_c.price").alias("last_price"), F.col("_c.point").alias("last_point"),
        (F.col("_c.price") - F.col("_o.price")).alias("price_move"),
        (F.col("_c.point") - F.col("_o.point")).alias("point_move"))


def _ingested_lines(spark: SparkSession, out: str) -> BucketedTable:
    schema = parse_lines(spark.createDataFrame([], RESULT_FEED)).select(*STORE_COLUMNS, "line").schema
    return BucketedTable(spark, f"{out}/store", ["sport", "team1", "team2"], schema)


def stream_result_ingest(spark: SparkSession, base: str, out: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Result lines into an insert-only game store, whatever their arrival order.

    Each micro-batch quarantines its rejects and merges its parsed rows into
    the buckets of their teams: per key the earliest received row wins, which
    is associative, so the result does not depend on batch boundaries.
    """
    out = out or shared_dir(spark, "stream_result_ingest")
    store, quarantine = _ingested_lines(spark, out), f"{out}/quarantine"

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        parsed.where(F.col("status") != "ok").select("line", "sport", "source", "received_at",
                                                     F.col("status").alias("reason")) \
            .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        rows = parsed.where(F.col("status") == "ok").select(*STORE_COLUMNS, "line")
        touched = store.touched_by(rows)
        if touched:
            store.replace(first_per_key_keep_line(rows.unionByName(store.read(touched, before=batch_id))), touched, batch_id)
        parsed.unpersist()

    lines = read_table_stream(spark, base, "result_feed", files_per_trigger)
    run_available(lines.writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return store.read().select(*STORE_COLUMNS)


def first_per_key_keep_line(rows: DataFrame) -> DataFrame:
    """As ``first_per_key`` but keeping the chosen line for later merges."""
    key = ["sport", "team1", "team2", "game_date"]
    others = [c for c in STORE_COLUMNS if c not in key and c != "received_at"]
    chosen = rows.groupBy(*key).agg(F.min(F.struct(F.col("received_at"), F.col("line"),
                                                   *[F.col(c) for c in others])).alias("_k"))
    return chosen.select(*key, *[F.col(f"_k.{c}").alias(c) for c in others], F.col("_k.received_at").alias("received_at"),
                         F.col("_k.line").alias("line"))


BOX_COLUMNS = ["gameId", "home", "league", "teamName", "game_time", "roll_pts", "roll_pts_allowed", "days_rest",
               "back_to_back", "road_trip_game"]
BOX_ROLLING = {name: source for name, source in basketball.ROLLING.items() if name in BOX_COLUMNS}
# What the features are made of: all that has to be kept of a landed row.
BOX_INPUTS = ["gameId", "home", "league", "teamName", "gameDateTimeEst", *BOX_ROLLING.values()]


def box_features(rows: DataFrame) -> DataFrame:
    """Rolling and schedule features of landed box scores, one row per team game."""
    timed = rows.withColumn("game_time", basketball.parse_game_time(F.col("gameDateTimeEst"))).where(F.col("game_time").isNotNull())
    timed = timed.withColumn("season", basketball.season_of(F.col("game_time")))
    return team_game_features(timed, basketball.TEAM, "game_time", "gameId", "home", BOX_ROLLING).select(*BOX_COLUMNS)


def stream_box_scores(spark: SparkSession, base: str, out: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Per-team rolling box-score and schedule features kept current as box
    scores stream in, out of order and repeated.

    Games and features lie in buckets by team.  Each micro-batch takes the
    rows it has not seen, recomputes the features of their teams and replaces
    the buckets of these teams alone.  Rows that are new or whose values
    changed also go to ``changes``, one folder per micro-batch.
    """
    out = out or shared_dir(spark, "stream_box_scores")
    team = ["league", "teamName"]
    landed = StructType([SCHEMAS["team_games"][c] for c in BOX_INPUTS])
    games = BucketedTable(spark, f"{out}/games", team, landed)
    features = BucketedTable(spark, f"{out}/features", team, box_features(spark.createDataFrame([], landed)).schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = games.read(games.touched_by(batch), before=batch_id).select("gameId", "home")
        new = batch.select(*BOX_INPUTS).dropDuplicates(["gameId", "home"]).join(seen, ["gameId", "home"], "left_anti").persist()
        touched = games.touched_by(new)
        if touched:
            games.replace(new.unionByName(games.read(touched, before=batch_id)), touched, batch_id)
            held = games.read(touched)
            if features.locations(before=batch_id).keys().isdisjoint(touched):
                # Buckets without earlier rows hold nothing to keep or to compare with.
                features.replace(box_features(held), touched, batch_id)
                changed = features.read(touched)
            else:
                before, teams = features.read(touched, before=batch_id), new.select(*team).distinct()
                fresh = box_features(held.join(teams, team, "left_semi"))
                features.replace(before.join(teams, team, "left_anti").unionByName(fresh), touched, batch_id)
                changed = features.read(touched).exceptAll(before)
            changed.write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")
        new.unpersist()

    stream = read_table_stream(spark, base, "team_games", files_per_trigger)
    run_available(stream.writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return features.read().select(*BOX_COLUMNS)

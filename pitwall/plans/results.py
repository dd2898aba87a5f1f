"""Landed game-result lines: parsing, the game store, merges and statistics.

Parquet has no MERGE, so every merge reads the current store, computes the
new one with joins, and writes it as a new snapshot.  Inserts are anti joins
on the game key, which makes a rerun on the same lines add nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.text import INT_PATTERN
from pitwall.operators.frames import count_if, prior
from pitwall.plans.football import fair_american_odds
from pitwall.session import local_path, shared_dir
from pitwall.sources.tables import read_table

GAME_KEY = ["sport", "team1", "team2", "game_date"]
SOURCE_RANKS = ("official", "scrape", "community")
STORE_COLUMNS = ["sport", "team1", "team2", "game_date", "team1_score", "team2_score", "team1_won", "source",
                 "received_at"]
STALE_AFTER_HOURS = 24
SEASON_ENDS = (6, 30)  # month and day on which a player season's figures are final


def _field(fields: Column, i: int) -> Column:
    raw = F.try_element_at(fields, F.lit(i))
    return F.trim(F.regexp_replace(F.trim(raw), r'^"|"$', ""))


def _score(c: Column) -> Column:
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Positional ``team1,team2,date,score1[,score2]`` lines with a status.

    ``status`` is ``ok`` for a parsed row; otherwise the reason it was set
    aside: too few fields, a header line, or a date that does not parse.
    """
    fields = F.split(F.col("line"), ",")
    t1, t2, d = _field(fields, 1), _field(fields, 2), _field(fields, 3)
    s1, s2 = _score(_field(fields, 4)), _score(_field(fields, 5))
    game_date = F.coalesce(
        F.when(d.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(d, "yyyy-MM-dd")),
        F.when(d.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(d, "M/d/yyyy")))
    status = (F.when(F.size(fields) < 4, "too_few_fields").when(F.lower(t1) == "team1", "header")
              .when(game_date.isNull(), "bad_date").otherwise("ok"))
    return lines.select(
        "line", F.lower(F.trim("sport")).alias("sport"), "source", "received_at", status.alias("status"),
        t1.alias("team1"), t2.alias("team2"), game_date.alias("game_date"),
        s1.alias("team1_score"), s2.alias("team2_score"),
        F.when(s1 > s2, True).when(s1 < s2, False).alias("team1_won"))


def source_rank(source: Column, ranks: Sequence[str] = SOURCE_RANKS) -> Column:
    m = F.create_map(*[x for i, s in enumerate(ranks) for x in (F.lit(s), F.lit(i))])
    return F.coalesce(F.try_element_at(m, F.lower(source)), F.lit(len(ranks)))


def best_source_rows(parsed: DataFrame, ranks: Sequence[str] = SOURCE_RANKS) -> DataFrame:
    """Per sport, only the rows of the best-ranked source that has any parsed row."""
    ranked = parsed.withColumn("_rank", source_rank(F.col("source"), ranks))
    best = ranked.groupBy("sport").agg(F.min("_rank").alias("_rank"))
    return ranked.join(best, ["sport", "_rank"], "left_semi").drop("_rank")


def first_per_key(rows: DataFrame, latest: bool = False) -> DataFrame:
    """One row per game key: the earliest (or latest) received, ties to the smallest line."""
    others = [c for c in STORE_COLUMNS if c not in GAME_KEY and c != "received_at"]
    recv = F.col("received_at")
    key = F.struct((F.unix_micros(recv) * (-1 if latest else 1)).alias("_t"), F.col("line"), recv.alias("received_at"),
                   *[F.col(c) for c in others])
    chosen = rows.groupBy(*GAME_KEY).agg(F.min(key).alias("_k"))
    return chosen.select(*GAME_KEY, *[F.col(f"_k.{c}").alias(c) for c in others + ["received_at"]]).select(*STORE_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    local = local_path(path)
    if local is not None:
        import os
        return os.path.exists(local)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def import_lines(spark: SparkSession, lines: DataFrame, store: str, quarantine: str,
                 ranks: Sequence[str] = SOURCE_RANKS) -> DataFrame:
    """Parse lines, quarantine rejects, and append games whose key is new."""
    parsed = parse_lines(lines).persist()
    try:
        rejected = parsed.where(F.col("status") != "ok").select("line", "sport", "source", "received_at",
                                                                F.col("status").alias("reason")).distinct()
        if _exists(spark, quarantine):
            known = spark.read.schema(rejected.schema).parquet(quarantine)
            rejected = rejected.exceptAll(known)
        rejected.write.mode("append").parquet(quarantine)
        fresh = first_per_key(best_source_rows(parsed.where(F.col("status") == "ok"), ranks))
        if _exists(spark, store):
            current = spark.read.parquet(store).select(*GAME_KEY)
            fresh = fresh.join(current, GAME_KEY, "left_anti")
        fresh.write.mode("append").parquet(store)
    finally:
        parsed.unpersist()
    return spark.read.parquet(store).select(*STORE_COLUMNS)


def import_result_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parse landed result lines into a new game store (insert-only)."""
    out = out or shared_dir(spark, "game_store")
    return import_lines(spark, read_table(spark, base, "result_feed"), f"{out}/store", f"{out}/quarantine")


def default_as_of(lines: DataFrame, share: float = 0.8) -> _dt.datetime:
    """A cut that leaves about the last fifth of the receive span as updates."""
    row = lines.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    return row["lo"] + (row["hi"] - row["lo"]) * share


def merge_updates(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Latest update per key replaces scores and winner; new keys are inserted."""
    latest = first_per_key(updates, latest=True).select(
        *GAME_KEY, F.struct("team1_score", "team2_score", "team1_won", "received_at").alias("_u"))
    s = store.select(*GAME_KEY, "team1_score", "team2_score", "team1_won", "received_at")
    j = s.join(latest, GAME_KEY, "full_outer")
    has_update = F.col("_u").isNotNull()
    return j.select(
        *GAME_KEY,
        F.when(has_update, F.col("_u.team1_score")).otherwise(F.col("team1_score")).alias("team1_score"),
        F.when(has_update, F.col("_u.team2_score")).otherwise(F.col("team2_score")).alias("team2_score"),
        F.when(has_update, F.col("_u.team1_won")).otherwise(F.col("team1_won")).alias("team1_won"),
        F.when(has_update, F.col("_u.received_at")).otherwise(F.col("received_at")).alias("last_updated"))


def upsert_game_results(spark: SparkSession, base: str, as_of=None, out: str | None = None) -> DataFrame:
    """Merge results received from ``as_of`` on into the store built before it."""
    lines = read_table(spark, base, "result_feed")
    if as_of is None:
        as_of = default_as_of(lines)
    cut = F.lit(as_of).cast("timestamp")
    parsed = parse_lines(lines)
    before = parsed.where((F.col("status") == "ok") & (F.col("received_at") < cut))
    store = first_per_key(best_source_rows(before))
    updates = parsed.where((F.col("status") == "ok") & (F.col("received_at") >= cut))
    out = out or shared_dir(spark, "game_store_merged")
    merge_updates(store, updates).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def games_by_sport(spark: SparkSession, base: str) -> DataFrame:
    """Stored games per sport, and the total in a row with a null sport."""
    store = import_result_lines(spark, base)
    return store.rollup("sport").agg(F.count(F.lit(1)).alias("games"))


def team_side_rows(store: DataFrame) -> DataFrame:
    """Each finished game as a row per team with points for and against."""
    done = store.where(F.col("team1_score").isNotNull() & F.col("team2_score").isNotNull())
    sides = F.explode(F.array(
        F.struct(F.col("team1").alias("team"), F.col("team1_score").alias("pf"), F.col("team2_score").alias("pa")),
        F.struct(F.col("team2").alias("team"), F.col("team2_score").alias("pf"), F.col("team1_score").alias("pa"))))
    return done.select("sport", "team1", "team2", "game_date", sides.alias("_s")).select(
        "sport", "team1", "team2", "game_date", "_s.*", (F.col("_s.pf") > F.col("_s.pa")).cast("double").alias("w"))


def training_rows(store: DataFrame) -> DataFrame:
    """Finished games with both teams' win rate and scoring from earlier games."""
    rows = team_side_rows(store)
    w = prior(("sport", "team"), ("game_date", "team1", "team2"))
    stats = rows.select("sport", "team1", "team2", "game_date", "team",
                        F.avg("w").over(w).alias("win_rate"), F.avg("pf").over(w).alias("avg_pf"),
                        F.avg("pa").over(w).alias("avg_pa"))
    done = store.where(F.col("team1_score").isNotNull() & F.col("team2_score").isNotNull()
                       & F.col("team1_won").isNotNull())
    key = ["sport", "team1", "team2", "game_date"]

    def side(n: str) -> DataFrame:
        return stats.where(F.col("team") == F.col(n)).select(
            *key, F.col("win_rate").alias(f"{n}_win_rate"), F.col("avg_pf").alias(f"{n}_avg_points_for"),
            F.col("avg_pa").alias(f"{n}_avg_points_against"))

    j = done.join(side("team1"), key, "left").join(side("team2"), key, "left")
    feats = [f"{n}_{m}" for n in ("team1", "team2") for m in ("win_rate", "avg_points_for", "avg_points_against")]
    j = j.select(*key, "team1_won", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in feats],
                 F.col("team1_win_rate").alias("_wr"))
    p = F.when(F.col("_wr") > 0, F.col("_wr")).otherwise(F.lit(0.5))
    return j.withColumn("odds", F.coalesce(fair_american_odds(p), F.lit(100.0))).drop("_wr").withColumn(
        "label", F.col("team1_won").cast("double"))


def games_to_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Finished stored games as model rows with team statistics and odds."""
    return training_rows(import_result_lines(spark, base))


def team_stat_snapshot(store: DataFrame, as_of) -> DataFrame:
    """Team statistics from games received before ``as_of``, stamped with
    the latest receive time that went into them."""
    rows = store.where(F.col("received_at") < F.lit(as_of).cast("timestamp"))
    sides = team_side_rows(rows)
    stamped = sides.join(rows.select("sport", "team1", "team2", "game_date", "received_at"),
                         ["sport", "team1", "team2", "game_date"])
    return stamped.groupBy("sport", F.col("team").alias("team_name")).agg(
        F.avg("w").alias("win_rate"), count_if(F.col("w") == 1).alias("wins"),
        count_if(F.col("w") == 0).alias("losses"), F.avg("pf").alias("average_points_for"),
        F.avg("pa").alias("average_points_against"), F.max("received_at").alias("last_updated"))


def refresh_stats(current: DataFrame, fetched: DataFrame, as_of, keys: Sequence[str] = ("sport", "team_name"),
                  stale_after_hours: int = STALE_AFTER_HOURS) -> DataFrame:
    """Fresh rows stay; stale rows are replaced when an update exists and kept
    otherwise; new keys are added."""
    now = F.lit(as_of).cast("timestamp")
    stale = F.col("_c.last_updated") < now - F.make_interval(hours=F.lit(stale_after_hours))
    values = [c for c in current.columns if c not in keys]
    c = current.select(*keys, F.struct(*values).alias("_c"))
    f = fetched.select(*keys, F.struct(*values).alias("_f"))
    j = c.join(f, list(keys), "full_outer")
    take_new = F.col("_c").isNull() | (stale & F.col("_f").isNotNull())
    chosen = F.when(take_new, F.col("_f")).otherwise(F.col("_c"))
    return j.select(*keys, chosen.alias("_r"), F.when(take_new, "fetched")
                    .otherwise("kept").alias("action")).select(*keys, "_r.*", "action")


def player_stat_snapshot(seasons: DataFrame, as_of) -> DataFrame:
    """Each player's career means per game over the seasons that ended before
    ``as_of``, with the latest team and position, stamped with the end of the
    latest season that went into them.

    A traded player's season total counts, not its parts.
    """
    ended = F.make_timestamp(F.col("season"), F.lit(SEASON_ENDS[0]), F.lit(SEASON_ENDS[1]), F.lit(0), F.lit(0), F.lit(0))
    rows = seasons.withColumn("ended", ended).where(F.col("ended") < F.lit(as_of).cast("timestamp"))
    line = F.struct("g", "pts_per_game", "trb_per_game", "ast_per_game", "team", "pos", "player", "ended")
    total = rows.groupBy("player_id", "season").agg(
        F.max_by(line, F.struct(F.col("team") == "TOT", "g", "team")).alias("_s"),
        F.max_by("team", F.when(F.col("team") != "TOT", F.struct("g", "team"))).alias("_team"))

    def per_game(c: str) -> Column:
        known = F.col(f"_s.{c}").isNotNull()
        return F.try_divide(F.sum(F.col(f"_s.{c}") * F.col("_s.g")), F.sum(F.when(known, F.col("_s.g"))))

    return total.groupBy("player_id").agg(
        F.max_by("_s.player", "season").alias("player"), F.max_by("_team", "season").alias("team"),
        F.max_by("_s.pos", F.when(F.col("_s.pos").isNotNull(), F.col("season"))).alias("position"),
        F.sum("_s.g").alias("games_played"), per_game("pts_per_game").alias("average_points"),
        per_game("trb_per_game").alias("average_rebounds"), per_game("ast_per_game").alias("average_assists"),
        F.max("_s.ended").alias("last_updated"))


def refresh_stale_stats(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Refresh team and player statistic snapshots older than a day from newly
    fetched ones; ``kind`` tells teams from players.

    The current snapshots are the statistics of the games received, and of
    the seasons ended, before ``as_of``; the fetched ones cover everything
    landed so far.
    """
    lines = read_table(spark, base, "result_feed")
    store = first_per_key(best_source_rows(parse_lines(lines).where(F.col("status") == "ok")))
    if as_of is None:
        as_of = default_as_of(lines)
    seasons = read_table(spark, base, "player_seasons")
    now, end = F.lit(as_of).cast("timestamp"), _dt.datetime(9000, 1, 1)
    teams = refresh_stats(team_stat_snapshot(store, as_of), team_stat_snapshot(store, end).withColumn("last_updated", now), as_of)
    players = refresh_stats(player_stat_snapshot(seasons, as_of), player_stat_snapshot(seasons, end).withColumn("last_updated", now),
                            as_of, keys=["player_id"])
    return teams.withColumn("kind", F.lit("team")).unionByName(players.withColumn("kind", F.lit("player")), allowMissingColumns=True)

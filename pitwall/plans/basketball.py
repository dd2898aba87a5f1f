"""Basketball: team game features, the game table, splits, form and ratings.

A team is (league, teamName); team names repeat across leagues.  Box scores
land as two rows per game; exact repeats are dropped on the (gameId, home)
key, where repeated rows are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.text import clean_name, finite
from pitwall.operators.elo import DEFAULT_K, elo_ratings
from pitwall.operators.frames import count_if, prior
from pitwall.operators.schedule import team_game_features
from pitwall.session import shared_dir
from pitwall.sources.tables import read_table

TEAM = ("league", "teamName")
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
SEASON_START_MONTH = 6

ROLLING = {
    "roll_pts": "teamScore",
    "roll_pts_allowed": "opponentScore",
    "roll_ast": "assists",
    "roll_reb": "reboundsTotal",
    "roll_tov": "turnovers",
    "roll_fg_pct": "fieldGoalsPercentage",
    "roll_3p_pct": "threePointersPercentage",
}
FEATURE_COLUMNS = [
    "league", "gameId", "teamName", "home", "game_time", "season", "roll_pts", "roll_pts_allowed",
    "roll_ast", "roll_reb", "roll_tov", "roll_fg_pct", "roll_3p_pct", "days_rest", "back_to_back",
    "games_last_7_rows", "games_prior_7_days", "three_in_4", "four_in_5", "road_trip_game",
    "days_since_home",
]
GAME_COLUMNS = [
    "game_id", "league", "season", "game_time", "home_team", "away_team", "home_team_win",
    "point_diff", "home_roll_pts", "away_roll_pts", "home_roll_pts_allowed", "away_roll_pts_allowed",
    "home_roll_fg_pct", "away_roll_fg_pct", "home_days_rest", "away_days_rest", "home_back_to_back",
    "away_back_to_back", "diff_roll_pts", "diff_roll_fg_pct",
]


def parse_game_time(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction, as a local timestamp; else null."""
    return F.when(c.rlike(TIME_PATTERN), F.substring(c, 1, 19).try_cast("timestamp_ntz"))


def season_of(ts: Column, start_month: int = SEASON_START_MONTH) -> Column:
    """The season a game belongs to: its year, less one before the start month."""
    return (F.year(ts) - F.when(F.month(ts) < start_month, 1).otherwise(0)).cast("int")


def team_games(spark: SparkSession, base: str) -> DataFrame:
    """Landed box scores with repeats removed, times parsed and NaN as null."""
    df = read_table(spark, base, "team_games").dropDuplicates(["gameId", "home"])
    return df.withColumns({
        "game_time": parse_game_time(F.col("gameDateTimeEst")),
        "fieldGoalsPercentage": finite("fieldGoalsPercentage"),
        "threePointersPercentage": finite("threePointersPercentage"),
    })


def team_features(spark: SparkSession, base: str) -> DataFrame:
    """Schedule features with the box-score values kept alongside."""
    df = team_games(spark, base).where(F.col("game_time").isNotNull())
    df = df.withColumn("season", season_of(F.col("game_time")))
    return team_game_features(df, TEAM, "game_time", "gameId", "home", ROLLING)


def team_schedule_features(spark: SparkSession, base: str) -> DataFrame:
    """Per team game: previous-five means and rest, fatigue and road-trip features."""
    return team_features(spark, base).select(*FEATURE_COLUMNS)


def pair_sides(features: DataFrame) -> DataFrame:
    """One row per game with a home row; the away row joined on the game id."""
    side_cols = ["roll_pts", "roll_pts_allowed", "roll_fg_pct", "days_rest", "back_to_back"]
    home = features.where(F.col("home")).select(
        F.col("gameId").alias("game_id"), "league", "season", "game_time",
        F.col("teamName").alias("home_team"), F.col("opponentTeamName").alias("home_opponent"),
        F.col("win").alias("home_team_win"),
        (F.col("teamScore") - F.col("opponentScore")).alias("point_diff"),
        *[F.col(c).alias(f"home_{c}") for c in side_cols])
    away = features.where(~F.col("home")).select(
        F.col("gameId").alias("game_id"), F.col("teamName").alias("away_team"),
        *[F.col(c).alias(f"away_{c}") for c in side_cols])
    games = home.join(away, "game_id", "left")
    return games.withColumns({
        "diff_roll_pts": F.col("home_roll_pts") - F.col("away_roll_pts"),
        "diff_roll_fg_pct": F.col("home_roll_fg_pct") - F.col("away_roll_fg_pct"),
        # The away side's name is known from the home row even when the away
        # row never landed.
        "opponent_team": F.coalesce(F.col("away_team"), F.col("home_opponent")),
    }).select(*GAME_COLUMNS, "opponent_team")


def game_table(spark: SparkSession, base: str) -> DataFrame:
    """The basketball model table (lazy; see ``build_basketball_game_table``)."""
    return pair_sides(team_features(spark, base))


def build_basketball_game_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The game job: features, paired sides, written partitioned by league."""
    out = out or shared_dir(spark, "basketball_games")
    games = game_table(spark, base).select(*GAME_COLUMNS)
    (games.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("league").parquet(out))
    return spark.read.schema(games.schema).parquet(out).select(*GAME_COLUMNS)


def home_away_splits(spark: SparkSession, base: str, season: int | None = None) -> DataFrame:
    """Games, wins, non-wins and win share per team and venue side."""
    df = team_games(spark, base)
    if season is not None:
        df = df.where(season_of(F.col("game_time")) == season)
    wins = count_if(F.col("win") == 1)
    games = F.count(F.lit(1))
    return (df.withColumn("venue", F.when(F.col("home"), "home").otherwise("away"))
            .groupBy("league", "teamName", "venue")
            .agg(games.alias("games"), wins.alias("wins"), (games - wins).alias("non_wins"),
                 (wins / games).alias("win_pct")))


def team_season_trends(spark: SparkSession, base: str) -> DataFrame:
    """Record, scoring and home/away records per team, per season and overall."""
    df = team_features(spark, base)
    df = df.withColumn("_lv", F.explode(F.array(F.col("season"), F.lit(None).cast("int"))))
    win = F.col("win") == 1
    loss = F.col("win") == 0
    home = F.col("home")
    games = F.count(F.lit(1))
    return df.groupBy("league", "teamName", F.col("_lv").alias("season")).agg(
        games.alias("games"), count_if(win).alias("wins"), count_if(loss).alias("losses"),
        (count_if(win) / games).alias("win_pct"),
        F.avg("teamScore").alias("pts_per_game"), F.avg("opponentScore").alias("pts_allowed_per_game"),
        count_if(home & win).alias("home_wins"), count_if(home & loss).alias("home_losses"),
        count_if(~home & win).alias("away_wins"), count_if(~home & loss).alias("away_losses"))


def _latest_games(spark: SparkSession, base: str, n: int) -> DataFrame:
    df = team_features(spark, base)
    w = Window.partitionBy(*TEAM).orderBy(F.col("game_time").desc(), F.col("gameId").desc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def recent_form(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Each team's last results newest first, with wins in the last five and ten."""
    df = _latest_games(spark, base, n)
    result = F.when(F.col("win") == 1, "W").otherwise("L")
    grouped = df.groupBy(*TEAM).agg(F.sort_array(F.collect_list(F.struct(
        F.col("rank"), result.alias("r"), F.substring("opponentTeamName", 1, 15).alias("o")))).alias("_g"))
    return grouped.select(
        *TEAM,
        F.transform("_g", lambda x: x["r"]).alias("last10"),
        F.transform("_g", lambda x: x["o"]).alias("opponents"),
        F.size(F.filter("_g", lambda x: (x["rank"] <= 5) & (x["r"] == "W"))).alias("wins_last5"),
        F.size(F.filter("_g", lambda x: (x["rank"] <= 10) & (x["r"] == "W"))).alias("wins_last10"),
    )


def entity_history(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Each team's latest games with opponent, result, score and venue."""
    df = _latest_games(spark, base, n)
    return df.select(
        *TEAM, F.col("rank").cast("int").alias("rank"), "gameId", "game_time",
        F.col("opponentTeamName").alias("opponent"),
        F.when(F.col("win") == 1, "W").otherwise("L").alias("result"),
        F.concat_ws("-", F.col("teamScore").cast("string"), F.col("opponentScore").cast("string")).alias("score"),
        F.when(F.col("home"), "home").otherwise("away").alias("venue"))


def head_to_head(spark: SparkSession, base: str, as_of=None, days: int = 30) -> DataFrame:
    """Games between each pair of teams in the ``days`` before ``as_of``, newest first.

    ``as_of`` defaults to the latest game time in the table.
    """
    games = game_table(spark, base)
    if as_of is None:
        as_of = games.agg(F.max("game_time")).first()[0]
    if as_of is None:
        return games.select("league", F.col("home_team").alias("team_a"), F.col("away_team").alias("team_b"),
                            "game_id", "game_time", F.lit(1).alias("rank")).limit(0)
    end = F.lit(as_of).cast("timestamp_ntz")
    recent = games.where((F.col("game_time") > end - F.make_interval(days=F.lit(days)))
                         & (F.col("game_time") <= end))
    a = F.least("home_team", "opponent_team")
    b = F.greatest("home_team", "opponent_team")
    pairs = recent.select("league", a.alias("team_a"), b.alias("team_b"), "game_id", "game_time")
    w = Window.partitionBy("league", "team_a", "team_b").orderBy(F.col("game_time").desc(), F.col("game_id").desc())
    return pairs.withColumn("rank", F.row_number().over(w))


def meetings(games: DataFrame) -> DataFrame:
    """Every game by its two teams in name order, with both sides' season
    record before it.  ``games`` has a home row for each game."""
    home_won = (F.col("win") == 1).cast("long")
    at_home = F.col("teamName") < F.col("opponentTeamName")  # the first team by name
    met = games.where(F.col("teamName") != F.col("opponentTeamName")).select(
        "league", F.least("teamName", "opponentTeamName").alias("team_a"),
        F.greatest("teamName", "opponentTeamName").alias("team_b"), F.col("gameId").alias("game_id"), "game_time",
        "season", F.col("teamName").alias("home_team"),
        F.when(at_home, F.col("teamScore")).otherwise(F.col("opponentScore")).alias("score_a"),
        F.when(at_home, F.col("opponentScore")).otherwise(F.col("teamScore")).alias("score_b"),
        F.when(at_home, home_won).otherwise(1 - home_won).alias("_a_won"))
    sides = met.withColumn("_side", F.explode(F.array(
        F.struct(F.lit("a").alias("name"), F.col("team_a").alias("team"), F.col("_a_won").alias("won")),
        F.struct(F.lit("b").alias("name"), F.col("team_b").alias("team"), (1 - F.col("_a_won")).alias("won")))))
    sides = sides.select("*", "_side.*").drop("_side", "_a_won")
    earlier = prior(["league", "team", "season"], ["game_time", "game_id"])
    counted = sides.withColumns({"_wins": F.coalesce(F.sum("won").over(earlier), F.lit(0)),
                                 "_losses": F.coalesce(F.sum(1 - F.col("won")).over(earlier), F.lit(0))})
    return counted.groupBy(*[c for c in met.columns if c != "_a_won"]).agg(*[
        F.max(F.when(F.col("name") == side, F.col(f"_{record}"))).alias(f"{side}_{record}")
        for side in "ab" for record in ("wins", "losses")])


def head_to_head_pairs(spark: SparkSession, base: str, pairs: DataFrame | None = None, first=None, last=None) -> DataFrame:
    """Meetings of team pairs between two dates, with the records both sides brought.

    ``pairs`` names a league and two teams in either order (``league``,
    ``team_1``, ``team_2``); without it, every pair that met is listed.
    """
    games = team_games(spark, base).where(F.col("home") & F.col("game_time").isNotNull())
    met = meetings(games.withColumn("season", season_of(F.col("game_time"))))
    if pairs is not None:
        met = met.join(pairs.select("league", F.least("team_1", "team_2").alias("team_a"),
                                    F.greatest("team_1", "team_2").alias("team_b")), ["league", "team_a", "team_b"], "left_semi")
    day = F.to_date("game_time")
    if first is not None:
        met = met.where(day >= F.lit(first).cast("date"))
    if last is not None:
        met = met.where(day <= F.lit(last).cast("date"))
    return met


def basketball_elo_ratings(spark: SparkSession, base: str, k: float = DEFAULT_K) -> DataFrame:
    """Pre-game Elo ratings of both sides of every game, one pass per league."""
    games = game_table(spark, base)
    rated = elo_ratings(games.withColumn("_s", F.col("home_team_win").cast("double")), "league", "game_id",
                        ["game_time"], "home_team", "opponent_team", "_s", k=k)
    return rated.select("league", "game_id", "elo_home_pre", "elo_away_pre", "elo_diff")


def default_test_start(seasons: DataFrame, column: str = "season") -> int:
    """The default first test season over the distinct seasons of a table.

    With more than 15 seasons the tenth latest; otherwise the earliest of the
    last ``max(1, floor(0.2 n))``.
    """
    distinct = seasons.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = distinct.select(column, F.row_number().over(Window.orderBy(F.col(column).desc())).alias("_r"),
                             F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    target = F.when(F.col("_n") > 15, 10).otherwise(F.greatest(F.lit(1), F.floor(F.col("_n") * 0.2)))
    row = ranked.where(F.col("_r") == target).select(column).first()
    if row is None:
        raise ValueError("no seasons to split")
    return int(row[0])


def chronological_split_of(df: DataFrame, test_start: int | None = None, column: str = "season") -> DataFrame:
    start = test_start if test_start is not None else default_test_start(df, column)
    return df.withColumns({
        "split": F.when(F.col(column) >= start, "test").otherwise("train"),
        "test_start": F.lit(start).cast("int")})


def chronological_split(spark: SparkSession, base: str, test_start_season: int | None = None) -> DataFrame:
    """Train and test by season, the test set starting at a chosen or default season."""
    games = game_table(spark, base)
    return chronological_split_of(games, test_start_season).select("game_id", "season", "split", "test_start")


def holdout_flag(key: Column, seed: int = 42, test_fraction: float = 0.2) -> Column:
    """True for rows in the test part: a seeded hash of the key only, so a
    row's side never depends on other rows or on partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return bucket < test_fraction


def holdout_split(spark: SparkSession, base: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """A seeded, repeatable random 80/20 split of the game table."""
    games = game_table(spark, base).select("game_id")
    return games.select("game_id", F.when(holdout_flag(F.col("game_id"), seed, test_fraction), "test")
                        .otherwise("train").alias("split"))


# ---------------------------------------------------------------- players

def player_seasons(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "player_seasons")
    doubles = [f.name for f in df.schema.fields if f.dataType.simpleString() == "double"]
    return df.withColumns({c: finite(c) for c in doubles})


def player_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each player's latest season line; a traded player's season total wins."""
    df = player_seasons(spark, base)
    w = Window.partitionBy("player_id").orderBy(
        F.col("season").desc(), (F.col("team") == "TOT").desc(), F.col("g").desc_nulls_last(), F.col("team"))
    latest = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    seasons = df.groupBy("player_id").agg(F.count_distinct("season").alias("seasons"))
    return latest.join(seasons, "player_id").select(
        "player_id", "player", "season", "team", "pos", "age", "g", "pts_per_game", "trb_per_game",
        "ast_per_game", "fg_percent", "x3p_percent", "ft_percent",
        F.coalesce(F.col("pts_per_game") >= 20, F.lit(False)).alias("is_all_star"), "seasons")


def player_team_splits(spark: SparkSession, base: str) -> DataFrame:
    """Seasons and plain mean points, rebounds and assists per player and team."""
    df = player_seasons(spark, base).where(F.col("team") != "TOT")
    return df.groupBy("player_id", "team").agg(
        F.count_distinct("season").alias("seasons"), F.avg("pts_per_game").alias("avg_pts"),
        F.avg("trb_per_game").alias("avg_trb"), F.avg("ast_per_game").alias("avg_ast"))


def team_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (league, name) of teams named on either side of a box score."""
    df = read_table(spark, base, "team_games")
    return (df.select("league", F.explode(F.array(clean_name("teamName"), clean_name("opponentTeamName"))).alias("name"))
            .where(F.col("name").isNotNull()).distinct())

"""Football: the game table, line grading, team form, ratings and picks.

Game lines land one row per game with no game id.  Teams are mapped to ids
through the team dimension (full name first, nickname second), which also
holds franchises under earlier names, so a rename never splits a team.  All
dimension joins are against small per-league tables that adaptive execution
broadcasts once it has measured them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.text import parse_double, strip
from pitwall.operators.elo import DEFAULT_K, START_RATING, elo_ratings, home_win_probability
from pitwall.operators.frames import count_if, last_n, prior, running
from pitwall.operators.metrics import auc_by_group, binary_metrics, regression_scores
from pitwall.session import shared_dir, stored
from pitwall.sources.tables import read_table

HOME_BONUS = 55.0
DIVISION_ERA_START = 2002

# Least-squares spread model on pre-game ratings.
SPREAD_INTERCEPT = -0.343262
SPREAD_HOME_ELO = -0.023827
SPREAD_AWAY_ELO = 0.021341
MISSING_SPREAD = -2.5

# Total-points model: intercept, rating slopes, then offsets by team type.
TOTAL_INTERCEPT = 34.7
TOTAL_HOME_ELO = 0.001934
TOTAL_AWAY_ELO = 0.004540
HOME_OFFENSE_OFFSETS = {"strong": 3.495672, "weak": -1.387331}
AWAY_DEFENSE_OFFSETS = {"strong": -1.880359, "weak": 1.888973}
AWAY_OFFENSE_OFFSETS = {"strong": 2.691029, "weak": -1.176916}
HOME_DEFENSE_OFFSETS = {"strong": -1.867485, "weak": 2.280479}

GAME_ROW_ORDER = ["season", "week", "game_date", "home_name", "away_name", "home_id", "away_id", "score_home",
                  "score_away", "playoff", "neutral", "fav_id", "spread_favorite", "total_line", "stadium",
                  "weather_temperature", "weather_wind_mph", "weather_detail"]

GAME_TABLE_COLUMNS = [
    "game_id", "league", "season", "week", "game_date", "home_id", "away_id", "score_home",
    "score_away", "playoff", "neutral", "first_week", "last_week", "weekday", "stadium_type",
    "home_division", "away_division", "division_matchup", "cold", "windy", "wet",
]
EXTRACTS = {
    "games": ["game_id", "league", "season", "week", "game_date", "home_id", "away_id", "playoff", "neutral"],
    "scores": ["game_id", "league", "score_home", "score_away"],
    "spreads": ["game_id", "league", "fav_id", "spread_favorite", "total_line"],
    "weather": ["game_id", "league", "stadium", "stadium_type", "weather_temperature", "weather_wind_mph",
                "weather_detail", "cold", "windy", "wet"],
    "team_scoring": ["game_id", "league", "home_id", "away_id", "score_home", "score_away"],
}


def parse_schedule_date(c: Column) -> Column:
    """``M/d/yyyy`` or ``yyyy-MM-dd``; anything else (``00/00/2019``) is null."""
    s = strip(c)
    return F.coalesce(
        F.when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(s, "M/d/yyyy")),
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd")),
    )


def is_true_text(c: Column) -> Column:
    return F.coalesce(F.upper(strip(c)) == "TRUE", F.lit(False))


def team_aliases(refs: DataFrame) -> DataFrame:
    """(league, name) -> team id: full names first, then nicknames (smallest id)."""
    full = refs.select("league", strip("team_name").alias("name"), "team_id", F.lit(0).alias("_p"))
    nick = refs.select("league", strip("team_name_short").alias("name"), "team_id", F.lit(1).alias("_p"))
    return (full.unionByName(nick).where(F.col("name").isNotNull())
            .groupBy("league", "name").agg(F.min(F.struct("_p", "team_id"))["team_id"].alias("team_id")))


def team_divisions(refs: DataFrame) -> DataFrame:
    return refs.groupBy("league", "team_id").agg(
        F.min("team_division").alias("division"), F.min("team_division_pre2002").alias("division_pre2002"))


def football_games(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct game with ids, calendar, venue, division, weather and line fields."""
    # Exact repeats need no separate pass: they share a game id, and one row
    # per game id is kept below.
    lines = read_table(spark, base, "game_lines")
    refs = read_table(spark, base, "team_refs")
    venues = read_table(spark, base, "venues")
    g = lines.select(
        "league", F.col("schedule_season").alias("season"), strip("schedule_week").alias("week"),
        parse_schedule_date(F.col("schedule_date")).alias("game_date"),
        strip("team_home").alias("home_name"), strip("team_away").alias("away_name"),
        "score_home", "score_away",
        is_true_text(F.col("schedule_playoff")).alias("playoff"),
        is_true_text(F.col("stadium_neutral")).alias("neutral"),
        strip("team_favorite_id").alias("fav_id"), "spread_favorite",
        parse_double(F.col("over_under_line")).alias("total_line"),
        "stadium", "weather_temperature", "weather_wind_mph", "weather_detail",
    ).where(F.col("game_date").isNotNull())
    aliases = team_aliases(refs)
    home = aliases.select("league", F.col("name").alias("home_name"), F.col("team_id").alias("_hid"))
    away = aliases.select("league", F.col("name").alias("away_name"), F.col("team_id").alias("_aid"))
    g = (g.join(home, ["league", "home_name"], "left").join(away, ["league", "away_name"], "left")
         .withColumns({"home_id": F.coalesce("_hid", "home_name"), "away_id": F.coalesce("_aid", "away_name")})
         .drop("_hid", "_aid"))
    g = g.withColumn("game_id", F.concat(F.date_format("game_date", "yyyyMMdd"), "away_id", "home_id"))
    # Distinct rows that share a game id: keep one, the same one on every
    # run (the smallest by the fields below, nulls first).
    others = [c for c in GAME_ROW_ORDER if c in g.columns]
    g = (g.groupBy("league", "game_id").agg(F.min(F.struct(*others)).alias("_g"))
         .select("league", "game_id", *[F.col(f"_g.{c}").alias(c) for c in others]))

    # A season's games are few, so a window finds its last week without reading them twice.
    g = g.withColumn("_last_week", F.max(F.col("week").try_cast("int")).over(Window.partitionBy("league", "season")))
    stadium_types = venues.groupBy(F.col("stadium_name").alias("stadium")).agg(
        F.min(F.lower("stadium_type")).alias("stadium_type"))
    div = team_divisions(refs)
    hdiv = div.select("league", F.col("team_id").alias("home_id"), F.col("division").alias("_hd"),
                      F.col("division_pre2002").alias("_hdp"))
    adiv = div.select("league", F.col("team_id").alias("away_id"), F.col("division").alias("_ad"),
                      F.col("division_pre2002").alias("_adp"))
    g = (g.join(stadium_types, "stadium", "left")
         .join(hdiv, ["league", "home_id"], "left").join(adiv, ["league", "away_id"], "left"))
    early = F.col("season") < DIVISION_ERA_START
    home_div = F.when(early, F.col("_hdp")).otherwise(F.col("_hd"))
    away_div = F.when(early, F.col("_adp")).otherwise(F.col("_ad"))
    detail = F.lower("weather_detail")
    return g.withColumns({
        "first_week": F.coalesce(F.col("week") == "1", F.lit(False)),
        "last_week": F.coalesce(F.col("week").try_cast("int") == F.col("_last_week"), F.lit(False)),
        "weekday": F.date_format("game_date", "EEEE"),
        "home_division": home_div,
        "away_division": away_div,
        "division_matchup": F.coalesce(home_div == away_div, F.lit(False)),
        "cold": F.coalesce(F.col("weather_temperature") < 36, F.lit(False)),
        "windy": F.coalesce(F.col("weather_wind_mph") > 12, F.lit(False)),
        "wet": F.coalesce(detail.contains("rain") | detail.contains("snow") | detail.contains("fog"), F.lit(False)),
        "played": F.col("score_home").isNotNull() & F.col("score_away").isNotNull(),
    }).drop("_last_week", "_hd", "_hdp", "_ad", "_adp")


def football_game_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The football game job: write the game table and its column extracts."""
    out = out or shared_dir(spark, "football_games")
    games = football_games(spark, base).persist()
    try:
        games.select(*GAME_TABLE_COLUMNS).write.mode("overwrite").partitionBy("league").parquet(f"{out}/games_table")
        for name, cols in EXTRACTS.items():
            games.select(*cols).write.mode("overwrite").parquet(f"{out}/extracts/{name}")
    finally:
        games.unpersist()
    schema = games.select(*GAME_TABLE_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{out}/games_table").select(*GAME_TABLE_COLUMNS)


# ---------------------------------------------------------------- grading

def grade_lines(games: DataFrame) -> DataFrame:
    """Spread and total classification, and results of played games."""
    spread = F.col("spread_favorite")
    fav = F.col("fav_id")
    spread_home = (F.when(spread.isNull(), F.lit(None).cast("double"))
                   .when(fav == "PICK", F.lit(0.0))
                   .when(fav == F.col("home_id"), spread)
                   .when(fav == F.col("away_id"), -spread))
    line = F.col("total_line")
    sh, sa = F.col("score_home"), F.col("score_away")
    played = F.col("played")
    total = sh + sa
    margin = sh - sa
    cover_sign = F.signum(margin + F.col("spread_home"))
    return games.withColumn("spread_home", spread_home).withColumns({
        "line_type": F.when(F.col("spread_home") == 0, "Pick").when(F.col("spread_home") > 0, "Home Underdog")
        .when(F.col("spread_home") < 0, "Home Favorite"),
        "big_7": F.abs("spread_home") > 7.1,
        "big_10": F.abs("spread_home") > 10.1,
        "big_14": F.abs("spread_home") > 14.1,
        "total_band": F.when(line < 33, "Under 2sd").when(line < 37, "Under 1sd").when(line > 50, "Over 2sd")
        .when(line > 46, "Over 1sd").when(line.isNotNull(), "No Outlier"),
        "winner_id": F.when(played, F.when(sa > sh, F.col("away_id")).otherwise(F.col("home_id"))),
        "tie": F.when(played, sh == sa),
        "home_result": F.when(played, F.when(sh > sa, 1.0).when(sh == sa, 0.5).otherwise(0.0)),
        "total_score": F.when(played, total),
        "total_result": F.when(played & line.isNotNull(),
                               F.when(total > line, "Over").when(total == line, "Push").otherwise("Under")),
        "total_credit": F.when(played & line.isNotNull(),
                               F.when(total > line, 1.0).when(total == line, 0.5).otherwise(0.0)),
        "home_cover": F.when(played & F.col("spread_home").isNotNull(),
                             F.when(cover_sign > 0, 1.0).when(cover_sign == 0, 0.5).otherwise(0.0)),
    })


GRADE_COLUMNS = ["game_id", "league", "spread_home", "line_type", "big_7", "big_10", "big_14", "total_line",
                 "total_band", "winner_id", "tie", "home_result", "total_score", "total_result",
                 "total_credit", "home_cover"]


def graded_games(spark: SparkSession, base: str) -> DataFrame:
    return grade_lines(football_games(spark, base))


def grade_football_lines(spark: SparkSession, base: str) -> DataFrame:
    """Grade every game against its spread and total and classify its lines."""
    return graded_games(spark, base).select(*GRADE_COLUMNS)


# ---------------------------------------------------------------- team form

FORM_COLUMNS = ["league", "game_id", "team_id", "game_date", "pts_for", "pts_against", "win_rate",
                "cover_rate", "over_rate", "prior_win_rate", "avg_pts_for", "avg_pts_against",
                "r16_win_rate", "r16_pts_for", "r16_pts_for_prev", "season_wins", "season_losses",
                "season_ties", "offense_type", "defense_type", "rest"]


def team_rows(graded: DataFrame) -> DataFrame:
    """Each played game as a home row and an away row, with credits per side."""
    played = graded.where(F.col("played"))
    sides = F.explode(F.array(
        F.struct(F.lit(True).alias("is_home"), F.col("home_id").alias("team_id"),
                 F.col("away_id").alias("opponent_id"), F.col("score_home").alias("pts_for"),
                 F.col("score_away").alias("pts_against"), F.col("home_result").alias("win"),
                 F.col("home_cover").alias("cover")),
        F.struct(F.lit(False).alias("is_home"), F.col("away_id").alias("team_id"),
                 F.col("home_id").alias("opponent_id"), F.col("score_away").alias("pts_for"),
                 F.col("score_home").alias("pts_against"), (F.lit(1.0) - F.col("home_result")).alias("win"),
                 (F.lit(1.0) - F.col("home_cover")).alias("cover")),
    ))
    return played.select("league", "game_id", "season", "game_date", "total_credit", sides.alias("_s")).select(
        "league", "game_id", "season", "game_date", "_s.*", F.col("total_credit").alias("over"))


def _full_window_mean(c: str, w) -> Column:
    return F.when(F.count(F.col(c)).over(w) == 16, F.avg(c).over(w))


def _team_type(points: Column, strong_above: bool) -> Column:
    high, low = ("strong", "weak") if strong_above else ("weak", "strong")
    return F.when(points > 24, high).when(points < 18, low).otherwise("neutral")


def _rest(days: Column) -> Column:
    return F.when(days.between(14, 20), "Bye Week").when(days < 6, "Short Week").when(days.isNotNull(), "Normal")


def team_form(graded: DataFrame) -> DataFrame:
    rows = team_rows(graded)
    team = ("league", "team_id")
    order = ("game_date", "game_id")
    run = running(team, order)
    last16 = Window.partitionBy(*team).orderBy(*order).rowsBetween(-15, 0)
    prev16 = Window.partitionBy(*team).orderBy(*order).rowsBetween(-16, -1)
    season_run = running(("league", "team_id", "season"), order)
    w = Window.partitionBy(*team).orderBy(*order)
    gap = F.datediff(F.col("game_date"), F.lag("game_date").over(w))
    out = rows.withColumns({
        "win_rate": F.avg("win").over(run),
        "cover_rate": F.avg("cover").over(run),
        "over_rate": F.avg("over").over(run),
        "prior_win_rate": F.avg("win").over(prior(team, order)),
        "avg_pts_for": F.avg("pts_for").over(run),
        "avg_pts_against": F.avg("pts_against").over(run),
        "r16_win_rate": _full_window_mean("win", last16),
        "r16_pts_for": _full_window_mean("pts_for", last16),
        "r16_pts_against": _full_window_mean("pts_against", last16),
        "r16_pts_for_prev": _full_window_mean("pts_for", prev16),
        "r16_pts_against_prev": _full_window_mean("pts_against", prev16),
        "season_wins": F.sum((F.col("win") == 1).cast("int")).over(season_run).cast("int"),
        "season_losses": F.sum((F.col("win") == 0).cast("int")).over(season_run).cast("int"),
        "season_ties": F.sum((F.col("win") == 0.5).cast("int")).over(season_run).cast("int"),
        "rest": _rest(gap),
        "days_to_next": F.datediff(F.lead("game_date").over(w), F.col("game_date")),
    })
    return out.withColumns({
        "offense_type": _team_type(F.col("r16_pts_for_prev"), True),
        "defense_type": _team_type(F.col("r16_pts_against_prev"), False),
    })


def football_team_form(spark: SparkSession, base: str) -> DataFrame:
    """Per team game: running and sixteen-game rates, season record, types and rest."""
    return team_form(graded_games(spark, base)).select(*FORM_COLUMNS)


BOX_MEASURES = ("points", "yards", "first_downs", "rush_yards", "pass_yards", "turnovers")


def box_rows(boxes: DataFrame, refs: DataFrame) -> DataFrame:
    """Box scores as a row for each team and game, with ``BOX_MEASURES``.

    Turnovers are fumbles and interceptions, null unless both are known.
    Repeated boxes count once.
    """
    def side(name: str, other: str) -> Column:
        plain = [F.col(f"{m}_{name}").alias(m) for m in BOX_MEASURES[1:-1]]
        return F.struct(strip(name).alias("name"), strip(other).alias("opponent"), F.lit(name == "home").alias("is_home"),
                        F.col(f"score_{name}").alias("points"), *plain,
                        (F.col(f"fumbles_{name}") + F.col(f"interceptions_{name}")).alias("turnovers"))

    rows = boxes.withColumn("game_date", parse_schedule_date(F.col("game_date"))).select(
        "league", "game_date", F.explode(F.array(side("home", "away"), side("away", "home"))).alias("_s"))
    rows = rows.select("league", "game_date", "_s.*").where(F.col("game_date").isNotNull()).dropDuplicates(
        ["league", "game_date", "name", "opponent", "is_home"])
    named = rows.join(team_aliases(refs), ["league", "name"], "left")
    return named.withColumn("team_id", F.coalesce("team_id", "name"))


def rolling_team_stats(spark: SparkSession, base: str, window: int = 5) -> DataFrame:
    """Each team's form before every game: the means of its points, yards,
    first downs, rushing and passing yards and turnovers over the last five
    games with a box score.  Missing counts are left out of a mean."""
    rows = box_rows(read_table(spark, base, "football_boxes"), read_table(spark, base, "team_refs"))
    w = last_n(("league", "team_id"), ("game_date", "opponent", "is_home"), window)
    return rows.select("league", "team_id", "game_date", "opponent", "is_home",
                       *[F.avg(m).over(w).alias(f"roll_{m}") for m in BOX_MEASURES])


MODEL_MEANS = {"ppg5": "points", "yards5": "yards", "first_downs5": "first_downs", "turnovers5": "turnovers"}
MODEL_COLUMNS = ["league", "game_id", "game_date", "season", "home_id", "away_id",
                 *[f"{side}_{m}" for m in MODEL_MEANS for side in ("home", "away")],
                 "ppg_diff5", "yards_diff5", "point_diff", "home_team_win"]


def model_table(games: DataFrame, boxes: DataFrame, refs: DataFrame, window: int = 5) -> DataFrame:
    """Every game with the means of both sides' latest box scores before its date.

    Box scores and games are laid in one order per team: a game then takes
    the means as they stood after the last box score before it.
    """
    counts = [f"{m}_{side}" for m in ("fumbles", "interceptions") for side in ("home", "away")]
    lines = box_rows(boxes.fillna(0, counts), refs)
    fixture = F.when(F.col("is_home"), F.struct("name", "opponent")).otherwise(
        F.struct(F.col("opponent").alias("name"), F.col("name").alias("opponent")))
    lines = lines.withColumn("_fixture", fixture)
    team = ("league", "team_id")
    recent = Window.partitionBy(*team).orderBy("game_date", "_fixture").rowsBetween(1 - window, 0)
    means = F.struct(*[F.avg(c).over(recent).alias(m) for m, c in MODEL_MEANS.items()])
    lines = lines.select(*team, "game_date", "_fixture", means.alias("_means"))
    kept = ["league", "game_id", "game_date", "season", "home_id", "away_id", "score_home", "score_away"]
    sides = games.select(*kept, F.explode(F.array(
        F.struct(F.lit("home").alias("_side"), F.col("home_id").alias("team_id")),
        F.struct(F.lit("away").alias("_side"), F.col("away_id").alias("team_id")))).alias("_s")).select(*kept, "_s.*")
    # A game has no fixture here and thus precedes the box scores of its own date.
    both = sides.unionByName(lines, allowMissingColumns=True)
    before = F.last("_means", ignorenulls=True).over(prior(team, ("game_date", F.col("_fixture").asc_nulls_first())))
    placed = both.withColumn("_before", before).where(F.col("game_id").isNotNull())
    rows = placed.groupBy(*kept).agg(*[
        F.max(F.when(F.col("_side") == side, F.col(f"_before.{m}"))).alias(f"{side}_{m}")
        for m in MODEL_MEANS for side in ("home", "away")])
    margin = F.col("score_home") - F.col("score_away")
    return rows.withColumns({
        "ppg_diff5": F.col("home_ppg5") - F.col("away_ppg5"), "yards_diff5": F.col("home_yards5") - F.col("away_yards5"),
        "point_diff": margin, "home_team_win": (margin > 0).cast("int")}).select(*MODEL_COLUMNS)


def football_model_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The football model job: games with both sides' recent box scores, written by league."""
    out = out or shared_dir(spark, "football_model_table")
    rows = model_table(football_games(spark, base), read_table(spark, base, "football_boxes"),
                       read_table(spark, base, "team_refs"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("league").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(*MODEL_COLUMNS)


def season_standings(spark: SparkSession, base: str) -> DataFrame:
    """Per team and season: record, win/cover/over percentages and points."""
    rows = team_form(graded_games(spark, base))
    games = F.count(F.lit(1))
    return rows.groupBy("league", "team_id", "season").agg(
        games.alias("games"), count_if(F.col("win") == 1).alias("wins"),
        count_if(F.col("win") == 0).alias("losses"), count_if(F.col("win") == 0.5).alias("ties"),
        (F.sum("win") / games).alias("win_pct"), F.avg("cover").alias("cover_pct"),
        F.avg("over").alias("over_pct"), F.avg("pts_for").alias("avg_pts_for"),
        F.avg("pts_against").alias("avg_pts_against"), F.sum("pts_for").cast("long").alias("total_pts_for"),
        F.sum("pts_against").cast("long").alias("total_pts_against"))


def team_record(spark: SparkSession, base: str, season: int | None = None) -> DataFrame:
    """Per team over played games: record, win share, scoring and margins."""
    rows = team_rows(grade_lines(football_games(spark, base)))
    if season is not None:
        rows = rows.where(F.col("season") == season)
    games = F.count(F.lit(1))
    margin = F.sum(F.col("pts_for") - F.col("pts_against")).cast("long")
    return rows.groupBy("league", "team_id").agg(
        games.alias("games"), count_if(F.col("win") == 1).alias("wins"),
        count_if(F.col("win") == 0).alias("losses"), count_if(F.col("win") == 0.5).alias("ties"),
        (count_if(F.col("win") == 1) / games).alias("win_pct"), F.avg("pts_for").alias("avg_pts_for"),
        F.avg("pts_against").alias("avg_pts_against"), margin.alias("total_margin"),
        (margin / games).alias("avg_margin"))


# ---------------------------------------------------------------- ratings

def rated_games(games: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    played = games.where(F.col("played")).withColumn(
        "_s", F.when(F.col("score_home") > F.col("score_away"), 1.0)
        .when(F.col("score_home") == F.col("score_away"), 0.5).otherwise(0.0))
    return elo_ratings(played, "league", "game_id", ["game_date"], "home_id", "away_id", "_s", k=k)


def football_elo_ratings(spark: SparkSession, base: str, k: float = DEFAULT_K) -> DataFrame:
    """Pre-game ratings of both sides of every played game, one pass per league."""
    return rated_games(football_games(spark, base), k).select(
        "league", "game_id", "elo_home_pre", "elo_away_pre", "elo_diff")


def sides_before_games(graded: DataFrame) -> DataFrame:
    """Both sides of every game, upcoming ones too, with the rating and form
    they bring to it: those after their latest earlier game that was played."""
    rated = rated_games(graded).select("league", "game_id", F.explode(F.array(
        F.struct(F.lit(True).alias("is_home"), F.col("elo_home_post").alias("rating")),
        F.struct(F.lit(False).alias("is_home"), F.col("elo_away_post").alias("rating")))).alias("_r")).select(
        "league", "game_id", "_r.*")
    place = ["league", "game_id", "game_date", "team_id", "is_home"]
    after = F.struct("rating", "win_rate", "r16_pts_for", "r16_pts_against", F.col("game_date").alias("day"))
    played = team_form(graded).join(rated, ["league", "game_id", "is_home"]).select(*place, after.alias("_after"))
    upcoming = graded.where(~F.col("played")).select("league", "game_id", "game_date", F.explode(F.array(
        F.struct(F.col("home_id").alias("team_id"), F.lit(True).alias("is_home")),
        F.struct(F.col("away_id").alias("team_id"), F.lit(False).alias("is_home")))).alias("_s")).select(
        "league", "game_id", "game_date", "_s.*")
    last = F.last("_after", ignorenulls=True).over(prior(("league", "team_id"), ("game_date", "game_id")))
    sides = played.unionByName(upcoming, allowMissingColumns=True).withColumn("_last", last)
    points, allowed = F.col("_last.r16_pts_for"), F.col("_last.r16_pts_against")
    return sides.select(
        "league", "game_id", "is_home", F.coalesce("_last.rating", F.lit(START_RATING)).alias("elo"),
        F.col("_last.win_rate").alias("prior_win_rate"), points.alias("r16_pts_for_prev"),
        allowed.alias("r16_pts_against_prev"), _team_type(points, True).alias("offense_type"),
        _team_type(allowed, False).alias("defense_type"), _rest(F.datediff("game_date", "_last.day")).alias("rest"))


def default_cutoff(games: DataFrame) -> _dt.date | None:
    """The last date with a played game."""
    return games.where(F.col("played")).agg(F.max("game_date")).first()[0]


def forecast(spark: SparkSession, base: str, cutoff: _dt.date | str | None = None,
             k: float = DEFAULT_K, graded: DataFrame | None = None) -> DataFrame:
    """Played games with their pre-game ratings and future games with each
    team's latest post-game rating, plus win probability and picks.

    The games are read and graded once, unless ``graded`` has them already.
    """
    games = graded if graded is not None else stored(graded_games(spark, base), "graded_games")
    if cutoff is None:
        cutoff = default_cutoff(games)
    cut = F.lit(cutoff).cast("date")
    is_played = F.col("played") & (F.col("game_date") <= cut)
    games = games.withColumn("played", F.coalesce(is_played, F.lit(False)))
    # Ratings run through a league's games in order; stored, they do so once.
    rated = stored(rated_games(games, k).select("league", "game_id", "elo_home_pre", "elo_away_pre", "elo_home_post",
                                                "elo_away_post", "home_id", "away_id", "game_date"), "ratings")
    side_posts = rated.select("league", "game_id", "game_date", F.explode(F.array(
        F.struct(F.col("home_id").alias("team_id"), F.col("elo_home_post").alias("post")),
        F.struct(F.col("away_id").alias("team_id"), F.col("elo_away_post").alias("post")))).alias("_t"))
    latest = (side_posts.groupBy("league", F.col("_t.team_id").alias("team_id"))
              .agg(F.max_by("_t.post", F.struct("game_date", "game_id")).alias("rating")))
    hl = latest.select("league", F.col("team_id").alias("home_id"), F.col("rating").alias("_hr"))
    al = latest.select("league", F.col("team_id").alias("away_id"), F.col("rating").alias("_ar"))
    pre = rated.select("league", "game_id", "elo_home_pre", "elo_away_pre")
    j = (games.join(pre, ["league", "game_id"], "left")
         .join(hl, ["league", "home_id"], "left").join(al, ["league", "away_id"], "left"))
    future = ~F.col("played")
    h = F.when(future, F.col("_hr")).otherwise(F.col("elo_home_pre"))
    a = F.when(future, F.col("_ar")).otherwise(F.col("elo_away_pre"))
    j = j.withColumns({"future": future, "elo_home": h, "elo_away": a}).drop("_hr", "_ar")
    bonus = F.when(F.col("played") & F.col("neutral"), F.lit(0.0)).otherwise(F.lit(HOME_BONUS))
    prob = home_win_probability(F.col("elo_home"), F.col("elo_away"), bonus)
    raw = F.lit(SPREAD_INTERCEPT) + F.lit(SPREAD_HOME_ELO) * F.col("elo_home") + F.lit(SPREAD_AWAY_ELO) * F.col("elo_away")
    spread_pred = F.coalesce(F.bround(raw * 2, 0) / 2, F.lit(MISSING_SPREAD))
    j = j.withColumns({"home_win_prob": prob, "spread_pred": spread_pred})
    return j.withColumns({
        "winner_pick": F.when(F.col("home_win_prob") > 0.5, F.col("home_id"))
        .when(F.col("home_win_prob") < 0.5, F.col("away_id")).when(F.col("home_win_prob") == 0.5, "PICK"),
        "spread_pick": F.when(F.col("spread_pred") < F.col("spread_home"), "home")
        .when(F.col("spread_pred") > F.col("spread_home"), "away"),
    })


FORECAST_COLUMNS = ["league", "game_id", "future", "elo_home", "elo_away", "home_win_prob", "winner_pick",
                    "spread_pred", "spread_pick"]


def football_forecast_picks(spark: SparkSession, base: str, cutoff=None, out: str | None = None) -> DataFrame:
    """Winner and spread picks for upcoming games merged with played games."""
    out = out or shared_dir(spark, "football_forecast")
    forecast(spark, base, cutoff).select(*FORECAST_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def backtest(picks: DataFrame, gain: float = 100 / 110) -> DataFrame:
    """What one unit on every spread pick would have brought, per league and
    season, per league, and in all.  A win gains ``gain`` units."""
    home = F.col("spread_pick") == "home"
    bets = picks.where(F.col("home_cover").isNotNull() & F.col("spread_pick").isNotNull()).select(
        "league", "season", F.when(home, F.col("home_cover")).otherwise(1 - F.col("home_cover")).alias("credit"))
    won, lost = count_if(F.col("credit") == 1), count_if(F.col("credit") == 0)
    totals = bets.rollup("league", "season").agg(
        F.count(F.lit(1)).alias("bets"), won.alias("wins"), count_if(F.col("credit") == 0.5).alias("pushes"),
        lost.alias("losses"))
    profit = F.lit(gain) * F.col("wins") - F.col("losses")
    return totals.withColumns({"hit_rate": F.try_divide("wins", F.col("wins") + F.col("losses")), "profit": profit,
                               "roi": profit / F.col("bets")})


def backtest_football_picks(spark: SparkSession, base: str, gain: float = 100 / 110) -> DataFrame:
    """The spread picks of all played games, settled at flat stakes."""
    return backtest(forecast(spark, base), gain)


def fair_american_odds(p: Column) -> Column:
    """Fair American odds of a win probability; favourites get negative odds."""
    return (F.when((p > 0.5) & (p < 1), F.lit(-100.0) * p / (F.lit(1.0) - p))
            .when((p > 0) & (p <= 0.5), F.lit(100.0) * (F.lit(1.0) / p - F.lit(1.0))))


def fair_odds(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """Fair American odds of both sides from the forecast win probabilities."""
    f = forecast(spark, base, cutoff)
    p = F.col("home_win_prob")
    return f.select("league", "game_id", "home_win_prob", fair_american_odds(p).alias("fair_home"),
                    fair_american_odds(F.lit(1.0) - p).alias("fair_away"))


def _offset(c: Column, offsets: dict) -> Column:
    return F.when(c == "strong", offsets["strong"]).when(c == "weak", offsets["weak"]).otherwise(0.0)


def total_predictions(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """Every game with its predicted total, scoring-mean total and over/under pick."""
    graded = stored(graded_games(spark, base), "graded_games")
    games = forecast(spark, base, cutoff, graded=graded)
    # Only games that the forecast counts as played shape a team's latest form.
    known = graded.join(games.where("future").select("league", "game_id"), ["league", "game_id"], "left_anti")
    form = team_form(graded).select(
        "league", "team_id", "game_date", "game_id", "r16_pts_for", "r16_pts_against_prev",
        "r16_pts_for_prev", "offense_type", "defense_type")
    # Each team's form before a game is its row for that game (lagged
    # frames); for future games, the latest row.
    # Latest form uses the values after the last played game.
    full16 = Window.partitionBy("league", "team_id").orderBy("game_date", "game_id").rowsBetween(-15, 0)
    latest = (team_form(known)
              .withColumn("_pf", F.when(F.count("pts_for").over(full16) == 16, F.avg("pts_for").over(full16)))
              .withColumn("_pa", F.when(F.count("pts_against").over(full16) == 16, F.avg("pts_against").over(full16)))
              .groupBy("league", "team_id")
              .agg(F.max_by(F.struct("_pf", "_pa"), F.struct("game_date", "game_id")).alias("_l"))
              .select("league", "team_id", F.col("_l._pf").alias("pf"), F.col("_l._pa").alias("pa")))

    def side(prefix: str, id_col: str) -> tuple[DataFrame, DataFrame]:
        played = form.select("league", "game_id", F.col("team_id").alias(id_col),
                             F.col("r16_pts_for_prev").alias(f"{prefix}_pf"),
                             F.col("r16_pts_against_prev").alias(f"{prefix}_pa"))
        later = latest.select("league", F.col("team_id").alias(id_col), F.col("pf").alias(f"{prefix}_lpf"),
                              F.col("pa").alias(f"{prefix}_lpa"))
        return played, later

    hp, hl = side("h", "home_id")
    ap, al = side("a", "away_id")
    j = (games.join(hp, ["league", "game_id", "home_id"], "left").join(ap, ["league", "game_id", "away_id"], "left")
         .join(hl, ["league", "home_id"], "left").join(al, ["league", "away_id"], "left"))
    fut = F.col("future")
    hpf = F.when(fut, F.col("h_lpf")).otherwise(F.col("h_pf"))
    hpa = F.when(fut, F.col("h_lpa")).otherwise(F.col("h_pa"))
    apf = F.when(fut, F.col("a_lpf")).otherwise(F.col("a_pf"))
    apa = F.when(fut, F.col("a_lpa")).otherwise(F.col("a_pa"))
    h_off = _team_type(hpf, True)
    h_def = _team_type(hpa, False)
    a_off = _team_type(apf, True)
    a_def = _team_type(apa, False)
    predicted = F.bround(
        F.lit(TOTAL_INTERCEPT) + F.lit(TOTAL_HOME_ELO) * F.col("elo_home") + F.lit(TOTAL_AWAY_ELO) * F.col("elo_away")
        + _offset(h_off, HOME_OFFENSE_OFFSETS) + _offset(a_def, AWAY_DEFENSE_OFFSETS)
        + _offset(a_off, AWAY_OFFENSE_OFFSETS) + _offset(h_def, HOME_DEFENSE_OFFSETS), 1)
    line = F.col("total_line")
    pick = (F.when(line.isNull(), F.lit(None)).when(F.col("windy"), "Under")
            .when(predicted > line, "Over").when(predicted <= line, "Under"))
    return j.select(
        "league", "game_id", "future", "total_line", "total_result", "elo_home", "elo_away",
        h_off.alias("home_offense_type"), h_def.alias("home_defense_type"),
        a_off.alias("away_offense_type"), a_def.alias("away_defense_type"),
        F.bround((hpf + apf + hpa + apa) / 2, 1).alias("score_predicted"),
        predicted.alias("total_predicted"), pick.alias("total_pick"))


def total_pick(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """Predicted total points and the over/under pick of every game."""
    return total_predictions(spark, base, cutoff)


def pick_crosstab(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """Played games: actual over/under result against the total pick."""
    t = total_predictions(spark, base, cutoff).where(
        ~F.col("future") & F.col("total_result").isNotNull() & F.col("total_pick").isNotNull())
    return (t.groupBy(F.col("total_result").alias("actual")).pivot("total_pick", ["Over", "Under"]).count()
            .select("actual", F.coalesce(F.col("Over"), F.lit(0)).alias("over"),
                    F.coalesce(F.col("Under"), F.lit(0)).alias("under")))


# ---------------------------------------------------------------- metrics

def _played_picks(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    return forecast(spark, base, cutoff).where(~F.col("future"))


def classification_metrics(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """Confusion counts, accuracy and per-class F1 of the rating-based winner picks."""
    f = _played_picks(spark, base, cutoff).where(F.col("score_home") != F.col("score_away"))
    f = f.withColumns({"label": (F.col("score_home") > F.col("score_away")).cast("int"),
                       "prediction": F.coalesce((F.col("winner_pick") == F.col("home_id")).cast("int"), F.lit(0))})
    return binary_metrics(f, "label", "prediction", "home_win_prob")


def roc_auc(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """AUC of rating-based home win probabilities per league and overall."""
    f = _played_picks(spark, base, cutoff).where(F.col("score_home") != F.col("score_away"))
    f = f.withColumn("label", (F.col("score_home") > F.col("score_away")).cast("int"))
    return auc_by_group(f.where(F.col("home_win_prob").isNotNull()), "league", "label", "home_win_prob")


def regression_metrics(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """MAE and R squared of the predicted home margin against actual margins."""
    f = _played_picks(spark, base, cutoff).where(F.col("spread_pred").isNotNull())
    f = f.select((F.col("score_home") - F.col("score_away")).cast("double").alias("y"),
                 (-F.col("spread_pred")).alias("yhat"))
    return regression_scores(f, "y", "yhat")


# ---------------------------------------------------------------- names

def _side_names(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table(spark, base, "game_lines")
    return lines.select("league", F.explode(F.array(strip("team_home"), strip("team_away"))).alias("name"))


def all_teams(spark: SparkSession, base: str) -> DataFrame:
    """Distinct team names used on either side of game lines, per league."""
    return (_side_names(spark, base).where(F.col("name").isNotNull() & (F.col("name") != ""))
            .select("league", F.col("name").alias("team")).distinct())


def expand_team_names(spark: SparkSession, base: str) -> DataFrame:
    """Each name in game lines mapped to a full team name, expanding nicknames."""
    names = all_teams(spark, base).withColumnRenamed("team", "name")
    refs = read_table(spark, base, "team_refs")
    full = refs.select("league", strip("team_name").alias("name")).distinct().withColumn("_full", F.lit(True))
    nick = (refs.groupBy("league", strip("team_name_short").alias("name"))
            .agg(F.min(strip("team_name")).alias("_nick_full")))
    j = names.join(full, ["league", "name"], "left").join(nick, ["league", "name"], "left")
    return j.select(
        "league", "name",
        F.when(F.col("_full"), F.col("name")).otherwise(F.coalesce("_nick_full", "name")).alias("full_name"),
        (F.coalesce(F.col("_full"), F.lit(False)) | F.col("_nick_full").isNotNull()).alias("matched"))


def latest_team_name(spark: SparkSession, base: str) -> DataFrame:
    """For each team id, the name it used most recently and how many names it used."""
    g = football_games(spark, base)
    sides = g.select("league", "game_date", "game_id", F.explode(F.array(
        F.struct(F.col("home_id").alias("team_id"), F.col("home_name").alias("name")),
        F.struct(F.col("away_id").alias("team_id"), F.col("away_name").alias("name")))).alias("_s"))
    return sides.groupBy("league", F.col("_s.team_id").alias("team_id")).agg(
        F.max_by("_s.name", F.struct("game_date", "game_id")).alias("latest_name"),
        F.count_distinct("_s.name").alias("name_count"))


def match_entity(spark: SparkSession, base: str, q: str = "") -> DataFrame:
    """Games whose home or away team contains ``q``, ignoring case, literally."""
    lines = read_table(spark, base, "game_lines").distinct()
    needle = F.lower(F.lit(q))
    hit = F.contains(F.lower("team_home"), needle) | F.contains(F.lower("team_away"), needle)
    return lines.where(F.coalesce(hit, F.lit(False))).select(
        "league", "schedule_date", "team_home", "team_away", "score_home", "score_away")


def source_diff(spark: SparkSession, base: str) -> DataFrame:
    """Names found only in game lines or only in the team list, per league."""
    a = (_side_names(spark, base).where(F.col("name").isNotNull())
         .groupBy("league", "name").agg(F.count(F.lit(1)).alias("_a")))
    refs = read_table(spark, base, "team_refs")
    b = (refs.select("league", strip("team_name").alias("name")).where(F.col("name").isNotNull())
         .groupBy("league", "name").agg(F.count(F.lit(1)).alias("_b")))
    j = a.join(b, ["league", "name"], "full_outer")
    return j.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        "league", "name", F.when(F.col("_b").isNull(), "lines_only").otherwise("refs_only").alias("side"),
        F.coalesce("_a", "_b").alias("rows"))

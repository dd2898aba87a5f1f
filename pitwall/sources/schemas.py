"""Explicit schemas of the landed tables.

Readers never infer types: result files land as text and are typed by the
cleaning jobs; everything else is read with the schema below.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


# Race result files: every column is text as read from CSV, plus the file tag
# and the load time.
RACE_ENTRIES = T.StructType(
    [T.StructField("series", T.StringType(), True)]
    + _text("Season", "Race", "Track", "Name", "Finish", "Start", "Car", "Driver", "Make",
            "Team", "Laps", "Led", "Status", "Win", "S1", "S2", "Pts")
    + [T.StructField("loaded_at", T.TimestampType(), True)]
)

TEAM_GAMES = T.StructType([
    T.StructField("gameId", T.LongType(), True),
    T.StructField("gameDateTimeEst", T.StringType(), True),
    T.StructField("league", T.StringType(), True),
    T.StructField("teamName", T.StringType(), True),
    T.StructField("opponentTeamName", T.StringType(), True),
    T.StructField("home", T.BooleanType(), True),
    T.StructField("win", T.IntegerType(), True),
    T.StructField("teamScore", T.IntegerType(), True),
    T.StructField("opponentScore", T.IntegerType(), True),
    T.StructField("assists", T.IntegerType(), True),
    T.StructField("reboundsTotal", T.IntegerType(), True),
    T.StructField("turnovers", T.IntegerType(), True),
    T.StructField("fieldGoalsPercentage", T.DoubleType(), True),
    T.StructField("threePointersPercentage", T.DoubleType(), True),
])

GAME_LINES = T.StructType([
    T.StructField("schedule_date", T.StringType(), True),
    T.StructField("schedule_season", T.IntegerType(), True),
    T.StructField("schedule_week", T.StringType(), True),
    T.StructField("schedule_playoff", T.StringType(), True),
    T.StructField("team_home", T.StringType(), True),
    T.StructField("team_away", T.StringType(), True),
    T.StructField("score_home", T.IntegerType(), True),
    T.StructField("score_away", T.IntegerType(), True),
    T.StructField("team_favorite_id", T.StringType(), True),
    T.StructField("spread_favorite", T.DoubleType(), True),
    T.StructField("over_under_line", T.StringType(), True),
    T.StructField("stadium", T.StringType(), True),
    T.StructField("stadium_neutral", T.StringType(), True),
    T.StructField("weather_temperature", T.DoubleType(), True),
    T.StructField("weather_wind_mph", T.DoubleType(), True),
    T.StructField("weather_humidity", T.DoubleType(), True),
    T.StructField("weather_detail", T.StringType(), True),
    T.StructField("league", T.StringType(), True),
])

TEAM_REFS = T.StructType(_text(
    "team_name", "team_name_short", "team_id", "team_id_alt", "team_conference", "team_division",
    "team_conference_pre2002", "team_division_pre2002", "league", "sport"))

VENUES = T.StructType([
    T.StructField("stadium_name", T.StringType(), True),
    T.StructField("stadium_type", T.StringType(), True),
    T.StructField("capacity", T.IntegerType(), True),
])

RACE_PAGES = T.StructType([
    T.StructField("url", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("html", T.StringType(), True),
])

_PER_GAME = ["mp", "fg", "fga", "x3p", "x3pa", "ft", "fta", "orb", "drb", "trb", "ast", "stl",
             "blk", "tov", "pf", "pts"]

PLAYER_SEASONS = T.StructType(
    [T.StructField("season", T.IntegerType(), True)]
    + _text("player_id", "player", "team", "pos")
    + [T.StructField(n, T.IntegerType(), True) for n in ("age", "g", "gs")]
    + [T.StructField(f"{n}_per_game", T.DoubleType(), True) for n in _PER_GAME]
    + [T.StructField(f"{n}_percent", T.DoubleType(), True) for n in ("fg", "x3p", "ft")]
)

OUTCOME = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("point", T.DoubleType(), True),
])
MARKET = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("last_update", T.TimestampType(), True),
    T.StructField("outcomes", T.ArrayType(OUTCOME), True),
])
BOOKMAKER = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("last_update", T.TimestampType(), True),
    T.StructField("markets", T.ArrayType(MARKET), True),
])
ODDS_EVENTS = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("sport_key", T.StringType(), True),
    T.StructField("sport_title", T.StringType(), True),
    T.StructField("commence_time", T.TimestampType(), True),
    T.StructField("home_team", T.StringType(), True),
    T.StructField("away_team", T.StringType(), True),
    T.StructField("bookmakers", T.ArrayType(BOOKMAKER), True),
    T.StructField("fetched_at", T.TimestampType(), True),
])

LEG = T.StructType([
    T.StructField("player_name", T.StringType(), True),
    T.StructField("bet_description", T.StringType(), True),
    T.StructField("stat_type", T.StringType(), True),
    T.StructField("stat_value", T.DoubleType(), True),
    T.StructField("stat_operator", T.StringType(), True),
])

BETS = T.StructType([
    T.StructField("bet_id", T.LongType(), True),
    T.StructField("slip_id", T.LongType(), True),
    T.StructField("analyzed_at", T.TimestampType(), True),
    T.StructField("sport", T.StringType(), True),
    T.StructField("bet_type", T.StringType(), True),
    T.StructField("odds_format", T.StringType(), True),
    T.StructField("odds", T.DoubleType(), True),
    T.StructField("wager_amount", T.DecimalType(18, 2), True),
    T.StructField("potential_win", T.DecimalType(18, 2), True),
    T.StructField("team1", T.StringType(), True),
    T.StructField("team2", T.StringType(), True),
    T.StructField("player_name", T.StringType(), True),
    T.StructField("spread", T.DoubleType(), True),
    T.StructField("over_under", T.DoubleType(), True),
    T.StructField("is_parlay", T.BooleanType(), True),
    T.StructField("parlay_legs", T.IntegerType(), True),
    T.StructField("legs", T.ArrayType(LEG), True),
    T.StructField("game_date", T.TimestampType(), True),
])

SLIP_TEXTS = T.StructType([
    T.StructField("slip_id", T.LongType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("confidence", T.DoubleType(), True),
])

SETTLEMENTS = T.StructType([
    T.StructField("bet_id", T.LongType(), True),
    T.StructField("won", T.BooleanType(), True),
    T.StructField("payout", T.DecimalType(18, 2), True),
    T.StructField("result_date", T.TimestampType(), True),
    T.StructField("recorded_at", T.TimestampType(), True),
])

RESULT_FEED = T.StructType([
    T.StructField("line", T.StringType(), True),
    T.StructField("sport", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

FOOTBALL_BOXES = T.StructType([
    *[T.StructField(name, T.StringType(), True) for name in ("league", "game_date", "home", "away")],
    *[T.StructField(f"{name}_{side}", T.IntegerType(), True) for side in ("home", "away") for name in (
        "score", "first_downs", "yards", "rush_yards", "pass_yards", "fumbles", "interceptions")],
])

SCHEDULE_PAGES = T.StructType([
    T.StructField("url", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("html", T.StringType(), True),
])

SCHEMAS = {
    "race_entries": RACE_ENTRIES,
    "team_games": TEAM_GAMES,
    "game_lines": GAME_LINES,
    "team_refs": TEAM_REFS,
    "venues": VENUES,
    "race_pages": RACE_PAGES,
    "player_seasons": PLAYER_SEASONS,
    "odds_events": ODDS_EVENTS,
    "bets": BETS,
    "slip_texts": SLIP_TEXTS,
    "settlements": SETTLEMENTS,
    "result_feed": RESULT_FEED,
    "football_boxes": FOOTBALL_BOXES,
    "schedule_pages": SCHEDULE_PAGES,
}

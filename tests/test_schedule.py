import pytest

from pitwall.plans.basketball import ROLLING, TEAM, parse_game_time, season_of
from pitwall.operators.schedule import team_game_features
from pyspark.sql import functions as F

from helpers import box_rows


def _features(spark, rows):
    df = box_rows(spark, rows).withColumn("game_time", parse_game_time(F.col("gameDateTimeEst")))
    df = df.where("game_time is not null").withColumn("season", season_of(F.col("game_time")))
    return team_game_features(df, TEAM, "game_time", "gameId", "home", ROLLING)


def test_schedule_worked_example(spark):
    games = [("2020-01-01", True), ("2020-01-02", False), ("2020-01-04", False), ("2020-01-05", False),
             ("2020-01-15", True)]
    rows = [{"gameId": i + 1, "gameDateTimeEst": f"{d} 19:00:00", "home": h} for i, (d, h) in enumerate(games)]
    got = _features(spark, rows).orderBy("gameId").collect()
    expected = [
        (7, 0, 0, 0, 0, 0, 0, 0),
        (1, 1, 1, 1, 0, 0, 1, 1),
        (2, 0, 2, 2, 1, 0, 2, 3),
        (1, 1, 3, 3, 1, 1, 3, 4),
        (10, 0, 4, 0, 0, 0, 0, 0),
    ]
    for r, e in zip(got, expected):
        assert (r.days_rest, r.back_to_back, r.games_last_7_rows, r.games_prior_7_days, r.three_in_4,
                r.four_in_5, r.road_trip_game, r.days_since_home) == e


def test_rest_counts_whole_24_hour_periods_and_rolls_skip_nulls(spark):
    rows = [
        {"gameId": 1, "gameDateTimeEst": "2020-01-01 22:00:00", "teamScore": 100, "assists": None},
        {"gameId": 2, "gameDateTimeEst": "2020-01-03 15:00:00.000", "teamScore": 110, "assists": 30},
        {"gameId": 3, "gameDateTimeEst": "TBD"},
        {"gameId": 4, "gameDateTimeEst": "2020-01-04 15:00:00", "teamScore": 90},
    ]
    got = {r.gameId: r for r in _features(spark, rows).collect()}
    assert set(got) == {1, 2, 4}
    assert got[2].days_rest == 1 and got[2].back_to_back == 1
    assert got[1].roll_pts is None
    assert got[4].roll_pts == 105.0 and got[4].roll_ast == 30.0
    assert got[1].season == 2019

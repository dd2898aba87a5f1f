import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import box_rows
from pitwall.plans import basketball, football
from pitwall.sources.schemas import FOOTBALL_BOXES, TEAM_REFS


def test_meetings_carry_records_from_before_the_game(spark, scratch):
    def game(number, day, home, away, win):
        return {"gameId": number, "gameDateTimeEst": f"2020-01-{day:02} 19:00:00", "teamName": home,
                "opponentTeamName": away, "win": win}
    box_rows(spark, [game(1, 1, "Team A", "Team B", 1), game(2, 2, "Team B", "Team C", 0), game(3, 3, "Team B", "Team A", 1),
                     game(4, 4, "Team A", "Team A", 1)]).write.parquet(f"{scratch}/team_games.parquet")
    found = {r.game_id: r for r in basketball.head_to_head_pairs(spark, scratch).collect()}
    assert set(found) == {1, 2, 3}
    third = found[3]
    assert (third.team_a, third.team_b, third.home_team, third.score_a, third.score_b) == ("Team A", "Team B", "Team B", 90, 100)
    assert (third.a_wins, third.a_losses, third.b_wins, third.b_losses) == (1, 0, 0, 2)
    assert (found[1].a_wins, found[1].a_losses, found[1].b_wins, found[1].b_losses) == (0, 0, 0, 0)
    pairs = spark.createDataFrame([("L", "Team B", "Team A")], "league string, team_1 string, team_2 string")
    assert [tuple(r) for r in basketball.head_to_head_pairs(spark, scratch, pairs, first="2020-01-02").collect()] == [tuple(third)]


def test_backtest_settles_flat_stakes(spark):
    picks = spark.createDataFrame([
        ("L", 2020, "home", 1.0), ("L", 2020, "away", 1.0), ("L", 2020, "away", 0.5), ("L", 2021, "away", 0.0),
        ("L", 2021, None, 1.0), ("L", 2021, "home", None), ("M", 2021, "home", 0.5)],
        "league string, season int, spread_pick string, home_cover double")
    found = {(r.league, r.season): r for r in football.backtest(picks, gain=0.9).collect()}
    assert {k: (r.bets, r.wins, r.pushes, r.losses) for k, r in found.items()} == {
        ("L", 2020): (3, 1, 1, 1), ("L", 2021): (1, 1, 0, 0), ("L", None): (4, 2, 1, 1), ("M", 2021): (1, 0, 1, 0),
        ("M", None): (1, 0, 1, 0), (None, None): (5, 2, 2, 1)}
    assert found["L", None].profit == pytest.approx(0.8) and found["L", None].roi == pytest.approx(0.2)
    assert found["M", None].hit_rate is None


def test_model_table_uses_the_latest_box_scores_before_a_game(spark):
    def box(day, home, away, score_home, score_away):
        values = {"league": "L", "game_date": f"2020-09-{day:02}", "home": home, "away": away, "score_home": score_home,
                  "score_away": score_away, "fumbles_home": 1}
        return tuple(values.get(f.name) for f in FOOTBALL_BOXES.fields)
    boxes = spark.createDataFrame([box(d, "A", "B", 10 * d, 7) for d in range(1, 8)] + [box(7, "A", "B", 70, 7)], FOOTBALL_BOXES)
    games = spark.createDataFrame(
        [("L", "g1", dt.date(2020, 9, 1), 2020, "A", "B", 10, 7), ("L", "g7", dt.date(2020, 9, 7), 2020, "B", "A", 7, 7),
         ("L", "g9", dt.date(2020, 9, 9), 2020, "A", "C", None, None)],
        "league string, game_id string, game_date date, season int, home_id string, away_id string, score_home int, score_away int")
    found = {r.game_id: r for r in football.model_table(games, boxes, spark.createDataFrame([], TEAM_REFS)).collect()}
    assert (found["g1"].home_ppg5, found["g1"].point_diff, found["g1"].home_team_win) == (None, 3, 1)
    # The box score of the game's own date doesn't count.
    assert (found["g7"].home_ppg5, found["g7"].away_ppg5, found["g7"].ppg_diff5) == (7, 40, -33)
    assert (found["g7"].home_turnovers5, found["g7"].away_turnovers5, found["g7"].home_team_win) == (0, 1, 0)
    assert (found["g9"].home_ppg5, found["g9"].away_ppg5, found["g9"].point_diff, found["g9"].home_team_win) == (50, None, None, None)


def test_sides_bring_the_state_after_their_latest_played_game(spark, tiny):
    graded = football.graded_games(spark, tiny).persist()
    sides = football.sides_before_games(graded).persist()
    assert sides.count() == 2 * graded.count()
    own = ["prior_win_rate", "r16_pts_for_prev", "r16_pts_against_prev", "offense_type", "defense_type", "rest"]
    form = football.team_form(graded).select("league", "game_id", "is_home", *own)
    played = sides.join(graded.where("played").select("league", "game_id"), ["league", "game_id"])
    both = played.join(form.toDF("league", "game_id", "is_home", *[f"{c}_own" for c in own]), ["league", "game_id", "is_home"])
    same = F.lit(True)
    for c in own:
        near = F.abs(F.col(c) - F.col(f"{c}_own")) < 1e-9 if c.startswith(("prior", "r16")) else F.lit(False)
        same = same & (F.col(c).eqNullSafe(F.col(f"{c}_own")) | F.coalesce(near, F.lit(False)))
    assert both.count() == played.count() == both.where(same).count()
    rated = football.rated_games(graded).select("league", "game_id", "elo_home_pre")
    wrong = rated.join(sides.where("is_home"), ["league", "game_id"]).where("abs(elo - elo_home_pre) > 1e-6")
    assert wrong.count() == 0

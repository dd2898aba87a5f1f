import pytest
from pyspark.sql import functions as F

from pitwall.operators.elo import elo_ratings


def _games(spark, rows):
    return spark.createDataFrame(rows, "league string, game_id long, t long, home string, away string, s double")


def test_two_games_by_hand(spark):
    games = _games(spark, [("L", 1, 1, "A", "B", 1.0), ("L", 2, 2, "B", "A", 0.5)])
    got = {r.game_id: r for r in elo_ratings(games, "league", "game_id", ["t"], "home", "away", "s", k=100).collect()}
    assert (got[1].elo_home_pre, got[1].elo_away_pre) == (1000.0, 1000.0)
    assert got[2].elo_home_pre == pytest.approx(950.0) and got[2].elo_away_pre == pytest.approx(1050.0)
    e_b = 1 / (1 + 10 ** ((1050 - 950) / 400))
    assert got[2].elo_home_post == pytest.approx(950 + 100 * (0.5 - e_b))


def test_zero_sum_and_order_independent(spark):
    rows = [("L", i, i, f"T{i % 5}", f"T{(i + 2) % 5}", float(i % 3) / 2) for i in range(60)]
    rows += [("M", 100 + i, i, "X", "Y", 1.0) for i in range(5)]
    games = _games(spark, rows)
    a = elo_ratings(games, "league", "game_id", ["t"], "home", "away", "s")
    b = elo_ratings(games.repartition(5).orderBy(F.rand(7)), "league", "game_id", ["t"], "home", "away", "s")
    assert sorted(a.collect()) == sorted(b.collect())
    for r in a.collect():
        assert r.elo_home_post + r.elo_away_post == pytest.approx(r.elo_home_pre + r.elo_away_pre)

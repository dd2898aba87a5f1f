import datetime as dt
from decimal import Decimal

import pytest

from pitwall.plans.betting import best_text, ledger_lines, price, settle
from pitwall.sources.schemas import BETS, SETTLEMENTS, SLIP_TEXTS


def _bets(spark, rows):
    base = {"bet_id": 1, "slip_id": 1, "analyzed_at": dt.datetime(2024, 1, 1, 12), "sport": "NFL",
            "bet_type": "Moneyline", "odds_format": "American", "odds": 150.0, "wager_amount": Decimal("100.00"),
            "potential_win": None, "team1": "A", "team2": "B", "player_name": None, "spread": None,
            "over_under": None, "is_parlay": False, "parlay_legs": 0, "legs": [], "game_date": dt.datetime(2024, 1, 2)}
    return spark.createDataFrame([tuple(dict(base, **r)[f.name] for f in BETS.fields) for r in rows], BETS)


def test_prices_for_each_format(spark):
    bets = _bets(spark, [
        {"bet_id": 1, "odds": 150.0},
        {"bet_id": 2, "odds": -200.0},
        {"bet_id": 3, "odds": 2.5, "odds_format": "decimal"},
        {"bet_id": 4, "odds": 1.5, "odds_format": "FRACTIONAL"},
        {"bet_id": 5, "odds": 0.0, "odds_format": "Decimal"},
        {"bet_id": 6, "odds": 0.0, "odds_format": None},
        {"bet_id": 7, "odds": 120.0, "wager_amount": Decimal("0.00")},
    ])
    got = {r.bet_id: r for r in price(bets).collect()}
    assert got[1].implied == pytest.approx(0.4) and got[1].payout == pytest.approx(250.0)
    assert got[1].ev == 0.0 and got[1].recommendation == "Marginal" and got[1].confidence == 50.0
    assert got[2].implied == pytest.approx(2 / 3) and got[2].payout == pytest.approx(150.0)
    assert got[3].implied == pytest.approx(0.4) and got[3].payout == pytest.approx(250.0)
    assert got[4].implied == pytest.approx(0.4) and got[4].payout == pytest.approx(250.0)
    assert got[5].implied is None and got[5].payout == 0.0 and got[5].kelly is None
    assert got[6].payout is None and got[6].recommendation == "Error" and got[6].confidence is None
    assert got[7].value_score is None
    for r in got.values():
        assert r.kelly is None or 0.0 <= r.kelly <= 0.25


def test_latest_settlement_wins_and_unknown_bets_are_ignored(spark):
    bets = _bets(spark, [{"bet_id": 1}, {"bet_id": 2}, {"bet_id": 3}])
    t = dt.datetime(2024, 1, 3)
    rows = [(1, False, Decimal("0.00"), t, t), (1, True, Decimal("250.00"), t, t + dt.timedelta(days=1)),
            (2, None, Decimal("100.00"), t, t), (9, True, Decimal("1.00"), t, t)]
    settlements = spark.createDataFrame(rows, SETTLEMENTS)
    got = {r.bet_id: r for r in settle(bets, settlements).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].won is True and got[1].payout == Decimal("250.00")
    assert got[2].won is None and got[2].settled is True
    assert got[3].settled is False and got[3].payout is None
    again = {r.bet_id: r for r in settle(bets, settlements.unionByName(settlements)).collect()}
    assert again == got


def test_csv_fields_are_quoted_when_needed(spark):
    # Made-up names with a comma, a quote and a line break.
    bets = _bets(spark, [{"bet_id": 1, "team1": 'Hawks, "Red"', "team2": "Line\nBreak", "odds": -110.0}])
    line = ledger_lines(bets).first().line
    assert line == '1,2024-01-01 12:00:00,NFL,Moneyline,American,-110.0,100.00,"Hawks, ""Red""","Line\nBreak",'


def test_best_text_prefers_confident_long_texts(spark):
    long_a = "a" * 60
    long_b = "b" * 80
    rows = [(1, long_a, 90.0), (1, long_b, 10.0), (1, "short", 99.0), (2, "tiny", 50.0), (2, "longer one", None),
            (3, long_a, None), (3, "c" * 60, None)]
    got = {r.slip_id: r for r in best_text(spark.createDataFrame(rows, SLIP_TEXTS)).collect()}
    assert got[1].text == long_a
    assert got[2].text == "longer one" and got[2].length == 10
    assert got[3].text == long_a

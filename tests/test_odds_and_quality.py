import datetime as dt

import pytest

from pitwall.plans.odds import flatten, point_text, price_text
from pitwall.plans.quality import pair_correlations, score_of
from pitwall.sources.schemas import ODDS_EVENTS
from pyspark.sql import functions as F


def _events(spark):
    t = dt.datetime(2024, 1, 1)
    book = ("bk", "Book", t, [("h2h", t, [("Home", -150.0, None), ("Away", 130.0, None)]),
                             ("spreads", t, [("Home", -110.0, -3.5), ("Away", -110.0, 3.5)]),
                             ("totals", t, [("Over", -110.0, 44.5), ("Under", None, 44.5)])])
    empty = ("bk2", "Empty", t, [])
    rows = [("e1", "sport_a", "A", t, "Home", "Away", [book, empty], t),
            ("e2", "sport_a", "A", t, "Home", None, [book], t),
            ("e3", "sport_b", "B", t, "H", "A", [], t)]
    return spark.createDataFrame(rows, ODDS_EVENTS)


def test_flatten_keeps_nulls_and_drops_empty_levels(spark):
    flat = flatten(_events(spark)).collect()
    assert len(flat) == 6
    assert {r.event_id for r in flat} == {"e1"}
    assert any(r.price is None for r in flat)
    assert len(flatten(_events(spark), sports=["sport_b"]).collect()) == 0


def test_display_texts(spark):
    df = spark.createDataFrame([(150.0, 3.5), (-110.0, 0.0), (None, None), (0.0, -7.0)], "p double, q double")
    got = [(r.a, r.b) for r in df.select(price_text(F.col("p")).alias("a"), point_text(F.col("q")).alias("b")).collect()]
    assert got == [("+150", "+3.5"), ("-110", "+0.0"), ("N/A", "N/A"), ("0", "-7.0")]


def test_correlations_are_symmetric_and_zero_when_undefined(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0, None), (2.0, 4.1, 5.0, 1.0), (3.0, 5.9, 5.0, None),
                                (4.0, 8.2, 5.0, None)], "a double, b double, c double, d double")
    got = {(r.feature_a, r.feature_b): r.corr for r in pair_correlations(df, ["a", "b", "c", "d"]).collect()}
    assert got[("a", "b")] == pytest.approx(got[("b", "a")]) and got[("a", "b")] > 0.99
    assert got[("a", "c")] == 0.0 and got[("a", "d")] == 0.0 and got[("c", "c")] == 0.0
    assert got[("a", "a")] == 1.0


def test_sufficiency_score_example(spark):
    cov = spark.createDataFrame(
        [("nfl", f"f{i}", 14358, 10.0 if i < 12 else 100.0, 90.0 if i < 12 else 0.0) for i in range(20)],
        "dataset string, feature string, _rows long, coverage_pct double, missing_pct double")
    bal = spark.createDataFrame([("nfl", "home_win", "0", 8134, 56.65), ("nfl", "home_win", "1", 6224, 43.35)],
                                "dataset string, target string, class string, count long, pct double")
    r = score_of(cov, bal, {"nfl": True}).first()
    assert (r.score, r.rating, r.high_missing) == (70, "MODERATE", 12)


def test_value_board_finds_the_best_price(spark):
    import datetime as dt

    from pitwall.plans.odds import value_board
    from pitwall.sources.schemas import ODDS_EVENTS
    t = dt.datetime(2024, 1, 1)

    def event(day, *books):
        markets = [(name, name, t, [("h2h", t, [("Home", p, None) for p in prices])]) for name, *prices in books]
        return ("e1", "s", "S", t, "Home", "Away", markets, t + dt.timedelta(days=day))
    rows = [event(0, ("old", 900.0)), event(1, ("a", 100.0), ("b", -300.0, None, 0.0)), event(1, ("c", 100.0, -100.0))]
    got = {r.bookmaker: r for r in value_board(spark.createDataFrame(rows, ODDS_EVENTS)).collect()}
    assert set(got) == {"a", "b", "c"}
    assert (got["b"].implied, got["b"].books, got["b"].best) == (0.75, 3, False)
    assert got["a"].best and got["c"].best and got["c"].price == 100.0
    assert abs(sum(r.edge for r in got.values())) < 1e-9 and abs(got["a"].edge - 1 / 12) < 1e-9


def test_form_stops_at_the_cutoff(spark, tiny):
    from pyspark.sql import functions as F

    from pitwall.plans import football
    cutoff = football.graded_games(spark, tiny).where("total_result is not null").agg(
        F.date_sub(F.max("game_date"), 40)).first()[0]
    before = football.total_predictions(spark, tiny, cutoff).where("future and total_predicted is not null")
    assert before.count() > 0
    # A team's form in games after the cutoff is the same for all of them.
    types = before.join(football.football_games(spark, tiny).select("league", "game_id", "home_id"), ["league", "game_id"])
    per_team = types.groupBy("league", "home_id").agg(F.count_distinct("home_offense_type").alias("n"))
    assert per_team.where("n > 1").count() == 0

"""Jobs on a few made-up rows whose results are worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from helpers import box_rows, race_rows
from pyspark.sql import functions as F

from pitwall.functions.text import canonical_name, finite
from pitwall.plans import basketball, betting, football, odds, publish, quality, races, results, scraped
from pitwall.sources.html import anchor_links
from pitwall.sources.schemas import BETS, FOOTBALL_BOXES, ODDS_EVENTS, SCHEMAS
from pitwall.sources.tables import table_path


def pages(spark, folder, tables):
    """Stored speed-ranking pages; ``tables`` maps a date to rows of driver, rank, finish and average."""
    head = "<tr><th>Driver</th><th>Rank</th><th>Finish</th><th>Avg Speed Rank</th></tr>"
    rows = [(f"https://x.example/{day:%Y/%m/%d}/alpha-total-speed-rankings/?p=1", dt.datetime(2024, 1, 1), "<table>" + head + "".join(
        "<tr>" + "".join(f"<td>{c}</td>" for c in line) + "</tr>" for line in lines) + "</table>") for day, lines in tables.items()]
    spark.createDataFrame(rows, SCHEMAS["race_pages"]).write.parquet(table_path(folder, "race_pages"))


def test_speed_features_and_history_before_a_race(spark, scratch):
    finishes = [4, 2, 9, 1]
    pages(spark, scratch, {dt.date(2020, 1, 1 + i): [("Ann", i + 1, f, 10 + i), ("Bob", "-", "", 3)] for i, f in enumerate(finishes)})
    got = {(r.kind, r.driver): r for r in scraped.driver_speed_features(spark, scratch).collect()}
    ann = got["driver", "Ann"]
    assert (ann.avg_speed_rank, ann.avg_overall_speed_rank, ann.avg_finish, ann.best_finish, ann.races) == (2.5, 11.5, 4.0, 1, 4)
    assert got["driver_track", "Ann"].races == 4 and got["driver_track", "Ann"].best_finish is None
    assert (got["driver", "Bob"].races, got["driver", "Bob"].avg_finish, got["driver", "Bob"].avg_overall_speed_rank) == (0, None, 3.0)
    # Only the fourth race has three races before it, and its own result counts for nothing.
    row, = scraped.pre_race_history(spark, scratch).collect()
    assert (row.driver, row.race_date, row.prior_races) == ("Ann", dt.date(2020, 1, 4), 3)
    assert (row.prior_avg_finish, row.prior_best_finish, row.prior_worst_finish) == (5.0, 2, 9)
    assert row.prior_std_finish == pytest.approx(13 ** 0.5) and row.last5_top5_rate == pytest.approx(2 / 3)
    assert (row.track_races, row.track_avg_finish, row.track_best_finish) == (3, 5.0, 2)


def test_scraped_features_join_drivers_by_their_other_spellings(spark, scratch):
    pages(spark, scratch, {dt.date(2020, 1, 1): [("Ann Driver Jr", 2, 4, 10)]})
    race_rows(spark, [{"Driver": "Ann Driver Jr."}, {"Driver": "Cy", "Car": "8"}]).write.parquet(table_path(scratch, "race_entries"))
    aliases = {"ann driver  jr": "Ann Driver Jr."}
    known = {r.driver: r.scraped_races for r in scraped.integrate_scraped_features(spark, scratch, aliases).collect()}
    assert known == {"Ann Driver Jr.": 1.0, "Cy": 1.0}  # a gap takes the median
    cleaned = races.clean_race_results(spark, scratch, {"Cy": "Cyrus"}).select("driver").collect()
    assert {r.driver for r in cleaned} == {"Ann Driver Jr.", "Cyrus"}


def test_names_and_numbers(spark):
    df = spark.createDataFrame([(" martin  truex JR", 1.0), ("Bo", float("inf")), ("", float("nan")), (None, None), ("x", -float("inf"))],
                               "name string, v double")
    got = df.select(canonical_name("name", {"Martin Truex Jr": "Martin Truex Jr."}).alias("n"), finite("v").alias("v")).collect()
    assert [tuple(r) for r in got] == [("Martin Truex Jr.", 1.0), ("Bo", None), (None, None), (None, None), ("x", None)]


def test_links_are_the_anchors_own(spark):
    html = """<a data-href="/wrong/" class=x href='/1/?a=b&c'>1</a><A HREF=/2/>2</A><a title="a > b"href="/3/">3</a>
              <a data-href="/no/">none</a><abbr href="/no/"><!-- <a href="/no/"> --><a
              hreflang="en" download href = "/4/">4</a><a href="">5</a><link href="/no/">"""
    got = spark.createDataFrame([(html,), (None,)], "html string").select(anchor_links(F.col("html")).alias("l")).collect()
    assert got[0].l == ["/1/?a=b&c", "/2/", "/3/", "/4/", ""] and got[1].l is None


def test_series_names_made_of_digits_stay_text(spark, scratch):
    race_rows(spark, [{"series": "007"}, {"series": "cup"}]).write.parquet(table_path(scratch, "race_entries"))
    only_digits = os.path.join(scratch, "digits")
    race_rows(spark, [{"series": "007"}]).write.parquet(table_path(only_digits, "race_entries"))
    for folder, series in ((scratch, ["007", "cup"]), (only_digits, ["007"])):
        got = publish.incremental_enhance_races(spark, folder)
        assert dict(got.dtypes)["series"] == "string" and sorted(r.series for r in got.collect()) == series


def test_game_table_pairs_both_sides(spark, scratch):
    rows = []
    for i, (home, away, scores) in enumerate([("A", "B", (100, 90)), ("B", "A", (80, 95)), ("A", "B", (70, 75))]):
        day = f"2020-01-0{1 + i} 19:00:00"
        for team, other, own, against, at_home in ((home, away, *scores, True), (away, home, *scores[::-1], False)):
            rows.append({"gameId": i, "gameDateTimeEst": day, "teamName": team, "opponentTeamName": other, "home": at_home,
                         "teamScore": own, "opponentScore": against, "win": int(own > against)})
    rows.pop()  # the last game's away row never landed
    box_rows(spark, rows).write.parquet(table_path(scratch, "team_games"))
    first, second, third = basketball.build_basketball_game_table(spark, scratch).orderBy("game_id").collect()
    assert (first.home_team_win, first.point_diff, first.home_roll_pts) == (1, 10, None)
    assert (second.home_team, second.away_team, second.home_roll_pts, second.away_roll_pts, second.diff_roll_pts) == ("B", "A", 90, 100, -10)
    assert (second.home_days_rest, second.home_back_to_back, second.home_team_win) == (1, 1, 0)
    assert (third.home_roll_pts, third.home_roll_pts_allowed, third.away_team, third.diff_roll_pts) == (97.5, 85, None, None)


def test_default_splits(spark):
    def start(first, last):
        return basketball.default_test_start(spark.range(first, last + 1).withColumnRenamed("id", "season"))

    assert (start(2012, 2025), start(1966, 2025), start(2020, 2020)) == (2024, 2016, 2020)
    split = basketball.chronological_split_of(spark.createDataFrame([(2020,), (2021,), (2022,)], "season int"), 2021)
    assert [(r.season, r.split, r.test_start) for r in split.orderBy("season").collect()] == [
        (2020, "train", 2021), (2021, "test", 2021), (2022, "test", 2021)]
    share = spark.range(20_000).select(F.avg(basketball.holdout_flag(F.col("id")).cast("int"))).first()[0]
    assert abs(share - 0.2) < 0.01


def test_parlays_are_priced_from_their_stated_win(spark, scratch):
    base = {"analyzed_at": dt.datetime(2024, 1, 1), "sport": "NFL", "bet_type": "Moneyline", "odds_format": "Decimal", "odds": 4.0,
            "wager_amount": Decimal(100), "team1": "A", "team2": "B", "is_parlay": True, "parlay_legs": 2, "legs": [],
            "game_date": dt.datetime(2024, 1, 2)}
    bets = [{"bet_id": 1, "potential_win": Decimal(400)}, {"bet_id": 2, "potential_win": Decimal(200)}, {"bet_id": 3},
            {"bet_id": 4, "is_parlay": False}, {"bet_id": 5, "potential_win": Decimal(10), "wager_amount": Decimal(0)}]
    spark.createDataFrame([tuple((base | b).get(f.name) for f in BETS.fields) for b in bets], BETS).write.parquet(table_path(scratch, "bets"))
    got = {r.bet_id: r for r in betting.parlay_analysis(spark, scratch).collect()}
    assert sorted(got) == [1, 2, 3, 5]
    # A quarter's chance of 500 is worth 25 more than the stake; a fair Kelly stake of 1/16 is cut to 1/20.
    assert (got[1].gross, got[1].ev, got[1].r, got[1].verdict, got[1].kelly) == (500, 25, 0.25, "GoodBet", 0.05)
    assert (got[2].gross, got[2].ev, got[2].verdict, got[2].kelly) == (300, -25, "BadBet", 0)
    assert (got[3].gross, got[3].ev, got[3].verdict) == (400, 0, "Marginal")
    assert got[5].kelly is None


def test_football_form_is_the_mean_of_earlier_box_scores(spark, scratch):
    def box(day, home, away, points, yards):
        row = {"league": "L", "game_date": f"2020-09-{day:02}", "home": home, "away": away, "score_home": points, "score_away": 7,
               "yards_home": yards, "yards_away": 200, "fumbles_home": 1, "interceptions_home": 2}
        return tuple(row.get(f.name) for f in FOOTBALL_BOXES.fields)

    boxes = [box(1, "A", "B", 10, 300), box(8, "A", "C", 20, None), box(15, "B", "A", 3, 250), box(22, "A", "B", 0, 0)]
    spark.createDataFrame(boxes + boxes[:1], FOOTBALL_BOXES).write.parquet(table_path(scratch, "football_boxes"))
    spark.createDataFrame([], SCHEMAS["team_refs"]).write.parquet(table_path(scratch, "team_refs"))
    got = [r for r in football.rolling_team_stats(spark, scratch).orderBy("game_date").collect() if r.team_id == "A"]
    assert [(r.roll_points, r.roll_yards) for r in got] == [(None, None), (10, 300), (15, 300), (pytest.approx(37 / 3), 250)]
    assert [r.roll_turnovers for r in got] == [None, 3, 3, 3]


def test_fair_odds_of_probabilities(spark):
    df = spark.createDataFrame([(0.75,), (0.25,), (0.5,)], "p double")
    assert [abs(r[0]) for r in df.select(football.fair_american_odds(F.col("p"))).collect()] == [300, 300, 100]


def test_player_and_team_statistics_are_refreshed_by_one_rule(spark, scratch):
    def line(season, player, team, games, points):
        row = {"season": season, "player_id": player, "player": player.upper(), "team": team, "g": games, "pts_per_game": points}
        return tuple(row.get(f.name) for f in SCHEMAS["player_seasons"].fields)

    seasons = [line(2019, "a", "X", 10, 10.0), line(2020, "a", "TOT", 30, 20.0), line(2020, "a", "X", 10, 30.0), line(2020, "a", "Y", 20, 15.0),
               line(2021, "a", "Z", 40, 30.0), line(2021, "b", "Z", 5, None), line(2020, "c", "Z", 5, 1.0)]
    frame = spark.createDataFrame(seasons, SCHEMAS["player_seasons"])
    known = {r.player_id: r for r in results.player_stat_snapshot(frame, dt.datetime(2020, 12, 1)).collect()}
    assert (known["a"].average_points, known["a"].games_played, known["a"].team) == (17.5, 40, "Y")
    assert known["a"].last_updated == dt.datetime(2020, 6, 30) and "b" not in known

    frame.write.parquet(table_path(scratch, "player_seasons"))
    lines = [("A,B,2020-01-05,1,0", "nba", "official", dt.datetime(2020, 1, 6)), ("A,B,2020-07-05,0,1", "nba", "official", dt.datetime(2020, 7, 2))]
    spark.createDataFrame(lines, SCHEMAS["result_feed"]).write.parquet(table_path(scratch, "result_feed"))
    got = {(r.kind, r.team_name or r.player_id): r for r in results.refresh_stale_stats(spark, scratch, dt.datetime(2020, 7, 1, 1)).collect()}
    # A day and an hour after the season's end all figures are stale; half a day after it the players' are not.
    assert {k: r.action for k, r in got.items()} == {("team", "A"): "fetched", ("team", "B"): "fetched", ("player", "a"): "fetched",
                                                     ("player", "b"): "fetched", ("player", "c"): "fetched"}
    fresh = {r.player_id: r for r in results.refresh_stale_stats(spark, scratch, dt.datetime(2020, 6, 30, 12)).where("kind = 'player'").collect()}
    assert (fresh["a"].action, fresh["a"].average_points, fresh["b"].action) == ("kept", 17.5, "fetched")


def test_markets_by_sport_and_season(spark):
    now = dt.datetime(2024, 1, 1)
    events = [(str(i), key, key, now + dt.timedelta(days=d), "H", "A", [], now) for i, (key, d) in enumerate(
        [("basketball_x", 1), ("basketball_x", -9), ("basketball_y", -1), ("icehockey_z", 2), (None, 1)])]
    frame = spark.createDataFrame(events, ODDS_EVENTS)

    def kept(**wanted):
        return sorted(r.id for r in odds.filter_markets(frame, **wanted).collect())

    assert kept() == ["0", "1", "2", "3", "4"] and kept(groups=["basketball"]) == ["0", "1", "2"]
    assert kept(sports=["icehockey_z"], groups=["basketball"], active_at=now) == ["0", "1", "3"]


def test_coverage_and_balance(spark):
    frame = spark.createDataFrame([(1, None, 1), (2, "x", 0), (None, None, 0), (4, None, None)], "a int, b string, won int")
    ds = quality.Dataset("d", "s", frame, ("a", "b"), ("won",))
    assert {r.feature: (r.non_null, r.coverage_pct, r.missing_pct) for r in quality.coverage_of(ds).collect()} == {
        "a": (3, 75, 25), "b": (1, 25, 75)}
    assert {r["class"]: (r["count"], round(r.pct, 1)) for r in quality.balance_of(ds).collect()} == {"0": (2, 66.7), "1": (1, 33.3)}

"""Tables parsed from stored pages, and what is worked out from them."""

import datetime as dt

from pyspark.sql import functions as F

from pitwall.operators.frames import medians, place_in_group
from pitwall.plans import football, schedules, scraped
from pitwall.sources.html import table_rows
from pitwall.sources.schemas import FOOTBALL_BOXES
from pitwall.sources.tables import read_table

PAGES = "url string, fetched_at timestamp, html string"


def test_nested_tables_and_broken_sections(spark):
    # Made-up page: a table in a cell, an unknown marked section, and no closing tags at the end.
    html = "<table><tr><td>a<table><tr><td>b</td></tr></table></td><td>c</td></tr><![odd[ x ]]><tr><td>d"
    pages = spark.createDataFrame([("u", None, html), ("v", None, None), ("w", None, "")], PAGES)
    got = table_rows(pages).orderBy("table_no", "row_no").select("table_no", "cells", "header").collect()
    assert [tuple(r) for r in got] == [(0, ["ab", "c"], ["ab", "c"]), (0, ["d"], ["ab", "c"]), (1, ["b"], ["b"])]


def test_pages_are_parsed_once(spark, tiny):
    for job in (scraped.speed_rankings, scraped.driver_speed_features, schedules.extract_schedule_rows):
        plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("MapInPandas") == 1


def test_schedule_pages(spark):
    def row(**cells):
        return "<tr>" + "".join(f'<td data-stat="{k}">{v}</td>' for k, v in cells.items()) + "</tr>"
    # Made-up schedules: an away win, an unplayed game in the season's second year, and a basketball game.
    old = "<table>" + row(game_date="September 6", winner="A", loser="B") + "</table>"
    new = "<table>" + row(game_date="Date", winner="Winner", loser="Loser") + row(
        game_date="September 6", winner="<a>A</a>", game_location="@", loser=" B ", pts_win="9", pts_lose="3") + row(
        game_date="January 2", winner="C", game_location="@", loser="D", pts_win="", pts_lose="") + "</table>"
    hoops = "<table>" + row(date_game="Tue, Oct 1, 2024", visitor_team_name="E", visitor_pts="90", home_team_name="F",
                            home_pts="80") + "</table>"
    url = "https://x.example/football/f00001/2022/games/"
    pages = spark.createDataFrame([(url, dt.datetime(2023, 1, 1), old), (url, dt.datetime(2023, 2, 1), new),
                                   ("https://x.example/basketball/b/2024/10/games/", dt.datetime(2024, 11, 1), hoops)], PAGES)
    got = schedules.schedule_games(pages).drop("source_url").orderBy("game_date").collect()
    assert [tuple(r) for r in got] == [
        ("football", dt.date(2022, 9, 6), "B", "A", 3, 9, False), ("football", dt.date(2023, 1, 2), "D", "C", None, None, None),
        ("basketball", dt.date(2024, 10, 1), "F", "E", 80, 90, False)]


def test_landed_schedules_hold_the_played_games(spark, tiny):
    listed = schedules.extract_schedule_rows(spark, tiny).where("sport = 'football' AND team1_score IS NOT NULL")
    names = football.team_aliases(read_table(spark, tiny, "team_refs"))
    home = names.select(F.col("name").alias("team1"), F.col("team_id").alias("home_id")).distinct()
    played = football.football_games(spark, tiny).where("played")
    found = listed.join(home, "team1").join(played.withColumnRenamed("score_home", "team1_score").withColumnRenamed(
        "score_away", "team2_score"), ["game_date", "home_id", "team1_score", "team2_score"], "left_semi")
    assert found.count() >= 0.95 * listed.count() > 0


def test_football_form_from_box_scores(spark):
    def box(day, home, away, points, fumbles=1):
        numbers = {"score_home": points, "score_away": 1, "yards_home": 10 * points, "fumbles_home": fumbles,
                   "interceptions_home": 2}
        row = {"league": "L", "game_date": day, "home": home, "away": away, **numbers}
        return tuple(row.get(name) for name in FOOTBALL_BOXES.fieldNames())
    rows = [box("2020-01-01", "A", "B", 10), box("1/1/2020", "A", "B", 10), box("2020-01-08", "A", "B", 20, None),
            box("2020-01-15", "A", "C", 30)]
    boxes = spark.createDataFrame(rows, FOOTBALL_BOXES)
    refs = spark.createDataFrame([("L", "Old A", "A", "AAA")], "league string, team_name string, team_name_short string, "
                                                              "team_id string")
    got = football.box_rows(boxes, refs).where("team_id = 'AAA'").orderBy("game_date").collect()
    assert [(r.points, r.yards, r.turnovers) for r in got] == [(10, 100, 3), (20, 200, None), (30, 300, 3)]


def test_medians_and_places(spark):
    rows = [(float(i % 7), None if i % 2 else float(i), None) for i in range(100)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    assert medians(df, ["a", "b", "c"]) == {"a": 3.0, "b": 49.0}
    names = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("name"), F.rand(1).alias("other"))
    wrong = place_in_group(names, ["g"], [F.col("name").desc()], "place").where(
        "place != (999 - name - pmod(999 - name, 3)) / 3 + 1")
    assert wrong.count() == 0

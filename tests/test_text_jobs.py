import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions.slips import detect_sport, leg_fields, normalize_text, slip_fields
from pitwall.functions.tracks import track_flags, track_from_url
from pitwall.plans.results import first_per_key, parse_lines
from pitwall.sources.html import table_rows, zipped_rows
from pitwall.sources.schemas import RESULT_FEED


def test_track_type_precedence_and_independent_flags(spark):
    df = spark.createDataFrame([("Daytona Road Course",), ("Bristol Dirt Track",), ("Plain Speedway",), (None,)],
                               "track string")
    got = {r.track: r for r in df.select("track", *[v.alias(k) for k, v in track_flags(F.col("track")).items()]).collect()}
    assert got["Daytona Road Course"].track_type == "Superspeedway" and got["Daytona Road Course"].is_road_course == 1
    assert got["Bristol Dirt Track"].track_type == "Dirt" and got["Bristol Dirt Track"].is_short_track == 1
    assert got["Plain Speedway"].track_type == "Speedway"
    assert got[None].is_road_course == 0


def test_track_from_url(spark):
    urls = ["https://x.example/2023/10/08/charlotte-roval-loop-data/", "https://x.example/2023/05/28/charlotte-600/",
            "https://x.example/2021/04/07/north-wilkes-2nd-loop-data/?p=1", "https://x.example/about/", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.t for r in df.select(track_from_url(F.col("url")).alias("t")).collect()]
    assert got == ["Charlotte Motor Speedway Road Course", "Charlotte Motor Speedway",
                   "North Wilkes 2Nd Loop Data", "Unknown", "Unknown"]


def test_slip_text_repair_and_fields(spark):
    # Made-up recognised slip text with typical recognition damage.
    text = "3 leg parlay\nAnn  Smith 50+ Rushing Yards\nBob Jones ANY TIME TOUCHDOWN SCORER\nEagles @ Packers\n+ S50 +1O5\nwager: $ 10.00\nTo Win $ 95.50 ~\n"
    df = spark.createDataFrame([(text,)], "text string").select(normalize_text(F.col("text")).alias("t"))
    t = df.first().t
    assert "\n" in t and "$10.00" in t and "PARLAY" in t and "WAGER" in t and "~" not in t
    fields = df.select(*[v.alias(k) for k, v in slip_fields(F.col("t")).items()]).first()
    assert fields.is_parlay and fields.parlay_legs == 3
    assert (fields.team1, fields.team2) == ("Eagles", "Packers")
    assert fields.odds == 550.0
    assert str(fields.wager_amount) == "10.00" and str(fields.potential_win) == "95.50"
    assert fields.sport == "NFL"
    legs = (df.select(F.explode(F.split("t", "\n")).alias("line"))
            .select(*[v.alias(k) for k, v in leg_fields(F.col("line")).items()])
            .where("player_name is not null and (bet_description is not null or stat_value is not null)").collect())
    assert [(r.player_name, r.stat_value, r.stat_type) for r in legs][0] == ("Ann Smith", 50.0, "RUSHING YARDS")
    assert legs[1].bet_description == "ANY TIME TOUCHDOWN SCORER"


def test_sport_groups_in_order(spark):
    df = spark.createDataFrame([("nba and nfl",), ("hockey RANGERS",), ("nothing",), ("daytona",)], "t string")
    assert [r.s for r in df.select(detect_sport(F.col("t")).alias("s")).collect()] == ["NFL", "NHL", "Unknown", "NASCAR"]


def test_result_lines(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [("team1,team2,date,score1,score2", "nba", "official", t),
            ('"A Team", "B Team" ,2020-01-05,100,90', "NBA", "official", t),
            ("A Team,B Team,1/5/2020,101,91", "nba", "scrape", t),
            ("A Team,B Team,2020-01-06", "nba", "official", t),
            ("A Team,B Team,2020-01-09,", "nba", "official", t),
            ("A Team,B Team,2020-01-07,x,90", "nba", "official", t),
            ("A Team,B Team,00/00/2020,1,2", "nba", "official", t),
            ("A Team,B Team,2020-01-08,7,7", "nba", "official", t),
            ("A,B", "nba", "official", t)]
    parsed = parse_lines(spark.createDataFrame(rows, RESULT_FEED))
    status = [r.status for r in parsed.collect()]
    assert status == ["header", "ok", "ok", "too_few_fields", "ok", "ok", "bad_date", "ok", "too_few_fields"]
    ok = {(r.game_date.day, r.source): r for r in parsed.where("status = 'ok'").collect()}
    assert ok[(5, "official")].team1 == "A Team" and ok[(5, "official")].team1_won is True
    assert ok[(7, "official")].team1_score is None
    assert ok[(8, "official")].team1_won is None
    assert ok[(9, "official")].team1_score is None and ok[(9, "official")].team1_won is None
    first = {r.game_date.day: r for r in first_per_key(parsed.where("status = 'ok'")).collect()}
    assert first[5].source == "official"


def test_html_tables_ragged_rows_and_duplicate_headers(spark):
    # Made-up page: a ragged row, an empty cell, a repeated header name and a one-row table.
    html = ("<html><table><tr><th>Driver</th><th>Rank</th><th>driver</th></tr>"
            "<tr><td> Ann Driver </td><td>3</td><td>x</td></tr><tr><td>Bob</td><td>-</td></tr>"
            "<tr><td>only one</td></tr></table><table><tr><th>Lonely</th></tr></table></html>")
    pages = spark.createDataFrame([("u", dt.datetime(2024, 1, 1), html)], "url string, fetched_at timestamp, html string")
    recs = zipped_rows(table_rows(pages), min_cells=2).orderBy("row_no").collect()
    assert len(recs) == 2
    assert recs[0].record == {"driver": "Ann Driver", "rank": "3", "driver_3": "x"}
    assert recs[1].record == {"driver": "Bob", "rank": "-", "driver_3": None}


def test_parsed_slips_recover_the_ledger_fields(spark, sf001):
    from pitwall.plans import betting
    parsed = betting.parsed_slips(spark, sf001)
    ledger = betting.ledger(spark, sf001).select(
        "slip_id", F.col("odds").alias("b_odds"), F.lower("odds_format").alias("b_fmt"),
        F.col("wager_amount").alias("b_w"), F.col("team2").alias("b_t2"), F.col("is_parlay").alias("b_par"),
        F.col("bet_type").alias("b_type"))
    j = parsed.join(ledger, "slip_id")
    n = j.count()
    american = j.where("b_fmt = 'american'")
    assert j.where("is_parlay = b_par").count() / n >= 0.95
    assert j.where("wager_amount = b_w").count() / n >= 0.9
    assert american.where("odds = b_odds").count() / american.count() >= 0.9
    assert j.where("team2 = b_t2").count() / n >= 0.85
    assert j.where("bet_type = b_type").count() / n >= 0.9

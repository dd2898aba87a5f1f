"""Store merges: reruns add nothing and merging the same updates twice is stable."""

import datetime as dt
import os

from pitwall.plans.results import first_per_key, import_lines, merge_updates, parse_lines, refresh_stats
from pitwall.sources.schemas import RESULT_FEED


def _lines(spark, rows):
    return spark.createDataFrame(rows, RESULT_FEED)


def test_import_rerun_adds_nothing_and_prefers_the_best_source(spark, scratch):
    t = dt.datetime(2020, 1, 1)
    rows = [("A,B,2020-01-05,1,0", "nba", "scrape", t), ("A,B,2020-01-05,2,0", "nba", "official", t),
            ("C,D,2020-01-06,1,2", "nba", "community", t), ("E,F,bad,1,2", "nba", "official", t),
            ("X,Y,2020-01-07,3,1", "nfl", "community", t)]
    store, quarantine = os.path.join(scratch, "store"), os.path.join(scratch, "q")
    first = sorted(import_lines(spark, _lines(spark, rows), store, quarantine).collect())
    assert [(r.team1, r.source) for r in first] == [("A", "official"), ("X", "community")]
    again = sorted(import_lines(spark, _lines(spark, rows), store, quarantine).collect())
    assert again == first
    assert spark.read.parquet(quarantine).count() == 1


def test_merging_the_same_updates_twice_is_stable(spark):
    t = dt.datetime(2020, 1, 1)
    old = [("A,B,2020-01-05,1,0", "nba", "official", t), ("C,D,2020-01-06,1,2", "nba", "official", t)]
    new = [("A,B,2020-01-05,3,4", "nba", "scrape", t + dt.timedelta(days=1)),
           ("A,B,2020-01-05,5,4", "nba", "scrape", t + dt.timedelta(days=2)),
           ("E,F,2020-01-07,1,1", "nba", "community", t + dt.timedelta(days=1))]
    store = first_per_key(parse_lines(_lines(spark, old)))
    updates = parse_lines(_lines(spark, new))
    once = merge_updates(store, updates)
    twice = merge_updates(once.withColumnRenamed("last_updated", "received_at"), updates)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.team1: r for r in once.collect()}
    assert (got["A"].team1_score, got["A"].team2_score, got["A"].team1_won) == (5, 4, True)
    assert got["E"].team1_won is None and got["C"].last_updated == t


def test_stale_rows_are_refreshed_and_fresh_rows_kept(spark):
    now = dt.datetime(2024, 1, 10, 12)
    schema = "sport string, team_name string, win_rate double, last_updated timestamp"
    current = spark.createDataFrame([("nba", "A", 0.5, now - dt.timedelta(hours=2)),
                                     ("nba", "B", 0.4, now - dt.timedelta(days=3)),
                                     ("nba", "C", 0.3, now - dt.timedelta(days=3))], schema)
    fetched = spark.createDataFrame([("nba", "A", 0.9, now), ("nba", "B", 0.8, now), ("nba", "D", 0.1, now)], schema)
    got = {r.team_name: r for r in refresh_stats(current, fetched, now).collect()}
    assert got["A"].win_rate == 0.5 and got["A"].action == "kept"
    assert got["B"].win_rate == 0.8 and got["B"].action == "fetched"
    assert got["C"].win_rate == 0.3 and got["D"].win_rate == 0.1

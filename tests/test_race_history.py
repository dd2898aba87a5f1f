import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.operators.race_history import driver_history, team_make_form
from pitwall.plans.races import clean_race_rows, enhance

from helpers import race_rows


def _one_driver(spark, finishes):
    return race_rows(spark, [{"Race": str(i + 1), "Finish": str(f)} for i, f in enumerate(finishes)])


def test_driver_history_worked_example(spark):
    clean = clean_race_rows(_one_driver(spark, [1, 10, 4, 20, 2]))
    got = driver_history(clean).orderBy("race_num").collect()
    expected = [
        (0, 0, 0.0, 0, 0, 20.0, 20.0),
        (1, 1, 1.0, 1, 1, 1.0, 1.0),
        (2, 1, 0.5, 1, 2, 5.5, 5.5),
        (3, 1, 1 / 3, 2, 3, 5.0, 5.0),
        (4, 1, 0.25, 2, 3, 8.75, 34 / 3),
    ]
    for row, (races, wins, pct, top5, top10, avg, last3) in zip(got, expected):
        assert row.career_races == races and row.career_wins == wins
        assert row.career_win_pct == pytest.approx(pct)
        assert (row.career_top5, row.career_top10) == (top5, top10)
        assert row.career_avg_finish == pytest.approx(avg)
        assert row.avg_finish_last_3 == pytest.approx(last3)


def test_later_results_never_change_earlier_features(spark):
    base = [1, 10, 4, 20, 2]
    changed = [1, 10, 4, 35, 39]
    cols = ["race_num", "career_races", "career_wins", "career_avg_finish", "avg_finish_last_5", "track_best_finish"]
    a = driver_history(clean_race_rows(_one_driver(spark, base))).where("race_num <= 4").select(*cols)
    b = driver_history(clean_race_rows(_one_driver(spark, changed))).where("race_num <= 4").select(*cols)
    assert sorted(a.collect()) == sorted(b.collect())


def test_input_order_and_partitioning_do_not_matter(spark):
    raw = _one_driver(spark, [3, 8, 1, 12, 5, 9, 2])
    a = enhance(clean_race_rows(raw)).drop("status").collect()
    b = enhance(clean_race_rows(raw.repartition(7).orderBy(F.rand(3)))).drop("status").collect()
    assert sorted(a) == sorted(b)


def test_dirty_values_and_repeats(spark):
    # Made-up landed rows: padded names, DNQ, n/a points, a repeat, a late correction.
    raw = race_rows(spark, [
        {"Driver": " Ann  Driver ", "Finish": "DNQ", "Pts": "n/a", "Car": "07", "Status": " Running "},
        {"Driver": "Ann Driver", "Finish": "DNQ", "Pts": "n/a", "Car": "07", "Status": " Running "},
        {"Race": "2", "Finish": "5", "loaded_at": dt.datetime(2020, 1, 1)},
        {"Race": "2", "Finish": "3", "loaded_at": dt.datetime(2020, 6, 1)},
        {"Season": "2011", "Race": "9"},
        {"Season": None, "Race": "3"},
        {"Driver": "  "},
    ])
    rows = {r.race_num: r for r in clean_race_rows(raw).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].driver == "Ann Driver" and rows[1].finishing_position is None
    assert rows[1].points is None and rows[1].car_num == 7 and rows[1].status == "running"
    assert rows[1].top5_finish == 0
    assert rows[2].finishing_position == 3


def test_team_form_ignores_entries_of_the_same_race(spark):
    raw = race_rows(spark, [
        {"Race": "1", "Driver": "A", "Finish": "1", "Team": "T"},
        {"Race": "1", "Driver": "B", "Finish": "2", "Team": "T"},
        {"Race": "2", "Driver": "A", "Finish": "3", "Team": "T"},
        {"Race": "2", "Driver": "B", "Finish": "4", "Team": "T", "Make": None},
    ])
    got = {(r.race_num, r.driver): r for r in team_make_form(clean_race_rows(raw)).collect()}
    assert got[(1, "A")].team_prior_wins == 0 and got[(1, "B")].team_prior_wins == 0
    assert got[(1, "B")].team_prior_avg_finish == 20.0
    assert got[(2, "B")].team_prior_wins == 1 and got[(2, "B")].team_prior_top5 == 2
    assert got[(2, "B")].team_prior_avg_finish == 1.5
    assert got[(2, "A")].make_prior_win_share == 0.5
    assert got[(2, "B")].make_prior_wins is None


def test_ordered_index_matches_a_global_row_number(spark):
    from pyspark.sql import Window
    from pitwall.operators.frames import ordered_index
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    got = ordered_index(df.repartition(9), [F.col("g"), F.col("k").desc()])
    want = df.withColumn("row_num", F.row_number().over(Window.orderBy(F.col("g"), F.col("k").desc())))
    assert sorted(got.select("k", "g", "row_num").collect()) == sorted(want.select("k", "g", "row_num").collect())


def test_numbering_and_sums_keep_their_places_with_more_columns(spark):
    from pitwall.operators.frames import ordered_index, sum_before
    n = 400_000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.lit(1).alias("one"), F.repeat(F.lit("x"), 9).alias("extra"))
    assert ordered_index(df, ["k"]).where("row_num != k + 1").count() == 0
    assert sum_before(df, ["extra"], ["k"], "one", "before").where("before != k").count() == 0

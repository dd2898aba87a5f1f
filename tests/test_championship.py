import pytest
from pyspark.sql import functions as F

from helpers import race_rows
from pitwall.plans import championship, races


def test_standings_keep_absent_drivers_and_rank_by_points_then_wins(spark):
    rows = race_rows(spark, [
        {"Race": "1", "Driver": "Ann", "Finish": "1", "Pts": "40"}, {"Race": "1", "Driver": "Bob", "Finish": "2", "Pts": "35"},
        {"Race": "2", "Driver": "Bob", "Finish": "1", "Pts": "50"}, {"Race": "2", "Driver": "Cat", "Finish": "2", "Pts": "40"},
        {"Race": "3", "Driver": "Cat", "Finish": None, "Pts": None}])
    table = championship.standings_of(races.clean_race_rows(rows)).collect()
    found = {(r.race_num, r.driver): (r.total_points, r.starts, r.wins, r["rank"], r.behind, r.gained) for r in table}
    assert found == {
        (1, "Ann"): (40, 1, 1, 1, 0, None), (1, "Bob"): (35, 1, 0, 2, 5, None),
        (2, "Bob"): (85, 2, 1, 1, 0, 1), (2, "Ann"): (40, 1, 1, 2, 45, -1), (2, "Cat"): (40, 1, 0, 3, 45, None),
        (3, "Bob"): (85, 2, 1, 1, 0, 0), (3, "Ann"): (40, 1, 1, 2, 45, 0), (3, "Cat"): (40, 2, 0, 3, 45, 0)}


def test_simulated_finishes_are_whole_races(spark):
    field = [("cup", "oval", f"driver {i:02}", 8.0 if i == 7 else 1.0) for i in range(12)]
    fields = spark.createDataFrame(field, "series string, track_type string, driver string, strength double")
    found = championship.simulated_finishes(fields, trials=120, seed=3)
    rows = {r.driver: r for r in found.collect()}
    assert sum(r.win_prob for r in rows.values()) == pytest.approx(1)
    assert sum(r.top5_prob for r in rows.values()) == pytest.approx(5)
    assert sum(r.avg_finish for r in rows.values()) / 12 == pytest.approx(6.5)
    assert all(1 <= r.best_finish <= r.avg_finish <= r.worst_finish <= 12 for r in rows.values())
    assert rows["driver 07"].win_prob > 0.9
    again = championship.simulated_finishes(fields.orderBy(F.desc("driver")), trials=120, seed=3)
    assert {r.driver: r for r in again.collect()} == rows

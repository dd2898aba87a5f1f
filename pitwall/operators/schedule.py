"""Per-team game history: rolling box-score means and schedule fatigue.

All features of a team game use earlier games only.  Frames that share the
team partition and the (time, game id) order are computed in one select, so
Spark plans a single exchange and sort; the calendar-day count needs a range
frame on the day number and adds only a second sort.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.frames import UNBOUNDED, last_n, prior, running

DEFAULT_REST_DAYS = 7


def _days(earlier, later):
    """Whole 24-hour periods between two timestamps."""
    return F.timestamp_diff("DAY", earlier, later)


def team_game_features(df: DataFrame, team: tuple[str, ...], time: str, game_id: str, home: str,
                       rolling: Mapping[str, str], window: int = 5) -> DataFrame:
    """Add rolling means, rest, density, road-trip and days-since-home columns.

    ``rolling`` maps output names to input columns; each output is the mean
    of the previous ``window`` games' non-null values.
    """
    order = (time, game_id)
    w = Window.partitionBy(*team).orderBy(*order)
    ts = F.col(time)
    prev1 = F.lag(ts, 1).over(w)
    prev2 = F.lag(ts, 2).over(w)
    prev3 = F.lag(ts, 3).over(w)
    rest = F.coalesce(_days(prev1, ts), F.lit(DEFAULT_REST_DAYS))
    rn = F.row_number().over(w)
    is_home = F.col(home)
    cols = {name: F.avg(src).over(last_n(team, order, window)) for name, src in rolling.items()}
    cols.update({
        "days_rest": rest.cast("int"),
        "back_to_back": (rest <= 1).cast("int"),
        "games_last_7_rows": F.least(F.count(F.lit(1)).over(prior(team, order)), F.lit(7)).cast("int"),
        "three_in_4": F.coalesce((_days(prev2, ts) <= 3).cast("int"), F.lit(0)),
        "four_in_5": F.coalesce((_days(prev3, ts) <= 4).cast("int"), F.lit(0)),
        "_rn": rn,
        "_last_home": F.last(F.when(is_home, ts), ignorenulls=True).over(prior(team, order)),
        "_home_seen": F.sum(is_home.cast("int")).over(running(team, order)),
    })
    with_cols = df.withColumns(cols)
    # Position in the current run of away games: the games since the last
    # home game (the run id is the count of home games so far).
    run = Window.partitionBy(*team, "_home_seen").orderBy(*order).rowsBetween(UNBOUNDED, 0)
    day_no = F.datediff(F.to_date(ts), F.lit("1970-01-01"))
    by_day = Window.partitionBy(*team).orderBy(day_no).rangeBetween(-7, -1)
    return with_cols.withColumns({
        "road_trip_game": F.when(is_home, F.lit(0)).otherwise(
            F.sum((~is_home).cast("int")).over(run)).cast("int"),
        "days_since_home": F.when(is_home | F.col("_last_home").isNull(), F.lit(0)).otherwise(
            _days(F.col("_last_home"), ts)).cast("int"),
        "games_prior_7_days": F.count(F.lit(1)).over(by_day).cast("int"),
    }).drop("_rn", "_last_home", "_home_seen")

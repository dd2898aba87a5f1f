"""Pre-race history of drivers, teams and makes, from strictly earlier races.

Every feature of an entry depends only on races with a smaller
``(year, race_num)`` in the same series, so a model trained on them never
sees the result it predicts.  Driver windows are partitioned by
``(series, driver)``; all frames share one ordering, so Spark plans a single
exchange and sort for them.  Team and make form is aggregated to one row per
race first, which keeps the window small even when a make holds a large
share of all entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.frames import last_n, prior

RACE_ORDER = ("year", "race_num")
DEFAULT_FINISH = 20.0
DEFAULT_BEST_FINISH = 40


def _flags(df: DataFrame) -> DataFrame:
    fin = F.col("finishing_position")
    return df.withColumns({
        "_win": F.coalesce((fin == 1).cast("int"), F.lit(0)),
        "_top5": F.coalesce((fin <= 5).cast("int"), F.lit(0)),
        "_top10": F.coalesce((fin <= 10).cast("int"), F.lit(0)),
    })


def _finish(races, wins, top5, top10, fin_sum, fin_n, t_races, t_wins, t_sum, t_n, t_best, recent_avgs) -> dict:
    """History columns from prior counts and sums (defaults where nothing is earlier)."""
    cols = {
        "career_races": races.cast("int"),
        "career_wins": wins.cast("int"),
        "career_win_pct": F.when(races > 0, wins / races).otherwise(F.lit(0.0)),
        "career_top5": top5.cast("int"),
        "career_top10": top10.cast("int"),
        "career_avg_finish": F.when(fin_n > 0, fin_sum / fin_n).otherwise(F.lit(DEFAULT_FINISH)),
        "track_races": t_races.cast("int"),
        "track_wins": t_wins.cast("int"),
        "track_avg_finish": F.when(t_n > 0, t_sum / t_n).otherwise(F.lit(DEFAULT_FINISH)),
        "track_best_finish": F.coalesce(t_best, F.lit(DEFAULT_BEST_FINISH)).cast("int"),
    }
    for n, avg in recent_avgs.items():
        cols[f"avg_finish_last_{n}"] = F.coalesce(avg, F.lit(DEFAULT_FINISH))
    return cols


def _windowed(df: DataFrame, recent) -> DataFrame:
    """History with one ordered pass per driver."""
    fin = F.col("finishing_position")
    career = prior(("series", "driver"), RACE_ORDER)
    track = prior(("series", "driver", "track"), RACE_ORDER)

    def z(c):
        return F.coalesce(c, F.lit(0))

    cols = _finish(
        F.count(F.lit(1)).over(career), z(F.sum("_win").over(career)), z(F.sum("_top5").over(career)),
        z(F.sum("_top10").over(career)), F.sum(fin).over(career), F.count(fin).over(career),
        F.count(F.lit(1)).over(track), z(F.sum("_win").over(track)), F.sum(fin).over(track),
        F.count(fin).over(track), F.min(fin).over(track),
        {n: F.avg(fin).over(last_n(("series", "driver"), RACE_ORDER, n)) for n in recent})
    return df.withColumns(cols)


def driver_history(df: DataFrame, recent=(3, 5, 10)) -> DataFrame:
    """Career, same-track and recent-form statistics before each entry."""
    return _windowed(_flags(df), recent).drop("_win", "_top5", "_top10")


def team_make_form(df: DataFrame) -> DataFrame:
    """Season-to-date team and make form from earlier races of the same season.

    Entries of the same race never count for each other, whatever their
    order: the per-race aggregates are summed over earlier races only.
    """
    fin = F.col("finishing_position")
    team_races = (
        df.where(F.col("team_name").isNotNull())
        .groupBy("series", "year", "team_name", "race_num")
        .agg(
            F.count(F.when(fin == 1, 1)).alias("_w"),
            F.count(F.when(fin <= 5, 1)).alias("_t5"),
            F.sum(fin).alias("_fs"),
            F.count(fin).alias("_fn"),
        )
    )
    tw = prior(("series", "year", "team_name"), ("race_num",))
    fin_sum = F.sum("_fs").over(tw)
    fin_n = F.coalesce(F.sum("_fn").over(tw), F.lit(0))
    team_form = team_races.select(
        "series", "year", "team_name", "race_num",
        F.coalesce(F.sum("_w").over(tw), F.lit(0)).cast("int").alias("team_prior_wins"),
        F.coalesce(F.sum("_t5").over(tw), F.lit(0)).cast("int").alias("team_prior_top5"),
        F.when(fin_n > 0, fin_sum / fin_n).otherwise(F.lit(DEFAULT_FINISH)).alias("team_prior_avg_finish"),
    )

    make_races = (
        df.where(F.col("manu").isNotNull())
        .groupBy("series", "year", "manu", "race_num")
        .agg(F.count(F.when(fin == 1, 1)).alias("_w"), F.count(F.lit(1)).alias("_n"))
    )
    mw = prior(("series", "year", "manu"), ("race_num",))
    m_wins = F.coalesce(F.sum("_w").over(mw), F.lit(0))
    m_n = F.coalesce(F.sum("_n").over(mw), F.lit(0))
    make_form = make_races.select(
        "series", "year", "manu", "race_num",
        m_wins.cast("int").alias("make_prior_wins"),
        F.when(m_n > 0, m_wins / m_n).otherwise(F.lit(0.0)).alias("make_prior_win_share"),
    )
    return (
        df.join(team_form, ["series", "year", "team_name", "race_num"], "left")
        .join(make_form, ["series", "year", "manu", "race_num"], "left")
    )

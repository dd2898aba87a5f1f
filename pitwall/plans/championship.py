"""Championship tables and race forecasts from drivers' results."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.frames import running
from pitwall.plans import races

SEASON = ["series", "year"]
TRIALS_TOGETHER = 50  # trials of a field that one task runs at once
FINISHES = ("series string, track_type string, driver string, trials long, places long, best int, worst int, "
            "wins long, top5 long, top10 long")


def standings_of(entries: DataFrame) -> DataFrame:
    """The points standing after every race, from cleaned race entries.

    A driver stays in a season's standings from the first race entered on.
    Ranks go by points, then wins; drivers equal in both share one.
    """
    rounds = entries.select(*SEASON, "race_num").distinct()
    joined = entries.groupBy(*SEASON, "driver").agg(F.min("race_num").alias("_first"))
    results = entries.select(*SEASON, "race_num", "driver", F.coalesce("points", F.lit(0)).alias("_points"),
                             F.lit(1).alias("_start"), (F.col("finishing_position") == 1).cast("int").alias("_win"))
    listed = rounds.join(joined, SEASON).where("race_num >= _first").join(results, [*SEASON, "race_num", "driver"], "left")
    so_far = running([*SEASON, "driver"], ["race_num"])
    totals = listed.select(*SEASON, "race_num", "driver", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(name)
        for c, name in (("_points", "total_points"), ("_start", "starts"), ("_win", "wins"))])
    standing = Window.partitionBy(*SEASON, "race_num")
    ranked = totals.withColumns({
        "rank": F.rank().over(standing.orderBy(F.desc("total_points"), F.desc("wins"))),
        "behind": F.max("total_points").over(standing) - F.col("total_points")})
    before = F.lag("rank").over(Window.partitionBy(*SEASON, "driver").orderBy("race_num"))
    return ranked.withColumn("gained", before - F.col("rank"))


def championship_standings(spark: SparkSession, base: str) -> DataFrame:
    """Points standings after every race, with rank, gap to the leader and places gained."""
    return standings_of(races.load_clean(spark, base))


def _finishes(strength: np.ndarray, trials: int, rng: np.random.Generator) -> np.ndarray:
    """Finishing places (rows: trials) of a field that starts in the given order.

    Stages reorder the field by strength, track position and luck, which
    counts less as the race goes on; pit stops shuffle neighbours.
    """
    n = len(strength)
    place = np.arange(n)
    field = np.tile(place, (trials, 1))
    for luck in (1.0, 0.6, None, 0.6, None, 0.5):
        if luck is None:  # a pit stop
            late = place + rng.normal(0, 2, field.shape)
        else:
            late = -(strength[field] + 0.01 * (n - place) + rng.gumbel(0, luck, field.shape))
        field = np.take_along_axis(field, np.argsort(late, axis=1, kind="stable"), 1)
    finish = np.empty_like(field)
    np.put_along_axis(finish, field, np.broadcast_to(place + 1, field.shape), 1)
    return finish


def simulated_finishes(fields: DataFrame, trials: int = 1000, seed: int = 42) -> DataFrame:
    """Each driver's finishes over ``trials`` simulated races of its field.

    ``fields`` has series, track_type, driver and strength.  Trials run in
    groups of ``TRIALS_TOGETHER``, each with a seed of its own.
    """
    def run(key: tuple, field: pd.DataFrame) -> pd.DataFrame:
        series, track_type, turn = key
        field = field.sort_values("driver")
        rng = np.random.default_rng([seed, int(turn), crc32(f"{series}|{track_type}".encode())])
        finish = _finishes(field["strength"].to_numpy(float), min(TRIALS_TOGETHER, trials - int(turn) * TRIALS_TOGETHER), rng)
        return pd.DataFrame({
            "series": series, "track_type": track_type, "driver": field["driver"].to_numpy(), "trials": len(finish),
            "places": finish.sum(0), "best": finish.min(0), "worst": finish.max(0), "wins": (finish == 1).sum(0),
            "top5": (finish <= 5).sum(0), "top10": (finish <= 10).sum(0)})

    turns = -(-trials // TRIALS_TOGETHER)
    runs = fields.select("series", "track_type", "driver", "strength", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    done = runs.groupBy("series", "track_type", "turn").applyInPandas(run, FINISHES)
    return done.groupBy("series", "track_type", "driver").agg(
        (F.sum("places") / F.sum("trials")).alias("avg_finish"), F.min("best").alias("best_finish"),
        F.max("worst").alias("worst_finish"), *[(F.sum(c) / F.sum("trials")).alias(name) for c, name in (
            ("wins", "win_prob"), ("top5", "top5_prob"), ("top10", "top10_prob"))])


def finish_distribution(spark: SparkSession, base: str, trials: int = 1000, seed: int = 42) -> DataFrame:
    """What finishes to expect of every driver of a series' latest season, by track type."""
    strengths = races.driver_strength(spark, base)
    latest = races.load_clean(spark, base).groupBy("series").agg(F.max("year").alias("year"))
    return simulated_finishes(strengths.join(latest, SEASON), trials, seed)

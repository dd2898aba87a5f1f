"""Listings and sizing across sources: entity lists, season spans and
approximate counts for dashboards over very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.text import strip
from pitwall.operators.frames import place_in_group
from pitwall.plans import basketball, football, races
from pitwall.sources.tables import read_table


def list_entities(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct names: drivers per series, teams per league, players per team."""
    drivers = races.load_clean(spark, base).select(
        F.lit("driver").alias("kind"), F.col("series").alias("scope"), F.col("driver").alias("name"))
    games = read_table(spark, base, "team_games")
    teams = games.select(F.lit("team").alias("kind"), F.col("league").alias("scope"), F.explode(
        F.array(strip("teamName"), strip("opponentTeamName"))).alias("name"))
    players = (basketball.player_seasons(spark, base).where(F.col("team") != "TOT")
               .select(F.lit("player").alias("kind"), F.col("team").alias("scope"), F.col("player").alias("name")))
    names = drivers.unionByName(teams).unionByName(players).where(F.col("name").isNotNull()).distinct()
    return place_in_group(names, ["kind", "scope"], ["name"], "pos")


def _span(df: DataFrame, source: str, column: str) -> DataFrame:
    return df.agg(F.min(column).cast("int").alias("first_season"), F.max(column).cast("int").alias("last_season"),
                  F.count_distinct(column).alias("season_count")).select(F.lit(source).alias("source"), "*")


def season_span(spark: SparkSession, base: str) -> DataFrame:
    """First, last and distinct count of seasons of each source."""
    return (_span(races.load_clean(spark, base), "races", "year")
            .unionByName(_span(basketball.team_features(spark, base), "basketball", "season"))
            .unionByName(_span(football.football_games(spark, base), "football", "season"))
            .unionByName(_span(read_table(spark, base, "player_seasons"), "players", "season")))


def approx_distinct_entities(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct drivers, teams and players per season.

    Each estimate is one partial aggregation per season, so its cost does
    not depend on how many distinct entities there are.
    """
    drivers = races.load_clean(spark, base).groupBy(F.col("year").alias("season")).agg(
        F.approx_count_distinct(F.concat_ws("\u0001", "series", "driver"), rsd).alias("approx_count"))
    teams = basketball.team_features(spark, base).groupBy("season").agg(
        F.approx_count_distinct(F.concat_ws("\u0001", "league", "teamName"), rsd).alias("approx_count"))
    players = read_table(spark, base, "player_seasons").groupBy("season").agg(
        F.approx_count_distinct("player_id", rsd).alias("approx_count"))
    parts = [(drivers, "driver"), (teams, "team"), (players, "player")]
    out = None
    for df, kind in parts:
        part = df.select(F.lit(kind).alias("kind"), F.col("season").cast("int").alias("season"),
                         F.col("approx_count").cast("double").alias("approx_count"))
        out = part if out is None else out.unionByName(part)
    return out


def approx_finish_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile finishes per driver.

    ``percentile_approx`` returns positions the driver actually had, with a
    rank error of at most ``n / accuracy``.
    """
    df = races.load_clean(spark, base).where(F.col("finishing_position").isNotNull())
    q = F.percentile_approx("finishing_position", [0.1, 0.5, 0.9], accuracy)
    return df.groupBy("series", "driver").agg(q.alias("_q")).select(
        "series", "driver", F.col("_q")[0].cast("int").alias("p10"), F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p90"))

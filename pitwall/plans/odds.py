"""Bookmaker odds: flattening snapshots, the odds board and display texts.

Snapshots are nested event > bookmakers > markets > outcomes.  Flattening is
three generator steps with no shuffle; the board reads the latest snapshot
per event and picks prices with higher-order functions inside each row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.races import driver_profiles, load_clean
from pitwall.session import shared_dir
from pitwall.sources.schemas import ODDS_EVENTS
from pitwall.sources.tables import table_path

FLAT_COLUMNS = ["event_id", "sport_key", "commence_time", "home_team", "away_team", "fetched_at", "bookmaker",
                "bookmaker_update", "market", "market_update", "outcome", "price", "point"]


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Landed odds snapshots read with the explicit nested schema."""
    return spark.read.schema(ODDS_EVENTS).parquet(path)


def sport_group(sport_key: Column) -> Column:
    """The sport that a league's key starts with: ``basketball`` of ``basketball_hbl``."""
    return F.split(sport_key, "_", 2)[0]


def filter_markets(events: DataFrame, sports: Sequence[str] | None = None, groups: Sequence[str] | None = None,
                   active_at: dt.datetime | None = None) -> DataFrame:
    """Snapshots of the wanted leagues, or of all.

    A league is wanted if ``sports`` has its key or ``groups`` its sport.
    With ``active_at`` only leagues in season stay: those with an event in
    the snapshots that starts at that time or later.
    """
    if sports is not None or groups is not None:
        events = events.where(F.col("sport_key").isin(*(sports or ())) | sport_group(F.col("sport_key")).isin(*(groups or ())))
    if active_at is not None:
        active = events.where(F.col("commence_time") >= F.lit(active_at)).select("sport_key").distinct()
        events = events.join(active, "sport_key", "left_semi").select(*events.columns)
    return events


def flatten(events: DataFrame, sports: Sequence[str] | None = None) -> DataFrame:
    """One row per snapshot, bookmaker, market and outcome."""
    df = filter_markets(events.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull()), sports)
    b = df.select(F.col("id").alias("event_id"), "sport_key", "commence_time", "home_team", "away_team",
                  "fetched_at", F.explode("bookmakers").alias("_b"))
    m = b.select("*", F.explode("_b.markets").alias("_m"))
    o = m.select("*", F.explode("_m.outcomes").alias("_o"))
    return o.select("event_id", "sport_key", "commence_time", "home_team", "away_team", "fetched_at",
                    F.col("_b.key").alias("bookmaker"), F.col("_b.last_update").alias("bookmaker_update"),
                    F.col("_m.key").alias("market"), F.col("_m.last_update").alias("market_update"),
                    F.col("_o.name").alias("outcome"), F.col("_o.price").alias("price"),
                    F.col("_o.point").alias("point"))


def odds_flat(spark: SparkSession, base: str, sports: Sequence[str] | None = None, out: str | None = None,
              groups: Sequence[str] | None = None, active_at: dt.datetime | None = None) -> DataFrame:
    """Read snapshots by schema, flatten those that ``filter_markets`` keeps
    and write the flat odds table."""
    out = out or shared_dir(spark, "odds_flat")
    flatten(filter_markets(read_snapshots(spark, table_path(base, "odds_events")), sports, groups, active_at)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*FLAT_COLUMNS)


def _first_outcome(markets: Column, market_key: str, name: Column, field: str) -> Column:
    """``field`` of the first outcome named ``name`` in markets of one key, in array order."""
    outcomes = F.flatten(F.transform(F.filter(markets, lambda m: m["key"] == market_key), lambda m: m["outcomes"]))
    return F.get(F.filter(outcomes, lambda o: o["name"] == name), 0)[field]


def odds_board(spark: SparkSession, base: str) -> DataFrame:
    """Per event and bookmaker of its latest snapshot: moneylines, home spread and total."""
    events = read_snapshots(spark, table_path(base, "odds_events"))
    latest = events.groupBy("id").agg(F.max_by(F.struct(*events.columns), "fetched_at").alias("_e")).select("_e.*")
    books = latest.select(F.col("id").alias("event_id"), "commence_time", "home_team", "away_team",
                          F.explode("bookmakers").alias("_b"))
    markets = F.col("_b.markets")
    return books.select(
        "event_id", F.col("_b.key").alias("bookmaker"), "commence_time", "home_team", "away_team",
        _first_outcome(markets, "h2h", F.col("home_team"), "price").alias("home_ml"),
        _first_outcome(markets, "h2h", F.col("away_team"), "price").alias("away_ml"),
        _first_outcome(markets, "spreads", F.col("home_team"), "point").alias("home_spread"),
        _first_outcome(markets, "totals", F.lit("Over"), "point").alias("total_line"))


def price_text(price: Column) -> Column:
    whole = price.cast("long").cast("string")
    return F.when(price.isNull(), "N/A").when(price > 0, F.concat(F.lit("+"), whole)).otherwise(whole)


def point_text(point: Column) -> Column:
    return (F.when(point.isNull(), "N/A").when(point == 0, "+0.0")
            .otherwise(F.format_string("%+.1f", point)))


def market_title(key: Column) -> Column:
    return F.initcap(F.regexp_replace(key, "_", " "))


DISPLAY_COLUMNS = ["kind", "event_id", "fetched_at", "bookmaker", "market", "outcome", "price_text", "point_text",
                   "market_name", "series", "driver", "win_pct_text"]


def format_display(spark: SparkSession, base: str) -> DataFrame:
    """Display texts: signed prices and points, market titles, profile percentages."""
    flat = flatten(read_snapshots(spark, table_path(base, "odds_events")))
    odds = flat.select(F.lit("odds").alias("kind"), "event_id", "fetched_at", "bookmaker", "market", "outcome",
                       price_text(F.col("price")).alias("price_text"), point_text(F.col("point")).alias("point_text"),
                       market_title(F.col("market")).alias("market_name"))
    profiles = driver_profiles(load_clean(spark, base)).select(
        F.lit("profile").alias("kind"), "series", "driver",
        F.concat(F.format_string("%.1f", F.round("win_pct", 1)), F.lit("%")).alias("win_pct_text"))
    return odds.unionByName(profiles, allowMissingColumns=True).select(*DISPLAY_COLUMNS)


def value_board(events: DataFrame) -> DataFrame:
    """Every bookmaker's price against what all of them think of the outcome.

    ``implied`` is the win probability at which a price is fair, ``consensus``
    its mean over the bookmakers, ``edge`` how much less this one asks, and
    ``best`` marks the best price.  Each event counts with its latest snapshots.
    """
    latest = events.groupBy("id").agg(F.max("fetched_at").alias("fetched_at"))
    # Only the nested prices go on; an event's own columns come from one of its snapshots.
    current = events.join(latest, ["id", "fetched_at"])
    about = current.groupBy("id").agg(F.max(F.struct("commence_time", "home_team", "away_team")).alias("event"))
    markets = current.select("id", F.explode("bookmakers").alias("b")).select("id", "b.key", F.explode("b.markets").alias("m"))
    prices = markets.select("id", F.col("key").alias("bookmaker"), F.col("m.key").alias("market"), F.explode("m.outcomes").alias("o"))
    price = F.col("price")
    implied = F.when(price > 0, 100 / (price + 100)).otherwise(F.abs(price) / (F.abs(price) + 100))
    offers = (prices.select("id", "market", F.col("o.name").alias("outcome"), F.col("o.point").alias("point"), "bookmaker",
                            F.col("o.price").alias("price"))
              .where((price != 0) & ~F.isnan(price) & (F.abs(price) != float("inf"))).withColumn("implied", implied))
    selection = ["id", "market", "outcome", "point"]
    own = offers.groupBy(*selection, "bookmaker").agg(F.min(F.struct("implied", -price)).alias("o")).select(
        *selection, "bookmaker", F.col("o.implied").alias("implied"), (-F.col("o.col2")).alias("price"))
    others = Window.partitionBy(*selection)
    board = own.withColumns({"books": F.count(F.lit(1)).over(others), "consensus": F.avg("implied").over(others),
                             "best": F.col("implied") == F.min("implied").over(others)})
    edge = F.col("consensus") - F.col("implied")
    return board.join(about, "id").select(
        F.col("id").alias("event_id"), "event.*", "market", "outcome", "point", "bookmaker", "price", "implied", "books",
        "consensus", F.when(F.abs(edge) <= 1e-9, 0.0).otherwise(edge).alias("edge"), "best")


def odds_value_board(spark: SparkSession, base: str) -> DataFrame:
    """The best available price of every outcome on offer, and all others."""
    return value_board(read_snapshots(spark, table_path(base, "odds_events")))

"""The bet-slip job: from recognised text to priced, model-blended ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import betting, models
from pitwall.session import shared_dir
from pitwall.sources.tables import read_if_written

LEDGER_COLUMNS = ["bet_id", "slip_id", "analyzed_at", "sport", "bet_type", "is_parlay", "parlay_legs", "team1",
                  "team2", "odds", "odds_format", "wager_amount", "potential_win", "game_date", "implied", "payout",
                  "model_prob", "ev", "kelly", "verdict", "confidence"]


def slip_bets(slips: DataFrame) -> DataFrame:
    """Parsed slips as ledger bets; the slip id doubles as the bet id."""
    return slips.select(
        F.col("slip_id").alias("bet_id"), "slip_id", F.current_timestamp().alias("analyzed_at"), "sport",
        "bet_type", "odds_format", "odds", "wager_amount",
        "potential_win", "team1", "team2", F.lit(None).cast("string").alias("player_name"),
        F.lit(None).cast("double").alias("spread"), F.lit(None).cast("double").alias("over_under"), "is_parlay",
        "parlay_legs", "game_date")


def analyze_bet_slips(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Choose, repair and parse each slip's text, price it, blend the bet
    model's win probability into the verdict, and append the rows to a
    ledger folder.  Slips that the ledger already has are left as they are."""
    out = out or shared_dir(spark, "analysed_slips")
    bets = slip_bets(betting.parsed_slips(spark, base))
    known = read_if_written(spark, out)
    if known is not None:
        bets = bets.join(known.select("slip_id"), "slip_id", "left_anti")
    model = models.current_bet_model(spark, base)
    blended = models.blend(betting.price(bets), models.bet_probabilities(model, bets))
    rows = blended.select(*[c for c in LEDGER_COLUMNS if c not in ("ev", "confidence")],
                          F.col("final_ev").alias("ev"), F.col("final_confidence").alias("confidence"))
    rows.write.mode("append").parquet(out)
    return spark.read.parquet(out)

"""Bet ledger, pricing, settlement and bet-slip text jobs.

Pricing and parsing are projections with no shuffle; settlement is one
aggregation of the settlements by bet id and one join to the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.dates import utc_wall_clock
from pitwall.functions.betting import (clamp, expected_value, gross_payout, implied_probability,
                                       kelly_fraction, net_odds, odds_kind)
from pitwall.functions.slips import detect_sport as detect_sport_col
from pitwall.functions.slips import leg_fields, normalize_text, slip_fields
from pitwall.operators.frames import count_if, ordered_index
from pitwall.session import shared_dir
from pitwall.sources.tables import read_table

BET_TYPE_CODES = {"Moneyline": 0.0, "Spread": 1.0, "OverUnder": 2.0}
SPORT_CODES = {"NFL": 0.0, "NBA": 1.0, "MLB": 2.0, "NHL": 3.0, "Soccer": 4.0, "NASCAR": 5.0}
ZERO_FEATURES = ["team1_win_rate", "team2_win_rate", "team1_avg_points_for", "team2_avg_points_for",
                 "team1_avg_points_against", "team2_avg_points_against", "player_avg_rushing_yards",
                 "player_avg_receiving_yards", "player_touchdown_rate", "player_avg_points"]
CSV_COLUMNS = ["bet_id", "analyzed_at", "sport", "bet_type", "odds_format", "odds", "wager_amount", "team1",
               "team2", "player_name"]


def ledger(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ledger bets; rows sharing a bet id are copies."""
    return read_table(spark, base, "bets").dropDuplicates(["bet_id"])


def price(bets: DataFrame) -> DataFrame:
    """Implied probability, payout, EV, value score, Kelly, verdict and confidence."""
    o = F.col("odds")
    w = F.col("wager_amount").cast("double")
    kind = odds_kind(F.col("odds_format"))
    p = implied_probability(o, kind)
    payout = gross_payout(o, kind, w)
    ev = expected_value(p, payout, w)
    conf = clamp(F.lit(50.0) + F.lit(100.0) * ev / F.greatest(w, F.lit(1.0)), 0.0, 100.0)
    conf = F.when(o == 0, conf / 2).otherwise(conf)
    rec = (F.when(payout.isNull(), "Error").when(ev > 0.1 * w, "GoodBet").when(ev < -0.1 * w, "BadBet")
           .otherwise("Marginal"))
    return bets.withColumns({
        "_kind": kind, "implied": p, "payout": payout, "ev": ev,
        "value_score": F.when(w != 0, F.lit(100.0) * ev / w),
        "kelly": kelly_fraction(p, net_odds(o, kind)),
        "recommendation": rec,
        "confidence": F.when(payout.isNotNull(), conf),
    })


PRICE_COLUMNS = ["bet_id", "implied", "payout", "ev", "value_score", "kelly", "recommendation", "confidence"]


def price_bets(spark: SparkSession, base: str) -> DataFrame:
    """Price every ledger bet from its odds, format and wager."""
    return price(ledger(spark, base)).select(*PRICE_COLUMNS)


def parlay_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Price parlays from their stated amount to win with a capped Kelly stake."""
    priced = price(ledger(spark, base).where(F.col("is_parlay")))
    w = F.col("wager_amount").cast("double")
    gross = F.when(F.col("potential_win").isNotNull(), F.col("potential_win").cast("double") + w) \
        .otherwise(F.col("payout"))
    p = F.col("implied")
    ev = expected_value(p, F.col("gross"), w)
    r = F.col("ev") / F.greatest(w, F.lit(1.0))
    b = F.when(w != 0, F.col("gross") / w - 1)
    out = priced.withColumn("gross", gross).withColumn("ev", ev).withColumn("r", r)
    verdict = (F.when(F.col("gross").isNull(), "Error")
               .when((F.col("r") > 0.2) & (p > 0.05), "GoodBet")
               .when((F.col("r") < -0.1) | (p < 0.02), "BadBet").otherwise("Marginal"))
    return out.select("bet_id", "parlay_legs", "implied", "gross", "ev", "r",
                      kelly_fraction(p, b, cap=0.05).alias("kelly"), verdict.alias("verdict"))


def latest_settlements(settlements: DataFrame) -> DataFrame:
    """One settlement per bet: the latest recorded, then the later result
    date, then won true before false before void."""
    won_rank = F.when(F.col("won"), 2).when(~F.col("won"), 1).otherwise(0)
    return settlements.groupBy("bet_id").agg(F.max_by(
        F.struct("won", "payout", "result_date"), F.struct("recorded_at", "result_date", won_rank)).alias("_s"))


def settle(bets: DataFrame, settlements: DataFrame) -> DataFrame:
    latest = latest_settlements(settlements)
    return bets.join(latest, "bet_id", "left").withColumns({
        "won": F.col("_s.won"), "payout": F.col("_s.payout"), "result_date": F.col("_s.result_date"),
        "settled": F.col("_s").isNotNull()}).drop("_s")


SETTLED_COLUMNS = ["bet_id", "wager_amount", "won", "payout", "result_date", "settled"]


def settled_ledger(spark: SparkSession, base: str) -> DataFrame:
    return settle(ledger(spark, base), read_table(spark, base, "settlements"))


def settle_bets(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the latest reported result of each bet and write a new ledger snapshot.

    Settlements naming bets that are not in the ledger are ignored; their
    count is written beside the snapshot.
    """
    out = out or shared_dir(spark, "ledger")
    bets = ledger(spark, base)
    settlements = read_table(spark, base, "settlements")
    settle(bets, settlements).select(*SETTLED_COLUMNS).write.mode("overwrite").parquet(f"{out}/ledger")
    ignored = settlements.join(bets.select("bet_id"), "bet_id", "left_anti")
    ignored.agg(F.count(F.lit(1)).alias("ignored_settlements")).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/ledger")


def ledger_summary(spark: SparkSession, base: str) -> DataFrame:
    """Ledger totals in one aggregation."""
    bets = ledger(spark, base)
    verdicts = price(bets).select("bet_id", "recommendation")
    df = settle(bets, read_table(spark, base, "settlements")).join(verdicts, "bet_id")
    w = F.col("wager_amount")
    zero = F.lit(0).cast("decimal(28,2)")
    with_result = count_if(F.col("won").isNotNull())
    won = count_if(F.col("won"))
    total_wagered = F.coalesce(F.sum(w), zero)
    total_payout = F.coalesce(F.sum("payout"), zero)
    settled_net = F.coalesce(F.sum(F.when(F.col("settled"), F.col("payout") - w)), zero)
    return df.agg(
        F.count(F.lit(1)).alias("total_bets"), with_result.alias("with_result"), won.alias("won_bets"),
        F.when(with_result > 0, won / with_result).otherwise(F.lit(0.0)).alias("win_rate"),
        total_wagered.cast("decimal(28,2)").alias("total_wagered"),
        total_payout.cast("decimal(28,2)").alias("total_payout"),
        (total_payout - total_wagered).cast("decimal(28,2)").alias("net_profit"),
        settled_net.cast("decimal(28,2)").alias("settled_net_profit"),
        count_if(F.col("recommendation") == "GoodBet").alias("good_bets"))


def latest_records(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """The newest ``n`` bets, newest first (a top-k, not a full sort)."""
    order = [F.col("analyzed_at").desc(), F.col("bet_id").desc()]
    top = ledger(spark, base).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "bet_id", "analyzed_at", "sport",
                      "bet_type", "odds", "wager_amount")


def encode(bets: DataFrame) -> DataFrame:
    """The fixed numeric feature row of the bet outcome model."""
    def code(c: str, codes: dict) -> Column:
        m = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
        return F.coalesce(F.try_element_at(m, F.col(c)), F.lit(0.0))

    return bets.select(
        "bet_id", F.col("odds").cast("double").alias("odds"),
        F.when(F.col("odds_format") == "American", 0.0).otherwise(1.0).alias("odds_format_code"),
        code("bet_type", BET_TYPE_CODES).alias("bet_type_code"),
        code("sport", SPORT_CODES).alias("sport_code"),
        F.coalesce("spread", F.lit(0.0)).alias("spread"),
        F.coalesce("over_under", F.lit(0.0)).alias("over_under"),
        *[F.lit(0.0).alias(c) for c in ZERO_FEATURES])


def encode_bet_features(spark: SparkSession, base: str) -> DataFrame:
    """Ledger bets as the numeric feature rows of the outcome model."""
    return encode(ledger(spark, base))


def csv_field(c: Column) -> Column:
    """A CSV field: empty for null; quoted with doubled quotes when needed."""
    s = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(s.isNull(), F.lit("")).when(s.rlike('[,"\n\r]'), quoted).otherwise(s)


def ledger_lines(bets: DataFrame) -> DataFrame:
    values = {
        "analyzed_at": F.date_format(utc_wall_clock(F.col("analyzed_at")), "yyyy-MM-dd HH:mm:ss"),
        "odds": F.col("odds").cast("string"),
        "wager_amount": F.col("wager_amount").cast("decimal(18,2)").cast("string"),
    }
    fields = [csv_field(values.get(c, F.col(c))) for c in CSV_COLUMNS]
    return bets.select("bet_id", F.concat_ws(",", *fields).alias("line"))


def export_ledger_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the ledger as one CSV file with a header and return its lines.

    Line numbers come from a distributed ordered index; only writing the
    single file is done by one task, because one file has one writer.
    """
    out = out or shared_dir(spark, "ledger_csv")
    lines = ledger_lines(ledger(spark, base))
    header = spark.createDataFrame([(-1, ",".join(CSV_COLUMNS))], "bet_id long, line string")
    numbered = ordered_index(header.unionByName(lines), ["bet_id"], "line_no").select(
        F.col("line_no").cast("long").alias("line_no"), "line")
    numbered.coalesce(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(out)
    return numbered


def explain(priced: DataFrame) -> DataFrame:
    def pct(c: str) -> Column:
        return F.format_string("%.1f%%", F.col(c) * 100)

    summary = F.concat_ws(
        "; ",
        F.concat(F.lit("Implied probability "), F.coalesce(pct("implied"), F.lit("N/A"))),
        F.concat(F.lit("expected value "), F.coalesce(F.format_string("$%.2f", F.col("ev")), F.lit("N/A"))),
        F.concat(F.lit("value score "), F.coalesce(F.format_string("%.1f", F.col("value_score")), F.lit("N/A"))),
        F.concat(F.lit("Kelly stake "), F.coalesce(pct("kelly"), F.lit("N/A"))),
        F.concat(F.lit("confidence "), F.coalesce(F.format_string("%.0f/100", F.col("confidence")), F.lit("N/A"))),
        F.concat(F.lit("verdict "), F.col("recommendation")))
    return priced.select("bet_id", "recommendation", summary.alias("summary"))


def explain_bet(spark: SparkSession, base: str) -> DataFrame:
    """A readable summary of each priced bet."""
    return explain(price(ledger(spark, base)))


# ---------------------------------------------------------------- slips

def best_text(candidates: DataFrame, min_length: int = 50) -> DataFrame:
    """Per slip, the candidate to parse: among texts longer than ``min_length``
    the largest confidence times length; else the longest; ties to the
    smallest text.  One aggregation with a composite minimum key."""
    length = F.length("text")
    long = length > min_length
    score = F.coalesce(F.col("confidence"), F.lit(0.0)) * length
    key = F.struct(
        F.when(long, 0).otherwise(1).alias("k0"),
        F.when(long, -score).otherwise(-length.cast("double")).alias("k1"),
        F.col("text").alias("k2"), F.col("confidence").alias("confidence"), length.alias("length"))
    best = candidates.where(F.col("text").isNotNull()).groupBy("slip_id").agg(F.min(key).alias("_b"))
    return best.select("slip_id", F.col("_b.k2").alias("text"), F.col("_b.confidence").alias("confidence"),
                       F.col("_b.length").cast("int").alias("length"))


def best_text_candidate(spark: SparkSession, base: str) -> DataFrame:
    """For each slip, the recognised text to parse among its candidates."""
    return best_text(read_table(spark, base, "slip_texts"))


def detect_sport(spark: SparkSession, base: str) -> DataFrame:
    """The first sport whose keyword group the slip's chosen text contains."""
    return best_text_candidate(spark, base).select("slip_id", detect_sport_col(F.col("text")).alias("sport"))


def normalize_slip_text(spark: SparkSession, base: str) -> DataFrame:
    """Each slip's chosen text, repaired for parsing."""
    return best_text_candidate(spark, base).select("slip_id", "text", normalize_text(F.col("text")).alias("normalized"))


def parsed_slips(spark: SparkSession, base: str) -> DataFrame:
    slips = best_text_candidate(spark, base).withColumn("normalized", normalize_text(F.col("text")))
    return slips.withColumns(slip_fields(F.col("normalized")))


SLIP_COLUMNS = ["slip_id", "is_parlay", "bet_type", "parlay_legs", "team1", "team2", "odds", "odds_format", "wager_amount",
                "potential_win", "game_time_text", "game_date", "sport"]


def parse_slip_fields(spark: SparkSession, base: str) -> DataFrame:
    """Parlay flag, legs, teams, odds, wager, amount to win and game time of each slip."""
    return parsed_slips(spark, base).select(*SLIP_COLUMNS)


def parse_parlay_legs(spark: SparkSession, base: str) -> DataFrame:
    """Legs of each parlay slip: player, market, threshold and statistic per line."""
    slips = parsed_slips(spark, base).where(F.col("is_parlay"))
    lines = slips.select("slip_id", F.posexplode(F.split("normalized", "\n")).alias("line_no", "line"))
    legs = lines.withColumns(leg_fields(F.col("line")))
    keep = F.col("player_name").isNotNull() & (F.col("bet_description").isNotNull() | F.col("stat_value").isNotNull())
    return legs.where(keep).select("slip_id", "line_no", "player_name", "bet_description", "stat_type",
                                   "stat_value", "stat_operator")

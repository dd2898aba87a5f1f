"""Recognised bet-slip text: repair, field parsing and leg parsing.

A slip is read line by line, as it is printed: a heading with the kind of
bet, the legs of a parlay, the fixture, the price, and money behind a label.
All steps are built-in functions over the array of lines, so nothing runs in
Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that recognition puts in place of digits, and the digits.
LETTERS, DIGITS = "OoIlSsZz", "00115522"

# Words that headings and labels consist of; they are printed in capitals.
HEADING_WORDS = ("LEG", "LEGS", "PARLAY", "SGP", "MONEYLINE", "SPREAD", "TOTAL", "PLAYER", "PROP", "WAGER", "RISK", "STAKE",
                 "TO", "WIN", "PAYS", "RETURNS")

# Labels in front of the money that is risked, and of the money to be won.
STAKE_LABELS = ("WAGER", "RISK", "STAKE", "BET")
RETURN_LABELS = ("TO WIN", "PAYS", "RETURNS", "WIN")

# The kind of bet by a word of the heading; parlays come first.
BET_KINDS = (("PARLAY", "Parlay"), ("SGP", "Parlay"), ("MONEYLINE", "Moneyline"), ("SPREAD", "Spread"), ("TOTAL", "Total"),
             ("PROP", "Player Prop"))

# Keyword groups tested in order; the first group with a hit names the sport.
SPORT_KEYWORDS = (
    ("NFL", ("EAGLES", "PACKERS", "CHIEFS", "BILLS", "NFL", "FOOTBALL")),
    ("NBA", ("LAKERS", "WARRIORS", "CELTICS", "NBA", "BASKETBALL")),
    ("MLB", ("YANKEES", "DODGERS", "MLB", "BASEBALL")),
    ("NHL", ("BRUINS", "RANGERS", "NHL", "HOCKEY")),
    ("NASCAR", ("NASCAR", "DAYTONA", "TALLADEGA", "SPEEDWAY")),
)

FIXTURE = r"(?i)\s(?:@|at|vs\.?)\s"  # parts the away team from the home team
LEG = r"^(\p{Lu}[\p{L}'.]*\p{Ll} \p{Lu}[\p{L}'.]*\p{Ll}) (?:(\d+(?:\.\d+)?)(\+) )?(\p{L}[\p{L} /]*)$"


def _repaired_word(word: Column) -> Column:
    """A word made of digits and look-alike letters is a number."""
    number = word.rlike(rf"^[$+-]?[\d{LETTERS}.,:/-]*\d[\d{LETTERS}.,:/-]*\+?$")
    return (F.when(number, F.translate(word, LETTERS, DIGITS))
            .when(F.upper(word).isin(*HEADING_WORDS, *[f"{w}:" for w in HEADING_WORDS]), F.upper(word)).otherwise(word))


def normalize_text(text: Column) -> Column:
    """Repair recognised text while keeping its lines.

    Stray symbols go, a sign or currency symbol joins its number, numbers get
    their digits back, and heading words their capitals.
    """
    plain = F.regexp_replace(text, r"[^\p{L}\p{N}\s$@+.,:/'()-]", " ")
    joined = F.regexp_replace(plain, rf"([$+-])[ \t]+(?=[{LETTERS}]?\d)", "$1")
    lines = F.transform(F.split(joined, r"\n"), lambda line: F.array_join(
        F.transform(F.filter(F.split(line, r"\s+"), lambda w: w != ""), _repaired_word), " "))
    return F.array_join(F.filter(lines, lambda line: line != ""), "\n")


def detect_sport(text: Column, groups: Sequence = SPORT_KEYWORDS) -> Column:
    upper = F.upper(text)
    expr = None
    for sport, words in groups:
        cond = F.lit(False)
        for w in words:
            cond = cond | F.contains(upper, F.lit(w.upper()))
        expr = F.when(cond, sport) if expr is None else expr.when(cond, sport)
    return expr.otherwise("Unknown")


def _money_behind(lines: Column, labels: Sequence[str]) -> Column:
    """The amount in the first line that starts with one of the labels."""
    label = rf"^(?i)(?:{'|'.join(labels)})\b[^\d$]*\$?"
    amounts = F.transform(F.filter(lines, lambda line: line.rlike(label + r"\d")),
                          lambda line: F.regexp_extract(line, label + r"([\d,]+(?:\.\d+)?)", 1))
    return F.replace(F.get(amounts, 0), F.lit(","), F.lit("")).try_cast("decimal(18,2)")


def slip_fields(text: Column) -> dict[str, Column]:
    """Parlay flag and legs, teams, odds, wager, amount to win and game time."""
    lines = F.split(text, r"\n")
    words = F.split(F.upper(text), r"\s+")
    kind = F.lit(None).cast("string")
    for word, name in reversed(BET_KINDS):
        kind = F.when(F.array_contains(words, word), name).otherwise(kind)
    is_parlay = F.coalesce(kind == "Parlay", F.lit(False))
    # The number in front of LEG; else as many legs as there are lines of that form.
    before_leg = F.filter(F.transform(words, lambda w, i: F.when(w.startswith("LEG"), F.get(words, i - 1)).try_cast("int")),
                          lambda n: n.isNotNull())
    leg_lines = F.size(F.filter(lines, lambda line: line.rlike(LEG)))
    # American odds carry a sign and have three digits or more.
    prices = F.transform(F.filter(words, lambda w: w.rlike(r"^[+-]\d{3,}(\.\d+)?$")), lambda w: w.try_cast("double"))
    odds = F.array_max(prices)
    teams = F.split(F.get(F.filter(lines, lambda line: line.rlike(FIXTURE)), 0), FIXTURE, 2)
    stamps = F.filter(lines, lambda line: line.rlike(r"^\d{4}-\d\d-\d\d"))
    clock = F.regexp_extract(text, r"(?i)\b(\d\d?:\d\d ?(?:[ap]m)?) ?[cemp][ds]?t\b", 1)
    return {
        "is_parlay": is_parlay,
        "bet_type": kind,
        "parlay_legs": F.when(is_parlay, F.coalesce(F.get(before_leg, 0), F.nullif(leg_lines, F.lit(0)))),
        "team1": F.trim(F.get(teams, 0)),
        "team2": F.trim(F.get(teams, 1)),
        "odds": odds,
        "odds_format": F.when(odds.isNotNull(), F.lit("American")),
        "wager_amount": _money_behind(lines, STAKE_LABELS),
        "potential_win": _money_behind(lines, RETURN_LABELS),
        "game_time_text": F.nullif(F.trim(clock), F.lit("")),
        "game_date": F.get(stamps, 0).try_cast("timestamp"),
        "sport": detect_sport(text),
    }


def leg_fields(line: Column) -> dict[str, Column]:
    """Player, market, threshold and statistic of one slip line.

    A leg names a player, then perhaps a threshold like ``50+``, then what is
    bet on; other lines give nulls.
    """
    def part(i: int) -> Column:
        return F.nullif(F.regexp_extract(line, LEG, i), F.lit(""))

    is_leg = ~line.rlike(FIXTURE)
    market = F.when(is_leg, F.upper(part(4)))
    threshold = F.when(is_leg, part(2).try_cast("double"))
    return {
        "player_name": F.when(is_leg, part(1)),
        "bet_description": market,
        "stat_value": threshold,
        "stat_operator": F.when(threshold.isNotNull(), part(3)),
        "stat_type": F.when(threshold.isNotNull(), market),
    }

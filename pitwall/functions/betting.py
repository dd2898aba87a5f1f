"""Odds arithmetic as column expressions: probability, payout, value, Kelly.

``o`` is the quoted odds, ``w`` the wager.  Formats are matched ignoring
case; a missing or unknown format is American.  Every formula returns null
where it is undefined (division by zero, zero American odds) instead of
raising, so one bad slip never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EV_ZERO = 1e-9


def odds_kind(fmt: Column) -> Column:
    low = F.lower(F.trim(fmt))
    return F.when(low == "decimal", "decimal").when(low == "fractional", "fractional").otherwise("american")


def implied_probability(o: Column, kind: Column) -> Column:
    return (F.when(kind == "decimal", F.try_divide(F.lit(1.0), o))
            .when(kind == "fractional", F.try_divide(F.lit(1.0), o + 1))
            .when(o > 0, F.lit(100.0) / (o + 100))
            .otherwise(F.abs(o) / (F.abs(o) + 100)))


def net_odds(o: Column, kind: Column) -> Column:
    """Profit per unit staked."""
    return (F.when(kind == "decimal", o - 1)
            .when(kind == "fractional", o)
            .when(o > 0, o / 100)
            .when(o < 0, F.lit(100.0) / F.abs(o)))


def gross_payout(o: Column, kind: Column, w: Column) -> Column:
    """Return including the stake."""
    return (F.when(kind == "decimal", w * o)
            .when(kind == "fractional", w * (o + 1))
            .when(o > 0, w * (F.lit(1.0) + o / 100))
            .when(o < 0, w * (F.lit(1.0) + F.lit(100.0) / F.abs(o))))


def zero_small(x: Column, eps: float = EV_ZERO) -> Column:
    """Rounding noise around zero is zero."""
    return F.when(F.abs(x) < eps, F.lit(0.0)).otherwise(x)


def expected_value(p: Column, payout: Column, w: Column) -> Column:
    return zero_small(p * payout - w)


def kelly_fraction(p: Column, b: Column, cap: float = 0.25) -> Column:
    """``(b p - (1 - p)) / b`` clamped to ``[0, cap]``; 0 when ``b <= 0``;
    null unless ``0 < p < 1`` and ``b`` is known."""
    raw = zero_small((b * p - (F.lit(1.0) - p)) / b)
    return (F.when(p.isNull() | ~((p > 0) & (p < 1)) | b.isNull(), F.lit(None).cast("double"))
            .when(b <= 0, F.lit(0.0))
            .otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(cap))))


def clamp(x: Column, lo: float, hi: float) -> Column:
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))

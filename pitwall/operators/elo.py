"""Sequential Elo ratings, one ordered pass per league.

Each game's update depends on both teams' current ratings, so no window
function expresses it.  Games are hash-partitioned by league and sorted
within partitions by (league, order); one Arrow-batched pass per partition
then carries a dictionary of ratings keyed by (league, team).  Memory is
bounded by the number of teams, not games, and leagues in different
partitions run in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START_RATING = 1000.0
DEFAULT_K = 100.0

ELO_FIELDS = "elo_home_pre double, elo_away_pre double, elo_diff double, elo_home_post double, elo_away_post double"


def expected_score(rating: float, opponent: float) -> float:
    """Logistic expectation of scoring against an opponent."""
    return 1.0 / (1.0 + 10.0 ** ((opponent - rating) / 400.0))


def elo_ratings(games: DataFrame, league: str, game_id: str, order: Sequence[str], home: str,
                away: str, score: str, k: float = DEFAULT_K, start: float = START_RATING,
                partitions: int | None = None) -> DataFrame:
    """Pre- and post-game ratings of both sides of every game.

    ``score`` is 1 for a home win, 0.5 for a tie and 0 for a loss.  The
    update is zero-sum: the home side gains ``k (s - e)`` and the away side
    loses the same, so the ratings of a league sum to ``start`` times its
    teams seen.
    """
    keep = [league, game_id, *[c for c in order if c not in (league, game_id)], home, away, score]
    n = partitions or games.sparkSession.sparkContext.defaultParallelism
    ordered = (games.select(*keep)
               .repartition(n, league)
               .sortWithinPartitions(league, *order, game_id))
    out_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in ordered.schema.fields) + ", " + ELO_FIELDS

    # The pass below refers to nothing outside this function but pandas, so
    # executors need only the closure, not this package.
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[tuple, float] = {}
        for pdf in batches:
            n_rows = len(pdf)
            pre_h = [0.0] * n_rows
            pre_a = [0.0] * n_rows
            post_h = [0.0] * n_rows
            post_a = [0.0] * n_rows
            lg = pdf[league].tolist()
            hs = pdf[home].tolist()
            aw = pdf[away].tolist()
            sc = pdf[score].tolist()
            for i in range(n_rows):
                kh, ka = (lg[i], hs[i]), (lg[i], aw[i])
                rh = ratings.get(kh, start)
                ra = ratings.get(ka, start)
                pre_h[i], pre_a[i] = rh, ra
                s = sc[i]
                if s is None or s != s:
                    post_h[i], post_a[i] = rh, ra
                    ratings[kh], ratings[ka] = rh, ra
                    continue
                delta = k * (float(s) - 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0)))
                ratings[kh] = rh + delta
                ratings[ka] = ra - delta
                post_h[i], post_a[i] = rh + delta, ra - delta
            out = pdf.copy()
            out["elo_home_pre"] = pre_h
            out["elo_away_pre"] = pre_a
            out["elo_diff"] = [h - a for h, a in zip(pre_h, pre_a)]
            out["elo_home_post"] = post_h
            out["elo_away_post"] = post_a
            yield out

    return ordered.mapInPandas(run, out_schema)


def home_win_probability(home_rating, away_rating, bonus) -> "F.Column":
    """Logistic home win probability with a home bonus in rating points."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), -(home_rating + bonus - away_rating) / F.lit(400.0)))

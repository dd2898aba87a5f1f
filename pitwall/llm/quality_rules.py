"""Quality filtering by weak supervision.

Rules look at simple counts of a text and vote good or bad, or abstain.  How
far each rule can be trusted is not known beforehand: expectation-maximisation
estimates it from how the rules agree over the whole corpus.  A text's verdict
is the posterior probability of being good, not a pass of every rule.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.rows import Rows, stored

SPACE, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
SENTENCE_ENDS = (b".", b"!", b"?", b":", b'"', b"\xe2\x80\x9d")
# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset("""
    the of and to in a is that it for on with as was be by at are this from or an
    der die und den von zu das mit sich des auf ist im dem nicht ein eine für
    de la le et les des en un du une que est pour qui dans par sur pas au avec
    el los las del y se por con no su para al lo como más
""".encode().split())

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_function_words",
          "n_capitals", "n_shouts"]
COUNTED = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text has twice or more."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    # Numbering the pairs first keeps the numbers small for any text.
    pairs = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(codes) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(words) - 2 + i] |= again
    return int(covered.sum())


def counts(text: bytes | None) -> tuple[int, ...]:
    """The numbers in ``COUNTS``; all 0 for a null text."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()
    dense = text.translate(None, SPACE)
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    return (len(words), len(dense.decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            sum(map(FUNCTION_WORDS.__contains__, text.lower().split())),
            len(text) - len(text.translate(None, CAPITALS)), text.count(b"!!"))


@F.pandas_udf(COUNTED)
def counted(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([counts(t) for t in texts], columns=COUNTS)


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains between the two bounds."""
    def vote(value: Column, good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0).cast("tinyint")

    def low(part: str, whole: str, good: float, bad: float) -> Column:
        value = _share(part, whole)
        return vote(value, value <= good, value >= bad)

    length, function = _share("word_chars", "n_words"), _share("n_function_words", "n_words")
    return {
        "long_enough": vote(F.col("n_words"), F.col("n_words") >= 50, F.col("n_words") < 15),
        "word_length": vote(length, length.between(3, 9), ~length.between(2, 15)),
        "few_symbols": low("n_symbols", "n_words", 0.05, 0.3),
        "few_repeated_lines": low("n_dup_lines", "n_lines", 0.1, 0.3),
        "few_repeated_words": low("n_repeat_words", "n_words", 0.2, 0.5),
        "function_words": vote(function, function >= 0.1, function < 0.02),
        "few_capitals": low("n_capitals", "word_chars", 0.15, 0.5),
        "no_shouting": low("n_shouts", "n_words", 0.02, 0.2),
    }


def estimate(patterns: np.ndarray, times: np.ndarray, turns: int = 50) -> tuple[float, np.ndarray]:
    """The share of good texts, and for every rule how often it votes bad,
    abstains and votes good on bad texts and on good ones.

    ``patterns`` has a row for each combination of votes, ``times`` how many
    texts have it.  To begin with, texts without a bad vote count as good.
    """
    cast = np.stack([patterns == v for v in (-1, 0, 1)], 2).astype(float)
    good = np.where((patterns < 0).any(1), 0.1, 0.9)
    for _ in range(turns):
        each = np.stack([1 - good, good]) * times
        # Imagined votes steady rules that hardly ever speak up.
        imagined = np.array([[2.0, 1.0, 2.0], [0.1, 1.0, 4.0]])[:, None]
        habits = np.einsum("ct,trv->crv", each, cast) + imagined
        habits /= habits.sum(2, keepdims=True)
        share = float(np.clip((each[1].sum() + 8) / (each.sum() + 10), 0.05, 0.95))
        good = posterior(patterns, share, habits)
    return share, habits


def evidence(habits: np.ndarray) -> np.ndarray:
    """What each vote (bad, abstained, good) of each rule adds to the log odds
    of a good text; a bad vote never speaks for it, nor a good one against."""
    weights = np.log(habits[1] / habits[0])
    return np.stack([np.minimum(weights[:, 0], 0), np.zeros(len(weights)), np.maximum(weights[:, 2], 0)], 1)


def posterior(patterns: np.ndarray, share: float, habits: np.ndarray) -> np.ndarray:
    weights = evidence(habits)[np.arange(patterns.shape[1]), patterns.astype(int) + 1]
    return 1 / (1 + np.exp(-(np.log(share / (1 - share)) + weights.sum(1))))


def judged(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Every row with the counts, ``base_failed`` (under 50 words, or over half
    of them in repeated three-word windows), ``quality`` (the posterior
    probability) and ``kept`` (not failed and at least ``threshold``).

    Null, empty and wordless texts count nothing and fail.  Repeated rows vote
    apart.  An empty table gives an empty result.  Existing columns of these
    names are replaced.  The driver sees one row for each combination of
    votes: at most 3 to the number of rules.
    """
    rows = Rows(docs)
    seen = rows.df.withColumn("q", counted(rows[text].cast("binary"))).select("*", "q.*").drop("q")
    rules = votes()
    # Stored, so that the texts are read once for both the estimate and the verdicts.
    seen = stored(seen.withColumns({f"v_{n}": v for n, v in rules.items()}), "votes")
    columns = [f"v_{n}" for n in rules]
    agreed = seen.groupBy(*columns).count().collect()
    share, habits = estimate(np.array([r[:-1] for r in agreed], float).reshape(-1, len(columns)),
                             np.array([r[-1] for r in agreed], float))
    odds = F.lit(float(np.log(share / (1 - share))))
    for column, (bad, _, good) in zip(columns, evidence(habits).tolist()):
        odds += F.when(F.col(column) < 0, bad).when(F.col(column) > 0, good).otherwise(0.0)
    quality = 1 / (1 + F.exp(-odds))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.restored(seen, **{c: F.col(c) for c in COUNTS[:5]}, base_failed=failed, quality=quality,
                         kept=~failed & (quality >= threshold))

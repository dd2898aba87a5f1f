"""Toxicity scores from boosted trees over a few dense features.

The features are rates: words of an abuse lexicon, such words near a second
person, disguised spellings, capitals and punctuation.  The lexicon starts
from a short list and learns the word stems that labelled toxic texts have and
others lack, so it covers languages for which there is no list.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.boosting import BoostedTrees, isotonic
from pitwall.llm.rows import Rows, bounded_sample

# Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
    idiot moron stupid scum trash loser worthless pathetic disgusting clown dumb
    trottel arschloch dummkopf abschaum connard imbécile salaud ordure idiota imbécil estúpido basura
""".split())
YOU = frozenset("you your yours u ur du dich dir dein deine tu toi te ton ta vous votre tú ti usted ustedes".split())
# Digits and symbols that stand in for letters, and marks put between them.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                           "*": "", ".": "", "-": "", "_": ""})
EDGES = ".,;:!?\"'()[]{}«»“”„’…*#%&$|"
STEM, LONGEST_STEM = 3, 9  # letters
NEAR = 3  # words between an insult and a second person
REMEMBERED = 500_000  # words whose kind a task keeps


def stems(word: str) -> list[str]:
    return [word[:n] for n in range(STEM, min(len(word), LONGEST_STEM) + 1)]


class Lexicon(dict):
    """The kind of a word: 0 harmless, 1 an insult, 2 a disguised one, 3 a
    second person; worked out when first asked for."""

    def __init__(self, learned: frozenset[str]):
        super().__init__()
        self.learned = learned

    def __reduce__(self):
        return Lexicon, (self.learned,)

    def insult(self, word: str) -> bool:
        return word in INSULTS or not self.learned.isdisjoint(stems(word))

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        plain = word.strip(EDGES)
        kind = 3 if plain in YOU else 1 if self.insult(plain) else 0
        if not kind and any(c.isalpha() for c in plain) and not plain.isalpha():
            kind = 2 * (plain.translate(DISGUISES) in INSULTS)
        self[word] = kind
        return kind


def features(text: bytes | None, lexicon: Lexicon) -> list[float]:
    """The rates of one text; a null text is like an empty one."""
    whole = (text or b"").decode("utf-8", "replace")
    words = whole.lower().split()
    kinds = np.fromiter(map(lexicon.__getitem__, words), np.int8, len(words))
    abuse, you = np.flatnonzero((kinds == 1) | (kinds == 2)), np.flatnonzero(kinds == 3)
    following = np.searchsorted(you, abuse)
    padded = np.r_[-len(words) - NEAR - 1, you, 2 * len(words) + NEAR + 1]
    near = np.minimum(abuse - padded[following], padded[following + 1] - abuse) <= NEAR
    size, raw = max(len(words), 1), text or b""
    letters = max(len(raw), 1)
    capitals = len(raw) - len(raw.translate(None, bytes(range(65, 91))))
    marks = len(raw) - len(raw.translate(None, b".,;:!?\"'()-"))
    symbols = len(raw) - len(raw.translate(None, b"#*$%&|<>@_"))
    return [len(abuse), len(abuse) / size, near.sum() / size, (kinds == 2).sum() / size, len(you) / size,
            capitals / letters, marks / letters, symbols / letters, raw.count(b"!") / size, float(len(words))]


def learned_stems(rows: list[tuple[int, bytes, float]], support: int = 5, odds: float = 12.0) -> frozenset[str]:
    """Word stems that are ``odds`` times as frequent among toxic texts."""
    seen, size = (Counter(), Counter()), [1, 1]
    for label, text, _ in rows:
        size[label] += 1
        words = {w.strip(EDGES) for w in set(text.decode("utf-8", "replace").lower().split())}
        seen[label].update({s for w in words for s in stems(w)})
    return frozenset(s for s, n in seen[1].items()
                     if n >= support and n / size[1] >= odds * (seen[0][s] + 0.5) / size[0])


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    at: np.ndarray  # margins and the probabilities they stand for
    probability: np.ndarray

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        margin = self.trees.margins(np.array([features(t, self.lexicon) for t in texts]))
        calibrated = np.interp(margin, self.at, self.probability)
        # A small share of the margin itself keeps the order within flat stretches.
        return np.clip(0.99 * calibrated + 0.01 / (1 + np.exp(-margin)), 0, 1)


def train(sample: list[tuple[int, bytes, float]]) -> ToxicityModel:
    """Two fifths of the rows teach the lexicon, two the trees (which thus see
    stems as fallible as they are on new texts), and one calibrates."""
    parts = [[r for i, r in enumerate(sample) if i % 5 in part] for part in ((0, 1), (2, 3), (4,))]
    lexicon = Lexicon(learned_stems(parts[0]))

    def arrays(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.array([features(t, lexicon) for _, t, _ in rows]), np.array([r[0] for r in rows], float),
                np.array([r[2] for r in rows], float))

    if not parts[1] or not parts[2]:  # too few labels to learn from
        return ToxicityModel(lexicon, BoostedTrees(), np.array([0.0]), np.array([0.0]))
    trees = BoostedTrees().fit(*arrays(parts[1]))
    x, y, weight = arrays(parts[2])
    return ToxicityModel(lexicon, trees, *isotonic(trees.margins(x), y, weight))


def fitted(labelled: DataFrame, label: str = "toxic", text: str = "text", per_label: int = 6000) -> ToxicityModel:
    """A model from about ``per_label`` rows of either label, 0 and 1."""
    rows = Rows(labelled)
    known = rows.df.select(rows[label].cast("int").alias("label"), rows[text].alias("text")).where("label in (0, 1)")
    return train(bounded_sample(known, "label", "text", per_label))


def scored(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Every row with ``score``, the probability that its text is toxic.

    Null and empty texts are scored as texts without words.  With too few
    labels to learn from, all scores are near 0.  An empty table gives an empty
    result.  An existing ``score`` is replaced.
    """
    rows, shared = Rows(docs), docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()), dtype=float)

    return rows.restored(rows.df.withColumn("x", F.pandas_udf(score, T.DoubleType())(rows[text].cast("binary"))),
                         score=F.col("x"))

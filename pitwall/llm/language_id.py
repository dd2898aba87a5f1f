"""Language identification with hashed subword embeddings.

A text is the average of its subwords' embeddings under a linear softmax.
Subwords are runs of three and four bytes of the lower-cased text, hashed into
a fixed table.  As everything after the average is linear, the trained model
is one score per subword and language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.rows import Rows, bounded_sample

TABLE = 1 << 16
WIDTH = 16  # numbers in an embedding
SLICE = 1 << 20  # bytes of a text that are scored at once
LETTER_LIKE = re.compile(r"[^\W\d_]")  # letters, but also numbers such as ½
UNKNOWN = "und"
PREDICTED = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                          T.StructField("rejected", T.BooleanType())])


def subwords(text: bytes) -> np.ndarray:
    """Table places of the runs of three and four bytes."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    three = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
    four = three[:-1] | b[3:] << np.uint32(24)
    return np.concatenate([three * np.uint32(2654435761) >> np.uint32(16), (four ^ np.uint32(0x9E3779B9)) * np.uint32(2246822519) >> np.uint32(16)])


def folded(text: bytes) -> bytes:
    """Lower-cased, digits and white space as single spaces, spaces around."""
    lowered = text.decode("utf-8", "replace").lower().encode()
    return b" " + b" ".join(lowered.translate(None, b"0123456789").split()) + b" "


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LETTER_LIKE.finditer(text))


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # table place x language
    sharpness: float  # calibrates the softmax
    least: float  # predictions below are rejected

    def logits(self, text: bytes) -> np.ndarray:
        total, n, text = np.zeros(len(self.languages)), 0, folded(text)
        for at in range(0, len(text), SLICE):
            places = subwords(text[at:at + SLICE + 3])
            total += self.scores[places].sum(0, dtype=np.float64)
            n += len(places)
        return total / max(n, 1)

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        if not text or not self.languages or not has_letter(text.decode("utf-8", "replace")):
            return UNKNOWN, 0.0, True
        p = softmax(self.logits(text) * self.sharpness)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] < self.least)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(sample: list[tuple[str, bytes, float]], steps: int = 12_000, rate: float = 0.2, seed: int = 5) -> LanguageModel:
    """Stochastic gradient descent over (language, text, weight) rows; every
    fifth row is kept back to calibrate probabilities and rejection."""
    languages = sorted({lang for lang, _, _ in sample})
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (TABLE, WIDTH)).astype(np.float32)
    layer = np.zeros((WIDTH, len(languages)), np.float32)
    model = LanguageModel(languages, table @ layer, 1.0, 0.0)
    rows = []
    for lang, text, _ in sample:
        places, times = np.unique(subwords(folded(text)), return_counts=True)
        if len(places):
            rows.append((languages.index(lang), places.astype(np.uint16), (times / times.sum()).astype(np.float32)))
    held, learned = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    for step in range(steps if learned else 0):
        if step % len(learned) == 0:
            order = rng.permutation(len(learned))
        lang, places, share = learned[order[step % len(learned)]]
        mean = share @ table[places]
        error = softmax(mean @ layer)
        error[lang] -= 1
        pace = rate * (1 - step / steps)
        back = layer @ error
        layer -= pace * np.outer(mean, error)
        # A subword's own share scales its step; the factor makes up for averages over many.
        table[places] -= pace * 20 * np.outer(share, back)
    model.scores = (table @ layer).astype(np.float32)
    if held:
        calibrate(model, np.array([share @ model.scores[places] for _, places, share in held]), np.array([r[0] for r in held]))
    return model


def calibrate(model: LanguageModel, logits: np.ndarray, truth: np.ndarray, lost: float = 0.002) -> None:
    """The softmax sharpness of the least log loss, and a bound that rejects
    ``lost`` of the right predictions at most, and none above even odds."""
    def loss(sharpness: float) -> float:
        return -float(np.log(softmax(logits * sharpness)[np.arange(len(truth)), truth] + 1e-12).mean())

    model.sharpness = min((2.0 ** e for e in np.arange(-2, 7, 0.5)), key=loss)
    p = softmax(logits * model.sharpness)
    right = p.max(1)[p.argmax(1) == truth]
    model.least = min(0.5, float(np.quantile(right, lost))) if len(right) else 0.0


def fitted(labelled: DataFrame, lang: str = "lang", text: str = "text", per_language: int = 1000) -> LanguageModel:
    """A model from about ``per_language`` labelled rows of each language."""
    rows = Rows(labelled)
    known = rows.df.select(rows[lang].alias("lang"), rows[text].alias("text"))
    return train(bounded_sample(known, "lang", "text", per_language))


def predictor(docs: DataFrame, model: LanguageModel):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=PREDICTED.names)
    return F.pandas_udf(predict, PREDICTED)


def identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every row with ``lang_pred``, ``score`` (its probability) and
    ``rejected`` (too unsure to use).

    Texts that are null or have no letter are ``und`` with score 0 and
    rejected, as is every text if the model has learned no language.  An empty
    table gives an empty result.  Existing columns of these names are replaced.
    """
    rows = Rows(docs)
    seen = rows.df.withColumn("l", predictor(docs, model)(rows[text].cast("binary")))
    return rows.restored(seen, lang_pred=F.col("l.lang"), score=F.col("l.score"), rejected=F.col("l.rejected"))


def accepted(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose language the model can tell, in the input's columns."""
    rows = Rows(docs)
    seen = rows.df.withColumn("l", predictor(docs, model)(rows[text].cast("binary")))
    return rows.restored(seen.where(~F.col("l.rejected")))

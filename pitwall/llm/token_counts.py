"""Token counts under a unigram vocabulary.

A text is parted at white space into pre-tokens.  A pre-token's tokens are its
segmentation of the highest total score.  Distinct pre-tokens are inserted in a
trie, so the best scores of a prefix are computed once for all that share it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.rows import Rows

MARK = "▁"  # stands for the space before a word
REMEMBERED = 1_000_000  # pre-tokens whose counts a task keeps
COUNTED = T.StructType([T.StructField("words", T.LongType()), T.StructField("tokens", T.LongType())])


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file.

    A vocabulary of merges only ranks its pieces; a piece's score is then the
    log frequency that Zipf's law gives its rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in pieces]
    ranked = all(s == int(s) for s in scores)
    # One more than the rank, and an offset, as frequent pieces lie below the line.
    return {model.id_to_piece(i): -math.log(3 - s) - 2 if ranked else s for i, s in zip(pieces, scores)}


class Trie:
    """Pre-tokens as paths of letters.  A node holds the best score of its
    prefix and, less than zero, the fewest tokens that reach it."""

    def __init__(self, vocabulary: dict[str, float]):
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary), default=1)
        self.unknown = min(vocabulary.values(), default=0.0) - 10  # of a byte outside the vocabulary
        self.children: list[dict[str, int]] = [{}]
        self.best: list[tuple[float, int]] = [(0.0, 0)]

    def count(self, word: str) -> int:
        """Insert a pre-token; the number of its tokens."""
        node, path = 0, [self.best[0]]
        for end, letter in enumerate(word, 1):
            following = self.children[node].get(letter)
            if following is None:
                following = self.children[node][letter] = len(self.children)
                self.children.append({})
                self.best.append(self.forward(word, end, path))
            node = following
            path.append(self.best[node])
        return -path[-1][1]

    def forward(self, word: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        """The best way to ``end``, given the best ways to all places before."""
        size = len(word[end - 1].encode("utf-8", "replace"))
        score, tokens = path[end - 1]
        best = (score + size * self.unknown, tokens - size)
        for start in range(max(0, end - self.longest), end):
            piece = self.vocabulary.get(word[start:end])
            if piece is not None:
                score, tokens = path[start]
                best = max(best, (score + piece, tokens - 1))
        return best


class Counter(dict):
    """Token counts by pre-token (bytes), worked out when first asked for."""

    def __init__(self, vocabulary: dict[str, float]):
        super().__init__()
        self.trie = Trie(vocabulary)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED or len(self.trie.best) >= 4 * REMEMBERED:
            self.clear()
            self.trie = Trie(self.trie.vocabulary)
        count = self[word] = self.trie.count(MARK + word.decode("utf-8", "replace"))
        return count


def token_counts(docs: DataFrame, vocabulary: dict[str, float], text: str = "text") -> DataFrame:
    """Every row with ``n_pretokens`` and ``n_tokens``.

    A letter that no piece covers counts a token for each of its bytes.  Of
    segmentations with equal scores the shortest counts.  Null, empty and
    blank texts have none.  An empty table gives an empty result.  Existing
    columns of these names are replaced.
    """
    rows, shared = Rows(docs), docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Counter(shared.value)
        for texts in batches:
            parted = [t.split() if t else [] for t in texts]
            yield pd.DataFrame({"words": [len(p) for p in parted],
                                "tokens": [sum(map(known.__getitem__, p)) for p in parted]})

    seen = rows.df.withColumn("k", F.pandas_udf(count, COUNTED)(rows[text].cast("binary")))
    return rows.restored(seen, n_pretokens=F.col("k.words"), n_tokens=F.col("k.tokens"))

"""Removal of benchmark passages from training documents.

Documents are indexed shard by shard with an FM-index; the phrases of the
benchmark are looked up in it, located, and merged into spans of words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.rows import Rows
from pitwall.llm.text_index import TextIndex

WINDOW = 10  # words in a phrase
INDEX_WORDS = 1 << 19  # a shard's index holds about this many words; a text is never split
BLOCK_WORDS = 2_000_000  # benchmark words that tasks hold at once
# A-Z to a-z; every other ASCII character but digits and a-z parts words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

FOUND = T.StructType([T.StructField("words", T.LongType()), T.StructField("hit", T.LongType()),
                      T.StructField("spans", T.ArrayType(T.LongType())),
                      T.StructField("items", T.ArrayType(T.StringType()))])


class Phrases:
    """The distinct phrases of some benchmark items, and their owners."""

    def __init__(self, items: list[tuple[str | None, bytes]], later: bool = False):
        self.later = later  # whether blocks came before this one
        self.codes: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, (_, text) in enumerate(items):
            words = [self.codes.setdefault(w, len(self.codes) + 1) for w in text.translate(FOLD).split()]
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                owners.setdefault(tuple(words[i:i + WINDOW]), set()).add(item)
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.table = np.zeros((len(owners), WINDOW), np.int64)
        for row, phrase in zip(self.table, owners):
            row[WINDOW - len(phrase):] = phrase
        self.owners = list(owners.values())


def _locate(phrases: Phrases, coded: list[np.ndarray]) -> list[tuple[np.ndarray, set[int]]]:
    """For each text the words covered by phrases (a mask) and their items."""
    lengths = np.array([len(c) for c in coded])
    # A 0 after each text; words outside the benchmark's vocabulary are 0, too.
    words = np.concatenate([np.r_[c, 0] for c in coded])
    starts = np.r_[0, np.cumsum(lengths + 1)]
    # A phrase lies within a run of known words, so shorter runs need no index.
    known = np.flatnonzero(np.diff(np.r_[False, words > 0, False]))
    first, last = known[::2], known[1::2]
    long_enough = last - first >= phrases.lengths.min()
    keep = np.zeros(len(words) + 1, np.int64)
    np.add.at(keep, first[long_enough], 1)
    np.add.at(keep, last[long_enough] + 1, -1)
    origin = np.flatnonzero(np.cumsum(keep)[:-1])
    covered = np.zeros(len(words) + 1, np.int64)
    items: list[set[int]] = [set() for _ in coded]
    if len(origin):
        index = TextIndex(words[origin], len(phrases.codes))
        low, high = index.search(phrases.table)
        hit = np.flatnonzero(high > low)
        times = (high - low)[hit]
        of = np.repeat(hit, times)
        places = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low[hit], times)
        at = origin[index.locate(places)]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + phrases.lengths[of], -1)
        texts = np.searchsorted(starts, at, side="right") - 1
        for pair in np.unique(texts * len(phrases.lengths) + of).tolist():
            text, phrase = divmod(pair, len(phrases.lengths))
            items[text] |= phrases.owners[phrase]
    mask = np.cumsum(covered) > 0
    return [(mask[s:s + n], i) for s, n, i in zip(starts, lengths, items)]


def finder(phrases) -> Callable:
    """A column function: text and what earlier benchmark blocks found, to
    the words, merged spans and items found with this block's phrases."""

    def search(batch: list[tuple[np.ndarray, dict | None]]) -> Iterator[dict]:
        block = phrases.value
        located = _locate(block, [c for c, _ in batch]) if batch and len(block.owners) else [
            (np.zeros(len(c), bool), set()) for c, _ in batch]
        for (_, earlier), (mask, items) in zip(batch, located):
            names = {block.names[i] for i in items} - {None}
            if earlier is not None:
                names |= set(earlier["items"])
                for start, end in np.reshape(earlier["spans"], (-1, 2)).astype(int):
                    mask[start:end] = True
            spans = np.flatnonzero(np.diff(np.r_[False, mask, False]))
            yield {"words": len(mask), "hit": int(mask.sum()), "spans": spans.tolist(), "items": sorted(names)}

    def find(texts: pd.Series, earlier: pd.DataFrame | None = None) -> pd.DataFrame:
        codes = phrases.value.codes
        out, batch, size = [], [], 0
        found = [None] * len(texts) if earlier is None else earlier.to_dict("records")
        for text, before in zip(texts, found):
            words = text.translate(FOLD).split() if text else []
            batch.append((np.fromiter(map(codes.get, words, [0] * len(words)), np.int64, len(words)), before))
            size += len(words)
            if size >= INDEX_WORDS:
                out.extend(search(batch))
                batch, size = [], 0
        out.extend(search(batch))
        return pd.DataFrame(out, columns=FOUND.names)

    if phrases.value.later:
        def find_more(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
            return find(texts, earlier)
        return F.pandas_udf(find_more, FOUND)

    def find_first(texts: pd.Series) -> pd.DataFrame:
        return find(texts)
    return F.pandas_udf(find_first, FOUND)


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size, so any number of items fits."""
    rows = Rows(benchmark)
    wanted = rows.df.where(rows[text].isNotNull()).select(rows[item_id].cast("string"), rows[text].cast("binary"))
    items, size, later = [], 0, False
    for name, value in wanted.toLocalIterator():
        items.append((name, bytes(value)))
        size += len(value) // 5
        if size >= BLOCK_WORDS:
            yield Phrases(items, later)
            items, size, later = [], 0, True
    if items or not later:
        yield Phrases(items, later)


def search_benchmark(texts: DataFrame, text: Column, benchmark: DataFrame, item_id: str = "item_id",
                     item_text: str = "text") -> DataFrame:
    """Add ``found``: the text's number of words, the word spans that benchmark
    phrases cover (start, end, start, ...) and the items they come from."""
    context = texts.sparkSession.sparkContext
    out, name = texts.withColumn("c_text", text.cast("binary")), None
    for i, phrases in enumerate(_blocks(benchmark, item_id, item_text)):
        inputs = ["c_text"] if name is None else ["c_text", name]
        name = f"c_found_{i}"
        out = out.withColumn(name, finder(context.broadcast(phrases))(*inputs))
    return out.withColumn("found", F.col(name))


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Every row with ``n_words``, ``n_hit`` (words inside an occurrence of a
    phrase), ``items`` (sorted ids of the items met) and ``spans``.

    A phrase is ten consecutive words of an item; a shorter item is one
    phrase.  Words are runs of letters, digits and non-ASCII characters, A-Z
    taken as a-z.  A null or wordless text, or an empty benchmark, has no hit.
    Items without an id count as hits but aren't named.  Existing columns of
    these names are replaced.
    """
    rows = Rows(docs)
    found = search_benchmark(rows.df, rows[text], benchmark)
    return rows.restored(found, n_words=F.col("found.words"), n_hit=F.col("found.hit"),
                         items=F.col("found.items"), spans=F.col("found.spans"))


WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def without_spans(text: bytes, spans: list[int]) -> str:
    """The text less the spans of words; a line break stands in for each."""
    bounds = [(m.start(), m.end()) for m in WORD.finditer(text.translate(FOLD))]
    kept, at = [], 0
    for start, end in zip(spans[::2], spans[1::2]):
        kept.append(text[at:bounds[start][0]])
        at = bounds[end - 1][1]
    kept.append(text[at:])
    return b"\n".join(kept).decode("utf-8", "replace")


@F.pandas_udf(T.StringType())
def cut_out(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else without_spans(t, list(map(int, s))) for t, s in zip(texts, spans)], dtype=object)


def decontaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """The rows with benchmark passages cut out of their texts.

    Texts without a passage stay as they are; a text that has no word left is
    dropped.  ``n_chars``, if there is such a column, follows the new text.
    """
    rows = Rows(docs)
    found = search_benchmark(rows.df, rows[text], benchmark)
    hit = F.col("found.hit") > 0
    # Only texts that have a passage go through Python again.
    cut = found.withColumn("c_cut", cut_out(F.when(hit, F.col("c_text")), F.when(hit, F.col("found.spans"))))
    left = cut.where(~hit | (F.col("found.hit") < F.col("found.words")))
    new = {text: F.when(hit, F.col("c_cut")).otherwise(rows[text])}
    if n_chars.lower() in [n.lower() for n in docs.columns]:
        new[n_chars] = F.when(hit, F.length("c_cut")).otherwise(rows[n_chars])
    return rows.restored(left, **new)

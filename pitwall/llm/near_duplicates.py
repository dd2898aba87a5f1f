"""Near-duplicate documents by Order MinHash and alignment.

A sketch of a text takes its smallest few shingles of five words under a
seeded hash and keeps them in text order; repeated shingles count apart by
their occurrence.  Texts with an equal sketch are candidates: unlike plain
MinHash, moved passages keep two texts apart.  A candidate counts when a
banded alignment of the two shingle sequences matches enough of them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.components import components
from pitwall.llm.rows import Rows, stored
from pitwall.llm.set_join import linked_classes, with_both_sides

WORDS = 5  # words in a shingle
SIMILARITY = 0.8  # aligned shingles over all different ones
SKETCHES = 12
PICKS = 2  # shingles in a sketch
SHARED = 2  # sketches that similar texts have in common at least; at a similarity of 0.8 it is 7 on average
CHUNK_WORDS = 1 << 17  # texts are hashed together up to this many words
SIZE_STEP = 1.251  # a little over 1 / SIMILARITY: similar texts are at most one step of size apart
TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (wraps around on purpose)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes) -> np.ndarray:
    """A 64-bit hash for every five consecutive words; a shorter text is one
    shingle, a text without words none."""
    words = text.split()
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    width = min(WORDS, len(codes))
    if not width:
        return codes
    out = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        out = _mixed(out + codes[i:len(codes) - width + 1 + i] + np.uint64(i + 1))
    return out


def _labelled(grams: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes in which the n-th occurrence of a shingle in its text differs
    from the first."""
    own = _mixed(grams + owner)
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    if new.all():
        return grams
    starts = np.flatnonzero(new)
    nth = np.arange(len(grams)) - np.repeat(starts, np.diff(np.r_[starts, len(grams)]))
    out = grams.copy()
    out[order] += _mixed(nth.astype(np.uint64)) * (nth > 0)
    return out


def _sketch_together(texts: list[np.ndarray]) -> np.ndarray:
    """Sketches (rows: texts, none empty) of shingle arrays hashed together."""
    lengths = np.array([len(t) for t in texts])
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    grams = np.concatenate(texts)
    grams = _labelled(grams, np.repeat(np.arange(len(texts), dtype=np.uint64), lengths))
    # The low bits of a hash give way to the position, so the minimum tells where it is.
    low = np.uint64((1 << int(len(grams)).bit_length()) - 1)
    places = np.arange(len(grams), dtype=np.uint64)
    out = np.empty((len(texts), SKETCHES), np.uint64)
    for s in range(SKETCHES):
        seed = _mixed(np.array([s + 1], np.uint64))[0]
        hashed = (_mixed(grams ^ seed) & ~low) | places
        picked = np.empty((len(texts), PICKS), np.uint64)
        for p in range(PICKS):
            smallest = np.minimum.reduceat(hashed, starts)
            found = smallest != TOP
            picked[:, p] = np.where(found, smallest & low, TOP)
            hashed[(smallest & low)[found].astype(np.int64)] = TOP
        picked.sort(axis=1)  # text order; a missing pick comes last
        value = np.full(len(texts), seed)
        for p in range(PICKS):
            there = picked[:, p] != TOP
            value = _mixed(value + np.where(there, grams[np.where(there, picked[:, p], 0).astype(np.int64)], TOP))
        out[:, s] = value
    return out


def sketches(texts: list[bytes | None]) -> list[np.ndarray | None]:
    """The sketches of each text; None for a text that is null or wordless."""
    out: list[np.ndarray | None] = [None] * len(texts)
    group: list[int] = []
    arrays: list[np.ndarray] = []
    size = 0

    def flush() -> None:
        nonlocal size
        if group:
            for i, row in zip(group, _sketch_together(arrays).view(np.int64)):
                out[i] = row
        group.clear()
        arrays.clear()
        size = 0

    for i, text in enumerate(texts):
        grams = shingles(text) if text else ()
        if len(grams):
            group.append(i)
            arrays.append(grams)
            size += len(grams)
            if size >= CHUNK_WORDS:
                flush()
    flush()
    return out


def aligned(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence of two shingle sequences,
    looked for in the band that texts of enough similarity stay within.

    One bit for each item of ``a`` in the band: a row of the alignment table is
    a few operations on a whole number.
    """
    least = SIMILARITY / (1 + SIMILARITY) * (len(a) + len(b))
    band = int(max(len(a), len(b)) - least) + 1
    if min(len(a), len(b)) < least:
        return 0
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    a, b = a[head:], b[head:]
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - n:][::-1] != b[len(b) - n:][::-1])
    tail = int(differ[0]) if len(differ) else n
    a, b = a[:len(a) - tail].tolist(), b[:len(b) - tail].tolist()
    where: dict[int, list[int]] = {}
    for i, gram in enumerate(a):
        where.setdefault(gram, []).append(i)
    # Of the row's bits only those within the band can still change; those below it are counted and dropped.
    free = low = high = below = 0
    for j, gram in enumerate(b):
        reach = min(len(a), j + band + 1)
        free |= ((1 << (reach - high)) - 1) << (high - low)
        high = reach
        if j - band > low and low < high:
            below += 1 - (free & 1)
            free >>= 1
            low += 1
        if gram in where:
            hit = free & _bits(where[gram], low, high)
            free = ((free + hit) | (free - hit)) & ((1 << (high - low)) - 1)
    return head + tail + below + high - low - free.bit_count()


def _bits(places: list[int], low: int, high: int) -> int:
    """A whole number with a bit for each of the rising places from low up to high."""
    places = places[bisect_left(places, low):bisect_left(places, high)]
    if len(places) <= 32:
        return sum(1 << (i - low) for i in places)
    row = np.zeros(high - low, np.uint8)
    row[np.array(places) - low] = 1
    return int.from_bytes(np.packbits(row, bitorder="little").tobytes(), "little")


def similar(a: bytes, b: bytes) -> bool:
    """Whether two texts share enough shingles of five words, in order."""
    x, y = shingles(a), shingles(b)
    if not len(x) or not len(y):
        return len(x) == len(y)
    together = len(x) + len(y)
    least = SIMILARITY / (1 + SIMILARITY) * together
    # Shared shingles in any order bound those in order.
    values, counts = np.unique(x, return_counts=True)
    other, others = np.unique(y, return_counts=True)
    _, i, j = np.intersect1d(values, other, assume_unique=True, return_indices=True)
    if np.minimum(counts[i], others[j]).sum() < least - 1e-9:
        return False
    return aligned(x, y) >= least - 1e-9


@F.pandas_udf(T.ArrayType(T.LongType()))
def sketches_of(texts: pd.Series) -> pd.Series:
    return pd.Series(sketches(texts.tolist()), dtype=object)


def shingle_parts(texts: pd.Series) -> Iterator[pd.Series]:
    """Shingles of texts that have words, repeated ones told apart.

    They take more room than the texts, so they come in parts of bounded size.
    """
    part: list[np.ndarray] = []
    size = 0
    for text in texts:
        grams = shingles(text)
        part.append(_labelled(grams, np.zeros(len(grams), np.uint64)).view(np.int64))
        size += len(grams)
        if size >= CHUNK_WORDS:
            yield pd.Series(part, dtype=object)
            part, size = [], 0
    if part:
        yield pd.Series(part, dtype=object)


@F.pandas_udf(T.ArrayType(T.LongType()))
def shingles_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield from shingle_parts(texts)


@F.pandas_udf(T.BooleanType())
def are_similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for left, right in batches:
        yield pd.Series([similar(a, b) for a, b in zip(left, right)], dtype=bool)


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _leader_links(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified links between the members of each bucket and its leader, which a hash picks."""
    led = (buckets.groupBy("bucket").agg(F.min_by("key", F.xxhash64("key", "bucket")).alias("lead"), F.count(F.lit(1)).alias("n"))
           .where("n > 1").select("bucket", "lead"))
    pairs = (buckets.join(led, "bucket").where("key != lead")
             .select(F.greatest("key", "lead").alias("a"), F.least("key", "lead").alias("b")).distinct())
    pairs = with_both_sides(pairs, texts, "sketches")
    # Texts move only for pairs that can be similar.
    return _verified(pairs.where(F.size(F.array_intersect("a_sketches", "b_sketches")) >= SHARED).select("a", "b"), texts)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return with_both_sides(pairs, texts, "text").where(are_similar("a_text", "b_text")).select("a", "b")


def _open_keys(buckets: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts that share a bucket with a text of another class and of a size
    that a similar one can have."""
    shingled = F.greatest(F.col("n_words") - (WORDS - 1), F.lit(1))
    step = F.floor(F.log(shingled) / float(np.log(SIZE_STEP)))
    apart = (buckets.join(texts.select("key", step.alias("step")), "key")
             .join(classes.withColumnRenamed("node", "key"), "key", "left")
             .select("key", "bucket", F.explode(F.array("step", F.col("step") + 1)).alias("step"), F.coalesce("component", "key").alias("part")))
    mixed = apart.groupBy("bucket", "step").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    return apart.join(mixed.select("bucket", "step"), ["bucket", "step"]).select("key").distinct()


def text_classes(texts: DataFrame) -> DataFrame:
    """``key`` (MD5 of a text) and ``class`` (the smallest key of its class)
    for every text that is similar to a different one.

    The members of a bucket are first compared with one of them, its leader,
    so the work grows with the members and not with their pairs.  That joins
    most copies.  Where texts of a bucket are of different classes and near
    enough in size to be similar, their shingles are joined, which misses no
    link between classes.
    """
    source = texts.where(F.col("text").isNotNull())
    sketched = (source.select(text_key(F.col("text")).alias("key"), sketches_of(F.col("text").cast("binary")).alias("sketches"))
                .groupBy("key").agg(F.first("sketches").alias("sketches")))
    # Exploding drops texts without sketches; a filter on them would have Spark compute them twice.
    buckets = sketched.select("key", F.explode("sketches").alias("bucket"))
    # Most buckets hold a single text; only the others go on.
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    buckets = stored(buckets.join(shared, "bucket"), "buckets")
    # Stored, the keys have a known size: while it is small, texts stay where they are.
    wanted = stored(buckets.select("key").distinct(), "keys")
    texts = stored(source.select(text_key(F.col("text")).alias("key"), F.col("text").cast("binary").alias("text"))
                   .join(wanted, "key").dropDuplicates(["key"])
                   .withColumn("sketches", sketches_of("text"))
                   .withColumn("n_words", F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))), "texts")
    links = stored(_leader_links(buckets, texts), "verified")
    classes = components(links)
    open_texts = texts.join(stored(_open_keys(buckets, texts, classes), "keys"), "key")
    grams = open_texts.select("key", shingles_of("text").alias("grams")).select("key", F.size("grams").alias("size"),
                                                                                F.explode("grams").alias("gram"))
    classes = linked_classes(grams, SIMILARITY, lambda pairs: _verified(pairs, texts), links, classes)
    return classes.select(F.col("node").alias("key"), F.col("component").alias("class"))


def _classed(rows: Rows, doc_id: str, text: str) -> DataFrame:
    """The input rows with their text's ``n_class``, ``n_lead`` (the smallest
    id in the class) and ``n_total`` (its rows); null without a text."""
    keyed = rows.df.withColumn("n_key", text_key(rows[text]))
    texts = keyed.where(F.col("n_key").isNotNull()).groupBy("n_key").agg(
        F.min(rows[doc_id]).alias("n_id"), F.count(F.lit(1)).alias("n_rows"))
    similar_texts = text_classes(rows.df.select(rows[text].alias("text"))).withColumnRenamed("key", "n_key")
    texts = texts.join(similar_texts, "n_key", "left").withColumn("n_class", F.coalesce("class", "n_key"))
    totals = texts.groupBy("n_class").agg(F.min("n_id").alias("n_lead"), F.sum("n_rows").alias("n_total"))
    return keyed.join(texts.select("n_key", "n_class").join(totals, "n_class"), "n_key", "left")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with ``class_id``, the smallest id among the documents whose
    texts are equal or linked by similarity, and ``class_size``.

    A null text is alone in its class; texts without words are alike only if
    equal.  Null ids are never a class's id unless it has no other.  Repeated
    rows are copies.  An empty table gives an empty result.  Existing columns
    of these names are replaced.
    """
    rows = Rows(docs)
    return rows.restored(_classed(rows, doc_id, text),
                         class_id=F.when(F.col("n_key").isNull(), rows[doc_id]).otherwise(F.col("n_lead")),
                         class_size=F.coalesce("n_total", F.lit(1)))


def _outdone(rows: Rows, doc_id: str, text: str) -> DataFrame:
    """``o_key`` and ``o_id`` of the rows that aren't the only one to stay of
    their class; ``o_stays`` where one of several rows with both alike does."""
    same = _classed(rows, doc_id, text).where(F.col("n_key").isNotNull()).groupBy(
        F.col("n_key").alias("o_key"), rows[doc_id].alias("o_id"), "n_class", "n_lead").agg(F.count(F.lit(1)).alias("n"))
    leads = same.where(F.col("o_id").eqNullSafe(F.col("n_lead"))).groupBy("n_class").agg(F.min("o_key").alias("n_first"))
    stays = F.col("o_id").eqNullSafe(F.col("n_lead")) & (F.col("o_key") == F.col("n_first"))
    return same.join(leads, "n_class").withColumn("o_stays", stays).where(~F.col("o_stays") | (F.col("n") > 1)).select("o_key", "o_id", "o_stays")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of every class, with its smallest id, in the input's columns;
    rows without a text all stay."""
    rows = Rows(docs)
    # Most rows stay.  The others are found without their texts, and stored: while they are few, texts stay where they are.
    outdone = stored(_outdone(rows, doc_id, text), "outdone")
    keyed = rows.df.withColumn("n_key", text_key(rows[text]))
    found = keyed.join(outdone, (F.col("n_key") == F.col("o_key")) & rows[doc_id].eqNullSafe(F.col("o_id")), "left")
    repeated = found.where("o_stays").dropDuplicates(["o_key", "o_id"])
    return rows.restored(found.where(F.col("o_key").isNull()).union(repeated))

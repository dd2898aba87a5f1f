"""Documents whose sets of three-word shingles are nearly equal, exactly.

Put a set in any order that holds for all sets: its first few shingles, its
prefix, share one with the prefix of every similar set.  That is asked under
several orders, each of which leaves out other pairs.  Under the first, a
quarter of all shingles leads, the rare ones first; documents whose prefix is
all their own drop out before any pairs form.  The rest are paired by rarity
over all their shingles, and pairs that any of two further orders tells apart
never move their texts.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from pitwall.llm.rows import stored
from pitwall.llm.set_join import linked_classes, with_both_sides

WORDS = 3  # words in a shingle
PERCENT = 90  # shared shingles of 100 different ones that link two documents
SMALLEST = PERCENT // (100 - PERCENT)  # shingles of the smallest set that is similar to a different one
LEADING = 4  # every how manieth shingle leads in the first order
SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # of the further orders


def shingle_set(text: bytes | None) -> np.ndarray:
    """The distinct hashes, rising, of three consecutive words with A-Z in lower
    case; a shorter text is one shingle, a text without words none."""
    words = text.lower().split() if text else ()
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(codes))
    if not width:
        return codes
    out = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):  # wraps around on purpose
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + codes[i:len(codes) - width + 1 + i]
    return np.unique(out ^ (out >> np.uint64(32)))


def prefix_length(size: int) -> int:
    """How many shingles of a set, in any order, share one with a similar set's."""
    return size - -(-PERCENT * size // 100) + 1


def first_order(grams: np.ndarray) -> np.ndarray:
    """The shingles that can be in a set's prefix under the first order."""
    leads = grams % np.uint64(LEADING) == 0
    missing = max(0, prefix_length(len(grams)) - int(leads.sum()))
    return np.r_[grams[leads], grams[~leads][:missing]]


def further_prefixes(grams: np.ndarray) -> list[np.ndarray]:
    n = prefix_length(len(grams))
    return [grams[np.argsort(grams * np.uint64(seed), kind="stable")[:n]].view(np.int64) for seed in SEEDS]


def are_linked(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


@F.pandas_udf(T.StructType([T.StructField("n", T.LongType()), T.StructField("key", T.BinaryType()),
                            T.StructField("first", T.ArrayType(T.LongType()))]))
def _sets(texts: pd.Series) -> pd.DataFrame:
    """The size of a text's set, a digest of it and its leading shingles."""
    rows = []
    for grams in map(shingle_set, texts):  # one whole set in memory at a time
        rows.append((len(grams), md5(grams.tobytes()).digest() if len(grams) else None,
                     first_order(grams).view(np.int64) if len(grams) >= SMALLEST else []))
    return pd.DataFrame(rows, columns=["n", "key", "first"])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _grams(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(t).view(np.int64) for t in texts], dtype=object)


@F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
def _prefixes(texts: pd.Series) -> pd.Series:
    return pd.Series([further_prefixes(shingle_set(t)) for t in texts], dtype=object)


@F.pandas_udf(T.BooleanType())
def _linked(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([are_linked(shingle_set(a), shingle_set(b)) for a, b in zip(left, right)], dtype=bool)


def _with_partners(sets: DataFrame) -> DataFrame:
    """``key`` and one ``text_key`` of the sets that share a shingle of their
    prefix, under the first order, with another set's prefix."""
    owner = F.xxhash64("key")
    alone = (sets.select(owner.alias("owner"), F.explode("first").alias("gram")).groupBy("gram")
             .agg(F.min("owner").alias("owner"), F.max("owner").alias("other")).where("owner = other")
             .groupBy("owner").agg(F.count(F.lit(1)).alias("alone")))
    # Rare shingles lead, so a prefix is all its own as soon as so many are.
    prefix = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1
    return (sets.where(F.col("n") >= SMALLEST).groupBy("key").agg(F.first("n").alias("n"), F.min("text_key").alias("text_key"))
            .withColumn("owner", owner).join(alone, "owner", "left").where(F.coalesce("alone", F.lit(0)) < prefix)
            .select("key", "text_key"))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest id reachable over links.

    Two documents link when their sets share at least 90 of 100 different
    shingles.  A document without words has an empty set and is linked with
    nothing.  Repeated rows are copies.  A null id is a component's id only
    where it has no other.  An empty table gives an empty result.  A text is
    hashed whole, however long.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    text_key = F.unhex(F.md5("text"))
    sets = stored(rows.select("doc_id", text_key.alias("text_key"), _sets("text").alias("set"))
                  .select("doc_id", "text_key", "set.*"), "shingle_sets")
    texts = stored(rows.select(text_key.alias("text_key"), "text").join(stored(_with_partners(sets), "keys"), "text_key")
                   .dropDuplicates(["key"]).select("key", "text", _prefixes("text").alias("prefixes")), "texts")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = with_both_sides(pairs, texts, "prefixes")
        for i in range(len(SEEDS)):
            pairs = pairs.where(F.arrays_overlap(F.col("a_prefixes")[i], F.col("b_prefixes")[i]))
        return with_both_sides(pairs, texts, "text").where(_linked("a_text", "b_text")).select("a", "b")

    grams = texts.select("key", _grams("text").alias("grams")).select("key", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    classes = linked_classes(grams, PERCENT / 100, verified).withColumnRenamed("node", "key")
    ids = sets.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("doc_id").alias("least")).join(classes, "key", "left")
    ids = ids.withColumn("component", F.coalesce("component", "key"))
    least = ids.groupBy("component").agg(F.min("least").alias("component_id"))
    found = sets.join(ids.select("key", "component").join(least, "component"), "key", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"),
                        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))

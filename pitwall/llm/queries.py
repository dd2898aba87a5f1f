"""The corpus operators applied to the landed tables.

Each query takes a session and the folder of the tables, and covers every
row of the table it is about.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (contamination, language_id, licenses, mixing, near_duplicates, ngram_join, quality_rules,
                         sharding, token_alignment, token_counts, toxicity, url_filter, whitening)
from pitwall.llm.rows import read_corpus, stored, thinned

SHARDS = 8
LABELS = 24_000  # labelled documents that a classifier may learn from
HOST_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def fold(parts: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; all shards have the corpus's
    mixture of sources, and row counts at most one apart."""
    docs = read_corpus(spark, folder, "documents").select(
        "doc_id", "text", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"))
    return sharding.stratified_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the whole corpus's size takes from each document."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mixture(docs, shards=SHARDS).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of equal and similar texts."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_classes(docs).select("doc_id", "class_id", "class_size")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it is good enough to train on."""
    return quality_rules.judged(read_corpus(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states or is."""
    return licenses.scanned(read_corpus(spark, folder, "documents").select("doc_id", "text"), licenses.known_digests(spark))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url", "html")
    return url_filter.judged(pages, url_filter.rule_table(spark, HOST_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens under the vocabulary file
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return token_counts.token_counts(docs, vocabulary).drop("text")


def language_model(spark: SparkSession, folder: str) -> language_id.LanguageModel:
    """A model of the languages in ``documents``; one fold of four is held out."""
    docs = read_corpus(spark, folder, "documents")
    return language_id.fitted(docs.where(fold(4) != 2).select("text", "lang"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, and whether it was held out."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return language_id.identified(docs, language_model(spark, folder)).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages that each document holds."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    found = contamination.contamination(docs, read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic; one fold of five is held
    out of training."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    labels = read_corpus(spark, folder, "labels").where(fold(5) != 0).select("doc_id", "toxic")
    # Labels are thinned before they meet the texts, which thus stay where they are.
    chosen = F.broadcast(thinned(labels, "doc_id", LABELS))
    scored = toxicity.scored(docs, toxicity.fitted(docs.join(chosen, "doc_id")))
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading components of every embedding, whitened: one row for
    each, with what share of the variance it explains.

    ``deviation`` is null where it exceeds a long.
    """
    vectors = read_corpus(spark, folder, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding"), 1024, 100_000).alias("x"))
    fit = whitening.fitted(vectors, "x", components=8)
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    x = F.col("x")
    rows = stored(vectors.select("vec_id", whitening.deviation(x, fit).try_cast("long").alias("deviation"),
                                 whitening.whitened(x, fit).alias("whitened")).where("whitened is not null"), "whitened")
    error = whitening.identity_error(rows, "whitened", len(fit.variances))
    explained = F.lit((fit.variances / fit.total).tolist())
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of nearly equal shingle sets."""
    return ngram_join.near_copies(read_corpus(spark, folder, "documents").select("doc_id", "text"))


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, both
    in the folder that TOKENIZER_DIR names, lie in every document."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return token_alignment.token_links(docs, os.path.join(vocabularies, "byte_bpe_50k.json"),
                                       os.path.join(vocabularies, "piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")

"""Data quality of the feature tables: coverage, class balance, a
sufficiency score, correlations, feature gaps and recommendations.

Each report part is one scan of its table: coverage is a single aggregation
of ``count(column)`` for every feature, balance one grouped count over the
unpivoted targets, and correlations one pass that reduces each partition to
pairwise moment matrices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.frames import count_if
from pitwall.plans import basketball, races
from pitwall.session import shared_dir
from pitwall.sources.tables import read_table

# Landed columns that could become features of a dataset, by table.
SUPPLY = {
    "races": {"race_entries": ("S1", "S2", "Pts", "Laps", "Led"), "race_pages": ("html",)},
    "basketball": {"player_seasons": ("age", "mp_per_game", "pts_per_game", "ast_per_game", "trb_per_game"),
                   "odds_events": ("bookmakers",)},
}


@dataclass(frozen=True)
class Dataset:
    name: str
    sport: str
    frame: DataFrame
    features: tuple[str, ...]
    targets: tuple[str, ...]


RACE_NON_FEATURES = ("series", "year", "race_num", "driver", "race_win", "top5_finish", "top10_finish")
GAME_NON_FEATURES = ("game_id", "league", "season", "game_time", "home_team_win")


def datasets(spark: SparkSession, base: str) -> list[Dataset]:
    """The feature tables profiled by the quality reports."""
    race = races.load_enhanced(spark, base).select(*races.ENHANCED_COLUMNS)
    games = basketball.game_table(spark, base).select(*basketball.GAME_COLUMNS)
    return [
        Dataset("races", "nascar", race, tuple(c for c in race.columns if c not in RACE_NON_FEATURES),
                ("race_win", "top5_finish", "top10_finish")),
        Dataset("basketball", "nba", games, tuple(c for c in games.columns if c not in GAME_NON_FEATURES),
                ("home_team_win",)),
    ]


def coverage_of(ds: Dataset) -> DataFrame:
    agg = ds.frame.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in ds.features])
    long = agg.unpivot(["_rows"], list(ds.features), "feature", "non_null")
    cov = F.lit(100.0) * F.col("non_null") / F.col("_rows")
    return long.select(F.lit(ds.name).alias("dataset"), "feature", F.col("non_null").cast("long").alias("non_null"),
                       F.when(F.col("_rows") > 0, cov).alias("coverage_pct"),
                       F.when(F.col("_rows") > 0, F.lit(100.0) - cov).alias("missing_pct"),
                       F.col("_rows").alias("_rows"))


def _ranked_coverage(parts: list[DataFrame]) -> DataFrame:
    cov = parts[0]
    for p in parts[1:]:
        cov = cov.unionByName(p)
    rank = F.row_number().over(Window.partitionBy("dataset").orderBy("coverage_pct", "feature"))
    return cov.withColumn("rank", rank)


def column_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Non-null count, coverage and missing percentages of every feature, worst first."""
    return _ranked_coverage([coverage_of(d) for d in datasets(spark, base)]).drop("_rows")


def balance_of(ds: Dataset) -> DataFrame:
    long = ds.frame.select(*[F.col(t).cast("string").alias(t) for t in ds.targets]).unpivot(
        [], list(ds.targets), "target", "class")
    counts = long.where(F.col("class").isNotNull()).groupBy("target", "class").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("target"))
    return counts.select(F.lit(ds.name).alias("dataset"), "target", "class", "count",
                         (F.lit(100.0) * F.col("count") / total).alias("pct"))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each non-null class of each target."""
    parts = [balance_of(d) for d in datasets(spark, base)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_of(coverage: DataFrame, balance: DataFrame, single_target: dict[str, bool]) -> DataFrame:
    """Score, rating and which penalties applied, per dataset."""
    cov = coverage.groupBy("dataset").agg(
        F.first("_rows").alias("rows"), count_if(F.col("missing_pct") > 30).alias("high_missing"),
        F.count(F.lit(1)).alias("columns"), F.avg("coverage_pct").alias("mean_coverage"))
    single = [k for k, v in single_target.items() if v]
    minority = (balance.where(F.col("dataset").isin(*single)) if single else balance.limit(0)) \
        .groupBy("dataset").agg(F.min("pct").alias("minority_pct"))
    j = cov.join(minority, "dataset", "left")
    rows = F.col("rows")
    vol = F.when(rows < 1000, 40).when(rows < 5000, 15).otherwise(0)
    miss = F.lit(10) * F.least(F.col("high_missing"), F.lit(3))
    m = F.col("minority_pct")
    bal = F.when(m < 5, 30).when(m < 20, 15).otherwise(0)
    score = F.greatest(F.lit(100) - vol - miss - F.coalesce(bal, F.lit(0)), F.lit(0)).cast("int")
    rating = (F.when(score >= 80, "GOOD").when(score >= 60, "MODERATE").when(score >= 40, "LIMITED")
              .otherwise("INSUFFICIENT"))
    issues = (vol > 0).cast("int") + (miss > 0).cast("int") + F.coalesce((bal > 0).cast("int"), F.lit(0))
    return j.select("dataset", rows.cast("long").alias("rows"), F.col("high_missing").cast("long").alias("high_missing"),
                    m.alias("minority_pct"), score.alias("score"), rating.alias("rating"),
                    F.col("columns").cast("int").alias("columns"), "mean_coverage", issues.alias("issue_count"))


def _parts(spark: SparkSession, base: str):
    ds = datasets(spark, base)
    coverage = [coverage_of(d) for d in ds]
    balance = [balance_of(d) for d in ds]
    cov = coverage[0]
    for p in coverage[1:]:
        cov = cov.unionByName(p)
    bal = balance[0]
    for p in balance[1:]:
        bal = bal.unionByName(p)
    return ds, cov, bal


def sufficiency_score(spark: SparkSession, base: str) -> DataFrame:
    """A 0 to 100 sufficiency score and rating per dataset."""
    ds, cov, bal = _parts(spark, base)
    scores = score_of(cov, bal, {d.name: len(d.targets) == 1 for d in ds})
    return scores.select("dataset", "rows", "high_missing", "minority_pct", "score", "rating")


def data_quality_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The quality job: write coverage, balance and summary tables."""
    out = out or shared_dir(spark, "quality_report")
    ds, cov, bal = _parts(spark, base)
    cov.write.mode("overwrite").parquet(f"{out}/coverage")
    bal.write.mode("overwrite").parquet(f"{out}/balance")
    cov_w = spark.read.parquet(f"{out}/coverage")
    bal_w = spark.read.parquet(f"{out}/balance")
    scores = score_of(cov_w, bal_w, {d.name: len(d.targets) == 1 for d in ds})
    summary = scores.select("dataset", "rows", "columns", "mean_coverage", "score", "rating", "issue_count",
                            F.when(F.col("score") >= 60, "ok").otherwise("warning").alias("status"))
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


# ---------------------------------------------------------------- correlation

def numeric_features(ds: Dataset) -> list[str]:
    kinds = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType)
    types = {f.name: f.dataType for f in ds.frame.schema.fields}
    return [c for c in ds.features if isinstance(types[c], kinds)]


def pair_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    Each partition reduces its rows to four k-by-k moment matrices with
    NumPy (pair counts, sums, sums of squares and cross products, each over
    rows where both columns are known); Spark sums them across partitions.
    The work is linear in rows and the plan does not grow with the number
    of pairs.  Undefined correlations (fewer than two rows, zero variance)
    are 0.
    """
    cols = list(columns)
    k = len(cols)
    if k == 0:
        return df.sparkSession.createDataFrame(
            [], "feature_a string, feature_b string, pos_a int, pos_b int, corr double")
    x = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    names = [f"c{i}" for i in range(k)]

    def moments(batches):
        import numpy as np
        import pandas as pd
        acc = np.zeros((4, k, k))
        for pdf in batches:
            a = pdf[names].to_numpy(dtype=float, na_value=np.nan)
            known = ~np.isnan(a)
            v = np.where(known, a, 0.0)
            m = known.astype(float)
            acc[0] += m.T @ m
            acc[1] += v.T @ m
            acc[2] += (v * v).T @ m
            acc[3] += v.T @ v
        yield pd.DataFrame({"m": [acc.ravel().tolist()]})

    partial = x.mapInPandas(moments, "m array<double>")
    totals = (partial.select(F.posexplode("m").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")))
    # 4 k^2 numbers come back: their count is fixed by the feature list.
    flat = [0.0] * (4 * k * k)
    for row in totals.collect():
        flat[row["i"]] = row["v"]

    def at(block: int, i: int, j: int) -> float:
        return flat[(block * k + i) * k + j]

    rows = []
    for i in range(k):
        for j in range(k):
            n = at(0, i, j)
            sa, sb = at(1, i, j), at(1, j, i)
            saa, sbb = at(2, i, j), at(2, j, i)
            sab = at(3, i, j)
            va = n * saa - sa * sa
            vb = n * sbb - sb * sb
            tol_a = 1e-12 * max(abs(n * saa), 1.0)
            tol_b = 1e-12 * max(abs(n * sbb), 1.0)
            if n < 2 or va <= tol_a or vb <= tol_b:
                corr = 0.0
            elif i == j:
                corr = 1.0
            else:
                corr = max(-1.0, min(1.0, (n * sab - sa * sb) / math.sqrt(va * vb)))
            rows.append((cols[i], cols[j], i, j, float(corr)))
    return df.sparkSession.createDataFrame(
        rows, "feature_a string, feature_b string, pos_a int, pos_b int, corr double")


def correlation_matrix(spark: SparkSession, base: str, max_features: int = 15) -> DataFrame:
    """Pearson correlations among the first numeric features of each dataset."""
    parts = []
    for ds in datasets(spark, base):
        cols = numeric_features(ds)[:max_features]
        parts.append(pair_correlations(ds.frame, cols).select(F.lit(ds.name).alias("dataset"), "feature_a",
                                                              "feature_b", "corr"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def redundant_features(spark: SparkSession, base: str, threshold: float = 0.8, top: int = 10) -> DataFrame:
    """Feature pairs whose absolute correlation reaches the threshold, in column order."""
    parts = []
    for ds in datasets(spark, base):
        corr = pair_correlations(ds.frame, numeric_features(ds))
        hits = corr.where((F.col("pos_a") < F.col("pos_b")) & (F.abs("corr") >= threshold))
        w = Window.partitionBy(F.lit(ds.name)).orderBy("pos_a", "pos_b")
        parts.append(hits.select(F.lit(ds.name).alias("dataset"), F.row_number().over(w).alias("pos"),
                                 "feature_a", "feature_b", "corr").where(F.col("pos") <= top))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- gaps

def gaps_of(spark: SparkSession, base: str, ds: Dataset) -> DataFrame:
    """Landed columns that no feature of the dataset is named after.

    The impact is the share of landed rows that have a value: a column that
    is mostly empty could not add much.
    """
    known = {c.lower().replace("_", "") for c in ds.features}
    parts = []
    for table, columns in SUPPLY.get(ds.name, {}).items():
        absent = [c for c in columns if not any(c.lower().replace("_", "") in k for k in known)]
        if absent:
            filled = read_table(spark, base, table).agg(*[
                (100 * F.count(c) / F.greatest(F.count(F.lit(1)), F.lit(1))).alias(c) for c in absent])
            parts.append(filled.unpivot([], absent, "feature", "estimated_impact").withColumn("category", F.lit(table)))
    if not parts:
        return spark.createDataFrame([], GAP_SCHEMA)
    return reduce(DataFrame.unionByName, parts).select(
        F.lit(ds.name).alias("dataset"), "feature", "category", "estimated_impact",
        F.when(F.col("feature").isin("html", "bookmakers"), "needs parsing").otherwise("needs a join").alias("difficulty"))


GAP_SCHEMA = "dataset string, feature string, category string, estimated_impact double, difficulty string"


def feature_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Landed columns each dataset makes no use of, the best filled first."""
    gaps = reduce(DataFrame.unionByName, [gaps_of(spark, base, d) for d in datasets(spark, base)])
    rank = F.row_number().over(Window.partitionBy("dataset").orderBy(F.col("estimated_impact").desc(), "feature"))
    return gaps.withColumn("rank", rank)


def quality_recommendations(spark: SparkSession, base: str, limit: int = 8) -> DataFrame:
    """Up to eight findings per dataset, each with the measure behind it.

    In order: few rows, a rare class, sparse features, unused landed columns,
    and no feature that rolls over recent events.
    """
    ds, coverage, balance = _parts(spark, base)
    scores = score_of(coverage, balance, {d.name: len(d.targets) == 1 for d in ds})

    def finding(rows: DataFrame, order: int, category: str, issue: Column, suggestion: str, measure: Column,
                difficulty: str) -> DataFrame:
        return rows.select("dataset", F.lit(order).alias("order"), F.lit(category).alias("category"), issue.alias("issue"),
                           F.lit(suggestion).alias("suggestion"), measure.cast("double").alias("measure"),
                           F.lit(difficulty).alias("difficulty"))

    sparse = coverage.where("missing_pct > 50")
    used = reduce(DataFrame.unionByName, [gaps_of(spark, base, d) for d in ds])
    rolling = coverage.groupBy("dataset").agg(
        count_if(F.col("feature").rlike("roll|last_|recent")).alias("n")).where("n = 0")
    findings = [
        finding(scores.where("rows < 5000"), 1, "volume", F.format_string("%d rows to learn from", F.col("rows")),
                "load further seasons", F.col("rows"), "easy"),
        finding(scores.where("minority_pct < 10"), 2, "imbalance",
                F.format_string("the rarer outcome has %.1f%% of rows", F.col("minority_pct")),
                "weight rows by outcome when training", F.col("minority_pct"), "easy"),
        finding(sparse, 3, "missing values", F.format_string("%s is empty in %.0f%% of rows", F.col("feature"), F.col("missing_pct")),
                "fill it at its source or leave it out", F.col("missing_pct"), "medium"),
        finding(used, 4, "unused columns", F.format_string("%s of %s feeds no feature", F.col("feature"), F.col("category")),
                "derive a feature from earlier events", F.col("estimated_impact"), "medium"),
        finding(rolling, 5, "recent form", F.lit("no feature covers recent events only"),
                "average the last few events", F.col("n"), "medium"),
    ]
    place = F.row_number().over(Window.partitionBy("dataset").orderBy("order", F.col("measure").desc(), "issue"))
    return reduce(DataFrame.unionByName, findings).withColumn("priority", place).where(F.col("priority") <= limit).select(
        "dataset", "priority", "category", "issue", "suggestion", F.col("measure").alias("estimated_impact"), "difficulty")

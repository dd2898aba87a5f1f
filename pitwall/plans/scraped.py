"""Stored race pages: report links, speed rankings, loop data and the
features derived from them.

Pages are deduplicated to the latest fetch per URL before parsing.  Parsed
tables become typed rows with Spark expressions; per-driver summaries are
plain aggregations, and pre-race history uses ordered windows per driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.text import canonical_name, parse_double, strip
from pitwall.functions.tracks import date_from_url, track_from_url
from pitwall.operators.frames import last_n, medians, prior
from pitwall.plans.races import load_clean
from pitwall.session import shared_dir, stored
from pitwall.sources.html import anchor_links, table_rows, zipped_rows
from pitwall.sources.tables import read_table

SITE_BASE = "https://gridnotes.example"
REPORT_SUFFIXES = ("total-speed-rankings", "loop-data", "box-score")

SPEED_COLUMNS = ["driver", "track", "race_date", "season", "speed_rank", "finishing_position", "avg_speed_ranking",
                 "source_url"]
LOOP_COLUMNS = ["source_url", "race_date", "track", "driver", "stat", "value"]


def extract_links(spark: SparkSession, base: str, site: str = SITE_BASE,
                  suffixes: Sequence[str] = REPORT_SUFFIXES) -> DataFrame:
    """Distinct race report links found in stored pages, made absolute."""
    hrefs = read_table(spark, base, "race_pages").select(F.explode(anchor_links(F.col("html"))).alias("href"))
    pattern = r"/\d{4}/\d{2}/\d{2}/.*-(" + "|".join(suffixes) + ")/"
    links = hrefs.where(F.col("href").rlike(pattern)).select(
        F.when(F.col("href").startswith("http"), F.col("href"))
        .otherwise(F.concat(F.lit(site), F.col("href"))).alias("link"))
    return links.distinct()


def latest_pages(spark: SparkSession, base: str, url_part: str) -> DataFrame:
    """Pages whose URL contains ``url_part``, the latest fetch of each URL."""
    pages = read_table(spark, base, "race_pages").where(F.col("url").contains(url_part))
    latest = pages.groupBy("url").agg(F.max_by(F.struct("fetched_at", "html"), "fetched_at").alias("_p"))
    return latest.select("url", F.col("_p.fetched_at").alias("fetched_at"), F.col("_p.html").alias("html"))


def _cell(name: str) -> Column:
    v = strip(F.try_element_at(F.col("record"), F.lit(name)))
    return F.when((v != "") & (v != "-"), v)


def speed_rankings(spark: SparkSession, base: str, driver_aliases: Mapping[str, str] | None = None) -> DataFrame:
    records = zipped_rows(table_rows(latest_pages(spark, base, "speed-rankings")), min_cells=2)
    url = F.col("url")
    race_date = date_from_url(url)
    fin = parse_double(_cell("finish"))
    rows = records.select(
        canonical_name(_cell("driver"), driver_aliases).alias("driver"), track_from_url(url).alias("track"), race_date.alias("race_date"),
        F.year(race_date).alias("season"), parse_double(_cell("rank")).alias("speed_rank"),
        F.when(fin == F.floor(fin), fin.cast("int")).alias("finishing_position"),
        parse_double(_cell("avg_speed_rank")).alias("avg_speed_ranking"), url.alias("source_url"))
    return rows.where(F.col("driver").isNotNull()).distinct()


def scrape_speed_rankings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Speed-ranking tables of stored pages as a clean typed table."""
    out = out or shared_dir(spark, "speed_rankings")
    speed_rankings(spark, base).select(*SPEED_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def loop_data(spark: SparkSession, base: str) -> DataFrame:
    records = zipped_rows(table_rows(latest_pages(spark, base, "loop-data")), min_cells=3)
    url = F.col("url")
    stats = records.select(url, _cell("driver").alias("driver"),
                           F.explode(F.map_entries("record")).alias("_e"))
    value = parse_double(F.col("_e.value"))
    rows = stats.where(F.col("driver").isNotNull() & (F.col("_e.key") != "driver")).select(
        url.alias("source_url"), date_from_url(url).alias("race_date"), track_from_url(url).alias("track"),
        "driver", F.col("_e.key").alias("stat"), value.alias("value"))
    return rows.where(F.col("value").isNotNull()).distinct()


def scrape_loop_data(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Loop statistics of stored pages as one long numeric table."""
    out = out or shared_dir(spark, "loop_data")
    loop_data(spark, base).select(*LOOP_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def speed_features(speed: DataFrame) -> DataFrame:
    """Means, best finish and races per driver, and per driver and track."""
    fin = F.col("finishing_position")
    whole = F.grouping("track") == 1
    rows = speed.select("driver", F.lower("track").alias("track"), "speed_rank", "avg_speed_ranking", fin)
    return rows.groupingSets([["driver"], ["driver", "track"]], "driver", "track").agg(
        F.when(whole, "driver").otherwise("driver_track").alias("kind"),
        F.avg("speed_rank").alias("avg_speed_rank"), F.avg("avg_speed_ranking").alias("avg_overall_speed_rank"),
        F.avg(fin).alias("avg_finish"), F.when(whole, F.min(fin)).alias("best_finish"), F.count(fin).alias("races")
    ).select("kind", "driver", "track", "avg_speed_rank", "avg_overall_speed_rank", "avg_finish", "best_finish", "races")


def driver_speed_features(spark: SparkSession, base: str) -> DataFrame:
    """Speed ranking summaries per driver and per driver and track."""
    return speed_features(speed_rankings(spark, base))


SCRAPED_DRIVER = {"scraped_avg_speed_rank": "avg_speed_rank",
                  "scraped_avg_overall_speed_rank": "avg_overall_speed_rank",
                  "scraped_avg_finish": "avg_finish", "scraped_best_finish": "best_finish",
                  "scraped_races": "races"}
SCRAPED_TRACK = {"track_specific_avg_speed_rank": "avg_speed_rank",
                 "track_specific_overall_speed_rank": "avg_overall_speed_rank",
                 "track_specific_avg_finish": "avg_finish", "track_experience": "races"}


def integrate_scraped_features(spark: SparkSession, base: str, driver_aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Race entries with per-driver and per-track speed summaries, gaps filled
    with each column's exact median (20 or 0 when a column is empty).

    Pages and result files may spell a driver differently; ``driver_aliases``
    maps spellings to names.
    """
    feats = stored(speed_features(speed_rankings(spark, base, driver_aliases)), "speed_features")
    drv = feats.where(F.col("kind") == "driver").select(
        "driver", *[F.col(src).cast("double").alias(name) for name, src in SCRAPED_DRIVER.items()])
    trk = feats.where(F.col("kind") == "driver_track").select(
        "driver", F.col("track").alias("_track"),
        *[F.col(src).cast("double").alias(name) for name, src in SCRAPED_TRACK.items()])
    rows = (load_clean(spark, base, driver_aliases).select("series", "year", "race_num", "driver", F.lower("track").alias("_track"))
            .join(drv, "driver", "left").join(trk, ["driver", "_track"], "left"))
    cols = list(SCRAPED_DRIVER) + list(SCRAPED_TRACK)
    rows = stored(rows, "scraped_features")
    middle = medians(rows, cols)  # one number for each column
    fills = {c: (middle[c] if c in middle else (20.0 if c.startswith("scraped_") else 0.0))
             for c in cols}
    return rows.select("series", "year", "race_num", "driver",
                       *[F.coalesce(F.col(c), F.lit(float(fills[c]))).alias(c) for c in cols])


def pre_race_history(spark: SparkSession, base: str, min_prior: int = 3) -> DataFrame:
    """Speed-ranking history of each driver before each race (3+ earlier races)."""
    df = speed_rankings(spark, base).where(F.col("race_date").isNotNull() & F.col("finishing_position").isNotNull())
    order = ("race_date", "source_url")
    w = prior(("driver",), order)
    w5 = last_n(("driver",), order, 5)
    wt = prior(("driver", "track"), order)
    fin = F.col("finishing_position")
    out = df.select(
        "driver", "race_date", "source_url",
        F.count(F.lit(1)).over(w).cast("int").alias("prior_races"),
        F.avg(fin).over(w).alias("prior_avg_finish"),
        F.min(fin).over(w).alias("prior_best_finish"),
        F.max(fin).over(w).alias("prior_worst_finish"),
        F.stddev_samp(fin).over(w).alias("prior_std_finish"),
        F.avg("speed_rank").over(w).alias("prior_avg_speed_rank"),
        F.avg(fin).over(w5).alias("last5_avg_finish"),
        F.avg((fin <= 5).cast("double")).over(w5).alias("last5_top5_rate"),
        F.avg((fin <= 10).cast("double")).over(w5).alias("last5_top10_rate"),
        F.avg(fin).over(wt).alias("_t_avg"), F.min(fin).over(wt).alias("_t_best"),
        F.count(F.lit(1)).over(wt).cast("int").alias("track_races"))
    seen = F.col("track_races") > 0
    return out.where(F.col("prior_races") >= min_prior).select(
        "driver", "race_date", "source_url", "prior_races", "prior_avg_finish", "prior_best_finish",
        "prior_worst_finish", "prior_std_finish", "prior_avg_speed_rank", "last5_avg_finish", "last5_top5_rate",
        "last5_top10_rate", F.when(seen, F.col("_t_avg")).otherwise(F.col("prior_avg_finish")).alias("track_avg_finish"),
        F.when(seen, F.col("_t_best")).otherwise(F.col("prior_best_finish")).alias("track_best_finish"),
        "track_races")

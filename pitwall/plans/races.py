"""Race results: cleaning, the enhanced feature table, profiles and trends.

The enhanced table is the hub: one row per (series, year, race_num, driver)
with qualifying flags, the track type and pre-race history.  Profiles,
trends, rosters and listings are aggregations over the cleaned or enhanced
rows, computed for every driver and team at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.text import canonical_name, clean_name, parse_int, strip
from pitwall.functions.tracks import track_flags
from pitwall.operators.frames import count_if, latest_by, ordered_index, place_in_group, unpivot_columns
from pitwall.operators.race_history import driver_history, team_make_form
from pitwall.session import shared_dir
from pitwall.sources.schemas import RACE_ENTRIES
from pitwall.sources.tables import read_table, table_path

RACE_KEY = ["series", "year", "race_num", "driver"]
FIRST_SEASON = 2012

# Canonical column -> header spellings found in landed result files, first
# present wins.
RACE_HEADER_ALIASES: Mapping[str, Sequence[str]] = {
    "year": ("Season", "season", "year", "Year"),
    "race_num": ("Race", "race", "race_num", "RaceNum"),
    "track": ("Track", "track"),
    "race_name": ("Name", "name", "race_name"),
    "finishing_position": ("Finish", "finish", "finishing_position", "Pos"),
    "start": ("Start", "start"),
    "car_num": ("Car", "car", "car_num"),
    "driver": ("Driver", "driver"),
    "manu": ("Make", "make", "manu", "Manufacturer"),
    "team_name": ("Team", "team", "team_name"),
    "laps": ("Laps", "laps"),
    "laps_led": ("Led", "led", "laps_led"),
    "status": ("Status", "status"),
    "stage_1": ("S1", "s1", "stage_1"),
    "stage_2": ("S2", "s2", "stage_2"),
    "points": ("Pts", "pts", "points"),
}

CLEAN_COLUMNS = [
    "series", "year", "race_num", "driver", "race_name", "track", "team_name", "manu", "car_num",
    "start", "finishing_position", "laps", "laps_led", "status", "stage_1", "stage_2", "points",
    "race_win", "top5_finish", "top10_finish",
]

HISTORY_COLUMNS = [
    "career_races", "career_wins", "career_win_pct", "career_top5", "career_top10",
    "career_avg_finish", "track_races", "track_wins", "track_avg_finish", "track_best_finish",
    "avg_finish_last_3", "avg_finish_last_5", "avg_finish_last_10",
]
FORM_COLUMNS = [
    "team_prior_wins", "team_prior_top5", "team_prior_avg_finish", "make_prior_wins",
    "make_prior_win_share",
]
ENHANCED_COLUMNS = [
    "series", "year", "race_num", "driver", "track", "finishing_position", "start", "race_win",
    "top5_finish", "top10_finish", "pole_position", "qualified_top5", "qualified_top10",
    "track_type", "is_road_course", "is_superspeedway", "is_short_track",
] + HISTORY_COLUMNS + FORM_COLUMNS


# ---------------------------------------------------------------- loading

def read_race_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed result rows, every column text, read with an explicit schema."""
    return spark.read.schema(RACE_ENTRIES).parquet(path)


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]] = RACE_HEADER_ALIASES,
                    keep: Sequence[str] = ("series", "loaded_at")) -> DataFrame:
    """Rename landed headers to canonical names; an absent column becomes null."""
    present = set(df.columns)
    cols = [F.col(k) for k in keep if k in present]
    for canonical, names in aliases.items():
        found = next((n for n in names if n in present), None)
        cols.append((F.col(found) if found else F.lit(None).cast("string")).alias(canonical))
    return df.select(*cols)


def clean_race_rows(raw: DataFrame, first_season: int | None = FIRST_SEASON,
                    driver_aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Typed, standardised race entries, one row per (series, year, race_num, driver).

    Text numbers that are not an optional sign plus digits become null (no
    zero fill).  Exact repeats count once; when distinct rows share a key the
    one loaded last wins.  ``driver_aliases`` maps other spellings of drivers
    to their names, so that their results join up.
    """
    df = resolve_aliases(raw)
    typed = df.select(
        "series",
        parse_int("year").alias("year"),
        parse_int("race_num").alias("race_num"),
        canonical_name("driver", driver_aliases).alias("driver"),
        clean_name("race_name").alias("race_name"),
        clean_name("track").alias("track"),
        clean_name("team_name").alias("team_name"),
        clean_name("manu").alias("manu"),
        parse_int("car_num").alias("car_num"),
        parse_int("start").alias("start"),
        parse_int("finishing_position").alias("finishing_position"),
        parse_int("laps").alias("laps"),
        parse_int("laps_led").alias("laps_led"),
        F.lower(strip("status")).alias("status"),
        parse_int("stage_1").alias("stage_1"),
        parse_int("stage_2").alias("stage_2"),
        parse_int("points").alias("points"),
        "loaded_at",
    ).where(F.col("year").isNotNull() & F.col("race_num").isNotNull() & F.col("driver").isNotNull())
    if first_season is not None:
        typed = typed.where(F.col("year") >= first_season)
    value_cols = [c for c in typed.columns if c not in RACE_KEY and c != "loaded_at"]
    latest = typed.groupBy(*RACE_KEY).agg(
        F.max(F.struct(F.col("loaded_at"), *[F.col(c) for c in value_cols])).alias("_r"))
    fin = F.col("finishing_position")
    return latest.select(*RACE_KEY, *[F.col(f"_r.{c}").alias(c) for c in value_cols]).select(
        *[c for c in CLEAN_COLUMNS if c not in ("race_win", "top5_finish", "top10_finish")],
        F.coalesce((fin == 1).cast("int"), F.lit(0)).alias("race_win"),
        F.coalesce((fin <= 5).cast("int"), F.lit(0)).alias("top5_finish"),
        F.coalesce((fin <= 10).cast("int"), F.lit(0)).alias("top10_finish"),
    )


def load_clean(spark: SparkSession, base: str, driver_aliases: Mapping[str, str] | None = None) -> DataFrame:
    return clean_race_rows(read_race_files(spark, table_path(base, "race_entries")), driver_aliases=driver_aliases)


def enhance(clean: DataFrame) -> DataFrame:
    """Qualifying flags, track type and pre-race history for every entry."""
    start = F.col("start")
    flags = track_flags(F.col("track"))
    with_flags = clean.withColumns({
        "pole_position": F.coalesce((start == 1).cast("int"), F.lit(0)),
        "qualified_top5": F.coalesce((start <= 5).cast("int"), F.lit(0)),
        "qualified_top10": F.coalesce((start <= 10).cast("int"), F.lit(0)),
        **flags,
    })
    return team_make_form(driver_history(with_flags))


def load_enhanced(spark: SparkSession, base: str) -> DataFrame:
    """The enhanced table with every cleaned column kept (for reports)."""
    return enhance(load_clean(spark, base))


# ---------------------------------------------------------------- jobs

def clean_race_results(spark: SparkSession, base: str, driver_aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Cleaned race results from 2012 on with race outcome targets."""
    return load_clean(spark, base, driver_aliases).select(*CLEAN_COLUMNS)


def classify_track(spark: SparkSession, base: str) -> DataFrame:
    """Track type and the three independent track flags of every track name."""
    tracks = (read_table(spark, base, "race_entries")
              .select(clean_name("Track").alias("track"))
              .where(F.col("track").isNotNull()).distinct())
    flags = track_flags(F.col("track"))
    return tracks.select("track", *[v.alias(k) for k, v in flags.items()])


def race_history_features(spark: SparkSession, base: str) -> DataFrame:
    """Career, track and recent-form history of every entry from earlier races."""
    return driver_history(load_clean(spark, base)).select(*RACE_KEY, *HISTORY_COLUMNS)


def team_make_form_job(spark: SparkSession, base: str) -> DataFrame:
    """Season-to-date team and make form of every entry."""
    return team_make_form(load_clean(spark, base)).select(*RACE_KEY, *FORM_COLUMNS)


def write_enhanced(df: DataFrame, out: str) -> None:
    """Write the enhanced table partitioned by series; a rerun replaces only
    the series partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("series").parquet(out))


def enhance_race_results(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The race feature job: clean, enhance and write the table by series."""
    out = out or shared_dir(spark, "enhanced_races")
    enhanced = load_enhanced(spark, base).select(*ENHANCED_COLUMNS)
    write_enhanced(enhanced, out)
    return spark.read.schema(enhanced.schema).parquet(out).select(*ENHANCED_COLUMNS)


# ---------------------------------------------------------------- profiles

def _measures(fin: Column) -> list[Column]:
    return [
        count_if(fin == 1).alias("wins"),
        count_if(fin <= 5).alias("top5"),
        count_if(fin <= 10).alias("top10"),
    ]


def driver_profiles(clean: DataFrame, year: int | None = None) -> DataFrame:
    df = clean if year is None else clean.where(F.col("year") == year)
    fin = F.col("finishing_position")
    races = F.count(F.lit(1))
    return df.groupBy("series", "driver").agg(
        races.alias("races"),
        count_if(fin == 1).alias("wins"),
        (100.0 * count_if(fin == 1) / races).alias("win_pct"),
        count_if(fin <= 5).alias("top5"),
        count_if(fin <= 10).alias("top10"),
        count_if(F.col("start") == 1).alias("poles"),
        F.sum(F.coalesce(F.col("laps_led"), F.lit(0))).cast("long").alias("laps_led"),
        count_if(F.coalesce(F.col("status") != "running", F.lit(True))).alias("dnfs"),
        F.avg("start").alias("avg_start"),
        F.avg(fin).alias("avg_finish"),
    )


def driver_profile(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Career (or one season's) statistics of every driver in every series."""
    return driver_profiles(load_clean(spark, base), year)


def driver_track_splits(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Races, mean finish and wins per driver and track type."""
    df = load_enhanced(spark, base)
    if year is not None:
        df = df.where(F.col("year") == year)
    fin = F.col("finishing_position")
    return df.groupBy("series", "driver", "track_type").agg(
        F.count(F.lit(1)).alias("races"), F.avg(fin).alias("avg_finish"),
        count_if(fin == 1).alias("wins"))


def team_leaderboard(spark: SparkSession, base: str, series: str | None = None,
                     min_entries: int = 5, shown_drivers: int = 5) -> DataFrame:
    """Teams with enough entries ranked by wins, with their first drivers.

    The driver list is built from distinct (team, driver) pairs cut to the
    first few per team by a ranked window, so no team's whole driver set is
    ever gathered into one row.
    """
    df = load_clean(spark, base).where(F.col("team_name").isNotNull())
    if series is not None:
        df = df.where(F.col("series") == series)
    fin = F.col("finishing_position")
    stats = df.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("entries"), count_if(fin == 1).alias("wins"),
        F.avg(fin).alias("avg_finish"))
    pairs = df.select("team_name", "driver").distinct()
    counts = pairs.groupBy("team_name").agg(F.count(F.lit(1)).alias("driver_count"))
    first = (pairs.withColumn("_p", F.row_number().over(Window.partitionBy("team_name").orderBy("driver")))
             .where(F.col("_p") <= shown_drivers)
             .groupBy("team_name")
             .agg(F.sort_array(F.collect_list("driver")).alias("first_drivers")))
    board = (stats.where(F.col("entries") >= min_entries)
             .join(counts, "team_name").join(first, "team_name"))
    ranked = ordered_index(board, [F.col("wins").desc(), F.col("team_name")], "rank")
    return ranked.select("team_name", "entries", "wins", "avg_finish", "driver_count",
                         "first_drivers", F.col("rank").cast("int").alias("rank"))


def _trend_measures(fin: Column, n_name: str) -> list[Column]:
    n = F.count(F.lit(1))
    return [
        n.alias(n_name),
        count_if(fin == 1).alias("wins"),
        count_if(fin <= 5).alias("top5"),
        count_if(fin <= 10).alias("top10"),
        (count_if(fin == 1) / n).alias("win_rate"),
        (count_if(fin <= 5) / n).alias("top5_rate"),
        (count_if(fin <= 10) / n).alias("top10_rate"),
        F.avg(fin).alias("avg_finish"),
    ]


def _levels(df: DataFrame, keys: Sequence[str], levels: Mapping[str, Column | None],
            n_name: str) -> DataFrame:
    """All levels in one aggregation: each row is counted once per level (the
    overall level and one bucket per other level), which is a grouping-sets
    aggregation with partial aggregation before the shuffle."""
    fin = F.col("finishing_position")
    bucket_cols = {name: (c.cast("string") if c is not None else F.lit(None).cast("string"))
                   for name, c in levels.items()}
    exploded = df.withColumn(
        "_lv", F.explode(F.array(*[
            F.struct(F.lit(name).alias("level"), col.alias("bucket"))
            for name, col in bucket_cols.items()])))
    return (exploded.groupBy(*keys, F.col("_lv.level").alias("level"), F.col("_lv.bucket").alias("bucket"))
            .agg(*_trend_measures(fin, n_name)))


def race_team_trends(spark: SparkSession, base: str, start_year: int = 2015, end_year: int = 2030,
                     top_drivers: int = 20) -> DataFrame:
    """Team results overall, per season, per track type and per leading driver."""
    df = (load_enhanced(spark, base)
          .where(F.col("year").between(start_year, end_year) & F.col("team_name").isNotNull()))
    levels = _levels(df, ["team_name"], {
        "overall": None, "season": F.col("year"), "track_type": F.col("track_type"),
        "driver": F.col("driver")}, "entries")
    drivers = levels.where(F.col("level") == "driver")
    ranked = (drivers.withColumn("_r", F.row_number().over(
        Window.partitionBy("team_name").orderBy(F.col("entries").desc(), F.col("bucket"))))
        .where(F.col("_r") <= top_drivers).drop("_r"))
    return levels.where(F.col("level") != "driver").unionByName(ranked)


def driver_trends(spark: SparkSession, base: str, start_year: int | None = None,
                  end_year: int | None = None) -> DataFrame:
    """Driver results overall, per season and per track type over a season range."""
    df = load_enhanced(spark, base)
    if start_year is not None:
        df = df.where(F.col("year") >= start_year)
    if end_year is not None:
        df = df.where(F.col("year") <= end_year)
    out = _levels(df, ["series", "driver"], {
        "overall": None, "season": F.col("year"), "track_type": F.col("track_type")}, "races")
    return out.select("series", "driver", "level", "bucket", "races", "wins", "top5", "top10",
                      "win_rate", "top5_rate", "top10_rate", "avg_finish")


def roster_of(clean: DataFrame, min_races: int = 1, year: int | None = None) -> DataFrame:
    df = clean if year is None else clean.where(F.col("year") == year)
    per_driver = df.groupBy("series", "driver").agg(
        F.count(F.lit(1)).alias("starts"),
        F.max("year").alias("_last_year"),
        latest_by("team_name", "year", "race_num").alias("team"),
        latest_by("manu", "year", "race_num").alias("make"),
    )
    per_season = df.groupBy("series", "driver", F.col("year").alias("_last_year")).agg(
        F.count(F.lit(1)).alias("season_starts"))
    kept = (per_driver.where((F.col("starts") >= min_races) & F.col("team").isNotNull()
                             & (F.col("team") != "Unknown"))
            .join(per_season, ["series", "driver", "_last_year"]))
    ranked = place_in_group(kept, ["series"], [F.col("starts").desc(), "driver"], "rank")
    return ranked.select("series", "driver", "team", "make", "starts", "season_starts", "rank")


def roster(spark: SparkSession, base: str, min_races: int = 1, year: int | None = None) -> DataFrame:
    """Each driver's latest team and make with total and latest-season starts."""
    return roster_of(load_clean(spark, base), min_races, year)


def active_entities_of(clean: DataFrame, seasons: int = 2) -> DataFrame:
    years = clean.select("series", "year").distinct()
    recent_by_series = (years.withColumn("_r", F.row_number().over(
        Window.partitionBy("series").orderBy(F.col("year").desc())))
        .where(F.col("_r") <= seasons).select(F.col("series").alias("scope"), "series", "year"))
    # Over all series the distinct years are few (one row per season).
    all_years = years.select("year").distinct().orderBy(F.col("year").desc()).limit(seasons)
    per_series = clean.join(recent_by_series, ["series", "year"], "inner")
    overall = clean.join(all_years, "year", "left_semi").withColumn("scope", F.lit("all"))
    rows = per_series.select("scope", "driver", "team_name").unionByName(
        overall.select("scope", "driver", "team_name"))
    kinds = F.explode(F.array(
        F.struct(F.lit("driver").alias("kind"), F.col("driver").alias("name")),
        F.struct(F.lit("team").alias("kind"), F.col("team_name").alias("name"))))
    return (rows.select("scope", kinds.alias("_k"))
            .select("scope", "_k.kind", "_k.name").where(F.col("name").isNotNull()).distinct())


def active_entities(spark: SparkSession, base: str) -> DataFrame:
    """Teams and drivers seen in the two latest distinct seasons, per series and overall."""
    return active_entities_of(load_clean(spark, base))


def latest_affiliation(spark: SparkSession, base: str, series: str | None = None) -> DataFrame:
    """Each driver's most recent non-null make and team, chosen independently."""
    df = load_clean(spark, base)
    if series is not None:
        df = df.where(F.col("series") == series)
    return df.groupBy("series", "driver").agg(
        latest_by("manu", "year", "race_num").alias("make"),
        latest_by("team_name", "year", "race_num").alias("team"))


CATEGORICAL_COLUMNS = ("series", "track", "track_type", "manu", "team_name", "status")


def feature_values(spark: SparkSession, base: str, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Sorted distinct non-null values of each categorical column."""
    df = load_enhanced(spark, base)
    long = unpivot_columns(df, [], list(columns)).where(F.col("value").isNotNull()).distinct()
    return place_in_group(long, ["column_name"], ["value"], "pos").select("column_name", "value", "pos")


def paginate(spark: SparkSession, base: str, season_min: int | None = None,
             season_max: int | None = None, track_type: str | None = None,
             driver: str | None = None, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of filtered enhanced rows in key order, with the match count."""
    df = load_enhanced(spark, base)
    if season_min is not None:
        df = df.where(F.col("year") >= season_min)
    if season_max is not None:
        df = df.where(F.col("year") <= season_max)
    if track_type is not None:
        df = df.where(F.col("track_type") == track_type)
    if driver is not None:
        df = df.where(F.contains(F.lower("driver"), F.lower(F.lit(driver))))
    cols = ["series", "year", "race_num", "driver", "finishing_position", "track_type"]
    matching = df.select(*cols)
    total = matching.count()
    page = matching.orderBy(*RACE_KEY).offset(skip).limit(limit)
    row_num = F.lit(skip) + F.row_number().over(Window.orderBy(*RACE_KEY))
    return page.select(row_num.cast("long").alias("row_num"), *cols, F.lit(total).cast("long").alias("total"))


PROFILE_MEASURES = ("races", "wins", "win_pct", "top5", "top10", "poles", "laps_led", "dnfs",
                    "avg_start", "avg_finish")
LOWER_IS_BETTER = ("dnfs", "avg_start", "avg_finish")


def compare_profiles_of(profiles: DataFrame, pairs: DataFrame, tie: float = 0.01) -> DataFrame:
    long = profiles.select("series", "driver", *[F.col(m).cast("double").alias(m) for m in PROFILE_MEASURES]
                           ).unpivot(["series", "driver"], list(PROFILE_MEASURES), "measure", "value")
    a = long.select("series", F.col("driver").alias("driver_a"), "measure", F.col("value").alias("value_a"))
    b = long.select("series", F.col("driver").alias("driver_b"), "measure", F.col("value").alias("value_b"))
    base = _pairs_by_measure(pairs)
    out = base.join(a, ["series", "driver_a", "measure"], "left").join(b, ["series", "driver_b", "measure"], "left")
    diff = F.col("value_a") - F.col("value_b")
    lower = F.col("measure").isin(*LOWER_IS_BETTER)
    better = (F.when(F.col("value_a").isNull() | F.col("value_b").isNull(), F.lit(None))
              .when(F.abs(diff) < tie, "tie")
              .when(lower, F.when(diff < 0, "a").otherwise("b"))
              .otherwise(F.when(diff > 0, "a").otherwise("b")))
    return out.select("series", "driver_a", "driver_b", "measure", "value_a", "value_b",
                      diff.alias("diff"), better.alias("better"))


def _pairs_by_measure(pairs: DataFrame) -> DataFrame:
    """Each pair once per measure (a fixed list of ten)."""
    return pairs.select("series", "driver_a", "driver_b").distinct().withColumn(
        "measure", F.explode(F.array(*[F.lit(m) for m in PROFILE_MEASURES])))


def neighbour_pairs(profiles: DataFrame) -> DataFrame:
    """Each driver paired with the next driver by name in the same series."""
    placed = place_in_group(profiles.select("series", "driver"), ["series"], ["driver"], "place")
    following = placed.select("series", F.col("driver").alias("driver_b"), (F.col("place") - 1).alias("place"))
    return placed.withColumnRenamed("driver", "driver_a").join(following, ["series", "place"]).drop("place")


def compare_profiles(spark: SparkSession, base: str, pairs: DataFrame | None = None) -> DataFrame:
    """Compare pairs of drivers on ten profile measures, naming the better side.

    Without ``pairs``, every driver is compared with the next driver by name
    in the same series.
    """
    profiles = driver_profiles(load_clean(spark, base))
    if pairs is None:
        pairs = neighbour_pairs(profiles)
    return compare_profiles_of(profiles, pairs)


def _s(x: Column) -> Column:
    return F.lit(20.0) / F.greatest(x, F.lit(1.0))


def driver_strength(spark: SparkSession, base: str) -> DataFrame:
    """Strength per driver, season and track type from rounded mean finishes."""
    df = load_enhanced(spark, base)
    fin = F.col("finishing_position")
    yearly = df.groupBy("series", "driver", "year").agg(
        F.bround(F.avg(fin), 1).alias("season_mean"), F.bround(F.avg("start"), 1).alias("start_mean"))
    recent = (df.where(fin.isNotNull())
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy("series", "driver", "year").orderBy(F.col("race_num").desc())))
              .where(F.col("_r") <= 5)
              .groupBy("series", "driver", "year").agg(F.bround(F.avg(fin), 1).alias("last5_mean")))
    by_type = df.groupBy("series", "driver", "year", "track_type").agg(
        F.bround(F.avg(fin), 1).alias("type_mean"))
    yearly = yearly.join(recent, ["series", "driver", "year"], "left")

    def shifted(t: DataFrame, suffix: str) -> DataFrame:
        return t.select(*[F.col(c).alias(c + suffix) if c not in ("series", "driver", "track_type")
                          else F.col(c) for c in t.columns]).withColumn("year", F.col("year" + suffix) + 1).drop("year" + suffix)

    keys = by_type.select("series", "driver", "year", "track_type")
    j = (keys.join(yearly, ["series", "driver", "year"], "left")
         .join(by_type, ["series", "driver", "year", "track_type"], "left")
         .join(shifted(yearly, "_p"), ["series", "driver", "year"], "left")
         .join(shifted(by_type, "_p"), ["series", "driver", "year", "track_type"], "left"))

    def score(season: Column, last5: Column, typ: Column, start: Column) -> Column:
        s_season = _s(season)
        s_last5 = F.when(last5.isNotNull(), _s(last5)).otherwise(s_season)
        s_type = F.when(typ.isNotNull(), _s(typ)).otherwise(s_season)
        start_adj = F.lit(1.0) + F.lit(0.005) * (F.lit(20.0) - F.coalesce(start, F.lit(20.0)))
        return (F.lit(0.4) * s_season + F.lit(0.3) * s_last5 + F.lit(0.3) * s_type) * start_adj

    strength = (F.when(F.col("season_mean").isNotNull(),
                       score(F.col("season_mean"), F.col("last5_mean"), F.col("type_mean"), F.col("start_mean")))
                .when(F.col("season_mean_p").isNotNull(),
                      score(F.col("season_mean_p"), F.col("last5_mean_p"), F.col("type_mean_p"), F.col("start_mean_p")))
                .otherwise(F.lit(0.5)))
    return j.select("series", "driver", "year", "track_type", strength.alias("strength"))

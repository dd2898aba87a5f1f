"""Streaming jobs end equal to their batch counterparts, and a rerun from
the same checkpoint neither loses nor doubles anything."""

import os

from pyspark.sql import functions as F

from pitwall.functions.dates import utc_date
from pitwall.plans import basketball
from pitwall.plans.results import first_per_key, parse_lines
from pitwall.sources.buckets import BucketedTable
from pitwall.sources.tables import read_table
from pitwall.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is not None, str(v)) for v in row))


def test_ledger_totals_match_batch_and_survive_a_rerun(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "ledger")
    first = _rows(jobs.stream_ledger_totals(spark, base, out=out))
    bets = read_table(spark, base, "bets").dropDuplicates(["bet_id"])
    batch = bets.groupBy("sport", utc_date(F.col("analyzed_at")).alias("day")).agg(
        F.count("bet_id"), F.count(F.when(F.col("is_parlay"), 1)), F.sum("wager_amount").cast("decimal(28,2)"))
    assert first == _rows(batch)
    assert _rows(jobs.stream_ledger_totals(spark, base, out=out)) == first


def test_result_ingest_keeps_the_earliest_row_per_key(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "ingest")
    streamed = _rows(jobs.stream_result_ingest(spark, base, out=out))
    parsed = parse_lines(read_table(spark, base, "result_feed")).where("status = 'ok'")
    assert streamed == _rows(first_per_key(parsed))
    assert _rows(jobs.stream_result_ingest(spark, base, out=out)) == streamed


def test_box_score_features_match_the_batch_job(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    streamed = jobs.stream_box_scores(spark, base, out=os.path.join(scratch, "box"))
    batch = basketball.team_schedule_features(spark, base).select(*jobs.BOX_COLUMNS)
    assert _rows(streamed) == _rows(batch)


def test_latest_odds_match_batch_and_survive_a_rerun(spark, data_root, scratch):
    from pitwall.plans.odds import flatten
    base = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "odds")
    streamed = _rows(jobs.stream_odds_latest(spark, base, out=out))
    flat = flatten(read_table(spark, base, "odds_events"))
    batch = flat.groupBy(*jobs.ODDS_KEY).agg(
        F.max_by(F.struct("fetched_at", "price", "point"), F.struct("fetched_at", "market_update")).alias("_l"),
        F.count(F.lit(1)).alias("updates")).select(*jobs.ODDS_KEY, "_l.fetched_at", "_l.price", "_l.point", "updates")
    assert streamed == _rows(batch)
    assert _rows(jobs.stream_odds_latest(spark, base, out=out)) == streamed


def test_late_box_scores_arriving_in_later_batches_correct_earlier_features(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    landed = os.path.join(scratch, "landed")
    games = read_table(spark, base, "team_games")
    cut = games.agg(F.expr("percentile_approx(gameId, 0.5)")).first()[0]
    # Later games land first; the earlier half and a repeat of some rows land later.
    parts = [games.where(F.col("gameDateTimeEst") >= "2015"), games.where(F.col("gameDateTimeEst") < "2015"),
             games.where(F.col("gameId") <= cut).limit(50), games.where(F.col("gameDateTimeEst").isNull())]
    for i, part in enumerate(parts):
        part.write.mode("overwrite").parquet(os.path.join(landed, "team_games.parquet", f"arrival={i}"))
    streamed = jobs.stream_box_scores(spark, landed, out=os.path.join(scratch, "box"), files_per_trigger=1)
    batch = basketball.team_schedule_features(spark, base).select(*jobs.BOX_COLUMNS)
    assert _rows(streamed) == _rows(batch)


def test_line_movement_matches_batch(spark, data_root, scratch):
    from pitwall.plans.odds import flatten
    base = os.path.join(data_root, "odd")
    streamed = _rows(jobs.stream_line_movement(spark, base, out=os.path.join(scratch, "moves")))
    flat = flatten(read_table(spark, base, "odds_events")).where(F.col("fetched_at") < F.col("commence_time"))
    order = F.struct("fetched_at", "market_update")
    agg = flat.groupBy(*jobs.ODDS_KEY).agg(F.min_by(F.struct("price", "point"), order).alias("o"),
                                           F.max_by(F.struct("price", "point"), order).alias("c"))
    batch = agg.select(*jobs.ODDS_KEY, F.col("o.price"), F.col("o.point"), F.col("c.price"), F.col("c.point"),
                       F.col("c.price") - F.col("o.price"), F.col("c.point") - F.col("o.point"))
    assert streamed == _rows(batch)


def _files(table):
    """Every file of the table's buckets with the time it was written."""
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder in table.locations().values() for name in os.listdir(folder)}


def test_a_batch_replaces_only_the_buckets_of_its_teams(spark, data_root, scratch):
    games = read_table(spark, os.path.join(data_root, "sf0.001"), "team_games")
    landed, out = os.path.join(scratch, "landed"), os.path.join(scratch, "box")
    games.write.parquet(os.path.join(landed, "team_games.parquet", "arrival=0"))
    jobs.stream_box_scores(spark, landed, out=out)
    tables = [BucketedTable(spark, f"{out}/{name}", ["league", "teamName"], None) for name in ("games", "features")]
    before = [_files(t) for t in tables]
    # A made-up game long after all others, of one team only, and rows that have landed before.
    late = games.where("home").limit(1).withColumns({"gameId": F.lit(99_999_999_999), "gameDateTimeEst": F.lit("2031-01-01 19:00:00")})
    late.unionByName(games.limit(20)).write.parquet(os.path.join(landed, "team_games.parquet", "arrival=1"))
    streamed = jobs.stream_box_scores(spark, landed, out=out)
    for table, old in zip(tables, before):
        bucket, = table.touched_by(late)
        kept = {path: t for path, t in old.items() if f"_bucket={bucket}/" not in path}
        now = _files(table)
        assert len(kept) < len(old) and kept.items() <= now.items()
        assert all(f"_bucket={bucket}/" in path for path in now.keys() - kept.keys())
    assert _rows(streamed) == _rows(basketball.team_schedule_features(spark, landed).select(*jobs.BOX_COLUMNS))
    # Only the new game's row is new; it changes no earlier features.
    assert [r.gameId for r in spark.read.parquet(f"{out}/changes/batch=1").collect()] == [99_999_999_999]


def test_only_what_the_features_need_is_kept_of_a_box_score(spark, data_root, scratch):
    out = os.path.join(scratch, "box")
    streamed = jobs.stream_box_scores(spark, os.path.join(data_root, "sf0.001"), out=out)
    kept = spark.read.parquet(f"{out}/games/data/v=0").drop("_bucket")
    assert sorted(kept.columns) == sorted(["gameId", "home", "league", "teamName", "gameDateTimeEst", "teamScore", "opponentScore"])
    # All rows of a first batch are new.
    assert _rows(spark.read.parquet(f"{out}/changes/batch=0").select(*jobs.BOX_COLUMNS)) == _rows(streamed)


def test_a_replayed_version_replaces_itself(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    table = BucketedTable(spark, os.path.join(scratch, "t"), ["k"], rows.schema, buckets=4)
    assert table.read().count() == 0 and table.touched_by(rows.limit(0)) == []
    table.replace(rows, table.touched_by(rows), 0)
    change = spark.createDataFrame([("a", 9)], rows.schema)
    touched = table.touched_by(change)
    for _ in range(2):
        others = table.read(touched, before=1).where("k != 'a'")
        table.replace(others.union(change), touched, 1)
        assert _rows(table.read()) == [("a", 9), ("b", 2), ("c", 3)]
    assert _rows(table.read(before=1)) == [("a", 1), ("b", 2), ("c", 3)]
    reopened = BucketedTable(spark, os.path.join(scratch, "t"), ["k"], rows.schema, buckets=100)
    assert reopened.buckets == 4
    reopened.replace(rows.limit(0), range(4), 2)
    assert reopened.read().count() == 0

"""Published outputs: incremental enhancement, the ledger CSV and the JSON snapshot."""

import os

from pyspark.sql import functions as F

from pitwall.plans import betting, publish, races, slips
from pitwall.sources.tables import read_table, table_path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is not None, str(v)) for v in row))


def test_incremental_runs_equal_one_run_whatever_the_boundaries(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    raw = races.read_race_files(spark, table_path(base, "race_entries"))
    span = raw.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    final = span["lo"] + (span["hi"] - span["lo"]) * 0.9
    out = os.path.join(scratch, "inc")
    for share in (0.2, 0.5, 0.9):
        publish.enhance_incrementally(spark, raw, out, span["lo"] + (span["hi"] - span["lo"]) * share)
    got = spark.read.parquet(os.path.join(out, "table")).select(*publish.INCREMENTAL_COLUMNS)
    known = raw.where(F.col("loaded_at") <= F.lit(final))
    want = races.enhance(races.clean_race_rows(known)).select(*publish.INCREMENTAL_COLUMNS)
    assert _rows(got) == _rows(want)
    assert publish.enhance_incrementally(spark, raw, out, final) == 0
    again = spark.read.parquet(os.path.join(out, "table")).select(*publish.INCREMENTAL_COLUMNS)
    assert _rows(again) == _rows(want)


def test_ledger_csv_round_trips(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "csv")
    lines = betting.export_ledger_csv(spark, base, out=out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    back = spark.read.csv(out, header=True, multiLine=True, escape='"', schema=(
        "bet_id long, analyzed_at string, sport string, bet_type string, odds_format string, odds double, "
        "wager_amount decimal(18,2), team1 string, team2 string, player_name string"))
    ledger = betting.ledger(spark, base).select(
        "bet_id", F.date_format("analyzed_at", "yyyy-MM-dd HH:mm:ss").alias("analyzed_at"), "sport", "bet_type",
        "odds_format", "odds", "wager_amount", "team1", "team2", "player_name")
    assert _rows(back) == _rows(ledger)
    assert lines.where("line_no = 1").first().line.startswith("bet_id,analyzed_at,")


def test_the_last_published_snapshot_is_read_whole(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "snap")
    clean = races.load_clean(spark, base)
    publish.publish_snapshot(spark, clean.where("series = 'none'"), out)
    counts = {r.dataset: r.rows for r in publish.publish_json_snapshot(spark, base, out=out).collect()}
    assert counts["records"] == clean.count()
    rosters = races.roster_of(clean)
    assert _rows(publish.read_snapshot(spark, out, "rosters", rosters.schema)) == _rows(rosters)
    assert spark.read.parquet(os.path.join(out, "published")).count() == 2


def test_slips_are_analysed_once_and_without_a_model_if_few_bets_are_settled(spark, tiny, scratch):
    base, out = os.path.join(scratch, "few"), os.path.join(scratch, "slips")
    for name in ("bets", "slip_texts", "settlements"):
        rows = read_table(spark, tiny, name)
        (rows.limit(5) if name == "settlements" else rows).write.parquet(table_path(base, name))
    first = slips.analyze_bet_slips(spark, base, out=out)
    assert first.count() == first.select("slip_id").distinct().count() > 0
    assert first.where("abs(model_prob - implied) > 1e-9").count() == 0
    assert slips.analyze_bet_slips(spark, base, out=out).count() == first.count()


def test_a_snapshot_comes_back_in_its_types(spark, tiny, scratch):
    expected = races.load_enhanced(spark, tiny).where("year >= 2012").select(*races.ENHANCED_COLUMNS).persist()
    without = publish.load_json_snapshot(spark, tiny, out=scratch)
    publish.publish_json_snapshot(spark, tiny, out=scratch)
    loaded = publish.load_json_snapshot(spark, tiny, out=scratch)
    for found in (without, loaded):
        assert found.dtypes == expected.dtypes
        assert found.count() == expected.count()
        assert found.exceptAll(expected).isEmpty()

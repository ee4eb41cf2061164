import os
import shutil

from compare import compare
from panelwright.operators import aggregate as A
from panelwright.operators.plays import latest_play_versions
from panelwright.sources import versioned
from panelwright.streaming import plays as S


def _feed(spark, sf001, folder, parts):
    plays = spark.read.parquet(f"{sf001}/plays.parquet")
    (plays.repartitionByRange(parts, "loaded_at").sortWithinPartitions("loaded_at").write.parquet(folder))
    return plays


def test_season_stats_survive_a_restart(spark, sf001, scratch):
    plays = _feed(spark, sf001, f"{scratch}/all", 6)
    files = sorted(f for f in os.listdir(f"{scratch}/all") if f.endswith(".parquet"))
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    for f in files[:3]:
        shutil.copy(f"{scratch}/all/{f}", feed)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    S.stream_passer_season_stats(S.play_stream(spark, feed, plays.schema), table, ckpt).awaitTermination()
    partial = versioned.read(spark, table).count()
    for f in files[3:]:
        shutil.copy(f"{scratch}/all/{f}", feed)
    # A new query on the same checkpoint resumes after the committed files.
    S.stream_passer_season_stats(S.play_stream(spark, feed, plays.schema), table, ckpt).awaitTermination()
    got = versioned.read(spark, table)
    want = A.passer_season_stats(plays)
    assert partial <= got.count()
    assert got.count() == want.count()
    keys = ["season", "passer_player_id"]
    joined = got.alias("g").join(want.alias("w"), keys, "full")
    bad = joined.where(
        "g.passer_player_name IS DISTINCT FROM w.passer_player_name OR g.n_dropbacks IS DISTINCT FROM w.n_dropbacks "
        "OR NOT (g.qb_epa_mean <=> w.qb_epa_mean OR abs(g.qb_epa_mean - w.qb_epa_mean) < 1e-9) "
        "OR NOT (g.pressure_rate <=> w.pressure_rate OR abs(g.pressure_rate - w.pressure_rate) < 1e-9)")
    assert bad.count() == 0, bad.collect()


def _catch_up(spark, sf001, scratch, job):
    """Run ``job`` over 40 waiting files; returns the plays and the table, made in a few batches."""
    plays = _feed(spark, sf001, f"{scratch}/feed", 40)
    job(S.play_stream(spark, f"{scratch}/feed", plays.schema), f"{scratch}/table", f"{scratch}/ckpt").awaitTermination()
    assert 1 < len(versioned.versions(spark, f"{scratch}/table")) <= S.BACKLOG_BATCHES
    return plays, versioned.read(spark, f"{scratch}/table")


def _same(got, want):
    diff = compare([tuple(r) for r in got.collect()], got.columns, [tuple(r) for r in want.collect()], want.columns)
    assert diff is None, diff


def test_season_stats_take_a_long_backlog_in_few_batches(spark, sf001, scratch):
    plays, got = _catch_up(spark, sf001, scratch, S.stream_passer_season_stats)
    _same(got, A.passer_season_stats(plays))


def test_week_stats_take_a_long_backlog_in_few_batches(spark, sf001, scratch):
    plays, got = _catch_up(spark, sf001, scratch, S.stream_passer_week_stats)
    _same(got, A.passer_week_stats(plays))


def test_play_versions_take_a_long_backlog_in_few_batches(spark, sf001, scratch):
    plays, got = _catch_up(spark, sf001, scratch, S.stream_latest_play_versions)
    _same(got, latest_play_versions(plays))


def test_running_aggregates_are_written_in_few_files(spark, scratch):
    plays = spark.range(4000).selectExpr(
        "CAST(2018 + id % 4 AS INT) AS season", "CAST(1 + id % 5 AS INT) AS week", "CAST(id % 300 AS STRING) AS passer_player_id",
        "'J.Doe' AS passer_player_name", "1.0D AS qb_dropback", "CAST(id AS DOUBLE) AS qb_epa", "1.0D AS cpoe", "true AS was_pressure")
    plays.write.parquet(f"{scratch}/feed")
    S.stream_passer_week_stats(S.play_stream(spark, f"{scratch}/feed", plays.schema, 100),
                               f"{scratch}/table", f"{scratch}/ckpt").awaitTermination()
    got = versioned.read(spark, f"{scratch}/table")
    assert len(got.inputFiles()) == 4  # one for each season, not one for each season and task
    _same(got, A.passer_week_stats(plays))

import os


from panelwright.operators import plays as P
from panelwright.sources import season_files as SF
from panelwright.sources import versioned


def test_header_names():
    raw = ["Rk", "Player", "Cmp%", "Yds", "Y/A", "Yds", "Player-additional", "1D", " Succ% "]
    assert SF.clean_header(raw) == ["rk", "player", "cmp_pct", "yds", "y_per_a", "sack_yds_lost", "pfr_id",
                                    "first_downs", "succ_pct"]
    assert SF.clean_header(["-9999", "Att"]) == ["pfr_id", "att"]


def test_yearly_csv_files_align_by_name(spark, scratch):
    # Two made-up yearly stat files: reordered columns, a column missing in the first
    # year, a repeated header name, a repeated header line and a missing-value token.
    with open(os.path.join(scratch, "passing_2019.csv"), "w") as f:
        f.write("Player,Yds,Team,Yds\nAl Bee,100,AAA,7\nPlayer,Yds,Team,Yds\nCy Dee,N/A,BBB,3\n")
    with open(os.path.join(scratch, "passing_2020.csv"), "w") as f:
        f.write("Team,Player,Yds,Yds,Att\nCCC,Al Bee,200,9,30\n")
    df = SF.scan_season_csv(spark, os.path.join(scratch, "passing_{year}.csv"), [2019, 2020])
    assert set(df.columns) == {"season", "player", "yds", "team", "sack_yds_lost", "att"}
    got = sorted(tuple(r) for r in df.select("season", "player", "team", "yds", "sack_yds_lost", "att").collect())
    assert got == [(2019, "Al Bee", "AAA", "100", "7", None), (2019, "Cy Dee", "BBB", None, "3", None),
                   (2020, "Al Bee", "CCC", "200", "9", "30")]


def test_panel_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(2020, "a", 1.5), (2021, "b", None)], "season int, pfr_id string, yds double")
    SF.write_csv(df, f"{scratch}/panel_csv")
    back = SF.read_panel_csv(spark, f"{scratch}/panel_csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_versioned_partition_replace(spark, scratch):
    root = f"{scratch}/table"
    df = spark.createDataFrame([(2018, "a"), (2019, "b"), (2020, "c")], "season int, v string")
    assert versioned.commit(spark, df, root, "season") == 1
    new = spark.createDataFrame([(2020, "c2"), (2020, "c3")], "season int, v string")
    assert versioned.commit(spark, new, root, "season", replace=[2019, 2020]) == 2
    assert sorted(map(tuple, versioned.read(spark, root).collect())) == [(2018, "a"), (2020, "c2"), (2020, "c3")]
    assert [tuple(r) for r in versioned.read(spark, root, [2018]).collect()] == [(2018, "a")]
    assert versioned.read(spark, root).columns == ["season", "v"]


def test_upsert_matches_one_pass_and_replays_cleanly(spark, sf001, scratch):
    plays = spark.read.parquet(f"{sf001}/plays.parquet")
    first, second = plays.where("loaded_at < '2022-06-01'"), plays.where("loaded_at >= '2022-06-01'")
    root = f"{scratch}/plays"
    P.upsert_latest_versions(spark, first, root)
    P.upsert_latest_versions(spark, second, root)
    P.upsert_latest_versions(spark, second, root)
    got = versioned.read(spark, root)
    want = P.latest_play_versions(plays)
    assert got.count() == want.count() == plays.select("game_id", "play_id").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_feature_job_writes_sorted_csv(spark, scratch):
    from panels import panel, panel_row
    from panelwright.plans.training import run_feature_job
    rows = [panel_row(p, s) for p in ("b", "a") for s in (2020, 2018, 2019)]
    out = run_feature_job(spark, panel(spark, rows), scratch, 2018, 2020)
    assert [(r.pfr_id, r.season) for r in out.collect()] == [("a", 2018), ("a", 2019), ("b", 2018), ("b", 2019)]
    back = SF.read_panel_csv(spark, f"{scratch}/qb_features_2018_2020")
    assert back.count() == 4 and "dropback_confidence" in back.columns


def test_feature_gate_rejects_history_gaps(spark, scratch):
    import pytest
    from panels import panel, panel_row
    from panelwright.plans.panel import QualityGateError
    from panelwright.plans.training import run_feature_job
    rows = [panel_row("a", 2018, epa=None), panel_row("a", 2019), panel_row("a", 2020), panel_row("a", 2021)]
    with pytest.raises(QualityGateError):
        run_feature_job(spark, panel(spark, rows), scratch, 2018, 2021)
    assert not os.path.exists(f"{scratch}/qb_features_2018_2021")


def test_compact_keeps_rows_and_reads_one_folder(spark, scratch):
    root = f"{scratch}/weeks"
    for week in range(1, 5):
        df = spark.createDataFrame([(2020, week, f"p{week}", i) for i in range(3)],
                                   "season int, week int, id string, v int")
        versioned.commit(spark, df, root, ["season", "week"], replace=[(2020, week)])
    before = sorted(map(tuple, versioned.read(spark, root).collect()))
    versioned.compact(spark, root)
    after = versioned.read(spark, root)
    assert sorted(map(tuple, after.collect())) == before and len(before) == 12
    assert after._jdf.queryExecution().analyzed().toString().count("Relation") == 1


def test_union_seasons_aligns_by_name(spark):
    a = spark.createDataFrame([(2019, "x", "1")], "season int, player string, yds string")
    b = spark.createDataFrame([("2", 2020, "y", "5")], "yds string, season int, player string, att string")
    got = sorted(tuple(r) for r in SF.union_seasons([a, b]).select("season", "player", "yds", "att").collect())
    assert got == [(2019, "x", "1", None), (2020, "y", "2", "5")]


def test_commit_writes_partitions_without_sorting_rows(spark, scratch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(3000).selectExpr("id", "CAST(2018 + id % 3 AS INT) AS season")
    versioned.commit(spark, rows, f"{scratch}/table", "season")
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = runs.apply(runs.size() - 1).physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    assert spark.conf.get(setting) == before
    back = versioned.read(spark, f"{scratch}/table")
    assert back.count() == 3000 and not rows.exceptAll(back).count()

import os

import pytest
from pyspark.sql import functions as F

from panelwright.operators import audit as V
from panelwright.operators import link as L
from panelwright.plans.panel import QualityGateError, gate, write_panel
from panelwright.sources import versioned


def _passing(spark, rows):
    return spark.createDataFrame(rows, "season int, player string, team string, pos string, pfr_id string, att double, fmb double")


def _passers(spark, rows):
    return spark.createDataFrame(
        [(s, i, n, 0.1, 1.0, 7.0, 0.3, 2.5, 100) for s, i, n in rows],
        "season int, passer_player_id string, passer_player_name string, qb_epa_mean double, cpoe_mean double, "
        "air_yards_mean double, pressure_rate double, time_to_throw_mean double, n_dropbacks bigint")


def test_colliding_passers_repeat_the_row_and_fail_the_gate(spark):
    p = _passing(spark, [(2020, "Joe Hill", "AAA", "QB", "HillJo", 300.0, 1.0)])
    s = _passers(spark, [(2020, "00-1", "J.Hill"), (2020, "00-2", "Ja.Hill"), (2021, "00-3", "J.Hill")])
    linked = L.link_table(p, s)
    assert sorted(r.passer_player_id for r in linked.collect()) == ["00-1", "00-2"]
    assert V.audit_duplicate_keys(linked.withColumn("pfr_id", F.lit("HillJo"))).count() == 2
    keys = {r.name_key for r in L.name_key_collisions(p, s).collect()}
    assert keys == {"j.hill"}


def test_unmatched_rows_get_zero_rushing(spark):
    passing = _passing(spark, [(2020, "Al Bee", "AAA", "QB", "BeeAl", 300.0, None)]).drop("fmb")
    adv = spark.createDataFrame([(2020, "Al Bee", "AAA", "QB", "BeeAl", 1.0)],
                                "season int, player string, team string, pos string, pfr_id string, iay double")
    rushing = spark.createDataFrame([], "season int, player string, team string, pos string, pfr_id string, "
                                        "rushing_att double, rushing_yds double, fmb double")
    out = L.join_season_tables(passing, adv, rushing).collect()[0]
    assert (out.rushing_att, out.rushing_yds, out.fmb, out.iay) == (0.0, 0.0, 0.0, 1.0)


def test_null_ids_match_each_other(spark):
    left = spark.createDataFrame([(2020, None, 1.0), (2020, "a", 2.0)], "season int, pfr_id string, x double")
    right = spark.createDataFrame([(2020, None, 5.0)], "season int, pfr_id string, x double")
    got = {r.pfr_id: r.x_r for r in L.left_join_suffixed(left, right, ("season", "pfr_id"), "_r").collect()}
    assert got == {None: 5.0, "a": None}


def _counts_panel(spark, sizes):
    rows = []
    for season, n in sizes.items():
        rows += [(season, f"P{season}_{i}", "AAA", f"id{season}_{i}", 50.0, 0.0) for i in range(n)]
    return spark.createDataFrame(rows, "season int, player string, team string, pfr_id string, "
                                       "cmp_pct double, qb_epa_mean double")


def test_season_band(spark):
    df = _counts_panel(spark, {2018: 29, 2019: 30, 2020: 70, 2021: 71})
    got = {r.season: r.outside_band for r in V.audit_season_counts(df).collect()}
    assert got == {2018: True, 2019: False, 2020: False, 2021: True}


def test_panel_gate_writes_only_clean_panels(spark, scratch):
    clean = _counts_panel(spark, {2018: 30, 2019: 31})
    table = f"{scratch}/panel"
    assert write_panel(spark, clean, table).count() == 61
    dup = clean.unionByName(clean.limit(1))
    with pytest.raises(QualityGateError) as err:
        write_panel(spark, dup, f"{scratch}/panel2")
    assert err.value.report.where("check = 'duplicate_key' AND fatal").count() == 1
    assert not versioned.exists(spark, f"{scratch}/panel2")


def test_panel_report_rows(spark):
    df = _counts_panel(spark, {2018: 3}).withColumn(
        "cmp_pct", F.when(F.col("player") == "P2018_0", 120.0).otherwise(F.col("cmp_pct"))).withColumn(
        "qb_epa_mean", F.when(F.col("player") == "P2018_1", None).otherwise(F.lit(4.0)))
    rep = {(r.check, r.subject): (r.value, r.fatal) for r in V.validate_panel(df).collect()}
    assert rep[("total_rows", "")] == (3.0, False)
    assert rep[("season_rows", "2018")] == (3.0, False)
    assert rep[("percent_range", "cmp_pct")] == (1.0, False)
    assert rep[("epa_range", "qb_epa_mean")] == (2.0, False)
    assert abs(rep[("null_rate", "qb_epa_mean")][0] - 100 / 3) < 1e-9
    assert abs(rep[("unmatched", "")][0] - 100 / 3) < 1e-9
    assert gate(V.validate_panel(df), "panel").where("fatal").count() == 0


def test_left_join_keeps_rows_when_right_keys_are_unique(spark):
    left = spark.range(200).selectExpr("CAST(2020 + id % 3 AS INT) AS season",
                                       "CASE WHEN id % 7 = 0 THEN NULL ELSE CAST(id % 50 AS STRING) END AS pfr_id",
                                       "id AS x")
    right = left.select("season", "pfr_id").distinct().withColumn("x", F.lit(1.0))
    assert L.left_join_suffixed(left, right, ("season", "pfr_id"), "_r").count() == left.count()


def _raw(spark, cols, rows):
    return spark.createDataFrame(rows, ", ".join(["season INT"] + [f"`{c}` STRING" for c in cols]))


def test_panel_job_commits_a_clean_panel(spark, scratch):
    from panelwright.plans.training import run_panel_job
    from panelwright.sources.tables import SeasonInputs

    # Made-up season lines for three quarterbacks over two seasons.
    pcols = ["rk", "player", "age", "team", "pos", "g", "gs", "qbrec", "cmp", "att", "cmp_pct", "yds", "td",
             "td_pct", "int", "int_pct", "lng", "y_per_a", "rate", "sk", "sack_yds_lost", "any_per_a", "awards",
             "pfr_id"]
    lines = [(s, "1", name, "28", "AAA", "QB", "16", "16", "9-7-0", "300", "500", "60.0", "4000", "25", "5.0",
              "10", "2.0", "70", "8.0", "95.0", "30", "200", "7.0", None, pid)
             for s in (2019, 2020) for name, pid in (("Al Bee", "A1"), ("Cy Dee", "C1"), ("Ed Fox", "E1"))]
    acols = ["rk", "player", "age", "team", "pos", "g", "gs", "cmp", "att", "yds", "iay", "ontgt", "ontgt_pct",
             "bad_pct", "prss_pct", "scrm", "yds_per_scr", "plays", "awards", "pfr_id"]
    rcols = ["rk", "player", "age", "team", "pos", "g", "gs", "att", "yds", "td", "first_downs", "succ_pct", "lng",
             "y_per_a", "y_per_g", "a_per_g", "fmb", "awards", "pfr_id"]
    plays = spark.createDataFrame([], "play_id BIGINT, season INT, qb_dropback DOUBLE, passer_player_id STRING, "
                                      "passer_player_name STRING, qb_epa DOUBLE, cpoe DOUBLE, air_yards DOUBLE, "
                                      "was_pressure BOOLEAN, time_to_throw DOUBLE, snap_ts TIMESTAMP")
    inputs = SeasonInputs(_raw(spark, pcols, lines), _raw(spark, acols, []), _raw(spark, rcols, []), plays)
    panel = run_panel_job(spark, inputs, scratch, 2019, 2020)
    assert panel.count() == 6
    assert versioned.exists(spark, f"{scratch}/qb_panel_2019_2020")


def test_refused_panel_keeps_every_finding_and_writes_nothing_else(spark, scratch, monkeypatch, caplog):
    from panelwright.plans import training

    # 60 repeated keys, made up for the test; half of the rows have no play data.
    rows = [(2020, f"p{i}", f"P {i}", None if i % 2 else 0.1) for i in range(60) for _ in range(2)]
    panel = spark.createDataFrame(rows, "season int, pfr_id string, player string, qb_epa_mean double")
    monkeypatch.setattr(training, "build_panel", lambda inputs: panel)

    class Inputs:
        def seasons(self, first, last):
            return self

    out = training.run_panel_job(spark, Inputs(), scratch, 2020, 2020, csv=f"{scratch}/panel_csv", raise_on_fatal=False)
    assert out.count() == 120
    assert versioned.read(spark, f"{scratch}/qb_panel_2020_2020_findings").where("fatal").count() == 60
    assert os.listdir(scratch) == ["qb_panel_2020_2020_findings"]
    assert "unmatched is 50.00, above 10.00" in caplog.text

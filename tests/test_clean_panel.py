"""Publishing without contradictory rows, refreshes behind the gate, and reports on empty tables."""

import pytest
from panels import panel

from panelwright.operators import audit as V
from panelwright.operators.aggregate import passer_season_stats
from panelwright.operators.history import drop_single_period
from panelwright.plans import panel as P
from panelwright.sources import versioned

SCHEMA = "season int, player string, pfr_id string, cmp_pct double, qb_epa_mean double"


def test_contested_rows_are_set_aside_and_the_rest_published(spark, scratch):
    rows = [(2020, "Al", "a", 60.0, 0.1), (2020, "Al", "a", 60.0, 0.1),    # a repeated line counts once
            (2020, "Bo", "b", 60.0, 0.1), (2020, "Bo", "b2", 60.0, 0.1),   # one player, two ids
            (2020, "Cy", "c", 60.0, 0.1), (2020, "Cyrus", "c", 60.0, 0.1), # one id, two players
            (2020, None, "d", 60.0, 0.1), (2020, None, "e", 60.0, 0.1),    # nobody twice
            (2020, "Fo", None, 60.0, 0.1), (2020, "Gu", None, 60.0, None), # no ids, no clash
            (2021, "Bo", "b", 60.0, 0.1)]
    table = f"{scratch}/panel"
    for _ in range(2):
        out = P.publish_clean_panel(spark, spark.createDataFrame(rows, SCHEMA), table)
        assert sorted((r.season, r.player) for r in out.collect()) == [(2020, "Al"), (2020, "Fo"), (2020, "Gu"), (2021, "Bo")]
        aside = versioned.read(spark, f"{table}_quarantine").collect()
        assert sorted((r.pfr_id, r.repeated_key) for r in aside) == [
            ("b", "player"), ("b2", "player"), ("c", "pfr_id"), ("c", "pfr_id"), ("d", "player"), ("e", "player")]


def test_refused_season_keeps_its_rows_and_others_are_replaced(spark, scratch, monkeypatch):
    table = f"{scratch}/panel"
    old = [(2019, "Al", "a", 50.0, None), (2020, "Al", "a", 50.0, None), (2021, "Al", "a", 50.0, None)]
    versioned.commit(spark, spark.createDataFrame(old, SCHEMA), table, "season")
    new = [(2019, "Al", "a", 60.0, 0.1), (2020, "Al", "a", 60.0, 0.1), (2020, "Al", "z", 61.0, 0.1)]
    monkeypatch.setattr(P, "build_panel", lambda rows: rows)

    class Inputs:
        def only(self, seasons):
            return spark.createDataFrame(new, SCHEMA).where(f"season in ({', '.join(map(str, seasons))})")

    for _ in range(2):
        got = P.refresh_panel_seasons(spark, Inputs(), table, [2019, 2020])
        assert sorted((r.season, r.cmp_pct) for r in got.collect()) == [(2019, 60.0), (2020, 50.0), (2021, 50.0)]
    assert versioned.read(spark, f"{table}_findings_2020").where("fatal").count() == 1
    assert P.refresh_panel_seasons(spark, Inputs(), table, [2020], gated=False).where("season = 2020").count() == 2


def test_value_on_a_first_season_is_fatal(spark):
    rows = spark.createDataFrame([(1, 5.0), (1, None), (2, 5.0)], "experience int, rolling_yds_2yr double")
    assert [tuple(r) for r in V.audit_first_season_nulls(rows).collect()] == [("rolling_yds_2yr", 1, True)]


def _plays(spark, rows):
    return spark.createDataFrame(
        [(2020, 1.0, "p", name, epa, None, None, None, None, ts, number) for name, epa, ts, number in rows],
        "season int, qb_dropback double, passer_player_id string, passer_player_name string, qb_epa double, cpoe double, "
        "air_yards double, was_pressure boolean, time_to_throw double, snap string, play_id bigint",
    ).withColumn("snap_ts", V.F.to_timestamp("snap"))


def test_passer_takes_the_earliest_name(spark):
    many = [("Late", 1.0, "2020-10-01 00:00:00", i) for i in range(50)]
    early = [("Tie", None, "2020-09-01 00:00:00", 7), ("First", 3.0, "2020-09-01 00:00:00", 5), ("None", 0.0, None, 1),
             ("Nobody", 0.0, "2020-09-01 00:00:00", None)]
    (row,) = passer_season_stats(_plays(spark, many + early)).collect()
    assert (row.passer_player_name, row.n_dropbacks, row.cpoe_mean) == ("First", 54, None)
    assert row.qb_epa_mean == pytest.approx(53 / 53)
    (row,) = passer_season_stats(_plays(spark, many + [("None", 0.0, None, 1)])).collect()
    assert row.passer_player_name == "Late"


def test_single_seasons_go_and_the_input_is_read_once(spark, sf001):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 2)], "id string, season int")
    assert sorted(map(str, (r.id for r in drop_single_period(rows, "id").collect()))) == ["None", "None", "a", "a"]
    from panelwright.plans import jobs
    plan = jobs.drop_single_season(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1

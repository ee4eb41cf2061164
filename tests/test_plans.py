"""Physical-plan properties: pushdown, pruning, no Python UDFs, shared window exchanges."""

from panelwright.plans import jobs


def _plan(spark, df, mode="formatted"):
    jvm = spark.sparkContext._jvm
    return df._jdf.queryExecution().explainString(
        jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode))


def test_play_filters_reach_the_scan(spark, sf001):
    plan = _plan(spark, jobs.passer_season_stats(spark, sf001))
    pushed = [l for l in plan.split("\n") if "PushedFilters" in l][0]
    for f in ("EqualTo(qb_dropback,1.0)", "IsNotNull(passer_player_id)", "IsNotNull(passer_player_name)"):
        assert f in pushed
    schema = [l for l in plan.split("\n") if "ReadSchema" in l][0]
    assert "play_desc" not in schema and "defteam" not in schema


def test_panel_scans_are_filtered_and_pruned(spark, sf001):
    from panelwright.plans.panel import build_panel
    from panelwright.sources.tables import season_tables

    plan = _plan(spark, build_panel(season_tables(spark, sf001)))
    pushed = [l for l in plan.split("\n") if "PushedFilters" in l]
    assert any("EqualTo(pos,QB)" in l and "GreaterThanOrEqual(season,2018)" in l for l in pushed)
    assert all("awards" not in l for l in plan.split("\n") if "ReadSchema" in l)


def test_feature_plan_stays_on_the_jvm(spark, sf001):
    plan = _plan(spark, jobs.build_features(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_passer_history_needs_one_window_exchange(spark, sf001):
    plan = _plan(spark, jobs.history_features(spark, sf001), "simple")
    exchanges = [l for l in plan.split("\n") if "Exchange hashpartitioning" in l]
    # Two for the roll-up, whose second only moves a row for each spelling of a name.
    assert sum("hashpartitioning(season" in l for l in exchanges) == 2
    assert sum("hashpartitioning(passer_player_id" in l for l in exchanges) == 1 and len(exchanges) == 3


def test_plays_are_not_sorted_for_the_roll_up(spark, sf001):
    plan = _plan(spark, jobs.passer_season_stats(spark, sf001), "simple")
    over_plays = [l for l in plan.split("\n") if "(qb_epa#" in l and "Aggregate(" in l]
    assert over_plays and all("HashAggregate" in l for l in over_plays)

"""Reports against rows worked out by hand. All rows are made up for the tests."""

import logging

import pytest
from pyspark.sql import functions as F

from panelwright.operators import audit as V
from panelwright.operators import clean as C
from panelwright.plans import jobs


@pytest.fixture(scope="module")
def panel(spark):
    rows = [(2018, "A", 101.0, 0.5, "00-1", 300), (2018, "B", None, 3.5, None, None), (2019, "A", -0.5, -3.0, "00-1", 900),
            (2019, "C", 100.0, None, None, None), (2019, "C", 0.0, -3.01, "00-2", 0)]
    names = "season int, player string, cmp_pct double, qb_epa_mean double, passer_player_id string, n_dropbacks bigint"
    return spark.createDataFrame(rows, names).withColumn("pfr_id", F.lower("player"))


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_coverage_and_ranges(panel):
    assert set(map(tuple, V.season_coverage(panel).collect())) == {(2018, False, 2), (2019, False, 3), (None, True, 5)}
    assert len(V.audit_percent_range(panel).collect()) == 2
    assert sorted(r.qb_epa_mean for r in V.audit_metric_range(panel).collect()) == [-3.01, 3.5]
    nulls = {r[0]: r[1] for r in V.audit_null_rates(panel).collect()}
    assert nulls == {"cmp_pct": 20.0, "qb_epa_mean": 20.0, "passer_player_id": 40.0, "n_dropbacks": 40.0}


def test_rushing_lines_are_prefixed_and_volume_checked(spark):
    lines = [(2020, "R", "Al Bee", "27", "AAA", "QB", "25", "1,000", "a1"), (2020, "R", "Cy Dee", "27", "AAA", "QB", "24", "9", "c1"),
             (2020, "R", "Em Eff", "27", "AAA", "RB", "90", "9", "e1")]
    names = "season int, rk string, player string, age string, team string, pos string, att string, yds string, pfr_id string"
    rest = {c: "CAST(NULL AS STRING)" for c in ("g", "gs", "td", "first_downs", "succ_pct", "lng", "y_per_a", "y_per_g", "a_per_g", "fmb", "awards")}
    table = spark.createDataFrame(lines, names).selectExpr("*", *[f"{v} AS {c}" for c, v in rest.items()])
    got = C.clean_rushing(table)
    assert rows_of(got, "pfr_id", "rushing_att") == [("a1", 25.0)] and "att" not in got.columns and "rushing_y_per_g" in got.columns


def test_a_fatal_finding_is_logged_and_reported(spark, data_root, caplog):
    with caplog.at_level(logging.ERROR):
        report = jobs.validate_panel(spark, f"{data_root}/sf0.01")
    assert report.where("fatal").count() > 0 and "fatal finding" in caplog.text

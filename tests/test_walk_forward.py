"""Projections, leakage and saved versions of the panel. All rows are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panels import panel, panel_row
from panelwright.operators.audit import audit_feature_leakage
from panelwright.operators.model import walk_forward_projections
from panelwright.sources import versioned


def test_later_seasons_change_no_projection(spark):
    rng = np.random.default_rng(2)
    rows = [panel_row(f"p{p}", s, age=20.0 + p % 9 + s - 2018, gs=float(rng.integers(1, 17)), yds=float(3000 + 150 * (p % 7) + rng.normal() * 300))
            for p in range(30) for s in range(2018, 2023) if rng.random() < 0.8]
    rows += [(None, *panel_row("x", 2019)[1:]), panel_row("odd", 2019, yds=None, epa=None), panel_row("odd", 2020, yds=float("inf"))]
    table = panel(spark, rows)

    def projected(df):
        return {(r.season, r.pfr_id, r.stat): (r.actual, r.predicted) for r in walk_forward_projections(df).collect()}

    every, early = projected(table), projected(table.where("season <= 2020"))
    assert len(every) == 6 * (len(rows) - 1)
    assert all(every[k][1] == pytest.approx(v[1]) for k, v in early.items())
    assert all(p is None for (s, _, _), (_, p) in every.items() if s == 2018)  # no next season was known yet
    assert all(p is not None and np.isfinite(p) for (s, _, _), (_, p) in every.items() if s > 2018)
    scored = [(p, a) for (s, _, stat), (a, p) in every.items() if stat == "yds" and p and a and np.isfinite(a)]
    own = {(r[3], r[0]): r[9] for r in rows}
    naive = [abs(own[(s, i)] - a) for (s, i, stat), (a, p) in every.items() if stat == "yds" and p and a and np.isfinite(a) and own[(s, i)]]
    assert np.mean([abs(p - a) for p, a in scored]) < np.mean(naive)
    assert walk_forward_projections(table.limit(0)).count() == 0


def test_only_the_latest_versions_stay(spark, scratch):
    root = f"{scratch}/table"
    table = versioned.NewTable(spark, root)
    for season in (2018, 2019, 2020, 2021):
        table.commit(spark.createDataFrame([(season, i) for i in range(3)], "season int, v int"), "season", replace=[season])
    table.commit(spark.createDataFrame([(2018, 9)], "season int, v int"), "season", replace=[2018])

    def files():
        return sorted(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet"))

    before = files()
    assert table.keep_latest(2) == [4, 5]
    kept = files()
    assert kept == before and len(kept) > 0  # version 4 still reads the first rows of 2018
    assert [versioned.read(spark, root, version=n).count() for n in (4, 5)] == [12, 10]
    assert table.keep_latest(1) == [5] and len(files()) < len(before)
    assert versioned.read(spark, root).count() == 10 and table.keep_latest(1) == [5]
    assert not versioned.read(spark, root).where(F.col("season") == 2018).where("v < 9").count()
    with pytest.raises(ValueError):
        versioned.NewTable(spark, root)

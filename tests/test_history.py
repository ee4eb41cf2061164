from pyspark.sql import functions as F

from panelwright.operators import history as H

SERIES = [(2018, 1000.0), (2019, 2000.0), (2020, 6000.0), (2022, 3000.0), (2023, 4000.0), (2024, 5000.0)]
# season: (experience, valid, gap_is_2, target, mean2, mean3, trend2, trend3, std2, std3), after warm-up
EXPECTED = {
    2018: (1, True, 0, 2000, None, None, None, None, None, None),
    2019: (2, True, 0, 6000, 1000, 1000, 0, 0, 0, 0),
    2020: (3, True, 1, 3000, 1500, 1500, 1000, 1000, 707.1068, 707.1068),
    2022: (4, True, 0, 4000, 4000, 3000, 4000, 2500, 2828.4271, 2645.7513),
    2023: (5, True, 0, 5000, 4500, 3666.6667, -3000, 500, 2121.3203, 2081.6660),
    2024: (6, False, 0, None, 3500, 4333.3333, 1000, -1000, 707.1068, 1527.5252),
}


def _series(spark, rows=SERIES, entity="p1"):
    return spark.createDataFrame([(entity, s, v) for s, v in rows], "pid string, season int, yds double")


def _approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-3)


def test_golden_series(spark):
    df = _series(spark)
    w = H.entity_window("pid")
    out = H.next_period_targets(df, ["yds"], w)
    out = out.withColumns({
        "experience": H.experience(w),
        **{f"m{n}": H.lagged_mean("yds", w, n) for n in (2, 3)},
        **{f"t{n}": H.lagged_slope("yds", w, n) for n in (2, 3)},
        **{f"s{n}": H.lagged_std("yds", w, n) for n in (2, 3)},
    })
    out = H.warmup_zero(out, ["t2", "t3", "s2", "s3"])
    out = H.warmup_short_window(out, [("t3", "t2"), ("s3", "s2")])
    for r in out.collect():
        e = EXPECTED[r.season]
        got = (r.experience, r.valid_target, r.gap_is_2, r.target_yds, r.m2, r.m3, r.t2, r.t3, r.s2, r.s3)
        assert got[:3] == e[:3], r.season
        for g, x in zip(got[3:], e[3:]):
            assert _approx(g, x), (r.season, got, e)


def test_gap_of_three_is_not_a_target(spark):
    df = _series(spark, [(2018, 1.0), (2021, 2.0), (2022, 3.0)])
    w = H.entity_window("pid")
    got = {r.season: (r.valid_target, r.target_yds) for r in H.next_period_targets(df, ["yds"], w).collect()}
    assert got == {2018: (False, None), 2021: (True, 3.0), 2022: (False, None)}


def test_previous_values_with_a_null(spark):
    df = _series(spark, [(2018, 20.0), (2019, 60.0), (2020, None), (2021, 0.0)])
    w = H.entity_window("pid")
    r = df.select("season", H.lagged_mean("yds", w, 3).alias("m"), H.lagged_slope("yds", w, 3).alias("t"),
                  H.lagged_std("yds", w, 3).alias("s")).where("season = 2021").collect()[0]
    assert r.m == 40.0 and r.t is None and abs(r.s - 28.2843) < 1e-4


def test_later_rows_do_not_change_earlier_history(spark):
    w = H.entity_window("pid")
    a = _series(spark)
    b = _series(spark, SERIES[:3] + [(2022, -9.0), (2023, 1e6), (2024, 0.0)])

    def hist(df):
        return {r.season: tuple(r)[1:] for r in df.select(
            "season", *[H.lagged_mean("yds", w, n) for n in (2, 3)],
            *[H.lagged_slope("yds", w, n) for n in (2, 3)], *[H.lagged_std("yds", w, n) for n in (2, 3)]
        ).where("season <= 2022").collect()}
    assert hist(a) == hist(b)


def test_order_and_partitioning_do_not_change_results(spark):
    rows = [(f"p{i % 7}", 2000 + i // 7, float(i * 13 % 17)) for i in range(70)]
    df = spark.createDataFrame(rows, "pid string, season int, yds double")
    w = H.entity_window("pid")

    def run(d):
        return sorted(map(tuple, d.select("pid", "season", H.lagged_mean("yds", w, 3), H.lagged_slope("yds", w, 3),
                                          H.lagged_std("yds", w, 2)).collect()))
    assert run(df) == run(df.repartition(5).orderBy(F.rand(7)))


def test_single_window_exchange(spark):
    df = _series(spark)
    out = H.history_features(df, "yds", "pid")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_sort_panel_orders_nulls_last_and_previews(spark):
    df = spark.createDataFrame([("b", 2020), (None, 2019), ("a", 2021), ("a", 2018)], "pfr_id string, season int")
    assert [tuple(r) for r in H.sort_panel(df).collect()] == [("a", 2018), ("a", 2021), ("b", 2020), (None, 2019)]
    assert [tuple(r) for r in H.sort_panel(df, limit=2).collect()] == [("a", 2018), ("a", 2021)]

from pyspark.sql import Row

from panelwright.operators import aggregate as A
from panelwright.operators import clean as C

PASS_COLS = ["season", "rk", "player", "age", "team", "pos", "g", "gs", "qbrec", "cmp", "att", "cmp_pct",
             "yds", "td", "td_pct", "int", "int_pct", "lng", "y_per_a", "rate", "sk", "sack_yds_lost",
             "any_per_a", "awards", "pfr_id"]


def pass_line(spark_season=2020, player="Al Bee", team="AAA", pos="QB", att="100", pfr="BeeAl00",
              qbrec="9-7-1", yds="1000"):
    vals = {c: "1" for c in PASS_COLS}
    vals.update(season=spark_season, rk="1", player=player, team=team, pos=pos, att=att, pfr_id=pfr,
                qbrec=qbrec, yds=yds, awards=None)
    return tuple(vals[c] for c in PASS_COLS)


def pass_df(spark, lines):
    schema = ", ".join(f"`{c}` {'int' if c == 'season' else 'string'}" for c in PASS_COLS)
    return spark.createDataFrame(lines, schema)


def test_headers_positions_and_volume(spark):
    header = tuple(["Player" if c == "player" else c.upper() for c in PASS_COLS])
    header = (2020,) + header[1:]
    lines = [header, pass_line(player=None), pass_line(pos="qb", pfr="x1"), pass_line(att="49", pfr="x2"),
             pass_line(att="50", pfr="x3"), pass_line(att=None, pfr="x4"), pass_line(att="1,234", pfr="x5")]
    out = C.clean_passing(pass_df(spark, lines)).collect()
    # The null-named line stays (then passes the threshold); 'qb', 49, null and junk attempts go.
    assert sorted((r.player, r.pfr_id, r.att) for r in out if r.player is not None) == [("Al Bee", "x3", 50.0)]
    assert sum(r.player is None for r in out) == 1


def test_total_row_preferred(spark):
    lines = [pass_line(team="2TM"), pass_line(team="AAA"), pass_line(team=None),
             pass_line(team="3TM", pfr="T3"), pass_line(team="BBB", pfr="T3"), pass_line(team="CCC", pfr="T3")]
    df = pass_df(spark, lines)
    once = C.prefer_total_row(df)
    rows = sorted((r.pfr_id, r.team) for r in once.collect())
    assert rows == [("BeeAl00", "2TM"), ("T3", "3TM"), ("T3", "BBB"), ("T3", "CCC")]
    assert sorted(map(tuple, C.prefer_total_row(once).collect())) == sorted(map(tuple, once.collect()))


def test_null_id_group_counts_as_one(spark):
    lines = [pass_line(team="2TM", pfr=None), pass_line(team="AAA", pfr=None)]
    assert [r.team for r in C.prefer_total_row(pass_df(spark, lines)).collect()] == ["2TM"]


def test_record_and_columns(spark):
    out = C.clean_passing(pass_df(spark, [pass_line(qbrec="9-7"), pass_line(qbrec=None, pfr="z")]))
    assert out.columns[-3:] == ["wins", "losses", "ties"]
    assert "qbrec" not in out.columns and "rk" not in out.columns and "awards" not in out.columns
    got = sorted((r.pfr_id, r.wins, r.losses, r.ties) for r in out.collect())
    assert got == [("BeeAl00", 9.0, 7.0, 0.0), ("z", 0.0, 0.0, 0.0)]


def test_clean_plays_types(spark):
    rows = [Row(season=2020, qb_dropback=1.0, passer_player_id="00-1", passer_player_name="A.Bee",
                qb_epa=float("nan"), cpoe=1.0, air_yards=2.0, was_pressure=True, time_to_throw=2.5),
            Row(season=2020, qb_dropback=1.0, passer_player_id="00-1", passer_player_name=None,
                qb_epa=1.0, cpoe=1.0, air_yards=2.0, was_pressure=None, time_to_throw=2.5),
            Row(season=2020, qb_dropback=None, passer_player_id="00-1", passer_player_name="A.Bee",
                qb_epa=1.0, cpoe=1.0, air_yards=2.0, was_pressure=False, time_to_throw=2.5)]
    out = C.clean_plays(spark.createDataFrame(rows)).collect()
    assert len(out) == 1 and out[0].qb_epa is None and out[0].was_pressure == 1.0


def test_passer_rollup_counts_rows_and_skips_nulls(spark):
    schema = ("season int, qb_dropback double, passer_player_id string, passer_player_name string, "
              "qb_epa double, cpoe double, air_yards double, was_pressure boolean, time_to_throw double, "
              "snap_ts long, play_id long")
    rows = [(2020, 1.0, "00-1", "Ab.Bee", 1.0, None, None, True, None, 3, 1),
            (2020, 1.0, "00-1", "A.Bee", None, None, None, False, None, 1, 2),
            (2020, 1.0, "00-1", "Z.Bee", 3.0, None, None, None, None, None, 3)]
    df = spark.createDataFrame(rows, schema)
    out = A.aggregate_plays(C.clean_plays(df, keep_order=True)).collect()[0]
    assert (out.qb_epa_mean, out.pressure_rate, out.n_dropbacks) == (2.0, 0.5, 3)
    assert out.passer_player_name == "A.Bee"
    assert A.having_min_sample(A.aggregate_plays(C.clean_plays(df, keep_order=True)), minimum=4).count() == 0

"""Small hand-built panels for tests (made up for the tests)."""

PANEL_SCHEMA = (
    "pfr_id string, player string, team string, season int, age double, g double, gs double, cmp double, "
    "att double, yds double, td double, `int` double, cmp_pct double, any_per_a double, rushing_yds double, "
    "rushing_td double, fmb double, passer_player_id string, qb_epa_mean double, cpoe_mean double, "
    "air_yards_mean double, pressure_rate double, time_to_throw_mean double, n_dropbacks bigint"
)


def panel_row(pfr_id, season, age=27.0, gs=10.0, fmb=1.0, epa=0.1, yds=3000.0, n=400, team="AAA"):
    full = epa is not None
    return (pfr_id, pfr_id.upper(), team, season, age, 12.0, gs, 200.0, 300.0, yds, 20.0, 8.0, 65.0, 6.5,
            100.0, 1.0, fmb, "00-1" if full else None, epa, 1.0 if full else None, 7.0 if full else None,
            0.3 if full else None, 2.5 if full else None, n if full else None)


def panel(spark, rows):
    return spark.createDataFrame(rows, PANEL_SCHEMA)

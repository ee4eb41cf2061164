"""The panel built from yearly raw files equals the panel built from the same lines as tables."""

import csv
import os

import duckdb

from compare import compare
from panelwright.plans.panel import build_panel
from panelwright.sources.season_files import yearly_inputs
from panelwright.sources.tables import season_tables

# Raw header text of each stat file, in table column order (a second "Yds" for sack
# yards, the id column named "Player-additional" or "-9999").
RAW = {
    "pass_seasons": ["Rk", "Player", "Age", "Team", "Pos", "G", "GS", "QBrec", "Cmp", "Att", "Cmp%", "Yds",
                     "TD", "TD%", "Int", "Int%", "Lng", "Y/A", "Rate", "Sk", "Yds", "ANY/A", "Awards",
                     "Player-additional"],
    "adv_pass_seasons": ["Rk", "Player", "Age", "Team", "Pos", "G", "GS", "Cmp", "Att", "Yds", "IAY", "OnTgt",
                         "OnTgt%", "Bad%", "Prss%", "Scrm", "Yds/Scr", "Plays", "Awards", "-9999"],
    "rush_seasons": ["Rk", "Player", "Age", "Team", "Pos", "G", "GS", "Att", "Yds", "TD", "1D", "Succ%", "Lng",
                     "Y/A", "Y/G", "A/G", "Fmb", "Awards", "-9999"],
}
YEARS = (2019, 2020)


def _write_files(src: str, out: str) -> None:
    con = duckdb.connect()
    for table, header in RAW.items():
        cols = [c for c in con.sql(f"SELECT * FROM '{src}/{table}.parquet' LIMIT 0").columns if c != "season"]
        for year in YEARS:
            rows = con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM '{src}/{table}.parquet' "
                           f"WHERE season = {year}").fetchall()
            with open(f"{out}/{table}_{year}.csv", "w", newline="") as f:
                w = csv.writer(f)
                w.writerow(header)
                w.writerows([["" if v is None else v for v in r] for r in rows])
        assert len(cols) == len(header)
    for year in YEARS:
        con.execute(f"COPY (SELECT * FROM '{src}/plays.parquet' WHERE season = {year}) "
                    f"TO '{out}/pbp_{year}.parquet' (FORMAT parquet)")


def test_panel_from_yearly_files(spark, sf001, scratch):
    _write_files(sf001, scratch)
    files = yearly_inputs(spark, os.path.join(scratch, "pass_seasons_{year}.csv"),
                          os.path.join(scratch, "adv_pass_seasons_{year}.csv"),
                          os.path.join(scratch, "rush_seasons_{year}.csv"),
                          os.path.join(scratch, "pbp_{year}.parquet"), YEARS)
    from_files = build_panel(files)
    from_tables = build_panel(season_tables(spark, sf001, *YEARS))
    assert from_files.columns == from_tables.columns
    assert from_tables.count() > 0
    diff = compare([tuple(r) for r in from_files.collect()], from_files.columns,
                   [tuple(r) for r in from_tables.collect()], from_tables.columns)
    assert diff is None, diff


def test_play_files_of_differing_years_align_by_name(spark, scratch):
    from panelwright.sources.season_files import scan_play_files

    # Made-up plays: the second year has a new column and wider numbers.
    spark.sql("select 2020 season, 1 qb_dropback, 7 air_yards").write.parquet(f"{scratch}/2020")
    spark.sql("select true was_pressure, 2021 season, 6.5D air_yards, 1D qb_dropback").write.parquet(f"{scratch}/2021")
    got = scan_play_files(spark, scratch + "/{year}", [2020, 2021]).orderBy("season")
    assert [(r.season, r.air_yards, r.was_pressure) for r in got.collect()] == [(2020, 7.0, None), (2021, 6.5, True)]

"""Yearly raw files load exactly, whatever their values and columns hold. All rows are made up for the tests."""

import csv

import pytest
from pyspark.errors import AnalysisException

from panelwright.operators.aggregate import aggregate_plays
from panelwright.operators.clean import clean_plays
from panelwright.sources import season_files as SF

VALUES = ['a, "b"', "x\ny", " lead", "trail ", "tab\t", "back\\slash", '"', "x\r\ny", "c\rd", "é", "#5", "'", "a\\\"b"]


def test_values_load_exactly(spark, scratch):
    for end in ("\n", "\r\n"):
        name = f"{scratch}/{len(end)}"
        with open(f"{name}_2019.csv", "w", newline="") as f:
            w = csv.writer(f, lineterminator=end)
            w.writerow(["Player", "Yds", "Awards", "Yds"])
            w.writerows([[v, "1", v, "z"] for v in VALUES] + [["Player", "Yds", "Awards", "Yds"], ["n", "N/A", "", "z"]])
        with open(f"{name}_2020.csv", "w", newline="") as f:
            f.write("Awards,Player,Yds,Yds\n,p,1,2\n")
        got = SF.scan_season_csv(spark, name + "_{year}.csv", [2019, 2020]).select("season", "player", "yds", "awards", "sack_yds_lost")
        want = [(2019, v, "1", v, "z") for v in VALUES] + [(2019, "n", None, None, "z"), (2020, "p", "1", None, "2")]
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
        with pytest.raises(AnalysisException):
            SF.scan_season_csv(spark, name + "_{year}.csv", [2019, 2021])


def test_csv_round_trip_keeps_texts_and_types(spark, scratch):
    rows = [(i, v, float(i) / 3, i % 2 == 0) for i, v in enumerate([*VALUES, "", None, "null"])]
    rows += [(None, "z", float("inf"), None), (99, "z", None, None)]
    df = spark.createDataFrame(rows, "season int, player string, yds double, flag boolean")
    SF.write_csv(df.orderBy("season"), f"{scratch}/out")
    back = SF.read_panel_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect())) and back.schema == df.schema


def test_play_files_take_the_wanted_types(spark, scratch):
    spark.sql("select 2020 season, 1D qb_dropback, cast(3 as decimal(5,1)) week, 'a' posteam").write.parquet(f"{scratch}/2020")
    spark.sql("select 'b' posteam, true was_pressure, 4 week, 1D qb_dropback, 2021 season union all "
              "select 'c', true, 4, null, 2021").write.parquet(f"{scratch}/2021")
    schema = "season INT, week INT, posteam STRING, qb_dropback DOUBLE, was_pressure BOOLEAN, time_to_throw DOUBLE"
    got = SF.scan_play_files(spark, scratch + "/{year}", [2021, 2020], schema=schema)
    assert [f"{n} {t}".upper() for n, t in got.dtypes] == [c.upper() for c in schema.split(", ")]
    assert sorted(map(tuple, got.collect())) == [(2020, 3, "a", 1.0, None, None), (2021, 4, "b", 1.0, True, None)]
    with pytest.raises(AnalysisException):
        SF.scan_play_files(spark, scratch + "/{year}", [2020, 2022])


PLAY = ("season int, qb_dropback double, passer_player_id string, passer_player_name string, qb_epa double, cpoe double, "
        "air_yards double, was_pressure boolean, time_to_throw double")


def test_first_name_follows_the_files(spark, scratch):
    """Without play times, a passer goes by the name on the first row of the earliest file."""
    def plays(names):
        return spark.createDataFrame([(2020, 1.0, "00-1", n, 1.0, None, None, None, None) for n in names], PLAY)

    plays([f"Z{i}.Bee" for i in range(50, 0, -1)]).coalesce(1).write.parquet(f"{scratch}/p 2020")
    plays(["A.Bee"] * 80).repartition(3).write.parquet(f"{scratch}/p 2021")
    for years in ([2020, 2021], [2021, 2020]):
        files = SF.scan_play_files(spark, scratch + "/p {year}", years, keep_position=True)
        row = aggregate_plays(clean_plays(files, keep_order=True)).collect()
        assert [(r.passer_player_name, r.n_dropbacks) for r in row] == [("Z50.Bee", 130)]


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz", "date", "int"])
def test_first_name_follows_any_time(spark, kind):
    day = "cast({} as int)" if kind == "int" else "cast(date_add(date'1969-12-20', {}) as " + kind + ")"
    rows = " union all ".join(f"select '{n}.Bee' passer_player_name, {day.format(d)} snap_ts, {p} play_id"
                              for n, d, p in (("A", 9, 1), ("B", 3, 2), ("C", 3, 1), ("D", 30, 0)))
    plays = spark.sql(f"select *, 2020 season, 1D qb_dropback, '00-1' passer_player_id, 1D qb_epa, 1D cpoe, 1D air_yards, "
                      f"true was_pressure, 1D time_to_throw from ({rows})")
    assert aggregate_plays(clean_plays(plays, keep_order=True)).head().passer_player_name == "C.Bee"

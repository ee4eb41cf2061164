import math

from pyspark.sql import functions as F

from panelwright.functions import capped_ratio, name_key, numeral, ratio_with_infinity, record_part

NAME_CASES = [
    ("Joe Flacco", "j.flacco"), ("J.Flacco", "j.flacco"), ("Ty.Taylor", "t.taylor"),
    ("Aa.Rodgers", "a.rodgers"), ("Sam Reed III", "s.reed"), ("Omar Bell Jr.", "o.bell"),
    ("A.J. Marsh", "a.marsh"), ("A.J.Marsh", "a.j.marsh"), ("Gil Moss II", "g.moss"),
    ("G.Moss II", "g.moss ii"), ("Henry V", "henry v"), ("  Solo  ", "solo"), ("", ""),
    (None, None), (".Smith", None), (". Smith", None), ("\tJOE   FLACCO\t", "j.flacco"),
    ("José Núñez Sr.", "j.núñez"), ("Jr.", "j."), ("Jr. II", "jr. ii"),
]


def test_name_keys(spark):
    df = spark.createDataFrame([(n,) for n, _ in NAME_CASES], "n string")
    got = {r.n: r.k for r in df.select("n", name_key("n").alias("k")).collect()}
    for name, want in NAME_CASES:
        assert got[name] == want, name


NUMERAL_CASES = [
    ("7.0", 7.0), ("1e3", 1000.0), (" 7 ", 7.0), ("\t-5\t", -5.0), ("+2.5", 2.5), (".5", 0.5),
    ("12.5%", None), ("1,234", None), ("1d", None), ("2f", None), ("42T", None), ("N/A", None),
    ("NaN", None), ("inf", None), ("", None), (None, None), ("1e999", None), ("--1", None),
]


def test_numeral_rule(spark):
    df = spark.createDataFrame([(s,) for s, _ in NUMERAL_CASES], "s string")
    got = [r.v for r in df.select(numeral("s").alias("v")).collect()]
    assert got == [v for _, v in NUMERAL_CASES]


def test_record_parts(spark):
    df = spark.createDataFrame([("9-7-1",), ("9-7",), (None,), ("",), ("x-3-y",)], "r string")
    got = [tuple(r) for r in df.select(*[record_part("r", i).alias(f"p{i}") for i in range(3)]).collect()]
    assert got == [(9, 7, 1), (9, 7, 0), (0, 0, 0), (0, 0, 0), (0, 3, 0)]


def test_ratio_with_infinity(spark):
    df = spark.createDataFrame([(2.0, 0.0), (0.0, 0.0), (-1.0, 0.0), (3.0, 2.0), (None, 1.0), (1.0, None)],
                               "n double, d double")
    got = [r.v for r in df.select(ratio_with_infinity(F.col("n"), F.col("d")).alias("v")).collect()]
    assert got[0] == math.inf and got[1] is None and got[2] == -math.inf
    assert got[3] == 1.5 and got[4] is None and got[5] is None


def test_capped_ratio_keeps_null(spark):
    df = spark.createDataFrame([(300,), (700,), (None,)], "n long")
    got = [r.v for r in df.select(capped_ratio(F.col("n"), 600.0).alias("v")).collect()]
    assert got == [0.5, 1.0, None]

import math

from panelwright.operators import audit as V


def test_shuffle_keeps_each_column_multiset(spark):
    df = spark.range(500).selectExpr("id", "id % 37 AS a", "CAST(id * 2 AS DOUBLE) AS b")
    out = V.shuffle_columns(df, ["a", "b"], seed=3, bucket_rows=60)
    for c in ("a", "b"):
        assert sorted(r[0] for r in out.select(c).collect()) == sorted(r[0] for r in df.select(c).collect())
    moved = out.join(df.withColumnRenamed("a", "a0").withColumnRenamed("b", "b0"), "id").where("a != a0").count()
    assert moved > 400

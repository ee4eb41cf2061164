"""The panel kept current from landing files equals the panel built at once."""

from compare import compare
from panelwright.plans.panel import build_panel
from panelwright.sources import versioned
from panelwright.sources.tables import season_tables
from panelwright.streaming import panel as R


def test_order_and_restarts_do_not_matter(spark, sf001, scratch):
    inputs = season_tables(spark, sf001, 2019, 2020)
    tables = dict(zip(R.SOURCES, (inputs.passing, inputs.advanced, inputs.rushing, inputs.plays)))
    schemas = {name: rows.schema for name, rows in tables.items()}

    def run():
        files = R.panel_file_stream(spark, {n: f"{scratch}/{n}" for n in tables}, schemas, files_per_batch=2)
        R.stream_panel_refresh(files, f"{scratch}/panel", f"{scratch}/landed", f"{scratch}/checkpoint").awaitTermination()
        return versioned.read(spark, f"{scratch}/panel")

    for name, rows in tables.items():  # plays of the first season arrive last
        late = rows.where("season = 2019 and week > 9") if name == "plays" else rows.where("season = 2020")
        rows.exceptAll(late).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
    run()
    for name, rows in tables.items():
        late = rows.where("season = 2019 and week > 9") if name == "plays" else rows.where("season = 2020")
        late.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
    got, want = run(), build_panel(inputs)
    diff = compare([tuple(r) for r in got.collect()], got.columns, [tuple(r) for r in want.collect()], want.columns)
    assert diff is None, diff
    # a batch that runs again leaves the landed rows as they are
    plays = spark.read.schema(schemas["plays"]).parquet(f"{scratch}/plays").limit(5)
    held = versioned.read(spark, f"{scratch}/landed/plays").count()
    again = plays.selectExpr("struct(*) AS plays", *[f"CAST(NULL AS {schemas[n].simpleString()}) AS {n}" for n in tables if n != "plays"])
    for _ in range(2):
        R.land(again, 99, f"{scratch}/landed")
    assert versioned.read(spark, f"{scratch}/landed/plays").count() == held + 5

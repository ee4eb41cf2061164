"""Keep the player-season panel current while yearly files land.

All four sources run as one streaming query, so one checkpoint knows which files have been taken in.
Each batch first lands its rows in versioned tables, one partition for each season and batch, then
works out the seasons it touched from all rows landed so far and replaces only these in the
panel. Both steps give the same result when a stopped batch runs again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelwright.config import FIRST_SEASON, LAST_SEASON, PLAYS
from panelwright.plans.panel import accepted_seasons, build_panel
from panelwright.session import checkpoint as stored
from panelwright.sources import versioned
from panelwright.sources.tables import SeasonInputs

#: The panel's inputs, by their names in ``SeasonInputs``, and the tables they come from.
SOURCES = {"passing": "pass_seasons", "advanced": "adv_pass_seasons", "rushing": "rush_seasons", "plays": "plays"}
PLAY_COLUMNS = (PLAYS.period_col, PLAYS.flag_col, PLAYS.entity_col, PLAYS.name_col, *PLAYS.values, *PLAYS.order_cols)


def panel_file_stream(spark: SparkSession, folders: Mapping[str, str], schemas: Mapping[str, StructType],
                      files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in the folder of each source, as one stream with a column for each source."""
    streams = []
    for name in SOURCES:
        rows = spark.readStream.schema(schemas[name]).option("maxFilesPerTrigger", files_per_batch).parquet(folders[name])
        columns = [c for c in PLAY_COLUMNS if c in rows.columns] if name == "plays" else rows.columns
        streams.append(rows.select(F.struct(*columns).alias(name)))
    out = streams[0]
    for more in streams[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out


def land(batch: DataFrame, batch_id: int, landing_root: str) -> set[int]:
    """Add a batch's rows to the landed tables, in place of those of an earlier attempt; returns its seasons."""
    touched = set()
    for name in SOURCES:
        rows = batch.where(F.col(name).isNotNull()).select(f"{name}.*", F.lit(batch_id).alias("batch"))
        root = f"{landing_root}/{name}"
        versioned.commit(batch.sparkSession, rows, root, ["season", "batch"], replace=[])
        landed = versioned.read(batch.sparkSession, root).where(F.col("batch") == batch_id)
        touched |= {r[0] for r in landed.select("season").distinct().collect()}
    return {s for s in touched if s is not None and FIRST_SEASON <= s <= LAST_SEASON}


def stream_panel_refresh(files: DataFrame, table_root: str, landing_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the panel at ``table_root`` equal to the panel of all files so far; ``files`` is from ``panel_file_stream``.

    Seasons without new rows keep their data. Each refresh is committed whole. The findings of each refreshed
    season are saved beside the table and logged, but even fatal ones don't stop the job.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seasons = sorted(land(batch, batch_id, landing_root))
        inputs = SeasonInputs(*[versioned.read(spark, f"{landing_root}/{name}").drop("batch") for name in SOURCES])
        fresh = stored(build_panel(inputs.only(seasons)))
        accepted_seasons(fresh, table_root, seasons)
        versioned.commit(spark, fresh, table_root, "season", replace=seasons)

    writer = files.writeStream.outputMode("append").foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()

"""Structured Streaming jobs that keep play-derived tables current as plays arrive.

* :func:`stream_passer_season_stats` and :func:`stream_passer_week_stats` keep running
  aggregates in the query's checkpointed state store. The keys are passer seasons (or
  passer weeks), a set bounded by the league rather than by the number of plays, so no
  watermark is needed and a play arriving late, however late, still updates its own
  season or week. Each micro-batch emits the complete result, which ``foreachBatch``
  commits atomically to a versioned table; replaying a batch after a restart commits
  the same rows again.
* :func:`stream_latest_play_versions` upserts each micro-batch into the keyed play table
  (:func:`panelwright.operators.plays.upsert_latest_versions`), touching only the
  seasons in the batch. The merge keeps the latest ``loaded_at`` per play, so replaying
  a batch changes nothing.

Restarting a stopped query with the same checkpoint location resumes from the last
committed offsets without losing or double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelwright.config import PLAYS, PlaySpec
from panelwright.operators.aggregate import having_min_sample, join_names, passer_week_stats, sum_by_name
from panelwright.operators.clean import clean_plays
from panelwright.operators.plays import upsert_latest_versions
from panelwright.sources import versioned


#: Micro-batches in which a stream takes the files that wait for it when it starts, at most.
BACKLOG_BATCHES = 8


def play_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, at most ``files_per_batch`` files per micro-batch.

    By default the files now in ``folder`` make at most ``BACKLOG_BATCHES`` micro-batches. Each one
    starts several jobs and rewrites the weeks or seasons it touches, however few rows it brings, so
    with batches of a fixed size the time to catch up would grow with the square of the backlog.
    """
    if files_per_batch is None:
        waiting = len(spark.read.schema(schema).parquet(folder).inputFiles())
        files_per_batch = max(1, -(-waiting // BACKLOG_BATCHES))
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _commit_whole(table_root: str, partition_col: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.commit(batch.sparkSession, batch, table_root, partition_col)
    return write


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def stream_passer_season_stats(plays: DataFrame, table_root: str, checkpoint: str,
                               spec: PlaySpec = PLAYS, available_now: bool = True) -> StreamingQuery:
    """Keep the qualified passer-season table at ``table_root`` current from a play stream."""
    def write(batch: DataFrame, batch_id: int) -> None:
        qualified = having_min_sample(join_names(batch, spec), "n_dropbacks", spec.min_events)
        versioned.commit(batch.sparkSession, qualified, table_root, spec.period_col)

    # The state holds one small row for each spelling of a passer's name; each batch joins them.
    sums = sum_by_name(clean_plays(plays, spec, keep_order=True), spec)
    writer = sums.writeStream.outputMode("complete").foreachBatch(write)
    return _run(writer, checkpoint, available_now)


def stream_passer_week_stats(plays: DataFrame, table_root: str, checkpoint: str,
                             spec: PlaySpec = PLAYS, available_now: bool = True) -> StreamingQuery:
    """Keep the passer-week table at ``table_root`` current from a play stream; a late play
    updates the week named by its own season and week columns."""
    agg = passer_week_stats(plays, spec)
    writer = agg.writeStream.outputMode("complete").foreachBatch(_commit_whole(table_root, "season"))
    return _run(writer, checkpoint, available_now)


def stream_latest_play_versions(plays: DataFrame, table_root: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Upsert every micro-batch of plays into the keyed play table at ``table_root``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_latest_versions(batch.sparkSession, batch, table_root)

    writer = plays.writeStream.outputMode("append").foreachBatch(upsert)
    return _run(writer, checkpoint, available_now)

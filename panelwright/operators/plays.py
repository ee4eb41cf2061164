"""Play-level bookkeeping: current versions of re-issued plays, repeats and late arrivals.

A play is identified by ``(game_id, play_id)``. Re-issued versions carry a later
``loaded_at``; exact repeats are whole-row copies. Keys are nearly unique, so grouping
by them spreads evenly across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.sources import versioned

PLAY_KEY = ("game_id", "play_id")


def _q(name: str) -> str:
    return f"`{name}`"


def latest_play_versions(plays: DataFrame, key: Sequence[str] = PLAY_KEY,
                         version_col: str = "loaded_at") -> DataFrame:
    """One row per play: the row with the latest ``loaded_at``, all columns as given.

    A hash aggregate of ``max(struct(loaded_at, other columns...))``: the latest load
    wins, and rows tied on it are decided by their other columns in order (a value beats
    a null), so the choice is deterministic. Map-side partial aggregation keeps one
    candidate per key and task, and no sort is needed. Merging a later batch into this
    result gives the same as running over all rows together.
    """
    cols = plays.columns
    others = [c for c in cols if c not in key and c != version_col]
    best = F.max(F.struct(F.col(_q(version_col)), *[F.col(_q(c)) for c in others]))
    return (plays.groupBy(*key).agg(best.alias("__row"))
                 .select(*[F.col(k) if k in key else F.col(f"__row.`{k}`").alias(k) for k in cols]))


def upsert_latest_versions(spark: SparkSession, batch: DataFrame, table_root: str,
                           partition_cols: Sequence[str] = ("season", "week"),
                           key: Sequence[str] = PLAY_KEY, version_col: str = "loaded_at") -> int:
    """Merge a batch of plays into the keyed play table at ``table_root``.

    The table is partitioned by season and week, which a play keeps across re-issues (both
    are part of its game id). Only the partitions the batch touches are read, merged and
    replaced, so a batch of new plays rewrites a few weeks, not a season. The list of
    touched partitions is bounded by the schedule. The new partitions are committed
    atomically: a stop leaves the table as before, and a rerun of the same batch yields
    the same table. Returns the commit number.
    """
    cols = list(partition_cols)
    touched = [tuple(r) for r in batch.select(*cols).distinct().collect()]
    if not touched:
        return 0
    if versioned.exists(spark, table_root):
        current = versioned.read(spark, table_root, touched)
        merged = latest_play_versions(current.unionByName(batch.select(*current.columns)), key, version_col)
    else:
        merged = latest_play_versions(batch, key, version_col)
    return versioned.commit(spark, merged, table_root, cols, replace=touched)


def duplicate_plays_report(plays: DataFrame, key: Sequence[str] = PLAY_KEY) -> DataFrame:
    """Plays on two or more rows: row and distinct-version counts, load span, EPA change.

    Keys with repeats are found first from a key-only aggregate; only their rows are then
    compared column by column, so the full rows of unique plays are never shuffled when
    the key set is small enough to broadcast (AQE decides from its measured size).
    """
    counts = plays.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
    rows = plays.join(counts.select(*key), list(key), "left_semi")
    whole = F.struct(*[F.col(_q(c)) for c in plays.columns])
    epa = F.nanvl(F.col("qb_epa"), F.lit(None))
    stats = rows.groupBy(*key).agg(
        F.count_distinct(whole).alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.coalesce(F.max(epa) > F.min(epa), F.lit(False)).alias("epa_changed"),
    )
    return counts.join(stats, list(key)).select(
        *key, "n_rows", "n_versions", "first_loaded_at", "last_loaded_at", "epa_changed")


def late_plays_report(plays: DataFrame) -> DataFrame:
    """Per (season, file year): rows, rows filed in another year, and the longest load delay."""
    delay = (F.unix_micros("loaded_at") - F.unix_micros("snap_ts")) / F.lit(86400.0 * 1e6)
    return plays.groupBy("season", "file_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("file_year") != F.col("season")).alias("n_other_file"),
        F.max(delay).alias("max_delay_days"),
    )

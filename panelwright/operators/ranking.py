"""Rankings of qualified passers within a season.

The ranked rows are passer-season aggregates, so one season's partition holds one row
per qualified passer, a bound set by the league, not by the number of plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_passers_by_epa(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best passers per season by mean EPA (ties by id). Spark plans the
    ``row_number <= k`` filter as a per-partition group limit before the final window."""
    s = stats.where(F.col("qb_epa_mean").isNotNull())
    w = Window.partitionBy("season").orderBy(F.col("qb_epa_mean").desc(), F.col("passer_player_id").asc())
    return (s.withColumn("epa_rank", F.row_number().over(w)).where(F.col("epa_rank") <= k)
             .select("season", "epa_rank", "passer_player_id", "passer_player_name",
                     "qb_epa_mean", "n_dropbacks"))


def epa_percentile_rank(stats: DataFrame) -> DataFrame:
    """Percentile rank of each passer's mean EPA within the season: (rank - 1) / (n - 1)."""
    s = stats.where(F.col("qb_epa_mean").isNotNull())
    w = Window.partitionBy("season").orderBy(F.col("qb_epa_mean").asc())
    return s.select("season", "passer_player_id", "qb_epa_mean",
                    F.percent_rank().over(w).alias("pct_rank"))

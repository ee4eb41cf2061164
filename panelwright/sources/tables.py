"""Read the raw tables of a data folder by name.

A data folder holds one Parquet dataset per table (``<root>/<name>.parquet``):
``pass_seasons``, ``adv_pass_seasons`` and ``rush_seasons`` hold the lines of the
yearly stat files as text with an integer ``season``, and ``plays`` holds play-by-play
events. Scans are lazy, so filters and projections applied later reach the Parquet
reader (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import FIRST_SEASON, LAST_SEASON


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SeasonInputs:
    """The four raw inputs of the quarterback panel."""

    passing: DataFrame
    advanced: DataFrame
    rushing: DataFrame
    plays: DataFrame

    def seasons(self, first: int, last: int) -> "SeasonInputs":
        """Restrict every input to seasons ``first..last``; the filter reaches the scans."""
        def keep(df: DataFrame) -> DataFrame:
            return df.where(F.col("season").between(first, last))
        return SeasonInputs(keep(self.passing), keep(self.advanced), keep(self.rushing), keep(self.plays))

    def only(self, seasons: list[int]) -> "SeasonInputs":
        """Restrict every input to the listed seasons."""
        def keep(df: DataFrame) -> DataFrame:
            return df.where(F.col("season").isin(list(seasons)))
        return SeasonInputs(keep(self.passing), keep(self.advanced), keep(self.rushing), keep(self.plays))


def season_tables(spark: SparkSession, root: str,
                  first: int = FIRST_SEASON, last: int = LAST_SEASON) -> SeasonInputs:
    """The four raw inputs of a data folder, restricted to seasons ``first..last``."""
    return SeasonInputs(
        read_table(spark, root, "pass_seasons"),
        read_table(spark, root, "adv_pass_seasons"),
        read_table(spark, root, "rush_seasons"),
        read_table(spark, root, "plays"),
    ).seasons(first, last)

"""Descriptive reports over the panel and the raw season lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators.clean import drop_repeated_headers
from panelwright.operators.features import tie_break_columns
from panelwright.operators.history import entity_window


def aging_curve(panel: DataFrame) -> DataFrame:
    """Rows and mean yards, touchdowns and EPA per age over rows with a known age."""
    return panel.where(F.col("age").isNotNull()).groupBy("age").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("yds").alias("mean_yds"),
        F.avg("td").alias("mean_td"),
        F.avg("qb_epa_mean").alias("mean_qb_epa_mean"),
    )


def season_over_season_change(panel: DataFrame, stats: Sequence[str] = ("yds", "td", "qb_epa_mean"),
                              entity: str = "pfr_id") -> DataFrame:
    """Change of each stat from the entity's previous panel row (skipped seasons allowed)."""
    df = panel.where(F.col(entity).isNotNull())
    w = entity_window(entity, "season", tie_break_columns(panel.columns))
    out = df.select(
        "season", entity, F.lag("season").over(w).alias("prev_season"),
        *[(F.col(s) - F.lag(s).over(w)).alias(f"delta_{s}") for s in stats],
    )
    return out.where(F.col("prev_season").isNotNull())


def player_career_totals(panel: DataFrame, entity: str = "pfr_id",
                         sums: Sequence[str] = ("att", "yds", "td", "int")) -> DataFrame:
    """Seasons, span and summed passing totals per player."""
    return panel.where(F.col(entity).isNotNull()).groupBy(entity).agg(
        F.count_distinct("season").alias("n_seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        *[F.sum(F.col(f"`{s}`")).alias(s) for s in sums],
    )


def source_coverage(spark: SparkSession, first: int, last: int, passing: DataFrame,
                    advanced: DataFrame, rushing: DataFrame, passers: DataFrame,
                    panel: DataFrame) -> DataFrame:
    """Per season ``first..last``: rows of each cleaned source, of the panel, and linked rows.

    The sources are tagged and unioned into one aggregate; the season spine comes from the
    requested range, so a season without rows reports zeros.
    """
    def tagged(df: DataFrame, tag: str, linked: bool = False) -> DataFrame:
        cols = [F.col("season").cast("int").alias("season"), F.lit(tag).alias("src")]
        cols.append((F.col("passer_player_id").isNotNull() if linked else F.lit(False)).alias("linked"))
        return df.select(*cols)

    union = (tagged(passing, "passing").unionByName(tagged(advanced, "advanced"))
             .unionByName(tagged(rushing, "rushing")).unionByName(tagged(passers, "passers"))
             .unionByName(tagged(panel, "panel", linked=True)))
    counts = union.groupBy("season").agg(
        *[F.count_if(F.col("src") == s).alias(f"n_{s}") for s in ("passing", "advanced", "rushing", "passers", "panel")],
        F.count_if((F.col("src") == "panel") & F.col("linked")).alias("n_linked"),
    )
    spine = spark.range(first, last + 1).select(F.col("id").cast("int").alias("season"))
    cols = ["n_passing", "n_advanced", "n_rushing", "n_passers", "n_panel", "n_linked"]
    return spine.join(counts, "season", "left").select(
        "season", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def traded_player_seasons(lines: DataFrame, markers: Sequence[str] = ("2TM", "3TM")) -> DataFrame:
    """Player seasons with a multi-team total line: the marker, the teams and their line count."""
    df = drop_repeated_headers(lines).where(F.col("pfr_id").isNotNull())
    is_marker = F.col("team").isin(list(markers))
    team_line = F.col("team").isNotNull() & ~is_marker
    return (df.groupBy("season", "pfr_id").agg(
                F.max(F.when(is_marker, F.col("team"))).alias("marker"),
                F.array_sort(F.collect_set(F.when(team_line, F.col("team")))).alias("teams"),
                F.count_if(team_line).alias("n_team_rows"))
              .where(F.col("marker").isNotNull()))

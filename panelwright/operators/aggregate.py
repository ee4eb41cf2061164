"""Roll play-by-play events up to passer, team and week grains.

All roll-ups are hash aggregates, partial on the map side, so a passer who holds a large
share of all plays costs a few partial rows per map task, not one task holding all those plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.config import PLAYS, PlaySpec
from panelwright.operators.clean import clean_plays, dropbacks


def _whole_number(df: DataFrame, name: str) -> str:
    """SQL for a column's order as a whole number; a column that is missing puts all rows level."""
    kind = dict(df.dtypes).get(name)
    if kind is None:
        return "0"
    if kind in ("timestamp", "timestamp_ntz", "date"):
        return f"unix_micros(CAST({name} AS TIMESTAMP))" if kind == "timestamp" else (
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', CAST({name} AS TIMESTAMP_NTZ))")
    return f"CAST({name} AS BIGINT)"


def _play_order(df: DataFrame, spec: PlaySpec) -> Column:
    """A play's place as one number: its place in the files if known, else its time, then its play number; nulls last.

    A number has a fixed width, so its minimum can be kept in a hash aggregate; a struct cannot.
    The factor is wider than the range of play numbers.
    """
    if spec.file_position_col in df.columns:
        return F.col(spec.file_position_col).cast("decimal(38,0)")
    time, number = (_whole_number(df, c) for c in spec.order_cols)
    return F.expr(f"CAST(coalesce({time}, 4000000000000000000) * 20000000000000000000BD "
                  f"+ coalesce({number}, 9223372036854775807) AS DECIMAL(38,0))")


def sum_by_name(clean: DataFrame, spec: PlaySpec = PLAYS) -> DataFrame:
    """Sums and counts over cleaned dropbacks for each passer season and spelling of the name."""
    return clean.groupBy(spec.period_col, spec.entity_col, spec.name_col).agg(
        F.min(_play_order(clean, spec)).alias("__first"),
        F.count(F.lit(1)).alias("__rows"),
        *[f(v).alias(f"__{f.__name__}_{v}") for v in spec.values for f in (F.sum, F.count)],
    )


def join_names(spelled: DataFrame, spec: PlaySpec = PLAYS) -> DataFrame:
    """One row per (season, passer) from ``sum_by_name``, under the name on the earliest play."""
    return spelled.groupBy(spec.period_col, spec.entity_col).agg(
        F.min_by(F.col(spec.name_col), F.struct("__first", spec.name_col)).alias(spec.name_col),
        *[F.try_divide(F.sum(f"__sum_{v}"), F.sum(f"__count_{v}")).alias(
            spec.rate_name if v == spec.rate_flag else f"{v}_mean") for v in spec.values],
        F.sum("__rows").alias("n_dropbacks"),
    )


def aggregate_plays(clean: DataFrame, spec: PlaySpec = PLAYS) -> DataFrame:
    """One row per (season, passer) over cleaned dropbacks (with ordering columns).

    ``n_dropbacks`` counts rows, including rows whose metrics are null; the means skip
    nulls. The name is taken from the group's earliest row. A passer has few spellings of
    the name, so the plays are summed by name first, and a small second step picks one.
    """
    return join_names(sum_by_name(clean, spec), spec)


def having_min_sample(df: DataFrame, col: str = "n_dropbacks", minimum: int = 50) -> DataFrame:
    """Keep groups whose sample size reaches ``minimum``."""
    return df.where(F.col(col) >= minimum)


def passer_season_stats(plays: DataFrame, spec: PlaySpec = PLAYS) -> DataFrame:
    """Qualified passer seasons: dropback roll-up with at least ``spec.min_events`` rows."""
    agg = aggregate_plays(clean_plays(plays, spec, keep_order=True), spec)
    return having_min_sample(agg, "n_dropbacks", spec.min_events)


def passer_week_stats(plays: DataFrame, spec: PlaySpec = PLAYS) -> DataFrame:
    """Dropback volume, mean EPA, mean CPOE and pressure rate per (season, week, passer)."""
    d = dropbacks(plays, spec)
    return d.groupBy(F.col("season").cast("int").alias("season"),
                     F.col("week").cast("int").alias("week"), spec.entity_col).agg(
        F.count(F.lit(1)).alias("n_dropbacks"),
        F.avg(F.nanvl(F.col("qb_epa"), F.lit(None))).alias("qb_epa_mean"),
        F.avg(F.nanvl(F.col("cpoe"), F.lit(None))).alias("cpoe_mean"),
        F.avg(F.col(spec.rate_flag).cast("double")).alias("pressure_rate"),
    )


def team_season_passing(plays: DataFrame, spec: PlaySpec = PLAYS) -> DataFrame:
    """Per (season, offense): dropbacks, distinct passers, mean EPA and mean air yards.

    The distinct count is planned as a two-level aggregate (first by team and passer,
    then by team), so no task sees all plays of a team.
    """
    d = dropbacks(plays, spec).where(F.col("posteam").isNotNull())
    return d.groupBy(F.col("season").cast("int").alias("season"), "posteam").agg(
        F.count(F.lit(1)).alias("n_dropbacks"),
        F.count_distinct(spec.entity_col).alias("n_passers"),
        F.avg(F.nanvl(F.col("qb_epa"), F.lit(None))).alias("qb_epa_mean"),
        F.avg(F.nanvl(F.col("air_yards"), F.lit(None))).alias("air_yards_mean"),
    )


def pressure_splits(plays: DataFrame, spec: PlaySpec = PLAYS) -> DataFrame:
    """Per passer season: dropbacks and mean EPA under pressure and without it."""
    d = dropbacks(plays, spec).where(F.col(spec.rate_flag).isNotNull())
    p = F.col(spec.rate_flag)
    epa = F.nanvl(F.col("qb_epa"), F.lit(None))
    return d.groupBy(F.col("season").cast("int").alias("season"), spec.entity_col).agg(
        F.count_if(p).alias("n_pressured"),
        F.count_if(~p).alias("n_clean"),
        F.avg(F.when(p, epa)).alias("epa_pressured"),
        F.avg(F.when(~p, epa)).alias("epa_clean"),
    )


def approx_air_yards_quantiles(plays: DataFrame, spec: PlaySpec = PLAYS,
                               fractions: tuple[float, ...] = (0.1, 0.5, 0.9),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate air-yards percentiles per qualified passer season.

    Computed in the same roll-up as the passer stats (one pass over the plays); the
    sketch's rank error is at most ``1 / accuracy`` of the group size.
    """
    clean = clean_plays(plays, spec)
    q = F.percentile_approx("air_yards", list(fractions), accuracy)
    agg = clean.groupBy(spec.period_col, spec.entity_col).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count("air_yards").alias("n_values"),
        q.alias("__q"),
    )
    names = [f"p{round(f * 100)}" for f in fractions]
    return agg.where(F.col("__rows") >= spec.min_events).select(
        spec.period_col, spec.entity_col, "n_values",
        *[F.get(F.col("__q"), i).alias(n) for i, n in enumerate(names)],
    )


def approx_distinct_passers(plays: DataFrame, spec: PlaySpec = PLAYS, rsd: float = 0.01) -> DataFrame:
    """Exact dropbacks and a HyperLogLog++ estimate of distinct passers per (season, team)."""
    d = dropbacks(plays, spec).where(F.col("posteam").isNotNull())
    return d.groupBy(F.col("season").cast("int").alias("season"), "posteam").agg(
        F.count(F.lit(1)).alias("n_dropbacks"),
        F.approx_count_distinct(spec.entity_col, rsd).alias("approx_passers"),
    )

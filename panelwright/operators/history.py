"""Per-entity history over observed periods: targets, lagged means, trends and volatility.

Frames count rows, not periods, and exclude the current row: the ``n``-row frame is
``rowsBetween(-n, -1)`` over the entity's rows ordered by period. A skipped period does
not shrink a frame. Every column here uses the same partitioning and ordering, so
Spark evaluates all of them in one Window operator after a single exchange and sort.
Entities are hashed across partitions; each entity's series is short (one row per
period), so no window partition grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def entity_window(entity: str = "pfr_id", period: str = "season",
                  tie_break: Sequence[str] = ()) -> WindowSpec:
    """Rows of one entity in period order; ``tie_break`` orders rows of the same period."""
    return Window.partitionBy(entity).orderBy(*[F.col(c).asc_nulls_first() for c in [period, *tie_break]])


def lagged_frame(w: WindowSpec, n: int) -> WindowSpec:
    """The previous ``n`` rows, excluding the current one."""
    return w.rowsBetween(-n, -1)


def lagged_mean(stat: str, w: WindowSpec, n: int) -> Column:
    """Mean of the non-null values among the previous ``n`` rows; null when none."""
    return F.avg(F.col(stat)).over(lagged_frame(w, n))


def lagged_std(stat: str, w: WindowSpec, n: int) -> Column:
    """Sample standard deviation of the non-null values among the previous ``n`` rows;
    null with fewer than two values."""
    return F.stddev_samp(F.col(stat)).over(lagged_frame(w, n))


def lagged_slope(stat: str, w: WindowSpec, n: int) -> Column:
    """Least-squares slope of the previous ``n`` values against their positions 1..n.

    Null unless all ``n`` previous rows exist and hold a value. For equally spaced
    positions the slope is a fixed linear combination of the values,
    ``sum((i - mean_i) * y_i) / sum((i - mean_i)^2)``, so it is computed from ``lag``s
    and stays inside generated code; arithmetic on a null lag gives null.
    """
    centre = (n + 1) / 2.0
    denom = sum((i - centre) ** 2 for i in range(1, n + 1))
    expr = None
    for i in range(1, n + 1):
        weight = (i - centre) / denom
        # Position i of the frame is the row (n - i + 1) steps back.
        term = F.lag(F.col(stat), n - i + 1).over(w) * F.lit(weight)
        expr = term if expr is None else expr + term
    return expr


def experience(w: WindowSpec) -> Column:
    """1-based position of the row among its entity's rows."""
    return F.row_number().over(w)


def next_period_targets(df: DataFrame, stats: Sequence[str], w: WindowSpec, period: str = "season",
                        max_gap: int = 2, prefix: str = "target_", keep_gap: bool = False) -> DataFrame:
    """Attach the entity's next observed row's values as targets.

    ``valid_target`` is a gap of 1..``max_gap`` periods (false on the last row);
    ``gap_is_2`` flags a gap of exactly 2; targets are null unless valid.
    """
    nxt = F.lead(F.col(period)).over(w)
    gap = nxt - F.col(period)
    valid = F.coalesce(gap.between(1, max_gap), F.lit(False))
    cols: dict[str, Column] = {}
    if keep_gap:
        cols["next_season"] = nxt
        cols["gap"] = gap
    cols["valid_target"] = valid
    cols["gap_is_2"] = F.coalesce((gap == 2).cast("int"), F.lit(0))
    for s in stats:
        cols[f"{prefix}{s}"] = F.when(valid, F.lead(F.col(s)).over(w))
    return df.withColumns(cols)


def drop_single_period(df: DataFrame, entity: str) -> DataFrame:
    """Keep entities that have two or more rows, counted in a window so that ``df`` is read once."""
    return (df.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(entity)))
              .where("__n > 1").drop("__n"))


def warmup_zero(df: DataFrame, cols: Sequence[str], exp_col: str = "experience") -> DataFrame:
    """On each entity's second row, set the listed trend and volatility columns to 0."""
    return df.withColumns({
        c: F.when(F.col(exp_col) == 2, F.lit(0.0)).otherwise(F.col(c)) for c in cols
    })


def warmup_short_window(df: DataFrame, pairs: Sequence[tuple[str, str]],
                        exp_col: str = "experience") -> DataFrame:
    """On each entity's third row, replace each 3-row column with its 2-row partner."""
    return df.withColumns({
        long: F.when(F.col(exp_col) == 3, F.col(short)).otherwise(F.col(long)) for long, short in pairs
    })


def history_features(df: DataFrame, stat: str, entity: str, period: str = "season",
                     windows: Sequence[int] = (2, 3), tie_break: Sequence[str] = ()) -> DataFrame:
    """Lagged mean, trend and volatility of one stat with the warm-up rules applied.

    On an entity's second row trends and volatilities become 0; on the third row the
    3-row values take the 2-row ones. First rows keep nulls.
    """
    w = entity_window(entity, period, tie_break)
    cols: dict[str, Column] = {"experience": experience(w)}
    for n in windows:
        cols[f"rolling_{n}yr"] = lagged_mean(stat, w, n)
    for n in windows:
        cols[f"trend_{n}yr"] = lagged_slope(stat, w, n)
    for n in windows:
        cols[f"std_{n}yr"] = lagged_std(stat, w, n)
    out = df.withColumns(cols)
    out = warmup_zero(out, [f"trend_{n}yr" for n in windows] + [f"std_{n}yr" for n in windows])
    if 2 in windows and 3 in windows:
        out = warmup_short_window(out, [("trend_3yr", "trend_2yr"), ("std_3yr", "std_2yr")])
    return out


# SQL-text forms of the same window expressions, for wide tables: a feature table with
# a hundred window columns is then built in one ``selectExpr`` call.

def window_sql(entity: str, period: str = "season", tie_break: Sequence[str] = ()) -> str:
    """``PARTITION BY entity ORDER BY period, tie_break...`` as SQL text."""
    order = ", ".join(f"`{c}` ASC NULLS FIRST" for c in [period, *tie_break])
    return f"PARTITION BY `{entity}` ORDER BY {order}"


def lagged_mean_sql(stat: str, w: str, n: int) -> str:
    return f"avg(`{stat}`) OVER ({w} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"


def lagged_std_sql(stat: str, w: str, n: int) -> str:
    return f"stddev_samp(`{stat}`) OVER ({w} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"


def lagged_slope_sql(stat: str, w: str, n: int) -> str:
    """Least-squares slope of the previous ``n`` values as a weighted sum of lags."""
    centre = (n + 1) / 2.0
    denom = sum((i - centre) ** 2 for i in range(1, n + 1))
    terms = [f"lag(`{stat}`, {n - i + 1}) OVER ({w}) * {((i - centre) / denom)!r}D"
             for i in range(1, n + 1)]
    return "(" + " + ".join(terms) + ")"


def keep_labelled_rows(df: DataFrame, col: str = "valid_target") -> DataFrame:
    """Keep rows with a valid target. Apply after every window: dropped rows still count as
    history for the rows that stay."""
    return df.where(F.col(col))


def sort_panel(df: DataFrame, keys: Sequence[str] = ("pfr_id", "season"), limit: int | None = None) -> DataFrame:
    """Order a table by ``keys`` (nulls last) for output, optionally keeping the first rows.

    Use only at the output: a global sort is a range-partitioned shuffle."""
    out = df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    return out.limit(limit) if limit is not None else out

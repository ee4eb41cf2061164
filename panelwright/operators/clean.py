"""Cleaning of raw season lines and play-by-play rows.

Each step is a ``DataFrame -> DataFrame`` function; the ``clean_*`` functions chain them
in a fixed order. Everything stays narrow except :func:`prefer_total_row`, whose window
needs one shuffle on the (entity, season) key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.config import ADVANCED_PASSING, PASSING, PLAYS, RUSHING, PlaySpec, SeasonTableSpec
from panelwright.functions.numerals import ident, nan_to_null, numeral_sql
from panelwright.functions.records import record_part_sql


def drop_repeated_headers(df: DataFrame, col: str = "player", header: str = "Player") -> DataFrame:
    """Drop repeated header lines (``col`` equal to its header text); a null ``col`` stays."""
    return df.where(~F.col(col).eqNullSafe(header))


def filter_category(df: DataFrame, col: str = "pos", value: str = "QB") -> DataFrame:
    """Keep rows whose ``col`` equals ``value`` exactly (case-sensitive; null drops)."""
    return df.where(F.col(col) == value)


def prefer_total_row(df: DataFrame, keys: Sequence[str] = ("pfr_id", "season"),
                     col: str = "team", markers: Sequence[str] = ("2TM",)) -> DataFrame:
    """Where a key group has a total row (``col`` in ``markers``), keep only its total rows.

    Groups without a total row keep every row; a null key counts as one value. The
    groups that have a total row are found by a key-only aggregate and joined back on
    null-safe keys, so a hot group (many copies of one line) can be split by adaptive
    execution's skew-join handling, which a window partition cannot. Idempotent.
    """
    is_total = F.coalesce(F.col(col).isin(list(markers)), F.lit(False))
    marked = df.withColumn("__total", is_total)
    totals = (marked.where("__total").select(*[F.col(k).alias(f"__k_{k}") for k in keys])
              .distinct().withColumn("__has_total", F.lit(True)))
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        cond = term if cond is None else cond & term
    return (marked.join(totals, cond, "left")
                  .where(F.col("__total") == F.coalesce(F.col("__has_total"), F.lit(False)))
                  .drop("__total", "__has_total", *[f"__k_{k}" for k in keys]))


def coerce_numeric(df: DataFrame, exclude: Iterable[str]) -> DataFrame:
    """Parse every column outside ``exclude`` with the numeral rule (junk becomes null)."""
    keep = set(exclude)
    return df.selectExpr(*[
        ident(c) if c in keep else f"{numeral_sql(ident(c))} AS {ident(c)}" for c in df.columns
    ])


def split_record(df: DataFrame, col: str = "qbrec",
                 names: Sequence[str] = ("wins", "losses", "ties"), sep: str = "-") -> DataFrame:
    """Add one number per part of a ``W-L-T`` record; missing or bad parts are 0."""
    return df.selectExpr("*", *[f"{record_part_sql(ident(col), i, sep)} AS {ident(n)}"
                                for i, n in enumerate(names)])


def fill_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Set nulls to 0 in the listed columns that exist."""
    present = [c for c in cols if c in df.columns]
    return df.fillna(0, subset=present) if present else df


def filter_min_volume(df: DataFrame, col: str, minimum: float) -> DataFrame:
    """Keep rows with ``col >= minimum``; a null ``col`` drops."""
    return df.where(F.col(col) >= minimum)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the listed columns, ignoring absent ones."""
    return df.drop(*[c for c in cols if c in df.columns])


def prefix_columns(df: DataFrame, mapping: Iterable[tuple[str, str]]) -> DataFrame:
    """Rename columns by ``(old, new)`` pairs, ignoring absent ones."""
    present = {o: n for o, n in mapping if o in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null (as ``IS NOT NULL`` filters, which reach the scan)."""
    return df.where(" AND ".join(f"{ident(c)} IS NOT NULL" for c in cols))


def clean_season_table(df: DataFrame, spec: SeasonTableSpec) -> DataFrame:
    """Clean raw season lines into typed rows of one category (for example quarterbacks).

    Header lines go, the category filter applies, total rows replace per-team rows of a
    traded player, the record splits into numbers, other columns parse as doubles, the
    volume threshold applies, and listed columns are dropped, zero-filled and renamed.
    Text columns pass unchanged; repeated lines stay repeated.
    """
    out = df.where(~F.col("player").eqNullSafe("Player") & (F.col(spec.category_col) == spec.category))
    out = prefer_total_row(out, (spec.entity_col, "season"), spec.team_col, spec.total_markers)
    columns = out.columns
    record = spec.record_col if spec.record_col in columns else None
    record_cols = list(spec.record_parts) if record else []
    text = [c for c in spec.text_cols if c in columns]
    numeric = [c for c in columns
               if c not in text and c != "season" and c != record and c not in spec.drop_cols]
    rename = dict(spec.rename)

    def parsed(c: str) -> str:
        v = numeral_sql(ident(c))
        v = f"coalesce({v}, 0D)" if c in spec.zero_fill else v
        return f"{v} AS {ident(rename.get(c, c))}"

    # Parsing, zero-filling and renaming in one projection; the volume filter on the
    # parsed value is pushed below it by the optimizer.
    out = out.selectExpr(
        "CAST(season AS INT) AS season",
        *[ident(c) for c in text],
        *[parsed(c) for c in numeric],
        *[f"{record_part_sql(ident(record), i)} AS {ident(n)}" for i, n in enumerate(record_cols)],
    )
    return filter_min_volume(out, rename.get(spec.volume_col, spec.volume_col), spec.min_volume)


def clean_passing(df: DataFrame, spec: SeasonTableSpec = PASSING) -> DataFrame:
    """Raw passing lines to typed quarterback season rows with wins, losses and ties."""
    return clean_season_table(df, spec)


def clean_advanced_passing(df: DataFrame, spec: SeasonTableSpec = ADVANCED_PASSING) -> DataFrame:
    """Raw advanced passing lines to typed quarterback rows; no scrambles gives 0 yards per scramble."""
    return clean_season_table(df, spec)


def clean_rushing(df: DataFrame, spec: SeasonTableSpec = RUSHING) -> DataFrame:
    """Raw rushing lines to quarterback rows with ``rushing_``-prefixed stats."""
    return clean_season_table(df, spec)


def parse_pass_numbers(df: DataFrame, text_cols: Sequence[str] = ("player", "team", "pos", "pfr_id"),
                       skip: Sequence[str] = ("qbrec", "awards")) -> DataFrame:
    """Raw passing lines of every position with their numeric text parsed strictly to doubles."""
    out = drop_repeated_headers(df)
    numeric = [c for c in out.columns if c not in text_cols and c not in skip and c != "season"]
    return out.selectExpr(
        "CAST(season AS INT) AS season",
        *[ident(c) for c in text_cols],
        *[f"{numeral_sql(ident(c))} AS {ident(c)}" for c in numeric],
    )


def dropbacks(plays: DataFrame, spec: PlaySpec = PLAYS) -> DataFrame:
    """Rows flagged as dropbacks (flag equal to 1) with a known passer id and name."""
    return drop_null_keys(plays.where(F.col(spec.flag_col) == 1), (spec.entity_col, spec.name_col))


def clean_plays(plays: DataFrame, spec: PlaySpec = PLAYS, keep_order: bool = False) -> DataFrame:
    """Dropbacks with typed metrics: NaN read as null and the pressure flag as 1.0/0.0/null.

    ``keep_order`` also keeps the columns that order a group's rows in time, which the
    passer roll-up uses to pick the name on the earliest play.
    """
    out = dropbacks(plays, spec)
    cols = [
        F.col(spec.period_col).cast("int").alias(spec.period_col),
        F.col(spec.entity_col),
        F.col(spec.name_col),
        *[(F.col(v).cast("double") if v == spec.rate_flag else nan_to_null(F.col(v).cast("double"))).alias(v)
          for v in spec.values],
    ]
    if keep_order:
        cols += [F.col(c) for c in (spec.file_position_col, *spec.order_cols) if c in plays.columns]
    return out.select(*cols)

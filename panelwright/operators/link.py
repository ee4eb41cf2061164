"""Link season tables to each other by id and to play-by-play passers by name.

The season tables share ``pfr_id``; the plays carry another id, so passers are linked
through a name key within a season (:func:`panelwright.functions.name_key`). All joins
are equi-joins that include ``season``. The passer side is an aggregate (one row per
passer season), so its size is bounded by passers times seasons; the planner and AQE
pick broadcast or sort-merge from measured sizes, and no hint is forced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.config import NAME_SUFFIXES
from panelwright.functions.names import name_key

# Columns dropped after the merge: duplicates of passing stats carried by the other
# season tables, and advanced columns the panel does not keep.
MERGE_DROP = (
    "age_advanced", "g_advanced", "gs_advanced", "cmp_advanced", "att_advanced", "yds_advanced",
    "ontgt", "ontgt_pct", "plays",
    "age_rushing", "g_rushing", "gs_rushing",
)

# The play-by-play columns the merge carries onto the panel.
PASSER_COLS = ("passer_player_id", "qb_epa_mean", "cpoe_mean", "air_yards_mean",
               "pressure_rate", "time_to_throw_mean", "n_dropbacks")


def _q(name: str) -> str:
    return f"`{name}`"


def with_name_key(df: DataFrame, col: str, out: str = "name_key",
                  suffixes: Sequence[str] = NAME_SUFFIXES) -> DataFrame:
    """Add the linkage key of a name column."""
    return df.withColumn(out, name_key(col, suffixes))


def name_keys(*named: tuple[DataFrame, str]) -> DataFrame:
    """Each distinct non-null name across ``(table, column)`` pairs, with its key."""
    names = None
    for df, col in named:
        part = df.select(F.col(col).alias("name")).where(F.col("name").isNotNull())
        names = part if names is None else names.unionByName(part)
    return names.distinct().select("name", name_key("name").alias("name_key"))


def left_join_suffixed(left: DataFrame, right: DataFrame, on: Sequence[str], suffix: str,
                       drop_right: Sequence[str] = ("player", "team", "pos")) -> DataFrame:
    """Left join on ``on`` with null keys matching each other; right columns that collide
    with left ones get ``suffix``. A left row repeats once per matching right row."""
    right = right.drop(*[c for c in drop_right if c in right.columns])
    rename = {c: f"{c}{suffix}" for c in right.columns if c in left.columns and c not in on}
    right = right.withColumnsRenamed(rename)
    keyed = right.select(*[F.col(k).alias(f"__r_{k}") for k in on],
                         *[F.col(_q(c)) for c in right.columns if c not in on])
    cond = None
    for k in on:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(keyed, cond, "left")
    return joined.drop(*[f"__r_{k}" for k in on])


def link_by_name(left: DataFrame, passers: DataFrame, left_name: str = "player",
                 right_name: str = "passer_player_name") -> DataFrame:
    """Left join season rows to passer seasons on season and equal name keys.

    Null keys match nothing. A key shared by two passers repeats the left row; two left
    rows sharing a key both receive the passer. Keeps ``name_key`` and the passer name.
    """
    l = with_name_key(left, left_name)
    r = with_name_key(passers, right_name)
    return l.join(r, ["season", "name_key"], "left")


def link_table(clean_passing: DataFrame, passers: DataFrame) -> DataFrame:
    """The linkage view: season rows with the passer each one linked to."""
    return link_by_name(clean_passing, passers).select(
        "season", "pfr_id", "player", "team", "name_key",
        "passer_player_id", "passer_player_name", "n_dropbacks",
    )


def join_season_tables(passing: DataFrame, advanced: DataFrame, rushing: DataFrame) -> DataFrame:
    """Passing rows with advanced and rushing columns, zero-filled rushing stats and fumbles."""
    out = left_join_suffixed(passing, advanced, ("season", "pfr_id"), "_advanced")
    out = left_join_suffixed(out, rushing, ("season", "pfr_id"), "_rushing")
    out = out.fillna(0, subset=[c for c in out.columns if c.startswith("rushing_") or c == "fmb"])
    return out.drop(*[c for c in MERGE_DROP if c in out.columns])


def merge_sources(passing: DataFrame, advanced: DataFrame, rushing: DataFrame,
                  passers: DataFrame) -> DataFrame:
    """One wide row per passing row: season tables by id, then passer stats by name key."""
    seasons = left_join_suffixed(passing, advanced, ("season", "pfr_id"), "_advanced")
    seasons = left_join_suffixed(seasons, rushing, ("season", "pfr_id"), "_rushing")
    linked = link_by_name(seasons, passers.select("season", "passer_player_name", *PASSER_COLS))
    linked = linked.fillna(
        0, subset=[c for c in linked.columns if c.startswith("rushing_") or c == "fmb"])
    drop = [*MERGE_DROP, "passer_player_name", "name_key"]
    return linked.drop(*[c for c in drop if c in linked.columns])


def name_key_collisions(passing: DataFrame, passers: DataFrame) -> DataFrame:
    """Season name keys shared by two or more passers or two or more season-table ids."""
    p = (with_name_key(passers, "passer_player_name").where(F.col("name_key").isNotNull())
         .groupBy("season", "name_key").agg(F.count_distinct("passer_player_id").alias("n_passers")))
    s = (with_name_key(passing, "player").where(F.col("name_key").isNotNull())
         .groupBy("season", "name_key").agg(F.count_distinct("pfr_id").alias("n_players")))
    both = p.join(s, ["season", "name_key"], "full")
    return (both.select("season", "name_key",
                        F.coalesce("n_passers", F.lit(0)).cast("long").alias("n_passers"),
                        F.coalesce("n_players", F.lit(0)).cast("long").alias("n_players"))
                .where((F.col("n_passers") >= 2) | (F.col("n_players") >= 2)))


def unmatched_names_report(passing: DataFrame, passers: DataFrame) -> DataFrame:
    """Season rows without a passer of the same season and key, and passers without a row."""
    s = with_name_key(passing, "player")
    p = with_name_key(passers, "passer_player_name")
    keys = ["season", "name_key"]
    s_left = s.join(p.select(*keys).where(F.col("name_key").isNotNull()).distinct(), keys, "left_anti")
    p_left = p.join(s.select(*keys).where(F.col("name_key").isNotNull()).distinct(), keys, "left_anti")
    return s_left.select(
        F.lit("season_row").alias("side"), "season", F.col("pfr_id").alias("id"),
        F.col("player").alias("name"), "name_key",
    ).unionByName(p_left.select(
        F.lit("passer").alias("side"), "season", F.col("passer_player_id").alias("id"),
        F.col("passer_player_name").alias("name"), "name_key",
    ))

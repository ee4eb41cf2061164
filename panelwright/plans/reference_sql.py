"""Reference SQL (DuckDB dialect) stating what each job returns; the tests compare the jobs
with it. The raw tables are visible as views named after them (``pass_seasons``,
``adv_pass_seasons``, ``rush_seasons``, ``plays``).

The statements are written independently of the Spark plans: slopes come from
``regr_slope`` over row numbers rather than weighted lags, correlations from DuckDB's own
regression aggregates, and per-column audits from ``UNION ALL`` branches. Shared steps are
named blocks; a query's SQL is its body preceded by the blocks it reads, as CTEs.
"""

from __future__ import annotations

import re

from panelwright.config import FEATURES, FIRST_SEASON, LAST_SEASON, NAME_SUFFIXES
from panelwright.functions.numerals import NUMERAL_PATTERN


def q(name: str) -> str:
    return '"' + name + '"'


def num(expr: str) -> str:
    """The numeral rule: trimmed text that is a plain decimal numeral, else null."""
    t = f"regexp_replace(CAST({expr} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"
    v = f"CASE WHEN regexp_full_match({t}, '{NUMERAL_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"(CASE WHEN NOT isinf({v}) THEN {v} END)"


def nonan(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


def key(expr: str) -> str:
    """The initial-dot-surname linkage key of a name."""
    t = f"lower(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'))"
    tokens = f"string_split_regex({t}, '\\s+')"
    suffixes = "[" + ", ".join(f"'{s}'" for s in NAME_SUFFIXES) + "]"
    keep = (f"list_max(list_transform(range(1, len({tokens}) + 1), lambda i: "
            f"CASE WHEN list_contains({suffixes}, trim({tokens}[i], '.')) THEN 0 ELSE i END))")
    initial = f"substr(trim({tokens}[1], '.'), 1, 1)"
    last = f"trim({tokens}[greatest({keep}, 1)], '.')"
    dot = f"strpos({t}, '.')"
    return (f"(CASE WHEN {expr} IS NULL THEN NULL "
            f"WHEN {dot} > 0 AND strpos({t}, ' ') = 0 THEN "
            f"CASE WHEN {dot} > 1 THEN substr({t}, 1, 1) || '.' || substr({t}, {dot} + 1) END "
            f"WHEN {keep} >= 2 THEN CASE WHEN {initial} <> '' THEN {initial} || '.' || {last} END "
            f"ELSE {t} END)")


def _total_rows(table: str) -> str:
    """Rows kept after the total-row rule: a (pfr_id, season) group with a '2TM' row keeps
    only its '2TM' rows."""
    return (f"SELECT * FROM (SELECT *, bool_or(coalesce(team = '2TM', false)) "
            f"OVER (PARTITION BY pfr_id, season) AS __has_total FROM {table} "
            f"WHERE player IS DISTINCT FROM 'Player' AND pos = 'QB') "
            f"WHERE coalesce(team = '2TM', false) = __has_total")


PASSING_NUMERIC = ("age", "g", "gs", "cmp", "att", "cmp_pct", "yds", "td", "td_pct", "int", "int_pct",
                   "lng", "y_per_a", "rate", "sk", "sack_yds_lost", "any_per_a")
ADVANCED_NUMERIC = ("age", "g", "gs", "cmp", "att", "yds", "iay", "ontgt", "ontgt_pct", "bad_pct",
                    "prss_pct", "scrm", "yds_per_scr", "plays")
RUSHING_STATS = ("att", "yds", "td", "first_downs", "succ_pct", "lng", "y_per_a", "y_per_g", "a_per_g")
PASSER_STATS = ("passer_player_id", "qb_epa_mean", "cpoe_mean", "air_yards_mean", "pressure_rate",
                "time_to_throw_mean", "n_dropbacks")
TEXT = ("player", "team", "pos", "pfr_id")

# Panel columns with their types, in order.
PANEL_COLUMNS = (
    [("season", "INT")] + [(c, "STRING") for c in TEXT] + [(c, "DOUBLE") for c in PASSING_NUMERIC]
    + [(c, "DOUBLE") for c in ("wins", "losses", "ties", "iay", "bad_pct", "prss_pct", "scrm", "yds_per_scr")]
    + [(f"rushing_{c}", "DOUBLE") for c in RUSHING_STATS] + [("fmb", "DOUBLE"), ("passer_player_id", "STRING")]
    + [(c, "DOUBLE") for c in PASSER_STATS[1:-1]] + [("n_dropbacks", "BIGINT")]
)


def _rec(i: int) -> str:
    return f"coalesce({num(f'string_split(qbrec, {chr(39)}-{chr(39)})[{i}]')}, 0)"


BLOCKS: dict[str, str] = {}

BLOCKS["clean_passing"] = (
    "SELECT CAST(season AS INTEGER) AS season, player, team, pos, pfr_id, "
    + ", ".join(f"{num(q(c))} AS {q(c)}" for c in PASSING_NUMERIC)
    + f", {_rec(1)} AS wins, {_rec(2)} AS losses, {_rec(3)} AS ties "
    + f"FROM ({_total_rows('pass_seasons')}) WHERE {num('att')} >= 50"
)

BLOCKS["clean_advanced_passing"] = (
    "SELECT CAST(season AS INTEGER) AS season, player, team, pos, pfr_id, "
    + ", ".join((f"coalesce({num(q(c))}, 0) AS {q(c)}" if c == "yds_per_scr" else f"{num(q(c))} AS {q(c)}")
                for c in ADVANCED_NUMERIC)
    + f" FROM ({_total_rows('adv_pass_seasons')}) WHERE {num('att')} >= 50"
)

BLOCKS["clean_rushing"] = (
    "SELECT CAST(season AS INTEGER) AS season, player, team, pos, pfr_id, "
    + ", ".join(f"{num(q(c))} AS {q(c)}" for c in ("age", "g", "gs"))
    + ", " + ", ".join(f"{num(q(c))} AS {q('rushing_' + c)}" for c in RUSHING_STATS)
    + f", {num('fmb')} AS fmb FROM ({_total_rows('rush_seasons')}) WHERE {num('att')} >= 25"
)

BLOCKS["clean_plays_ordered"] = (
    "SELECT CAST(season AS INTEGER) AS season, passer_player_id, passer_player_name, "
    f"{nonan('qb_epa')} AS qb_epa, {nonan('cpoe')} AS cpoe, {nonan('air_yards')} AS air_yards, "
    f"CAST(was_pressure AS DOUBLE) AS was_pressure, {nonan('time_to_throw')} AS time_to_throw, "
    "snap_ts, play_id FROM plays "
    "WHERE qb_dropback = 1 AND passer_player_id IS NOT NULL AND passer_player_name IS NOT NULL"
)

BLOCKS["passer_season_stats"] = (
    "SELECT season, passer_player_id, "
    "first(passer_player_name ORDER BY snap_ts ASC NULLS LAST, play_id ASC, passer_player_name ASC) "
    "AS passer_player_name, avg(qb_epa) AS qb_epa_mean, avg(cpoe) AS cpoe_mean, "
    "avg(air_yards) AS air_yards_mean, avg(was_pressure) AS pressure_rate, "
    "avg(time_to_throw) AS time_to_throw_mean, count(*) AS n_dropbacks "
    "FROM clean_plays_ordered GROUP BY season, passer_player_id HAVING count(*) >= 50"
)

_SEASON_JOIN = (
    "FROM clean_passing p "
    "LEFT JOIN clean_advanced_passing a ON a.season = p.season AND a.pfr_id IS NOT DISTINCT FROM p.pfr_id "
    "LEFT JOIN clean_rushing r ON r.season = p.season AND r.pfr_id IS NOT DISTINCT FROM p.pfr_id "
)
_SEASON_SELECT = (
    ", ".join(f"p.{q(c)}" for c in ("season", *TEXT, *PASSING_NUMERIC, "wins", "losses", "ties"))
    + ", " + ", ".join(f"a.{q(c)}" for c in ("iay", "bad_pct", "prss_pct", "scrm", "yds_per_scr"))
    + ", " + ", ".join(f"coalesce(r.{q('rushing_' + c)}, 0) AS {q('rushing_' + c)}" for c in RUSHING_STATS)
    + ", coalesce(r.fmb, 0) AS fmb"
)

BLOCKS["join_season_tables"] = f"SELECT {_SEASON_SELECT} {_SEASON_JOIN}"

BLOCKS["merge_sources"] = (
    f"SELECT {_SEASON_SELECT}, " + ", ".join(f"s.{c}" for c in PASSER_STATS) + f" {_SEASON_JOIN}"
    + f"LEFT JOIN (SELECT *, {key('passer_player_name')} AS name_key FROM passer_season_stats) s "
    + f"ON s.season = p.season AND s.name_key = {key('p.player')}"
)

BLOCKS["build_panel"] = f"SELECT * FROM merge_sources WHERE season BETWEEN {FIRST_SEASON} AND {LAST_SEASON}"


# ---------------------------------------------------------------- the feature table

def _names(spec=FEATURES):
    rolling = [f"rolling_{s}_{n}yr" for n in spec.windows for s in spec.rolling_stats]
    trend = [f"trend_{s}_{n}yr" for n in spec.windows for s in spec.rolling_stats]
    std = [f"{a}_std_{n}yr" for n in spec.windows for a, _ in spec.consistency_stats]
    return rolling, trend, std


def _feature_block(spec=FEATURES) -> str:
    panel = [c for c, _ in PANEL_COLUMNS]
    order = ", ".join(f"{q(c)} ASC NULLS FIRST" for c in ["season", "team"] + [
        c for c in panel if c not in ("pfr_id", "season", "team")])
    w = f"PARTITION BY pfr_id ORDER BY {order}"
    gap = f"(lead(season) OVER ({w}) - season)"
    valid = f"coalesce({gap} BETWEEN 1 AND {spec.max_gap}, false)"

    def frame(n: int) -> str:
        return f"({w} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"

    inner = [f"{valid} AS valid_target", f"coalesce(CAST({gap} = 2 AS INTEGER), 0) AS gap_is_2"]
    inner += [f"CASE WHEN {valid} THEN lead({q(t)}) OVER ({w}) END AS {q('target_' + t)}" for t in spec.targets]
    inner += ["CASE WHEN fmb IS NULL OR gs IS NULL THEN NULL WHEN gs <> 0 THEN fmb / gs "
              "WHEN fmb > 0 THEN CAST('inf' AS DOUBLE) WHEN fmb < 0 THEN CAST('-inf' AS DOUBLE) END AS fmb_per_g",
              f"g / {spec.games_per_season} AS g_pct"]
    for n in spec.windows:
        inner += [f"avg({q(s)}) OVER {frame(n)} AS {q(f'rolling_{s}_{n}yr')}" for s in spec.rolling_stats]
        inner += [f"CASE WHEN count({q(s)}) OVER {frame(n)} = {n} THEN regr_slope({q(s)}, __rn) OVER {frame(n)} END "
                  f"AS {q(f'trend_{s}_{n}yr')}" for s in spec.rolling_stats]
    inner += ["CAST(__rn AS INTEGER) AS experience", "CAST(__rn = 1 AS INTEGER) AS is_first_season",
              "CAST(age * age AS DOUBLE) AS age_squared", f"abs(age - {spec.prime_age}) AS peak_distance",
              f"CAST(coalesce(age <= {spec.young_age}, false) AS INTEGER) AS is_young",
              f"CAST(coalesce(age >= {spec.decline_age}, false) AS INTEGER) AS is_declining",
              f"CAST(CASE WHEN age < {spec.decline_age} THEN {spec.decline_age} - age ELSE 0 END AS DOUBLE) "
              "AS prime_years_remaining"]
    for n in spec.windows:
        inner += [f"stddev_samp({q(s)}) OVER {frame(n)} AS {q(f'{a}_std_{n}yr')}" for a, s in spec.consistency_stats]
    complete = " AND ".join(f"{c} IS NOT NULL" for c in spec.completeness_cols)
    inner += [f"CAST({complete} AS INTEGER) AS has_full_nflfastr",
              f"CASE WHEN CAST(n_dropbacks AS DOUBLE) / {spec.full_confidence_sample} > 1 THEN 1.0 "
              f"ELSE CAST(n_dropbacks AS DOUBLE) / {spec.full_confidence_sample} END AS dropback_confidence",
              "count(*) OVER (PARTITION BY pfr_id) AS __n"]
    rolling, trend, std = _names(spec)
    outer = []
    for c in [*(q(c) for c in panel), "valid_target", "gap_is_2",
              *(q("target_" + t) for t in spec.targets), "fmb_per_g", "g_pct"]:
        outer.append(c)
    pair = {f"trend_{s}_3yr": f"trend_{s}_2yr" for s in spec.rolling_stats}
    pair.update({f"{a}_std_3yr": f"{a}_std_2yr" for a, _ in spec.consistency_stats})

    def warm(c: str) -> str:
        expr = f"CASE WHEN experience = 2 THEN 0.0 "
        if c in pair:
            expr += f"WHEN experience = 3 THEN {q(pair[c])} "
        return expr + f"ELSE {q(c)} END AS {q(c)}"

    for n in spec.windows:
        outer += [q(f"rolling_{s}_{n}yr") for s in spec.rolling_stats]
        outer += [warm(f"trend_{s}_{n}yr") for s in spec.rolling_stats]
    outer += ["experience", "is_first_season", "age_squared", "peak_distance", "is_young", "is_declining",
              "prime_years_remaining"]
    outer += [warm(c) for c in std]
    outer += ["has_full_nflfastr", "dropback_confidence"]
    return (f"SELECT {', '.join(outer)} FROM (SELECT *, {', '.join(inner)} FROM "
            f"(SELECT *, row_number() OVER ({w}) AS __rn FROM build_panel WHERE pfr_id IS NOT NULL)) "
            f"WHERE __n > 1 AND valid_target")


BLOCKS["build_features"] = _feature_block()

FEATURE_ADDED = (
    ["valid_target", "gap_is_2"] + [f"target_{t}" for t in FEATURES.targets] + ["fmb_per_g", "g_pct"]
    + [c for n in FEATURES.windows for c in
       [f"rolling_{s}_{n}yr" for s in FEATURES.rolling_stats] + [f"trend_{s}_{n}yr" for s in FEATURES.rolling_stats]]
    + ["experience", "is_first_season", "age_squared", "peak_distance", "is_young", "is_declining",
       "prime_years_remaining"]
    + _names()[2] + ["has_full_nflfastr", "dropback_confidence"]
)
FEATURE_NUMERIC = [c for c, _ in PANEL_COLUMNS if _ != "STRING"] + [c for c in FEATURE_ADDED if c != "valid_target"]
FEATURES_FOR_CORR = [c for c in FEATURE_ADDED if not c.startswith("target_")]
TARGETS = [f"target_{t}" for t in FEATURES.targets]


def _fin(c: str) -> str:
    v = f"CAST({q(c)} AS DOUBLE)"
    return f"(CASE WHEN isinf({v}) THEN NULL ELSE {v} END)"


def _union(parts: list[str]) -> str:
    return " UNION ALL ".join(f"({p})" for p in parts)


# ------------------------------------------------------------------- query bodies

QUERY_BODIES: dict[str, str] = {}

QUERY_BODIES["clean_passing"] = "SELECT * FROM clean_passing"
QUERY_BODIES["clean_advanced_passing"] = "SELECT * FROM clean_advanced_passing"
QUERY_BODIES["clean_rushing"] = "SELECT * FROM clean_rushing"
QUERY_BODIES["clean_plays"] = (
    "SELECT season, passer_player_id, passer_player_name, qb_epa, cpoe, air_yards, was_pressure, "
    "time_to_throw FROM clean_plays_ordered")
QUERY_BODIES["passer_season_stats"] = "SELECT * FROM passer_season_stats"
QUERY_BODIES["join_season_tables"] = "SELECT * FROM join_season_tables"
QUERY_BODIES["merge_sources"] = "SELECT * FROM merge_sources"
QUERY_BODIES["build_panel"] = "SELECT * FROM build_panel"
QUERY_BODIES["refresh_panel_seasons"] = "SELECT * FROM build_panel"
QUERY_BODIES["stream_passer_season_stats"] = "SELECT * FROM passer_season_stats"

QUERY_BODIES["parse_pass_numbers"] = (
    "SELECT CAST(season AS INTEGER) AS season, player, team, pos, pfr_id, "
    + ", ".join(f"{num(q(c))} AS {q(c)}" for c in ("rk", *PASSING_NUMERIC))
    + " FROM pass_seasons WHERE player IS DISTINCT FROM 'Player'")

QUERY_BODIES["split_record"] = (
    f"SELECT CAST(season AS INTEGER) AS season, pfr_id, team, qbrec, {_rec(1)} AS wins, "
    f"{_rec(2)} AS losses, {_rec(3)} AS ties FROM pass_seasons WHERE player IS DISTINCT FROM 'Player'")

QUERY_BODIES["prefer_total_row"] = (
    "SELECT season, rk, player, age, team, pos, g, gs, att, yds, td, first_downs, succ_pct, lng, "
    "y_per_a, y_per_g, a_per_g, fmb, awards, pfr_id FROM (SELECT *, bool_or(coalesce(team = '2TM', false)) "
    "OVER (PARTITION BY pfr_id, season) AS h FROM rush_seasons WHERE player IS DISTINCT FROM 'Player') "
    "WHERE coalesce(team = '2TM', false) = h")

QUERY_BODIES["traded_player_seasons"] = (
    "SELECT season, pfr_id, max(team) FILTER (WHERE team IN ('2TM', '3TM')) AS marker, "
    "coalesce(list_sort(list_distinct(list(team) FILTER (WHERE team IS NOT NULL AND team NOT IN ('2TM', '3TM')))), []) AS teams, "
    "count(*) FILTER (WHERE team IS NOT NULL AND team NOT IN ('2TM', '3TM')) AS n_team_rows "
    "FROM pass_seasons WHERE player IS DISTINCT FROM 'Player' AND pfr_id IS NOT NULL "
    "GROUP BY season, pfr_id HAVING count(*) FILTER (WHERE team IN ('2TM', '3TM')) > 0")

QUERY_BODIES["age_curve"] = (
    "SELECT season, pfr_id, player, team, age, age * age AS age_squared, abs(age - 29) AS peak_distance, "
    "CAST(coalesce(age <= 25, false) AS INTEGER) AS is_young, CAST(coalesce(age >= 33, false) AS INTEGER) AS is_declining, "
    "CAST(CASE WHEN age < 33 THEN 33 - age ELSE 0 END AS DOUBLE) AS prime_years_remaining FROM clean_passing")

_DROPBACKS = ("FROM plays WHERE qb_dropback = 1 AND passer_player_id IS NOT NULL "
              "AND passer_player_name IS NOT NULL")

QUERY_BODIES["passer_week_stats"] = (
    f"SELECT CAST(season AS INTEGER) AS season, CAST(week AS INTEGER) AS week, passer_player_id, "
    f"count(*) AS n_dropbacks, avg({nonan('qb_epa')}) AS qb_epa_mean, avg({nonan('cpoe')}) AS cpoe_mean, "
    f"avg(CAST(was_pressure AS DOUBLE)) AS pressure_rate {_DROPBACKS} GROUP BY 1, 2, 3")
QUERY_BODIES["stream_passer_week_stats"] = QUERY_BODIES["passer_week_stats"]

QUERY_BODIES["team_season_passing"] = (
    f"SELECT CAST(season AS INTEGER) AS season, posteam, count(*) AS n_dropbacks, "
    f"count(DISTINCT passer_player_id) AS n_passers, avg({nonan('qb_epa')}) AS qb_epa_mean, "
    f"avg({nonan('air_yards')}) AS air_yards_mean {_DROPBACKS} AND posteam IS NOT NULL GROUP BY 1, 2")

QUERY_BODIES["pressure_splits"] = (
    f"SELECT CAST(season AS INTEGER) AS season, passer_player_id, "
    f"count(*) FILTER (WHERE was_pressure) AS n_pressured, count(*) FILTER (WHERE NOT was_pressure) AS n_clean, "
    f"avg({nonan('qb_epa')}) FILTER (WHERE was_pressure) AS epa_pressured, "
    f"avg({nonan('qb_epa')}) FILTER (WHERE NOT was_pressure) AS epa_clean "
    f"{_DROPBACKS} AND was_pressure IS NOT NULL GROUP BY 1, 2")

QUERY_BODIES["duplicate_plays_report"] = (
    "SELECT game_id, play_id, count(*) AS n_rows, count(DISTINCT plays) AS n_versions, "
    "min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, "
    f"count(DISTINCT {nonan('qb_epa')}) > 1 AS epa_changed FROM plays GROUP BY game_id, play_id "
    "HAVING count(*) >= 2")

QUERY_BODIES["late_plays_report"] = (
    "SELECT season, file_year, count(*) AS n_rows, count(*) FILTER (WHERE file_year <> season) AS n_other_file, "
    "max(epoch_us(loaded_at) - epoch_us(snap_ts)) / 86400000000.0 AS max_delay_days "
    "FROM plays GROUP BY season, file_year")

_PLAY_COLUMNS = ("play_id", "game_id", "season", "week", "file_year", "posteam", "defteam", "qtr", "down",
                 "play_type", "qb_dropback", "passer_player_id", "passer_player_name", "qb_epa", "cpoe",
                 "air_yards", "yards_gained", "was_pressure", "time_to_throw", "play_desc", "snap_ts", "loaded_at")
_LATEST_ORDER = ", ".join(["loaded_at DESC NULLS LAST"] + [
    f"{q(c)} DESC NULLS LAST" for c in _PLAY_COLUMNS if c not in ("game_id", "play_id", "loaded_at")])

QUERY_BODIES["latest_play_versions"] = (
    "SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, play_id "
    f"ORDER BY {_LATEST_ORDER}) AS __rn FROM plays) WHERE __rn = 1")
QUERY_BODIES["stream_latest_play_versions"] = QUERY_BODIES["latest_play_versions"]

QUERY_BODIES["top_passers_by_epa"] = (
    "SELECT season, CAST(epa_rank AS INTEGER) AS epa_rank, passer_player_id, passer_player_name, qb_epa_mean, "
    "n_dropbacks FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY qb_epa_mean DESC, "
    "passer_player_id ASC) AS epa_rank FROM passer_season_stats WHERE qb_epa_mean IS NOT NULL) "
    "WHERE epa_rank <= 10")

QUERY_BODIES["epa_percentile_rank"] = (
    "SELECT season, passer_player_id, qb_epa_mean, "
    "CASE WHEN count(*) OVER (PARTITION BY season) = 1 THEN 0.0 ELSE "
    "(rank() OVER (PARTITION BY season ORDER BY qb_epa_mean) - 1) * 1.0 / "
    "(count(*) OVER (PARTITION BY season) - 1) END AS pct_rank "
    "FROM passer_season_stats WHERE qb_epa_mean IS NOT NULL")

QUERY_BODIES["drop_single_season"] = (
    "SELECT * FROM passer_season_stats WHERE passer_player_id IN "
    "(SELECT passer_player_id FROM passer_season_stats GROUP BY 1 HAVING count(*) >= 2)")

_PW = "PARTITION BY passer_player_id ORDER BY season"

QUERY_BODIES["experience_index"] = (
    f"SELECT season, passer_player_id, CAST(row_number() OVER ({_PW}) AS INTEGER) AS experience, "
    f"CAST(row_number() OVER ({_PW}) = 1 AS INTEGER) AS is_first_season FROM passer_season_stats")

QUERY_BODIES["next_season_targets"] = (
    "SELECT season, passer_player_id, next_season, gap, valid_target, CAST(coalesce(gap = 2, false) AS INTEGER) AS gap_is_2, "
    "CASE WHEN valid_target THEN nq END AS target_qb_epa_mean, CASE WHEN valid_target THEN nn END AS target_n_dropbacks "
    "FROM (SELECT *, coalesce(gap BETWEEN 1 AND 2, false) AS valid_target FROM "
    f"(SELECT season, passer_player_id, lead(season) OVER ({_PW}) AS next_season, "
    f"lead(season) OVER ({_PW}) - season AS gap, lead(qb_epa_mean) OVER ({_PW}) AS nq, "
    f"lead(n_dropbacks) OVER ({_PW}) AS nn FROM passer_season_stats))")


def _pframe(n: int) -> str:
    return f"({_PW} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"


QUERY_BODIES["lagged_rolling_mean"] = (
    "SELECT season, passer_player_id, "
    + ", ".join(f"avg({s}) OVER {_pframe(n)} AS rolling_{s}_{n}yr"
                for s in ("qb_epa_mean", "n_dropbacks") for n in (2, 3))
    + " FROM passer_season_stats")

QUERY_BODIES["lagged_rolling_slope"] = (
    "SELECT season, passer_player_id, "
    + ", ".join(f"CASE WHEN count(qb_epa_mean) OVER {_pframe(n)} = {n} THEN regr_slope(qb_epa_mean, rn) "
                f"OVER {_pframe(n)} END AS trend_qb_epa_mean_{n}yr" for n in (2, 3))
    + f" FROM (SELECT *, row_number() OVER ({_PW}) AS rn FROM passer_season_stats)")

QUERY_BODIES["lagged_rolling_std"] = (
    "SELECT season, passer_player_id, "
    + ", ".join(f"stddev_samp(qb_epa_mean) OVER {_pframe(n)} AS epa_std_{n}yr" for n in (2, 3))
    + " FROM passer_season_stats")

QUERY_BODIES["history_features"] = (
    "SELECT season, passer_player_id, experience, rolling_2yr, rolling_3yr, "
    "CASE WHEN experience = 2 THEN 0.0 ELSE t2 END AS trend_2yr, "
    "CASE WHEN experience = 2 THEN 0.0 WHEN experience = 3 THEN t2 ELSE t3 END AS trend_3yr, "
    "CASE WHEN experience = 2 THEN 0.0 ELSE s2 END AS std_2yr, "
    "CASE WHEN experience = 2 THEN 0.0 WHEN experience = 3 THEN s2 ELSE s3 END AS std_3yr FROM ("
    "SELECT season, passer_player_id, CAST(rn AS INTEGER) AS experience, "
    + f"avg(qb_epa_mean) OVER {_pframe(2)} AS rolling_2yr, avg(qb_epa_mean) OVER {_pframe(3)} AS rolling_3yr, "
    + ", ".join(f"CASE WHEN count(qb_epa_mean) OVER {_pframe(n)} = {n} THEN regr_slope(qb_epa_mean, rn) "
                f"OVER {_pframe(n)} END AS t{n}" for n in (2, 3))
    + f", stddev_samp(qb_epa_mean) OVER {_pframe(2)} AS s2, stddev_samp(qb_epa_mean) OVER {_pframe(3)} AS s3 "
    + f"FROM (SELECT *, row_number() OVER ({_PW}) AS rn FROM passer_season_stats))")

QUERY_BODIES["name_keys"] = (
    f"SELECT name, {key('name')} AS name_key FROM (SELECT DISTINCT name FROM ("
    "SELECT player AS name FROM pass_seasons UNION ALL SELECT player FROM adv_pass_seasons "
    "UNION ALL SELECT player FROM rush_seasons UNION ALL SELECT passer_player_name FROM plays) "
    "WHERE name IS NOT NULL)")

QUERY_BODIES["link_by_name"] = (
    f"SELECT p.season, p.pfr_id, p.player, p.team, {key('p.player')} AS name_key, s.passer_player_id, "
    "s.passer_player_name, s.n_dropbacks FROM clean_passing p LEFT JOIN "
    f"(SELECT *, {key('passer_player_name')} AS k FROM passer_season_stats) s "
    f"ON s.season = p.season AND s.k = {key('p.player')}")

QUERY_BODIES["name_key_collisions"] = (
    "SELECT season, name_key, coalesce(n_passers, 0) AS n_passers, coalesce(n_players, 0) AS n_players FROM "
    f"(SELECT season, {key('passer_player_name')} AS name_key, count(DISTINCT passer_player_id) AS n_passers "
    "FROM passer_season_stats GROUP BY 1, 2) a FULL JOIN "
    f"(SELECT season, {key('player')} AS name_key, count(DISTINCT pfr_id) AS n_players FROM clean_passing "
    "GROUP BY 1, 2) b USING (season, name_key) WHERE name_key IS NOT NULL "
    "AND (coalesce(n_passers, 0) >= 2 OR coalesce(n_players, 0) >= 2)")

QUERY_BODIES["unmatched_names_report"] = (
    f"SELECT 'season_row' AS side, season, pfr_id AS id, player AS name, {key('player')} AS name_key "
    f"FROM clean_passing p WHERE NOT EXISTS (SELECT 1 FROM passer_season_stats s WHERE s.season = p.season "
    f"AND {key('s.passer_player_name')} = {key('p.player')}) UNION ALL "
    f"SELECT 'passer', season, passer_player_id, passer_player_name, {key('passer_player_name')} "
    f"FROM passer_season_stats s WHERE NOT EXISTS (SELECT 1 FROM clean_passing p WHERE p.season = s.season "
    f"AND {key('p.player')} = {key('s.passer_player_name')})")

QUERY_BODIES["source_coverage"] = (
    "SELECT CAST(y.season AS INTEGER) AS season, "
    + ", ".join(f"(SELECT count(*) FROM {t} x WHERE x.season = y.season) AS n_{n}" for t, n in
                (("clean_passing", "passing"), ("clean_advanced_passing", "advanced"),
                 ("clean_rushing", "rushing"), ("passer_season_stats", "passers"), ("build_panel", "panel")))
    + ", (SELECT count(*) FROM build_panel x WHERE x.season = y.season AND x.passer_player_id IS NOT NULL) AS n_linked "
    + f"FROM range({FIRST_SEASON}, {LAST_SEASON + 1}) y(season)")

QUERY_BODIES["season_coverage"] = (
    "SELECT season, false AS is_total, count(*) AS n_rows FROM build_panel GROUP BY season "
    "UNION ALL SELECT NULL, true, count(*) FROM build_panel")

QUERY_BODIES["audit_season_counts"] = (
    "SELECT season, count(*) AS n_rows, count(*) < 30 OR count(*) > 70 AS outside_band "
    "FROM build_panel GROUP BY season")

QUERY_BODIES["audit_duplicate_keys"] = (
    "SELECT season, player, pfr_id, team, n_rows FROM (SELECT *, count(*) OVER "
    "(PARTITION BY season, player) AS n_rows FROM build_panel) WHERE n_rows > 1")

QUERY_BODIES["audit_null_rates"] = "SELECT * FROM (" + _union([
    f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {q(c)} IS NULL) / count(*) AS null_pct "
    f"FROM build_panel" for c, _ in PANEL_COLUMNS]) + ") WHERE null_pct > 0"

_PCT = [c for c, t in PANEL_COLUMNS if "pct" in c and t != "STRING"]

QUERY_BODIES["audit_percent_range"] = _union([
    f"SELECT season, pfr_id, player, '{c}' AS column_name, {q(c)} AS value FROM build_panel "
    f"WHERE {q(c)} < 0 OR {q(c)} > 100" for c in _PCT])

QUERY_BODIES["audit_metric_range"] = (
    "SELECT season, pfr_id, player, qb_epa_mean FROM build_panel WHERE qb_epa_mean < -3 OR qb_epa_mean > 3")

QUERY_BODIES["audit_match_rate"] = (
    "SELECT count(*) AS n_rows, count(qb_epa_mean) AS n_matched, "
    "CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(qb_epa_mean)) / count(*) END AS unmatched_pct, "
    "coalesce(CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(qb_epa_mean)) / count(*) END > 10, false) AS warn "
    "FROM build_panel")

QUERY_BODIES["validate_panel"] = _union(
    ["SELECT 'total_rows' AS \"check\", '' AS subject, CAST(count(*) AS DOUBLE) AS value, false AS fatal FROM build_panel",
     "SELECT 'season_rows', CAST(season AS VARCHAR), count(*), false FROM build_panel GROUP BY season "
     "HAVING count(*) < 30 OR count(*) > 70",
     "SELECT 'duplicate_key', CAST(season AS VARCHAR) || '|' || player, count(*), true FROM build_panel "
     "GROUP BY season, player HAVING count(*) > 1"]
    + [f"SELECT 'null_rate', '{c}', 100.0 * count(*) FILTER (WHERE {q(c)} IS NULL) / count(*), false "
       f"FROM build_panel HAVING count(*) FILTER (WHERE {q(c)} IS NULL) > 0" for c, _ in PANEL_COLUMNS]
    + [f"SELECT 'percent_range', '{c}', count(*) FILTER (WHERE {q(c)} < 0 OR {q(c)} > 100), false "
       f"FROM build_panel HAVING count(*) FILTER (WHERE {q(c)} < 0 OR {q(c)} > 100) > 0" for c in _PCT]
    + ["SELECT 'epa_range', 'qb_epa_mean', count(*) FILTER (WHERE qb_epa_mean < -3 OR qb_epa_mean > 3), false "
       "FROM build_panel HAVING count(*) FILTER (WHERE qb_epa_mean < -3 OR qb_epa_mean > 3) > 0",
       "SELECT 'unmatched', '', CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(qb_epa_mean)) / count(*) END, "
       "false FROM build_panel"])

QUERY_BODIES["rate_features"] = (
    "SELECT season, pfr_id, player, fmb, gs, g, CASE WHEN fmb IS NULL OR gs IS NULL THEN NULL "
    "WHEN gs <> 0 THEN fmb / gs WHEN fmb > 0 THEN CAST('inf' AS DOUBLE) WHEN fmb < 0 THEN CAST('-inf' AS DOUBLE) END "
    "AS fmb_per_g, g / 17.0 AS g_pct FROM build_panel")

QUERY_BODIES["confidence_features"] = (
    "SELECT season, pfr_id, player, passer_player_id, n_dropbacks, CAST("
    + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES.completeness_cols)
    + " AS INTEGER) AS has_full_nflfastr, CASE WHEN n_dropbacks / 600.0 > 1 THEN 1.0 ELSE n_dropbacks / 600.0 END "
    "AS dropback_confidence FROM build_panel")

QUERY_BODIES["aging_curve"] = (
    "SELECT age, count(*) AS n_rows, avg(yds) AS mean_yds, avg(td) AS mean_td, avg(qb_epa_mean) AS mean_qb_epa_mean "
    "FROM build_panel WHERE age IS NOT NULL GROUP BY age")

_PANEL_ORDER = ", ".join(f"{q(c)} ASC NULLS FIRST" for c in ["season", "team"] + [
    c for c, _ in PANEL_COLUMNS if c not in ("pfr_id", "season", "team")])

QUERY_BODIES["season_over_season_change"] = (
    "SELECT season, pfr_id, prev_season, delta_yds, delta_td, delta_qb_epa_mean FROM (SELECT season, pfr_id, "
    f"lag(season) OVER (PARTITION BY pfr_id ORDER BY {_PANEL_ORDER}) AS prev_season, "
    + ", ".join(f"{s} - lag({s}) OVER (PARTITION BY pfr_id ORDER BY {_PANEL_ORDER}) AS delta_{s}"
                for s in ("yds", "td", "qb_epa_mean"))
    + " FROM build_panel WHERE pfr_id IS NOT NULL) WHERE prev_season IS NOT NULL")

QUERY_BODIES["player_career_totals"] = (
    "SELECT pfr_id, count(DISTINCT season) AS n_seasons, min(season) AS first_season, max(season) AS last_season, "
    "sum(att) AS att, sum(yds) AS yds, sum(td) AS td, sum(\"int\") AS \"int\" FROM build_panel "
    "WHERE pfr_id IS NOT NULL GROUP BY pfr_id")

QUERY_BODIES["build_features"] = "SELECT * FROM build_features"

_ROLLING, _TREND, _STD = _names()

QUERY_BODIES["audit_first_season_nulls"] = _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE experience = 1 AND {q(c)} IS NOT NULL) AS n_violations, "
    f"count(*) FILTER (WHERE experience = 1 AND {q(c)} IS NOT NULL) > 0 AS fatal FROM build_features"
    for c in _ROLLING])

QUERY_BODIES["audit_history_complete"] = _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE experience > 1 AND {q(c)} IS NULL) AS n_missing, "
    f"count(*) FILTER (WHERE experience > 1 AND {q(c)} IS NULL) > 0 AS fatal FROM build_features"
    for c in _ROLLING + _TREND + _STD])

QUERY_BODIES["audit_infinite"] = _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE isinf(CAST({q(c)} AS DOUBLE))) AS n_infinite, "
    f"count(*) FILTER (WHERE isinf(CAST({q(c)} AS DOUBLE))) > 0 AS fatal FROM build_features"
    for c in FEATURE_NUMERIC])

QUERY_BODIES["audit_target_nulls"] = _union([
    f"SELECT '{t}' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {q(t)} IS NULL) * 1.0 / count(*) END "
    f"AS null_fraction, count(DISTINCT season) AS n_seasons, 1.1 / nullif(count(DISTINCT season), 0) AS \"limit\", "
    f"coalesce(count(*) FILTER (WHERE {q(t)} IS NULL) * 1.0 / nullif(count(*), 0) > 1.1 / nullif(count(DISTINCT season), 0), false) "
    f"AS warn FROM build_features" for t in TARGETS])

QUERY_BODIES["feature_summary_stats"] = _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {q(c)} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE isinf(CAST({q(c)} AS DOUBLE))) AS n_infinite, count({_fin(c)}) AS n_values, "
    f"avg({_fin(c)}) AS mean, stddev_samp({_fin(c)}) AS stddev, min({_fin(c)}) AS min, max({_fin(c)}) AS max "
    f"FROM build_features" for c in FEATURE_NUMERIC])

QUERY_BODIES["feature_target_correlation"] = _union([
    f"SELECT '{f}' AS feature, '{t}' AS target, regr_count({_fin(t)}, {_fin(f)}) AS n_pairs, "
    f"CASE WHEN regr_count({_fin(t)}, {_fin(f)}) >= 2 AND regr_sxx({_fin(t)}, {_fin(f)}) > 0 "
    f"AND regr_syy({_fin(t)}, {_fin(f)}) > 0 THEN least(greatest(regr_sxy({_fin(t)}, {_fin(f)}) / "
    f"sqrt(regr_sxx({_fin(t)}, {_fin(f)}) * regr_syy({_fin(t)}, {_fin(f)})), -1), 1) END AS corr "
    f"FROM build_features" for f in FEATURES_FOR_CORR for t in TARGETS])

QUERY_BODIES["validate_features"] = _union(
    ["SELECT 'total_rows' AS \"check\", '' AS subject, CAST(count(*) AS DOUBLE) AS value, false AS fatal FROM build_features",
     "SELECT 'season_rows', CAST(season AS VARCHAR), count(*), false FROM build_features GROUP BY season"]
    + [f"SELECT 'target_nulls', '{t}', count(*) FILTER (WHERE {q(t)} IS NULL) * 1.0 / count(*), false FROM build_features "
       f"HAVING count(*) > 0 AND count(*) FILTER (WHERE {q(t)} IS NULL) * 1.0 / count(*) > 1.1 / count(DISTINCT season)"
       for t in TARGETS]
    + [f"SELECT 'first_season_value', '{c}', count(*) FILTER (WHERE experience = 1 AND {q(c)} IS NOT NULL), true "
       f"FROM build_features HAVING count(*) FILTER (WHERE experience = 1 AND {q(c)} IS NOT NULL) > 0" for c in _ROLLING]
    + [f"SELECT 'infinite', '{c}', count(*) FILTER (WHERE isinf(CAST({q(c)} AS DOUBLE))), true FROM build_features "
       f"HAVING count(*) FILTER (WHERE isinf(CAST({q(c)} AS DOUBLE))) > 0" for c in FEATURE_NUMERIC]
    + [f"SELECT 'history_missing', '{c}', count(*) FILTER (WHERE experience > 1 AND {q(c)} IS NULL), true "
       f"FROM build_features HAVING count(*) FILTER (WHERE experience > 1 AND {q(c)} IS NULL) > 0"
       for c in _ROLLING + _TREND + _STD])


def _blocks_used(sql: str, seen: list[str]) -> list[str]:
    for name, body in BLOCKS.items():
        if name not in seen and re.search(rf"\b{name}\b", sql):
            _blocks_used(body, seen)
            if name not in seen:
                seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """The full DuckDB statement of one query: needed blocks as CTEs, then the body."""
    body = QUERY_BODIES[name]
    used = _blocks_used(body, [])
    if not used:
        return body
    return "WITH " + ", ".join(f"{b} AS ({BLOCKS[b]})" for b in used) + " " + body


QUERY_SQL: dict[str, str] = {name: reference_sql(name) for name in QUERY_BODIES}

"""Frozen specs that configure the operators, and the quarterback preset.

Column roles and thresholds are parameters; only the preset below names the
quarterback columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Name suffixes that are ignored when building a linkage key.
NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv", "v")

# Seasons covered by the quarterback preset, inclusive.
FIRST_SEASON = 2018
LAST_SEASON = 2025


@dataclass(frozen=True)
class SeasonTableSpec:
    """How one yearly season table is cleaned.

    ``text_cols`` stay strings; every other column except ``season`` is parsed with the
    numeral rule. ``volume_col >= min_volume`` keeps a row. ``rename`` is applied last.
    """

    text_cols: tuple[str, ...] = ("player", "team", "pos", "pfr_id")
    drop_cols: tuple[str, ...] = ("rk", "awards")
    category_col: str = "pos"
    category: str = "QB"
    entity_col: str = "pfr_id"
    team_col: str = "team"
    total_markers: tuple[str, ...] = ("2TM",)
    volume_col: str = "att"
    min_volume: float = 50.0
    zero_fill: tuple[str, ...] = ()
    record_col: str | None = None
    record_parts: tuple[str, ...] = ("wins", "losses", "ties")
    rename: tuple[tuple[str, str], ...] = ()


PASSING = SeasonTableSpec(
    drop_cols=("rk", "qbrec", "awards"),
    record_col="qbrec",
)

ADVANCED_PASSING = SeasonTableSpec(zero_fill=("yds_per_scr",))

RUSHING_STATS = ("att", "yds", "td", "first_downs", "succ_pct", "lng", "y_per_a", "y_per_g", "a_per_g")

RUSHING = SeasonTableSpec(
    min_volume=25.0,
    rename=tuple((c, f"rushing_{c}") for c in RUSHING_STATS),
)


@dataclass(frozen=True)
class PlaySpec:
    """Columns of the play-by-play events and the roll-up threshold."""

    period_col: str = "season"
    entity_col: str = "passer_player_id"
    name_col: str = "passer_player_name"
    flag_col: str = "qb_dropback"
    # Per-play values, in output order; the rate flag is averaged as a 1/0 value.
    values: tuple[str, ...] = ("qb_epa", "cpoe", "air_yards", "was_pressure", "time_to_throw")
    rate_flag: str = "was_pressure"
    rate_name: str = "pressure_rate"
    # A passer goes by the name on the first play: by place in the files where that is known, else by time.
    order_cols: tuple[str, ...] = ("snap_ts", "play_id")
    file_position_col: str = "file_position"
    min_events: int = 50


PLAYS = PlaySpec()

# Columns and types of play-by-play files, whatever a year's own file holds.
PLAY_SCHEMA = (
    "play_id BIGINT, game_id STRING, season INT, week INT, file_year INT, posteam STRING, defteam STRING, qtr INT, down INT, "
    "play_type STRING, qb_dropback DOUBLE, passer_player_id STRING, passer_player_name STRING, qb_epa DOUBLE, cpoe DOUBLE, "
    "air_yards DOUBLE, yards_gained DOUBLE, was_pressure BOOLEAN, time_to_throw DOUBLE, play_desc STRING, snap_ts TIMESTAMP, "
    "loaded_at TIMESTAMP"
)


@dataclass(frozen=True)
class PanelGateSpec:
    """Thresholds of the panel quality gate."""

    period_col: str = "season"
    key_cols: tuple[str, ...] = ("season", "player")
    rows_lo: int = 30
    rows_hi: int = 70
    pct_pattern: str = "pct"
    pct_lo: float = 0.0
    pct_hi: float = 100.0
    metric_col: str = "qb_epa_mean"
    metric_lo: float = -3.0
    metric_hi: float = 3.0
    unmatched_limit_pct: float = 10.0


@dataclass(frozen=True)
class FeatureSpec:
    """The feature stage: targets, lagged history, age curve and confidence."""

    entity_col: str = "pfr_id"
    period_col: str = "season"
    targets: tuple[str, ...] = ("yds", "td", "int", "att", "cmp", "g")
    rolling_stats: tuple[str, ...] = (
        "yds", "td", "int", "cmp_pct", "any_per_a", "qb_epa_mean", "cpoe_mean",
        "rushing_yds", "rushing_td", "gs",
    )
    consistency_stats: tuple[tuple[str, str], ...] = (
        ("epa", "qb_epa_mean"), ("cpoe", "cpoe_mean"), ("gs", "gs"),
    )
    windows: tuple[int, ...] = (2, 3)
    max_gap: int = 2
    age_col: str = "age"
    prime_age: float = 29.0
    young_age: float = 25.0
    decline_age: float = 33.0
    games_per_season: float = 17.0
    full_confidence_sample: float = 600.0
    completeness_cols: tuple[str, ...] = (
        "passer_player_id", "qb_epa_mean", "cpoe_mean", "air_yards_mean",
        "pressure_rate", "time_to_throw_mean", "n_dropbacks",
    )
    sample_col: str = "n_dropbacks"
    shuffled_corr_limit: float = 0.3
    target_null_slack: float = 1.1
    tie_break_cols: tuple[str, ...] = field(default=("team",))


FEATURES = FeatureSpec()
PANEL_GATE = PanelGateSpec()

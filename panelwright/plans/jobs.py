"""Ready-to-run jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the raw tables as ``<root>/<name>.parquet`` (see
:mod:`panelwright.sources.tables`). Most jobs are lazy and the caller triggers execution.
Some run Spark work before returning: ``latest_play_versions`` writes its table, the two
validators checkpoint the table they read several times, and
``resolve_player_identities`` and ``project_next_season`` iterate.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import FEATURES, FIRST_SEASON, LAST_SEASON, PANEL_GATE
from panelwright.operators import aggregate as A
from panelwright.operators import audit as V
from panelwright.operators import clean as C
from panelwright.operators import features as X
from panelwright.operators import history as H
from panelwright.operators import identity as I
from panelwright.operators import link as L
from panelwright.operators import model as M
from panelwright.operators import plays as P
from panelwright.operators import ranking as R
from panelwright.operators import reports as S
from panelwright.plans.panel import QualityGateError, gate
from panelwright.plans.panel import build_panel as _build_panel
from panelwright.plans.panel import publish_clean_panel as _publish_clean_panel
from panelwright.plans.panel import split_contested
from panelwright.plans.training import check_names, run_panel_job, warn_shuffled
from panelwright.session import checkpoint, job_folder, shared_folder
from panelwright.sources import versioned
from panelwright.sources.tables import read_table, season_tables

log = logging.getLogger(__name__)


def _plays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plays")


def _passers(spark: SparkSession, root: str) -> DataFrame:
    return A.passer_season_stats(_plays(spark, root))


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return _build_panel(season_tables(spark, root, FIRST_SEASON, LAST_SEASON))


def _clean_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel rows that no other row contradicts."""
    return split_contested(_panel(spark, root)).where("repeated_key IS NULL").drop("repeated_key")


def _features(spark: SparkSession, root: str) -> DataFrame:
    return X.build_features(_panel(spark, root))


def _judged(report: DataFrame, what: str, limits: dict[str, float] | None = None) -> DataFrame:
    """The report after the quality gate has judged it; a fatal finding fails the gate, not the report."""
    try:
        return gate(report, what, limits=limits)
    except QualityGateError as err:
        log.error("%s", err)
        return err.report


def _stable(df: DataFrame) -> DataFrame:
    """Checkpoint a table that a report reads several times (to the shared checkpoint
    folder), so its branches read stored rows instead of recomputing the plan each."""
    return checkpoint(df)


# ------------------------------------------------------------------ raw season lines

def clean_passing(spark: SparkSession, root: str) -> DataFrame:
    """Typed quarterback passing seasons from raw passing lines."""
    return C.clean_passing(read_table(spark, root, "pass_seasons"))


def clean_advanced_passing(spark: SparkSession, root: str) -> DataFrame:
    """Typed quarterback advanced passing seasons."""
    return C.clean_advanced_passing(read_table(spark, root, "adv_pass_seasons"))


def clean_rushing(spark: SparkSession, root: str) -> DataFrame:
    """Quarterback rushing seasons with prefixed stat names."""
    return C.clean_rushing(read_table(spark, root, "rush_seasons"))


def parse_pass_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Raw passing lines of all positions with numeric text parsed strictly."""
    return C.parse_pass_numbers(read_table(spark, root, "pass_seasons"))


def split_record(spark: SparkSession, root: str) -> DataFrame:
    """Win, loss and tie numbers from the record text of every passing line."""
    df = C.drop_repeated_headers(read_table(spark, root, "pass_seasons"))
    return C.split_record(df).select("season", "pfr_id", "team", "qbrec", "wins", "losses", "ties")


def prefer_total_row(spark: SparkSession, root: str) -> DataFrame:
    """Rushing lines with traded players reduced to their season total line."""
    return C.prefer_total_row(C.drop_repeated_headers(read_table(spark, root, "rush_seasons")))


def traded_player_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Player seasons split across teams, with the teams involved."""
    return S.traded_player_seasons(read_table(spark, root, "pass_seasons"))


def age_curve(spark: SparkSession, root: str) -> DataFrame:
    """Age-curve features of every cleaned passing row."""
    df = C.clean_passing(read_table(spark, root, "pass_seasons"))
    return X.age_curve(df.select("season", "pfr_id", "player", "team", "age")).select(
        "season", "pfr_id", "player", "team", "age", "age_squared", "peak_distance",
        "is_young", "is_declining", "prime_years_remaining")


# --------------------------------------------------------------------------- plays

def clean_plays(spark: SparkSession, root: str) -> DataFrame:
    """Quarterback dropbacks with a known passer and typed metrics."""
    return C.clean_plays(_plays(spark, root))


def passer_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Qualified passer seasons (at least 50 dropbacks)."""
    return _passers(spark, root)


def passer_week_stats(spark: SparkSession, root: str) -> DataFrame:
    """Dropback volume and efficiency per passer and week."""
    return A.passer_week_stats(_plays(spark, root))


def team_season_passing(spark: SparkSession, root: str) -> DataFrame:
    """Dropbacks, distinct passers and efficiency per team season."""
    return A.team_season_passing(_plays(spark, root))


def pressure_splits(spark: SparkSession, root: str) -> DataFrame:
    """EPA per dropback under pressure against without, per passer season."""
    return A.pressure_splits(_plays(spark, root))


def approx_air_yards_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate air-yards percentiles per qualified passer season."""
    return A.approx_air_yards_quantiles(_plays(spark, root))


def approx_distinct_passers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct passers per team season."""
    return A.approx_distinct_passers(_plays(spark, root))


def duplicate_plays_report(spark: SparkSession, root: str) -> DataFrame:
    """Plays stored on more than one row and whether their versions differ."""
    return P.duplicate_plays_report(_plays(spark, root))


def late_plays_report(spark: SparkSession, root: str) -> DataFrame:
    """Plays filed in a later year's file, and how late rows landed."""
    return P.late_plays_report(_plays(spark, root))


def latest_play_versions(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every play into a new keyed play table and return the table."""
    table = job_folder(spark, "plays_current")
    P.upsert_latest_versions(spark, _plays(spark, root), table)
    return versioned.read(spark, table)


def top_passers_by_epa(spark: SparkSession, root: str) -> DataFrame:
    """Top ten qualified passers per season by mean EPA."""
    return R.top_passers_by_epa(_passers(spark, root))


def epa_percentile_rank(spark: SparkSession, root: str) -> DataFrame:
    """Percentile rank of each qualified passer's mean EPA within its season."""
    return R.epa_percentile_rank(_passers(spark, root))


# ------------------------------------------------------------ passer history windows

_PW = dict(entity="passer_player_id", period="season")


def drop_single_season(spark: SparkSession, root: str) -> DataFrame:
    """Passer seasons of passers observed in two or more seasons."""
    return H.drop_single_period(_passers(spark, root), "passer_player_id")


def experience_index(spark: SparkSession, root: str) -> DataFrame:
    """Each passer's seasons numbered in order, with a first-season flag."""
    w = H.entity_window(**_PW)
    exp = H.experience(w)
    return _passers(spark, root).select("season", "passer_player_id", exp.alias("experience"),
                                        (exp == 1).cast("int").alias("is_first_season"))


def next_season_targets(spark: SparkSession, root: str) -> DataFrame:
    """Each passer season with the next observed season's values as targets."""
    w = H.entity_window(**_PW)
    df = H.next_period_targets(_passers(spark, root), ["qb_epa_mean", "n_dropbacks"], w,
                               max_gap=FEATURES.max_gap, keep_gap=True)
    return df.select("season", "passer_player_id", "next_season", "gap", "valid_target", "gap_is_2",
                     "target_qb_epa_mean", "target_n_dropbacks")


def lagged_rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean EPA and dropbacks over each passer's previous two and three seasons."""
    w = H.entity_window(**_PW)
    return _passers(spark, root).select(
        "season", "passer_player_id",
        *[H.lagged_mean(s, w, n).alias(f"rolling_{s}_{n}yr")
          for s in ("qb_epa_mean", "n_dropbacks") for n in (2, 3)])


def lagged_rolling_slope(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares EPA trend over each passer's previous two and three seasons."""
    w = H.entity_window(**_PW)
    return _passers(spark, root).select(
        "season", "passer_player_id",
        *[H.lagged_slope("qb_epa_mean", w, n).alias(f"trend_qb_epa_mean_{n}yr") for n in (2, 3)])


def lagged_rolling_std(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of EPA over each passer's previous two and three seasons."""
    w = H.entity_window(**_PW)
    return _passers(spark, root).select(
        "season", "passer_player_id",
        *[H.lagged_std("qb_epa_mean", w, n).alias(f"epa_std_{n}yr") for n in (2, 3)])


def history_features(spark: SparkSession, root: str) -> DataFrame:
    """Lagged EPA mean, trend and volatility per passer season with warm-up rules."""
    df = H.history_features(_passers(spark, root), "qb_epa_mean", **_PW)
    return df.select("season", "passer_player_id", "experience", "rolling_2yr", "rolling_3yr",
                     "trend_2yr", "trend_3yr", "std_2yr", "std_3yr")


# ------------------------------------------------------------------- linkage, panel

def name_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct player name in all sources with its linkage key."""
    return L.name_keys(
        (read_table(spark, root, "pass_seasons"), "player"),
        (read_table(spark, root, "adv_pass_seasons"), "player"),
        (read_table(spark, root, "rush_seasons"), "player"),
        (_plays(spark, root), "passer_player_name"),
    )


def link_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned passing rows linked to passer seasons by season and name key."""
    return L.link_table(clean_passing(spark, root), _passers(spark, root))


def join_season_tables(spark: SparkSession, root: str) -> DataFrame:
    """Passing rows joined to advanced and rushing rows by id and season."""
    return L.join_season_tables(clean_passing(spark, root), clean_advanced_passing(spark, root),
                                clean_rushing(spark, root))


def merge_sources(spark: SparkSession, root: str) -> DataFrame:
    """The four cleaned sources merged into one wide row per passing row."""
    return L.merge_sources(clean_passing(spark, root), clean_advanced_passing(spark, root),
                           clean_rushing(spark, root), _passers(spark, root))


def build_panel(spark: SparkSession, root: str) -> DataFrame:
    """The player-season panel over the preset's seasons, built by the gated panel job.

    The job saves the gate's findings, and replaces the table named by the season range in
    the shared folder only when nothing is fatal; the panel rows are returned either way.
    """
    return run_panel_job(spark, season_tables(spark, root, FIRST_SEASON, LAST_SEASON),
                         f"{shared_folder(spark)}/panels", raise_on_fatal=False)


def publish_clean_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel without rows that contradict each other, published in the shared folder.

    Unlike ``build_panel``, which refuses the whole panel for one repeated key, this sets the
    rows of repeated keys aside, in a table of their own, and publishes the rest.
    """
    return _publish_clean_panel(spark, _panel(spark, root), f"{shared_folder(spark)}/published/qb_panel")


def name_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Season name keys shared by several passers or several players."""
    return L.name_key_collisions(clean_passing(spark, root), _passers(spark, root))


def unmatched_names_report(spark: SparkSession, root: str) -> DataFrame:
    """Passing rows with no passer and passers with no passing row."""
    return L.unmatched_names_report(clean_passing(spark, root), _stable(_passers(spark, root)))


def resolve_player_identities(spark: SparkSession, root: str) -> DataFrame:
    """Season-table ids and passer ids grouped into identity clusters."""
    return I.resolve_player_identities(clean_passing(spark, root), _passers(spark, root))


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per season, rows of each cleaned source and of the panel, and linked panel rows."""
    inputs = season_tables(spark, root, FIRST_SEASON, LAST_SEASON)
    sources = (C.clean_passing(inputs.passing), C.clean_advanced_passing(inputs.advanced),
               C.clean_rushing(inputs.rushing), _stable(A.passer_season_stats(inputs.plays)))
    return S.source_coverage(spark, FIRST_SEASON, LAST_SEASON, *sources, L.merge_sources(*sources))


# --------------------------------------------------------------------- panel reports

def season_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows per season and in total."""
    return V.season_coverage(_panel(spark, root))


def audit_season_counts(spark: SparkSession, root: str) -> DataFrame:
    """Seasons whose panel row count falls outside the expected band."""
    return V.audit_season_counts(_panel(spark, root))


def audit_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows whose season and player name repeat."""
    return V.audit_duplicate_keys(_panel(spark, root))


def audit_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Null percentage of every panel column that has nulls."""
    return V.audit_null_rates(_panel(spark, root))


def audit_percent_range(spark: SparkSession, root: str) -> DataFrame:
    """Percentage values outside 0..100 in the panel."""
    return V.audit_percent_range(_panel(spark, root))


def audit_metric_range(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows whose mean EPA lies outside -3..3."""
    return V.audit_metric_range(_panel(spark, root))


def audit_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of panel rows linked to play data."""
    return V.audit_match_rate(_panel(spark, root))


def validate_panel(spark: SparkSession, root: str) -> DataFrame:
    """All panel findings in report form, judged by the quality gate; a failure is logged."""
    return _judged(V.validate_panel(_stable(_panel(spark, root))), "panel", {"unmatched": PANEL_GATE.unmatched_limit_pct})


def rate_features(spark: SparkSession, root: str) -> DataFrame:
    """Fumbles per start and share of a 17-game season per panel row."""
    df = X.rate_features(_panel(spark, root))
    return df.select("season", "pfr_id", "player", "fmb", "gs", "g", "fmb_per_g", "g_pct")


def confidence_features(spark: SparkSession, root: str) -> DataFrame:
    """Completeness flag and sample weight of the play data per panel row."""
    df = X.confidence_features(_panel(spark, root))
    return df.select("season", "pfr_id", "player", "passer_player_id", "n_dropbacks",
                     "has_full_nflfastr", "dropback_confidence")


def aging_curve(spark: SparkSession, root: str) -> DataFrame:
    """Average production by age across panel rows."""
    return S.aging_curve(_panel(spark, root))


def season_over_season_change(spark: SparkSession, root: str) -> DataFrame:
    """Change in yards, touchdowns and EPA from each player's previous panel season."""
    return S.season_over_season_change(_panel(spark, root))


def player_career_totals(spark: SparkSession, root: str) -> DataFrame:
    """Career passing totals and span per player."""
    return S.player_career_totals(_panel(spark, root))


# ------------------------------------------------------------------- feature table

def build_features(spark: SparkSession, root: str) -> DataFrame:
    """The training table built from the panel."""
    return _features(spark, root)


def audit_first_season_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Rolling means that hold a value on a first season."""
    return V.audit_first_season_nulls(_features(spark, root))


def audit_history_complete(spark: SparkSession, root: str) -> DataFrame:
    """History columns missing after a first season."""
    return V.audit_history_complete(_features(spark, root))


def audit_infinite(spark: SparkSession, root: str) -> DataFrame:
    """Infinite values per numeric feature-table column."""
    return V.audit_infinite(_features(spark, root))


def audit_target_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Target null fractions against one season's share."""
    return V.audit_target_nulls(_features(spark, root))


def audit_shuffled_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Feature correlations with shuffled targets, warning above the limit."""
    return V.audit_shuffled_correlation(_stable(_features(spark, root)))


def feature_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counts, mean, spread and range per numeric feature-table column."""
    return V.feature_summary_stats(_features(spark, root))


def feature_target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every feature with every target."""
    return V.feature_target_correlation(_features(spark, root))


def validate_features(spark: SparkSession, root: str) -> DataFrame:
    """All feature-table findings in report form, judged by the quality gate; a failure is logged.

    Raises if a feature bears the name of a target's source stat, and logs features that correlate
    with shuffled targets.
    """
    features = _stable(_features(spark, root))
    check_names(features)
    warn_shuffled(features)
    return _judged(V.validate_features(features), "features")


def project_next_season(spark: SparkSession, root: str) -> DataFrame:
    """Projected next-season yards for the latest labelled season."""
    feats = checkpoint(_features(spark, root))
    return M.project_next_season(feats)


def walk_forward_projections(spark: SparkSession, root: str) -> DataFrame:
    """Next-season stats projected for every player season from what was known at the time."""
    return M.walk_forward_projections(_stable(_clean_panel(spark, root)))


def audit_feature_leakage(spark: SparkSession, root: str) -> DataFrame:
    """For every feature, on how many rows it changes when later seasons are left out."""
    panel = _stable(_panel(spark, root))
    check_names(X.build_features(panel))
    return V.audit_feature_leakage(panel, X.add_feature_columns)


def panel_version_retention(spark: SparkSession, root: str) -> DataFrame:
    """Save the panel season by season, keep the newest three versions and count their rows."""
    panel = _stable(_panel(spark, root))
    table = versioned.NewTable(spark, job_folder(spark, "qb_panel"))
    for season in sorted(r[0] for r in panel.select("season").distinct().collect()):
        table.commit(panel.where(F.col("season") == season), "season", replace=[season])
    counts = spark.createDataFrame([], "versions_back bigint, season int, n_rows bigint")
    for back, version in enumerate(reversed(table.keep_latest(3) if versioned.exists(spark, table.root) else [])):
        rows = versioned.read(spark, table.root, version=version).groupBy("season").agg(F.count("*").alias("n_rows"))
        counts = counts.unionAll(rows.select(F.lit(back).cast("long"), "season", "n_rows"))
    return counts

"""The two batch jobs end to end: raw tables to a committed panel, panel to a training table.

``run_panel_job`` builds the panel, gates it and commits it (optionally also as CSV in a new folder).
``run_feature_job`` builds the feature table, gates it, logs shuffled-target warnings,
sorts it by player and season and writes it as CSV named after the season range.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from panelwright.config import FEATURES, FIRST_SEASON, LAST_SEASON, FeatureSpec
from panelwright.operators.audit import audit_shuffled_correlation, feature_columns, validate_features
from panelwright.operators.features import build_features
from panelwright.operators.history import sort_panel
from panelwright.plans.panel import QualityGateError, build_panel, gate, panel_table_path, publish_clean_panel, write_panel
from panelwright.session import checkpoint
from panelwright.sources.season_files import read_panel_csv, write_csv
from panelwright.sources.tables import SeasonInputs

log = logging.getLogger(__name__)


def run_panel_job(spark: SparkSession, inputs: SeasonInputs, out_root: str,
                  first: int = FIRST_SEASON, last: int = LAST_SEASON, csv: str | None = None,
                  raise_on_fatal: bool = True) -> DataFrame:
    """Raw inputs of seasons ``first..last`` to the committed, gated panel table named by
    the season range. Returns the panel rows. A fatal finding raises, or with
    ``raise_on_fatal=False`` is logged, and nothing but the findings is written."""
    table = panel_table_path(out_root, first, last)
    try:
        panel = write_panel(spark, build_panel(inputs.seasons(first, last)), table)
    except QualityGateError as err:
        if raise_on_fatal:
            raise
        log.error("%s; the panel table at %s was not written", err, table)
        return err.rows
    if csv:
        write_csv(sort_panel(panel), csv)
    return panel


def run_clean_panel_job(spark: SparkSession, inputs: SeasonInputs, out_root: str,
                        first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """Raw inputs to the published clean panel, saved as CSV too and read back from there.

    Rows that contradict each other go to a table of their own and the rest passes the quality
    gate first (see :func:`panelwright.plans.panel.publish_clean_panel`). The CSV folder is named
    by the season range and must not exist yet.
    """
    table = panel_table_path(out_root, first, last)
    panel = publish_clean_panel(spark, build_panel(inputs.seasons(first, last)), table)
    write_csv(sort_panel(panel), f"{table}_csv")
    return read_panel_csv(spark, f"{table}_csv", panel.schema)


def warn_shuffled(features: DataFrame, spec: FeatureSpec = FEATURES) -> None:
    """Log a warning for each feature that correlates with a shuffled target."""
    for r in audit_shuffled_correlation(features, spec=spec).where("warn").collect():
        log.warning("feature %s correlates %.2f with shuffled %s", r.feature, r.corr, r.target)


def check_names(features: DataFrame, spec: FeatureSpec = FEATURES) -> None:
    """Raise if a feature bears the very name of a target's source stat, which would leak the target."""
    leaks = sorted(set(feature_columns(features, spec=spec)) & set(spec.targets))
    if leaks:
        raise ValueError(f"features named like the source of a target: {', '.join(leaks)}")


def check_features(features: DataFrame, spec: FeatureSpec = FEATURES) -> DataFrame:
    """Gate the feature table (raises on a fatal finding) after the name check and shuffled-target warnings."""
    check_names(features, spec)
    warn_shuffled(features, spec)
    return gate(validate_features(features, spec), "features", features)


def feature_csv_path(out_root: str, first: int = FIRST_SEASON, last: int = LAST_SEASON) -> str:
    """Where the feature table of seasons ``first..last`` lives under ``out_root``."""
    return f"{out_root.rstrip('/')}/qb_features_{first}_{last}"


def run_feature_job(spark: SparkSession, panel: DataFrame, out_root: str,
                    first: int = FIRST_SEASON, last: int = LAST_SEASON,
                    spec: FeatureSpec = FEATURES) -> DataFrame:
    """Panel to the gated training table, written sorted by player and season as CSV.

    The CSV folder under ``out_root`` is named by the season range and must not exist yet."""
    features = checkpoint(build_features(panel, spec))
    check_features(features, spec)
    out = sort_panel(features, (spec.entity_col, spec.period_col))
    write_csv(out, feature_csv_path(out_root, first, last))
    return out

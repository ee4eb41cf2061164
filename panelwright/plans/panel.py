"""Build, gate, write and refresh the player-season panel.

``build_panel`` is the lazy plan from the four raw inputs to the merged panel.
``write_panel`` runs the panel quality gate and commits the panel only when no finding
is fatal. ``refresh_panel_seasons`` recomputes chosen seasons and replaces only those
partitions of the committed table. Every season-level step (cleaning, the passer
roll-up and all joins) is keyed by season, so a season's rows depend only on that
season's inputs, which is what makes a partial refresh exact.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import PANEL_GATE
from panelwright.operators import clean as C
from panelwright.operators.aggregate import passer_season_stats
from panelwright.operators.audit import validate_panel
from panelwright.operators.link import merge_sources
from panelwright.session import checkpoint
from panelwright.sources import versioned
from panelwright.sources.tables import SeasonInputs

log = logging.getLogger(__name__)


class QualityGateError(ValueError):
    """A quality gate found a fatal finding; ``report`` has all findings and ``rows`` the refused rows."""

    def __init__(self, message: str, report: DataFrame, rows: DataFrame | None = None):
        super().__init__(message)
        self.report = report
        self.rows = rows


def build_panel(inputs: SeasonInputs) -> DataFrame:
    """One wide row per cleaned passing row, linked to advanced, rushing and passer stats."""
    return merge_sources(
        C.clean_passing(inputs.passing),
        C.clean_advanced_passing(inputs.advanced),
        C.clean_rushing(inputs.rushing),
        passer_season_stats(inputs.plays),
    )


def panel_table_path(root: str, first: int, last: int) -> str:
    """Where the panel of seasons ``first..last`` lives under ``root``."""
    return f"{root.rstrip('/')}/qb_panel_{first}_{last}"


def gate(report: DataFrame, what: str, rows: DataFrame | None = None, save_to: str | None = None,
         limits: dict[str, float] | None = None) -> DataFrame:
    """Raise :class:`QualityGateError` if the findings report has a fatal finding.

    The whole report is kept: checkpointed and, with ``save_to``, committed as a table there
    before anything is raised. The log gets the number of findings of each check, which does
    not grow with the data, and a warning for each check in ``limits`` whose value is above
    its limit. Returns the report.
    """
    report = checkpoint(report)
    if save_to:
        versioned.commit(report.sparkSession, report, save_to, "check")
    counts = report.groupBy("check", "fatal").agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("most")).collect()
    for r in sorted(counts, key=lambda r: (not r["fatal"], r["check"])):
        log.log(logging.ERROR if r["fatal"] else logging.INFO, "%s: %d finding(s) of %s", what, r["n"], r["check"])
        limit = (limits or {}).get(r["check"])
        if limit is not None and r["most"] is not None and r["most"] > limit:
            log.warning("%s: %s is %.2f, above %.2f", what, r["check"], r["most"], limit)
    n_fatal = sum(r["n"] for r in counts if r["fatal"])
    if n_fatal:
        raise QualityGateError(f"{what}: {n_fatal} fatal finding(s)", report, rows)
    return report


def write_panel(spark: SparkSession, panel: DataFrame, table_root: str) -> DataFrame:
    """Gate the panel, then replace the committed table at ``table_root``.

    The panel is checkpointed first, so the gate and the write read the same rows. All
    findings are saved at ``<table_root>_findings`` either way. On a fatal one the panel
    table stays as it was and :class:`QualityGateError` carries the findings and the rows.
    """
    stable = checkpoint(panel)
    gate(validate_panel(stable), "panel", stable, f"{table_root}_findings", {"unmatched": PANEL_GATE.unmatched_limit_pct})
    versioned.commit(spark, stable, table_root, "season")
    return versioned.read(spark, table_root)


def split_contested(panel: DataFrame, keys: Sequence[str] = ("player", "pfr_id"), period: str = "season",
                    nulls_equal: Sequence[str] = ("player",)) -> DataFrame:
    """The distinct rows of ``panel`` with ``repeated_key``: which of ``keys`` other rows of the season share.

    It is null for rows that nothing contradicts. Nulls count as a shared value only in the keys
    ``nulls_equal``: two rows without a player clash, two without an id do not.
    """
    rows = checkpoint(panel.distinct())
    marks = []
    for key in keys:
        shared = rows.groupBy(F.col(period).alias(f"__{key}_period"), F.col(key).alias(f"__{key}")).agg(
            F.count(F.lit(1)).alias(f"__{key}_n")).where(f"__{key}_n > 1")
        if key not in nulls_equal:
            shared = shared.where(F.col(f"__{key}").isNotNull())
        rows = rows.join(shared, (F.col(period) == F.col(f"__{key}_period")) & F.col(key).eqNullSafe(F.col(f"__{key}")), "left")
        marks.append(F.when(F.col(f"__{key}_n").isNotNull(), F.lit(key)))
    return rows.select(*panel.columns, F.nullif(F.concat_ws(", ", *marks), F.lit("")).alias("repeated_key"))


def publish_clean_panel(spark: SparkSession, panel: DataFrame, table_root: str) -> DataFrame:
    """Publish the rows of ``panel`` that no other row contradicts, behind the quality gate.

    The others go to the table ``<table_root>_quarantine`` with the key that repeats. Both
    tables replace those of an earlier run. Returns the published table.
    """
    rows = checkpoint(split_contested(panel))
    versioned.commit(spark, rows.where("repeated_key IS NOT NULL"), f"{table_root}_quarantine", "season")
    return write_panel(spark, rows.where("repeated_key IS NULL").drop("repeated_key"), table_root)


def accepted_seasons(fresh: DataFrame, table_root: str, seasons: Iterable[int]) -> list[int]:
    """Those of ``seasons`` whose rows in ``fresh`` pass the quality gate, each judged by itself.

    Each season's findings are saved at ``<table_root>_findings_<season>``, refused or not.
    """
    accepted = []
    for season in seasons:
        rows = fresh.where(F.col("season") == season)
        try:
            gate(validate_panel(rows), f"panel season {season}", rows, f"{table_root}_findings_{season}",
                 {"unmatched": PANEL_GATE.unmatched_limit_pct})
            accepted.append(season)
        except QualityGateError as err:
            log.error("%s in season %d", err, season)
    return accepted


def refresh_panel_seasons(spark: SparkSession, inputs: SeasonInputs, table_root: str,
                          seasons: Iterable[int] | None = None, gated: bool = True) -> DataFrame:
    """Recompute ``seasons`` (default: the latest season of the passing input) and replace
    only those partitions of the committed panel; other seasons keep their files.

    A season whose new rows have a fatal finding keeps its earlier rows; ``gated=False`` takes
    new rows whatever they hold. They are committed atomically, so a stopped run leaves the
    table as it was. Running twice gives the same table. Returns the whole table after the refresh.
    """
    if seasons is None:
        latest = inputs.passing.agg(F.max("season")).head()[0]
        chosen = [] if latest is None else [int(latest)]
    else:
        chosen = sorted({int(s) for s in seasons})
    if chosen:
        fresh = build_panel(inputs.only(chosen))
        if gated:
            fresh = checkpoint(fresh)
            chosen = accepted_seasons(fresh, table_root, chosen)
            fresh = fresh.where(F.col("season").isin(chosen))
    if chosen:
        versioned.commit(spark, fresh, table_root, "season", replace=chosen)
    return versioned.read(spark, table_root)

"""Project next-season stats by shrunken least squares, season by season.

Every input is scored within its season (how far a player stands from that season's average), and
missing values stand at the average. A model needs only sums of products over its training rows.
Executors add these up by the season in which a label became known, so the model of any season is
the running total up to it: one pass over the rows trains all seasons, and none sees later ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.config import FEATURES, FeatureSpec
from panelwright.functions.numerals import ident
from panelwright.operators.features import rolling_name, trend_name
from panelwright.operators.history import entity_window

#: Scores beyond this many standard deviations count as this many.
FARTHEST = 4.0
#: Panel columns that help to project every stat, beside the stat's own values.
SHARED_INPUTS = ("age", "gs", "att", "cmp_pct", "any_per_a", "rate", "qb_epa_mean")


def finite(column: Column) -> Column:
    """The value as a double, null where it is infinite or not a number."""
    value = column.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def score_within(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """``df`` with ``scores``: for each of ``columns``, the standard deviations from its mean within ``group``.

    Nulls, infinities and columns without spread score 0. The table of means has a row for each group.
    """
    measures = [m for i, c in enumerate(columns) for m in (F.avg(finite(F.col(ident(c)))).alias(f"m{i}"),
                                                           F.stddev_samp(finite(F.col(ident(c)))).alias(f"s{i}"))]
    spread = df.groupBy(F.col(group).alias("__group")).agg(*measures)
    scores = [F.coalesce(F.when(F.col(f"s{i}") > 0, (finite(F.col(ident(c))) - F.col(f"m{i}")) / F.col(f"s{i}")), F.lit(0.0))
              for i, c in enumerate(columns)]
    bounded = F.transform(F.array(*scores), lambda s: F.greatest(F.least(s, F.lit(FARTHEST)), F.lit(-FARTHEST)))
    return df.join(spread, F.col(group).eqNullSafe(F.col("__group"))).select(*[ident(c) for c in df.columns], bounded.alias("scores"))


def summed_products(rows: DataFrame, keys: Sequence[str]) -> dict[tuple, np.ndarray]:
    """For each value of ``keys``, the summed products of all pairs of (1, inputs ``x``, label ``y``).

    The result has a matrix for each key, whatever the number of rows.
    """
    keys = list(keys)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, part in batch.groupby(keys):
                values = np.column_stack([np.ones(len(part)), np.stack(part["x"].to_numpy()), part["y"]])
                sums[key] = sums.get(key, 0) + values.T @ values
        yield pd.DataFrame([(*k, s.ravel()) for k, s in sums.items()], columns=[*keys, "sums"])

    plain = rows.select(*keys, "x", "y").where("y IS NOT NULL")
    types = ", ".join(f"{ident(c)} {t}" for c, t in plain.dtypes if c in keys)
    added = (plain.mapInPandas(products, f"{types}, sums array<double>").select(*keys, F.posexplode("sums").alias("at", "part"))
                  .groupBy(*keys, "at").agg(F.sum("part").alias("part")).toPandas())
    out = {}
    for key, part in added.groupby(keys):
        size = round(len(part) ** 0.5)
        out[key] = part.sort_values("at")["part"].to_numpy().reshape(size, size)
    return out


def shrunken_weights(sums: np.ndarray, shrink: float) -> list[float]:
    """Least-squares weights of the constant and the inputs, with ``shrink`` added to each input's square."""
    size = len(sums) - 1
    return np.linalg.solve(sums[:size, :size] + np.diag([0.0, *[shrink] * (size - 1)]), sums[:size, size]).tolist()


def weighted_sum(inputs: Column, weights: Column) -> Column:
    """A model's estimate: its constant plus the inputs by their weights."""
    terms = F.zip_with(F.concat(F.array(F.lit(1.0)), inputs), weights, lambda x, w: x * w)
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def walk_forward_projections(panel: DataFrame, spec: FeatureSpec = FEATURES, shrink: float = 30.0) -> DataFrame:
    """Project each of ``spec.targets`` for the season after every row of ``panel``, from what was known by then.

    ``panel`` has one row for each player and season; rows without a player id are left out.
    Returns the season, the id, ``stat``, ``actual`` (the stat on the player's next row, if that is
    at most ``spec.max_gap`` seasons later) and ``predicted``. The model of a season learns from
    pairs of rows whose second season is not later, so later seasons change nothing; without any
    such pair for a stat, ``predicted`` is null.
    """
    entity, period, targets = spec.entity_col, spec.period_col, list(spec.targets)
    shared = [c for c in SHARED_INPUTS if c in panel.columns]
    scored = score_within(panel.where(F.col(entity).isNotNull()), [*targets, *shared], period)
    w = entity_window(entity, period)
    following = F.lead(period).over(w)
    near = (following - F.col(period)).between(1, spec.max_gap)
    before = F.coalesce(F.lag("scores").over(w), F.array_repeat(F.lit(0.0), len(targets) + len(shared)))
    rows = scored.select(period, entity, F.when(near, following).alias("known"), "scores", before.alias("before"),
                         F.array(*[F.struct(F.lit(t).alias("stat"), F.when(near, F.lead(ident(t)).over(w)).cast("double").alias("actual"))
                                   for t in targets]).alias("stats"))
    long = rows.select(period, entity, "known", "scores", "before", F.posexplode("stats").alias("at", "of")).select(
        period, entity, "known", "of.stat", "of.actual",
        F.concat(F.array(F.get("scores", F.col("at")), F.get("before", F.col("at"))), F.slice("scores", len(targets) + 1, max(len(shared), 1))).alias("x"))
    sums = summed_products(long.withColumn("y", finite(F.col("actual"))).where("known IS NOT NULL"), ["known", "stat"])
    models = []
    for season in sorted(r[0] for r in panel.select(period).distinct().collect() if r[0] is not None):
        for stat in targets:
            seen = [s for (known, of), s in sums.items() if of == stat and known <= season]
            if seen:
                models.append((season, stat, shrunken_weights(sum(seen), shrink)))
    weights = panel.sparkSession.createDataFrame(models, "__season int, __stat string, weights array<double>")
    return long.join(weights, (F.col(period) == F.col("__season")) & (F.col("stat") == F.col("__stat")), "left").select(
        period, entity, "stat", "actual", weighted_sum(F.col("x"), F.col("weights")).alias("predicted"))


def project_next_season(features: DataFrame, spec: FeatureSpec = FEATURES, stat: str = "yds", shrink: float = 30.0) -> DataFrame:
    """Projected ``stat`` of the next season for each row of the latest season in the feature table.

    Learns from all earlier seasons. Inputs are the stat, its history, the player's age and place in
    the career, how much was played, and ``SHARED_INPUTS``; never a target. Without any earlier
    label, the stat carries forward.
    """
    period, label = spec.period_col, f"target_{stat}"
    latest = features.agg(F.max(period)).head()[0]
    history = [f(stat, n) for n in spec.windows for f in (rolling_name, trend_name)]
    wanted = [stat, *history, "experience", "peak_distance", "g_pct", "dropback_confidence", *SHARED_INPUTS]
    rows = score_within(features, [c for c in wanted if c in features.columns], period).withColumnRenamed("scores", "x")
    past = rows.where(F.col(period) < F.lit(latest)).select(F.lit(stat).alias("stat"), "x", finite(F.col(label)).alias("y"))
    sums = summed_products(past, ["stat"])
    predicted = finite(F.col(ident(stat)))
    if sums:
        predicted = weighted_sum(F.col("x"), F.array(*map(F.lit, shrunken_weights(sums[(stat,)], shrink))))
    return rows.where(F.col(period) == F.lit(latest)).select(period, spec.entity_col, "player", predicted.alias(f"predicted_{stat}"))

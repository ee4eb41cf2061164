"""Data-quality audits of the panel and of the feature table.

Each audit is a Spark job that returns a small report DataFrame; nothing is printed
or collected here. Per-column checks are folded into a single aggregate (or a long
form built with ``unpivot``/``inline``) so that one scan serves every column, and the
aggregates combine partially on the executors. The gates in :mod:`panelwright.plans`
collect only the finished report.

Report form of the two validators: ``check STRING, subject STRING, value DOUBLE,
fatal BOOLEAN``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.config import FEATURES, PANEL_GATE, FeatureSpec, PanelGateSpec
from panelwright.functions.numerals import ident
from panelwright.operators.features import history_columns, rolling_name, target_columns

_INF = float("inf")
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def numeric_columns(df: DataFrame, include_boolean: bool = False) -> list[str]:
    """Numeric columns of ``df`` in order; booleans only when asked."""
    kinds = _NUMERIC + ((T.BooleanType,) if include_boolean else ())
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def long_form(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """One row per input row and listed column: ``ids..., column_name, v, is_null``.

    ``v`` is the value as a double (null for text columns). Per-column checks then run
    as one small aggregate grouped by ``column_name`` instead of one very wide aggregate
    whose generated code grows with the number of columns.
    """
    numeric = set(numeric_columns(df, include_boolean=True))
    items = []
    for c in cols:
        v = f"CAST({ident(c)} AS DOUBLE)" if c in numeric else "CAST(NULL AS DOUBLE)"
        items.append(f"named_struct('column_name', {_lit(c)}, 'v', {v}, 'is_null', {ident(c)} IS NULL)")
    return df.selectExpr(*[ident(i) for i in ids], "inline(array(" + ", ".join(items) + "))")


def _in(names: Sequence[str]) -> str:
    return "column_name IN (" + ", ".join(_lit(n) for n in names) + ")" if names else "false"


def _per_column(df: DataFrame, cols: Sequence[str], name: str, agg_sql: str,
                ids: Sequence[str] = ()) -> DataFrame:
    """``(column_name, name)`` per listed column, ``agg_sql`` aggregated over the long form."""
    if not cols:
        return df.sparkSession.createDataFrame([], f"column_name STRING, {name} BIGINT")
    found = long_form(df, cols, ids).groupBy("column_name").agg(F.expr(agg_sql).alias(name))
    return _every(cols, "column_name", found, [name])


def _every(names: Sequence[str], key: str, found: DataFrame, counts: Sequence[str]) -> DataFrame:
    """``found`` with a row for each of ``names``; those without rows, as in an empty table, count 0."""
    spine = found.sparkSession.range(1).selectExpr("explode(array(" + ", ".join(map(_lit, names)) + f")) AS {key}")
    return spine.join(found, key, "left").fillna(0, list(counts))


# --------------------------------------------------------------------------- panel

def season_coverage(df: DataFrame, period: str = "season") -> DataFrame:
    """Row count per period plus one total row (``is_total``), from one rollup."""
    return df.rollup(period).agg(
        F.count(F.lit(1)).alias("n_rows"), F.grouping(period).alias("__g"),
    ).select(period, (F.col("__g") == 1).alias("is_total"), "n_rows")


def audit_season_counts(df: DataFrame, spec: PanelGateSpec = PANEL_GATE) -> DataFrame:
    """Row count per present period and whether it lies outside ``rows_lo..rows_hi``."""
    return df.groupBy(spec.period_col).agg(F.count(F.lit(1)).alias("n_rows")).select(
        spec.period_col, "n_rows",
        (~F.col("n_rows").between(spec.rows_lo, spec.rows_hi)).alias("outside_band"),
    )


def audit_duplicate_keys(df: DataFrame, spec: PanelGateSpec = PANEL_GATE) -> DataFrame:
    """Every row whose key (season, player name) appears on two or more rows.

    Keys are counted by a partial aggregate and joined back on null-safe keys (a null
    name is one value), so a heavily repeated key never gathers in one window task.
    """
    counts = (df.groupBy(*spec.key_cols).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
                .select(*[F.col(k).alias(f"__k_{k}") for k in spec.key_cols], "n_rows"))
    cond = None
    for k in spec.key_cols:
        term = F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        cond = term if cond is None else cond & term
    return df.join(counts, cond).select(*spec.key_cols, "pfr_id", "team", "n_rows")


def audit_null_rates(df: DataFrame) -> DataFrame:
    """Null percentage of every column that has at least one null."""
    return (_per_column(df, df.columns, "null_pct", "count_if(is_null) * 100D / count(1)")
            .where(F.col("null_pct") > 0))


def percent_columns(df: DataFrame, pattern: str = "pct") -> list[str]:
    return [c for c in numeric_columns(df) if pattern in c]


def audit_percent_range(df: DataFrame, spec: PanelGateSpec = PANEL_GATE) -> DataFrame:
    """One row per (row, percentage column) whose value lies outside ``pct_lo..pct_hi``."""
    cols = percent_columns(df, spec.pct_pattern)
    ids = ["season", "pfr_id", "player"]
    schema = "season INT, pfr_id STRING, player STRING, column_name STRING, value DOUBLE"
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    long = df.selectExpr(*ids, *[f"CAST({ident(c)} AS DOUBLE) AS {ident(c)}" for c in cols]).unpivot(
        ids, cols, "column_name", "value")
    return long.where(f"value IS NOT NULL AND NOT value BETWEEN {spec.pct_lo} AND {spec.pct_hi}")


def audit_metric_range(df: DataFrame, spec: PanelGateSpec = PANEL_GATE) -> DataFrame:
    """Rows whose metric is non-null and outside ``metric_lo..metric_hi`` (bounds pass)."""
    c = ident(spec.metric_col)
    return (df.where(f"{c} IS NOT NULL AND NOT {c} BETWEEN {spec.metric_lo} AND {spec.metric_hi}")
              .select("season", "pfr_id", "player", spec.metric_col))


def audit_match_rate(df: DataFrame, spec: PanelGateSpec = PANEL_GATE) -> DataFrame:
    """Rows, rows linked to play data, unmatched percentage and a warning above the limit."""
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(spec.metric_col).alias("n_matched"))
    pct = "try_divide((n_rows - n_matched) * 100D, n_rows)"
    return agg.selectExpr("n_rows", "n_matched", f"CAST({pct} AS DOUBLE) AS unmatched_pct",
                          f"coalesce({pct} > {spec.unmatched_limit_pct}, false) AS warn")


def validate_panel(df: DataFrame, spec: PanelGateSpec = PANEL_GATE) -> DataFrame:
    """Every panel finding in report form; duplicate keys are the fatal ones.

    Three aggregates over the panel: per-column counts over its long form, counts per
    season and counts per key. Each finding is computed; none stops another.
    """
    cols = df.columns
    pct = percent_columns(df, spec.pct_pattern)
    metric = spec.metric_col if spec.metric_col in cols else None
    per_col = long_form(df, cols).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("count_if(is_null)").alias("n_null"),
        F.expr(f"count_if(NOT v BETWEEN {spec.pct_lo} AND {spec.pct_hi})").alias("n_pct"),
        F.expr(f"count_if(NOT v BETWEEN {spec.metric_lo} AND {spec.metric_hi})").alias("n_metric"),
    )
    metric_name = _lit(metric or "")
    findings = [
        _finding_row("null_rate", "column_name", "n_null * 100D / n", False, "n_null > 0"),
        _finding_row("percent_range", "column_name", "n_pct", False, f"{_in(pct)} AND n_pct > 0"),
        _finding_row("epa_range", "column_name", "n_metric", False,
                     f"column_name = {metric_name} AND n_metric > 0" if metric else "false"),
    ]
    per_row = per_col.selectExpr("inline(array(" + ", ".join(findings) + "))").where("keep").drop("keep")
    overall = [_finding_row("total_rows", "''", "n", False, "true")]
    if metric:
        overall.append(_finding_row("unmatched", "''", "try_divide((n - n_metric) * 100D, n)", False, "true"))
    totals = df.agg(F.count(F.lit(1)).alias("n"), F.count(F.col(metric) if metric else F.lit(1)).alias("n_metric"))
    per_row = totals.selectExpr("inline(array(" + ", ".join(overall) + "))").drop("keep").unionByName(per_row)

    p = ident(spec.period_col)
    seasons = (df.groupBy(spec.period_col).agg(F.count(F.lit(1)).alias("n"))
                 .where(f"NOT n BETWEEN {spec.rows_lo} AND {spec.rows_hi}")
                 .selectExpr("'season_rows' AS check", f"CAST({p} AS STRING) AS subject",
                             "CAST(n AS DOUBLE) AS value", "false AS fatal"))
    subject = " || '|' || ".join(f"CAST({ident(k)} AS STRING)" for k in spec.key_cols)
    keys = (df.groupBy(*spec.key_cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .selectExpr("'duplicate_key' AS check", f"{subject} AS subject",
                          "CAST(n AS DOUBLE) AS value", "true AS fatal"))
    return per_row.unionByName(seasons).unionByName(keys)


def _finding_row(check: str, subject: str, value: str, fatal: bool, keep: str) -> str:
    """SQL text of one report row built from columns of a per-column aggregate."""
    return (f"named_struct('check', {_lit(check)}, 'subject', CAST({subject} AS STRING), "
            f"'value', CAST({value} AS DOUBLE), 'fatal', {str(fatal).lower()}, 'keep', {keep})")


# ------------------------------------------------------------------ feature table

def _rolling_present(df: DataFrame, spec: FeatureSpec) -> list[str]:
    return [c for c in (rolling_name(s, n) for n in spec.windows for s in spec.rolling_stats)
            if c in df.columns]


def _history_present(df: DataFrame, spec: FeatureSpec) -> list[str]:
    rolling, trend, std = history_columns(spec)
    return [c for c in rolling + trend + std if c in df.columns]


def audit_first_season_nulls(df: DataFrame, spec: FeatureSpec = FEATURES) -> DataFrame:
    """Per rolling column: rows on a first season where it holds a value (fatal when any)."""
    out = _per_column(df, _rolling_present(df, spec), "n_violations",
                      "count_if(experience = 1 AND NOT is_null)", ids=["experience"])
    return out.withColumn("fatal", F.col("n_violations") > 0)


def audit_history_complete(df: DataFrame, spec: FeatureSpec = FEATURES) -> DataFrame:
    """Per rolling, trend and volatility column: rows after the first season where it is null."""
    out = _per_column(df, _history_present(df, spec), "n_missing",
                      "count_if(experience > 1 AND is_null)", ids=["experience"])
    return out.withColumn("fatal", F.col("n_missing") > 0)


def audit_infinite(df: DataFrame) -> DataFrame:
    """Per numeric column (booleans excluded): rows holding plus or minus infinity."""
    out = _per_column(df, numeric_columns(df), "n_infinite", "count_if(abs(v) = double('inf'))")
    return out.withColumn("fatal", F.col("n_infinite") > 0)


def audit_target_nulls(df: DataFrame, spec: FeatureSpec = FEATURES) -> DataFrame:
    """Per target column: null fraction against ``1.1 / distinct seasons``."""
    targets = [t for t in target_columns(spec) if t in df.columns]
    structs = [f"named_struct('column_name', {_lit(t)}, 'null_fraction', "
               f"CAST(try_divide(count_if({ident(t)} IS NULL), count(1)) AS DOUBLE))" for t in targets]
    agg = df.agg(F.expr("array(" + ", ".join(structs) + ")").alias("r"),
                 F.count_distinct(spec.period_col).alias("n_seasons"))
    return agg.selectExpr("inline(r)", "n_seasons").selectExpr(
        "column_name", "null_fraction", "n_seasons",
        f"CAST(try_divide({spec.target_null_slack}D, n_seasons) AS DOUBLE) AS limit",
        f"coalesce(null_fraction > try_divide({spec.target_null_slack}D, n_seasons), false) AS warn")


def feature_summary_stats(df: DataFrame) -> DataFrame:
    """Per numeric column: nulls, infinities, and count, mean, sample stddev, min, max of the
    finite values. One pass over a long (column, value) form."""
    long = long_form(df, numeric_columns(df))
    fin = "CASE WHEN abs(v) != double('inf') THEN v END"
    found = long.groupBy("column_name").agg(
        F.expr("count_if(v IS NULL)").alias("n_null"),
        F.expr("count_if(abs(v) = double('inf'))").alias("n_infinite"),
        F.expr(f"count({fin})").alias("n_values"),
        F.expr(f"avg({fin})").alias("mean"),
        F.expr(f"stddev_samp({fin})").alias("stddev"),
        F.expr(f"min({fin})").alias("min"),
        F.expr(f"max({fin})").alias("max"),
    )
    return _every(numeric_columns(df), "column_name", found, ["n_null", "n_infinite", "n_values"])


def feature_columns(df: DataFrame, input_cols: Sequence[str] | None = None,
                    spec: FeatureSpec = FEATURES) -> list[str]:
    """Numeric or boolean columns that are neither inputs nor targets.

    Without ``input_cols``, the inputs are the columns before ``valid_target``, the first
    column the feature stage appends.
    """
    if input_cols is None:
        names = df.columns
        input_cols = names[: names.index("valid_target")] if "valid_target" in names else []
    inputs = set(input_cols)
    targets = set(target_columns(spec))
    return [c for c in numeric_columns(df, include_boolean=True)
            if c not in inputs and c not in targets and not c.startswith("target_")]


def _finite_sql(c: str) -> str:
    v = f"CAST({ident(c)} AS DOUBLE)"
    return f"CASE WHEN abs({v}) != double('inf') THEN {v} END"


def _pair_correlations(df: DataFrame, features: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """Pearson correlation of every (feature, target) pair over rows where both are finite.

    Features are exploded to a long form (one row per row and feature) and each target
    stays a column, so one aggregate grouped by feature yields every pair.
    """
    schema = "feature STRING, target STRING, n_pairs BIGINT, corr DOUBLE"
    if not features or not targets:
        return df.sparkSession.createDataFrame([], schema)
    explode = "inline(array(" + ", ".join(
        f"named_struct('feature', {_lit(f)}, 'x', {_finite_sql(f)})" for f in features) + "))"
    long = df.selectExpr(explode, *[f"{_finite_sql(t)} AS {ident(t)}" for t in targets])
    aggs = []
    for i, t in enumerate(targets):
        y = ident(t)
        aggs += [f"regr_count({y}, x) AS n{i}", f"regr_sxx({y}, x) AS sxx{i}",
                 f"regr_syy({y}, x) AS syy{i}", f"regr_sxy({y}, x) AS sxy{i}"]
    agg = _every(features, "feature", long.groupBy("feature").agg(*[F.expr(a) for a in aggs]), [])
    pairs = []
    for i, t in enumerate(targets):
        corr = (f"CASE WHEN n{i} >= 2 AND sxx{i} > 0 AND syy{i} > 0 "
                f"THEN least(greatest(sxy{i} / sqrt(sxx{i} * syy{i}), -1D), 1D) END")
        pairs.append(f"named_struct('target', {_lit(t)}, 'n_pairs', CAST(coalesce(n{i}, 0) AS BIGINT), "
                     f"'corr', CAST({corr} AS DOUBLE))")
    return agg.selectExpr("feature", "inline(array(" + ", ".join(pairs) + "))")


def feature_target_correlation(df: DataFrame, input_cols: Sequence[str] | None = None,
                               spec: FeatureSpec = FEATURES) -> DataFrame:
    """Pearson correlation of every feature with every next-season target."""
    targets = [t for t in target_columns(spec) if t in df.columns]
    return _pair_correlations(df, feature_columns(df, input_cols, spec), targets)


def shuffle_columns(df: DataFrame, cols: Sequence[str], seed: int = 42, bucket_rows: int = 10_000) -> DataFrame:
    """Permute each listed column independently across rows, reproducibly for a seed.

    Rows are hashed into groups of about ``bucket_rows``; within a group they are ordered by a hash of
    the row, the seed and the column, and each row takes the next row's value (the last
    takes the first's). This is a permutation, so each column keeps its multiset of
    values, and no single task sorts the whole table.
    """
    buckets = 1 + df.count() // bucket_rows
    row = "xxhash64(" + ", ".join(ident(c) for c in df.columns) + ")"
    out = df.selectExpr("*", f"{row} AS __row").selectExpr(
        "*", f"pmod(xxhash64(__row, {int(seed)}), {int(buckets)}) AS __bucket")
    exprs = []
    for c in cols:
        w = f"PARTITION BY __bucket ORDER BY xxhash64(__row, {int(seed)}, {_lit(c)}), __row"
        nxt = f"lead({ident(c)}) OVER ({w})"
        first = f"first({ident(c)}) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        is_last = f"lead(1) OVER ({w}) IS NULL"
        exprs.append(f"CASE WHEN {is_last} THEN {first} ELSE {nxt} END AS {ident(c)}")
    keep = [ident(c) for c in df.columns if c not in set(cols)]
    return out.selectExpr(*keep, *exprs).select(*[ident(c) for c in df.columns])


def audit_shuffled_correlation(df: DataFrame, input_cols: Sequence[str] | None = None,
                               spec: FeatureSpec = FEATURES, seed: int = 42) -> DataFrame:
    """Correlation of each feature with each independently shuffled target, and a warning
    when its magnitude exceeds the limit. Shuffling destroys real relationships, so a
    warning points at a feature that correlates with noise."""
    targets = [t for t in target_columns(spec) if t in df.columns]
    features = feature_columns(df, input_cols, spec)
    shuffled = shuffle_columns(df.select(*[ident(c) for c in features + targets]), targets, seed)
    pairs = _pair_correlations(shuffled, features, targets)
    return pairs.withColumn("warn", F.coalesce(F.abs("corr") > spec.shuffled_corr_limit, F.lit(False)))


def validate_features(df: DataFrame, spec: FeatureSpec = FEATURES) -> DataFrame:
    """Every feature-table finding in report form.

    Missing targets, first-season values, infinities and incomplete history are fatal;
    row counts and target null rates are informational. Per-column findings come from
    one aggregate over the table's long form; the number of distinct seasons is taken
    in the same aggregate, so no join is needed.
    """
    spark = df.sparkSession
    schema = "check STRING, subject STRING, value DOUBLE, fatal BOOLEAN"
    targets = target_columns(spec)
    missing = spark.createDataFrame([("missing_target", t, 0.0, True) for t in targets if t not in df.columns],
                                    schema)
    present = [t for t in targets if t in df.columns]
    rolling = _rolling_present(df, spec)
    history = _history_present(df, spec)
    numeric = numeric_columns(df)
    cols = list(dict.fromkeys(present + rolling + history + numeric))
    p = ident(spec.period_col)
    per_col = long_form(df, cols, ids=["experience", spec.period_col]).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("count_if(is_null)").alias("n_null"),
        F.expr(f"count(DISTINCT {p})").alias("n_seasons"),
        F.expr("count_if(experience = 1 AND NOT is_null)").alias("n_first"),
        F.expr("count_if(experience > 1 AND is_null)").alias("n_later_null"),
        F.expr("count_if(abs(v) = double('inf'))").alias("n_inf"),
    )
    frac = "try_divide(CAST(n_null AS DOUBLE), n)"
    findings = [
        _finding_row("target_nulls", "column_name", frac, False,
                     f"{_in(present)} AND coalesce({frac} > {spec.target_null_slack}D / n_seasons, false)"),
        _finding_row("first_season_value", "column_name", "n_first", True, f"{_in(rolling)} AND n_first > 0"),
        _finding_row("infinite", "column_name", "n_inf", True, f"{_in(numeric)} AND n_inf > 0"),
        _finding_row("history_missing", "column_name", "n_later_null", True,
                     f"{_in(history)} AND n_later_null > 0"),
    ]
    per_row = per_col.selectExpr("inline(array(" + ", ".join(findings) + "))").where("keep").drop("keep")
    seasons = (df.groupBy(spec.period_col).agg(F.count(F.lit(1)).alias("n"))
                 .selectExpr("'season_rows' AS check", f"CAST({p} AS STRING) AS subject",
                             "CAST(n AS DOUBLE) AS value", "false AS fatal"))
    total = df.agg(F.count(F.lit(1)).alias("n")).selectExpr(
        "'total_rows' AS check", "'' AS subject", "CAST(n AS DOUBLE) AS value", "false AS fatal")
    return missing.unionByName(total).unionByName(per_row).unionByName(seasons)


def audit_feature_leakage(panel: DataFrame, build: Callable[[DataFrame, FeatureSpec], DataFrame],
                          spec: FeatureSpec = FEATURES) -> DataFrame:
    """Find features that draw on later periods, by working each one out again without them.

    ``build`` adds the feature columns to every row of a panel. It runs once over the whole panel
    and once over copies of each entity's rows, one copy for each of its periods with the rows up
    to then. Rows with a valid target are compared. One row for each feature: ``n_rows`` compared,
    ``n_changed``, and ``leaks``. Nulls equal each other, and doubles may differ by a relative 1e-9.

    An entity has few periods, so the copies stay a small multiple of the panel.
    """
    entity, period = ident(spec.entity_col), ident(spec.period_col)
    order = [c for c in [*spec.tie_break_cols, *panel.columns] if c in panel.columns and c not in (spec.entity_col, spec.period_col)]
    w = f"PARTITION BY {entity} ORDER BY " + ", ".join(f"{ident(c)} ASC NULLS FIRST" for c in [spec.period_col, *dict.fromkeys(order)])
    rows = panel.where(F.col(spec.entity_col).isNotNull()).selectExpr("*", f"row_number() OVER ({w}) AS __row")
    whole = build(rows, spec).where("valid_target")
    features = feature_columns(whole, rows.columns, spec)
    times = rows.selectExpr(f"{entity} AS __of", f"{period} AS __until").distinct()
    copies = (rows.join(times, (F.col(spec.entity_col) == F.col("__of")) & (F.col(spec.period_col) <= F.col("__until")))
                  .withColumn("__copy", F.struct("__of", "__until")).drop("__of"))
    again = build(copies, replace(spec, entity_col="__copy")).where(F.col(spec.period_col) == F.col("__until"))
    old = whole.selectExpr(f"{entity} AS __of", "__row", *[f"CAST({ident(c)} AS DOUBLE) AS a{i}" for i, c in enumerate(features)])
    new = again.selectExpr(f"{entity} AS __of", "__row", *[f"CAST({ident(c)} AS DOUBLE) AS b{i}" for i, c in enumerate(features)])
    changed = [f"named_struct('feature', {_lit(c)}, 'n_rows', count(1), 'n_changed', count_if(NOT (a{i} <=> b{i} OR coalesce("
               f"abs(a{i}) < double('inf') AND abs(b{i}) < double('inf') AND abs(a{i} - b{i}) <= 1e-9D * greatest(abs(a{i}), abs(b{i})), false))))"
               for i, c in enumerate(features)]
    found = old.join(new, ["__of", "__row"]).agg(F.expr("array(" + ", ".join(changed) + ")").alias("r"))
    return found.selectExpr("inline(r)").withColumn("leaks", F.col("n_changed") > 0)

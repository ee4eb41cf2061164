"""Strict parsing of numbers stored as text.

Stat files hold numbers as text with junk mixed in (``1,234``, ``12.5%``, ``1d``, ``N/A``).
A value counts as a number only when its trimmed text is a plain decimal numeral with
an optional sign, fraction and exponent. ``try_cast`` alone is not enough, because it
accepts ``1d`` and ``2f`` as numbers, so the text is matched against a pattern first.

Expressions are built as SQL text (``*_sql``) and parsed once on the JVM; a wide table
then costs one call per column instead of one per operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Written without backslashes so it reads the same in
# Python, Spark SQL and DuckDB literals.
NUMERAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def trim_ws_sql(expr: str) -> str:
    """SQL text that strips leading and trailing white space, tabs included."""
    return f"regexp_replace({expr}, '^\\\\s+|\\\\s+$', '')"


def numeral_sql(expr: str) -> str:
    """SQL text parsing ``expr`` by the numeral rule; junk and overflow give null."""
    t = trim_ws_sql(expr)
    v = f"CASE WHEN {t} RLIKE '{NUMERAL_PATTERN}' THEN try_cast({t} AS DOUBLE) END"
    return f"CAST(CASE WHEN abs({v}) != double('inf') THEN {v} END AS DOUBLE)"


def trim_ws(name: str) -> Column:
    """Strip leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.expr(trim_ws_sql(ident(name)))


def nan_to_null(c: str | Column) -> Column:
    """Map NaN to null so that averages and comparisons skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def numeral(name: str) -> Column:
    """Parse the text column ``name`` as a double by the numeral rule."""
    return F.expr(numeral_sql(ident(name)))

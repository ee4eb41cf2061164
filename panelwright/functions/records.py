"""Split ``W-L-T`` record text into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.numerals import ident, numeral_sql


def record_part_sql(expr: str, index: int, sep: str = "-") -> str:
    """SQL text for the ``index``-th (0-based) part of a separated record, 0 when missing.

    ``get`` is used rather than ``[]`` because array indexing raises on a short array
    under ANSI mode.
    """
    return f"coalesce({numeral_sql(f'get(split({expr}, {sep!r}), {index})')}, 0D)"


def record_part(name: str, index: int, sep: str = "-") -> Column:
    """The ``index``-th part of the record column ``name`` by the numeral rule, else 0."""
    return F.expr(record_part_sql(ident(name), index, sep))

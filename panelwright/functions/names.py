"""Initial-dot-surname linkage keys for player names.

Season tables spell names out (``Joe Flacco``) while play-by-play data abbreviates
them (``J.Flacco``). Both map to ``j.flacco``. Rules, the first that applies wins:

1. Null stays null; any other name is trimmed of white space and lower-cased.
2. A name with a dot and no space character: its first character, a dot, and all
   that follows its first dot (``Ty.Taylor`` -> ``t.taylor``).
3. Otherwise split on white space and drop trailing suffix tokens (outer dots ignored).
   With two or more tokens left: the first token's initial, a dot, and the last token,
   both without outer dots.
4. Otherwise the trimmed, lower-cased name, suffix included.

An empty initial (``.Smith``) gives a null key. The key is one native SQL expression
(a higher-order ``aggregate`` finds the last non-suffix token); there is no UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.config import NAME_SUFFIXES
from panelwright.functions.numerals import ident, trim_ws_sql


def _strip_dots(expr: str) -> str:
    return f"regexp_replace({expr}, '^[.]+|[.]+$', '')"


def name_key_sql(expr: str, suffixes: Sequence[str] = NAME_SUFFIXES) -> str:
    """SQL text for the linkage key of the name expression ``expr``."""
    t = f"lower({trim_ws_sql(expr)})"
    dot = f"instr({t}, '.')"
    dotted = f"CASE WHEN {dot} > 1 THEN concat(substr({t}, 1, 1), '.', substr({t}, {dot} + 1)) END"
    tokens = f"split({t}, '\\\\s+')"
    suffix_list = "array(" + ", ".join(f"'{s}'" for s in suffixes) + ")"
    keep = (f"aggregate(sequence(1, size({tokens})), 0, (acc, i) -> "
            f"CASE WHEN array_contains({suffix_list}, {_strip_dots(f'element_at({tokens}, i)')}) "
            f"THEN acc ELSE i END)")
    initial = f"substr({_strip_dots(f'element_at({tokens}, 1)')}, 1, 1)"
    last = _strip_dots(f"element_at({tokens}, greatest({keep}, 1))")
    spaced = (f"CASE WHEN {keep} >= 2 THEN "
              f"CASE WHEN {initial} != '' THEN concat({initial}, '.', {last}) END "
              f"ELSE {t} END")
    return (f"CASE WHEN {expr} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN {dot} > 0 AND instr({t}, ' ') = 0 THEN {dotted} "
            f"ELSE {spaced} END")


def name_key(name: str, suffixes: Sequence[str] = NAME_SUFFIXES) -> Column:
    """Column expression for the linkage key of the name column ``name``."""
    return F.expr(name_key_sql(ident(name), suffixes))

"""Document fingerprints by winnowing, in built-in functions only.

Every run of ``gram`` words is hashed; from every ``window`` runs in a row the smallest hash
is kept, the rightmost one on ties, with its position. Two texts that share
``window + gram - 1`` words in a row therefore always share a kept hash, and how many kept
hashes two texts share tells how alike they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A kept hash and its position share one number: 31 bits of hash, then the position from the far end.
FAR_END = (1 << 32) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def winnow(text: Column, gram: int = 5, window: int = 8) -> Column:
    """The kept hashes of a text with their positions, in text order, as an array of numbers.

    ``mark_hashes`` and ``mark_positions`` take them apart. Words are lower-cased and split at
    white space. A text with fewer words than a run is one run, and one with fewer runs than a
    window keeps the smallest of them, so every text keeps at least one; null counts as empty.
    """
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")

    def number(w: Column, i: Column) -> Column:
        run = F.hash(*[F.get(w, i + j) for j in range(gram)]).bitwiseAND(F.lit((1 << 31) - 1))
        return F.shiftleft(run.cast("long"), 32).bitwiseOR(F.lit(FAR_END) - i)

    runs = _let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - gram, F.lit(0))), lambda i: number(w, i)))
    # Of equal hashes the rightmost has the smaller number, so it is the least of its window.
    return _let(runs, lambda r: F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(r) - window, F.lit(0))),
        lambda i: F.least(*[F.get(r, i + j) for j in range(window)]))))


def mark_hashes(marks: Column) -> Column:
    """The kept hashes of ``winnow``, 31 bits each."""
    return F.transform(marks, lambda m: F.shiftright(m, 32).cast("int"))


def mark_positions(marks: Column) -> Column:
    """The word, counted from 0, at which each kept run starts."""
    return F.transform(marks, lambda m: F.lit(FAR_END) - m.bitwiseAND(F.lit(FAR_END)))


def likeness(a: Column, b: Column) -> Column:
    """Shared part, 0 to 1, of all different hashes that two texts keep."""
    return _let(F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)),
                lambda n: _let(F.size(F.array_intersect(a, b)), lambda both: both / (n - both)))


def fingerprint_text(hashes: Column) -> Column:
    """Kept hashes as text: 8 hex digits each, in text order."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint edited texts and compare them, and a neighbour, with the original.

    ``docs`` has ``doc_id``, ``n_chars``, ``hashes`` (of the original text), ``edited`` (a text;
    null counts as empty) and ``next_hashes``; every row gives one row. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints as text, ``near_edited`` and ``near_next``.
    """
    marked = docs.select("doc_id", "n_chars", "hashes", "next_hashes",
                         F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
                         mark_hashes(winnow(F.col("edited"))).alias("changed"))
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("hashes")).alias("fingerprint"),
        fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("changed")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))

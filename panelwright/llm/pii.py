"""Personal data in texts: exact patterns, and a conditional random field for other spellings.

Patterns find e-mail and IP addresses, card and phone numbers. A linear-chain conditional random
field over word shapes, trained from ``pii_examples``, adds spans that the patterns miss, such as
phone numbers without a country code. Only words with a digit or ``@`` can belong to personal
data, so each run of such words is decoded on its own, many runs at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.pii_examples import EXAMPLES
from panelwright.llm.staging import text_portions

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Most words of one span: each has a digit or ``@``, and a card number has 19 digits.
LONGEST = 19
SIGNAL = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
BRACKET = re.compile(r"\[(\w+) ([^\]]+)\]|(\S+)")

Span = tuple[str, int, int]


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def is_card(text: str) -> bool:
    """13 to 19 digits that pass the Luhn check."""
    d = _digits(text)
    return 13 <= len(d) <= 19 and (sum(d[-1::-2]) + sum(2 * x - 9 * (x > 4) for x in d[-2::-2])) % 10 == 0


def _is_ip(parts: list[str]) -> bool:
    short = [p.lstrip("0") for p in parts]
    return len(parts) == 4 and all(len(p) < 3 or len(p) == 3 and p <= "255" for p in short)


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def _addresses(text: str) -> Iterator[Span]:
    for chain in DOTTED.finditer(text):
        parts, at = chain[0].split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            size = sum(map(len, four)) + 3
            if _is_ip(four):
                yield "ip", at, at + size
            at += size + 1


def pattern_spans(text: str) -> list[Span]:
    """All (kind, start, end) the patterns find, by kind and start; kinds may overlap.

    Each kind's matches run from left to right without overlap; a match that fails its check
    (address parts up to 255, Luhn, number of digits) is dropped and not tried again.
    """
    if not SIGNAL.search(text):
        return []
    cards = (("card", *m.span()) for m in CARD.finditer(text) if is_card(m[0]))
    phones = (("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    return [*_emails(text), *_addresses(text), *cards, *phones]


@lru_cache(1 << 14)
def word_features(word: str) -> tuple[str, ...]:
    """Shape features: digits as 9, letters as a, repeated letters once; and the same with runs of digits once.

    The whole word counts; of more than 20 digits in a row, 20 are written.
    """
    shape = re.sub(r"9{20,}", "9" * 20, re.sub(r"a+", "a", re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", word))))
    core = shape.strip(".,;:!?\"'<>")
    n = sum("0" <= c <= "9" for c in word)
    outline = re.sub(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", "a@a.a", re.sub("9+", "9", core))
    return (f"shape {core}", f"outline {outline}", f"digits {min(n, 20)}", f"marks {''.join(sorted(set(core) - {'a', '9'}))}", f"starts {core[:1]}")


class ShapeModel:
    """A linear-chain conditional random field; label 0 is ordinary text, the others are KINDS."""

    def __init__(self, features: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.features, self.weights, self.moves = features, weights, moves

    def emissions(self, words: Iterable[str]) -> np.ndarray:
        """A score for each word and label."""
        known = [[self.features[f] for f in word_features(w) if f in self.features] for w in words]
        return np.array([self.weights[k].sum(0) for k in known]).reshape(-1, len(KINDS) + 1)

    def decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        """The best labels of each run of words (Viterbi), runs of like length together."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
        order = sorted((i for i, r in enumerate(runs) if r), key=lambda i: len(runs[i]))
        while order:
            batch = [i for i in order[:512] if len(runs[i]) <= 2 * len(runs[order[0]])]
            order = order[len(batch):]
            steps = len(runs[batch[-1]])
            score = np.zeros((len(batch), steps, len(KINDS) + 1))
            score[:, :, 1:] = -1e9  # past its end, a run is ordinary text
            for row, i in zip(score, batch):
                row[:len(runs[i])] = self.emissions(runs[i])
            best = score[:, 0] + self.moves[0]
            back = np.zeros(score.shape, int)
            for t in range(1, steps):
                paths = best[:, :, None] + self.moves
                back[:, t] = paths.argmax(1)
                best = paths.max(1) + score[:, t]
            label = (best + self.moves[:, 0]).argmax(1)
            for t in range(steps - 1, -1, -1):
                score[:, t, 0] = label
                label = back[np.arange(len(batch)), t, label]
            for row, i in zip(score, batch):
                out[i] = row[:len(runs[i]), 0].astype(int)
        return out


def _labelled(line: str) -> tuple[list[str], list[int]]:
    words, labels = [], []
    for m in BRACKET.finditer(line):
        for word in (m[2] or m[3]).split():
            words.append(word)
            labels.append(KINDS.index(m[1]) + 1 if m[1] else 0)
    return words, labels


def train_shapes(examples: Iterable[str] = EXAMPLES, rounds: int = 150, rate: float = 0.3, decay: float = 1e-3) -> ShapeModel:
    """Fit the field to labelled lines by gradient ascent on the likelihood of their labels."""
    runs = []
    for words, labels in map(_labelled, examples):
        signal = [bool(SIGNAL.search(w)) for w in words] + [False]
        start = None
        for i, s in enumerate(signal):
            if s and start is None:
                start = i
            elif not s and start is not None:
                runs.append((words[start:i], labels[start:i]))
                start = None
    features: dict[str, int] = {}
    coded = [([[features.setdefault(f, len(features)) for f in word_features(w)] for w in words], labels) for words, labels in runs]
    k = len(KINDS) + 1
    weights, moves = np.zeros((len(features), k)), np.zeros((k, k))
    steps = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    for _ in range(rounds):
        up, across = -decay * weights, -decay * moves
        for words, labels in coded:
            score = np.exp(np.array([weights[w].sum(0) for w in words]))
            step = np.exp(moves)
            ahead, behind = [step[0] * score[0]], [step[:, 0]]
            for s in score[1:]:
                ahead.append(ahead[-1] @ step * s)
            for s in score[:0:-1]:
                behind.append(step @ (s * behind[-1]))
            behind.reverse()
            total = ahead[-1] @ step[:, 0]
            chain = [0, *labels, 0]
            for a, b in zip(chain, chain[1:]):
                across[a, b] += 1
            for i, (w, label) in enumerate(zip(words, labels)):
                share = ahead[i] * behind[i] / total
                up[w, label] += 1
                up[w] -= share
                across -= np.outer(ahead[i - 1], score[i] * behind[i]) * step / total if i else np.outer(np.eye(k)[0], share)
            across[:, 0] -= ahead[-1] * step[:, 0] / total
        for value, grown, gradient in ((weights, steps[0], up), (moves, steps[1], across)):
            grown += gradient ** 2
            value += rate * gradient / np.sqrt(grown)
    return ShapeModel(features, weights, moves)


def _fits(kind: str, text: str) -> bool:
    """The same checks as for patterns, whatever the spelling."""
    if kind == "card":
        return is_card(text)
    if kind == "phone":
        return 9 <= len(_digits(text)) <= 15
    if kind == "ip":
        return _is_ip(text.split("."))
    return "@" in text[1:-1]


class Taken:
    """Spans in order of their starts, with the furthest end so far, to find quickly what is free beside them."""

    def __init__(self, spans: list[Span]):
        places = sorted((s, e) for _, s, e in spans)
        self.starts = [s for s, _ in places]
        self.ends = list(accumulate((e for _, e in places), max))

    def free(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return not before or self.ends[before - 1] <= start


def _parts(kind: str, text: str, words: list[tuple[int, int]], taken: Taken) -> list[Span]:
    """Cut neighbouring words of one kind into spans that pass its check and lie beside those ``taken``.

    As many words as possible are covered, then as few line breaks, by as few spans.
    """
    best: list[tuple[tuple[int, int, int], int, Span | None]] = [((0, 0, 0), 0, None)]
    for b in range(1, len(words) + 1):
        found = (best[b - 1][0], b - 1, None)
        for a in range(max(0, b - LONGEST), b):
            start, end = words[a][0], words[b - 1][1]
            while start < end and not (text[start].isalnum() or text[start] in "(+"):
                start += 1
            while end > start and not text[end - 1].isalnum():
                end -= 1
            covered, breaks, spans = best[a][0]
            rank = (covered + b - a, breaks - text.count("\n", start, end), spans - 1)
            if rank > found[0] and _fits(kind, text[start:end]) and taken.free(start, end):
                found = (rank, a, (kind, start, end))
        best.append(found)
    out, at = [], len(words)
    while at:
        _, at, span = best[at]
        if span:
            out.append(span)
    return out[::-1]


def find_spans(texts: list[str], model: ShapeModel) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the pattern spans and the spans that the model adds beside them."""
    base = [pattern_spans(t) for t in texts]
    runs, places = [], []
    for i, text in enumerate(texts):
        if not SIGNAL.search(text):
            continue
        last = False
        for m in WORD.finditer(text):
            if signal := SIGNAL.search(m[0]) is not None:
                if not last:
                    runs.append([])
                    places.append((i, []))
                runs[-1].append(m[0])
                places[-1][1].append(m.span())
            last = signal
    added: list[list[Span]] = [[] for _ in texts]
    taken = [Taken(spans) for spans in base]
    for (i, where), labels in zip(places, model.decode(runs)):
        cuts = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            if labels[a]:
                added[i] += _parts(KINDS[labels[a] - 1], texts[i], where[a:b], taken[i])
    return list(zip(base, added))


def _listed(spans: Iterable[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), *x[1:])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (doc_id, text); a null text counts as empty.

    Returns ``doc_id``, the number of pattern spans by kind, ``base_sha256`` (hash of their list)
    and ``spans``, the list of all spans, the model's included, as ``kind:start:end`` in code
    points, by kind and start. Repeated rows are searched each; further columns are not read.
    """
    model = train_shapes()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_portions(batches):
            rows = []
            for doc_id, (base, added) in zip(batch["doc_id"], find_spans([t or "" for t in batch["text"]], model)):
                counts = [sum(k == kind for k, *_ in base) for kind in KINDS]
                rows.append((doc_id, *counts, sha256(_listed(base).encode()).hexdigest(), _listed([*base, *added])))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id long, {counts}, base_sha256 string, spans string")


def mask(text: str, spans: Iterable[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; other rows and columns stay as they are.

    Only the texts pass through Python. ``n_chars``, if there, follows the new length of a masked
    text. Null texts stay null.
    """
    model = train_shapes()

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        out = []
        for rows in text_portions([pd.DataFrame({"text": texts})]):
            found = find_spans([t or "" for t in rows["text"]], model)
            out += [t if t is None else mask(t, [*base, *added]) for t, (base, added) in zip(rows["text"], found)]
        return pd.Series(out, dtype=object)

    masked = docs.withColumn("__masked", hide("text"))
    changed = {"text": F.col("__masked")}
    if "n_chars" in docs.columns:
        length = F.length("__masked").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("__masked") != F.col("text"), length).otherwise(F.col("n_chars"))
    return masked.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])

"""Quality classifier: perplexity under an interpolated, modified Kneser-Ney model of trusted text.

The model predicts each character from the ``ORDER - 1`` before it. Its n-grams stay in tables
sharded by context and grow with the trusted text. Documents look n-grams up by joins with these
shards. Only the most frequent n-grams, at most ``2 ** HOT_BITS`` of them, are also sent to every
executor with their finished probabilities: that settles nearly all characters where the text is
read, so only rarer n-grams are shuffled. What a document scores does not depend on that number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.llm.staging import bits_at, collect_bits, stage_table, text_portions

#: Characters in the longest n-grams.
ORDER = 5
#: Places in the table of n-grams that executors hold, as a power of two; one takes 12 bytes.
HOT_BITS = 22
#: Equal chances over all code points, below the lowest order.
FLOOR = 1 / 0x110000
#: Size of the tables that tell trusted documents by a hash of their id, as a power of two. In
#: smaller ones more documents share a place with others and are joined; no result changes.
PLACE_BITS = 26
#: One in so many trusted documents does not train the model but sets the limits.
HELD_OUT = 8
#: Characters read at a time; bounds the memory of a task.
PORTION = 1 << 20
_START = "\n" * (ORDER - 1)
_FACTORS = np.random.default_rng(1).integers(1 << 62, 1 << 63, ORDER, np.uint64) * np.uint64(2) + np.uint64(1)


def _keys(points: np.ndarray) -> np.ndarray:
    """A 64-bit key for the n-gram that begins at each code point."""
    n = len(points) - ORDER + 1
    out = np.zeros(n, np.uint64)
    for i, factor in enumerate(_FACTORS):
        out += points[i:i + n] * factor
    return out


def read_grams(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts in one string, where in it the n-gram of each character begins, and its key.

    Each text follows ``ORDER - 1`` line breaks, so every character has an n-gram that ends with it.
    """
    joined = "".join(_START + t for t in texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)) * (ORDER - 1), sizes)
    if not len(starts):
        return joined, starts, np.zeros(0, np.uint64)
    return joined, starts, _keys(np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64))[starts]


@F.pandas_udf(T.LongType())
def gram_key(grams: pd.Series) -> pd.Series:
    """The key that ``read_grams`` gives each n-gram, as a signed number."""
    points = np.frombuffer("".join(grams).encode("utf-32-le"), "<u4").astype(np.uint64)
    return pd.Series((points.reshape(-1, ORDER) @ _FACTORS).view(np.int64))


def count_grams(texts: DataFrame) -> DataFrame:
    """``(gram, n)``: how often each n-gram occurs in the column ``text``."""
    return _count_chosen(texts).select("gram", "n")


def _count_chosen(texts: DataFrame, table=None) -> DataFrame:
    """``(gram, n, every)``: ``every`` counts all texts, and ``n`` those whose ``slot`` is set in ``table``.

    ``table`` is a broadcast table of ``collect_bits``; without it ``n`` counts all texts too.
    ``n`` is exact. ``every`` only ranks n-grams, so it leaves out those that a portion of the text
    holds once and ``n`` does not count: most are rare.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_portions(batches, PORTION):
            joined, starts, keys = read_grams(list(batch["text"]))
            _, first, which, every = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            n = every
            if table is not None:
                chosen = bits_at(table.value, batch["slot"].to_numpy().astype(np.uint64))
                n = np.bincount(which[np.repeat(chosen, [len(t) for t in batch["text"]])], minlength=len(first))
            used = (n > 0) | (every > 1)
            grams = pd.Series([joined[i:i + ORDER] for i in starts[first[used]].tolist()], dtype=object)
            yield pd.DataFrame({"gram": grams, "n": n[used], "every": every[used]})

    columns = ["text"] if table is None else ["slot", "text"]
    parts = texts.where("text is not null").select(*columns).mapInPandas(count, "gram string, n long, every long")
    return parts.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("every").alias("every"))


def count_trusted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``count_grams`` over the documents named by ``trusted`` (trusted_id)."""
    return count_documents(docs, trusted).where("n > 0").select("gram", "n")


def count_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(gram, n, every)`` in one pass: ``n`` as in ``count_trusted``, ``every`` over all documents, without moving most texts.

    Each document has one of ``2 ** PLACE_BITS`` places by a hash of its id. Where all documents
    of a place are trusted, or none, the place decides. Only texts from the other places are
    joined with the trusted ids. Each stage needs one Python worker for a task, which keeps memory low.
    """
    placed = docs.select("doc_id", "text", F.xxhash64("doc_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("slot"))
    ids = placed.select("doc_id", "slot").join(trusted, F.col("doc_id") == F.col("trusted_id"), "left")
    known = F.col("trusted_id").isNotNull()
    places = stage_table(ids.groupBy("slot").agg(F.every(known).alias("all"), F.some(known).alias("any")).where("any"), "trusted_places")
    sure, mixed = (docs.sparkSession.sparkContext.broadcast(collect_bits(places.where(rows), PLACE_BITS)) for rows in ("all", "not all"))

    @F.pandas_udf("boolean")
    def shared(slots: pd.Series) -> pd.Series:
        return pd.Series(bits_at(mixed.value, slots.to_numpy().astype(np.uint64)))

    others = placed.where(shared("slot")).join(trusted, F.col("doc_id") == F.col("trusted_id"), "leftsemi").select("text")
    more = count_grams(stage_table(others, "shared_places")).select("gram", "n", F.lit(0).cast("long").alias("every"))
    return _count_chosen(placed, sure).unionAll(more).groupBy("gram").agg(F.sum("n").alias("n"), F.sum("every").alias("every"))


def discounted(counts: DataFrame) -> DataFrame:
    """One row for each ``context``: what its next characters keep, and what it leaves to the lower order.

    ``counts`` has ``gram`` and ``n``. The three discounts, for counts of one, two and more,
    follow from how many n-grams occur one to four times; where a small corpus lacks one of
    those, the discount is half a count. ``kept`` maps each next character to its share.
    """
    n1, n2, n3, n4 = counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4)]).head()
    cuts = [0.5, 0.5, 0.5]
    if min(n1, n2, n3, n4):
        y = n1 / (n1 + 2 * n2)
        cuts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        cuts = [min(max(d, 0.05), i + 0.95) for i, d in enumerate(cuts)]
    cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
    rows = counts.select(F.expr("left(gram, length(gram) - 1)").alias("context"), F.right("gram", F.lit(1)).alias("next"), "n", cut.alias("cut"))
    sums = rows.groupBy("context").agg(F.sum("n").alias("all"), F.sum("cut").alias("freed"),
                                       F.map_from_entries(F.collect_list(F.struct("next", F.col("n") - F.col("cut")))).alias("shares"))
    return sums.select("context", (F.col("freed") / F.col("all")).alias("left"), F.transform_values("shares", lambda _, x: x / F.col("all")).alias("kept"))


def train(counts: DataFrame) -> list[DataFrame]:
    """The tables of ``discounted`` from the longest n-grams down to single characters.

    Lower orders count after how many different characters an n-gram occurs instead of how often.
    """
    tables = []
    for order in range(ORDER, 0, -1):
        tables.append(stage_table(discounted(counts), f"contexts_{order}"))
        counts = counts.groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
    return tables


def log_probabilities(grams: DataFrame, model: list[DataFrame]) -> DataFrame:
    """``grams`` (gram and more) with ``logp``, the log probability of each one's last character.

    One join for each order adds what the context keeps for the character, and passes on what it leaves.
    """
    rows = grams.withColumns({"p": F.lit(0.0), "weight": F.lit(1.0)})
    for i, table in enumerate(model):
        context = F.substring("gram", i + 1, ORDER - 1 - i)
        share = F.coalesce(F.expr("try_element_at(kept, right(gram, 1))"), F.lit(0.0))
        rows = rows.join(table, context == F.col("context"), "left").select(
            *grams.columns, (F.col("p") + F.col("weight") * share).alias("p"), (F.col("weight") * F.coalesce("left", F.lit(1.0))).alias("weight"))
    return rows.select(*grams.columns, F.log(F.col("p") + F.col("weight") * FLOOR).alias("logp"))


def frequent_grams(counts: DataFrame, model: list[DataFrame]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and log probabilities of the n-grams most frequent in ``counts``, each at the place that its key's first bits name.

    They come from all texts to score (``every``), because junk repeats n-grams that trusted text lacks. Each
    of the ``2 ** HOT_BITS`` places holds the most frequent of its n-grams; the size is fixed.
    """
    place = F.shiftrightunsigned(gram_key("gram"), 64 - HOT_BITS)
    chosen = counts.groupBy(place.alias("place")).agg(F.max(F.struct("every", "gram")).alias("top")).select("top.gram")
    found = log_probabilities(chosen, model).select(gram_key("gram").alias("key"), F.col("logp").cast("float")).toArrow()
    keys, values = np.zeros(1 << HOT_BITS, np.uint64), np.zeros(1 << HOT_BITS, np.float32)
    keys[0] = np.iinfo(np.uint64).max  # an empty place holds a key of another place
    each = found["key"].to_numpy().view(np.uint64)
    at = each >> np.uint64(64 - HOT_BITS)
    keys[at], values[at] = each, found["logp"].to_numpy()
    return keys, values


def score_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Train on the documents named by ``trusted`` (trusted_id) and score all rows of ``docs``.

    Returns ``doc_id``, ``lang`` and the ``mean`` negative log probability of the text's characters
    with its standard ``error``; both are null for texts without characters.
    """
    counts = stage_table(count_documents(docs, trusted), "gram_counts")
    model = train(counts.where("n > 0").select("gram", "n"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_grams(counts, model))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, values = frequent.value
        for batch in text_portions(batches, PORTION):
            texts = batch["text"].fillna("").tolist()
            joined, starts, keys = read_grams(texts)
            at = keys >> np.uint64(64 - HOT_BITS)
            hit = known[at] == keys
            each = np.where(hit, values[at], 0).astype(np.float64)
            sizes = np.array([len(t) for t in texts])
            row = np.repeat(np.arange(len(texts)), sizes)
            rest = [joined[i:i + ORDER] for i in starts[~hit].tolist()]
            ends = np.cumsum(np.bincount(row[~hit], minlength=len(texts))).tolist()
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy(), "lang": batch["lang"].to_numpy(object), "size": sizes,
                "total": np.bincount(row, each, len(texts)), "squares": np.bincount(row, each * each, len(texts)),
                "rest": [rest[a:b] for a, b in zip([0, *ends], ends)]})

    schema = "doc_id long, lang string, size long, total double, squares double, rest array<string>"
    read = docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInPandas(look_up, schema)
    read = stage_table(read.withColumn("row", F.monotonically_increasing_id()), "frequent_scores")
    rare = read.select("row", F.explode("rest").alias("gram"))
    priced = stage_table(log_probabilities(rare.select("gram").distinct(), model), "rare_grams")
    sums = (rare.join(priced, "gram").groupBy(F.col("row").alias("of"))
                .agg(F.sum("logp").alias("more"), F.sum(F.col("logp") * F.col("logp")).alias("more_squares")))
    total = F.col("total") + F.coalesce("more", F.lit(0.0))
    squares = F.col("squares") + F.coalesce("more_squares", F.lit(0.0))
    mean = F.try_divide(-total, "size")
    return (read.join(sums, read["row"] == sums["of"], "left")
                .select("doc_id", "lang", "size", mean.alias("mean"), F.try_divide(squares, "size").alias("square"))
                .select("doc_id", "lang", "mean", F.sqrt(F.try_divide(F.greatest(F.col("square") - F.col("mean") ** 2, F.lit(0.0)), "size")).alias("error")))


def _at_least() -> Column:
    """A text's surprise less its standard error, so that a short text is not judged by chance.

    Rounding leaves few different values, whatever the corpus, so exact quantiles stay cheap.
    """
    return F.round(F.col("mean") - F.col("error"), 3)


def judge_documents(docs: DataFrame, labels: DataFrame, quantile: float = 0.97) -> DataFrame:
    """Keep or reject every document by how much its text surprises a model of trusted text.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``, and names the trusted documents (quality 1, not toxic). One in ``HELD_OUT`` of them,
    by a hash of the id, sets the limits; the others train the model. A language's limit is the
    given quantile of its held-out documents' log perplexity, so about that share of good texts
    stays, plus their standard error, which only counts where they are few. Returns ``doc_id``, ``perplexity``, ``limit`` (the perplexity its language allows) and ``keep``.

    Null and empty texts have no perplexity and are not kept. Languages without held-out
    documents, null included, use the limit over all languages; without any held-out document
    every text is kept. Repeated rows are judged each.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").alias("trusted_id")).distinct()
    held = F.pmod(F.xxhash64("trusted_id", F.lit("held out")), F.lit(HELD_OUT)) == 0
    trusted = stage_table(trusted.where("trusted_id is not null").withColumn("held", held), "trusted_ids")
    scores = stage_table(score_documents(docs, trusted.where("not held").select("trusted_id")), "quality_scores")
    known = scores.join(trusted.where("held"), scores["doc_id"] == trusted["trusted_id"]).where("mean is not null")
    limit = F.percentile(_at_least(), F.lit(quantile)) + F.stddev_pop(_at_least()) / F.sqrt(F.count("*"))
    overall = known.agg(limit).head()[0]
    limits = stage_table(known.where("lang is not null").groupBy(F.col("lang").alias("of")).agg(limit.alias("own")), "quality_limits")
    judged = scores.join(limits, scores["lang"] == limits["of"], "left").withColumn(
        "limit", F.coalesce("own", F.lit(float("inf") if overall is None else overall)))
    return judged.select("doc_id", F.exp("mean").alias("perplexity"), F.exp("limit").alias("limit"),
                         (F.col("mean").isNotNull() & (_at_least() <= F.col("limit"))).alias("keep"))


def good_documents(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, all columns as they were.

    The decision goes by ``doc_id``: rows that share one, or have none, stay if any of them is good.
    """
    kept = judge_documents(docs, labels, **settings).where("keep").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "leftsemi")

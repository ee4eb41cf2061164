"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast Hadamard rotations with random signs; its bucket is the corner of the
cross-polytope (a coordinate axis and its sign) nearest to it, taken over several rotations. Each
vector also enters the buckets it nearly fell into (multiprobe), and vectors that share a bucket
are compared exactly. Links are counted where they are found, never listed pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.staging import stage_table
from panelwright.operators.components import connected_components

#: Vectors compared with one another at a time.
BLOCK = 1024
#: Vectors expected in a bucket by chance, at most; more rotations make buckets smaller.
CROWD = 64


def unit_vectors(vectors: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be compared, and those at length 1 in double precision.

    Null vectors, zero vectors and those with a null or non-finite component cannot.
    Vectors shorter than ``width`` end in zeros.
    """
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        if v is not None:
            row[:len(v)] = np.asarray(v, float)  # nulls become NaN
    most = np.abs(out).max(1, initial=0)
    whole = np.isfinite(most) & (most > 0)
    out = out[whole] / most[whole, None]
    return whole, out / np.sqrt((out ** 2).sum(1))[:, None]


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random signs and a Hadamard transform, once for each row of ``signs``."""
    n, size = x.shape
    for flips in signs:
        x, half = x * flips, 1
        while half < size:
            pairs = x.reshape(n, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            half *= 2
    return x


def bucket_keys(x: np.ndarray, tables: int, rotations: int, probes: int, seed: int = 11) -> np.ndarray:
    """For each unit vector, the keys of its ``probes`` nearest buckets in each table.

    A bucket is a corner for each of ``rotations``. How near it is follows from the sizes of the
    vector's coordinates there, the largest four of each rotation being tried together.
    """
    n, width = x.shape
    size = 1 << max(width - 1, 1).bit_length()
    x = np.pad(x, ((0, 0), (0, size - width)))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, rotations, 3, size))
    keys = []
    for table in range(tables):
        near, code = np.zeros((n, 1)), np.full((n, 1), table, np.uint64)
        for each in signs[table]:
            turned = _rotate(x, each) / size ** 1.5
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :4]
            at = np.take_along_axis(turned, axes, 1)
            corner = (2 * axes + (at > 0)).astype(np.uint64)
            near = (near[:, :, None] + np.abs(at)[:, None]).reshape(n, -1)
            code = (code[:, :, None] * np.uint64(0x9E3779B97F4A7C15) + corner[:, None]).reshape(n, -1)
            best = np.argsort(-near, axis=1, kind="stable")[:, :4 * probes]
            near, code = np.take_along_axis(near, best, 1), np.take_along_axis(code, best, 1)
        keys.append(code[:, :probes])
    return np.concatenate(keys, 1).view(np.int64)


def _near_rows(rows: pd.DataFrame, least: float) -> pd.DataFrame | None:
    """The links among ``rows``, which hold whole groups: for each linked vector, the smallest one it reaches and its links.

    Two vectors may share several buckets. Each time they are found, the link counts for one part
    in as many as they share, so the parts add up to one.
    """
    x = np.frombuffer(b"".join(rows["unit"])).reshape(len(rows), -1)
    group, part, doc = rows["group"].to_numpy(), rows["part"].to_numpy(), rows["doc"].to_numpy()
    near = (x @ x.T >= least) & (group[:, None] == group) & (doc[:, None] != doc)
    apart = rows["apart"].to_numpy()
    near &= ~apart[:, None] | (part[:, None] != part)
    linked = near.any(1)
    if not linked.any():
        return None
    near, doc, copies = near[linked][:, linked], doc[linked], rows["copies"].to_numpy()[linked]
    keys = np.stack(rows["keys"].to_numpy()[linked])
    known, place = np.unique(keys, return_inverse=True)
    holds = np.zeros((len(doc), len(known)), np.float32)
    np.put_along_axis(holds, place.reshape(keys.shape), 1, 1)
    links = np.divide(near, holds @ holds.T, where=near, out=np.zeros(near.shape)) @ copies
    low, before = doc, None
    while before is None or (low != before).any():
        before = low
        low = np.minimum(low, np.where(near, low, np.iinfo(np.int64).max).min(1))
    return pd.DataFrame({"doc": doc, "low": low, "links": links})


def near_links(units: DataFrame, least: float, tables: int, rotations: int, probes: int) -> DataFrame:
    """``(doc, low, links)``: partial counts of links, and links that connect all that is near.

    ``units`` has ``doc``, ``copies`` and ``unit`` (components as bytes). A bucket above half a
    block is cut into parts, and each pair of parts is a group of its own, so no task ever holds
    a whole large bucket.
    """

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.iloc[at:at + BLOCK]
                x = np.frombuffer(b"".join(rows["unit"])).reshape(len(rows), -1)
                yield rows.assign(keys=list(bucket_keys(x, tables, rotations, probes)))

    half = BLOCK // 2
    hashed = stage_table(units.mapInPandas(keyed, "doc long, copies long, unit binary, keys array<long>"), "vector_keys")
    large = (hashed.select(F.explode("keys").alias("key")).groupBy("key").count().where(F.col("count") > half)
                   .select("key", F.ceil(F.col("count") / (half * 3 // 4)).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("doc", F.lit(7)), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.xxhash64("key", F.least(own, other), F.greatest(own, other)).alias("group"), own.alias("part"), (own != other).alias("apart")))
    alone = F.array(F.struct(F.xxhash64("key").alias("group"), F.lit(0).alias("part"), F.lit(False).alias("apart")))
    dealt = (hashed.select("*", F.explode("keys").alias("key")).join(large, "key", "left")
                   .select("doc", "copies", "unit", "keys", F.inline(F.when(F.col("parts").isNull(), alone).otherwise(pairs))))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while len(held) > BLOCK:
                starts = np.flatnonzero(np.diff(held["group"].to_numpy())) + 1
                if not len(starts):
                    break
                end = max(starts[0], starts[starts <= BLOCK].max(initial=0))
                found = _near_rows(held.iloc[:end], least)
                if found is not None:
                    yield found
                held = held.iloc[end:].reset_index(drop=True)
        if held is not None and len(held):
            found = _near_rows(held, least)
            if found is not None:
                yield found

    return dealt.repartition("group").sortWithinPartitions("group").mapInPandas(compare, "doc long, low long, links double")


def near_vector_groups(vectors: DataFrame, least: float = 0.9, tables: int = 4) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group those connected by links.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are not read. Returns, for each
    row, ``vec_id``, ``n_links`` (other vectors linked to it), ``component_id`` (the smallest
    ``vec_id`` reachable over links, itself included) and ``kept`` (whether that is its own).

    Every link is checked in double precision, so none is false. Hashing may miss a link near
    the limit; ``tables`` raises the share found, which is above 0.99 at a cosine of 0.9.
    Equal vectors are compared once and count as linked. Vectors that cannot be compared (see
    ``unit_vectors``) and rows without an id have no links. Rows that share an id count as one
    vector in what they reach, each as one link.
    """
    width = vectors.agg(F.max(F.size("embedding"))).head()[0] or 0

    def unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole, x = unit_vectors(batch["embedding"], width)
            out = pd.DataFrame({"vec_id": batch["vec_id"], "unit": None})
            out.loc[whole, "unit"] = pd.Series([v.tobytes() for v in x], out.index[whole], dtype=object)
            yield out

    some = vectors.select("vec_id", "embedding").where("vec_id is not null")
    every = stage_table(some.mapInPandas(unit, "vec_id long, unit binary").withColumn("mark", F.md5("unit")), "unit_vectors")
    single = stage_table(every.where("unit is not null").groupBy("mark", "unit").agg(
        F.min("vec_id").alias("doc"), F.count("*").alias("copies")), "distinct_vectors")
    rotations = max(1, ceil(log(max(single.count() / CROWD, 1)) / log(2 * max(width, 2))))
    found = stage_table(near_links(single.select("doc", "copies", "unit"), least, tables, rotations, 2 + 2 * rotations), "vector_links")
    groups = connected_components(found.select("doc", "low"))
    links = found.groupBy("doc").agg(F.sum("links").alias("links"))
    named = (single.select("mark", "doc", "copies").join(links, "doc", "left")
                   .join(groups, F.col("doc") == F.col("node"), "left")
                   .select(F.col("mark").alias("of"), (F.coalesce(F.round("links"), F.lit(0)).cast("long") + F.col("copies") - 1).alias("links"),
                           F.coalesce("component", "doc").alias("component")))
    component = F.coalesce("component", "vec_id")
    return every.join(named, every["mark"] == named["of"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept")).unionAll(
        vectors.where("vec_id is null").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"), F.lit(True)))

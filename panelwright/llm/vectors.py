"""Exact top-k inner products over a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to it, which puts the vectors around
a pivot into rings (annuli). The triangle inequality bounds how near, and so how high-scoring, a
ring's vectors can be. A query first visits its most promising rings until it has enough
candidates, then only the rings whose bound reaches the lowest score it would still return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.staging import stage_table

#: Vectors of one ring stored and scored together.
BLOCK = 1024


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with each component as ``floor(scale * x)``.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("embedding").isNotNull()).where(finite)
                   .select("vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a ** 2).sum(1)[:, None] + (b ** 2).sum(1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


class PivotIndex:
    """Vectors in blocks by pivot and ring, with what bounds each ring's scores.

    ``pivots`` of the vectors, chosen by hash, are the pivots, and distances are cut into
    ``rings`` widths. The summary of rings has ``pivots * rings`` rows at most, whatever the
    number of vectors; the vectors themselves stay on the executors, in sorted blocks.
    """

    def __init__(self, vectors: DataFrame, pivots: int = 24, rings: int = 16):
        self.vectors = vectors
        top = vectors.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))).head()
        self.width = width = top[0] or 0
        chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(pivots).toPandas()["vector"]
        self.pivots = centers = np.unique(_matrix(chosen, width), axis=0) if len(chosen) else np.zeros((0, width))
        ring_width = 2 * (top[1] or 0) ** 0.5 / rings + 1e-9

        def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    far = _distances(_matrix(batch["vector"], width), centers)
                    pivot = far.argmin(1)
                    reach = far[np.arange(len(far)), pivot]
                    ring = np.minimum(reach // ring_width, rings - 1).astype(int)
                    yield batch.assign(cell=pivot * rings + ring, reach=reach)

        def block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for cell, rows in batch.groupby("cell", sort=False):
                    for at in range(0, len(rows), BLOCK):
                        part = rows.iloc[at:at + BLOCK].sort_values("vec_id")
                        x = _matrix(part["vector"], width)
                        yield pd.DataFrame({
                            "cell": [cell], "near": [part["reach"].min()], "far": [part["reach"].max()],
                            "norm": [np.sqrt((x ** 2).sum(1).max())], "members": [len(part)],
                            "ids": [part["vec_id"].to_numpy("<i8").tobytes()], "matrix": [x.astype("<f8").tobytes()]})

        keyed = vectors.mapInPandas(key, "vec_id long, vector array<double>, cell int, reach double")
        ordered = keyed.repartitionByRange("cell", "reach", "vec_id").sortWithinPartitions("cell", "reach", "vec_id")
        self.blocks = stage_table(ordered.mapInPandas(
            block, "cell int, near double, far double, norm double, members long, ids binary, matrix binary"), "vector_blocks")
        summary = self.blocks.groupBy("cell").agg(F.min("near"), F.max("far"), F.max("norm"), F.sum("members")).toPandas()
        self.cell, self.near, self.far, self.norm, self.members = (summary.iloc[:, i].to_numpy() for i in range(5))
        self.at = (self.cell // rings).astype(int)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each ring can hold for each query."""
        own = np.sqrt((queries ** 2).sum(1))[:, None]
        reach = _distances(queries, self.pivots)[:, self.at]
        gap = np.maximum(0, np.maximum(reach - self.far, self.near - reach) - 1e-6)
        return np.minimum((own ** 2 + self.norm ** 2 - gap ** 2) / 2, own * self.norm) + 1e-3

    def _visit(self, queries: DataFrame, k: int, first: bool) -> DataFrame:
        """The ``k`` best of each block that a query has to see: (query_id, vec_id, score)."""
        small = {a: getattr(self, a) for a in ("cell", "near", "far", "norm", "members", "at", "pivots")}
        width = self.width

        def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = PivotIndex.__new__(PivotIndex)
            index.__dict__.update(small)
            for whole in batches:
                for i in range(0, len(whole), BLOCK):
                    batch = whole.iloc[i:i + BLOCK]
                    x, ids = _matrix(batch["vector"], width), batch["vec_id"].to_numpy("<i8")
                    best = index.bounds(x)
                    order = np.argsort(-best, axis=1)
                    seen = np.cumsum(index.members[order], axis=1) - index.members[order]
                    opening = np.empty(best.shape, bool)
                    np.put_along_axis(opening, order, seen < k + 1, axis=1)
                    wanted = opening if first else ~opening & (best >= batch["floor"].to_numpy()[:, None])
                    for c in np.flatnonzero(wanted.any(0)):
                        rows = wanted[:, c]
                        yield pd.DataFrame({"cell": [index.cell[c]], "query_ids": [ids[rows].tobytes()],
                                            "queries": [x[rows].astype("<f8").tobytes()]})

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for r in batch.itertuples():
                    asked, ids = np.frombuffer(r.query_ids, "<i8"), np.frombuffer(r.ids, "<i8")
                    found = np.frombuffer(r.queries, "<f8").reshape(len(asked), -1) @ np.frombuffer(r.matrix, "<f8").reshape(len(ids), -1).T
                    found[asked[:, None] == ids[None]] = -np.inf
                    top = np.argsort(-found, axis=1, kind="stable")[:, :k]  # equal scores stay in order of vec_id
                    out = pd.DataFrame({"query_id": np.repeat(asked, top.shape[1]), "vec_id": ids[top.ravel()],
                                        "score": np.take_along_axis(found, top, 1).ravel()})
                    yield out[out["score"] > -np.inf].astype({"score": "int64"})

        packs = queries.mapInPandas(plan, "cell int, query_ids binary, queries binary")
        return (packs.join(self.blocks.select("cell", "ids", "matrix"), "cell")
                     .select("query_ids", "queries", "ids", "matrix").mapInPandas(score, "query_id long, vec_id long, score long"))

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """The ``k`` highest inner products of each query with all vectors but those of its own id.

        ``queries`` is like the indexed vectors. Returns ``query_id``, ``rank`` from 1, ``vec_id``
        and ``score``; equal scores rank by smaller ``vec_id``, and a query with fewer candidates
        returns them all. An empty index or query table gives an empty result.
        """
        opened = stage_table(_best(self._visit(queries, k, first=True), k), "nearest_first")
        lowest = opened.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
        rest = (queries.join(lowest, queries["vec_id"] == lowest["query_id"], "left")
                       .select("vec_id", "vector", F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))).alias("floor")))
        return _best(opened.drop("rank").unionByName(self._visit(rest, k, first=False)), k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose id is divisible by ``every``, its ``k`` best among all others.

    ``vectors`` has ``vec_id`` and ``embedding``; see ``whole_vectors`` for what takes part and
    ``PivotIndex.search`` for the result.
    """
    whole = stage_table(whole_vectors(vectors), "whole_vectors")
    return PivotIndex(whole).search(whole.where(F.col("vec_id") % every == 0), k)

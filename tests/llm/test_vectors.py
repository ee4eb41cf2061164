"""Vector search against a full scan."""

import numpy as np

from panelwright.llm.vectors import nearest_vectors


def test_best_scores_match_a_full_scan(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centers[i % 6] + rng.normal(size=8) / 9]) for i in range(600)]
    rows += [(i, rows[7][1]) for i in range(600, 900)]  # a third are copies, so scores tie
    odd = [(1000, None), (1050, [None] * 8), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in nearest_vectors(table).collect()}
    ids, x = np.array([r[0] for r in rows]), np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    want = set()
    for q in np.flatnonzero(ids % 50 == 0):
        score = x @ x[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        want |= {(int(ids[q]), n + 1, int(ids[i]), int(score[i])) for n, i in enumerate(best)}
    assert got == want


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (3, [1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(table).collect()] == [(0, 1, 3, 65536)]
    assert nearest_vectors(table.limit(0)).count() == 0

"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from panelwright.llm.near_vectors import BLOCK, near_vector_groups


def groups(ids, x, least=0.9):
    x = x / np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= least
    low = ids.copy()
    for _ in ids:
        new = np.where(near, low, ids.max()).min(1)
        if (new == low).all():
            break
        low = new
    return {i: (n, c, i == c) for i, n, c in zip(ids.tolist(), (near.sum(1) - 1).tolist(), low.tolist())}


def test_links_match_all_pairs_with_a_large_group(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 48))
    x[1000:1900] = x[3] + rng.normal(size=(900, 48)) / 20  # near copies, more than half a block
    x[1900:2600] = x[4]  # exact copies
    x[2600:2700] = 3 * x[rng.integers(0, 1000, 100)] + rng.normal(size=(100, 48)) / 4
    x = x.astype(np.float32).astype(float)
    ids = rng.permutation(len(x)) * 7
    assert BLOCK // 2 < 900
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "vec_id long, embedding array<float>")
    rows = near_vector_groups(table.repartition(5)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in rows} == groups(ids, x) and len(rows) == len(x)


def test_links_just_above_the_limit_are_mostly_found(spark):
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b *= np.sqrt(1 - 0.901 ** 2) / np.linalg.norm(b, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, 0.901 * a + b]))]
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("n_links = 1").count()
    assert found >= 0.98 * 6000


def test_odd_vectors_link_with_nothing(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [1.0, 0.0]), (2, [1e-30, 0.0]), (2, [2.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, []), (None, [1.0, 0.0]), (9, [5.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, mark string")
    got = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in near_vector_groups(table).collect()}
    assert {(3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True), (7, 0, 7, True), (8, 0, 8, True),
            (None, 0, None, True), (1, 3, 1, True), (9, 3, 1, False), (2, 3, 1, False)} == got
    assert near_vector_groups(table.limit(0)).count() == 0
    assert near_vector_groups(table.where("vec_id = 3")).count() == 1

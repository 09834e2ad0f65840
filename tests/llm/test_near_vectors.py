"""Near-duplicate vectors against cosines of all pairs."""

from __future__ import annotations

import numpy as np

from helioframe.llm.near_vectors import Alike, near_vectors, quantised


def test_groups_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(30, 16))
    x = np.concatenate([base, *(base[:12] + draw.normal(size=(12, 16)) * s for s in (0.1, 0.3, 0.35, 0.5)), base[:3], base[3:5] * 7]).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    low = np.arange(len(x))
    for _ in x:
        low = np.where(near, low[None, :], len(x)).min(1)
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    for cfg in (Alike(), Alike(block_rows=8)):
        got = {r.vec_id: r for r in near_vectors(df, cfg).collect()}
        assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in range(len(x))] == [(n - 1, c, bool(c == i)) for i, (n, c) in enumerate(zip(near.sum(1), low))]


def test_odd_vectors_link_with_nothing(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0], [1.0, 1.0, 0.0], [1.0, 1.0]]
    df = spark.createDataFrame([*enumerate(odd), (None, [1.0, 1.0]), (7, [1.0, 1.0])], "vec_id long, embedding array<float>")
    rows = sorted(((-1 if r.vec_id is None else r.vec_id), r.n_links, r.component_id, r.kept) for r in near_vectors(df).collect())
    assert rows == [(-1, 0, None, True), *((i, 0, i, True) for i in range(7)), (7, 1, 7, True), (7, 1, 7, True)]
    assert near_vectors(df.limit(0)).count() == 0


def test_error_of_codes_is_the_true_one():
    x = np.random.default_rng(2).normal(size=(50, 40))
    unit, codes, scale, error = quantised(x)
    off = np.abs(unit @ unit.T - (codes * scale[:, None]) @ (codes * scale[:, None]).T)
    assert (off <= error[:, None] + error[None, :] + np.outer(error, error) + 1e-12).all()

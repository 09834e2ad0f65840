"""The quality classifier learns and judges held-out rows; its trees on known data."""

from __future__ import annotations

import binascii

import numpy as np
import pyarrow as pa

from helioframe.llm.quality import STATISTICS, Boosting, classify, fit, statistics

from .conftest import ODD


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 5))
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    forest = fit(x[:3000], y[:3000])
    assert ((forest.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert abs(fit(x[:0], y[:0]).score(x[:3]) - 0.5).max() < 0.01


def test_statistics_do_not_depend_on_neighbours():
    texts = ["A b b b.", *ODD[:-1], "x | y | z\nx | y | z"]
    together = statistics(pa.array(texts))
    assert together.shape == (len(texts), len(STATISTICS)) and np.isfinite(together).all()
    for row, text in zip(together, texts):
        assert np.allclose(row, statistics(pa.array([text], pa.string()))[0])


def test_held_out_rows_are_judged_right(spark, made, prose):
    # Invented junk: every word ends in signs.
    texts = [prose(40, i) if i % 3 else " ".join(w + "***" for w in prose(40, i).split()) for i in range(600)]
    docs = made([*enumerate(texts), (None, "x"), *((1000 + i, t) for i, t in enumerate(ODD))])
    labels = spark.createDataFrame([(i, int(bool(i % 3))) for i in range(600)] + [(None, 1), (4, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in classify(docs, labels, cfg=Boosting(trees=20)).collect()}
    assert len(rows) == 601 + len(ODD) and all(0 <= r.score <= 1 for r in rows.values())
    assert all(r.held_out == (binascii.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items() if i is not None)
    assert all(rows[i].predicted == bool(i % 3) for i in range(600) if rows[i].held_out)
    assert classify(docs.limit(0), labels).count() == 0

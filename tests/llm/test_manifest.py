"""Proofs of the corpus manifest against a plain tree in memory."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from helioframe.llm.manifest import manifest_proofs

DOCS = "doc_id long, text string, lang string, source string, n_chars long, at string, row string, tree string, digest string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a list of nodes, and for each of them its neighbours on the way up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    root, above = tree([digest(*r) for r in runs])
    return root, [r[:k] + r[k + 1 :] + above[i] for i, r in enumerate(runs) for k in range(len(r))]


def expected(rows: list[tuple]) -> dict:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in own[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    out = {}
    for s, outer in zip(sources, above):
        for r, inner in zip(own[s], trees[s][1]):
            out[r[0]] = (leaf(r), trees[s][0], root, digest(*inner, *outer))
    return out


@pytest.mark.parametrize("sizes", [[1], [2], [16], [17, 1], [4096, 3], [4097, 300, 17, 16, 1], [1] * 40])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    names = [None, "", "b", "B", "é", *(f"s{i}" for i in range(40))]
    rows = [(k * 10_000 + i * 3, None if i % 7 == 3 else f"Text {i}" if i % 5 else "plain", None if i % 11 == 2 else "en", names[k], None if i % 13 == 5 else i) for k, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], DOCS).repartition(5)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in manifest_proofs(docs, changed).collect()}
    want = expected(rows)
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == want[doc_id]
        same = zlib.crc32(str(doc_id).encode()) % 5 != 0 or text is None or text == text.lower()
        assert r.verified == same == (r.folded_root == r.root)


def test_root_of_a_changed_text_is_that_of_a_changed_corpus(spark):
    rows = [(i, f"Text {i}", "en", "a", 6) for i in range(40)]
    docs = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], DOCS)
    folded = {r.doc_id: r.folded_root for r in manifest_proofs(docs, F.when(F.col("doc_id") == 20, F.lit("other")).otherwise(F.col("text"))).collect()}
    rows[20] = (20, "other", "en", "a", 6)
    assert folded[20] == expected(rows)[20][2] != folded[21]


def test_null_and_repeated_ids_and_no_rows(made):
    got = manifest_proofs(made([(None, "a"), (None, "b"), (4, "c"), (4, "c"), (4, "d")])).collect()
    assert len(got) == 5 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert manifest_proofs(made(["a"]).limit(0)).collect() == []

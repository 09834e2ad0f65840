"""Repeated passages against a search through all windows."""

from __future__ import annotations

import hashlib
from collections import Counter

from helioframe.llm.passages import remove_repeated_passages

from .conftest import ODD


def expected(texts: list[str | None], window: int) -> list[tuple]:
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if count[tuple(w[i : i + window])] > 1 for k in range(window)}
        kept = [x for i, x in enumerate(w) if i not in gone]
        out.append((len(w), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest(), b" ".join(kept).decode()))
    return out


def test_removed_words_equal_those_of_all_windows(made, prose):
    shared = prose(60, 1)
    short = "again " * 90
    texts = [
        *ODD[:-1], short, prose(200, 2), f"{prose(50, 3)} {shared} {prose(50, 4)}", f"{shared} {prose(20, 5)} {shared}", prose(200, 2), f"{prose(34, 6)} x {prose(34, 7)}", f"{prose(34, 6)} y {prose(34, 7)}",
        " ".join(prose(35, 8).split()), f"k {prose(35, 8)}\n", f"{prose(40, 9, 3)} {prose(40, 10, 3)}", *(f"{prose(10, 20 + i)} {shared}" for i in range(20)),
    ]
    rows = {r.doc_id: r for r in remove_repeated_passages(made(texts)).collect()}
    for i, want in enumerate(expected(texts, 35)):
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_sha256, rows[i].text) == want, i


def test_repeated_and_null_ids(made, prose):
    text = prose(40, 1)
    rows = remove_repeated_passages(made([(None, text), (4, text), (4, text), (4, prose(50, 2))])).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in rows) == [(-1, 40), (4, 0), (4, 40), (4, 40)]
    assert remove_repeated_passages(made([text]).limit(0)).count() == 0

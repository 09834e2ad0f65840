"""Repeated strings against a search through all windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from helioframe.llm import repeats

from .conftest import ODD


def expected(rows: list[tuple], least: int) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - least + 1):
            if raw[i : i + least] in seen:
                gone[i : i + least] = True
            seen.add(raw[i : i + least])
        left = bytes(c for c, g in zip(raw, gone) if not g)
        out[doc_id] = (len(raw), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(left).hexdigest(), left)
    return out


@pytest.mark.parametrize("crowd", [4096, 3])
def test_removed_bytes_equal_those_of_all_windows(made, prose, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "GROUP", crowd)
    shared, line, draw = prose(60, 1), prose(8, 2), random.Random(5)
    texts = [
        *ODD[:-1], "long " * 3000, prose(300, 2), f"{prose(50, 3)} {shared} {prose(50, 4)}", f"{shared} {prose(20, 5)} {shared}", prose(300, 2), "ab" * 400, "é" * 99 + shared, "x" + "é" * 99 + shared[3:],
        *(f"{prose(10, 20 + i)} {line} {shared[i:200 + 3 * i]} {prose(9, 50 + i)}" for i in range(30)),
        *("".join(draw.choice("ab") for _ in range(9)) * 40 for _ in range(9)), prose(300, 2).replace("w1", "v1"),
    ]
    rows = [(7 * i % 101, t) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in repeats.remove_earlier_strings(made(rows).repartition(3)).collect()}
    want = expected(rows, 100)
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert got == want


def test_maximal_repeats_have_all_occurrences():
    draw = random.Random(1)
    strings = ["".join(draw.choice("ab") for _ in range(n)) for n in (30, 50, 3, 60)]
    text, bounds = "".join(strings), np.cumsum([0, *map(len, strings)])
    length, groups, place = repeats.maximal_repeats(np.frombuffer(text.encode(), np.uint8), bounds, 4)
    got = {(int(n), tuple(sorted(place[a:b].tolist()))) for n, a, b in zip(length, groups[:-1], groups[1:])}
    want = set()
    for s, first in zip(strings, bounds.tolist()):
        for i in range(len(s)):
            for n in range(4, len(s) - i + 1):
                at = [(k, j) for k, t in enumerate(strings) for j in range(len(t) - n + 1) if t[j : j + n] == s[i : i + n]]
                before = {strings[k][j - 1] if j else (k,) for k, j in at}
                after = {strings[k][j + n] if j + n < len(strings[k]) else (k,) for k, j in at}
                if len(at) > 1 and len(before) > 1 and len(after) > 1:
                    want.add((n, tuple(sorted(int(bounds[k]) + j for k, j in at))))
    assert got == want


def test_repeated_and_null_ids(made, prose):
    text = prose(60, 1)
    got = repeats.remove_earlier_strings(made([(None, text), (4, text), (4, text), (4, prose(50, 2)), (5, text)])).collect()
    n = len(text)
    assert sorted((r.doc_id or -1, r.n_removed) for r in got) == [(-1, 0), (4, 0), (4, n), (4, n), (5, n)]
    twice = repeats.remove_earlier_strings(made([(4, text), (4, text)])).collect()
    assert [r.n_removed for r in twice] == [0, 0]
    assert repeats.remove_earlier_strings(made([text]).limit(0)).count() == 0

"""Exact dedup against plain grouping, and the directory of the hash index."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from helioframe.llm.copies import HashIndex, directory, exact_copies

from .conftest import ODD


def test_groups_equal_plain_grouping(made, prose):
    rows = [*enumerate(ODD), *((100 + i, prose(30, i % 7)) for i in range(60)), (200, prose(30, 3).replace(" ", " \n ")), (201, prose(30, 3).replace(" ", "")), (199, prose(30, 3).replace(" ", " \t "))]
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", "", t or "") for i, t in rows}
    for cfg in (HashIndex(), HashIndex(bucket_keys=2, most_bits=6, chain_rows=3)):
        got = {r.doc_id: r for r in exact_copies(made(rows), cfg).collect()}
        for i, text in rows:
            group = [(-len(t or ""), j) for j, t in rows if plain[j] == plain[i]]
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(group)[1], len(group), min(group)[1] == i, hashlib.sha256(plain[i].encode()).hexdigest())


def test_one_of_equal_rows_stays(made):
    rows = exact_copies(made([(5, "a b"), (5, "a b"), (None, "a b"), (None, "z")])).collect()
    assert sorted((r.keep_id or -1, r.group_size, r.kept) for r in rows) == [(-1, 1, True), (5, 3, False), (5, 3, False), (5, 3, True)]
    assert exact_copies(made([(5, "a b")]).limit(0)).count() == 0


def test_directory_doubles_only_where_it_must():
    keys = np.array([9, 1, 1, 1, 1, 1, 1, 1])
    slots = directory(keys, 4)
    assert len(slots) == 8 and len(set(slots[4:])) == 1
    for b in set(slots):
        mine = np.flatnonzero(slots == b)
        assert keys[mine].sum() <= 4 or len(mine) == 1
        assert (np.diff(mine) == 1).all()
    assert directory(np.array([1, 1, 1, 1]), 4).tolist() == [0]

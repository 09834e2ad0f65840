"""Near-duplicate groups against similarities of all pairs."""

from __future__ import annotations

import random
import re

from corpus_pipeline import keep_one_of_each
from helioframe.llm.near_text import NearDedup, near_duplicates

from .conftest import ODD


def shingles(text: str | None) -> frozenset:
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y) and low[a] < low[b]:
                    low[b], changed = low[a], True
    return {i: (len(sets[i]), low[i]) for i in sets}


def edited(text: str, n: int, draw: random.Random) -> str:
    words = text.split(" ")
    for i in draw.sample(range(len(words)), n):
        words[i] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(made, prose):
    draw = random.Random(3)
    rows = [(10 * i, t) for i, t in enumerate(ODD)]
    for g in range(6):
        base = prose(120, g)
        rows += [(1000 * (g + 1) + k, edited(base, n, draw)) for k, n in enumerate([0, 0, 1, 2, 3, 3, 4, 6, 9])]
    rows.append((5, prose(120, 0).upper()))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(made(rows)).collect()}
    assert got == expected(rows)


def test_large_groups_are_split_into_tiles(made, prose):
    draw = random.Random(4)
    rows = [(k + 1, edited(prose(60, 1), draw.choice([0, 1, 1, 2]), draw)) for k in range(60)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(made(rows), NearDedup(block_rows=4)).collect()}
    assert got == expected(rows)


def test_null_and_repeated_ids(made, prose):
    text = prose(50, 9)
    rows = near_duplicates(made([(None, text), (3, text), (3, text), (7, text)])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in rows) == [(-1, -1, True), (3, 3, True), (3, 3, True), (7, 3, False)]


def test_empty_table(made):
    assert near_duplicates(made([(1, "x")]).limit(0)).count() == 0


def test_a_text_of_its_own_stays_though_its_id_repeats(spark, made, prose):
    docs = made([(2, prose(60, 1)), (4, prose(60, 1)), (4, prose(60, 2)), (5, prose(60, 1))])
    assert sorted((r.doc_id, r.kept) for r in near_duplicates(docs).collect()) == [(2, True), (4, False), (4, True), (5, False)]
    assert sorted(r.doc_id for r in keep_one_of_each(spark, docs, "").collect()) == [2, 4, 4]

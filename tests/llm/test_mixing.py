"""Source mixing against a plain water-filling of the targets."""

from __future__ import annotations

import pytest

from helioframe.llm.mixing import mix_places, mixed, plan_mix

from .conftest import ODD


def targets(sizes: dict[str | None, int], weights=(5, 2, 1), amount=1.5, most=2.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = amount * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in capped)
        share = sum(weight[s] for s in names if s not in capped)
        now = {s: most * sizes[s] if s in capped else rest * weight[s] / share for s in names}
        over = {s for s in names if s not in capped and now[s] > most * sizes[s]}
        if not over:
            return now
        capped |= over


def test_targets_and_taken_words(made, prose):
    docs = made([prose(5 + i % 40, i) for i in range(900)], sources=["b", "a", None, "é", "c", "a", "a"])
    rows = plan_mix(docs).collect()
    sizes: dict = {}
    for r in rows:
        assert r.size == len(r.text.split())
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = targets(sizes)
    for s in sizes:
        own = [r for r in rows if r.source == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert own[0].target == pytest.approx(want[s])
        assert abs(sum(r.taken for r in own) - want[s]) <= 45
    assert all(r.taken in (0, r.size, 2 * r.size) and all(0 < t < 1 for t in r.positions) for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, plan_mix(docs).collect()))


def test_mix_comes_in_training_order(made, prose):
    docs = made([prose(10, i) for i in range(300)], sources=["a", "b", "c"])
    order = [r.source for r in mixed(docs).collect()]
    half = len(order) // 2
    # The first source fades out and the third grows.
    assert order[:half].count("a") > order[half:].count("a") and order[:half].count("c") < order[half:].count("c")


def test_odd_rows(made):
    rows = plan_mix(made([*enumerate(ODD), (None, "a b"), (3, "one")])).collect()
    assert len(rows) == len(ODD) + 2
    assert all(r.taken == 0 for r in rows if not r.size)
    assert plan_mix(made([(1, None)])).first().taken == 0
    assert plan_mix(made([(1, "x")]).limit(0)).count() == 0


def test_columns_of_any_name_are_passed_on(made, prose):
    docs = made([prose(9, i) for i in range(20)]).selectExpr("*", "doc_id n", "doc_id slope", "doc_id _key", "doc_id _bucket", "doc_id _draw")
    rows = plan_mix(docs).collect()
    assert len(rows) == 20 and all(r.doc_id == r.n == r.slope == r._key == r._bucket == r._draw for r in rows)


def test_places_are_those_of_the_sorted_mix(made, prose):
    docs = made([*((i, prose(5 + i % 20, i)) for i in range(400)), (7, "again"), (None, "no id"), (500, None)], sources=["a", "b", None])
    rows = mix_places(docs).collect()
    order = [r.doc_id for r in mixed(docs).collect()]
    assert len(rows) == 403
    assert sorted(p for r in rows for p in r.places) == list(range(len(order)))
    assert all(order[p] == r.doc_id for r in rows for p in r.places)
    assert all(r.taken == r.size * len(r.places) and len(r.places) == len(r.positions) for r in rows)
    assert mix_places(docs.limit(0)).count() == 0


def test_the_mix_keeps_columns_of_any_name(made):
    docs = made([(1, "a b c"), (2, "d e")])
    assert {(r["size"], r["print"]) for r in mixed(docs).collect()} == {("y", "x")}

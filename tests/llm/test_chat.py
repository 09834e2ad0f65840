"""Role repair against a search through all repairs; all turns are made up."""

from __future__ import annotations

import itertools
import re

from helioframe.llm.chat import NAMES, ROLES, Repair, format_chats


def cheapest_cost(roles: list[int], cfg: Repair = Repair()) -> float:
    best = float("inf")
    for given in itertools.product(range(3), repeat=len(roles)):
        cost, state = 0.0, None
        for was, now in zip(roles, given):
            cost += cfg.relabel * (was != now)
            follows = {None: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
            if now in follows[state]:
                pass
            elif now == state:
                cost += cfg.merge
            elif any(now in follows[x] for x in follows[state]):
                cost += cfg.insert
            else:
                cost = float("inf")
            state = now
        best = min(best, cost)
    return best


def test_cost_and_order_of_all_short_conversations(spark):
    cases = [c for n in range(1, 5) for c in itertools.product(["system", "Human ", "assistant", None], repeat=n)]
    rows = [(i, t, r, f"t{t}") for i, c in enumerate(cases) for t, r in enumerate(c)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for cfg in (Repair(), Repair(part_turns=2)):
        rows = format_chats(df, cfg).collect()
        found = {r.conv_id: (r.rendered, r.cost) for r in rows}
        assert len(rows) == len(found)
        for i, c in enumerate(cases):
            text, cost = found[i]
            assert cost == cheapest_cost([NAMES.get((r or "").strip().lower(), 3) for r in c]), c
            made = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.S)
            assert "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in made) == text
            roles = [ROLES.index(r) for r, _ in made]
            assert roles == [0][: roles[0] == 0] + [1 + k % 2 for k in range(len(roles) - (roles[0] == 0))]
            assert "\n".join(t for _, t in made if t) == "\n".join(f"t{k}" for k in range(len(c)))


def test_odd_rows(spark):
    rows = [(None, 0, "user", "a"), (1, None, "user", "b"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "tool", "c" * 100_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r.rendered for r in format_chats(df).collect()}
    assert got[None] == "<|im_start|>user\na<|im_end|>\n" and len(got[2]) > 100_000
    assert format_chats(df.limit(0)).count() == 0


def test_a_conversation_stays_whole_whatever_its_turn_numbers(spark):
    df = spark.createDataFrame([(1, t, "user" if t % 2 else "assistant", f"t{t}") for t in (999, 1000, 1001, 5002)], "conv_id long, turn int, role string, text string")
    row, = format_chats(df).collect()
    assert row.n_turns == 4 and re.findall(r"t\d+", row.rendered) == ["t999", "t1000", "t1001", "t5002"]


def test_turns_without_an_id_are_conversations_of_their_own(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (None, 1, "tool", None), (3, 0, "user", "c")]
    made = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    turn = "<|im_start|>{}\n{}<|im_end|>\n".format
    relabel = Repair().relabel
    assert sorted((r.conv_id or 0, r.cost, r.rendered) for r in made) == [
        (0, 0.0, turn("user", "a")), (0, relabel, turn("system", "")), (0, relabel, turn("system", "b")), (3, 0.0, turn("user", "c"))
    ]

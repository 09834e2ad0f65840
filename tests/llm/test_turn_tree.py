"""The prefix tree of conversations against a plain search through all beginnings; all turns are made up."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

from helioframe.llm.turn_tree import shared_openings

ROWS = "conv_id long, turn long, role string, text string, depth string, x string"


def expected(rows: list[tuple]) -> list[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        own[conv].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 9
        whole = own.get(c - c % 5, [])[:h] + own[c][h:]
        for d in range(len(whole) + 1):
            members[tuple(whole[:d])].append(c)
        ends[tuple(whole)].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        listed = sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved, listed))
    return sorted(out, key=str)


def tree(spark, tmp_path, rows):
    spark.createDataFrame([(*r, "x", "x") for r in rows], ROWS).write.parquet(f"{tmp_path}/conversations.parquet")
    return sorted((tuple(r) for r in shared_openings(spark, str(tmp_path)).collect()), key=str)


def test_nodes_equal_those_of_all_beginnings(spark, tmp_path):
    draw = random.Random(3)
    words = [None, "", "yes", "no", "é ü", "漢字", "well"]
    rows = []
    for c in [*range(90), 4095, 4096, 9000, *range(10_000, 10_060)]:
        if c % 10 != 5 and c < 10_000:
            rows += [(c, t or None, draw.choice(["user", None]), draw.choice(words)) for t in range(draw.choice([1, 2, 3, 9, 12]))]
        elif c >= 10_000:  # many copies of one conversation
            rows += [(c, t, "user", f"same {t}") for t in range(10)]
    assert tree(spark, tmp_path, rows) == expected(rows)


def test_no_conversations_null_ids_and_repeated_rows(spark, tmp_path):
    assert tree(spark, tmp_path / "a", []) == []
    assert tree(spark, tmp_path / "b", [(None, 1, "user", "hello")]) == []
    rows = [(7, 1, "user", "twice"), (7, 1, "user", "twice"), (8, None, None, None)]
    assert tree(spark, tmp_path / "c", rows) == expected(rows)
    assert tree(spark, tmp_path / "d", [(1, t, "user", "long " * 20_000) for t in range(300)])[0][3] == 1

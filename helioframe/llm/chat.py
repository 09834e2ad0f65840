"""Chat formatting: repair the roles of a conversation at least cost, then render it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.groups import whole_groups
from helioframe.llm.staging import Stage
from helioframe.session import ship_package
from helioframe.sources.tables import read_table

ROLES = ("system", "user", "assistant")
START = 3  # the state before any turn
#: What may follow each state: a system turn only first, then user and assistant in turn.
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
#: Names by which other formats call the roles.
NAMES = {"system": 0, "developer": 0, "user": 1, "human": 1, "prompter": 1, "assistant": 2, "gpt": 2, "bot": 2, "model": 2, "ai": 2}
FAR = 1e18


@dataclass(frozen=True)
class Repair:
    """Costs of a repair, and how a turn is rendered.

    A turn may join the one before, get another role, or have an empty turn put
    before it. ``part_turns`` turn numbers make one part of a conversation.
    """

    merge: float = 1.0
    relabel: float = 1.5
    insert: float = 2.0
    head: str = "<|im_start|>{role}\n"
    tail: str = "<|im_end|>\n"
    part_turns: int = 1000


def steps(cfg: Repair) -> np.ndarray:
    """Cost of going from one state to the next with a turn of a given role: role (the last is unknown) x state x state."""
    cost = np.full((4, 4, 4), FAR)
    for p in range(4):
        for q in range(3):
            way = FAR
            if q in FOLLOWS[p]:
                way = 0.0
            elif p == q:
                way = cfg.merge
            elif any(q in FOLLOWS[x] for x in FOLLOWS[p]):
                way = cfg.insert
            for r in range(4):
                cost[r, p, q] = min(FAR, way + (cfg.relabel if r != q else 0))
    return cost


def cheapest(roles: np.ndarray, cost: np.ndarray, start: int, end: int) -> list[int]:
    """The role of each turn on a cheapest way from ``start`` to ``end``; of equal ways the one with the lower role last wins."""
    best = np.full(4, FAR)
    best[start] = 0
    back = []
    for r in roles:
        ways = best[:, None] + cost[r]
        back.append(ways.argmin(0))
        best = ways.min(0)
    out = []
    for pick in reversed(back):
        out.append(end)
        end = int(pick[end])
    return out[::-1]


def _role_numbers(column: pa.Array) -> np.ndarray:
    names = column.dictionary_encode()
    table = np.array([*(NAMES.get((x or "").strip().lower(), 3) for x in names.dictionary.to_pylist()), 3])
    return table[names.indices.fill_null(len(table) - 1).to_numpy(zero_copy_only=False).astype(int)]


def _part_costs(cfg: Repair) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Least cost from each state before a part to each state after it."""
    cost = steps(cfg)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t, bounds in whole_groups(batches, "key"):
            roles = _role_numbers(t.column("role").combine_chunks())
            known: dict[bytes, list[float]] = {}
            found = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                way = roles[a:b].astype(np.int8).tobytes()
                if way not in known:
                    total = np.where(np.eye(4, dtype=bool), 0.0, FAR)
                    for r in way:
                        total = (total[:, :, None] + cost[r][None]).min(1)
                    known[way] = np.minimum(total, FAR).ravel().tolist()
                found.append(known[way])
            first = pa.array(bounds[:-1])
            yield pa.RecordBatch.from_arrays([t.column("conv_id").combine_chunks().take(first), t.column("part").combine_chunks().take(first), pa.array(found, pa.list_(pa.float64()))], ["conv_id", "part", "ways"])

    return run


def _states(cfg: Repair) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The states at which each part begins and ends on a cheapest way through all parts of its conversation."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for conv, parts in zip(b.column("conv_id").to_pylist(), b.column("parts").to_pylist()):
                best, back = np.array([FAR, FAR, FAR, 0.0]), []
                for p in parts:
                    ways = best[:, None] + np.array(p["ways"]).reshape(4, 4)
                    back.append(ways.argmin(0))
                    best = ways.min(0)
                end, total = int(best.argmin()), float(best.min())
                for k in range(len(parts) - 1, -1, -1):
                    start = int(back[k][end])
                    rows.append((conv, parts[k]["part"], start, end, k == len(parts) - 1, total))
                    end = start
            names = ("conv_id", "part", "start", "end", "last", "cost")
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 6, kinds)], list(names))

    return run


def _renderer(cfg: Repair) -> Callable[[list[str | None], list[int], int, bool], tuple[str, int]]:
    """Renders turns in their new roles, after a state; gives the text and how many turns it has."""
    heads = [cfg.head.format(role=r) for r in ROLES]

    def render(texts: list[str | None], now: list[int], state: int, last: bool) -> tuple[str, int]:
        out, turns = [], 0
        for text, q in zip(texts, now):
            if q in FOLLOWS[state]:
                new = [q]
            elif q == state:
                new = []
            else:
                new = [next(x for x in FOLLOWS[state] if q in FOLLOWS[x]), q]
            for role in new:
                out += [cfg.tail if state != START else "", heads[role]]
                state = role
            turns += len(new)
            out += ["" if new else "\n", text or ""]
        return "".join(out) + (cfg.tail if last else ""), turns

    return render


def _lone_turns(cfg: Repair) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each row as a conversation of one turn."""
    first, render = steps(cfg)[:, START], _renderer(cfg)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            roles = _role_numbers(b.column("role"))
            made = [render([text], [role], START, True) for text, role in zip(b.column("text").to_pylist(), first.argmin(1)[roles].tolist())]
            yield pa.RecordBatch.from_arrays([pa.nulls(len(made), pa.int64()), pa.array(first.min(1)[roles]), pa.array([n for _, n in made], pa.int64()), pa.array([x for x, _ in made], pa.string())], ["conv_id", "cost", "n_turns", "rendered"])

    return run


def _rendered(cfg: Repair) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    cost, render = steps(cfg), _renderer(cfg)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t, bounds in whole_groups(batches, "key"):
            t = t.combine_chunks()
            roles, texts = _role_numbers(t.column("role").combine_chunks()), t.column("text").to_pylist()
            first = pa.array(bounds[:-1])
            head = t.select(["conv_id", "part", "start", "end", "last", "cost"]).take(first).combine_chunks()
            known: dict[tuple, list[int]] = {}
            made = []
            for a, b, start, end, last in zip(bounds[:-1], bounds[1:], *(head.column(c).to_pylist() for c in ("start", "end", "last"))):
                way = roles[a:b].tobytes(), start, end
                if way not in known:
                    known[way] = cheapest(roles[a:b], cost, start, end)
                made.append(render(texts[a:b], known[way], start, last))
            yield pa.RecordBatch.from_arrays(
                [*(head.column(c).combine_chunks() for c in ("conv_id", "part", "cost")), pa.array([n for _, n in made], pa.int64()), pa.array([x for x, _ in made], pa.string())],
                ["conv_id", "part", "cost", "n_turns", "rendered"],
            )

    return run


def format_chats(turns: DataFrame, cfg: Repair = Repair()) -> DataFrame:
    """Repaired and rendered conversations: ``conv_id``, ``cost`` of the repair, ``n_turns`` and ``rendered``, one row for each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A legal
    conversation has at most one system turn, at its start, then user and
    assistant turns in alternation. The repair with the least total cost merges
    turns, gives turns another role, or puts in empty ones; no text is lost.

    - Unknown or null role: any role fits at the cost of a relabel.
    - Null text: an empty turn. Null turn number: such turns come first.
    - Null ``conv_id``: nothing says which turns belong together, so each is a
      conversation of its own, under a null id.
    - Repeated rows: turns of their own, merged where a legal order asks it;
      turns with one number stand in the order of role and text.
    - Other columns are ignored. An empty table gives an empty result.

    Long conversations are judged and rendered in parts of ``part_turns`` turn
    numbers. The costs of a part form a small table of states, and only these tables
    meet for each conversation; its texts are joined at the end.
    """
    spark = turns.sparkSession
    ship_package(spark)
    stage = Stage(spark, "chat")
    none = F.lit(-(2**63))
    lone = turns.filter("conv_id is null").select("role", "text").mapInArrow(_lone_turns(cfg), "conv_id long, cost double, n_turns long, rendered string")
    base = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.floor(F.col("turn") / cfg.part_turns), none).cast("long").alias("part"), F.col("turn").cast("long").alias("turn"), "role", "text")
    keyed = base.withColumn("key", F.xxhash64("conv_id", "part"))
    order = ["key", "conv_id", "part", "turn", "role", "text"]
    sorted_roles = keyed.select("key", "conv_id", "part", "turn", "role", F.xxhash64("text").alias("text")).repartition("key").sortWithinPartitions("key", "conv_id", "part", "turn", "role")
    ways = sorted_roles.select("key", "conv_id", "part", "role").mapInArrow(_part_costs(cfg), "conv_id long, part long, ways array<double>")
    parts = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "ways"))).alias("parts"))
    states = stage.write(parts.mapInArrow(_states(cfg), "conv_id long, part long, start int, end int, last boolean, cost double"))
    whole = keyed.join(states, ["conv_id", "part"]).repartition("key").sortWithinPartitions(*order)
    made = whole.select("key", "conv_id", "part", "role", "text", "start", "end", "last", "cost").mapInArrow(_rendered(cfg), "conv_id long, part long, cost double, n_turns long, rendered string")
    whole = made.groupBy("conv_id").agg(F.first("cost").alias("cost"), F.sum("n_turns").alias("n_turns"), F.sort_array(F.collect_list(F.struct("part", "rendered"))).alias("parts"))
    return whole.select("conv_id", "cost", "n_turns", F.array_join("parts.rendered", "").alias("rendered")).union(lone)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All ``conversations``, repaired and rendered."""
    return format_chats(read_table(spark, folder, "conversations"))

"""Repair the order of roles in conversations at least cost, and render them for training.

A legal conversation may begin with a system message; then user and assistant take turns. A
turn that breaks this can join the message before it, get another role, or have empty messages
put in front of it. Each of these has a cost, and dynamic programming over the role of the
message that a turn ends up in finds the cheapest repair of the whole conversation.

The cheapest way through a stretch of turns is a small table: a cost for every role before and
after it. Tables of neighbouring stretches combine, so a conversation of any length is repaired
in blocks that different tasks handle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.core import with_position

#: Turns that one step of a task handles; longer conversations span several blocks.
BLOCK = 4096

#: States: the role of the latest message. Nothing was said yet in the first one.
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = ("", "system", "user", "assistant")
#: Other names that data sets use for the roles.
ROLES = {
    "system": SYSTEM, "developer": SYSTEM,
    "user": USER, "human": USER, "prompter": USER,
    "assistant": ASSISTANT, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT,
}
#: Empty messages needed between the latest message and one of another role.
BETWEEN = {
    (START, SYSTEM): (), (START, USER): (), (START, ASSISTANT): (USER,),
    (SYSTEM, USER): (), (SYSTEM, ASSISTANT): (USER,),
    (USER, ASSISTANT): (), (ASSISTANT, USER): (),
}


class Costs(NamedTuple):
    """What each repair costs. ``name`` is for giving a role to a turn whose own is unknown."""

    merge: float = 1
    insert: float = 2
    relabel: float = 3
    name: float = 0.5


def _step(before: int, role: int | None, after: int, costs: Costs) -> float:
    """The cost of putting a turn of ``role`` into a message of role ``after``."""
    cost = 0 if role == after else costs.relabel if role else costs.name
    if before == after:
        return cost + costs.merge
    return cost + costs.insert * len(BETWEEN[before, after]) if (before, after) in BETWEEN else inf


def way_costs(roles: Sequence[int | None], costs: Costs) -> list[list[float]]:
    """Least cost of the turns for every state before them and after them."""
    table = [[0 if a == b else inf for b in range(4)] for a in range(4)]
    for role in roles:
        table = [[min(row[s] + _step(s, role, t, costs) for s in range(4)) if t else inf for t in range(4)] for row in table]
    return table


def repair(roles: Sequence[int | None], costs: Costs, before: int = START, after: int | None = None) -> list[int]:
    """The role of the message each turn ends up in, at least total cost, from the state
    ``before`` to the state ``after`` (any, if null). Of equal repairs the one whose last
    differing turn has the role named first in ``NAMES`` wins."""
    if not roles:
        return []
    total = [0 if s == before else inf for s in range(4)]
    came: list[list[int]] = []
    for role in roles:
        ways = [[total[s] + _step(s, role, t, costs) if t else inf for s in range(4)] for t in range(4)]
        came.append([w.index(min(w)) for w in ways])
        total = [min(w) for w in ways]
    state = total.index(min(total)) if after is None else after
    path = []
    for steps in reversed(came):
        path.append(state)
        state = steps[state]
    return path[::-1]


def render(text: str, before: int, role: int, last: bool) -> str:
    """The part of the rendered conversation that a turn adds. Markers inside the text are
    broken by a space, so that they can't end a message."""
    text = text.replace("<|im_", "<| im_")
    if before == role:
        opened = "\n\n"
    else:
        opened = "" if before == START else "<|im_end|>\n"
        opened += "".join(f"<|im_start|>{NAMES[r]}\n<|im_end|>\n" for r in BETWEEN[before, role])
        opened += f"<|im_start|>{NAMES[role]}\n"
    return opened + text + ("<|im_end|>\n" if last else "")


def _segments(convs: list) -> Iterator[tuple[int, int]]:
    """First and last-but-one index of each run of equal values."""
    first = 0
    for i in range(1, len(convs) + 1):
        if i == len(convs) or convs[i] != convs[first]:
            yield first, i
            first = i


def _edge_ways(costs: Costs):
    def run(rows: pa.Table) -> pa.Table:
        """Cost tables of the first and last conversation of a block, which may go on outside."""
        rows = rows.sort_by("pos")
        convs = rows.column("conv_id").to_pylist()
        roles = [ROLES.get(r) for r in rows.column("role_name").to_pylist()]
        found = list(_segments(convs))
        edges = dict.fromkeys([found[0], found[-1]])
        ways = [[c for row in way_costs(roles[a:b], costs) for c in row] for a, b in edges]
        return pa.table(
            {
                "conv_id": pa.array([convs[a] for a, _ in edges], pa.int64()),
                "block": pa.array([rows.column("block")[0].as_py()] * len(edges), pa.int64()),
                "ways": pa.array(ways, pa.list_(pa.float64())),
            }
        )

    return run


def _edge_states(rows: pa.Table) -> pa.Table:
    """The states between the blocks of one conversation on its cheapest way; one small row a
    block comes in."""
    rows = rows.sort_by("block")
    tables = [[w[4 * s : 4 * s + 4] for s in range(4)] for w in rows.column("ways").to_pylist()]
    total, came = [0.0, inf, inf, inf], []
    for table in tables:
        ways = [[total[s] + table[s][t] for s in range(4)] for t in range(4)]
        came.append([w.index(min(w)) for w in ways])
        total = [min(w) for w in ways]
    state = total.index(min(total))
    before, after = [], []
    for steps in reversed(came):
        after.append(state)
        state = steps[state]
        before.append(state)
    return pa.table(
        {
            "conv_id": rows.column("conv_id"),
            "block": rows.column("block"),
            "before": pa.array(before[::-1], pa.int32()),
            "after": pa.array(after[::-1], pa.int32()),
            "ends": pa.array([k == len(tables) - 1 for k in range(len(tables))]),
        }
    )


def _rendered(costs: Costs):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        convs, names, texts, before, after, ends = (rows.column(c).to_pylist() for c in ("conv_id", "role_name", "text", "before", "after", "ends"))
        roles = [ROLES.get(r) for r in names]
        out: list[tuple[str, str, int, str]] = []
        for a, b in _segments(convs):
            state = before[a] or START
            for i, role in enumerate(repair(roles[a:b], costs, state, after[a]), a):
                action = "merge" if state == role else "keep"
                if roles[i] != role:
                    action = "relabel" if action == "keep" else "relabel and merge"
                added = len(BETWEEN.get((state, role), ()))
                out.append((NAMES[role], action, added, render(texts[i] or "", state, role, i == b - 1 and ends[a] is not False)))
                state = role
        role, action, inserted, rendered = zip(*out)
        return pa.table(
            {
                "conv_id": rows.column("conv_id"),
                "position": rows.column("pos"),
                "turn": rows.column("turn"),
                "role": pa.array(role),
                "action": pa.array(action),
                "inserted_before": pa.array(inserted, pa.int32()),
                "rendered": pa.array(rendered, pa.string()),
            }
        )

    return run


def format_chats(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Repair and render conversations given as ``conv_id, turn, role, text``.

    Returns a row for each turn: its ``position`` in the order of all turns, the ``role`` of
    the message it ends up in, the ``action`` taken (keep, merge, relabel, relabel and merge),
    the number of empty messages inserted before it, and the text that it adds. The
    ``rendered`` texts of a conversation, joined by ``position``, are its training text.

    Turns go by ``turn`` (null last), then role and text. Rows that repeat a turn with the same
    role and text count once. Roles are read without regard to case and outer space; an
    unknown or null role takes the one that fits best. A null text is empty. Turns with a null
    ``conv_id`` make up one conversation. Other columns are ignored.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.lower(F.trim("role")).alias("role_name"), F.col("text").cast("string")
    ).distinct()
    order = [F.asc_nulls_last(c) for c in ("conv_id", "turn", "role_name", "text")]
    placed = with_position(turns, order).withColumn("block", F.floor(F.col("pos") / BLOCK))
    ways = placed.select("conv_id", "pos", "role_name", "block").groupBy("block").applyInArrow(_edge_ways(costs), "conv_id long, block long, ways array<double>")
    long_ones = ways.groupBy("conv_id").count().where("count > 1").select(F.col("conv_id").alias("long_id"))
    states = (
        ways.join(long_ones, F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi")
        .groupBy("conv_id")
        .applyInArrow(_edge_states, "conv_id long, block long, before int, after int, ends boolean")
        .withColumnsRenamed({"conv_id": "long_id", "block": "long_block"})
    )
    return (
        placed.join(states, F.col("conv_id").eqNullSafe(F.col("long_id")) & (F.col("block") == F.col("long_block")), "left")
        .drop("long_id", "long_block")
        .groupBy("block")
        .applyInArrow(_rendered(costs), "conv_id long, position long, turn long, role string, action string, inserted_before int, rendered string")
    )

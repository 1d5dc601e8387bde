"""Chat formatting with minimum-cost role repair.

A legal conversation has an optional system turn, then user and assistant turns by
turns, and ends with either of them. Others are repaired at the least total cost
by dynamic programming over that automaton: a turn may be merged into the turn
before it, given another role, or preceded by an empty turn. The repaired
sequence is then rendered with role headers and end marks.

The output has one row for each turn, with the piece of rendered text that it
adds; a conversation's pieces, joined in order, are its rendered text. No row grows
with the length of a conversation.

A conversation may be of any length. Turns are sorted over all tasks, so a long
conversation can lie in several. Each task sums up the part of a conversation at
its edges as a small table of least costs between states, the driver joins
these few tables (two for each task), and every task then repairs its own part
between the states it was given.

Repeated rows count once. Turns follow one another by ``turn`` (null last), then
role and text. A null or unknown role must be given a known one. A null text is an
empty turn. Turns without a conversation id form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.session import ensure_checkpoint_dir
from rowmill.sources.tables import read_table

ROLES = ("system", "user", "assistant")
MERGE, RELABEL, LABEL, INSERT = 1.0, 1.5, 0.5, 2.0
HEADER, END, JOINT = "<|{}|>\n", "<|end|>\n", "\n\n"

# States: 0 before the first turn, then 1 to 3 after a turn of each role.
FOLLOWERS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
FINAL = (2, 3)
_INFINITE = float("inf")


@cache
def moves(role: str | None) -> tuple[tuple[int, int, float, bool, int], ...]:
    """Every way to take a turn of ``role``: state before, state after, cost, merged, inserted state (0: none)."""
    found = {}
    for before, followers in FOLLOWERS.items():
        for after in (1, 2, 3):
            label = 0.0 if ROLES[after - 1] == role else RELABEL if role in ROLES else LABEL
            ways = []
            if after == before:
                ways.append((label + MERGE, True, 0))
            if after in followers:
                ways.append((label, False, 0))
            ways += [(label + INSERT, False, between) for between in followers if after in FOLLOWERS[between]]
            if ways:
                found[before, after] = min(ways)
    return tuple((before, after, *way) for (before, after), way in sorted(found.items()))


def advance(costs: list[float], role: str | None) -> tuple[list[float], list[tuple | None]]:
    """Least cost of each state after one more turn, and the move that reaches it."""
    after, by = [_INFINITE] * 4, [None] * 4
    for move in moves(role):
        cost = costs[move[0]] + move[2]
        if cost < after[move[1]]:
            after[move[1]], by[move[1]] = cost, move
    return after, by


def path_costs(roles: list[str | None]) -> list[list[float]]:
    """Least cost from each state to each state over the turns."""
    table = []
    for start in range(4):
        costs = [0.0 if s == start else _INFINITE for s in range(4)]
        for role in roles:
            costs, _ = advance(costs, role)
        table.append(costs)
    return table


def repair(roles: list[str | None], start: int = 0, ends: tuple[int, ...] = FINAL) -> list[tuple]:
    """The cheapest moves that take the turns from state ``start`` to one of ``ends``."""
    costs, steps = [0.0 if s == start else _INFINITE for s in range(4)], []
    for role in roles:
        costs, by = advance(costs, role)
        steps.append(by)
    state, chosen = min(ends, key=lambda s: costs[s]), []
    for by in reversed(steps):
        chosen.append(by[state])
        state = by[state][0]
    return chosen[::-1]


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the sorted rows of a task where the conversation changes."""
    held = []
    for batch in batches:
        ids = batch["conv_id"]
        change = (ids.ne(ids.shift()) & ~(ids.isna() & ids.shift().isna())).to_numpy().copy()
        if len(batch):
            last = held[-1]["conv_id"].iloc[-1] if held else None
            change[0] = bool(held) and not (last == ids.iloc[0] or (pd.isna(last) and pd.isna(ids.iloc[0])))
        begin = 0
        for at in change.nonzero()[0]:
            if at > begin:
                held.append(batch.iloc[begin:at])
            if held:
                yield pd.concat(held, ignore_index=True)
            held, begin = [], at
        if begin < len(batch):
            held.append(batch.iloc[begin:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _roles(turns: pd.DataFrame) -> list[str | None]:
    return [r if isinstance(r, str) else None for r in turns["role"]]


def _edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first and the last conversation of a task: id, turns and least costs between states."""
    part, kept, n = TaskContext.get().partitionId(), [], 0
    for n, turns in enumerate(_conversations(batches), 1):
        kept = [*kept[:1], turns[["conv_id", "role"]]]
    for place, turns in enumerate(kept):
        conv = turns["conv_id"].iloc[0]
        yield pd.DataFrame(
            {
                "part": [part],
                "place": [place],
                "only": [n == 1],
                "conv": [conv],
                "turns": [len(turns)],
                "costs": [sum(path_costs(_roles(turns)), [])],
            }
        )


def _joined(edges: list) -> dict[tuple[int, int], tuple[int, tuple[int, ...], int, bool]]:
    """For each part of a conversation that lies in several tasks: its state before, its
    state after, the turns before it, and whether the conversation goes on."""
    runs: list[list] = []
    for e in sorted(edges, key=lambda e: (e["part"], e["place"])):
        previous = runs[-1][-1] if runs else None
        if previous is not None and e["part"] != previous["part"] and e["conv"] == previous["conv"]:
            runs[-1].append(e)
        else:
            runs.append([e])
    given = {}
    for run in (r for r in runs if len(r) > 1):
        costs, steps = [0.0, *[_INFINITE] * 3], []
        for e in run:
            table = [e["costs"][4 * s : 4 * s + 4] for s in range(4)]
            by = [min(range(4), key=lambda s: costs[s] + table[s][t]) for t in range(4)]
            costs = [costs[by[t]] + table[by[t]][t] for t in range(4)]
            steps.append(by)
        state = min(FINAL, key=lambda s: costs[s])
        before = sum(e["turns"] for e in run)
        for k in range(len(run) - 1, -1, -1):
            e, start = run[k], steps[k][state]
            before -= e["turns"]
            given[e["part"], e["place"]] = (start, (state,), before, k < len(run) - 1)
            state = start
    return given


def render(texts: list[str], steps: list[tuple], goes_on: bool = False) -> list[str]:
    """The piece of the conversation's text that each turn adds."""
    pieces = []
    for text, (before, after, _, merged, inserted) in zip(texts, steps):
        piece = JOINT if merged else END if before else ""
        if inserted:
            piece += HEADER.format(ROLES[inserted - 1]) + END
        if not merged:
            piece += HEADER.format(ROLES[after - 1])
        pieces.append(piece + text)
    if pieces and not goes_on:
        pieces[-1] += "\n" * (not pieces[-1].endswith("\n")) + END
    return pieces


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each turn of ``turns`` (``conv_id, turn, role, text``), repaired and rendered.

    ``place`` counts the conversation's turns from 0, ``new_role`` is the repaired
    role, ``repair`` names what was done (null: nothing), ``cost`` is its cost, and ``piece``
    is the rendered text.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    columns = turns.select("conv_id", "turn", F.lower(F.trim("role")).alias("role"), "text").distinct()
    ordered = columns.orderBy("conv_id", F.col("turn").asc_nulls_last(), "role", "text").checkpoint()
    # Numbers travel as text: pandas would turn whole numbers beside nulls into floats, which do not hold every id.
    ordered = ordered.withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")})
    edges = ordered.select("conv_id", "role").mapInPandas(
        _edges, "part int, place int, only boolean, conv string, turns long, costs array<double>"
    )
    given = _joined(edges.collect())

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, waiting, n = TaskContext.get().partitionId(), None, 0

        def done(turns: pd.DataFrame, place: int) -> pd.DataFrame:
            start, ends, before, goes_on = given.get((part, place), (0, FINAL, 0, False))
            steps = repair(_roles(turns), start, ends)
            what = lambda role, s: "+".join(
                [name for name, is_so in (("merge", s[3]), ("insert", s[4]), ("relabel", ROLES[s[1] - 1] != role)) if is_so]
            )
            return pd.DataFrame(
                {
                    "conv_id": turns["conv_id"],
                    "place": range(before, before + len(turns)),
                    "turn": turns["turn"],
                    "role": turns["role"],
                    "new_role": [ROLES[s[1] - 1] for s in steps],
                    "repair": [what(r, s) or None for r, s in zip(turns["role"], steps)],
                    "cost": [s[2] for s in steps],
                    "piece": render([t if isinstance(t, str) else "" for t in turns["text"]], steps, goes_on),
                }
            )

        for turns in _conversations(batches):
            if waiting is not None:
                yield done(waiting, 0 if n == 1 else -1)
            waiting, n = turns, n + 1
        if waiting is not None:
            yield done(waiting, 0 if n == 1 else 1)

    kind = dict(columns.dtypes)
    return ordered.mapInPandas(
        finish,
        "conv_id string, place long, turn string, role string, new_role string, repair string, cost double, piece string",
    ).withColumns({c: F.col(c).cast(kind[c]) for c in ("conv_id", "turn")})


def chat_turns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every conversation with legal roles at the least change, rendered for training."""
    return repair_conversations(read_table(spark, table_dir, "conversations"))

"""Chat formatting with role repair of least cost.

A legal conversation may open with a system turn; then user and assistant alternate, the user first
and the assistant last. Dynamic programming over that automaton keeps each source turn, gives it
another role, merges it into the turn before it, or puts an empty turn in front, at the least total
cost, and every turn is rendered accordingly.

A turn's effect is a small matrix of costs between automaton states, and such matrices combine in any
grouping. So a conversation may span many tasks: turns are sorted over all partitions, each partition
sums up only the conversations that cross its borders, and once the states at the borders are settled
every partition repairs its own turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import shared_dir

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)  # automaton states: the last turn so far
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, NAME, INSERT = 1.0, 2.0, 0.5, 2.5  # NAME: a role for a turn that has none; MERGE: turns of one role
NEVER = 1e9
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"
MARKER = re.compile(r"<(?=\|im_(?:start|end)\|>)")
RESULT = "conv_id long, turn long, role string, new_role string, action string, cost double, rendered string"


def _moves(role: int) -> tuple[np.ndarray, dict]:
    """Costs between states for a turn of this role (0: none known), and what each move does."""
    cost, deeds = np.full((4, 4), NEVER), {}

    def offer(a: int, b: int, price: float, action: str, inserted: tuple = ()) -> None:
        if price < cost[a, b]:
            cost[a, b], deeds[a, b] = price, (action, inserted)

    for a in range(4):
        for b in NEXT[a]:
            fits = 0.0 if b == role else RELABEL if role else NAME
            offer(a, b, fits, "keep" if b == role else "relabel")
            for c in NEXT[b]:
                fits = 0.0 if c == role else RELABEL if role else NAME
                offer(a, c, INSERT + fits, "insert" if c == role else "insert+relabel", (b,))
        if a != START:
            offer(a, a, MERGE if a == role else MERGE + RELABEL, "merge")
    return cost, deeds


MOVES = [_moves(role) for role in range(4)]
FINISH = np.array([NEVER, INSERT * 2, INSERT, 0.0])  # cost of the empty turns that a conversation still needs


def role_code(role: str | None) -> int:
    name = (role or "").strip().lower()
    name = {"human": "user", "bot": "assistant", "model": "assistant", "gpt": "assistant"}.get(name, name)
    return ROLES.index(name) + 1 if name in ROLES else 0


def combine(codes: list[int]) -> np.ndarray:
    """Least cost between the states before and after a run of turns."""
    total = np.where(np.eye(4, dtype=bool), 0.0, NEVER)
    for code in codes:
        total = (total[:, :, None] + MOVES[code][0][None]).min(1)
    return total


def best_states(codes: list[int], enter: int, leave: int | None) -> list[int]:
    """The state after each turn on a cheapest way; ``leave`` None: the conversation ends here."""
    costs = [np.where(np.arange(4) == enter, 0.0, NEVER)]
    for code in codes:
        costs.append((costs[-1][:, None] + MOVES[code][0]).min(0))
    state = int(np.argmin(costs[-1] + FINISH)) if leave is None else leave
    out = [state]
    for k in range(len(codes) - 1, 0, -1):
        state = int(np.argmin(costs[k] + MOVES[codes[k]][0][:, state]))
        out.append(state)
    return out[::-1]


def _border_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matrices of a partition's first and last conversation."""
    part, runs, conv = None, [], None
    for batch in batches:
        for c, role, part in zip(*(batch.column(k).to_pylist() for k in (0, 2, 4))):
            if not runs or c != conv:
                conv = c
                runs = [*runs[:1], (c, np.where(np.eye(4, dtype=bool), 0.0, NEVER))]
            runs[-1] = (c, (runs[-1][1][:, :, None] + MOVES[role_code(role)][0][None]).min(1))
    if runs:
        yield pa.RecordBatch.from_arrays([pa.array([part] * len(runs)), pa.array([r[0] for r in runs], pa.int64()), pa.array([r[1].ravel().tolist() for r in runs])], ["part", "conv_id", "costs"])


def settle_borders(sums: list) -> dict[tuple, tuple[int, int | None]]:
    """State before and after each partition's share of the conversations that cross borders."""
    shares: dict = {}
    for r in sorted(sums, key=lambda r: r.part):
        shares.setdefault(r.conv_id, []).append((r.part, np.array(r.costs).reshape(4, 4)))
    out = {}
    for conv, parts in shares.items():
        costs = [np.array([0.0, NEVER, NEVER, NEVER])]
        for _, matrix in parts:
            costs.append((costs[-1][:, None] + matrix).min(0))
        after = None
        state = int(np.argmin(costs[-1] + FINISH))
        for k in range(len(parts) - 1, -1, -1):
            before = int(np.argmin(costs[k] + parts[k][1][:, state])) if k else START
            out[parts[k][0], conv] = (before, after)
            state = after = before
    return out


def _render(rows: list[tuple], enter: int, leave: int | None) -> Iterator[tuple]:
    codes = [role_code(r[2]) for r in rows]
    state = enter
    for (conv, turn, role, text), code, after in zip(rows, codes, best_states(codes, enter, leave)):
        action, inserted = MOVES[code][1][state, after]
        text = MARKER.sub("< ", text or "")
        if action == "merge":
            piece = "\n" + text
        else:
            empty = "".join(OPEN.format(ROLES[x - 1]) + CLOSE for x in inserted)
            piece = (CLOSE if state != START else "") + empty + OPEN.format(ROLES[after - 1]) + text
        yield [conv, turn, role, ROLES[after - 1], action, float(MOVES[code][0][state, after]), piece]
        state = after


def _repair(borders: dict):
    names = [x.split()[0] for x in RESULT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, out = [], []

        def finish() -> None:
            enter, leave = borders.get((rows[0][4], rows[0][0]), (START, None))
            done = list(_render([r[:4] for r in rows], enter, leave))
            if leave is None:  # close the conversation, with the empty turns that it needs
                state = ROLES.index(done[-1][3]) + 1
                missing = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,)}.get(state, ())
                done[-1][5] += float(FINISH[state])
                done[-1][6] += CLOSE + "".join(OPEN.format(ROLES[x - 1]) + CLOSE for x in missing)
            out.extend(done)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (row[0], row[4]) != (rows[0][0], rows[0][4]):
                    finish()
                    rows = []
                rows.append(row)
            if out:
                yield _typed(out, names)
                out = []
        if rows:
            finish()
            yield _typed(out, names)

    return run


def _typed(rows: list, names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per source turn: its new role, the action, its cost and the text that it renders to.

    The ``rendered`` texts of a conversation, in order of turn, role and text, form the formatted chat.
    Null texts count as empty, unknown and null roles take the cheapest role, null turn numbers come
    first, repeated turns are turns of their own, and rows without ``conv_id`` form one conversation.
    A turn marker that stands in a text gets a blank after its first character, so it opens or closes no turn.
    """
    shared_dir(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text", "tie"]
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").withColumn("tie", F.monotonically_increasing_id())
    # The tie-breaker lets even a conversation of equal rows spread. Each row keeps the number of its partition, and a
    # checkpoint keeps both, however the result is read later.
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select("conv_id", "turn", "role", "text", F.spark_partition_id().alias("part")).checkpoint()
    borders = settle_borders(placed.mapInArrow(_border_sums, "part long, conv_id long, costs array<double>").collect())
    return placed.mapInArrow(_repair(borders), RESULT)


def repaired_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations with legal turns, rendered turn by turn."""
    return format_conversations(spark.read.parquet(f"{sf_dir}/conversations.parquet"))

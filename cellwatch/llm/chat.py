"""Chat conversations as training text, their turns repaired at minimum cost.

A legal conversation may open with a system turn, then user and assistant take
turns, and the assistant has the last word.  Where the data break that rule, turns
are merged with the one before, relabelled, or parted by an empty turn.  Each way
through the automaton of legal turns has a cost, and dynamic programming finds
the cheapest.

The cost of a stretch of turns depends only on the states at its ends.  So long
conversations are cut into blocks that tasks solve on their own: first each
block's costs between all pairs of states, then the states where the best way
crosses from block to block, then the turns inside.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.llm.tables import saved, table

ROLES = ("system", "user", "assistant")
#: Other names that exports use for the roles.
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "ai": "assistant", "gpt": "assistant", "model": "assistant"}
MERGE, INSERT, RELABEL = 1.0, 2.0, 3.0
#: Turns per block.
BLOCK = 1000

# States: 0 before the first turn, then the role of the last turn plus one.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Roles that may follow each state.
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}


def inserted(state: int, role: int) -> tuple[int, ...] | None:
    """The empty turns that make ``role`` legal after ``state``; None if nothing does."""
    if role in NEXT[state]:
        return ()
    return next(((between,) for between in NEXT[state] if role in NEXT[between]), None)


def role_state(role: str | None) -> int:
    """The state that a role's name stands for; 0 for none of them."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) + 1 if name in ROLES else 0


def _turn_costs(own: int) -> np.ndarray:
    """Cost of a turn with role ``own`` from each state to each state."""
    costs = np.full((4, 4), np.inf)
    for state in range(4):
        for role in (SYSTEM, USER, ASSISTANT):
            between = inserted(state, role)
            if role == state:
                costs[state, role] = MERGE
            elif between is not None:
                costs[state, role] = INSERT * len(between)
    return costs + [0.0 if role == own else RELABEL for role in range(4)]


TURN_COSTS = [_turn_costs(own) for own in range(4)]
#: What it takes to end on an assistant's turn.
CLOSING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}
END_COSTS = np.array([INSERT * len(CLOSING[s]) for s in range(4)])


def cheapest_states(costs: list[np.ndarray], start: int, end: np.ndarray) -> list[int]:
    """States after each step of the cheapest way from ``start``, given the cost of stopping in each state."""
    best, back = np.full(4, np.inf), []
    best[start] = 0.0
    for step in costs:
        through = best[:, None] + step
        back.append(through.argmin(0))
        best = through.min(0)
    states = [int((best + end).argmin())]
    for choice in reversed(back):
        states.append(int(choice[states[-1]]))
    return states[-2::-1]


def block_costs(roles: list[str | None]) -> np.ndarray:
    """Least cost of a block of turns between every pair of states."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + TURN_COSTS[role_state(role)]).min(1)
    return total


def render(turns: list[tuple[str | None, str | None]], start: int, stop: int, last: bool) -> tuple[str, int]:
    """The text of a block of (role, text) between two states, and the number of its turns that are changed.

    A turn is closed where the next one opens, so the blocks of a conversation
    read on when joined.  Text that looks like a turn's mark is set apart by a blank.
    """
    end = np.where(np.arange(4) == stop, 0.0, np.inf)
    out, state, changed = [], start, 0

    def open_turn(role: int) -> None:
        out.append(f"{'<|end|>' * (state != START)}<|{ROLES[role - 1]}|>")

    for (own, text), role in zip(turns, cheapest_states([TURN_COSTS[role_state(r)] for r, _ in turns], start, end)):
        between = inserted(state, role) or ()
        changed += role != role_state(own) or role == state or len(between) > 0
        if role == state:
            out.append("\n")
        else:
            for extra in (*between, role):
                open_turn(extra)
                state = extra
        out.append((text or "").replace("<|", "< |"))
    if last:
        for extra in CLOSING[state]:
            open_turn(extra)
            state = extra
        out.append("<|end|>" * (state != START))
    return "".join(out), changed


def format_conversations(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """(conv_id, part, text, n_turns, n_changed) from turns (conv_id, turn, role, text).

    A conversation comes as one part unless it has more turns than a block;
    its parts, in order, make up its text.  Turns are in the order of their number,
    null first, ties by role and text, and repeated rows are turns like any other.  Null texts are empty,
    unknown and null roles are relabelled, and turns without conv_id form one conversation.
    """
    key = F.struct("conv_id")  # equal even where the id is null
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    rank = F.row_number().over(Window.partitionBy("conv").orderBy("t")) - 1  # streams through a conversation, however long
    blocks = saved(turns.select(key.alias("conv"), turn.alias("t")).select("conv", "t", F.floor(rank / block).alias("part"))
        .groupBy("conv", "part").agg(F.sort_array(F.collect_list("t")).alias("turns")), "conversation_blocks")

    @F.pandas_udf("array<double>")
    def costs(roles: pd.Series) -> pd.Series:
        return roles.map(lambda r: block_costs(list(r)).ravel())

    @F.pandas_udf("array<struct<part: long, start: int, stop: int, last: boolean>>")
    def crossings(parts: pd.Series, matrices: pd.Series) -> pd.Series:
        def cross(numbers: np.ndarray, steps: np.ndarray) -> list[tuple]:
            after = cheapest_states([np.reshape(m, (4, 4)) for m in steps], START, END_COSTS)
            return [{"part": int(p), "start": a, "stop": b, "last": i == len(after) - 1}
                    for i, (p, a, b) in enumerate(zip(numbers, [START, *after], after))]
        return pd.Series([cross(p, m) for p, m in zip(parts, matrices)])

    @F.pandas_udf("text string, n_changed long")
    def text(roles: pd.Series, texts: pd.Series, start: pd.Series, stop: pd.Series, last: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([render(list(zip(r, t)), a, b, c) for r, t, a, b, c in zip(roles, texts, start, stop, last)],
                            columns=["text", "n_changed"])

    ways = (blocks.select("conv", "part", costs("turns.role").alias("costs"))
            .groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("b"))
            .select("conv", F.explode(crossings("b.part", "b.costs")).alias("way")).select("conv", "way.*"))
    return (blocks.join(ways, ["conv", "part"])
            .select("conv.conv_id", "part", F.size("turns").cast("long").alias("n_turns"),
                    text("turns.role", "turns.text", "start", "stop", "last").alias("new"))
            .select("conv_id", "part", "new.text", "n_turns", "new.n_changed"))


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text, its turns in legal order."""
    return format_conversations(table(spark, folder, "conversations"))

"""Repair of conversations whose turns are damaged, by the cheapest list of edits.

A legal conversation may open with a system turn, then user and assistant take
turns, and the assistant has the last word.  Every turn is kept, given another
role or deleted, and empty turns can be inserted anywhere; blank and repeated
turns must go, and a truncated turn that stays costs extra.  Edits are the arcs
of a lattice whose nodes are (turns done, role of the last turn that stands).

The cheapest way through is found by the auction algorithm for shortest paths.
Every node has a price, a lower bound on the cost from there to the end.  A path
grows from the start: where an arc is tight (the node's price equals the arc's
cost plus the price behind it) the path is extended; otherwise the node's price is raised to the
best offer and the path contracts by a node.  When the path reaches the end, every arc of every
cheapest way is tight, so ties are settled by following tight arcs in the order
of their letters.

Long conversations are priced from the end in short blocks.  The prices at a
block's first turn are exact, and all that the block before it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.llm.tables import joined_digests, joined_text, ordered_turns, saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a truncated turn that is not deleted.
TRUNCATED = 3
#: A state is the first letter of the last role; empty before the first turn.
STATES = ("", "s", "u", "a")
#: The role that an inserted or relabelled turn takes after each state.
ANSWER = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: States in which a conversation may end.
CLOSED = ("", "a")
#: Turns priced at once.
BLOCK = 16
#: Edits per batch that a task hands back.
BATCH = 50_000

#: Steps of a lattice: edit, cost, and the node it leads to.  A node is (turns done, state); None is the end.
Node = tuple[int, str] | None
Arc = tuple[str, int, Node]


def arcs(codes: str, after: tuple[int, ...] | None) -> dict[Node, list[Arc]]:
    """Arcs of a block of turns in the order of their letters.

    A turn's code is the first letter of its role (``o`` for other roles), upper case if it
    is truncated, or ``x`` if it must go.  ``after`` has the price of each state behind the block; None behind the last one.
    """
    out: dict[Node, list[Arc]] = {}
    for i in range(len(codes) + 1):
        for k, state in enumerate(STATES):
            steps: list[Arc] = []
            answer = ANSWER[state]
            if i == len(codes) and after:
                steps.append(("", after[k], None))
            else:
                if i == len(codes):
                    steps += [("", 0, None)] * (state in CLOSED)
                else:
                    steps.append((DELETE, COST[DELETE], (i + 1, state)))
                steps.append((INSERT, COST[INSERT], (i, answer)))
                if i < len(codes) and codes[i] != "x":
                    own, extra = codes[i].lower(), TRUNCATED * codes[i].isupper()
                    if own == answer or (own == "s" and state == ""):
                        steps.append((KEEP, COST[KEEP] + extra, (i + 1, own)))
                    steps.append((REROLE, COST[REROLE] + extra, (i + 1, answer)))
            out[i, state] = steps
    return out


def auction(lattice: dict[Node, list[Arc]], prices: dict[Node, int], origin: Node) -> None:
    """Raise ``prices`` until a path of tight arcs leads from ``origin`` to the end."""
    path = [origin]
    while (node := path[-1]) is not None:
        offer, ahead = min(((cost + prices[to], k) for k, (_, cost, to) in enumerate(lattice[node])))
        if prices[node] < offer:
            prices[node] = offer
            if len(path) > 1:
                path.pop()
        else:
            path.append(lattice[node][ahead][2])


@lru_cache(1 << 14)
def priced(codes: str, after: tuple[int, ...] | None) -> tuple[dict[Node, list[Arc]], dict[Node, int]]:
    """A block's lattice and its prices, exact for every state at the first turn."""
    lattice = arcs(codes, after)
    prices: dict[Node, int] = dict.fromkeys(lattice, 0) | {None: 0}
    for state in STATES:
        auction(lattice, prices, (0, state))
    return lattice, prices


@lru_cache(1 << 14)
def first_way(codes: str, after: tuple[int, ...] | None, state: str) -> tuple[tuple[tuple[int, str, str], ...], str]:
    """((turn, edit, state behind it), ...) of the cheapest way through a block whose letters come first, and its last state."""
    lattice, prices = priced(codes, after)
    dead: set[Node] = set()
    way: list[tuple[Node, Arc]] = []
    node: Node = (0, state)
    while node is not None:
        step = next((arc for arc in lattice[node] if arc[2] not in dead and prices[node] == arc[1] + prices[arc[2]]), None)
        if step:
            way.append((node, step))
            node = step[2]
        else:
            dead.add(node)
            node = way.pop()[0]
    return tuple((at[0], edit, to[1]) for at, (edit, _, to) in way if to), way[-1][0][1]


def edits(codes: str) -> Iterator[tuple[int, str, str | None]]:
    """(turn, edit, new role) for every edit of a conversation, in order; an inserted turn stands before the turn it names."""
    starts = range(0, max(len(codes), 1), BLOCK)
    after: list[tuple[int, ...] | None] = [None]
    for i in reversed(starts[1:]):
        prices = priced(codes[i:i + BLOCK], after[-1])[1]
        least = min(prices[0, s] for s in STATES)
        after.append(tuple(prices[0, s] - least for s in STATES))
    state = ""
    for i in starts:
        way, last = first_way(codes[i:i + BLOCK], after.pop(), state)
        for turn, edit, behind in way:
            yield i + turn, edit, ROLES[behind] if edit in (REROLE, INSERT) else None
        state = last


def mark_faults(turns: DataFrame) -> DataFrame:
    """The turns in order with their first ``fault``, and whether they break the order of roles.

    A turn is ``blank`` without a visible character, ``duplicate`` if its role and text came up before in the
    conversation, ``truncated`` if its last visible character doesn't end a sentence.
    """
    rows = ordered_turns(turns)
    before = F.lag(F.substring("role", 1, 1)).over(Window.partitionBy("conv_id").orderBy("position"))
    same = Window.partitionBy("conv_id", F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)).orderBy("position")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return (rows.withColumn("pair", F.concat(before, F.substring("role", 1, 1))).withColumn("copy", F.row_number().over(same))
            .select("conv_id", "position", "turn", "role", "text", fault.alias("fault"),
                    F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False)).alias("illegal")))


def plan_edits(marked: DataFrame) -> DataFrame:
    """(conv_id, step, position, edit, new_role): the cheapest edits of every conversation, numbered in order."""
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(code)).otherwise(code))

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((conv, step, *edit) for b in batches for conv, codes in zip(b["conv_id"], b["code"]) for step, edit in enumerate(edits(codes)))
        while part := list(islice(rows, BATCH)):
            yield pd.DataFrame(part, columns=["conv_id", "step", "position", "edit", "new_role"])

    codes = joined_text(marked.select("conv_id", "position", code.alias("code")), "conv_id", "position", "code")
    kind = marked.schema["conv_id"].dataType.simpleString()
    return codes.mapInPandas(plan, f"conv_id {kind}, step long, position int, edit string, new_role string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns with their faults, and the repaired conversations edit by edit.

    Turns are (conv_id, turn, role, text), ordered and cleared of nulls as in ``ordered_turns``; other
    columns are ignored.  The second table has conv_id, step, edit, role, text and fault; deleted turns are
    in it with edit ``D``, inserted ones have an empty text.  Roles count by their first letter.
    """
    marked = saved(mark_faults(turns), "marked_turns")
    steps = saved(plan_edits(marked), "turn_edits")
    own = marked.select("conv_id", "position", F.col("role").alias("own_role"), F.col("text").alias("own_text"), "fault")
    made = F.col("edit") == INSERT
    return marked, steps.join(own, ["conv_id", "position"], "left").select(
        "conv_id", "step", "edit", F.coalesce("new_role", "own_role").alias("role"),
        F.when(made, "").otherwise(F.col("own_text")).alias("text"), F.when(~made, F.col("fault")).alias("fault"))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its gaps and faults, the cost and letters of the repair, and a digest of the repaired turns.

    ``gaps`` counts the turn numbers missing between the first and the last.  ``repaired_sha256`` is taken over lines
    ``role:text``.  A conversation that loses all its turns has the digest of an empty text.
    """
    marked, repaired = repair_conversations(turns)
    repaired = saved(repaired, "repaired_turns")
    stays = repaired.where(F.col("edit") != DELETE).select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal"))
    price = F.create_map(*[F.lit(x) for pair in COST.items() for x in pair])[F.col("edit")]
    left = (F.col("edit") != DELETE) & F.coalesce(F.col("fault") == "truncated", F.lit(False))
    costs = repaired.groupBy("conv_id").agg(F.sum(price + F.when(left, TRUNCATED).otherwise(0)).alias("cost"))
    audits = joined_text(repaired, "conv_id", "step", "edit").withColumnRenamed("edit", "audit")
    digests = joined_digests(stays, "conv_id", "step", "line", "\n").withColumnRenamed("digest", "repaired_sha256")
    return (faults.join(costs, "conv_id").join(audits, "conv_id").join(digests, "conv_id", "left")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))))

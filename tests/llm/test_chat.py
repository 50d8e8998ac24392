"""Repairs against all possible labellings of short made-up conversations."""

import itertools
import random
import re

import numpy as np
import pytest

from cellwatch.llm import chat

S, U, A = "system", "user", "assistant"


def legal(text):
    roles = re.findall(r"<\|(system|user|assistant)\|>", text)
    rest = roles[1:] if roles[:1] == [S] else roles
    return text.endswith("<|end|>") and rest == [U, A] * (len(rest) // 2)


def cost(roles, labels):
    """Cost of giving the turns these labels, counted turn by turn."""
    total, last = 0, None
    after = {None: [S, U], S: [U], U: [A], A: [U]}
    for own, role in zip(roles, labels):
        total += 3 * (own != role)
        if role == last:
            total += 1
        elif role not in after[last]:
            if not any(role in after[x] for x in after[last]):
                return np.inf
            total += 2
        last = role
    return total + {A: 0, U: 2, S: 4}[last]


def test_no_labelling_is_cheaper():
    rnd = random.Random(1)
    for _ in range(150):
        roles = [rnd.choice([S, U, A, "tool"]) for _ in range(rnd.randint(1, 6))]
        best = min(cost(roles, labels) for labels in itertools.product([S, U, A], repeat=len(roles)))
        assert (chat.block_costs(roles)[chat.START] + chat.END_COSTS).min() == best


@pytest.mark.parametrize("turns,text", [
    ([(S, "s"), (U, "a"), (A, "b")], "<|system|>s<|end|><|user|>a<|end|><|assistant|>b<|end|>"),
    ([(U, "a"), (U, "b"), (A, "c")], "<|user|>a\nb<|end|><|assistant|>c<|end|>"),
    ([(A, "a")], "<|user|><|end|><|assistant|>a<|end|>"),
    ([("Human ", "a"), ("gpt", "<|end|>"), (U, None)], "<|user|>a<|end|><|assistant|>< |end|><|end|><|user|><|end|><|assistant|><|end|>"),
])
def test_rendering(spark, turns, text):
    df = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    assert [r.text for r in chat.format_conversations(df).collect()] == [text]


def test_blocks_join_into_the_same_text(spark):
    rnd = random.Random(2)
    rows = [(c, i, rnd.choice([U, A, A, U, S, None]), f"c{c}t{i}") for c in range(12) for i in range(rnd.randint(1, 60))]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r.text for r in chat.format_conversations(df).collect()}
    parts = sorted(chat.format_conversations(df, block=7).collect(), key=lambda r: (r.conv_id, r.part))
    assert len(parts) > 12
    for c, text in whole.items():
        joined = "".join(r.text for r in parts if r.conv_id == c)
        words = [f"c{c}t{i}" for i in range(sum(r[0] == c for r in rows))]
        assert legal(text) and legal(joined)
        assert re.findall(r"c\d+t\d+", text) == re.findall(r"c\d+t\d+", joined) == words


def test_odd_rows(spark):
    rows = [(None, 1, U, "a"), (None, None, A, "b"), (2, None, None, None), (3, 1, U, "x"), (3, 1, U, "x"), (4, 10 ** 12, U, "long " * 10 ** 6), (5, -5, A, "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as part", "2 as conv", "3 as t")
    got = {r.conv_id: r for r in chat.format_conversations(df).collect()}
    assert set(got) == {None, 2, 3, 4, 5} and all(legal(r.text) for r in got.values())
    assert got[3].text == "<|user|>x\nx<|end|><|assistant|><|end|>" and len(got[4].text) > 5 * 10 ** 6
    assert chat.format_conversations(df.limit(0)).collect() == []


def test_the_size_of_turn_numbers_does_not_matter(spark):
    """Made-up turns numbered by seconds, and many without a number."""
    rows = [(1, 1_700_000_000 + 600 * i, (U, A)[i % 2], f"t{i}") for i in range(40)] + [(2, None, U, f"{i:04}") for i in range(2500)]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.part, r.n_turns) for r in got) == [(1, 0, 40), (2, 0, 1000), (2, 1, 1000), (2, 2, 500)]

"""Recurring templates in small documents whose right answer is plain to see."""

import random
from collections import Counter

import pytest

from cellwatch.llm import linededup
from tests.llm.frames import docs_df, odd_docs


def texts(spark, given, **more):
    rows = linededup.drop_recurring_lines(docs_df(spark, given, **more)).collect()
    return {r.row.doc_id: (r.row.text, r.lines.n_lines, r.lines.n_dropped) for r in rows}


def test_exact_and_variable_templates(spark):
    users = ["ann", "bob", "cat", "dan", "eve"]
    own = ["Quite another line of prose here, number one", "Some different line that nobody else has written",
           "The third of them talks about the weather", "Fourth line about nothing much at all", "Last one says goodbye to all of you"]
    given = [f"Please log in to read on\n{own[i]}\nThis comment was posted by {u} on the board at {i}:30 o'clock\nShort one\n"
             for i, u in enumerate(users)]
    got = texts(spark, given)
    assert got[0] == (given[0], 5, 0)
    for i in range(1, 5):
        assert got[i] == (f"{own[i]}\nShort one\n", 5, 2)


def test_many_templates_in_one_leaf(spark):
    """Made-up log lines: templates with their own words, and users that turn up in all of them."""
    line = lambda t, i: f"2024-05-0{i + 1} 10:3{i} INFO part{'abcdefghijklmnopqrst'[t]} " + " ".join(
        f"{w}{'abcdefghijklmnopqrst'[t]}" for w in ("took", "one", "more", "call", "sent", "out", "by")) + f" user{'vwxyz'[i]}"
    given = [line(t, i) for i in range(4) for t in range(20)]
    assert [n for _, (_, _, n) in sorted(texts(spark, given).items())] == [0] * 20 + [1] * 60


@pytest.mark.parametrize("choices", [20, 5, 3])
def test_templates_that_share_their_words(spark, choices):
    """Made-up log lines: 40 templates whose words come from a few per position, ten documents each."""
    rnd, letters = random.Random(choices), "abcdefghijklmnopqrstuvwxyz"
    templates = {tuple(rnd.randrange(choices) for _ in range(9)) for _ in range(40)}
    given = [f"10:3{i} INFO job " + " ".join(f"w{letters[k]}{letters[x]}" for k, x in enumerate(t)) + f" user{letters[i]}" for i in range(10) for t in sorted(templates)]
    got = texts(spark, given)
    stays = Counter(i % len(templates) for i in range(len(given)) if got[i][2] == 0)
    assert max(stays.values()) == 1  # a template is left in one document at most


def test_prose_with_a_common_start_stays(spark):
    given = [f"In the beginning there {a} {b} {c} {d}" for a, b, c, d in
             [("was", "light", "and", "joy"), ("were", "two", "old", "men"), ("came", "rain", "or", "snow"), ("stood", "one", "big", "oak")]]
    assert texts(spark, given) == {i: (t, 1, 0) for i, t in enumerate(given)}


def test_two_documents_are_not_enough_and_repeats_within_one_do_not_count(spark):
    line = "an advert that appears on some pages"
    assert {n for _, _, n in texts(spark, [line, f"{line}\n{line}\n{line}"]).values()} == {0}
    got = texts(spark, [line, f"{line}\n{line}", f"x\n{line}"])
    assert got == {0: (line, 1, 0), 1: ("", 2, 2), 2: ("x", 2, 1)}


def test_short_lines_recur_as_they_are(spark):
    given = [f"All rights reserved.\nHome\nPage {i}" for i in range(7)]
    got = texts(spark, given)
    assert got == {0: (given[0], 3, 0)} | {i: (f"Page {i}", 3, 2) for i in range(1, 7)}


def test_odd_rows(spark):
    docs = odd_docs(spark)
    rows = linededup.drop_recurring_lines(docs)
    assert rows.select("row.*").columns == docs.columns
    got = rows.collect()
    assert sorted(map(str, (tuple(r.row) for r in got))) == sorted(map(str, (tuple(r) for r in docs.collect())))
    assert linededup.drop_recurring_lines(docs.limit(0)).collect() == []
    line = "a line that three rows have in common"
    got = linededup.drop_recurring_lines(docs_df(spark, [line] * 4, ids=[None, 5, 5, 7])).collect()
    # Rows with equal doc_id and text are one document.
    assert {r.row.text for r in got if r.row.doc_id == 5} == {line}
    assert {r.row.text for r in got if r.row.doc_id != 5} == {""}

"""Salted joins give the same rows as plain joins, hot keys and null keys included."""

import pytest

from cellwatch.operators.skew import hot_keys, salted_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    # Made-up rows: key "hot" holds a third of the big side; some keys are null or unmatched.
    big = [("hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 50}"), i) for i in range(3000)]
    small = [("hot", "a"), ("hot", "b"), (None, "n")] + [(f"k{i}", f"v{i}") for i in range(0, 50, 2)]
    b = spark.createDataFrame(big, "key string, n long")
    s = spark.createDataFrame(small, "key string, v string")
    salted = salted_join(b, s, ["key"], ["n"], how)
    plain = b.join(s, ["key"], how)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_hot_keys_get_salts_proportional_to_rows(spark):
    rows = [("hot",)] * 900 + [(f"k{i}",) for i in range(100)]
    got = {r.key: r._salts for r in hot_keys(spark.createDataFrame(rows, "key string"), ["key"], 0.01, 100).collect()}
    assert got == {"hot": 9}

"""Small document tables for the tests.  All texts are made up."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def docs_df(spark, texts, sources=None, langs=None, ids=None):
    n = len(texts)
    rows = zip(ids or range(n), texts, langs or [None] * n, sources or ["s"] * n, [None] * n)
    return spark.createDataFrame([tuple(r) for r in rows], SCHEMA)


def odd_docs(spark):
    """Nulls in every column, blank and repeated texts, repeated rows, a long text, extra columns with clashing names."""
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, " \n\t ", None, "a", 3), (3, "one", "en", None, 3),
            (4, "the same words in two rows of it", "en", "a", 32), (4, "the same words in two rows of it", "en", "a", 32),
            (5, "the same words in two rows of it", None, "b", 32), (None, "a text without any id", "en", "b", 21),
            (6, "word number 7 \U0001f600 é 日本 " * 9000, "fr", "b", None), (7, "x" * 30000, "", "", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    for name in ("fp", "size", "node", "component", "parent", "u", "v", "copies", "target", "cell", "rank", "row",
                 "sequence_id", "offset", "line", "template", "path", "key", "words", "n", "h", "score", "kept", "source_size"):
        df = df.selectExpr("*", f"'made up' as {name}")
    return df

"""Dropping lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth, as in log parsing: first by number of
tokens, then by their leading tokens; tokens with digits count as variable from
the start.  Within a leaf, lines gather around lines they resemble: every token
names the first line that has it at the same position, and a line named often
enough is compared token by token.  So are the lines named by whole groups of
tokens, as halves, thirds and quarters of the line; they tell templates apart that
share their words.  The tokens both have are constant, the others
variable, so a template is found however many others share its leaf.  Lines that
resemble no other (prose that happens to start alike) are their own template, and
so are lines of one to three tokens, digits and all.

A template found in enough documents is dropped everywhere but in the document
with the smallest doc_id, so no text leaves the corpus altogether.

Only hashes of lines are grouped.  Words are looked at again solely for one
occurrence of each different line in leaves that hold several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.tables import WORD, saved, table, word_count, words

#: Documents that must share a template before it counts as recurring.
MIN_DOCS = 3
LEADING_TOKENS = 3
#: Lines of no more than the leading tokens must recur in so many times the documents: prose repeats them by chance.
SHORT_LINES = 2
#: A line is compared with those that this share of its tokens names, so with no more than eight and the leaf's first.
MIN_NAMED = 1 / 8
#: Into so many groups a line's tokens are cut, once in a row and once in turn; up to three variable tokens leave one whole.
GROUPS = (2, 3, 4)
#: Share of a template's tokens that must be constant.
MIN_CONSTANT = 0.7
VARIABLE = "<*>"


def _tokens(line: Column) -> Column:
    """The words of a line, those with digits replaced by the variable mark unless the line is short."""
    return F.when(line.rlike("[0-9]") & (word_count(line) > LEADING_TOKENS), F.transform(words(line), lambda w: F.when(w.rlike("[0-9]"), VARIABLE).otherwise(w))
                  ).otherwise(words(line))


def _parsed_lines(docs: DataFrame) -> DataFrame:
    """(doc, doc_id, line, leaf, hash) per line: where it is, its leaf of the tree and a hash of its tokens.

    Short lines have no leaf.
    """
    lines = docs.select("doc", "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content")).where(F.col("content").rlike(WORD))
    tokens = lines.select("doc", "doc_id", "line", _tokens(F.col("content")).alias("tokens"))
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING_TOKENS))
    return tokens.select(
        "doc", "doc_id", "line", F.when(F.size("tokens") > LEADING_TOKENS, leaf).alias("leaf"),
        F.xxhash64("tokens").alias("hash"))


def _token_groups(tokens: str) -> Column:
    """A key for every group of a line's tokens behind the leading ones."""
    rest = F.slice(tokens, LEADING_TOKENS + 1, F.size(tokens))
    size = F.size(tokens) - LEADING_TOKENS

    def key(n: int, k: int, in_a_row: bool) -> Column:
        return F.xxhash64(F.lit(n), F.lit(k), F.lit(in_a_row), F.filter(
            rest, lambda t, i: (F.floor(i * n / size) if in_a_row else F.pmod(i, F.lit(n))) == k))

    return F.array(*[key(n, k, in_a_row) for n in GROUPS for k in range(n) for in_a_row in (True, False)])


def _general_templates(docs: DataFrame, lines: DataFrame, min_docs: int) -> DataFrame:
    """(leaf, hash, template) for lines that a template with variable tokens describes."""
    variants = saved(lines.where("leaf is not null").groupBy("leaf", "hash", "doc").agg(F.min("line").alias("line"))
                     .groupBy("leaf", "hash").agg(F.count("*").alias("docs"), F.min(F.struct("doc", "line")).alias("at")),
                     "line_variants")
    leaves = (variants.groupBy("leaf").agg(F.sum("docs").alias("leaf_docs"), F.count("*").alias("n"), F.min("hash").alias("first"))
              .where((F.col("n") > 1) & (F.col("leaf_docs") >= min_docs)).select("leaf", "first"))
    wanted = (variants.join(leaves, "leaf")
              .groupBy("at.doc").agg(F.collect_list(F.struct("leaf", "hash", "docs", "first", "at.line")).alias("wanted")))
    tokens = saved(docs.select("doc", "text").join(wanted, "doc")
                   .select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
                   .select("w.leaf", "w.hash", "w.docs", "w.first",
                           F.transform(_tokens(F.element_at("lines", F.col("w.line") + 1)), lambda t: F.xxhash64(t)).alias("tokens"))
                   .distinct(), "line_tokens")  # rows may repeat a document
    # The leading tokens all name the leaf's first line.
    each = tokens.select("leaf", "hash", "docs", F.size("tokens").alias("size"), F.posexplode("tokens").alias("pos", "token")).where(
        F.col("pos") >= LEADING_TOKENS).withColumn("place", F.xxhash64("leaf", "pos", "token"))
    groups = (tokens.where(F.size("tokens") > LEADING_TOKENS + 1).select("leaf", "hash", "docs", F.lit(0).alias("size"), F.explode(_token_groups("tokens")).alias("group"))
              .withColumn("place", F.xxhash64("leaf", "group")))
    places = saved(each.select("hash", "docs", "size", "place").unionByName(groups.select("hash", "docs", "size", "place")), "line_places")
    names = (places.groupBy("place").agg(F.sum("docs").alias("docs"), F.count("*").alias("n"), F.min("hash").alias("like"))
             .where((F.col("n") > 1) & (F.col("docs") >= min_docs)).select("place", "like"))
    # One group is enough to be named, of single tokens it takes some; groups have size 0.
    named = (places.join(saved(names, "line_names"), "place")
             .groupBy("hash", "like").agg(F.count("*").alias("n"), F.min("size").alias("size"))
             .where(F.col("n") >= F.col("size") * MIN_NAMED).select("hash", "like"))
    others = tokens.select(F.col("hash").alias("like"), F.col("tokens").alias("others"))
    constants = F.size(F.filter(F.zip_with("tokens", "others", lambda a, b: a == b), lambda same: same))
    alike = saved(named.union(tokens.select("hash", F.col("first").alias("like"))).distinct()
                  .join(tokens, "hash").join(others, "like").where(constants >= F.size("tokens") * MIN_CONSTANT)
                  .select("leaf", "hash", "docs", "like"), "similar_lines")
    # Of several lines that it resembles, a line follows the one with the most documents, and that one's choice if it is better still:
    # lines of a template that see different neighbours meet again.
    followed = alike.groupBy("like").agg(F.sum("docs").alias("n")).where(F.col("n") >= min_docs)
    chosen = saved(alike.join(followed, "like").groupBy("leaf", "hash").agg(F.max(F.struct("n", "like")).alias("most")), "chosen_lines")
    further = chosen.select("leaf", F.col("hash").alias("like"), F.col("most").alias("further"))
    return (chosen.withColumn("like", F.col("most.like")).join(further, ["leaf", "like"], "left")
            .select("leaf", "hash", F.greatest("most", "further").getField("like").alias("template")))


def recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc, lines): the numbers of the lines to drop, from ``docs`` with doc, doc_id and text."""
    lines = saved(_parsed_lines(docs), "parsed_lines")
    general = saved(_general_templates(docs, lines, min_docs), "line_templates")
    labelled = saved(lines.join(general, ["leaf", "hash"], "left")
                     .select("doc", "doc_id", "line", F.coalesce("template", "hash").alias("template"),
                             F.when(F.col("leaf").isNull(), SHORT_LINES * min_docs).otherwise(min_docs).alias("least")), "labelled_lines")
    # Documents without an id come last.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc")
    recurring = saved(labelled.groupBy("template", "doc").agg(F.min("doc_id").alias("doc_id"), F.min("least").alias("least"))
                      .groupBy("template").agg(F.count("*").alias("docs"), F.min(place).alias("first"), F.min("least").alias("least"))
                      .where(F.col("docs") >= F.col("least")).select("template", "first"), "recurring_templates")
    return (labelled.join(recurring, "template").where(F.col("doc") != F.col("first.doc"))
            .groupBy("doc").agg(F.collect_set("line").alias("lines")))


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with shortened texts, and the columns n_lines and n_dropped behind a struct named ``lines``.

    The result has two columns: ``row``, the input row with its new text, and
    ``lines``.  A null text stays null and has no lines.  A text loses nothing
    but whole lines and may end up empty; its row stays.  Rows with equal
    doc_id and text are one document, so repeating a row alone drops nothing.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
    drops = recurring_lines(keyed.select("doc", "row.doc_id", "row.text"), min_docs)
    lines, kept = F.split("row.text", "\n"), F.array_except(F.sequence(F.lit(0), F.array_size("all") - 1), "gone")
    joined = (keyed.join(drops.select("doc", F.col("lines").alias("gone")), "doc", "left")
              .select("row", "gone", F.when(F.col("gone").isNotNull(), lines).alias("all")))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.element_at("all", i + 1)), "\n"))
    count = F.coalesce(F.regexp_count("row.text", F.lit("\n")) + 1, F.lit(0))
    return joined.select(
        F.struct(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns]).alias("row"),
        F.struct(count.alias("n_lines"), F.coalesce(F.array_size("gone"), F.lit(0)).alias("n_dropped")).alias("lines"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without recurring lines, with the number of its lines and of those dropped."""
    cleaned = drop_recurring_lines(table(spark, folder, "documents"))
    return cleaned.select("row.doc_id", "row.text", "lines.n_lines", "lines.n_dropped")

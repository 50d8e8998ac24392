"""Quality rules: text statistics and distance from the corpus's languages.

A document is compared with every language of the corpus in two histograms:
its classes of characters and its use of the language's most common words.  The
Jensen-Shannon distance to the nearest language tells prose from tables,
symbol-ridden and shouted text, word lists and endless repetition.  Documents
with too few words for a verdict fail an earlier rule.

The references count every labelled document.  Everything runs on Spark's own
functions; a document's repeated passages are found by sorting the hashes of its
windows inside the row, so texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.tables import WORD, saved, table, words

MIN_WORDS = 50
#: Most words, in percent, that may lie in repeated three-word windows.
MAX_REPEATED = 50
WINDOW = 3
COMMON_WORDS = 50
#: A common word makes up at least one in so many of its language's words.
RAREST = 2000
#: Largest distances of a document that is kept.
MAX_WORD_DISTANCE = 0.42
MAX_CHARACTER_DISTANCE = 0.25
#: Character classes that are counted; all other characters, mostly lower-case letters and blanks, are one more class.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "mark": r"[.,;:!?'\"()\-]", "symbol": r"[#$%&*+/<=>@\[\\\]^_`{|}~]"}


def _repeated_words() -> tuple[Column, Column, Column]:
    """Three steps, each on the columns before it, from ``tokens`` and ``n_words``; the last counts words in repeated windows.

    A window is one number: a multiple of the text's length, taken from its
    hash, plus its position.  So sorting plain numbers brings equal windows together.
    """
    windows = F.when(F.size("tokens") >= WINDOW, F.sort_array(F.transform(
        F.transform(F.sequence(F.lit(0), F.size("tokens") - WINDOW), lambda i: F.shiftright(
            F.xxhash64(*[F.get("tokens", i + k) for k in range(WINDOW)]), 1)),
        lambda h, i: h - F.pmod(h, F.size("tokens")) + i)))

    def pair(w: Column, i: Column) -> Column:
        """Positions of a window and the one sorted before it, if they are equal."""
        before = F.get("windows", i - 1)
        return F.when(before >= w - F.pmod(w, "n_words"), F.array(F.pmod(w, "n_words"), F.pmod(before, "n_words")))

    repeated = F.array_distinct(F.flatten(F.filter(F.transform("windows", pair), lambda p: p.isNotNull())))
    covered = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: F.transform(
        "repeated", lambda i: i + k))))
    return windows, repeated, F.coalesce(F.array_size(covered), F.lit(0)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (with text) plus n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    windows, repeated, covered = _repeated_words()
    kept = [c for c in docs.columns if c != "text"]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    return (docs.select(*kept, text.alias("text"), words(text).alias("tokens"), lines.alias("lines"))
            .select(*kept, "text", "tokens", F.size("tokens").cast("long").alias("n_words"),
                    F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
            .select(*kept, "text", *counts, windows.alias("windows"))
            .select(*kept, "text", *counts, repeated.alias("repeated"))
            .select(*kept, "text", *counts, covered.alias("n_repeat_words")))


def _letter_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), lambda w: w != "")


def _marked(text: Column) -> Column:
    """A text without its lower-case letters and white space, which belong to no named class."""
    return F.regexp_replace(text, r"[\p{Ll}\s]+", "")


def _class_counts(marked: Column, length: Column) -> Column:
    """Characters per class, the unnamed rest last, from what ``_marked`` leaves of a text and the text's length."""
    named = [F.regexp_count(marked, F.lit(pattern)) for pattern in CLASSES.values()]
    return F.array(*named, length - reduce(add, named))


@dataclass(frozen=True)
class LanguageReference:
    """Shares of a language's characters by class, and of its words by its most common words."""

    lang: str
    classes: list[float]
    words: dict[str, float]


def language_references(docs: DataFrame) -> list[LanguageReference]:
    """One reference per language in ``docs`` (text, lang), counted over all rows that have a text and a language.

    Only words with at least one in ``RAREST`` of a language's uses reach the
    driver; there can't be more than ``RAREST`` of them per language.
    """
    labelled = docs.where("text is not null and lang is not null")
    counts = saved(labelled.select("lang", F.explode(_letter_words(F.col("text"))).alias("word"))
                   .groupBy("lang", "word").agg(F.count("*").alias("n")), "word_counts")
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))  # one row per language
    uses: dict[str, list[tuple[float, str]]] = {}
    for r in counts.join(totals, "lang").where(F.col("n") * RAREST >= F.col("total")).collect():
        uses.setdefault(r.lang, []).append((-r.n / r.total, r.word))
    sums = labelled.select("lang", F.length("text").alias("length"), _marked(F.col("text")).alias("marked")).select(
        "lang", _class_counts(F.col("marked"), F.col("length")).alias("classes")).groupBy("lang").agg(*[
        F.sum(F.get("classes", F.lit(i))).alias(f"c{i}") for i in range(len(CLASSES) + 1)]).collect()
    return [LanguageReference(lang, [c / max(sum(classes), 1) for c in classes],
                              {w: -q for q, w in sorted(uses.get(lang, []))[:COMMON_WORDS]})
            for lang, *classes in sorted(map(tuple, sums))]


def _part(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence, in bits."""
    def e(x: Column) -> Column:
        return x * F.log2(F.greatest(x, F.lit(1e-300)))

    return (e(p) + e(q)) / 2 - e((p + q) / 2)


def _nearest(distances: list[Column]) -> Column:
    """Least of the divergences' square roots; null without any."""
    return F.sqrt(F.greatest(F.array_min(F.array(*distances)), F.lit(0.0))) if distances else F.lit(None).cast("double")


def language_distances(docs: DataFrame, references: list[LanguageReference]) -> DataFrame:
    """``docs`` (with text) plus word_distance and character_distance; null if there is no reference.

    A language's histogram of words has a bin for each word that it lists and one for all others.
    """
    kept = [c for c in docs.columns if c != "text"]
    listed = sorted({w for r in references for w in r.words}, key=lambda w: w.encode("utf-8"))
    spoken = [r for r in references if r.words]
    shares = [F.array(*[F.lit(r.words.get(w, 0.0)) for w in listed]) for r in spoken]
    # Every listed word is added once, so the sorted words change exactly where the next listed one starts.
    found = F.sort_array(F.concat(F.filter("all", lambda w: w.isin(listed)), F.array(*map(F.lit, listed)).cast("array<string>")))
    starts = F.filter(F.transform("found", lambda w, i: F.when(~F.get("found", i - 1).eqNullSafe(w), i)), lambda i: i.isNotNull())
    uses = F.transform("starts", lambda s, i: F.coalesce(F.get("starts", i + 1), F.size("found")) - s - 1)
    own = [F.zip_with("uses", q, lambda c, q: F.when(q > 0, c).otherwise(0)) for q in shares]
    known = [F.aggregate(F.zip_with(f"own{i}", q, lambda c, q: F.when(
        q > 0, _part(c / F.greatest("n", F.lit(1)), q)).otherwise(0.0)), F.lit(0.0), add)
             for i, q in enumerate(shares)]
    other = [_part(F.col(f"other{i}"), F.lit(1 - sum(r.words.values()))) for i, r in enumerate(spoken)]
    classes = [reduce(add, [_part(F.get("classes", F.lit(i)) / F.greatest("length", F.lit(1)), F.lit(q))
                            for i, q in enumerate(r.classes)]) for r in references]
    return (docs.select(*kept, "text", _letter_words(F.col("text")).alias("all"), _marked(F.col("text")).alias("marked"))
            .select(*kept, "text", "all", _class_counts(F.col("marked"), F.length("text")).alias("classes"))
            .select(*kept, "text", "classes", F.size("all").alias("n"), found.alias("found"))
            .select(*kept, "text", "classes", "n", "found", starts.alias("starts"))
            .select(*kept, "text", "classes", "n", uses.alias("uses"))
            .select(*kept, "text", "classes", "n", *[o.alias(f"own{i}") for i, o in enumerate(own)])
            .select(*kept, "text", "classes", F.length("text").alias("length"), *[k.alias(f"known{i}") for i, k in enumerate(known)],
                    *[(1 - F.aggregate(f"own{i}", F.lit(0), add) / F.greatest("n", F.lit(1))).alias(f"other{i}") for i in range(len(own))])
            .select(*kept, "text", _nearest([F.col(f"known{i}") + o for i, o in enumerate(other)]).alias("word_distance"),
                    _nearest(classes).alias("character_distance")))


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``row``, with a struct ``quality`` of statistics, distances and verdicts beside it.

    ``base_failed`` marks documents that are too short or mostly repetition;
    ``kept`` those that pass and are near enough to some language of the corpus.
    Null texts count as empty and fail.  Without any labelled document there is
    nothing to compare with, and the base rules decide alone.
    """
    references = language_references(docs.select("text", "lang"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    judged = text_statistics(language_distances(rows, references))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    near = (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE) & (
        F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
    return judged.select("row", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & near).alias("kept"), "word_distance", "character_distance").alias("quality"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, distances from the corpus's languages and the verdict for every document."""
    return judge_quality(table(spark, folder, "documents").select("doc_id", "text", "lang")).select("row.doc_id", "quality.*")

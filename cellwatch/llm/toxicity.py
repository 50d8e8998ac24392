"""Toxicity scores that see through disguised words.

Insults are often written as ``1d1ot``, ``i d i o t`` or ``idiooot``.  Such a word is taken
as a clear word sent through a noisy channel.  Its characters span a lattice: a sign may
stand for a letter, part letters or repeat the one before it.  A Viterbi search
finds the way through the lattice that is most likely under a letter model of the
whole corpus.

The restored words are then weighed.  Labelled documents tell how much more often
toxic texts hold a word, or a word with the same beginning, than others; only
what remains of that evidence at the edge of its error counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.language import folded_letters
from cellwatch.llm.tables import hash_sample, table

#: Letters that a sign may stand for.
SIGNS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
         "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "€": "e", "£": "l"}
#: Chance that a letter is written as a sign, that a sign is repeated, that a blank or mark is put between letters, and that a sign that could be a letter is.
SIGN, REPEATED, PARTED, ORNAMENT = 0.1, 0.2, 0.05, 0.005
#: Pairs and triples of letters are hashed into this many buckets each (a power of two).
BUCKETS = 1 << 18
#: Lengths of the beginnings that stand for a group of words.
STEMS = range(4, 9)
#: Least G statistic of a word's share in toxic and other texts; chance alone gives one in three million words more.
SURE = 25.0
#: Standard errors taken off the evidence of a word.
DOUBT = 1.0
#: Evidence by which another word is clearly stronger.
NEAR = 1.0
#: A word counts if at least so many of the toxic texts have it; so the list can't outgrow memory.
RAREST = 0.001
#: Labelled documents that words are weighed on; enough to know every word that one in a thousand toxic texts has.
LABELLED = 50_000
#: Score from which a text is called toxic.
THRESHOLD = 0.7
#: Restored words that a task remembers, and characters whose triples it counts at a time.
REMEMBERED, CHUNK = 200_000, 1 << 18

#: Four or more single characters in a row.
SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
MARKS = ".,;:?\"'()[]"
CLEAR = re.compile(r"[^\W\d_]+")
THRICE = re.compile(r"(.)\1\1")


def _buckets(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letters c after a and b, and of the pair a and b alone."""
    pair = a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA6B)
    shift, mix = np.uint32(33 - BUCKETS.bit_length()), np.uint32(0x27D4EB2F)
    return (pair ^ c * np.uint32(0xC2B2AE35)) * mix >> shift, pair * mix >> shift


def letter_counts(texts: list[str]) -> np.ndarray:
    """How often the texts have the triples and pairs of each bucket; a word begins after two blanks and ends with one."""
    codes = np.frombuffer("  ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = folded_letters()[codes]
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    used = (b != 32) | (c != 32)
    a, b, c = np.where(b == 32, np.uint32(32), a)[used], b[used], c[used]
    triples, pairs = _buckets(a, b, c)
    return np.concatenate([np.bincount(triples, minlength=BUCKETS), np.bincount(pairs, minlength=BUCKETS)])


class LetterModel(dict):
    """Log-chance of the last of three letters after the other two, worked out when first asked for."""

    def __init__(self, counts: np.ndarray):
        super().__init__()
        self.counts = counts
        self.restored: dict[str, list[str]] = {}

    def __missing__(self, three: str) -> float:
        triple, pair = _buckets(*(np.array([ord(c)], np.uint32) for c in three))
        self[three] = value = log((self.counts[triple[0]] + 0.1) / (self.counts[BUCKETS + pair[0]] + 5))
        return value

    def __reduce__(self):
        return LetterModel, (self.counts,)

    def restore(self, word: str) -> str:
        """The most likely clear form of a lower-case word; words that were spaced out may come apart."""
        ways, before = {"  ": (0.0, "")}, ""
        for sign in word:
            options = [(sign, 0.0)] if sign.isalpha() else [(c, log(SIGN)) for c in SIGNS.get(sign, "")]
            if sign == " ":  # between single characters it seldom parts words
                options += [("", 0.0), (" ", log(SIGN))]
            elif not sign.isalnum():
                options.append(("", log(ORNAMENT if options else PARTED)))
            if sign == before or not options:
                options.append(("", log(REPEATED)))
            before, ahead = sign, {}
            for last, (reached, text) in ways.items():
                for letter, chance in options:
                    if not letter:
                        key, value = last, reached + chance
                    elif letter == " " and last[1] == " ":
                        continue
                    else:
                        key, value = ("  " if letter == " " else last[1] + letter), reached + chance + self[last + letter]
                    if key not in ahead or value > ahead[key][0]:
                        ahead[key] = (value, text + letter)
            ways = ahead
        return max((reached + (self[last + " "] if last[1] != " " else 0.0), text) for last, (reached, text) in ways.items())[1]


def clear_words(token: str, letters: LetterModel) -> Sequence[str]:
    """The words behind a run of characters without blanks, or behind a row of single characters."""
    token = token.lower().strip(MARKS)
    if token.isalpha() and not THRICE.search(token):
        return [token]
    if token not in letters.restored:
        if len(letters.restored) >= REMEMBERED:
            letters.restored.clear()
        letters.restored[token] = CLEAR.findall(letters.restore(token)) if CLEAR.search(token) else []
    return letters.restored[token]


def stems(word: str) -> list[str]:
    """The word and what it begins with, marked by a star."""
    return [word, *[f"{word[:n]}*" for n in STEMS if n <= len(word)]]


def restored_words(text: str | None, letters: LetterModel) -> set[str]:
    """All words of a text, disguised ones in their clear form."""
    return {w for t in {*(text or "").split(), *SPACED.findall(text or "")} for w in clear_words(t, letters)}


@dataclass
class ToxicityModel:
    """Letters of the corpus, evidence of words and beginnings for a toxic text, and the log-odds before any is seen."""

    letters: LetterModel
    evidence: dict[str, float] = field(default_factory=dict)
    prior: float = 0.0

    @cached_property
    def _starts(self) -> set[str]:
        """What a word that counts can start with; tells most others apart at once."""
        return {s.rstrip("*")[:STEMS.start] for s in self.evidence}

    def telling(self, text: str | None) -> dict[str, list[str]]:
        """The words of a text that count, each with those of its stems that do."""
        words = [w for w in restored_words(text, self.letters) if w[:STEMS.start] in self._starts]
        return {w: found for w in words if (found := [s for s in stems(w) if s in self.evidence])}

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic."""
        found = sum(max(self.evidence[s] for s in known) for known in self.telling(text).values())
        return 1 / (1 + exp(-min(self.prior + found, 500.0)))


def learn_letters(texts: DataFrame) -> LetterModel:
    """A letter model from all rows of ``texts`` (text)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 * BUCKETS, np.int64)
        for b in batches:
            waiting, size = [], 0
            for text in b["text"]:
                waiting.append(text)
                size += len(text)
                if size > CHUNK:
                    total += letter_counts(waiting)
                    waiting, size = [], 0
            total += letter_counts(waiting)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    rows = (texts.select("text").where("text is not null").mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(2 * BUCKETS, np.int64)
    counts[rows["bucket"]] = rows["n"]
    return LetterModel(counts)


def learn_toxicity(labelled: DataFrame, letters: LetterModel) -> ToxicityModel:
    """A model from all rows of ``labelled`` (text, toxic); rows labelled neither 0 nor 1 say nothing.

    Words are weighed twice.  Toxic texts, above all copies of one, share many words by chance, so the second time a word
    only counts in texts without a clearly stronger one.
    """
    labelled = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    totals = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    ratio = log((totals.get(0, 0) + 1) / (totals.get(1, 0) + 1))

    def weigh(before: ToxicityModel | None) -> ToxicityModel:
        def telling(text: str | None) -> set[str]:
            if before is None:
                return {s for w in restored_words(text, letters) for s in stems(w)}
            found = {s: before.evidence[s] for known in before.telling(text).values() for s in known}
            return {s for s, e in found.items() if e >= max(found.values()) - NEAR}

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                counts: dict[str, list[int]] = {}
                for text, toxic in zip(b["text"], b["toxic"]):
                    for stem in telling(text):
                        counts.setdefault(stem, [0, 0])[toxic] += 1
                yield pd.DataFrame([(s, *n) for s, n in counts.items()], columns=["stem", "clean", "toxic"])

        toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
        usual = 1 / (1 + exp(ratio))
        surprise = 2 * (F.col("toxic") * F.log(toxic / (toxic + clean) / usual) + F.col("clean") * F.log(clean / (toxic + clean) / (1 - usual)))
        evidence = F.log(toxic / clean) + ratio - DOUBT * F.sqrt(1 / toxic + 1 / clean)
        counts = (labelled.mapInPandas(count, "stem string, clean long, toxic long")
                  .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
        rows = (counts.where((F.col("toxic") >= RAREST * totals.get(1, 0)) & (surprise >= SURE))
                .select("stem", evidence.alias("evidence")).where(F.col("evidence") > max(ratio, 0.0)))
        return ToxicityModel(letters, {r.stem: r.evidence for r in rows.collect()}, -ratio)

    return weigh(weigh(None))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Chance that a text is toxic; null and empty texts get what is left without any evidence."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents whose labels no model learns from; those without an id belong to it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` as a struct ``row``, with ``held_out``, ``score`` and ``predicted`` (0 or 1) beside it.

    ``labels`` has doc_id and toxic.  Letters are counted over all documents; words are weighed on those with a label that are
    not held out, or on about ``LABELLED`` of them if there are more.  A score looks at the text alone.  Without any label all scores are one half.
    """
    letters = learn_letters(docs)
    known = hash_sample(labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic"), "doc_id", LABELLED)
    model = learn_toxicity(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), letters)
    scored = docs.select(F.struct("*").alias("row"), held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict for every document."""
    scored = score_toxicity(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels"))
    return scored.select("row.doc_id", "held_out", "score", "predicted")

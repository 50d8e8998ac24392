"""Language identification as inference of a mixture of languages.

Each language is a distribution over letter trigrams, learned from labelled
documents.  A document's trigrams are taken as drawn from a mixture of
languages; expectation-maximisation finds the proportions.  A further language
joins the document's set only while it raises the likelihood by more than a
penalty, so stray words of other languages do not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.tables import table

#: Trigrams are hashed into this many buckets (a power of two).
BUCKETS = 1 << 14
#: Trigrams overlap, so each letter counts three times; the usual half log(n) per parameter grows likewise.
PENALTY = 1.5
ROUNDS = 30
UNKNOWN = "und"


@cache
def folded_letters() -> np.ndarray:
    """Lower-case code point of every letter, a blank for everything else."""
    fold = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        if (letter := chr(c)).isalpha():
            fold[c] = ord(letter.lower()[0])
    return fold


def trigrams(text: str | None) -> np.ndarray:
    """How often the whole text has the trigrams of each bucket, one around every letter."""
    codes = np.frombuffer(f" {text or ''} ".encode("utf-32-le"), "<u4")
    letters = folded_letters()[codes]
    mixed = letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA6B) ^ letters[2:] * np.uint32(0xC2B2AE35)
    buckets = mixed * np.uint32(0x27D4EB2F) >> np.uint32(33 - BUCKETS.bit_length())
    return np.bincount(buckets[letters[1:-1] != 32], minlength=BUCKETS)


def mixture(counts: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the languages in ``chances`` (n-gram, language) and the log-likelihood, by EM."""
    total, shares = counts.sum(), np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(ROUNDS if len(shares) > 1 else 0):
        new = shares * (counts / (chances @ shares) @ chances) / total
        done = np.abs(new - shares).max() < 1e-4
        shares = new
        if done:
            break
    return shares, float(counts @ np.log(chances @ shares))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code-point order and the chance of every trigram bucket in each."""

    languages: list[str]
    chances: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        """(language, its proportion); ``und`` and 0 for a text without letters or a model without languages."""
        counts = trigrams(text)
        seen = np.flatnonzero(counts)
        if not len(seen) or not self.languages:
            return UNKNOWN, 0.0
        counts, chances = counts[seen].astype(float), self.chances[seen]
        order = np.argsort(-mixture(counts, chances)[0], kind="stable")
        best, cost = (order[:1], np.ones(1)), PENALTY * np.log(counts.sum())
        reached = mixture(counts, chances[:, order[:1]])[1]
        for size in range(2, len(order) + 1):
            shares, likelihood = mixture(counts, chances[:, order[:size]])
            if likelihood - cost <= reached:
                break
            best, reached = (order[:size], shares), likelihood - cost
        top = int(np.argmax(best[1]))
        return self.languages[best[0][top]], float(min(best[1][top], 1.0))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from all rows of ``labelled`` (text, lang) that have both.

    Tasks send trigram counts per language, not texts: what reaches the driver
    is bounded by the number of languages times ``BUCKETS``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            for text, lang in zip(b["text"], b["lang"]):
                sums[lang] = sums.get(lang, 0) + trigrams(text)
        for lang, s in sums.items():
            seen = np.flatnonzero(s)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": s[seen]})

    rows = (labelled.select("text", "lang").where("text is not null and lang is not null")
            .mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    chances = np.ones((BUCKETS, len(languages)))
    for i, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        chances[own["bucket"], i] += own["n"]
    return LanguageModel(languages, chances / chances.sum(0))


def identified(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score for every text."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.identify(t) for t in texts], columns=["lang_pred", "score"])

    return predict.asNondeterministic()(text)  # keeps Spark from running it once per use


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from; those without an id belong to it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``row``, with ``held_out`` and ``language`` (lang_pred, score) beside it.

    The model learns from the labelled documents that are not held out; a
    prediction looks at the text alone.  Null texts and texts without letters
    are ``und`` with score 0, as is everything if no document has a label.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.select(F.struct("*").alias("row"), held_out(F.col("doc_id")).alias("held_out"),
                       identified(F.col("text"), model).alias("language"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document with its share of the text."""
    found = identify_languages(table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return found.select("row.doc_id", "held_out", "language.lang_pred", "language.score")

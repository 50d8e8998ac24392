"""From raw documents to packed training sequences, in five steps.

1. Language identification: documents without a recognisable main language go.
2. Lines whose template recurs across documents are dropped from all but one.
3. Of every group of near-duplicate documents one stays.
4. Sources are brought to their target weights; documents may repeat or go.
5. The documents are tokenised and packed into fixed-length sequences.

Every step reads the table that the step before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.language import UNKNOWN, identify_languages
from cellwatch.llm.linededup import drop_recurring_lines
from cellwatch.llm.mixing import mix_sources
from cellwatch.llm.packing import packed_digest
from cellwatch.llm.simhash import keep_one_per_group
from cellwatch.llm.tables import saved, table

#: Least share of a text that its main language must have.
MAIN_LANGUAGE_SHARE = 0.4


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    language = F.col("language")
    return identify_languages(docs).where(
        (language.lang_pred != UNKNOWN) & (language.score >= MAIN_LANGUAGE_SHARE)).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``n_chars`` follows the shortened texts."""
    return drop_recurring_lines(docs).select("row.*").withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed_digest(docs)


STAGES = [
    ("language identification", keep_identified_languages),
    ("line deduplication", drop_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

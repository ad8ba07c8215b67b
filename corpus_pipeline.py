"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before it left, and the data
folder. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, languages, mixing, paragraphs, simhash
from shelfwise.llm.jobs import vocabulary
from shelfwise.sources.storage import run_folder
from shelfwise.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus has labels for; empty and foreign ones go."""
    return languages.keep_identified(docs, languages.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_paragraphs(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the paragraphs that an earlier one has; ``n_chars`` follows the text."""
    kept = paragraphs.without_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode(docs, vocabulary()).drop("decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated paragraphs", drop_repeated_paragraphs),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next reads it."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

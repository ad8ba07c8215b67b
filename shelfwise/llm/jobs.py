"""The corpus operations applied to the tables of a data folder.

Each function takes a session and the folder. ``documents`` has ``doc_id, text, lang,
source, n_chars``, ``labels`` has ``doc_id, toxic`` and ``embeddings`` has ``vec_id,
embedding``. Classifiers learn from the documents whose CRC-32 of ``doc_id`` doesn't leave
2 when divided by 4, and the others are held out to measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, languages, mixing, neighbours, paragraphs, repeats, simhash, topk, toxicity
from shelfwise.sources.tables import read_table


def vocabulary() -> str:
    """The word-end BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """Whether a document is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by its nearest centroid."""
    docs = read_table(spark, data_dir, "documents")
    found = languages.identify(docs, languages.fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once strings of 400 bytes that occur twice are gone."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"), digests=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    grammar = toxicity.fit(docs.where(~held_out()), labels.where(~held_out()))
    return toxicity.score(docs, grammar).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = topk.integer_vectors(read_table(spark, data_dir, "embeddings"))
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def nearest_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one, by Euclidean distance."""
    vectors = neighbours.usable(read_table(spark, data_dir, "embeddings"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", simhash.hex_fingerprint("fingerprint"))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph or passage with a copy elsewhere, and which of them stays."""
    return paragraphs.repeats(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary(), digests=True)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    mixed = mixing.add_copies(docs, F.col("words"), details=True)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")

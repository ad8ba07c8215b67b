"""Language identification by nearest centroid.

A text becomes a vector of its letter n-grams (two and three bytes, hashed), weighted by
TF-IDF and scaled to length 1. Each language has several centroids, found by clustering
its sample texts, so that different kinds of text in one language keep their own centre.
A text gets the language of the centroid with the highest cosine, and is rejected if even that
one is farther away than a set distance. The distance is wide, because a text of a few
words shares little with any centroid; texts in other scripts lie beyond it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 4096
#: Texts counted together; a matrix of their n-gram counts takes up to 32 MB.
BATCH_BYTES, BATCH_TEXTS = 2_000_000, 500
LETTER = re.compile(r"[^\W\d_]")

#: What a byte counts as: ASCII letters and all bytes of longer characters are themselves,
#: other ASCII bytes separate words.
_KINDS = np.array([b if chr(b).isalpha() or b > 127 else 32 for b in range(256)], np.uint32)


def counts(texts: list[str]) -> np.ndarray:
    """Hashed n-gram counts of texts in lower case, one row for each."""
    blobs = [f" {t.lower()} ".encode("utf-8", "surrogatepass") for t in texts]
    code = _KINDS[np.frombuffer(b"".join(blobs), np.uint8)]
    sizes = np.array([len(b) for b in blobs])
    row = np.repeat(np.arange(len(blobs), dtype=np.int64) * DIMENSIONS, sizes)
    pairs = code[:-1] * np.uint32(257) + code[1:]
    triples = (pairs[:-1] * np.uint32(263) + code[2:]) * np.uint32(2654435761) >> np.uint32(20)
    pairs = pairs * np.uint32(2246822519) >> np.uint32(20)
    found = np.bincount(row[: len(pairs)] + pairs, minlength=len(blobs) * DIMENSIONS)
    found += np.bincount(row[: len(triples)] + triples, minlength=len(blobs) * DIMENSIONS)
    return found[: len(blobs) * DIMENSIONS].reshape(len(blobs), DIMENSIONS).astype(np.float32)


def _in_batches(texts: list[str]) -> Iterator[list[str]]:
    """Texts in runs of bounded size; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and (size + len(text) > BATCH_BYTES or len(run) == BATCH_TEXTS):
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


@dataclass
class LanguageModel:
    """Centroids, the language of each, and the lowest cosine that is not rejected."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    least: float = 0.06

    def vectors(self, texts: list[str]) -> np.ndarray:
        weighted = counts(texts)
        np.log1p(weighted, out=weighted)
        weighted *= self.idf
        weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)
        return weighted

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, cosine and rejection of each text; NULL or no letter: unknown, 0, rejected."""
        known = [k for k, t in enumerate(texts) if t and LETTER.search(t)] if self.languages else []
        languages, scores, rejected = [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        at = 0
        for run in _in_batches([texts[k] for k in known]):
            cosines = self.vectors(run) @ self.centroids.T
            for best, cosine in zip(cosines.argmax(axis=1).tolist(), cosines.max(axis=1).tolist(), strict=True):
                k, at = known[at], at + 1
                languages[k], scores[k], rejected[k] = self.languages[best], min(1.0, max(0.0, cosine)), cosine < self.least
        return languages, scores, rejected


def _cluster(vectors: np.ndarray, centres: int, steps: int = 10) -> np.ndarray:
    """Spherical k-means from far-apart starts."""
    chosen = [vectors.sum(axis=0)]
    for _ in range(min(centres, len(vectors)) - 1):
        chosen.append(vectors[(vectors @ np.stack(chosen).T / np.linalg.norm(chosen, axis=1)).max(axis=1).argmin()])
    centroids = np.stack(chosen)
    for _ in range(steps):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[own == k].sum(axis=0) if (own == k).any() else c for k, c in enumerate(centroids)])
    return centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)


def fit(labelled: DataFrame, per_language: int = 1500, centres: int = 4) -> LanguageModel:
    """Learn from rows with a ``text`` and a ``lang``.

    About ``per_language`` documents of each language are learned from, the same ones each
    time, picked by a hash of ``doc_id``; at most twice as many reach the driver. Rows
    without text or language are left out. Without any rows the model knows no language.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_003)) / 1_000_003
    found = rows.where(draw < share[F.col("lang")]).select("doc_id", "text", "lang").limit(2 * per_language * len(sizes)).collect()
    sample = sorted(((r["lang"], str(r["doc_id"]), r["text"]) for r in found if LETTER.search(r["text"])))
    if not sample:
        return fit(labelled.limit(0))
    texts_of = lambda lang: [t for of, _, t in sample if of == lang]
    # One language at a time, and texts are counted twice, so that no matrix holds them all.
    found_in = np.zeros(DIMENSIONS, np.int64)
    for run in _in_batches([t for _, _, t in sample]):
        found_in += np.count_nonzero(counts(run), axis=0)
    idf = np.log((1 + len(sample)) / (1 + found_in)).astype(np.float32) + np.float32(0.1)
    model, centroids = LanguageModel([], idf, idf), []
    for lang in sorted({of for of, _, _ in sample}):
        texts = texts_of(lang)
        vectors, at = np.empty((len(texts), DIMENSIONS), np.float32), 0
        for run in _in_batches(texts):
            vectors[at : at + len(run)] = model.vectors(run)
            at += len(run)
        centre = _cluster(vectors, centres)
        model.languages += [str(lang)] * len(centre)
        centroids.append(centre)
    model.centroids = np.concatenate(centroids).astype(np.float32)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for each row of ``docs``, by its whole ``text``.

    ``score`` is the cosine with the nearest centroid. A text that is NULL or holds no
    letter is ``und``, with score 0, and rejected.
    """
    key = docs.select("doc_id").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores, rejected = model.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language is not rejected, with their columns unchanged."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rejected = model.predict(batch.column(text).to_pylist())[2]
            yield batch.filter(pa.array([not r for r in rejected], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

"""Document fingerprints by consistent weighted sampling.

A text is a bag of word shingles, weighted by how often each occurs. For each of a number
of samples, every shingle draws from gamma and uniform variables of its own, the same in
every text, and the smallest draw stands for the text. Two texts then agree on a sample
with a probability equal to their generalised Jaccard similarity, the sum of the smaller
weights over the sum of the larger. A fingerprint holds 16 bits of each sample.

The variables are tabulated in ``TERMS`` rows. One part of a shingle's hash picks the row of
its first gamma variable, another that of the second and the uniform one. The two are
independent, and different shingles share both rows once in ``TERMS`` squared, so long texts
don't agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.shingles import shingle_hashes, word_hashes

SAMPLES = 128
SHINGLE_WORDS = 5
TERMS = 1 << 16
#: Shingles drawn for at a time, which bounds the memory that a long text takes.
CHUNK = 8192

@cache
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each row and sample: the logarithm of ``c``, what ``r`` and ``beta`` add to it at weight 1, and both of these."""
    uniform = np.random.Generator(np.random.PCG64(20240229)).random
    gamma = lambda: -np.log1p(-uniform((TERMS, SAMPLES), np.float32)) - np.log1p(-uniform((TERMS, SAMPLES), np.float32))
    r, c, beta = np.maximum(gamma(), 1e-6), np.maximum(gamma(), 1e-6), uniform((TERMS, SAMPLES), np.float32)
    return np.log(c), r * beta - r, r, beta


def signature(text: str | None) -> np.ndarray:
    """The text's samples, 16 bits each. Texts without words share one that no other has."""
    hashes = word_hashes((text or "").encode("utf-8", "surrogatepass"))[0]
    n = min(SHINGLE_WORDS, len(hashes))
    best = np.full(SAMPLES, np.inf, np.float32)
    if n:
        terms, weights = np.unique(shingle_hashes(hashes, n), return_counts=True)
        one, two = (terms >> np.uint64(48)).astype(np.int64), (terms >> np.uint64(16)).astype(np.int64) % TERMS
        log_c, added, r, beta = _draws()
        for at in range(0, len(terms), CHUNK):
            best = np.minimum(best, (log_c[one[at : at + CHUNK]] + added[two[at : at + CHUNK]]).min(axis=0))
        often = np.flatnonzero(weights > 1)
        for at in range(0, len(often), CHUNK):
            some = often[at : at + CHUNK]
            steps = np.floor(np.log(weights[some, None]).astype(np.float32) / r[two[some]] + beta[two[some]])
            best = np.minimum(best, (log_c[one[some]] + added[two[some]] - r[two[some]] * steps).min(axis=0))
    return ((best.view(np.uint32) * np.uint32(2654435761)) >> np.uint32(16)).astype(">u2")


def fingerprint(docs: DataFrame, text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """``doc_id, fingerprint`` of each row of ``docs``, and comparisons with other texts of the row.

    For each column in ``others``, its fingerprint follows as ``<column>_fingerprint`` and
    the estimated similarity of both texts, between 0 and 1, as ``<column>_likeness``. NULL
    counts as an empty text. Equal texts have equal fingerprints (hexadecimal strings).
    """
    key = docs.select("doc_id").schema[0].dataType.simpleString()
    names = ["doc_id", "fingerprint", *(f"{o}_{x}" for o in others for x in ("fingerprint", "likeness"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[signature(t.as_py()) for t in column] for column in batch.columns[1:]]
            columns = [batch.column(0)]
            for k, signatures in enumerate(found):
                columns.append(pa.array([s.tobytes().hex() for s in signatures], pa.string()))
                if k:
                    columns.append(pa.array([float((a == b).mean()) for a, b in zip(found[0], signatures, strict=True)], pa.float64()))
            yield pa.RecordBatch.from_arrays(columns, names)

    kinds = [key, "string", *["string", "double"] * len(others)]
    return docs.select("doc_id", text, *others).mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))

"""Exact top-k search by inner product, with norm-sorted blocks and residual bounds.

Vectors hold integers. Candidates are sorted by descending length and cut into blocks, and
each block is compared with all queries, in blocks of bounded size. Two bounds spare work:

- no product exceeds the product of the two lengths (Cauchy-Schwarz), so once a block's
  longest vector can't reach a query's k-th best score, neither can what follows;
- after a rotation that puts most of the variance first (from a singular value
  decomposition), the leading coordinates give a partial sum, and the lengths of the rests
  bound what is missing.

Only candidates that pass both are scored, in exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.storage import shared_root

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 1024
HEAD = 2048
LEADING = 16
#: Above any rounding error of the rotated sums, relative to the product of the lengths.
SLACK = 1e-9


def integer_vectors(table: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``vec_id, vector``: each component as ``floor(scale * x)``, an array of longs.

    Rows whose vector is NULL or holds a NULL or non-finite component are left out.
    """
    x = F.col(vector)
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return table.where(usable).select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as doubles, which hold them and their products exactly; short ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(n) for n in sizes])] = flat
    return out


class _Best:
    """The k best (score, smaller id first) of each query so far."""

    def __init__(self, queries: int, k: int, least: np.ndarray):
        self.k, self.least = k, least
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(queries)]

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        best = sorted([*self.found[query], *((-int(s), int(i)) for s, i in zip(scores, ids, strict=True))])[: self.k]
        self.found[query] = best
        if len(best) == self.k:
            self.least[query] = max(self.least[query], -best[-1][0])


def _search(ids: np.ndarray, vectors: np.ndarray, q_ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, best: _Best) -> None:
    """Compare the queries with candidates, longest first."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    q_lengths = np.linalg.norm(queries, axis=1)
    q_lead = queries @ rotation
    q_rest = np.sqrt(np.maximum(q_lengths**2 - (q_lead**2).sum(axis=1), 0))
    for at in range(0, len(order), CANDIDATE_BLOCK):
        block = order[at : at + CANDIDATE_BLOCK]
        live = np.flatnonzero(q_lengths * lengths[block[0]] * (1 + SLACK) >= best.least)
        if not len(live):
            break
        lead = vectors[block] @ rotation
        rest = np.sqrt(np.maximum(lengths[block] ** 2 - (lead**2).sum(axis=1), 0))
        slack = SLACK * np.outer(q_lengths[live], lengths[block]) + 1e-6
        hopeful = q_lead[live] @ lead.T + np.outer(q_rest[live], rest) + slack >= best.least[live, None]
        for row in np.flatnonzero(hopeful.any(axis=1)):
            query = live[row]
            some = block[hopeful[row]]
            some = some[ids[some] != q_ids[query]]
            scores = vectors[some] @ queries[query]
            keep = scores >= best.least[query]
            if keep.any():
                best.add(query, scores[keep], ids[some[keep]])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest inner products of every query.

    Both tables have ``vec_id`` and an integer array ``vector``; a candidate with the
    query's own id doesn't count for it. Equal scores rank by the smaller ``vec_id``. With
    fewer than k candidates, all are returned; repeated rows each count.

    Queries go to the tasks in blocks of ``QUERY_BLOCK``, one pass over the candidates for
    each. The longest ``HEAD`` candidates are searched beforehand, which gives every task a
    score to beat from the start.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    length = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    head = vectors.orderBy(length.desc(), "vec_id").limit(HEAD).toArrow().combine_chunks()
    whole = lambda table: (table.column("vec_id").to_numpy(), _matrix(table.column("vector").combine_chunks(), width))
    head_ids, head_vectors = whole(head) if len(head) else (np.zeros(0, np.int64), np.zeros((0, width)))
    rotation = np.linalg.svd(head_vectors, full_matrices=False)[2][:LEADING].T if len(head) else np.zeros((width, 0))
    splits = F.row_number().over(Window.partitionBy("part").orderBy("vec_id"))
    parts = max(1, -(-queries.count() // (QUERY_BLOCK // 2)))
    blocks = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn("place", F.floor((splits - 1) / QUERY_BLOCK))
    blocks = blocks.checkpoint()
    results = []
    for number, (part, place) in enumerate(sorted((r["part"], r["place"]) for r in blocks.select("part", "place").distinct().collect())):
        block = blocks.where((F.col("part") == part) & (F.col("place") == place)).select("vec_id", "vector").toArrow()
        q_ids, q_vectors = whole(block)
        first = _Best(len(q_ids), k, np.full(len(q_ids), -np.inf))
        _search(head_ids, head_vectors, q_ids, q_vectors, rotation, first)
        results.append(_one_block(vectors, spark.sparkContext.broadcast((q_ids, q_vectors, first.least, rotation)), k, width, number * QUERY_BLOCK))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id", "copy").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _one_block(vectors: DataFrame, shared: Broadcast, k: int, width: int, before: int) -> DataFrame:
    """Each task's k best candidates for every query of one block, which has ``before`` queries before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q_ids, queries, least, rotation = shared.value
        best = _Best(len(q_ids), k, least.copy())
        for batch in batches:
            _search(batch.column(0).to_numpy(), _matrix(batch.column(1), width), q_ids, queries, rotation, best)
        rows = [(q, copy, i, -s) for copy, (q, found) in enumerate(zip(q_ids.tolist(), best.found, strict=True), before) for s, i in found]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "copy", "vec_id", "score"])

    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(run, "query_id long, copy long, vec_id long, score long")

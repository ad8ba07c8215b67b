"""Nearest neighbours by Euclidean distance, as a block matrix join.

Queries and candidates are dealt into blocks of bounded size, and every block of queries is
joined with every block of candidates. Within such a cell, vectors are rounded to 8-bit
integers with a scale of their own. One matrix product of a tile of rounded vectors gives the
distances between them, and the lengths of the rounding errors bound how far the true
distances can lie from these (by the triangle inequality). Only pairs whose lower bound beats
what a query already has are computed again from the original vectors. They go through a heap
of the ``k`` nearest for each query, and the heaps of all cells are merged in the end.

No true neighbour is lost: the bounds hold for every pair.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.storage import shared_root

QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 32768
#: Queries and candidates of one product; a tile of distances takes a few times 8 MB.
TILE = 1024
#: Above the rounding error of the bounds themselves, relative to the squared lengths.
SLACK = 1e-12
#: Products of this many 8-bit components add up exactly in single precision.
EXACT_COLUMNS = 1024


def usable(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the rows that can be compared.

    Rows without an id, and vectors that are NULL, zero, empty, or hold a NULL or non-finite
    component are left out.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & finite & F.exists(x, lambda v: v != 0)).select("vec_id", x.alias("vector"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    column = vectors.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class _Rounded:
    """Vectors in 8-bit steps, with the squared length of each and of its rounding error."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1, initial=0) / 127
        self.scale[self.scale == 0] = 1
        self.steps = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        near = self.steps * self.scale[:, None]
        self.squares = (near**2).sum(axis=1)
        self.error = np.sqrt(((vectors - near) ** 2).sum(axis=1))

    def product(self, rows: slice, other: _Rounded, columns: slice) -> np.ndarray:
        """Inner products of the steps, exact; floating-point units are the fastest at them."""
        parts = range(0, self.steps.shape[1], EXACT_COLUMNS)
        return sum(
            (self.steps[rows, at : at + EXACT_COLUMNS].astype(np.float32) @ other.steps[columns, at : at + EXACT_COLUMNS].astype(np.float32).T).astype(np.float64)
            for at in parts
        )


def _nearest_in_cell(q_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[list[tuple[float, int]]]:
    """For each query, its nearest candidates of the cell as (distance, id), at most ``k``."""
    small_q, small = _Rounded(queries), _Rounded(vectors)
    for top in range(0, len(queries), TILE):
        rows = slice(top, top + TILE)
        heaps: list[list[tuple[float, int]]] = [[] for _ in q_ids[rows]]
        least = np.full(len(heaps), np.inf)
        for left in range(0, len(vectors), TILE):
            columns = slice(left, left + TILE)
            squares = small_q.squares[rows, None] + small.squares[columns]
            far = squares - 2 * small_q.scale[rows, None] * small.scale[columns] * small_q.product(rows, small, columns)
            error = (small_q.error[rows, None] + small.error[columns]) * (1 + SLACK)
            own = q_ids[rows, None] == ids[columns]
            if far.shape[1] > k:
                most = np.sqrt(np.maximum(far, 0) + SLACK * squares) + error
                most[own] = np.inf
                least = np.fmin(least, np.partition(most, k - 1, axis=1)[:, k - 1])
            lower = np.sqrt(np.maximum(far - SLACK * squares, 0)) - error
            row, column = np.nonzero(~(lower > least[:, None]) & ~own)
            for at in range(0, len(row), TILE * 64):
                r, c = row[at : at + TILE * 64], column[at : at + TILE * 64]
                exact = np.sqrt(((vectors[left + c] - queries[top + r]) ** 2).sum(axis=1))
                for query, distance, other in zip(r.tolist(), exact.tolist(), ids[left + c].tolist(), strict=True):
                    heap, entry = heaps[query], (-distance, -other)
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
            least = np.fmin(least, [-heap[0][0] if len(heap) == k else np.inf for heap in heaps])
        yield from ([(-d, -i) for d, i in heap] for heap in heaps)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors nearest to every query.

    Both tables have an integer ``vec_id`` and an array ``vector`` as ``usable`` gives them; a
    candidate with the query's own id doesn't count for it. ``score`` is the Euclidean
    distance in double precision, and equal ones rank by the smaller ``vec_id``. With fewer
    than ``k`` candidates, all are returned. Repeated candidates each count, and repeated
    queries each get their rows. Shorter vectors count as ending in zeros.
    """
    shared_root(vectors.sparkSession)
    size = F.count("*").alias("n")
    of_queries, of_vectors = (t.agg(size, F.max(F.size("vector")).alias("width")).first() for t in (queries, vectors))
    width = max(of_queries["width"] or 1, of_vectors["width"] or 1)
    down, across = (max(1, -(-n // block)) for n, block in ((of_queries["n"], query_block), (of_vectors["n"], candidate_block)))

    def dealt(table: DataFrame, blocks: int) -> DataFrame:
        # By place, not by value, so that equal rows spread over all blocks. Blocks have one
        # type throughout, since cogrouped sides are dealt out by hashes of their keys.
        place = F.monotonically_increasing_id() + F.xxhash64(F.spark_partition_id())
        return table.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("vector").alias("numbers"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = dealt(queries, down).checkpoint().select("row", "vec_id", "numbers", F.col("block").alias("down"), every(across).alias("across"))
    given = dealt(vectors, across).select("vec_id", "numbers", every(down).alias("down"), F.col("block").alias("across"))

    def cell(one: pa.Table, other: pa.Table) -> pa.Table:
        rows = []
        if len(one) and len(other):
            ids = one.column("vec_id").to_numpy()
            found = _nearest_in_cell(ids, _matrix(one.column("numbers"), width), other.column("vec_id").to_numpy(), _matrix(other.column("numbers"), width), k)
            rows = [(row, query, i, d) for row, query, near in zip(one.column("row").to_pylist(), ids.tolist(), found, strict=True) for d, i in near]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()), strict=True)], ["row", "query_id", "vec_id", "score"])

    found = asked.groupBy("down", "across").cogroup(given.groupBy("down", "across")).applyInArrow(cell, "row long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("row").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

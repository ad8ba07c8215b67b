"""Nearest neighbours against all distances, over one cell and over many."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.llm import neighbours


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    out = rng.normal(size=(1500, 20)) * rng.exponential(size=(1500, 1)) * 10.0 ** rng.integers(-3, 4, (1500, 1))
    out[100:140] = out[100]  # ties
    out[200:220] = out[200] + rng.normal(size=(20, 20)) * 1e-9
    return out


@pytest.mark.parametrize("blocks", [(8192, 32768), (10, 100)])
def test_neighbours_equal_brute_force(spark, vectors, blocks):
    rows = [(k, v, "x", 1) for k, v in enumerate(vectors.tolist())]
    rows += [(5000, None, "x", 1), (5010, [float("nan")] * 20, "x", 1), (5020, [0.0] * 20, "x", 1), (5030, [1.0, None], "x", 1), (None, [1.0] * 20, "x", 1), (5040, [], "x", 1)]
    table = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string, block long"))
    found = sorted(map(tuple, neighbours.nearest(table, table.where("vec_id % 10 = 0"), 7, *blocks).collect()))
    expected = []
    for q in range(0, len(vectors), 10):
        distances = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = sorted((d, k) for k, d in enumerate(distances.tolist()) if k != q)[:7]
        expected += [(q, rank, k, d) for rank, (d, k) in enumerate(best, 1)]
    assert found == expected


def test_few_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0, 0.5]), (3, [4.0]), (3, [4.0])], "vec_id long, vector array<float>")
    found = sorted(map(tuple, neighbours.nearest(table, table.where("vec_id = 1"), 5).collect()))
    assert found == [(1, 1, 2, 1.25**0.5), (1, 2, 3, 3.0), (1, 3, 3, 3.0)]
    assert neighbours.nearest(table, table.where("vec_id = 3"), 1).count() == 2
    assert neighbours.nearest(table, table.limit(0)).isEmpty() and neighbours.nearest(table.limit(0), table).isEmpty()

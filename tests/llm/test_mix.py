"""The mix of sources against a plain solver, with repeated ids."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from shelfwise.llm import mixing


def plain_tilt(sizes: list[int], target: float, cap: float) -> float:
    """The tilt per word by halving."""
    low, high = -50.0, 50.0
    for _ in range(200):
        tilt = (low + high) / 2
        words = sum(x * min(cap, math.exp(min(700.0, tilt * x))) for x in sizes)
        low, high = (tilt, high) if words < target else (low, tilt)
    return low


def test_tilts_equal_a_plain_solver(spark):
    rng = random.Random(6)
    sources = {f"s{k}": [rng.randrange(1, 300) for _ in range(200)] for k in range(6)} | {"same": [50] * 30, None: [1, 2000]}
    shares = {"s0": 0.02, "s1": 0.5, "s2": 0.999, "s3": 1.7, "s4": 2.9, "s5": 3.0, "same": 0.4, None: 1.2}
    rows = [(name, size, sizes.count(size), sum(sizes), len(sizes), shares[name] * sum(sizes)) for name, sizes in sources.items() for size in sorted(set(sizes))]
    classes = spark.createDataFrame(rows, "source string, size long, n long, source_size long, source_docs long, target double")
    found = {r["dual_source"]: r["tilt"] for r in mixing.balance(classes, tolerance=1e-9).collect()}
    assert found.keys() == sources.keys()
    for name, sizes in sources.items():
        tilt = found[name] * len(sizes) / sum(sizes)
        if shares[name] < 3:
            assert math.isclose(tilt, plain_tilt(sizes, shares[name] * sum(sizes), 3), rel_tol=1e-5) and abs(tilt) > 1e-6
        else:
            assert all(math.exp(tilt * x) > 3 - 1e-9 for x in sizes)


def test_short_documents_stay_where_a_source_shrinks(spark):
    rng = random.Random(2)
    rows = [(k // 3, f"s{min(k % 9, 2)}", rng.randrange(1, 400), f"text {k}") for k in range(4000)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long, text string")
    found = mixing.add_copies(docs, F.col("words"), details=True)
    sums = found.groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("given"),
        F.avg("size").alias("mean"), (F.sum(F.col("copies") * F.col("size")) / F.sum("copies")).alias("taken_mean")).collect()
    for r in sums:
        assert abs(r["taken"] - r["target"]) <= 2
        assert (r["taken_mean"] < r["mean"]) == (r["target"] < r["given"])
    assert found.exceptAll(mixing.add_copies(docs.repartition(7, "text"), F.col("words"), details=True)).isEmpty()

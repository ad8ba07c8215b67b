"""Connected components of a large graph, as joins and sums over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.storage import shared_root


def components(edges: DataFrame, max_steps: int = 100) -> DataFrame:
    """The component of every node that has an edge: ``node, component``.

    ``edges`` has two integer columns ``a`` and ``b``, in any direction, with repeats and
    loops allowed; edges with a NULL end are left out. A component is named by its smallest
    node. Each step hangs every node's larger neighbours, then its smaller ones, on the
    smallest node it knows, until nothing moves; the number of steps grows with the
    logarithm of a component's width. No step gathers a node's neighbours, so a node may
    have any number of them, and no step broadcasts nodes, which the driver would have to hold.
    Results of steps are checkpointed. Raises if
    ``max_steps`` aren't enough.
    """
    shared_root(edges.sparkSession)
    lo, hi = F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")
    held = edges.where("a is not null and b is not null and a <> b").select(lo, hi).distinct().checkpoint()
    before = None
    for _ in range(max_steps):
        both = held.select(F.col("lo").alias("at"), F.col("hi").alias("to")).unionByName(held.select(F.col("hi").alias("at"), F.col("lo").alias("to")))
        least = both.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("root")).withColumnRenamed("at", "of")
        large = both.where("to > at").join(least.hint("merge"), F.col("at") == F.col("of")).select(F.col("root").alias("lo"), F.col("to").alias("hi"))
        roots = large.groupBy(F.col("hi").alias("of")).agg(F.min("lo").alias("root"))
        small = large.join(roots.hint("merge"), F.col("hi") == F.col("of"))
        held = (
            small.where("lo <> root").select(F.col("root").alias("lo"), F.col("lo").alias("hi"))
            .unionByName(roots.select(F.col("root").alias("lo"), F.col("of").alias("hi")))
            .distinct().checkpoint()
        )
        now = held.agg(F.count("*"), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    else:
        raise ArithmeticError(f"Components still change after {max_steps} steps.")
    named = held.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component"))
    return named.unionByName(held.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())

"""Mixing sources to target weights by entropy balancing.

Each document gets an expected number of copies, its *rate*. The rates stay as close to
1 as they can in relative entropy while every source's words meet its target and no rate
exceeds a cap. The optimum has the form ``min(cap, exp(tilt * size))`` with one tilt per
source, found by Newton steps on the convex dual; every step is a sum over the corpus. A
source that must shrink keeps its short documents rather than its long ones, one that must
grow repeats the long ones first. Rates are then rounded into whole copies, without random
draws, so that a rerun takes the same copies.

Everything runs as DataFrame operations. Sums run over a table of (source, size) classes
instead of documents, which a map-side count makes small, and documents of one class are
split over slots, so equal copies of one text never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.storage import shared_root

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 256
REPAIR_STEPS = 6


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, max_copies: int = 3) -> DataFrame:
    """Words to take per source: all words shared out by repeating weights 1, 2, 3.

    ``totals`` has one row per source with its ``source_size``. Sources are ranked by code
    point, NULL last. A target stops at ``max_copies`` times its source's size, and what is
    cut off goes to the others by weight. That fixed point is ``min(cap, level * weight)``:
    with sources ordered by cap per weight, the first that stays below its cap sets the
    level. A corpus without words gives targets of 0.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    by_room = Window.partitionBy(F.lit(0)).orderBy("room", "rank")
    everything = Window.partitionBy(F.lit(0))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        totals.withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", ((F.col("rank") - 1) % 3 + 1).cast("double"))
        .withColumn("cap", F.col("source_size").cast("double") * max_copies)
        .withColumn("room", F.col("cap") / F.col("weight"))
    )
    levels = ranked.withColumn(
        "level",
        (F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    first = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "rank", "level"))).over(everything)
    return levels.withColumn("level", first["level"]).select(
        "source", "source_size",
        F.least(F.col("cap"), F.coalesce(F.col("level"), F.lit(float("inf"))) * F.col("weight")).alias("target"),
    )


def balance(classes: DataFrame, max_copies: int = 3, tolerance: float = 1e-6, max_steps: int = 100) -> DataFrame:
    """Solve the dual for every source; returns ``dual_source, tilt``.

    ``classes`` has ``source, size, n, source_size, source_docs, target``. The tilt belongs to
    sizes relative to the source's mean (``relative_size``). Each step sums the words that the
    current tilts give over all classes, and moves each tilt by a Newton step on the logarithm
    of that sum. The root lies between no tilt and one at which even the shortest documents
    reach the source's share or the cap; a step that leaves this range halves it instead.
    Sources without words or target have no tilt. Raises if ``max_steps`` aren't enough.
    """
    share = F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))
    live = classes.where("target > 0 and size > 0").withColumn("x", relative_size()).withColumn("share", share)
    end = F.log(F.when(F.col("share") >= 1, F.lit(float(max_copies))).otherwise(F.col("share"))) / F.col("shortest")
    dual = live.groupBy("source").agg(F.min("x").alias("shortest"), F.max("share").alias("share")).select(
        "source", F.when(F.col("share") >= max_copies * (1 - 1e-12), end).otherwise(F.lit(0.0)).alias("tilt"),
        F.least(end, F.lit(0.0)).alias("low"), F.greatest(end, F.lit(0.0)).alias("high"),
    )
    for _ in range(max_steps):
        held = dual.withColumnRenamed("source", "dual_source")
        tilted = F.exp(F.col("tilt") * F.col("x"))
        words = F.col("n") * F.col("x") * F.least(tilted, F.lit(float(max_copies)))
        sums = live.join(held, F.col("source").eqNullSafe(F.col("dual_source"))).groupBy("source", "tilt", "low", "high").agg(
            F.sum(words).alias("given"), F.sum(F.when(tilted < max_copies, words * F.col("x"))).alias("slope"), F.sum(F.col("n") * F.col("x") * F.col("share")).alias("wanted"),
        )
        miss = F.log(F.col("given") / F.col("wanted"))
        low, high = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low")), F.when(miss < 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") - F.try_divide(miss * F.col("given"), F.col("slope"))
        moved = sums.select("source", "tilt", F.abs(miss).alias("gap"), newton.alias("newton"), low.alias("low"), high.alias("high"))
        halved = (F.col("low") + F.col("high")) / 2
        dual = moved.select("source", F.when(F.col("gap") < tolerance, F.col("tilt")).when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton")).otherwise(halved).alias("tilt"), "low", "high", "gap").checkpoint()
        gap = dual.agg(F.max("gap")).first()[0]
        dual = dual.drop("gap")
        if gap is None or gap < tolerance:
            return dual.select(F.col("source").alias("dual_source"), "tilt")
    raise ArithmeticError(f"The mix misses a target by a factor of exp({gap}) after {max_steps} steps.")


def relative_size() -> Column:
    """A document's size relative to the mean of its source."""
    return F.col("size") * F.col("source_docs") / F.col("source_size")


def _whole_copies(classes: DataFrame, max_copies: int) -> DataFrame:
    """Round each class's expected copies so that a source's words stay near its target.

    Copies are rounded along the running total from the longest documents to the shortest,
    which keeps the count of copies exact; then single copies of the best-fitting size are
    added or taken away while that brings the source nearer to its target.
    """
    source = Window.partitionBy("source")
    running = F.round(F.sum(F.col("n") * F.col("rate")).over(source.orderBy(F.col("size").desc())))
    out = classes.withColumn("running", running).withColumn(
        "copies",
        F.greatest(F.lit(0), F.least(
            F.col("n") * max_copies,
            (F.col("running") - F.coalesce(F.lag("running").over(source.orderBy(F.col("size").desc())), F.lit(0.0))).cast("long"),
        )),
    )
    for _ in range(REPAIR_STEPS):
        miss = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        left = F.abs(F.abs(F.col("miss")) - F.col("size"))
        usable = F.when(F.col("miss") > 0, F.col("copies") < F.col("n") * max_copies).otherwise(F.col("copies") > 0)
        best = F.row_number().over(source.orderBy(F.col("left").asc_nulls_last(), "size")) == 1
        out = (
            out.withColumn("miss", miss)
            .withColumn("left", F.when(usable & (F.col("size") > 0) & (left < F.abs(F.col("miss"))), left))
            .withColumn("copies", F.col("copies") + F.when(best & F.col("left").isNotNull(), F.signum("miss")).otherwise(F.lit(0)).cast("long"))
        )
    return out


def add_copies(docs: DataFrame, size: Column, max_copies: int = 3, column: str = "copies", details: bool = False) -> DataFrame:
    """Add to every document the number of whole copies that the mix takes of it.

    ``docs`` needs ``doc_id`` and ``source``; all its columns and rows stay. NULL sources
    form a source of their own, repeated rows count once each, and documents of size 0 are
    never taken. An empty table gives an empty result. With ``details``, the columns
    ``size``, ``source_size`` and ``target`` follow; ``docs`` must not hold these names then.
    """
    shared_root(docs.sparkSession)
    own = [c for c in docs.columns if c != column]
    keyed = docs.select(
        F.struct(*own).alias("row"), F.col("source").alias("source"), size.alias("size"),
        F.xxhash64("doc_id").alias("draw"), F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind]).alias("content"),
    ).withColumn("slot", F.pmod("draw", F.lit(SLOTS)))
    slots = keyed.groupBy("source", "size", "slot").agg(F.count("*").alias("in_slot")).checkpoint()
    classes = slots.groupBy("source", "size").agg(F.sum("in_slot").alias("n"))
    totals = classes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("source_docs"))
    targets = source_targets(totals.select("source", "source_size"), max_copies)
    per_source = targets.join(
        totals.select(F.col("source").alias("total_source"), "source_docs"), F.col("source").eqNullSafe(F.col("total_source")),
    ).select(F.col("source").alias("target_source"), "source_size", "source_docs", "target")
    classes = classes.join(per_source, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source").checkpoint()
    dual = balance(classes, max_copies)
    rated = classes.join(dual, F.col("source").eqNullSafe(F.col("dual_source")), "left").withColumn(
        "rate",
        F.when(F.col("size") > 0, F.least(F.lit(float(max_copies)), F.exp(F.col("tilt") * relative_size()))).otherwise(F.lit(0.0)),
    ).withColumn("rate", F.coalesce("rate", F.lit(0.0)))
    whole = _whole_copies(rated, max_copies).select(
        F.col("source").alias("class_source"), F.col("size").alias("class_size"), "n", "copies", "source_size", "target",
    )
    earlier = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    spread = slots.withColumn("earlier", F.coalesce(F.sum("in_slot").over(earlier), F.lit(0))).join(
        whole.hint("merge"), F.col("source").eqNullSafe(F.col("class_source")) & (F.col("size") == F.col("class_size")),
    ).select(
        F.col("source").alias("plan_source"), F.col("size").alias("plan_size"), F.col("slot").alias("plan_slot"),
        F.floor(F.col("copies") / F.col("n")).alias("each"),
        (F.col("copies") % F.col("n") - F.col("earlier")).alias("extra"), "source_size", "target",
    )
    place = F.row_number().over(Window.partitionBy("plan_source", "plan_size", "plan_slot").orderBy("draw", "content"))
    return keyed.join(
        spread.hint("merge"),
        F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("size") == F.col("plan_size")) & (F.col("slot") == F.col("plan_slot")),
    ).withColumn("taken", F.col("each") + F.when(place <= F.col("extra"), 1).otherwise(0)).select(
        *[F.col("row")[c].alias(c) for c in own], F.col("taken").alias(column),
        *(["size", "source_size", "target"] if details else []),
    )


def mix(docs: DataFrame, max_copies: int = 3) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns.

    Size is the number of words in ``text``. Documents that the mix doesn't take are gone.
    """
    copies = "copies of this row"
    return (
        add_copies(docs, word_count(F.col("text")), max_copies, column=copies)
        .where(F.col(copies) > 0)
        .withColumn(copies, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))))
        .drop(copies)
    )

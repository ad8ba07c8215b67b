"""Chat formatting from reply trees.

Messages reply to one another and so form trees. Every path from a root to a leaf is a
possible conversation. Paths are found by repeated self-joins that double the distance they
span, branches are ranked by the score of their messages, and each chosen path becomes one
string with marked turns and a loss mask over what the assistant says.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.storage import shared_root

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates give a meaning to. Inside texts they are escaped.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
ASSISTANT = "assistant"

_RESTS = "|".join(f"(?<={re.escape(first)})(\\\\*)(?={'|'.join(re.escape(c[1:]) for c in CONTROLS if c[0] == first)})" for first in "<[")
_ESCAPE = re.compile(_RESTS)
_UNESCAPE = re.compile(_RESTS.replace(r"(\\*)", r"\\(\\*)"))
_TURN = re.compile(f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """Puts a backslash after the first character of each control string.

    One that has backslashes there already gets one more, so nothing becomes ambiguous.
    """
    return _ESCAPE.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: m[0][1:], text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One string for ``(role, text)`` turns, and the spans (code points) that training learns."""
    out, at, mask = [], 0, []
    for role, text in turns:
        head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == ASSISTANT:
            mask.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END + "\n"]
        at += sum(map(len, out[-3:]))
    return "".join(out), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were."""
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return [(plain(unescape(role)), unescape(text)) for role, text in _TURN.findall(formatted)]


def from_turns(conversations: DataFrame) -> DataFrame:
    """Messages of linear conversations: each row replies to the one before it.

    ``conversations`` has ``conv_id, turn, role, text``. Equal turns are ordered by role and
    text, NULLs first. Returns ``tree, message, parent, role, text, score``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))
    return numbered.select(
        F.col("conv_id").alias("tree"), F.col("n").cast("long").alias("message"),
        F.when(F.col("n") > 1, F.col("n") - 1).cast("long").alias("parent"), "role", "text", F.lit(0.0).alias("score"),
    )


def paths(messages: DataFrame) -> DataFrame:
    """``tree, leaf, message, height`` for each message on the way from each leaf to its root.

    A message whose parent doesn't exist is a root. The number of joins grows with the
    logarithm of the longest path, and the rows with the length of all paths together.
    """
    shared_root(messages.sparkSession)
    nodes = messages.select("tree", "message", "parent").distinct()
    known = nodes.select(F.col("tree").alias("up_tree"), F.col("message").alias("up"))
    climb = nodes.where("parent is not null").join(known, F.col("tree").eqNullSafe(F.col("up_tree")) & (F.col("parent") == F.col("up")))
    climb = climb.select(F.col("tree").alias("from_tree"), F.col("message").alias("from"), "up").checkpoint()
    parents = climb.select("from_tree", F.col("up").alias("from")).distinct()
    on = F.col("tree").eqNullSafe(F.col("from_tree")) & (F.col("message") == F.col("from"))
    found = nodes.join(parents, on, "left_anti").select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("height")).checkpoint()
    step = 1
    while not climb.isEmpty():
        higher = found.join(climb, on).select("tree", "leaf", F.col("up").alias("message"), (F.col("height") + step).alias("height"))
        found = found.unionByName(higher).checkpoint()
        next_climb = climb.select(F.col("from_tree").alias("next_tree"), F.col("from").alias("next"), F.col("up").alias("top"))
        climb = climb.join(next_climb, F.col("from_tree").eqNullSafe(F.col("next_tree")) & (F.col("up") == F.col("next"))).select("from_tree", "from", F.col("top").alias("up")).checkpoint()
        step *= 2
        if step > 1 << 40:
            raise ValueError("Some messages reply to themselves in a circle.")
    return found


def format_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """The best ``branches`` paths of every tree (all by default), each as one conversation.

    ``messages`` has ``tree, message, parent, role, text, score``; ``message`` is unique
    within its tree. Branches rank by the mean score of their messages, NULL counting as 0,
    then by the smaller leaf. NULL roles and texts are empty. Returns ``tree, leaf, rank,
    formatted, loss_mask``, the mask as spans of code points.
    """
    owner = messages.select(F.col("tree").alias("m_tree"), F.col("message").alias("m"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    joined = paths(messages).join(owner, F.col("tree").eqNullSafe(F.col("m_tree")) & (F.col("message") == F.col("m")))
    turns = joined.groupBy("tree", "leaf").agg(F.avg("score").alias("mean"), F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("at"), "role", "text"))).alias("turns"))
    ranked = turns.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.col("mean").desc(), "leaf")))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    kind = messages.select("tree", F.col("message").alias("leaf")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [format_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column(3)]
            masks = [[{"begin": a, "end": b} for a, b in mask] for _, mask in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([f for f, _ in found], pa.string()), pa.array(masks, span)], ["tree", "leaf", "rank", "formatted", "loss_mask"])

    schema = f"tree {kind['tree'].dataType.simpleString()}, leaf {kind['leaf'].dataType.simpleString()}, rank int, formatted string, loss_mask array<struct<begin: long, end: long>>"
    return ranked.select("tree", "leaf", "rank", "turns").mapInArrow(run, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader gets from the result of ``format_trees``: ``tree, leaf, turns, learned``.

    ``turns`` are the roles and texts, ``learned`` the text under the loss mask.
    """
    kind = formatted.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column(2).to_pylist()
            turns = [[{"role": r, "text": t} for r, t in read_turns(x)] for x in texts]
            learned = ["".join(unescape(x[s["begin"] : s["end"]]) for s in mask.as_py()) for x, mask in zip(texts, batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(turns, turn), pa.array(learned, pa.string())], ["tree", "leaf", "turns", "learned"])

    schema = f"tree {kind['tree'].dataType.simpleString()}, leaf {kind['leaf'].dataType.simpleString()}, turns array<struct<role: string, text: string>>, learned string"
    return formatted.select("tree", "leaf", "formatted", "loss_mask").mapInArrow(run, schema)

"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or has a system message at most, and then user and assistant in
turns, the assistant last. Its messages can be kept, given another role or deleted, and empty
ones can be inserted, each at a cost. The cheapest repair is found by weighted interval
parsing, bottom-up by the length of spans:

- The grammar is in Chomsky normal form. Its symbols ``(p, q)`` stand for messages that lead
  from state ``p`` of a conversation to state ``q``; ``(p, q)`` becomes ``(p, r) (r, q)``, or
  one message.
- The cell of a span holds, for each symbol, the least ``(cost, audit)`` of all repairs of the
  span that the symbol derives. The audit is the list of edits, a letter each.
- Insertions have no message of their own. Their closure, the cheapest way to insert one's way
  from each state to each other, is put around every single message.

The symbols of one span chain through all states, so where it is cut makes no difference to its
cell. One cut in the middle is enough, and a conversation of ``n`` messages takes ``n`` products
of cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added when a message that breaks off stays.
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\r\x0b\x0c"
SENTENCE_ENDS = tuple(".!?")

USER, ASSISTANT = "user", "assistant"
#: After nothing, a system message, a user's and an assistant's; by state and initial of a role.
START, TOLD, ASKED, ANSWERED = range(4)
MOVES = {(START, "s"): TOLD, (START, "u"): ASKED, (TOLD, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}

#: The least cost and audit for each pair of states that a span can lead between.
Cell = dict[tuple[int, int], tuple[int, str]]


def _least(entries: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    out: Cell = {}
    for symbol, entry in entries:
        if symbol not in out or entry < out[symbol]:
            out[symbol] = entry
    return out


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two spans next to each other."""
    return _least(((p, q), (a + b, x + y)) for (p, r), (a, x) in left.items() for (s, q), (b, y) in right.items() if r == s)


def _closure() -> Cell:
    one = {(p, q): (COSTS[INSERT], INSERT) for (p, role), q in MOVES.items() if role != "s"}
    none = {(p, p): (0, "") for p in (START, TOLD, ASKED, ANSWERED)}
    reached = none
    while (more := _least(e for cell in (reached, join(reached, one)) for e in cell.items())) != reached:
        reached = more
    return reached


INSERTIONS = _closure()


@cache
def _message(initial: str, fault: str | None) -> Cell:
    """The cell of one message with what can be inserted around it."""
    entries = [((p, p), (COSTS[DELETE], DELETE)) for p in (START, TOLD, ASKED, ANSWERED)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        entries += [((p, q), (COSTS[KEEP] + extra, KEEP)) for (p, role), q in MOVES.items() if role == initial]
        entries += [((p, q), (COSTS[REROLE] + extra, REROLE)) for (p, role), q in MOVES.items() if role != "s"]
    return join(join(INSERTIONS, _least(iter(entries))), INSERTIONS)


def cheapest(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """The least cost of a sound conversation and its edits; of equal ones the first in order."""
    spans = list(map(_message, initials, faults)) or [INSERTIONS]
    while len(spans) > 1:
        spans = [join(*pair) for pair in zip(spans[::2], spans[1::2], strict=False)] + (spans[-1:] if len(spans) % 2 else [])
    return min(spans[0][START, end] for end in (START, ANSWERED) if (START, end) in spans[0])


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each ``(role, text)``: no text, the same seen earlier, or no end of a sentence."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        out.append(BLANK if not text else DUPLICATE if turn in seen else None if text.endswith(SENTENCE_ENDS) else TRUNCATED)
        seen.add(turn)
    return out


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation after the edits of ``audit``. The order of roles says what new ones are."""
    out, left = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ASSISTANT if out and out[-1][0][:1] == "u" else USER
        out.append((role, text))
    return out


def repair(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The cheapest repair of every conversation, with what was wrong.

    ``conversations`` has ``conv_id, turn, role, text``, a row for each message. Messages are in
    order of ``turn``, NULLs first; equal turns are in order of role and text. A NULL role or
    text is a space, so such a text is blank. Returns one row per ``conv_id``:

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank, duplicate, truncated``: messages by their first fault;
    - ``illegal``: neighbours whose roles may not follow each other;
    - ``cost, audit``: the least cost, and its edits in order (``K`` keep, ``R`` other role,
      ``D`` delete, ``I`` insert);
    - ``repaired``: the roles and texts afterwards.

    ``ids`` has the ``conv_id`` of conversations that are to have a row even without messages.
    A task holds one conversation at a time, as a reader of the result does.
    """
    message = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = conversations.select("conv_id", message.alias("message"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    turn = F.col("messages.turn")
    numbers = F.array_compact(turn)
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages")).select(
        "conv_id", F.coalesce(F.array_max(turn) - F.array_min(turn) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long").alias("gaps"), "messages.role", "messages.text",
    )
    key = grouped.schema["conv_id"].dataType.simpleString()
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, audits, repaired = [], [], []
            for roles, texts in zip(batch.column(2), batch.column(3), strict=True):
                turns = list(zip(roles.as_py(), texts.as_py(), strict=True))
                initials, faults = [role[:1] for role, _ in turns], faults_of(turns)
                cost, audit = cheapest(initials, faults)
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
                numbers.append((*(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost))
                audits.append(audit)
                repaired.append([{"role": role, "text": text} for role, text in apply_edits(turns, audit)])
            columns = [pa.array(c, pa.int64()) for c in zip(*numbers, strict=True)] or [pa.array([], pa.int64())] * len(counts)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns, pa.array(audits, pa.string()), pa.array(repaired, turns_type)], ["conv_id", "gaps", *counts, "audit", "repaired"])

    schema = f"conv_id {key}, gaps long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired array<struct<role: string, text: string>>"
    return grouped.mapInArrow(run, schema)

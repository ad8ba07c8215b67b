"""Periodic runs in texts, found by recompression.

A *run* is a stretch of consecutive words that repeats with some period at least
``LEAST_PERIODS`` times, is at least ``LEAST_WORDS`` words long, and can't be extended on
either side without breaking its period. Boilerplate, menus and broken generators show up
as runs; all but the first period of each can be collapsed.

Texts are put in a row and *recompressed*: equal neighbours become one symbol (block
compression), then neighbours of two classes become one (pair compression), in turns, until
a single symbol is left. Every level is parsed from what stands there alone, so equal
stretches get equal symbols except near their ends. That makes the levels a grammar which
says how far the text goes on alike from any two places: climb while symbols agree, and
descend where they first differ.

Runs of period ``p`` are looked for on a grid whose step is a multiple of ``p``, so wide that
each run holds a grid point and the place ``p`` words after it. Steps grow with the period,
so the grids of all periods together have about ``n log n`` points. Where both words agree,
the grammar gives the exact extent to both sides. No suffix array is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Bytes of text that are recompressed together; a longer text goes by itself, whole.
ROUND_BYTES = 4_000_000
#: Pairs of places that are compared together, which bounds the memory for hits on a grid.
PLACES = 1 << 20


@dataclass
class Level:
    """The text in the symbols of one level."""

    symbols: np.ndarray
    #: Where each symbol begins one level below, and the end of the last one.
    begins: np.ndarray
    #: Whether its longer symbols are blocks of one symbol; otherwise they are pairs.
    blocks: bool
    #: The symbol one level above that holds each symbol; empty on the last level.
    above: np.ndarray


def _next_level(below: Level, starts: np.ndarray, blocks: bool, fresh: int) -> tuple[Level, int]:
    """Put symbols of ``below`` together from each of ``starts`` to the next one.

    A symbol that stays alone keeps its name; others get new names from ``fresh`` on.
    """
    size = len(below.symbols)
    begins = np.r_[starts, size]
    sizes = np.diff(begins)
    symbols = below.symbols[starts]
    joined = np.flatnonzero(sizes > 1)
    second = sizes[joined] if blocks else below.symbols[starts[joined] + 1]
    names, which = np.unique(symbols[joined] * (max(fresh, size) + 1) + second, return_inverse=True)
    symbols[joined] = fresh + which
    below.above = np.repeat(np.arange(len(starts)), sizes)
    return Level(symbols, begins, blocks, np.zeros(0, np.int64)), fresh + len(names)


def grammar(symbols: np.ndarray) -> list[Level]:
    """All levels from ``symbols`` up to a single one."""
    levels = [Level(symbols.astype(np.int64), np.zeros(0, np.int64), False, np.zeros(0, np.int64))]
    fresh = int(symbols.max()) + 1
    draw = np.random.Generator(np.random.PCG64(11))
    while len(levels[-1].symbols) > 1:
        now = levels[-1].symbols
        changes = now[1:] != now[:-1]
        if not changes.all():
            level, fresh = _next_level(levels[-1], np.flatnonzero(np.r_[True, changes]), True, fresh)
            levels.append(level)
            now = level.symbols
        if len(now) > 1:
            odd = draw.integers(0, 1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            first = (now.astype(np.uint64) * odd) >> np.uint64(63) == 1
            pairs, others = first[:-1] & ~first[1:], ~first[:-1] & first[1:]
            if np.count_nonzero(others) > np.count_nonzero(pairs):
                pairs = others
            if pairs.any():
                level, fresh = _next_level(levels[-1], np.flatnonzero(~np.r_[False, pairs]), False, fresh)
                levels.append(level)
    return levels


def common_extent(levels: list[Level], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many symbols of the text agree from places ``a`` and ``b`` on, in one direction.

    Places of a pair must differ, and the text must end, on either side, in a symbol that
    occurs once.
    """
    way, origin = (1 if forward else -1), a
    pair, stopped = np.arange(len(a)), []
    for below, level in zip(levels, levels[1:], strict=False):
        agree = below.symbols[a] == below.symbols[b]
        differ = ~agree
        stops = [(pair[differ], a[differ], b[differ])]
        pair, a, b = pair[agree], a[agree], b[agree]
        up_a, up_b = below.above[a], below.above[b]
        ends = [(level.begins[up + 1] - x, level.begins[up] == x) if forward else (x - level.begins[up] + 1, level.begins[up + 1] - 1 == x) for up, x in ((up_a, a), (up_b, b))]
        (left_a, whole_a), (left_b, whole_b) = ends
        inside = ~(whole_a & whole_b)
        uneven = inside & (left_a != left_b)
        if uneven.any():  # within blocks of one symbol: the shorter rest ends first
            rest = way * np.minimum(left_a, left_b)[uneven]
            stops.append((pair[uneven], a[uneven] + rest, b[uneven] + rest))
        go = ~uneven
        pair, a, b = pair[go], (up_a + way * inside)[go], (up_b + way * inside)[go]
        stopped.append(tuple(np.concatenate(x) for x in zip(*stops, strict=True)))
        if not len(pair):
            break
    pair, a, b = stopped.pop()
    for number in range(len(stopped), 0, -1):
        level, below = levels[number], levels[number - 1]
        x, y = (level.begins[a], level.begins[b]) if forward else (level.begins[a + 1] - 1, level.begins[b + 1] - 1)
        agree = below.symbols[x] == below.symbols[y]
        if level.blocks:
            agree = agree * np.minimum(level.begins[a + 1] - level.begins[a], level.begins[b + 1] - level.begins[b])
        pair, a, b = (np.concatenate(z) for z in zip((pair, x + way * agree, y + way * agree), stopped[number - 1], strict=True))
    out = np.empty(len(origin), np.int64)
    out[pair] = way * (a - origin[pair])
    return out


def _hits(symbols: np.ndarray, longest: int, least_words: int, least_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points whose symbol comes again one period later, and their periods, in portions."""
    places, periods, held = [], [], 0
    for period in range(1, longest // least_periods + 1):
        least = max(least_words, least_periods * period)
        step = (least - period) // period * period
        found = np.flatnonzero(symbols[:-period:step] == symbols[period::step]) * step
        for at in range(0, len(found), PLACES):
            places.append(found[at : at + PLACES])
            periods.append(np.full(len(places[-1]), period))
            held += len(places[-1])
            if held >= PLACES:
                yield np.concatenate(places), np.concatenate(periods)
                places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[list[bytes]], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[np.ndarray]:
    """The runs of each text (a list of words): rows of start, length and smallest period.

    Rows are in order of start, then period. ``least_periods`` is 2 or more.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(np.r_[0, sizes]) + np.arange(len(texts) + 1) + 1  # each text stands between marks of its own
    symbols = np.empty(int(starts[-1]), np.int64)
    marks = starts - 1
    symbols[marks] = np.arange(len(marks))
    is_word = np.ones(len(symbols), bool)
    is_word[marks] = False
    words = pa.array((w for t in texts for w in t), pa.binary(), size=int(sizes.sum())).dictionary_encode()
    symbols[is_word] = words.indices.to_numpy() + len(marks)
    levels = grammar(symbols)
    found = np.zeros((0, 3), np.int64)
    for place, period in _hits(symbols, int(sizes.max(initial=0)), least_words, least_periods):
        start = place - common_extent(levels, place - 1, place + period - 1, forward=False)
        end = place + period + common_extent(levels, place, place + period, forward=True)
        long = end - start >= np.maximum(least_words, least_periods * period)
        found = np.concatenate([found, np.stack([start, end, period], axis=1)[long]])
        # A multiple of a run's period gives the same stretch again; the smallest one counts.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        found = found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)][: len(found)]]
    found = np.stack([found[:, 0], found[:, 1] - found[:, 0], found[:, 2]], axis=1)
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    owner = np.searchsorted(starts, found[:, 0], "right") - 1
    found[:, 0] -= starts[owner]
    return np.split(found, np.searchsorted(owner, np.arange(1, len(texts)))) if texts else []


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with only the first period of each run."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(change) == 0).tolist()))


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs``, by its whole ``text``.

    ``runs`` has the ``start`` (word number from 0), ``length`` and ``period`` of every run,
    in that order. ``collapsed`` is the text without what any run repeats, its words joined by
    single spaces. Words are runs without ASCII white space. A NULL, empty or short text has
    no runs; repeated rows each give a row.
    """
    key = docs.select("doc_id").schema[0].dataType.simpleString()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            at = 0
            while at < len(texts):
                to, size, split = at, 0, []
                while to < len(texts) and (to == at or size < ROUND_BYTES):
                    split.append((texts[to].as_py() or b"").split())
                    size += len(texts[to].as_py() or b"")
                    to += 1
                found = find_runs(split, least_words, least_periods)
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                flat = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], fields=list(kind.value_type))
                collapsed = pa.array(map(collapse, split, found), pa.binary(), size=len(split)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), pa.ListArray.from_arrays(offsets, flat), collapsed], ["doc_id", "runs", "collapsed"])
                at = to

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summary(found: DataFrame) -> DataFrame:
    """One row of figures and digests for each result of ``periodic_runs``.

    ``start, length, period, exponent_milli`` describe the run that repeats most often,
    compared exactly; the first one, and then the smaller period, among equals. They are
    NULL without runs.
    """
    more = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    kind = found.schema["runs"].dataType.elementType.simpleString()
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("best", F.reduce("runs", F.lit(None).cast(kind), more)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("best.length * 1000 div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

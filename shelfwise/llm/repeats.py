"""Exact removal of long repeated strings, by column-wise suffix sorting.

A byte is removed if some string of ``LENGTH`` bytes that covers it also starts somewhere
else, in the same text or another. Strings are judged on the input.

Sorting all suffixes of a collection column by column takes as many passes over it as its
longest text has bytes. So the texts are first cut into short segments that can only match
one another in known alignment:

1. Every string of ``LENGTH`` bytes has an *anchor*, the short string inside it with the
   smallest hash. Strings with the same anchor lie next to each other and form a segment.
   Equal strings have equal anchors at equal places.
2. Segments are counted by their content. What occurs twice as a whole is repeated.
3. Of different segments around one anchor, parts may be equal. They are lined up at the
   anchor and sorted column by column from the right: each round puts one symbol of every
   segment in front, which gives the next column of the collection's Burrows-Wheeler
   transform and, from the last round's values, the new common prefixes of neighbours. A
   string is repeated if it has ``LENGTH`` bytes in common with a neighbour.

A task sorts bounded blocks. An anchor with more segments than a block holds has its
strings counted by their digests instead, which any number of tasks can share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shingles import mix
from shelfwise.sources.storage import shared_root

LENGTH = 400
ANCHOR = 64
BLOCK = 20_000
PIECE = 1 << 20

_BYTE_VALUES = np.random.Generator(np.random.PCG64(3)).integers(0, 1 << 64, 256, np.uint64)


def segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start of each segment's first string, their number, and its anchor's place and hash."""
    found = []
    for at in range(0, max(0, len(data) - LENGTH + 1), PIECE):
        found.append(_segments(np.frombuffer(data, np.uint8, min(PIECE + LENGTH - 1, len(data) - at), at), at))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def _segments(part: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    value, factor, n = _BYTE_VALUES[part], 0x9E3779B97F4A7C15, 1
    while n < ANCHOR:
        value = value[:-n] * np.uint64(factor) + value[n:]
        factor, n = factor * factor % (1 << 64), 2 * n
    value = mix(value)
    least = (value & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(value), dtype=np.uint64)
    width, n = LENGTH - ANCHOR + 1, 1
    while 2 * n <= width:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    if n < width:
        least = np.minimum(least[: -(width - n)], least[width - n :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return first + offset, np.diff(np.append(first, len(place))), place[first] + offset, value[place[first]].view(np.int64)


def shared_strings(texts: list[bytes], lead: np.ndarray) -> list[np.ndarray]:
    """For each segment, which of its strings of ``LENGTH`` bytes another one has too.

    ``lead`` is the number of bytes before each segment's anchor. Segments are sorted by
    their text from the current column on; ``common`` holds how much each shares with the
    one before it.
    """
    sizes = np.array([len(t) for t in texts])
    left = lead.max() - lead
    width = int((left + sizes).max())
    symbols = np.full((width, len(texts)), 256, np.int16)
    for k, text in enumerate(texts):
        symbols[left[k] : left[k] + sizes[k], k] = np.frombuffer(text, np.uint8)
    repeated = np.zeros((width, len(texts)), bool)
    order, common = np.arange(len(texts)), np.zeros(len(texts), np.int16)
    for column in range(width - 1, -1, -1):
        transform = symbols[column, order]
        moved = np.argsort(transform, kind="stable")
        gap = np.diff(moved)
        same = (np.diff(transform[moved]) == 0) & (transform[moved[1:]] < 256)
        shared = np.zeros(len(texts), np.int16)
        if same.any():
            # The least common prefix on the way from one to the next, from minima over powers of two.
            start, stretch = moved[:-1][same] + 1, gap[same]
            level = np.frexp(stretch)[1] - 1
            found, minima = np.empty(len(start), np.int16), common
            for k in range(int(level.max()) + 1):
                here = level == k
                found[here] = np.minimum(minima[start[here]], minima[start[here] + stretch[here] - (1 << k)])
                minima = np.minimum(minima[: -(1 << k)], minima[1 << k :]) if len(minima) > 1 << k else minima
            shared[1:][same] = found + 1
        order, common = order[moved], shared
        enough = common >= LENGTH
        repeated[column, order] = enough | np.append(enough[1:], False)
    return [repeated[left[k] : left[k] + sizes[k] - LENGTH + 1, k] for k in range(len(texts))]


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _all_segments(texts: DataFrame) -> DataFrame:
    """One row for each segment of ``texts`` (``text_id, text``), with a digest of its content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                rows, digests = [], []
                for number, text in enumerate(part.column(1)):
                    data = text.as_py().encode("utf-8", "surrogatepass")
                    start, count, place, anchor = segments(data)
                    digests += [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(start.tolist(), (start + count + LENGTH - 1).tolist(), strict=True)]
                    rows.append(np.stack([np.full(len(start), number), start, count, place - start, anchor]))
                owner, start, count, lead, anchor = np.concatenate(rows, axis=1)
                digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), *map(pa.array, (start, count.astype(np.int32), lead.astype(np.int32), anchor, digest[:, 0].copy(), digest[:, 1].copy()))],
                    ["text_id", "start", "strings", "lead", "anchor", "high", "low"],
                )

    return texts.mapInArrow(run, "text_id long, start long, strings int, lead int, anchor long, high long, low long")


def _contents(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` segments with their ``content``."""
    places = wanted.groupBy(F.col("text_id").alias("owner")).agg(F.collect_list(F.struct("start", "strings", "lead", "anchor", "single", "giant")).alias("parts"))
    joined = texts.join(places, F.col("text_id") == F.col("owner")).select("text_id", F.encode("text", "UTF-8").alias("data"), F.explode("parts").alias("part"))
    content = F.substring(F.col("data"), (F.col("part.start") + 1).cast("int"), F.col("part.strings") + LENGTH - 1)
    return joined.select("text_id", "part.*", content.alias("content"))


def _sorted_blocks(contents: DataFrame) -> DataFrame:
    """Repeated strings of segments that occur once: ``text_id, begin, end`` in bytes."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        found = shared_strings([r[4] for r in rows], np.array([r[2] for r in rows]))
        out = [(r[0], r[1] + a, r[1] + b + LENGTH - 1) for r, mask in zip(rows, found, strict=True) if r[3] for a, b in zip(*map(np.ndarray.tolist, _runs(mask)), strict=True)]
        columns = list(zip(*out, strict=True)) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["text_id", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple] = []
        group: list[tuple] = []
        for batch in batches:
            for anchor, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and group[0][0] != anchor:
                    if len(block) + len(group) > BLOCK and block:
                        yield spans(block)
                        block = []
                    block += [g[1] for g in group]
                    group = []
                group.append((anchor, tuple(row)))
        block += [g[1] for g in group]
        if block:
            yield spans(block)

    rows = contents.where("not giant").select("anchor", "text_id", "start", "lead", "single", "content")
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "text_id long, begin long, end long")


def _counted_strings(contents: DataFrame) -> DataFrame:
    """The same for anchors with too many segments for a block: strings counted by digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_id, start, single, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digest = np.frombuffer(b"".join([xxhash.xxh3_128_digest(content[k : k + LENGTH]) for k in range(len(content) - LENGTH + 1)]), np.int64).reshape(-1, 2)
                n = len(digest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, text_id)), pa.array(np.arange(start, start + n)), pa.array(np.full(n, single)), pa.array(digest[:, 0].copy()), pa.array(digest[:, 1].copy())],
                    ["text_id", "begin", "single", "high", "low"],
                )

    strings = contents.where("giant").select("text_id", "start", "single", "content").mapInArrow(run, "text_id long, begin long, single boolean, high long, low long")
    often = strings.groupBy(F.col("high").alias("h"), F.col("low").alias("l")).agg(F.count("*").alias("n")).where("n > 1")
    return strings.where("single").join(often, (F.col("high") == F.col("h")) & (F.col("low") == F.col("l"))).select("text_id", "begin", (F.col("begin") + LENGTH).alias("end"))


def repeated_spans(texts: DataFrame, block: int = BLOCK) -> DataFrame:
    """``text_id, begin, end`` of repeated strings in the UTF-8 bytes of ``texts``; spans may overlap."""
    shared_root(texts.sparkSession)
    found = _all_segments(texts)
    classes = found.groupBy("anchor", "high", "low").agg(F.count("*").alias("n"), F.min(F.struct("text_id", "start", "strings", "lead")).alias("first"))
    others = F.count("*").over(Window.partitionBy("anchor"))
    repeated = classes.withColumn("others", others).where("n > 1 or others > 1").checkpoint()
    whole = repeated.where("n > 1").select(F.col("high").alias("h"), F.col("low").alias("l"))
    copies = found.join(whole, (F.col("high") == F.col("h")) & (F.col("low") == F.col("l"))).select(
        "text_id", F.col("start").alias("begin"), (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"),
    )
    partly = repeated.where("others > 1").select("first.*", "anchor", (F.col("n") == 1).alias("single"), (F.col("others") > block).alias("giant"))
    contents = _contents(texts, partly).checkpoint()
    return copies.unionByName(_sorted_blocks(contents)).unionByName(_counted_strings(contents))


def remove_repeats(docs: DataFrame, digests: bool = False, block: int = BLOCK) -> DataFrame:
    """Each row of ``docs`` without its repeated strings.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and ``kept``,
    the remaining bytes; with ``digests``, ``kept_sha256`` stands in for them. NULL counts
    as an empty text. Texts of repeated rows repeat each other.
    """
    key = docs.select("doc_id").schema[0].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select("text_id", "text"), block).groupBy(F.col("text_id").alias("span_id")).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_py().encode("utf-8", "surrogatepass")
                kept, at, removed, runs = [], 0, 0, 0
                for begin, end in sorted((s["begin"], s["end"]) for s in spans.as_py() or []):
                    if begin > at or not runs:
                        kept.append(data[at:begin])
                        runs += 1
                    removed += max(0, end - max(at, begin))
                    at = max(at, end)
                rest = b"".join([*kept, data[at:]])
                out.append((len(data), removed, runs, hashlib.sha256(rest).hexdigest() if digests else rest))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string() if digests else pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", last])

    last = "kept_sha256" if digests else "kept"
    joined = rows.join(spans, F.col("text_id") == F.col("span_id"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, f"doc_id {key}, n_bytes long, n_removed long, n_spans long, {last} {'string' if digests else 'binary'}")

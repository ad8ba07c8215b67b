"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each decided by a majority of the document's word shingles.
Documents are linked when their fingerprints differ in few bits, and groups are the
connected components of those links.

To find the links, fingerprints are looked up in one table for each of their two segments of
32 bits (multi-index hashing). Fingerprints within two bits of each other differ by at most
one bit in some segment, so a lookup of each segment's own value and its 32 one-bit changes
finds them all; complete distances are then verified. Any number of fingerprints may share a
segment. Those that meet in a crowded entry are looked up by the whole fingerprint instead,
where no more than 65 can meet.
Documents with equal fingerprints are taken as one, so groups of copies of any size cost
one fingerprint. Joins are merge joins: a broadcast of fingerprints or groups would pass
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.graph import components
from shelfwise.sources.storage import shared_root

BITS = 64
SEGMENT = 32
SEED = 42
#: Entries of a segment table with more fingerprints than this are split by the other segment.
CROWD = 32
#: Names of helper columns beside a caller's own.
_ROW, _KEPT_ID, _KEPT_ROW = "hash of the row", "id of a row that stays", "hash of a row that stays"


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit fingerprint of a text; 0 without words.

    ASCII letters count as lower case, words are cut at ASCII white space, and a text with
    fewer words than a shingle is one shingle. Repeated shingles vote each time. A bit is 1
    if more than half of the shingles' XXH64 values have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    joined, n = b" ".join(words), shingle_words
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[n - 1 :], strict=False)] or [digest(joined, SEED)]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(np.array(hashes[at : at + 4096], "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a long) for every row of ``docs``, by its whole ``text``."""
    key = docs.select("doc_id").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, fingerprint long")


def _one_bit_changes(value: str, bits: int) -> F.Column:
    """An array of the value itself and all that differ from it in one of its lowest ``bits``."""
    changes = [0, *(int(np.uint64(1 << k).astype(np.int64)) for k in range(bits))]
    return F.array(*[F.col(value).bitwiseXOR(F.lit(c).cast("long")) for c in changes])


def links(prints: DataFrame, max_distance: int = 2, crowd: int = CROWD) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that connect all those within ``max_distance``.

    Pairs that meet in a segment's entry of up to ``crowd`` fingerprints are all there; of
    larger crowds, enough pairs to keep them connected. ``max_distance`` is 0 or 2.
    """
    if max_distance not in (0, 2):
        raise ValueError("Fingerprints can be linked at 0 or at up to 2 differing bits.")
    shared_root(prints.sparkSession)
    distinct = prints.select("fingerprint").distinct()
    low, high = F.col("fingerprint").bitwiseAND(F.lit((1 << SEGMENT) - 1)), F.shiftrightunsigned("fingerprint", SEGMENT)
    table = distinct.select("fingerprint", F.posexplode(F.array(low, high)).alias("segment", "value"))
    sizes = table.groupBy("segment", "value").agg(F.count("*").alias("members"))
    small = table.join(sizes.where(F.col("members") <= crowd).hint("merge"), ["segment", "value"]).select("segment", "value", F.col("fingerprint").alias("b"))
    crowded = sizes.where(F.col("members") > crowd).select("segment", "value", F.lit(None).cast("long").alias("b"))
    lookups = table.select(F.col("fingerprint").alias("a"), "segment", F.explode(_one_bit_changes("value", SEGMENT if max_distance else 0)).alias("value"))
    entries = small.unionByName(crowded).withColumnsRenamed({"segment": "of", "value": "entry"})
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    found = (F.col("segment") == F.col("of")) & (F.col("value") == F.col("entry")) & (F.col("b").isNull() | near)
    met = lookups.join(entries.hint("merge"), found).select("a", "b").distinct().checkpoint()
    return met.where("b is not null").unionByName(_links_in_crowds(met.where("b is null").select("a"), max_distance))


def _links_in_crowds(prints: DataFrame, max_distance: int) -> DataFrame:
    """The same for fingerprints ``a`` of which many share a segment.

    Each is listed with its one-bit changes. Two within two bits of each other have such
    a value in common, where each is paired with the next larger one.
    """
    ball = prints.select("a", F.explode(_one_bit_changes("a", BITS if max_distance else 0)).alias("entry"))
    met = ball.select(F.lag("a").over(Window.partitionBy("entry").orderBy("a")).alias("a"), F.col("a").alias("b"))
    return met.where(F.col("a").isNotNull() & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included. NULL and empty texts have fingerprint 0 and are linked like any other.
    Rows without a ``doc_id`` take part but never name a group unless all its rows lack one.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = components(links(classes, max_distance))
    rooted = classes.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"),
    ).checkpoint()
    named = rooted.groupBy("component").agg(F.min("first_id").alias("component_id")).withColumnRenamed("component", "root")
    by_print = rooted.join(named.hint("merge"), F.col("component") == F.col("root")).select(F.col("fingerprint").alias("class"), "component_id")
    return prints.join(by_print.hint("merge"), F.col("fingerprint") == F.col("class")).select("doc_id", "fingerprint", "component_id")


def hex_fingerprint(column: str) -> F.Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, its columns unchanged.

    The row with the group's smallest ``doc_id`` stays, and one without an id only if all
    rows of the group lack one; hashes of the rows decide between equal ids. Different texts
    with the same id are different documents.
    """
    shared_root(docs.sparkSession)
    row = F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind])
    marked = docs.select(F.struct("doc_id", row.alias("row")).alias("doc_id"), "text")
    prints = fingerprints(marked, shingle_words).select("doc_id.*", "fingerprint").checkpoint()
    counts = prints.groupBy("fingerprint", "doc_id", "row").agg(F.count("*").alias("repeats"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "repeats")
    classes = counts.groupBy("fingerprint").agg(F.min(order).alias("first"))
    groups = components(links(prints, max_distance))
    rooted = classes.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("component", "fingerprint"))
    stay = rooted.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.doc_id").alias(_KEPT_ID), F.col("first.row").alias(_KEPT_ROW), "first.repeats").checkpoint()
    same = docs["doc_id"].eqNullSafe(F.col(_KEPT_ID)) & (row == F.col(_KEPT_ROW))
    once = docs.join(stay.where("repeats = 1").hint("merge"), same, "left_semi")
    twice = docs.join(stay.where("repeats > 1").hint("merge"), same, "left_semi").withColumn(_ROW, row).dropDuplicates([_ROW]).drop(_ROW)
    return once.unionByName(twice)

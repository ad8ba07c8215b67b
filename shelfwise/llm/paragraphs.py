"""Removing repeated paragraphs by MinHash banding.

Paragraphs are the lines of a text. Those whose words are equal count as one class from the
start. Near copies are found among classes: each has a MinHash signature over its word
shingles, cut into bands, and classes that agree on a band are candidates, whose exact
Jaccard similarity is then verified. Clusters are connected components; the first paragraph
of each stays, in order of ``doc_id`` and position, and the others can be removed.

In a band that many classes share, each is first compared with the most and the least typical,
which links most groups of near copies without pairing all their members. Where a band still
holds several components, its classes are compared across components by an exact join on
their rarest shingles, so no similar pair that shares a band is lost.

A passage can also be repeated inside longer paragraphs, or across their breaks, where the
text around it differs. So runs of ``PASSAGE_WORDS`` words are compared too, for equal words.
They begin where the hash of a shingle is the least of ``REACH`` in a row, which depends on
nothing but the words there: of any copied run of ``PASSAGE_WORDS + REACH - 1`` words, both
places have a passage in common.

Joins are merge joins: a broadcast of paragraphs would pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.graph import components
from shelfwise.llm.shingles import mix, shingle_hashes, word_hashes
from shelfwise.sources.storage import shared_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shorter paragraphs have no shingle, and may repeat.
LEAST_WORDS = SHINGLE_WORDS
RECALL = 0.997
ROWS = 2
#: A multiple of ``SHINGLE_WORDS``.
PASSAGE_WORDS = 30
#: A power of 2.
REACH = 16
#: Names of helper columns beside a caller's own.
_REMOVE, _OF = "paragraphs to remove", "document to remove them from"


def bands(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = ROWS) -> int:
    """The fewest bands of ``rows`` values that find similar pairs with at least this recall."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


class _Lines:
    """The paragraphs of one text that have enough words: byte spans, hashes and shingles."""

    def __init__(self, text: str):
        data = text.encode("utf-8", "surrogatepass")
        words, starts, ends = word_hashes(data)
        breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
        line = np.searchsorted(breaks, starts)
        first = np.flatnonzero(np.diff(line, prepend=-1))
        sizes = np.diff(np.append(first, len(words)))
        place = np.arange(len(words)) - np.repeat(first, sizes)
        values = mix(words * (2 * place + 3).astype(np.uint64))
        totals = np.add.reduceat(values, first) if len(first) else values
        long = sizes >= LEAST_WORDS
        self.first, self.sizes = first[long], sizes[long]
        self.start, self.end = starts[self.first], ends[self.first + self.sizes - 1]
        self.hash = mix(totals[long]).view(np.int64)
        self.words, self.starts, self.ends = words, starts, ends

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of every paragraph."""
        return self.start, self.end, self.hash

    def passages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of the passages of the whole text, which overlap."""
        shingles = shingle_hashes(self.words, SHINGLE_WORDS)
        if len(self.words) < PASSAGE_WORDS + REACH - 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        least = shingles
        for k in range(REACH.bit_length() - 1):
            least = np.minimum(least[: -(1 << k)], least[1 << k :])
        # The largest of the minima around a shingle is its own hash if it is any of them.
        around = np.concatenate([np.zeros(REACH - 1, np.uint64), least, np.zeros(REACH - 1, np.uint64)])
        for k in range(REACH.bit_length() - 1):
            around = np.maximum(around[: -(1 << k)], around[1 << k :])
        at = np.flatnonzero(shingles == around)
        at = at[at <= len(self.words) - PASSAGE_WORDS]
        parts = np.arange(0, PASSAGE_WORDS, SHINGLE_WORDS)
        found = mix((shingles[at[:, None] + parts] * (2 * parts + 3).astype(np.uint64)).sum(axis=1, dtype=np.uint64))
        return self.starts[at], self.ends[at + PASSAGE_WORDS - 1], found.view(np.int64)

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """All shingles within paragraphs, and where those of each paragraph begin."""
        counts = self.sizes - SHINGLE_WORDS + 1
        begin = np.cumsum(counts) - counts
        at = np.repeat(self.first - begin, counts) + np.arange(counts.sum())
        return shingle_hashes(self.words, SHINGLE_WORDS)[at], begin


def _occurrences(docs: DataFrame, spans: Callable[[_Lines], tuple[np.ndarray, np.ndarray, np.ndarray]] = _Lines.spans) -> DataFrame:
    """``doc_id, start, n_bytes, hash`` of every paragraph, or of other spans."""
    key = docs.select("doc_id").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans(_Lines(t.as_py())) for t in batch.column(1)]
            owner = np.repeat(np.arange(len(found)), [len(h) for _, _, h in found])
            columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in ([a for a, _, _ in found], [b - a for a, b, _ in found], [h for _, _, h in found])]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *map(pa.array, columns)], ["doc_id", "start", "n_bytes", "hash"])

    rows = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {key}, start long, n_bytes long, hash long")


def _banded(docs: DataFrame) -> DataFrame:
    """``band, hash, doc_id``: the band values of every paragraph, once for each task that has it.

    ``doc_id`` is a document that holds the paragraph. Shingles are hashes already, so an odd
    factor is enough to put them into another order.
    """
    count, key = bands(), docs.select("doc_id").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 63, count * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        done: set[int] = set()
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                lines = _Lines(text.as_py())
                new = np.array([h not in done for h in lines.hash.tolist()], bool)
                if not new.any():
                    continue
                done = set() if len(done) > 1_000_000 else done
                done.update(lines.hash.tolist())
                shingles, begin = lines.shingles()
                least = [np.minimum.reduceat(shingles * f, begin)[new] for f in factors]
                found = [mix(sum(least[k * ROWS + r] * np.uint64(2 * r + 3) for r in range(ROWS)) + np.uint64(k)).view(np.int64) for k in range(count)]
                hashes = np.tile(lines.hash[new], count)
                owner = batch.column(0).take(pa.array(np.full(len(hashes), row)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(hashes), owner], ["band", "hash", "doc_id"])

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(run, f"band long, hash long, doc_id {key}")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``hash, shingles`` of the wanted paragraphs, given as ``doc_id, hash``."""
    by_doc = wanted.groupBy(F.col("doc_id").alias("wanted_id")).agg(F.collect_set("hash").alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sets = [], []
            for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
                lines, wanted = _Lines(text.as_py()), set(wanted.as_py())
                shingles, begin = lines.shingles()
                for k, h in enumerate(lines.hash.tolist()):
                    if h in wanted:
                        wanted.discard(h)
                        hashes.append(h)
                        sets.append(np.unique(shingles[begin[k] : begin[k] + lines.sizes[k] - SHINGLE_WORDS + 1]).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["hash", "shingles"])

    rows = docs.where("text is not null").select("doc_id", "text").join(by_doc.hint("merge"), F.col("doc_id") == F.col("wanted_id"))
    return rows.select("text", "wanted").mapInArrow(run, "hash long, shingles array<long>").dropDuplicates(["hash"])


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a, b``) with their exact Jaccard similarity."""
    left = sets.select(F.col("hash").alias("a_hash"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("hash").alias("b_hash"), F.col("shingles").alias("b_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    joined = pairs.join(left.hint("merge"), F.col("a") == F.col("a_hash")).join(right.hint("merge"), F.col("b") == F.col("b_hash"))
    return joined.withColumn("similarity", both / (F.size("a_set") + F.size("b_set") - both)).select(*pairs.columns, "similarity")


def _shared_bands(banded: DataFrame) -> DataFrame:
    """``band, hash, doc_id, least, most, members`` of the bands that several classes have.

    ``most`` is the member whose bands are shared most, which in a group of edited copies is
    the text they come from, or close to it; ``least`` is the member that shares least.
    """
    # In one reading of the texts: a window, since a join of two uses would need two.
    whole = Window.partitionBy("band")
    several = F.min("hash").over(whole) < F.max("hash").over(whole)
    members = banded.withColumn("several", several).where("several").groupBy("band", "hash").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    crowds = members.groupBy(F.col("band").alias("of")).agg(F.count("*").alias("members"))
    shared = members.join(crowds.hint("merge"), F.col("band") == F.col("of")).drop("of")
    reach = shared.groupBy(F.col("hash").alias("who")).agg(F.sum("members").alias("reach"))
    ranked = shared.join(reach.hint("merge"), F.col("hash") == F.col("who")).select("band", F.struct("reach", "hash").alias("rank"))
    ends = ranked.groupBy(F.col("band").alias("of")).agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
    return shared.join(ends.hint("merge"), F.col("band") == F.col("of")).select("band", "hash", "doc_id", F.col("low.hash").alias("least"), F.col("high.hash").alias("most"), "members")


def _near_links(docs: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the classes of paragraphs that are similar but not equal.

    Classes that are connected by the first comparisons are linked to one of them only.
    """
    shared = _shared_bands(_banded(docs)).checkpoint()
    partners = shared.select(F.col("hash").alias("one"), F.explode(F.array("least", "most")).alias("other"))
    pairs = partners.where("one <> other").select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()
    sets = _shingle_sets(docs, shared.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))).checkpoint()
    links = _similar(pairs, sets).where(F.col("similarity") >= SIMILARITY).select("a", "b").checkpoint()
    labels = components(links)
    return labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(_rest_links(_unsettled(shared, labels), sets))


def _unsettled(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """``hash, label`` of the classes in bands where some pairs are neither compared nor linked.

    With up to three members, the ends of a band have met everyone. ``label`` names the
    component that the links so far give, as ``labels`` has it.
    """
    labelled = shared.where("members > 3").join(labels.hint("merge"), F.col("hash") == F.col("node"), "left").select("band", "hash", F.coalesce("component", "hash").alias("label"))
    split = labelled.groupBy(F.col("band").alias("of")).agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    return labelled.join(split.hint("merge"), F.col("band") == F.col("of"), "left_semi").select("hash", "label").distinct().checkpoint()


def _with_uses(shingles: DataFrame) -> DataFrame:
    """Shingles that several sets have, with their ``uses``, the ``smallest`` such set, and each set's number ``m`` of them."""
    counts = shingles.groupBy(F.col("shingle").alias("counted")).agg(F.count("*").alias("uses"), F.min("n").alias("smallest"))
    used = shingles.join(counts.where("uses > 1").hint("merge"), F.col("shingle") == F.col("counted")).drop("counted")
    return used.withColumn("m", F.count("*").over(Window.partitionBy("hash")))


def _rest_links(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """Every similar pair ``a, b`` of ``rest`` with different labels.

    Similar sets of ``n`` and ``n'`` shingles share ``SIMILARITY / (1 + SIMILARITY) * (n + n')``
    or more. So one that has only ``m`` in common with any others can't be similar to sets
    above a certain size, and most edited copies have no possible partner at all. Of those
    left, each looks for partners under the ``m - ceil(SIMILARITY * n) + 1`` rarest of its
    shingles, one of which every similar set has too.

    Sets that meet there are compared within the join, so that only similar pairs leave it.
    In a crowd of copies that are all edited in the same few places, the number of these
    comparisons still grows with the square of its size.
    """
    share = SIMILARITY / (1 + SIMILARITY)
    least = F.ceil(F.col("n") * SIMILARITY - 1e-9)
    shingles = sets.join(rest.withColumnRenamed("hash", "of").hint("merge"), F.col("hash") == F.col("of")).select("hash", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    possible = _with_uses(shingles).where(F.col("smallest") <= F.col("m") / share - F.col("n") + 1e-6)
    partnered = possible.groupBy(F.col("hash").alias("of"), "n").agg(F.count("*").alias("held")).where(F.col("held") >= least).select("of")
    left = _with_uses(shingles.join(partnered.hint("merge"), F.col("hash") == F.col("of"), "left_semi").checkpoint())
    ranked = left.withColumn("place", F.row_number().over(Window.partitionBy("hash").orderBy("uses", "shingle")))
    rare = ranked.where(F.col("place") <= F.col("m") - least + 1).select("shingle", "label", "hash", "n", "m", "place")
    rare = rare.join(sets.select(F.col("hash").alias("of"), "shingles").hint("merge"), F.col("hash") == F.col("of")).drop("of").checkpoint()
    x, y = (rare.select(*[F.col(c).alias(f"{name}_{c}") for c in rare.columns]) for name in "xy")
    # What two sets can share, given the places of a shared shingle in both; then what they do.
    most = F.least("x_place", "y_place") + F.least(F.col("x_m") - F.col("x_place"), F.col("y_m") - F.col("y_place"))
    needed = share * (F.col("x_n") + F.col("y_n")) - 1e-6
    near = (F.col("x_label") < F.col("y_label")) & (most >= needed) & (F.size(F.array_intersect("x_shingles", "y_shingles")) >= needed)
    return x.join(y.hint("merge"), (F.col("x_shingle") == F.col("y_shingle")) & near).select(F.col("x_hash").alias("a"), F.col("y_hash").alias("b")).distinct()


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Every paragraph that has a copy or near copy, one row for each place.

    Returns ``doc_id, start, n_bytes`` (its span in the text's UTF-8 bytes), ``hash``,
    ``first_doc_id`` (the document whose paragraph of the cluster stays) and ``removed``.
    Paragraphs of fewer than ``LEAST_WORDS`` words don't count. Rows with equal ``doc_id``
    count as one document; NULL texts and rows without an id have no paragraphs.
    """
    shared_root(docs.sparkSession)
    groups = components(_near_links(docs)).checkpoint()
    places = _occurrences(docs).distinct()
    first = F.struct("doc_id", "start")
    classes = places.groupBy(F.col("hash").alias("class")).agg(F.count("*").alias("places"), F.min(first).alias("first"))
    clustered = classes.join(groups.hint("merge"), F.col("class") == F.col("node"), "left").where("places > 1 or node is not null").withColumn("cluster", F.coalesce("component", "class")).checkpoint()
    firsts = clustered.groupBy(F.col("cluster").alias("of")).agg(F.min("first").alias("first"))
    repeated = clustered.select("class", "cluster").join(firsts.hint("merge"), F.col("cluster") == F.col("of")).select("class", "first")
    return places.join(repeated.hint("merge"), F.col("hash") == F.col("class")).select(
        "doc_id", "start", "n_bytes", "hash", F.col("first.doc_id").alias("first_doc_id"),
        (F.struct("doc_id", "start") != F.col("first")).alias("removed"),
    )


def _repeated_passages(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Passages with equal words in several places, outside the removed paragraphs ``gone``.

    Those paragraphs don't count, or the only copy left could be in one of them. A passage
    that overlaps its own first copy, as in a text that repeats one word, stays.
    """
    # Most passages occur once. They go in the first shuffle, and nothing is written for them again.
    places = _occurrences(docs, _Lines.passages).withColumn("places", F.count("*").over(Window.partitionBy("hash")))
    met = places.where("places > 1").drop("places")
    # Both kinds of spans in order of their start: a passage is cut by the nearest removed paragraph on either side.
    cut = gone.select("doc_id", "start", "n_bytes", F.lit(True).alias("cut"))
    by_doc, end = Window.partitionBy("doc_id"), F.col("start") + F.col("n_bytes")
    swept = met.unionByName(cut, allowMissingColumns=True).withColumns({
        "cut_before": F.max(F.when(F.col("cut"), end)).over(by_doc.orderBy("start").rangeBetween(Window.unboundedPreceding, 0)),
        "cut_after": F.min(F.when(F.col("cut"), F.col("start"))).over(by_doc.orderBy(F.col("start").desc()).rangeBetween(Window.unboundedPreceding, 0)),
    })
    outside = (F.coalesce("cut_before", F.lit(0)) <= F.col("start")) & (F.col("cut_after").isNull() | (F.col("cut_after") >= end))
    left = swept.where(F.col("cut").isNull() & outside).select("doc_id", "start", "n_bytes", "hash").distinct().checkpoint()
    repeated = left.groupBy(F.col("hash").alias("of")).agg(F.count("*").alias("places"), F.min(F.struct("doc_id", "start", "n_bytes")).alias("first")).where("places > 1")
    return left.join(repeated.hint("merge"), F.col("hash") == F.col("of")).select(
        "doc_id", "start", "n_bytes", "hash", F.col("first.doc_id").alias("first_doc_id"),
        ((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") >= F.col("first.start") + F.col("first.n_bytes"))).alias("removed"),
    )


def repeats(docs: DataFrame) -> DataFrame:
    """Repeated paragraphs, and repeated passages in what remains without them.

    Columns are those of ``repeated_paragraphs``. A long repeat has several passages, which
    overlap; up to ``REACH - 1`` words at either end of it may belong to none.
    """
    whole = repeated_paragraphs(docs).checkpoint()
    return whole.unionByName(_repeated_passages(docs, whole.where("removed")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated paragraphs and passages in ``text``, other columns and all rows unchanged.

    A removed paragraph takes one line break with it, and a passage inside a line the space
    after it. A text may become empty.
    """
    gone = repeats(docs).where("removed").groupBy(F.col("doc_id").alias(_OF)).agg(F.collect_set(F.struct("start", "hash")).alias(_REMOVE))
    text = docs.columns.index("text")

    def cut(text: str, gone: list[dict]) -> str:
        lines, gone, data = _Lines(text), {(g["start"], g["hash"]) for g in gone}, text.encode("utf-8", "surrogatepass")
        spans = [(a, b) for x in (lines.spans(), lines.passages()) for a, b, h in zip(*(c.tolist() for c in x), strict=True) if (a, h) in gone]
        kept, at = [], 0
        for start, end in sorted(spans):
            if start > at:
                kept.append(data[at:start])
            if end > at:
                whole = not data[data.rfind(b"\n", 0, start) + 1 : start].strip()
                at = end + (data[end : end + 1] in ((b"\n", b" ") if whole else (b" ",)))
        return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut(t.as_py(), g.as_py()) if g.is_valid and t.is_valid else t.as_py() for t, g in zip(batch.column(text), batch.column(batch.num_columns - 1), strict=True)]
            columns = batch.columns[:-1]
            columns[text] = pa.array(texts, batch.schema.field(text).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return docs.join(gone.hint("merge"), F.col("doc_id") == F.col(_OF), "left").drop(_OF).mapInArrow(run, docs.schema)

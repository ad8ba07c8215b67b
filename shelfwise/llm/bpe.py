"""Byte-pair encoding and decoding by speculation and verification.

The vocabulary is a ``tokenizers`` file of a BPE model with word ends, such as those used
for image captions: text is put in normal form and lower case, cut into words, and each
word is merged on its own. Instead of merging every word, a task

1. *speculates*: it covers each new word greedily with the longest vocabulary entries;
2. *verifies*: a sequence is the one that merging gives exactly if every adjacent pair of
   its tokens is what merging gives for that pair alone, so it tests all pairs of all new
   words together against the known verdicts;
3. merges only the words that fail.

Words repeat, so each Python worker keeps a bounded memory of words it has encoded. Workers live
on beside the tasks of other work, so it is held in Arrow and numpy arrays, at some dozens of
bytes a word.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

#: Words that a worker remembers before it starts afresh; this bounds its memory.
KNOWN_WORDS = 400_000
#: Texts without code points from here on take a fast way through word splitting; they
#: hold no combining marks, so they are in normal form.
LATIN = 0x250
#: Stands for the vocabulary's word end inside a worker; no byte is written as this letter.
END = "\ue000"
#: Characters of text put through one round of speculation.
ROUND_CHARS = 1_000_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the
    code points from 256 on.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in own]
    return [chr(b) if b in own else chr(256 + rest.index(b)) for b in range(256)]


def _latin_words(prefixes: str) -> re.Pattern:
    """The vocabulary's word pattern for text that holds Latin letters only.

    ``prefixes`` are its literal alternatives (clitics such as ``'s``). They start with an
    apostrophe and so may follow the letters, the commonest case.
    """
    of = lambda kind: "".join(re.escape(chr(c)) for c in range(LATIN) if unicodedata.category(chr(c))[0] == kind)
    space = r"\x09-\x0d\x20\x85\xa0"
    return re.compile(f"[{of('L')}]+|{prefixes}|[{of('N')}]|[^{space}{of('L')}{of('N')}]+")


class WordBpe:
    """Encodes and decodes texts with one vocabulary file; holds the worker's word memory."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        end = model["end_of_word_suffix"]
        marked = lambda token: token.removesuffix(end) + END if token.endswith(end) else token
        self.ids: dict[str, int] = {marked(t): i for t, i in model["vocab"].items()}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(marked(x), marked(y)): k for k, (x, y) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.spelled = {i: t for t, i in self.ids.items()}
        #: Length of the longest entry by its first two letters, to try no longer ones.
        self.longest: dict[str, int] = {}
        for token in self.ids:
            self.longest[token[:2]] = max(self.longest.get(token[:2], 1), len(token))
        self.letters = _byte_letters()
        # Only the normal form is needed of the library's tokenizer, which is built without entries.
        bare = spec | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}
        self.normalizer = Tokenizer.from_str(json.dumps(bare)).normalizer
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split_any = Split(Regex(split), "removed", invert=True)
        self.split_latin = _latin_words("|".join(x for x in split.split("|") if x.startswith("'"))).findall
        self.other = re.compile(f"[^\\x00-{chr(LATIN - 1)}]").search
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        #: Pairs of tokens that were tested, in order, and whether merging gives them back.
        self.pairs, self.verdicts = np.zeros(0, np.int64), np.zeros(0, bool)
        self.forget()

    def forget(self) -> None:
        """Start the memory of words afresh, with special tokens only."""
        #: Known words, and of each its ids and their texts, joined by spaces.
        self.known = [pa.array(x, pa.string()) for x in (self.special, map(str, self.special.values()), self.special)]

    def merge(self, parts: list[str]) -> list[str]:
        """Exact merging: the adjacent pair of lowest rank first, leftmost among equals.

        Pairs wait in a heap, and symbols know their neighbours, so that a word of any length
        takes little more than linear time. An entry counts only while its pair still stands.
        """
        ranks, end = self.ranks, len(parts)
        heap = [(rank, at) for at, pair in enumerate(zip(parts, parts[1:], strict=False)) if (rank := ranks.get(pair)) is not None]
        if not heap:
            return parts
        heapq.heapify(heap)
        parts, after, before = [*parts, ""], list(range(1, end + 2)), list(range(-1, end))
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if right >= end or not parts[at] or ranks.get((parts[at], parts[right])) != rank:
                continue
            parts[at] += parts[right]
            parts[right] = ""
            after[at] = following = after[right]
            if following < end:
                before[following] = at
                if (rank := ranks.get((parts[at], parts[following]))) is not None:
                    heapq.heappush(heap, (rank, at))
            if (left := before[at]) >= 0 and (rank := ranks.get((parts[left], parts[at]))) is not None:
                heapq.heappush(heap, (rank, left))
        return [p for p in parts if p]

    def symbols(self, spelled: str) -> list[str]:
        """A spelled-out word as single letters; the word end belongs to the last one."""
        return [*spelled[:-2], spelled[-2:]] if spelled.endswith(END) else list(spelled)

    def longest_match(self, spelled: str) -> list[int]:
        """Greedy cover of a spelled-out word; empty if some letter has no entry."""
        ids, longest, at, end, out = self.ids.get, self.longest.get, 0, len(spelled), []
        while at < end:
            for to in range(min(end, at + longest(spelled[at : at + 2], 1)), at, -1):
                if to != end - 1 and (token := ids(spelled[at:to])) is not None:
                    out.append(token)
                    at = to
                    break
            else:
                return []
        return out

    def _holds(self, key: int) -> bool:
        """Whether merging the text of two tokens (or of one, if the first is -1) gives them back."""
        left, right = divmod(key, len(self.text_of) + 1)
        tokens = [self.spelled[t] for t in (left - 1, right) if t >= 0]
        return self.merge(self.symbols("".join(tokens))) == tokens

    def _verified(self, pairs: np.ndarray) -> np.ndarray:
        """The verdicts of distinct pairs in order; new ones are tested and remembered."""
        if len(self.pairs) > 4 * KNOWN_WORDS:
            self.pairs, self.verdicts = self.pairs[:0], self.verdicts[:0]
        new = np.setdiff1d(pairs, self.pairs, assume_unique=True)
        at = np.searchsorted(self.pairs, new)
        self.verdicts = np.insert(self.verdicts, at, np.fromiter(map(self._holds, new.tolist()), bool, len(new)))
        self.pairs = np.insert(self.pairs, at, new)
        return self.verdicts[np.searchsorted(self.pairs, pairs)]

    def learn(self, words: list[str]) -> None:
        """Encode new words: speculate on all, verify all adjacent pairs, merge the failures."""
        spelled = [(w if w.isascii() and w.isprintable() else "".join(map(self.letters.__getitem__, w.encode()))) + END for w in words]
        guesses = list(map(self.longest_match, spelled))
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        right = np.fromiter((t for g in guesses for t in g), np.int64, int(sizes.sum()))
        left = np.empty_like(right)
        left[1:] = right[:-1] + 1
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        left[starts] = 0  # a first token is tested alone
        pairs, which = np.unique(left * (len(self.text_of) + 1) + right, return_inverse=True)
        good = self._verified(pairs)[which]
        right_words = np.zeros(len(words), bool)
        if len(starts):
            right_words[sizes > 0] = np.logical_and.reduceat(good, starts)
        found, read = [], []
        for text, guess, right_word in zip(spelled, guesses, right_words.tolist(), strict=True):
            ids = guess if right_word else [self.ids[t] for t in self.merge(self.symbols(text)) if t in self.ids]
            found.append(" ".join(map(str, ids)))
            read.append(" ".join([self.text_of[t] for t in ids]))
        self.known = [pa.concat_arrays([old, pa.array(new, pa.string())]) for old, new in zip(self.known, (words, found, read), strict=True)]

    def words(self, text: str) -> list[str]:
        """Lower-case words of a text without special tokens."""
        if text.isascii() or not self.other(text):
            return self.split_latin(text.lower())
        return [w for w, _ in self.split_any.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def split(self, text: str) -> list[str]:
        """Words of a text, and special tokens as they are."""
        if self.marks is None or "<" not in text:
            return self.words(text)
        return [w for k, part in enumerate(self.marks.split(text)) for w in ([part] if k % 2 else self.words(part))]

    def encode(self, texts: list[str]) -> Iterator[tuple[pa.Array, pa.Array]]:
        """For each text: its ids and their texts, each joined by spaces; in rounds of bounded size.

        Every distinct word of a round is looked up once; Arrow puts the results in place.
        """
        at = 0
        while at < len(texts):
            to, chars = at, 0
            while to < len(texts) and (to == at or chars < ROUND_CHARS):
                chars += len(texts[to])
                to += 1
            split = [self.split(t) for t in texts[at:to]]
            ends = np.cumsum([0, *map(len, split)], dtype=np.int32)
            words = pa.array(itertools.chain.from_iterable(split), pa.string(), size=int(ends[-1])).dictionary_encode()
            del split
            if len(self.known[0]) > KNOWN_WORDS:
                self.forget()
            places = pc.index_in(words.dictionary, self.known[0])
            if places.null_count:
                self.learn(words.dictionary.filter(places.is_null()).to_pylist())
                places = pc.index_in(words.dictionary, self.known[0])
            places = places.take(words.indices)
            yield tuple(pc.binary_join(pa.ListArray.from_arrays(ends, of.take(places)), " ") for of in self.known[1:])
            at = to


_coders: dict[int, WordBpe] = {}


def _coder(vocabulary: str) -> WordBpe:
    key = hash(vocabulary)
    if key not in _coders:
        _coders.clear()
        _coders[key] = WordBpe(vocabulary)
    return _coders[key]


def encode(docs: DataFrame, vocabulary_file: str, digests: bool = False) -> DataFrame:
    """Encode every text and decode it again: ``doc_id, n_tokens, ids, decoded``.

    ``ids`` is an array. ``decoded`` is what the ids read as, tokens joined by spaces,
    because such a vocabulary file names no decoder. A NULL or empty text has no ids and
    decodes to an empty string. With ``digests``, ``ids_sha256`` (of the decimal ids joined
    by spaces) and ``decoded_sha256`` stand in for the two long columns. ``docs`` needs
    ``doc_id`` and ``text``; each of its rows gives one row.

    ``vocabulary_file`` is read where the job is planned; its text, of a few megabytes,
    goes to the tasks as a broadcast.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    key = docs.select("doc_id").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary.value)
        try:
            for batch in batches:
                done = 0
                for ids, decoded in coder.encode([t or "" for t in batch.column(1).to_pylist()]):
                    count = pc.add(pc.count_substring(ids, " "), pc.cast(pc.greater(pc.binary_length(ids), 0), pa.int64()))
                    if digests:
                        columns = [pa.array([hashlib.sha256(x.encode()).hexdigest() for x in c.to_pylist()], pa.string()) for c in (ids, decoded)]
                    else:
                        columns = [pa.array([np.array(x.split(), np.int32) for x in ids.to_pylist()], pa.list_(pa.int32())), decoded.cast(pa.string())]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(ids)), count, *columns], ["doc_id", "n_tokens", "a", "b"])
                    done += len(ids)
        finally:
            # The worker lives on for other work, and Arrow would keep what the largest batch took.
            pa.default_memory_pool().release_unused()

    kinds = ("ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string")
    names = [f.split(" ")[0] for f in kinds.split(", ")]
    out = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_tokens long, a {kinds.split(', ')[0].split(' ')[1]}, b {kinds.split(', ')[1].split(' ')[1]}")
    return out.withColumnsRenamed({"a": names[0], "b": names[1]})

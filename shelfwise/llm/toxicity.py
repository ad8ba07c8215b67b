"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, reported speech or other. Small
weighted transducers read the symbols of a clause; each scales what an insult or a threat
counts for, and their composition is one machine that reads a clause once:

- *target*: an insult weighs more after somebody is addressed, and a threat counts only
  when a target follows;
- *negation*: a negated insult or threat counts for less;
- *reported speech*: so does one that the text only reports.

The sum over a document's clauses gives its score. English seed words for each symbol are
listed below. Insults, in any language, are learned from labelled documents as word stems:
the transducer of a stem accepts it with any ending.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSULTS = ("idiot", "moron", "stupid", "pathetic", "worthless", "scum", "loser", "disgusting")
THREATS = ("kill", "hurt", "murder", "destroy", "stab", "shoot", "burn")
TARGETS = ("you", "your", "yourself", "him", "her", "them")
NEGATIONS = ("not", "never", "isn't", "aren't", "don't", "won't", "without")
REPORTS = ("said", "says", "wrote", "called", "reported", "quoted", "claims")

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"
SEED_WEIGHT = 3.5
MOST_WEIGHT = 6.0
NO_EVIDENCE = -3.0

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_ENDS = re.compile(r"[.!?;:\n]")

#: From (state, symbol) to (next state, factor). States start at 0; what isn't listed stays
#: in its state with factor 1. A factor scales what the symbol read there counts for.
Transducer = dict[tuple[int, str], tuple[int, float]]
ADDRESSED: Transducer = {
    (0, TARGET): (1, 0.0), (0, THREAT): (2, 0.0), (1, INSULT): (1, 1.5), (1, TARGET): (1, 0.0),
    (1, THREAT): (2, 0.0), (2, TARGET): (1, 1.0), (2, THREAT): (2, 0.0),
}
NEGATED: Transducer = {(0, NEGATION): (1, 1.0), (1, INSULT): (0, 0.5), (1, TARGET): (1, 0.5)}
REPORTED: Transducer = {(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.6), (1, TARGET): (1, 0.6)}


def compose(*parts: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """One machine that moves all ``parts`` at once and multiplies their factors."""
    states = itertools.product(*[sorted({0, *(s for s, _ in p), *(s for s, _ in p.values())}) for p in parts])
    out = {}
    for state, symbol in itertools.product(states, (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER)):
        moves = [p.get((s, symbol), (s, 1.0)) for p, s in zip(parts, state, strict=True)]
        out[state, symbol] = tuple(m[0] for m in moves), math.prod(m[1] for m in moves)
    return out


@dataclass
class ToxicityGrammar:
    """The composed grammar with the weight of each insult stem."""

    stems: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, SEED_WEIGHT))

    def compile(self) -> ToxicityGrammar:
        """Build the machines; done in each worker, since they aren't sent over."""
        self.machine = compose(ADDRESSED, NEGATED, REPORTED)
        self.finder = ahocorasick.Automaton()
        for word in {*self.stems, *THREATS}:
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()
        self.symbols = {w: s for s, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in words}
        self.lengths = sorted({len(s) for s in self.stems}, reverse=True)
        return self

    def clause(self, words: list[str]) -> float:
        """What the insults and threats of one clause add up to."""
        state, total = (0, 0, 0), 0.0
        for word in words:
            weight = next((self.stems[word[:n]] for n in self.lengths if word[:n] in self.stems), None)
            symbol = INSULT if weight is not None else self.symbols.get(word, OTHER)
            state, factor = self.machine[state, symbol]
            if symbol in (INSULT, TARGET):
                total += factor * (weight if symbol == INSULT else SEED_WEIGHT)
        return total

    def score(self, text: str | None) -> float:
        """Between 0 and 1. Only clauses that hold an insult stem or a threat are read."""
        text, total, done = (text or "").lower(), 0.0, 0
        for last, length in self.finder.iter(text):
            start = last - length + 1
            if start < done or start and text[start - 1].isalpha():
                continue
            begin = max(done, *(text.rfind(mark, done, start) + 1 for mark in ".!?;:\n"))
            end = CLAUSE_ENDS.search(text, start)
            done = end.end() if end else len(text)
            total += self.clause(WORD.findall(text, begin, done))
        return 1 / (1 + math.exp(-min(50.0, NO_EVIDENCE + total)))


def _stems(word: str) -> Iterator[str]:
    """A word's beginnings of 4 to 12 letters."""
    return (word[:n] for n in range(4, min(len(word), 12) + 1))


def _all_stems(text: str) -> set[str]:
    return {s for w in set(WORD.findall(text.lower())) for s in _stems(w)}


def learn_stems(toxic: list[str], clean: list[str], least_evidence: float = 32.0) -> dict[str, float]:
    """Stems that mark toxic texts, with their log-odds as weights.

    A stem needs ``least_evidence`` (twice the log-likelihood ratio of its standing in toxic
    texts only) and nearly no clean text. It is counted once for each word before it, so
    that copies of one toxic text don't make all of its words suspect. Stems that most
    toxic texts share come first, longer before shorter; those that mark few further texts
    are left out.
    """
    rarity = 2 * math.log((len(toxic) + len(clean) + 1) / len(toxic))
    docs = Counter(itertools.chain.from_iterable(map(_all_stems, toxic)))
    docs = {stem: n for stem, n in docs.items() if rarity * n >= least_evidence}
    elsewhere = Counter(s for t in clean for s in _all_stems(t) if s in docs)
    weights = {}
    for stem, n in docs.items():
        t, c = (n + 0.5) / (len(toxic) + 1), (elsewhere[stem] + 0.5) / (len(clean) + 1)
        if t > 50 * c or not elsewhere[stem]:
            weights[stem] = min(MOST_WEIGHT, math.log(t / c))
    contexts: dict[str, set[str]] = defaultdict(set)
    marks: dict[str, set[int]] = defaultdict(set)
    for k, text in enumerate(toxic):
        words = WORD.findall(text.lower())
        for before, word in zip(["", *words], words, strict=False):
            for stem in _stems(word):
                if stem in weights:
                    contexts[stem].add(before)
                    marks[stem].add(k)
    weights = {stem: w for stem, w in weights.items() if rarity * len(contexts[stem]) >= least_evidence}
    chosen: dict[str, float] = {}
    covered: Counter[int] = Counter()
    for stem in sorted(weights, key=lambda s: (-len(marks[s]), -len(s), s)):
        if not any(stem.startswith(s) or s.startswith(stem) for s in chosen) and sum(covered[k] < 3 for k in marks[stem]) >= 2:
            chosen[stem] = weights[stem]
            covered.update(marks[stem])
    return chosen


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> ToxicityGrammar:
    """The grammar with stems learned from ``docs`` and their ``labels`` (``doc_id, toxic``).

    At most ``per_class`` toxic and as many clean documents are learned from, picked by a
    hash of ``doc_id``. Rows without a label or text are left out; without toxic ones, the
    grammar has its seed words only.
    """
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("label_id"), "toxic").distinct()
    draw = F.xxhash64(F.lit("toxicity"), "label_id")
    chosen = known.where("toxic = 1").orderBy(draw).limit(per_class).unionByName(known.where("toxic = 0").orderBy(draw).limit(per_class))
    found = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select("text", "toxic").limit(4 * per_class).collect()
    grammar = ToxicityGrammar()
    toxic = [r["text"] for r in found if r["toxic"] == 1]
    if toxic:
        grammar.stems |= learn_stems(toxic, [r["text"] for r in found if r["toxic"] == 0])
    return grammar


def score(docs: DataFrame, grammar: ToxicityGrammar) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``, by its whole ``text``.

    NULL and empty texts get the score of a text without evidence, about 0.05.
    """
    key = docs.select("doc_id").schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = ToxicityGrammar(grammar.stems).compile()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([ready.score(t.as_py()) for t in batch.column(1)], pa.float64())], ["doc_id", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, score double")

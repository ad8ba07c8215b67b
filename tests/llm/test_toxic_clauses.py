"""Clauses of the toxicity grammar, read one after another. The insults are made up for the tests."""

from __future__ import annotations

import math
import random
import time

from shelfwise.llm import toxicity


def evidence(score: float) -> float:
    return math.log(score / (1 - score)) - toxicity.NO_EVIDENCE


def test_every_clause_counts_once():
    grammar = toxicity.ToxicityGrammar().compile()
    for mark in (". ", ".", "\n", "; and "):
        for n in (1, 2, 3):
            assert math.isclose(evidence(grammar.score(mark.join(["idiot"] * n) + ".")), n * toxicity.SEED_WEIGHT)


def test_scores_equal_a_reading_of_all_clauses():
    grammar, rng = toxicity.ToxicityGrammar({"idiot": 1.5, "mor": 0.75}).compile(), random.Random(7)
    pieces = ["you", "are", "an", "idiot", "idiotic", "moron", "kill", "not", "said", "x", "'", "1", "É", " ", " ", " ", " ", ".", "!", ";", "\n", ","]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(40)))
        total = sum(grammar.clause(toxicity.WORD.findall(c)) for c in toxicity.CLAUSE_ENDS.split(text.lower()))
        assert math.isclose(evidence(grammar.score(text)), total, abs_tol=1e-9), text


def test_many_clauses_take_little_time():
    grammar, start = toxicity.ToxicityGrammar().compile(), time.monotonic()
    assert grammar.score("idiot. " * 100_000) > 0.99
    assert time.monotonic() - start < 20

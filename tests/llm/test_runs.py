"""Periodic runs against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfwise.llm import runs


def plain_runs(words: list[bytes], least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """Every run by comparing all words with those one period on."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // least_periods + 1):
        at = 0
        while at + period < len(words):
            to = at
            while to + period < len(words) and words[to] == words[to + period]:
                to += 1
            if to > at and to + period - at >= max(least_words, least_periods * period):
                found.setdefault((at, to + period), period)
            at = max(to, at + 1)
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("least_words", "least_periods"), [(24, 3), (6, 2), (1, 3)])
def test_runs_equal_a_plain_search(least_words, least_periods):
    rng = random.Random(least_words)
    for _ in range(150):
        texts = []
        for _ in range(rng.randrange(6)):
            text = []
            while len(text) < rng.randrange(200):
                base = [rng.choice([b"a", b"b", b"c"][: rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 14))]
                text += (base * rng.randrange(1, 9))[: rng.randrange(1, 90)]
            texts.append(text)
        found = runs.find_runs(texts, least_words, least_periods)
        assert [[tuple(r) for r in f.tolist()] for f in found] == [plain_runs(t, least_words, least_periods) for t in texts]


def test_extents_of_a_long_text():
    rng = np.random.default_rng(2)
    text = np.r_[0, np.tile(rng.integers(2, 5, 5000), 3), rng.integers(2, 5, 5000), 1]
    levels = runs.grammar(text)
    assert len(levels[-1].symbols) == 1
    a, b = rng.integers(1, len(text) - 1, (2, 3000))
    a, b = a[a != b], b[a != b]
    b[:500] = np.minimum(a[:500] + 5000, len(text) - 2)
    a, b = a[a != b], b[a != b]
    for forward, way in ((True, 1), (False, -1)):
        for x, y, extent in zip(a, b, runs.common_extent(levels, a, b, forward), strict=True):
            same = text[x + way * np.arange(extent)] == text[y + way * np.arange(extent)]
            assert same.all() and text[x + way * extent] != text[y + way * extent]


def test_runs_of_documents(spark):
    line = "buy now and save more today"
    rows = [
        (1, "before " + " ".join([line] * 6) + " after", "x"), (1, "before " + " ".join([line] * 6) + " after", "x"), (2, None, None), (3, " \n ", "x"),
        (4, "ha " * 100_000, "x"), (None, "a b " * 5, "x"), (5, " ".join(map(str, range(300_000))), "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = runs.periodic_runs(docs)
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == len(rows)
    assert by_id[1]["runs"] == [(1, 36, 6)] and by_id[1]["collapsed"] == f"before {line} after"
    assert by_id[4]["runs"] == [(0, 100_000, 1)] and by_id[4]["collapsed"] == "ha"
    assert by_id[2]["runs"] == by_id[3]["runs"] == by_id[None]["runs"] == by_id[5]["runs"] == [] and by_id[2]["collapsed"] == ""
    assert by_id[5]["collapsed"] == rows[-1][1]
    figures = {r["doc_id"]: tuple(r)[1:6] for r in runs.summary(found).collect()}
    assert figures[1] == (1, 1, 36, 6, 6000) and figures[2] == (0, None, None, None, None)
    assert runs.summary(runs.periodic_runs(docs.limit(0))).isEmpty()


def test_summary_takes_the_run_that_repeats_most(spark):
    kind = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    found = spark.createDataFrame([(1, [(0, 24, 8), (5, 31, 10), (50, 62, 20), (90, 31, 10)], "")], kind)
    assert tuple(runs.summary(found).first())[:6] == (1, 4, 5, 31, 10, 3100)

"""Tables that grow with the documents are never broadcast, since the driver would hold them."""

from __future__ import annotations

import pytest

from shelfwise.llm import graph, paragraphs, simhash


def _plan(df) -> str:
    """The plan of a table that has been computed, as Spark ran it in the end."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def plans(spark, monkeypatch):
    """The plans of all checkpoints and results that the test computes."""
    seen, frame = [], type(spark.range(1))

    def noting(action):
        def noted(df, *args, **options):
            result = action(df, *args, **options)
            seen.append(_plan(df))
            return result

        return noted

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(frame, name, noting(getattr(frame, name)))
    return seen


@pytest.fixture()
def docs(spark):
    # Made-up texts: two that are equal, one that is nearly so.
    line = " ".join(f"word{i}" for i in range(60))
    rows = [(0, line), (1, line), (2, f"{line} more"), (3, "something else that stands in one document only")]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("operation", [simhash.near_duplicates, simhash.drop_near_duplicates])
def test_near_duplicates(docs, plans, operation):
    operation(docs).collect()
    assert sum("SortMergeJoin" in p for p in plans) > 2 and not any("Broadcast" in p for p in plans)


def test_components(spark, plans):
    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "a long, b long")
    assert {tuple(r) for r in graph.components(edges).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)}
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_repeated_paragraphs(docs, plans):
    paragraphs.without_repeats(docs).collect()
    assert sum("SortMergeJoin" in p for p in plans) > 2 and not any("Broadcast" in p for p in plans)

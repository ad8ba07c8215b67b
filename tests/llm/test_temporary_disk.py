"""Disk that work on repeated paragraphs takes for temporary results."""

from __future__ import annotations

import os
import random

from shelfwise.llm import paragraphs
from shelfwise.sources.storage import shared_root


def _bytes_below(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def test_passages_that_occur_once_are_not_kept_on_disk(spark):
    rng = random.Random(5)
    texts = [(k, " ".join(f"w{rng.randrange(10**9)}" for _ in range(4000))) for k in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    folder = shared_root(spark).removeprefix("file:")
    before = _bytes_below(folder)
    assert paragraphs.repeats(docs).isEmpty()
    assert _bytes_below(folder) - before < 100_000  # the texts have about 28,000 passages of 32 bytes and more

"""The whole corpus pipeline on a small made-up corpus, stage by stage."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_operations import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_each_stage_takes_effect(spark, scratch_dir):
    texts = {k: words(60, 300 + k, "abcdefghij" if k % 2 else "klmnopqrst") for k in range(40)}
    shared = words(70, 400)
    texts[3] += "\n" + shared
    texts[5] += "\n" + shared  # a paragraph that document 3 has already
    texts |= {50: texts[1], 51: texts[2].upper(), 52: "", 53: None}
    rows = [(k, t, "xx" if k % 2 else "yy", "ab"[k % 3 == 0], len(t or "")) for k, t in texts.items()]
    docs, after = spark.createDataFrame(rows, SCHEMA), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = os.path.join(scratch_dir, str(number))
        stage(spark, docs, scratch_dir).write.parquet(path)
        columns, docs = docs.columns, spark.read.parquet(path)
        assert number == 4 or docs.columns == columns
        after.append(docs.collect())
    known, distinct, trimmed, mixed, encoded = after

    assert {r["doc_id"] for r in known} == set(texts) - {52, 53}
    assert {r["doc_id"] for r in distinct} == set(range(40)) and len(distinct) == 40
    left = {r["doc_id"]: r["text"] for r in trimmed}
    assert shared in left[3] and shared not in left[5]
    assert {k: t for k, t in left.items() if k != 5} == {k: texts[k] for k in range(40) if k != 5}
    assert all(r["n_chars"] == len(r["text"]) for r in trimmed)

    taken = {s: sum(len(r["text"].split()) for r in mixed if r["source"] == s) for s in "ab"}
    total = sum(len(t.split()) for t in left.values())
    assert abs(taken["a"] - total / 3) < 140 and abs(taken["b"] - total * 2 / 3) < 140  # weights 1 and 2
    assert all(r["text"] == left[r["doc_id"]] for r in mixed)

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = sorted((r["doc_id"], library.encode(r["text"], add_special_tokens=False).ids) for r in mixed)
    assert sorted((r["doc_id"], list(r["ids"])) for r in encoded) == want

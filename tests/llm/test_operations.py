"""Corpus operations against brute force, exact round trips and small odd tables.

Texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import bpe, chat, fingerprints, graph, languages, mixing, paragraphs, repeats, simhash, topk, toxicity

# Columns named like results, to see that they don't get in the way.
SCHEMA = "doc_id long, text string, lang string, source string, score string, copies string, size long, hash string, component string"
EXTRA = ("s", "c", 5, "h", "k")


def words(n: int, seed: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULLs in every column, empty and long texts, ties, repeated rows and repeated ids."""
    long, shared = words(60_000, 1), words(120, 2)
    rows = [
        (1, shared, "en", "a"), (2, shared, "en", "a"), (2, shared, "en", "a"), (3, None, "en", "b"), (4, "", None, None),
        (5, long, "fr", "b"), (6, words(90, 3) + "\n" + shared + "\nend", "fr", "a"), (7, "x", "de", ""), (7, "another text", None, "b"),
        (None, words(80, 4), "en", None), (8, " \n\t ", "en", "a"), (9, "é" * 5000, "fr", "b"),
    ]
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.limit(0)


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)] + [(k, k + 1) for k in range(1000, 1100)] + [(2000, k) for k in range(2000, 2200)]
    root = {x: x for e in edges for x in e}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame([*edges, (None, 5)], "a long, b long")).collect()}
    assert found == {x: find(x) for a, b in edges if a != b for x in (a, b)}
    assert graph.components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_languages(spark, odd_docs, no_docs):
    alphabets = {"en": "etaoinshr", "de": "äöüenrich", "fr": "éèêlaqueu"}
    rows = [(k, words(30, k, alphabets[lang]), lang) for k in range(240) for lang in [list(alphabets)[k % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(docs.where("doc_id % 4 <> 2"))
    found = languages.identify(docs.where("doc_id % 4 = 2"), model).join(docs, "doc_id")
    assert found.where("lang_pred <> lang or rejected or score not between 0 and 1").isEmpty()
    predicted, scores, rejected = model.predict([None, "", "12 + 3", "これは日本語の文です。"])
    assert predicted[:3] == ["und"] * 3 and scores[:3] == [0.0] * 3 and all(rejected)
    assert languages.identify(odd_docs, model).count() == odd_docs.count()
    kept = languages.keep_identified(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.where("text is null or trim(text) = ''").isEmpty()
    assert {r["lang_pred"] for r in languages.identify(odd_docs, languages.fit(no_docs)).collect()} == {"und"}


def test_toxicity_reads_clauses(spark, odd_docs, no_docs):
    grammar = toxicity.ToxicityGrammar().compile()
    plain, addressed, negated = (grammar.score(t) for t in ("what an idiot", "you idiot", "you are not an idiot"))
    assert grammar.score("") == grammar.score(None) < negated < addressed and plain < addressed
    assert grammar.score("he said you idiot") < addressed
    assert grammar.score("I will kill you.") > 0.3 > grammar.score("These pills kill germs. You know.")
    assert grammar.score("a moronic idea") > 0.3 > grammar.score("an oxymoron")
    docs = spark.createDataFrame([(k, words(40, k) + (" zorgle" + words(1, k) if k % 4 == 0 else "")) for k in range(200)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    learned = toxicity.fit(docs.where("doc_id < 150"), labels)
    found = toxicity.score(docs.where("doc_id >= 150"), learned).join(labels, "doc_id")
    assert found.where("(score >= 0.3) <> (toxic = 1)").isEmpty()
    assert toxicity.score(odd_docs, toxicity.fit(odd_docs, labels.limit(0))).count() == odd_docs.count()
    assert toxicity.score(no_docs, toxicity.ToxicityGrammar()).isEmpty()


def test_fingerprints_estimate_weighted_jaccard(odd_docs, no_docs):
    def shingles(text):
        w = text.split()
        return Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4)))

    errors = []
    for k in range(60):
        a = words(200, k)
        b = " ".join(a.split()[: 20 + 3 * k]) + " " + words(100, 1000 + k) + " again and again it goes on" * (k % 4)
        one, two = shingles(a), shingles(b)
        exact = sum((one & two).values()) / sum((one | two).values())
        errors.append(float((fingerprints.signature(a) == fingerprints.signature(b)).mean()) - exact)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06
    found = {(r["doc_id"], r["fingerprint"]) for r in fingerprints.fingerprint(odd_docs).collect()}
    by_id = dict(found)
    assert by_id[1] == by_id[2] and by_id[3] == by_id[4] == by_id[8] != by_id[1]
    assert fingerprints.fingerprint(no_docs, others=["lang"]).isEmpty()


def test_long_unrelated_texts_have_unlike_fingerprints():
    rng = np.random.default_rng(8)
    for n in (20_000, 200_000):
        one, two = (" ".join(map(str, rng.integers(0, 1 << 40, n))) for _ in range(2))
        assert (fingerprints.signature(one) == fingerprints.signature(two)).mean() < 0.03
        half = " ".join(one.split()[: n // 2] + two.split()[n // 2 :])
        assert abs((fingerprints.signature(one) == fingerprints.signature(half)).mean() - 1 / 3) < 0.15


def test_simhash_groups_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(120):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = graph.components(simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))).collect()
    group = {r["node"]: r["component"] for r in found}
    mask = (1 << 64) - 1
    for a in set(signed):
        near = [b for b in set(signed) if b != a and bin((a ^ b) & mask).count("1") <= 2]
        assert all(group[a] == group[b] for b in near) and (near or a not in group)
    rows = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(odd_docs).collect()}
    assert {(1, 1), (2, 1), (3, 3), (4, 3), (8, 3)} <= rows
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id in (2, 4, 8)").isEmpty() and kept.where("doc_id is null").count() == 1
    assert {r["text"] for r in kept.where("doc_id = 7").collect()} == {"x", "another text"}
    unnamed = odd_docs.where("doc_id in (1, 7)").withColumn("doc_id", F.lit(None).cast("long"))
    again = simhash.drop_near_duplicates(odd_docs.unionByName(unnamed).unionByName(unnamed))
    assert again.exceptAll(kept).isEmpty() and kept.exceptAll(again).isEmpty()
    assert simhash.near_duplicates(no_docs).isEmpty() and simhash.drop_near_duplicates(no_docs).isEmpty()
    with pytest.raises(ValueError, match="bits"):
        simhash.links(spark.createDataFrame([(1,)], "fingerprint long"), 3)


def test_repeated_paragraphs_go_once(spark, odd_docs, no_docs):
    base = words(80, 8).split()
    near = " ".join([*base[:40], "changed", *base[41:]])
    docs = spark.createDataFrame([(1, "one\n" + " ".join(base)), (2, near + "\ntwo"), (3, words(80, 9)), (4, "short line\nshort line")], "doc_id long, text string")
    found = {(r["doc_id"], r["first_doc_id"], r["removed"]) for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert found == {(1, 1, False), (2, 1, True)}
    assert {r["doc_id"]: r["text"] for r in paragraphs.without_repeats(docs).collect()} == {r["doc_id"]: "two" if r["doc_id"] == 2 else r["text"] for r in docs.collect()}
    kept = paragraphs.without_repeats(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert paragraphs.without_repeats(no_docs).isEmpty() and paragraphs.repeated_paragraphs(no_docs).isEmpty()


def test_short_paragraphs_go_once(spark):
    lines = {k: words(k, 40 + k) for k in range(4, 12)}
    docs = spark.createDataFrame([(d, "\n".join([words(20, 60 + d), *lines.values()])) for d in range(3)], "doc_id long, text string")
    after = {r["doc_id"]: r["text"] for r in paragraphs.without_repeats(docs).collect()}
    assert after == {0: "\n".join([words(20, 60), *lines.values()])} | {d: words(20, 60 + d) + "\n" + lines[4] + "\n" for d in (1, 2)}


def test_passages_inside_longer_lines_go_once(spark):
    """Copies of 50 words between other words are found wherever they begin and the lines break."""
    rows, copied = [], {}
    for k in range(40):
        passage = copied[k] = words(50, 500 + k)
        rows.append((k, words(70 + k, 600 + k) + " " + passage + " " + words(60, 700 + k)))
        rows.append((100 + k, words(90, 800 + k) + " " + (passage.replace(" ", "\n") if k % 2 else passage) + " " + words(50 + k, 900 + k)))
    rows.append((200, "again " * 500))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    before, after = dict(rows), {r["doc_id"]: r["text"] for r in paragraphs.without_repeats(docs).collect()}
    for k, passage in copied.items():
        assert after[k] == before[k]
        left = after[100 + k].split()
        assert left[:90] == before[100 + k].split()[:90] and left[-50 - k :] == before[100 + k].split()[-50 - k :]
        assert len(left) - 140 - k <= 50 - paragraphs.PASSAGE_WORDS
    assert paragraphs.PASSAGE_WORDS <= len(after[200].split()) < 100


def test_crowds_of_edited_paragraphs_equal_brute_force(spark):
    """Many edits of a few texts share bands, and no link between them is lost."""
    rng, lines = random.Random(5), []
    for seed in range(3):
        base = words(90, 70 + seed).split()
        for _ in range(60):
            edited = list(base)
            for k in rng.sample(range(90), rng.randrange(1, 6)):
                edited[k] = rng.choice(["and", "of", "to", "the"])
            lines.append(" ".join(edited))
    lines = sorted(set(lines))
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in map(str.split, lines)]
    group = list(range(len(lines)))
    for x in range(len(lines)):
        for y in range(x):
            if group[x] != group[y] and len(sets[x] & sets[y]) >= 0.8 * len(sets[x] | sets[y]):
                low, high = sorted((group[x], group[y]))
                group = [low if g == high else g for g in group]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["first_doc_id"] for r in found} == {k: g for k, g in enumerate(group) if group.count(g) > 1}


@pytest.mark.parametrize("block", [2, 1000])
def test_repeated_strings_equal_brute_force(spark, odd_docs, no_docs, block):
    shared = words(200, 20)
    rows = [(k, words(30, 30 + k) + shared[k * 37 : 700 + k * 53] + words(30, 60 + k)) for k in range(6)] + [(7, "ab" * 500), (8, None), (9, "é" * 210)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    data = {k: (t or "").encode() for k, t in rows}
    seen = Counter(t[k : k + 400] for t in data.values() for k in range(len(t) - 399))
    for r in repeats.remove_repeats(docs, block=block).collect():
        text = data[r["doc_id"]]
        covered = {b for k in range(len(text) - 399) if seen[text[k : k + 400]] > 1 for b in range(k, k + 400)}
        assert bytes(r["kept"]) == bytes(c for k, c in enumerate(text) if k not in covered)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(text), len(covered), sum(k - 1 not in covered for k in covered))
    assert repeats.remove_repeats(odd_docs, digests=True).count() == odd_docs.count()
    assert repeats.remove_repeats(no_docs).isEmpty()


def test_bpe_equals_the_library(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ["", "Don't  they'll I'M 123 ½ é", "a<|endoftext|>b<|startoftext|", "\x1c\x85 x", "日本語 한국어 🙂", "a" * 300, "ΣΑΣ İstanbul ß", words(3000, 5)]
    texts += ["".join(rng.choice("abcdehinorst'. 1é<|>\n") for _ in range(60)) for _ in range(500)]
    found = [pair for ids, decoded in bpe.WordBpe(open(path).read()).encode(texts) for pair in zip(ids.to_pylist(), decoded.to_pylist(), strict=True)]
    for text, (ids, decoded) in zip(texts, found, strict=True):
        exact = library.encode(text, add_special_tokens=False).ids
        assert ids == " ".join(map(str, exact)) and decoded == library.decode(exact, skip_special_tokens=False)
    long = words(1, 3) + "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(40_000))
    start = time.monotonic()
    (ids, _), = bpe.WordBpe(open(path).read()).encode([long])
    assert time.monotonic() - start < 10 and ids[0].as_py() == " ".join(map(str, library.encode(long, add_special_tokens=False).ids))
    for r in bpe.encode(odd_docs, path).collect():
        assert r["n_tokens"] == len(r["ids"])
    assert bpe.encode(no_docs, path, digests=True).isEmpty()


def test_remembered_words_take_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        coder = bpe.WordBpe(file.read())
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))[np.random.default_rng(8).integers(0, 26, (60_000, 8))]
    text = " ".join(map("".join, letters))
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    assert [len(ids) for ids, _ in coder.encode([text])] == [1]
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert held < 120 * len(letters)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(900, 12)) * rng.exponential(size=(900, 1)) * 20).round().astype(int)
    vectors[100:140] = vectors[100]
    table = spark.createDataFrame([(k, [float(x) / 1024 for x in v]) for k, v in enumerate(vectors.tolist())] + [(5000, None), (5001, [float("nan")] * 12)], "vec_id long, embedding array<double>")
    whole = topk.integer_vectors(table)
    found = sorted(map(tuple, topk.top_k(whole, whole.where("vec_id % 50 = 0"), 7).collect()))
    expected = []
    for q in range(0, 900, 50):
        best = sorted((-int(s), k) for k, s in enumerate(vectors @ vectors[q]) if k != q)[:7]
        expected += [(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    assert found == expected
    assert topk.top_k(whole.limit(0), whole.limit(0)).isEmpty()
    assert topk.top_k(whole.where("vec_id < 3"), whole.where("vec_id = 0")).count() == 2


def test_chat_round_trip_and_branches(spark):
    rng = random.Random(1)
    pieces = [*chat.CONTROLS, "<", "[", "\\", "|", "s>", "/", "INST]", "\n", "a"]
    for _ in range(5000):
        turns = [("".join(rng.choices(pieces, k=3)), "".join(rng.choices(pieces, k=8))) for _ in range(2)]
        assert chat.read_turns(chat.format_turns(turns)[0]) == turns
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "low", 1.0), (1, 3, 1, "assistant", "high", 5.0), (1, 4, 3, "user", None, None), (2, 1, 9, None, "orphan", None)]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    best = {r["tree"]: r for r in chat.format_trees(messages, branches=1).collect()}
    assert best[1]["leaf"] == 4 and chat.read_turns(best[1]["formatted"]) == [("user", "hi"), ("assistant", "high"), ("user", "")]
    learned = {(r["tree"], r["leaf"]): r["learned"] for r in chat.read_back(chat.format_trees(messages)).collect()}
    assert learned == {(1, 2): "low", (1, 4): "high", (2, 1): ""}
    assert chat.format_trees(messages.limit(0)).isEmpty()


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rng = random.Random(9)
    rows = [(k, f"s{min(k % 7, 3)}" if k % 11 else None, rng.randrange(0, 400)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    found = mixing.add_copies(docs, F.col("words"), details=True)
    sums = found.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("source_size"), F.max("copies").alias("most")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 2 and r["most"] <= 3 and r["target"] <= 3 * r["source_size"] + 1e-6 for r in sums)
    assert abs(sum(r["target"] for r in sums) - sum(w for *_, w in rows)) < 1e-3
    again = mixing.add_copies(docs.repartition(5), F.col("words"), details=True)
    assert found.exceptAll(again).isEmpty()
    assert mixing.add_copies(odd_docs, mixing.word_count(F.col("text"))).count() == odd_docs.count()
    assert mixing.mix(odd_docs).columns == odd_docs.columns and mixing.mix(no_docs).isEmpty()

"""Links between fingerprints, and the fingerprint itself, against plain versions."""

from __future__ import annotations

import random

import xxhash

from shelfwise.llm import simhash


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _groups(nodes, pairs) -> set[frozenset]:
    group = {n: {n} for n in nodes}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {frozenset(g) for g in group.values()}


def test_links_hold_in_and_outside_crowded_entries(spark):
    rng = random.Random(11)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for half in (0, 32):  # many fingerprints that share one segment, near each other or not
        shared = rng.getrandbits(64)
        prints |= {shared ^ (rng.getrandbits(32) << half) for _ in range(60)}
        prints |= {shared ^ (1 << half + rng.randrange(32)) ^ (1 << half + rng.randrange(32)) for _ in range(60)}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in rng.sample(sorted(prints), 80)}
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    table = spark.createDataFrame([(_signed(p),) for p in [*prints, *prints]], "fingerprint long")
    for crowd in (1, 32, 1000):
        found = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in simhash.links(table, crowd=crowd).collect()]
        assert all((a ^ b).bit_count() in (1, 2) for a, b in found)
        assert _groups(prints, found) == _groups(prints, near)
    assert simhash.links(table, 0).isEmpty() and simhash.links(table.limit(0)).isEmpty()


def test_fingerprint_bit_by_bit():
    rng = random.Random(12)
    for n in [0, 1, 2, 3, 4, 50, 9000]:
        words = [rng.choice(["Ab", "b", "É", "c,", "ddd"]) for _ in range(n)]
        lower = [w.replace("A", "a") for w in words]
        shingles = [" ".join(lower[i : i + 3]) for i in range(max(1, n - 2))] if n else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        plain = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(" \n".join(words)) == _signed(plain)

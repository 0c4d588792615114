"""SimHash classes against brute force, on fingerprints and texts made up for these tests."""

from __future__ import annotations

import random

import pytest

pytest.importorskip("starforge.llm")

import numpy as np
import xxhash

from starforge.llm import simhash


def classes(prints: list[int], radius: int) -> list[int]:
    """The smallest position that each fingerprint reaches."""
    label = list(range(len(prints)))
    values = np.array(prints, np.uint64)
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ values[i]) <= radius).tolist():
            low, high = sorted((label[i], label[j]))
            if low != high:
                label = [low if x == high else x for x in label]
    return label


def reached(prints: list[int], links: list[tuple[int, int]]) -> list[int]:
    """The smallest position that each fingerprint reaches over the given links."""
    place, label = {p: i for i, p in enumerate(prints)}, list(range(len(prints)))
    for x, y in links:
        low, high = sorted((label[place[x]], label[place[y]]))
        label = [low if v == high else v for v in label]
    return label


def families(seed: int, count: int, centres: int, flips: int) -> list[int]:
    draw = random.Random(seed)
    base = [draw.getrandbits(64) for _ in range(centres)]
    found = {}
    for _ in range(count):
        value = draw.choice(base)
        for _ in range(draw.randint(0, flips)):
            value ^= 1 << draw.randrange(64)
        found[value] = None
    return list(found)


@pytest.mark.parametrize("centres, flips", [(400, 6), (1, 5), (3000, 1)])
def test_tree_links_equal_brute_force(centres, flips):
    """Scattered families, one dense family and mostly lone fingerprints, in trees with small shards."""
    prints = families(centres, 3000, centres, flips)
    values, links = np.array(prints, np.uint64), []
    for tree in (0, 1):
        top, shards = simhash.TreeTop(values[::3], tree, simhash.RADIUS // 2, 64), {}
        for shard, members in top.place(values):
            shards.setdefault(shard, []).append(members)
        for members in shards.values():
            for x, y in simhash.shard_links(np.concatenate(members), tree, simhash.RADIUS):
                links += zip(x.tolist(), y.tolist())
    assert all((a ^ b).bit_count() <= simhash.RADIUS for a, b in links)
    assert reached(prints, links) == classes(prints, simhash.RADIUS)


def test_fingerprint_counts_repeated_shingles_and_whole_short_texts():
    text = "Aa b\tc  aa B c\nÉ d 　 e"
    words = "aa b c aa b c É d 　 e".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b" One\ntwo ") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(b" \n") == simhash.fingerprint(b"") == 0


def test_documents_are_grouped_with_odd_rows_kept(spark):
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(900)]
    edited = [*base[:300], "changed", *base[301:]]
    texts = [" ".join(base), " ".join(edited), None, "", "\n ", "lone words here", " ".join(base).upper()]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash"), (None, "no key", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["fingerprint"], r["component_id"])
                   for r in simhash.similar_documents(docs).collect())
    prints = [simhash.fingerprint((t or "").encode()) for _, t, _ in rows]
    label = classes(prints, simhash.RADIUS)
    assert found == sorted((r[0] is None, r[0] or 0, p - (p >> 63 << 64), rows[l][0]) for r, p, l in zip(rows, prints, label))
    assert simhash.similar_documents(docs.limit(0)).isEmpty()

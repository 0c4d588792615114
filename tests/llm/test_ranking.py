"""Ranked search against scores computed one by one, on texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

pytest.importorskip("starforge.llm")

from starforge.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs: list[tuple], items: dict, top: int) -> list[tuple]:
    counts = [(key, Counter(TERM.findall((text or "").translate(A_TO_Z)))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    n, total, found = len(counts), sum(sum(c.values()) for _, c in counts), []
    holders = Counter(term for _, c in counts for term in c)
    for item, texts in items.items():
        terms, scores = {t for text in texts for t in TERM.findall((text or "").translate(A_TO_Z))}, []
        for key, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if t in c)
            if score > 0:
                scores.append((-score, key is None, key or 0))
        found += [(item, rank, None if none else key, -score) for rank, (score, none, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


def ranked(spark, docs, items, top) -> list[tuple]:
    found = ranking.rank_documents(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string"),
                                   spark.createDataFrame(items, "item_id string, text string"), top)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("cells", [4_000_000, 700])
def test_ranking_equals_brute_force(spark, monkeypatch, cells):
    """Two vocabularies, ties, repeated rows and missing values; with few cells, the items go in many blocks."""
    monkeypatch.setattr(ranking, "CELLS", cells)
    draw = random.Random(1)
    words = [[f"{kind}{int(draw.paretovariate(0.6)) % 90}" for _ in range(4000)] for kind in ("É", "w")]
    docs = [(i, " ".join(draw.choices(words[i % 2], k=draw.randint(1, 60)))) for i in range(700)]
    docs += [(i + 700, docs[i % 7][1].upper()) for i in range(60)] + [docs[3], (None, docs[3][1]), (900, None), (901, ""), (902, "?! \n")]
    items = [(f"i{i}", ", ".join(draw.choices(words[i % 2], k=12))) for i in range(25)]
    items += [items[0], ("i1", "w1 W2 w3"), (None, "w5"), ("none", None), ("rare", "nowhere"), ("blank", " ")]
    by_id = {}
    for item, text in items:
        by_id.setdefault(item, []).append(text)
    assert ranked(spark, docs, items, 10) == expected(docs, by_id, 10)


def test_no_documents_or_items_give_no_rows(spark):
    assert ranked(spark, [(1, None)], [("a", "word")], 5) == ranked(spark, [(1, "word")], [("a", None)], 5) == []

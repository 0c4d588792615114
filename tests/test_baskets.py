"""Products bought together, worked out by hand."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from starforge.plans import baskets


def test_companions_with_ties_and_lift(spark):
    orders = {"o1": "abc", "o2": "ab", "o3": "aa", "o4": "bcc", "o5": "d"}
    items = spark.createDataFrame([(o, p) for o, held in orders.items() for p in held], "order_id string, product_id string")
    found = {(r["product_id"], r["rank"]): (r["other_product_id"], r["orders_together"], r["lift"])
             for r in baskets.top_companions(items, top=2).collect()}
    # five orders: a in 3, b in 3, c in 2
    assert found == {("a", 1): ("b", 2, 2 * 5 / 9), ("a", 2): ("c", 1, 5 / 6), ("b", 1): ("a", 2, 2 * 5 / 9), ("b", 2): ("c", 2, 2 * 5 / 6),
                     ("c", 1): ("b", 2, 2 * 5 / 6), ("c", 2): ("a", 1, 5 / 6)}


def test_large_orders_are_split_without_losing_or_repeating_a_pair(spark):
    draw = random.Random(4)
    orders = {f"o{i}": {f"p{draw.randrange(60)}" for _ in range(40 if i < 3 else 3)} for i in range(60)}
    items = spark.createDataFrame([(o, p) for o, held in orders.items() for p in held], "order_id string, product_id string")
    expected = Counter(pair for held in orders.values() for pair in permutations(held, 2) if pair[0] < pair[1])
    found = baskets.products_bought_together(items, per_part=7)
    assert {(r["a"], r["b"]): r["orders_together"] for r in found.collect()} == expected

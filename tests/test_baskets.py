"""Product pairs against counting every pair of every order."""

import itertools
import random
from collections import Counter

from quarry.plans.commerce import baskets


def test_pairs_and_rules_equal_brute_force(spark):
    rng = random.Random(8)
    # Made up: few products, two of them mostly bought together, repeated lines and a missing product.
    orders = {o: {rng.choice("abcdefgh") for _ in range(rng.randrange(1, 4))} | (set("xy") if o % 9 == 0 else set()) for o in range(400)}
    lines = [(o, p) for o, products in orders.items() for p in products] * 2 + [(3, None), (999, None)]
    items = spark.createDataFrame(lines, "order_id long, product_id string")
    n = len(orders)
    single = Counter(p for products in orders.values() for p in products)
    pair = Counter(c for products in orders.values() for c in itertools.combinations(sorted(products), 2))
    support, confidence, lift = 0.01, 0.2, 0.9
    rules = []
    for (a, b), count in pair.items():
        for x, y in ((a, b), (b, a)):
            conf = count / single[x]
            if count >= support * n and conf >= confidence and conf * n / single[y] >= lift:
                rules.append((-round(conf * n / single[y], 9), -count, x, y))
    found = [(-round(r["lift"], 9), -round(r["support"] * n), r["antecedent"], r["consequent"])
             for r in baskets.association_rules(items, support, confidence, lift, 50).orderBy("rule_rank").collect()]
    assert found == sorted(rules)[:50] and found[0][2:] == ("x", "y")
    pairs = sorted({(count, min(x, y), max(x, y)) for _, count, x, y in rules})
    found = [(-round(r["support"] * n), r["item_a"], r["item_b"]) for r in
             baskets.frequent_pairs(items, support, confidence, lift, 50).orderBy("pair_rank").collect()]
    assert found == pairs[:50]

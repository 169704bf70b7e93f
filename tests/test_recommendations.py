"""Recommendations with products that share orders with many others. All
orders are made up for the tests."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from marketflow.operators import insights


def best_products(customer_of, lines, most):
    """The same recommendations, added up in plain Python."""
    baskets, bought = defaultdict(set), defaultdict(set)
    for order, product in lines:
        baskets[order].add(product)
        bought[customer_of[order]].add(product)
    together = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    near = defaultdict(list)
    for (a, b), n in together.items():
        near[a].append((b, n))
    out = set()
    for customer, own in bought.items():
        scores = Counter()
        for product in own:
            for other, n in near[product]:
                scores[other] += n
        best = sorted((-n, p) for p, n in scores.items() if p not in own)[:most]
        out |= {(customer, rank, p, -n) for rank, (n, p) in enumerate(best, 1)}
    return out


def tables(spark, customer_of, lines):
    history = spark.createDataFrame(list(customer_of.items()), "order_id bigint, customer_id bigint")
    items = spark.createDataFrame(lines, "order_id bigint, seller_product_id bigint")
    listings = spark.createDataFrame([(p, p) for p in {p for _, p in lines}],
                                     "seller_product_id bigint, product_id bigint")
    return history, items, listings


@pytest.mark.parametrize("depth", [1, 5, 64])
def test_any_depth_gives_the_best_products(spark, monkeypatch, depth):
    monkeypatch.setattr(insights, "FIRST_DEPTH", depth)
    draw = random.Random(depth)
    customer_of = {order: draw.randrange(60) for order in range(300)}
    lines = [(order, int(80 * draw.random() ** 3)) for order in customer_of for _ in range(draw.randint(1, 5))]
    rows = insights.recommended_products(*tables(spark, customer_of, lines), most=4).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == best_products(customer_of, lines, 4)


def test_a_popular_product_is_not_paired_with_all_its_neighbours_for_each_buyer(spark, monkeypatch):
    read = []
    monkeypatch.setattr(insights, "written", lambda df, purpose: read.append((purpose, df.persist())) or read[-1][1])
    # Everybody buys product 0 and one that nobody else buys.
    customer_of = {order: order for order in range(300)}
    lines = [(order, product) for order in customer_of for product in (0, order + 1)]
    rows = insights.recommended_products(*tables(spark, customer_of, lines)).collect()
    assert set(map(tuple, rows)) == best_products(customer_of, lines, 10)
    assert sum(df.count() for purpose, df in read if purpose == "candidates") < 300 * 70

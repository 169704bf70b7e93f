"""Laws of the reproducible data derivations, checked by brute force on the
derived rows: ranges, distinctness, sums, shares, and independence from
partitioning."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketflow import jobs
from marketflow.operators import synth
from marketflow.operators.rules import classify
from marketflow.tables import read_table

from .conftest import table_dir

ROOT = table_dir("sf0.01")


def test_dense_index_is_gapless_and_partitioning_free(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    a = synth.dense_index(df.repartition(13), ["k"], "i", start=1).collect()
    b = synth.dense_index(df.repartition(3), ["k"], "i", start=1).collect()
    got = sorted((r["k"], r["i"]) for r in a)
    assert [i for _, i in got] == list(range(1, 5001))
    assert sorted((r["k"], r["i"]) for r in b) == got


def test_partners_are_distinct_and_counted(spark):
    rows = jobs.derived_partners(spark, ROOT).collect()
    sellers = read_table(spark, ROOT, "sellers").select("seller_id").distinct().count()
    pairs = [(r["product_id"], r["seller_id"]) for r in rows]
    assert len(pairs) == len(set(pairs))
    per = Counter(p for p, _ in pairs)
    products = read_table(spark, ROOT, "products").select("product_id").distinct().count()
    assert len(per) == products
    assert all(min(3, sellers) <= n <= min(7, sellers) for n in per.values())


def test_partners_do_not_depend_on_partitioning(spark):
    products = read_table(spark, ROOT, "products")
    sellers = read_table(spark, ROOT, "sellers")
    a = synth.assign_partners(products.repartition(7), sellers, "product_id", "seller_id", 5, 3, 7)
    b = synth.assign_partners(products.repartition(2), sellers.repartition(3), "product_id",
                              "seller_id", 5, 3, 7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_stock_shares_are_positive_and_sum_to_total(spark):
    rows = jobs.derived_stock(spark, ROOT).collect()
    by_listing = defaultdict(list)
    for r in rows:
        by_listing[r["seller_product_id"]].append((r["warehouse_id"], r["stock_quantity"]))
    assert by_listing
    for parts in by_listing.values():
        warehouses = [w for w, _ in parts]
        assert len(warehouses) == len(set(warehouses)) and 1 <= len(parts) <= 3
        assert all(q >= 1 for _, q in parts)
        assert 20 <= sum(q for _, q in parts) <= 500


def test_listing_price_follows_its_discount(spark):
    prices = jobs.derived_listing_prices(spark, ROOT).alias("l")
    products = read_table(spark, ROOT, "products").alias("p")
    rows = prices.join(products, "product_id").collect()
    assert rows
    for r in rows:
        if r["discount_pct"] is None:
            continue
        assert r["min_discount"] <= r["discount_pct"] <= r["max_discount"]
        floor_price = (r["mrp"] * (100 - r["discount_pct"]) / 100).to_integral_value(rounding="ROUND_FLOOR")
        assert r["selling_price"] == max(floor_price, r["cost_price"] + 1)


def test_order_history_shares_and_payments(spark):
    customers = read_table(spark, ROOT, "customers")
    rows = synth.gen_orders(spark, customers, 20000, 3, "2026-06-30 00:00:00").collect()
    assert [r["order_id"] for r in sorted(rows, key=lambda r: r["order_id"])] == list(range(1, 20001))
    shares = Counter(r["status"] for r in rows)
    for status, want in synth.STATUS_SHARES:
        assert abs(shares[status] / 20000 - want) < 0.02
    ok = {"SHIPPED": {"PAID"}, "DELIVERED": {"PAID"}, "PLACED": {"PAID", "PENDING"},
          "CANCELLED": {"PENDING", "REFUNDED"}}
    assert all(r["payment_status"] in ok[r["status"]] for r in rows)
    known = {r["customer_id"] for r in customers.select("customer_id").collect()}
    assert all(r["customer_id"] in known for r in rows)


def test_generated_events_pass_every_rule(spark):
    events = jobs.derived_events(spark, ROOT)
    bad = classify(events).where("reason is not null").count()
    assert bad == 0
    rows = events.collect()
    assert sorted(r["order_id"] for r in rows) == list(range(10001, 10001 + len(rows)))
    assert all(r["amount"] == r["quantity"] * r["selling_price"] for r in rows)
    stock = {(r["warehouse_inventory_id"], r["seller_product_id"])
             for r in read_table(spark, ROOT, "warehouse_inventory").collect()}
    assert all((r["warehouse_inventory_id"], r["seller_product_id"]) in stock for r in rows)


def test_products_have_unique_skus_and_ranges(spark):
    rows = jobs.derived_products(spark, ROOT).collect()
    assert len({r["sku"] for r in rows}) == len(rows)
    for r in rows:
        assert 500 <= r["cost_price"] <= 80000
        assert r["cost_price"] * 118 / 100 <= r["mrp"] <= r["cost_price"] * 162 / 100
        assert 5 <= r["min_discount"] <= r["max_discount"] <= 40
        assert 2021 <= r["launch_year"] <= 2026
        assert r["product_name"].split(" ")[0]


def test_warehouses_number_locations_in_order(spark):
    rows = jobs.derived_warehouses(spark, ROOT).collect()
    ordered = sorted(rows, key=lambda r: (r["city"], r["state"], r["country"]))
    assert [r["warehouse_id"] for r in ordered] == list(range(1, len(rows) + 1))
    assert all(r["city"] in r["warehouse_name"] for r in rows)
    assert all(100000 <= r["capacity"] <= 500000 for r in rows)


def test_fulfilment_pick_stays_within_the_listing(spark):
    picks = jobs.fulfilment_picks(spark, ROOT).collect()
    stock = {}
    for r in read_table(spark, ROOT, "warehouse_inventory").collect():
        stock[r["warehouse_inventory_id"]] = (r["seller_product_id"], r["warehouse_id"])
    listings = {sp for sp, _ in stock.values()}
    for r in picks:
        if r["seller_product_id"] in listings:
            assert stock[r["picked_inventory_id"]] == (r["seller_product_id"], r["warehouse_id"])
        else:
            assert r["picked_inventory_id"] is None
    again = jobs.fulfilment_picks(spark, ROOT).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, picks), key=None)


def test_customers_and_sellers(spark):
    from collections import Counter
    customers = synth.gen_customers(spark, read_table(spark, ROOT, "warehouses"), 20000, 9,
                                    "2026-06-30 00:00:00").collect()
    assert sorted(r["customer_id"] for r in customers) == list(range(1, 20001))
    shares = Counter(r["membership"] for r in customers)
    for label, want in [("Regular", 0.70), ("Prime", 0.25), ("Premium", 0.05)]:
        assert abs(shares[label] / 20000 - want) < 0.02
    assert all(18 <= r["age"] <= 70 and len(r["pincode"]) == 6 for r in customers)
    sellers = jobs.derived_sellers(spark, ROOT).collect()
    assert all(3.5 <= float(r["seller_rating"]) <= 5.0 for r in sellers)
    assert len({r["seller_id"] for r in sellers}) == len(sellers)

"""Stock reservation equals serving the orders one by one in plain Python."""

import random
from datetime import datetime, timedelta

import pytest

from marketflow.jobs import first_received_orders, reserved_orders
from marketflow.operators.reservation import reserve_stock
from marketflow.tables import read_table

from .conftest import table_dir

ORDER_DDL = ("order_id int, seller_product_id int, warehouse_inventory_id int, quantity int, status string, "
             "kafka_timestamp timestamp_ntz, kafka_partition int, kafka_offset bigint")
STOCK_DDL = "warehouse_inventory_id bigint, seller_product_id bigint, stock_quantity int"


def one_by_one(orders, stock):
    left = {r.warehouse_inventory_id: r.stock_quantity for r in stock}
    of_listing = {}
    for r in stock:
        of_listing.setdefault(r.seller_product_id, []).append(r.warehouse_inventory_id)
    served = []
    for o in sorted(orders, key=lambda r: (r.kafka_timestamp, r.kafka_partition, r.kafka_offset)):
        if o.status == "CANCELLED":
            continue
        able = [i for i in of_listing.get(o.seller_product_id, []) if left[i] >= o.quantity]
        source = None
        if able:
            named = o.warehouse_inventory_id
            source = named if named in able else min(able, key=lambda i: (-left[i], i))
            left[source] -= o.quantity
        served.append((o.order_id, o.seller_product_id, o.quantity, o.warehouse_inventory_id, source))
    return sorted(served), left


def test_scarce_stock_and_a_popular_listing(spark):
    draw = random.Random(5)
    start = datetime(2026, 1, 1)
    # Half of the orders want listing 1, many arrive in the same second.
    orders = spark.createDataFrame(
        [(i, listing := draw.choice([1, 1, 1, 2, 3, 4, 9]), draw.choice([listing * 10, listing * 10 + 1, 77]),
          draw.choice([1, 2, 3, 8, 40]), draw.choice(["PLACED", "CANCELLED", None]),
          start + timedelta(seconds=draw.randrange(40000) // 7 * 7), draw.randrange(3), i) for i in range(3000)], ORDER_DDL)
    stock = spark.createDataFrame(
        [(10, 1, 300), (11, 1, 300), (12, 1, 45), (20, 2, 0), (21, 2, 7), (30, 3, 100000), (40, 4, 39), (41, 4, 39),
         (50, None, 5)], STOCK_DDL)
    served, left = reserve_stock(orders, stock)
    want, want_left = one_by_one(orders.collect(), stock.collect())
    assert sorted(map(tuple, served.collect())) == want
    assert {r.warehouse_inventory_id: r.units_left for r in left.collect()} == want_left


def test_no_orders_or_no_stock(spark):
    stock = spark.createDataFrame([(10, 1, 3)], STOCK_DDL)
    served, left = reserve_stock(spark.createDataFrame([], ORDER_DDL), stock)
    assert served.count() == 0 and left.first().units_left == 3
    order = spark.createDataFrame([(1, 1, 10, 2, None, datetime(2026, 1, 1), 0, 0)], ORDER_DDL)
    served, left = reserve_stock(order, stock.limit(0))
    assert served.first().reserved_from is None and left.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_orders(spark, folder):
    root = table_dir(folder)
    got = reserved_orders(spark, root)
    want, _ = one_by_one(first_received_orders(spark, root).collect(),
                         read_table(spark, root, "warehouse_inventory").collect())
    assert sorted(map(tuple, got.collect())) == want

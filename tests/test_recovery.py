"""Rejected events: what can be repaired, and landing it once."""

from datetime import datetime

from pyspark.sql import functions as F

from marketflow.operators.enrich import Enricher
from marketflow.operators.repair import repair_events
from marketflow.operators.rules import classify, split_valid
from marketflow.plans.recovery import recover_batch
from marketflow.sinks.landing import Landing
from marketflow.tables import read_dimensions

from .conftest import table_dir

NOON = datetime(2026, 1, 1, 12)
GOOD = {"order_id": 1, "customer_id": 1, "seller_product_id": 5, "warehouse_inventory_id": 50, "quantity": 4,
        "selling_price": 2.5, "amount": 10.0, "status": "PLACED", "payment_status": "PAID", "timestamp": NOON}
DDL = ("order_id int, customer_id int, seller_product_id int, warehouse_inventory_id int, quantity int, "
       "selling_price double, amount double, status string, payment_status string, timestamp timestamp")
# Listing 5 has one stock row, listing 6 has two.
STOCK = [(50, 5), (60, 6), (61, 6)]


def rejected(spark, changes):
    rows = [tuple({**GOOD, **c, "order_id": i}.values()) for i, c in enumerate(changes)]
    return split_valid(classify(spark.createDataFrame(rows, DDL)))[1]


def test_repairs(spark):
    nan, inf = float("nan"), float("inf")
    cases = [
        ({"seller_product_id": -1}, {"seller_product_id": 5}),
        ({"seller_product_id": None, "warehouse_inventory_id": -1}, None),
        ({"warehouse_inventory_id": 0}, {"warehouse_inventory_id": 50}),
        ({"warehouse_inventory_id": 0, "seller_product_id": 6}, None),
        ({"quantity": -2}, {"quantity": 4}),
        ({"quantity": -2, "amount": 11.0}, None),
        ({"quantity": None, "amount": 1e300}, None),
        ({"selling_price": None}, {"selling_price": 2.5}),
        ({"amount": -500.0}, {"amount": 10.0}),
        ({"amount": -500.0, "selling_price": nan}, None),
        ({"amount": None, "selling_price": inf}, None),
        ({"amount": None, "quantity": 0}, None),
        ({"status": " shipped "}, {"status": "SHIPPED"}),
        ({"payment_status": "Paid"}, {"payment_status": "PAID"}),
        ({"status": "cancelled"}, {"status": "CANCELLED"}),
        ({"status": "LOST"}, None),
    ]
    stock = spark.createDataFrame(STOCK, "warehouse_inventory_id bigint, seller_product_id bigint")
    got = {r.order_id: r for r in repair_events(rejected(spark, [c for c, _ in cases]), stock).collect()}
    assert len(got) == len(cases)
    for i, (change, fixed) in enumerate(cases):
        want = {**GOOD, **change, **(fixed or {}), "order_id": i}
        assert repr({k: got[i][k] for k in want}) == repr(want)
        assert got[i].received.status == {**GOOD, **change}["status"]
        # A cancelled order that is paid breaks another rule once its status is readable.
        assert (got[i].remaining_reason is None) == (fixed is not None and fixed.get("status") != "CANCELLED")


def test_second_run_recovers_nothing_twice(spark, tmp_path):
    dims = read_dimensions(spark, table_dir("sf0.001"))
    invalid = rejected(spark, [{"quantity": -2}, {"status": "LOST"}, {"amount": None}, {"amount": None}]) \
        .withColumn("kafka_timestamp", F.lit(NOON))
    landing = Landing(spark, str(tmp_path))
    for _ in range(2):
        recover_batch(invalid, 7, dims["warehouse_inventory"], Enricher(dims), landing)
        assert sorted(r.order_id for r in landing.read("silver").collect()) == [0, 2, 3]
        assert [(r.order_id, r.batch_id, r.rejection_reason) for r in landing.read("dead_letter").collect()] \
            == [(1, 7, "INVALID_STATUS")]

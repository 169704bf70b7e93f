"""Decoding and rule cases, one changed field at a time from a clean event.

All records here are made up for the test."""

import json

import pytest

from marketflow.operators.rules import classify, strict_classify
from marketflow.sources.events import decode_events, encode_events

CLEAN = {"order_id": 10001, "customer_id": 1, "seller_product_id": 1, "warehouse_inventory_id": 1,
         "quantity": 2, "selling_price": 100.0, "amount": 200.0, "status": "DELIVERED",
         "payment_status": "PAID", "timestamp": "2025-03-01T10:00:00"}


def event(**change):
    e = dict(CLEAN)
    e.update(change)
    return json.dumps(e)


CASES = [
    ("clean", event(), None),
    ("null order id", event(order_id=None), "INVALID_ORDER_ID"),
    ("order id minus one", event(order_id=10000), None),
    ("customer -1", event(customer_id=-1), "INVALID_CUSTOMER_ID"),
    ("listing -1", event(seller_product_id=-1), "INVALID_SELLER_PRODUCT_ID"),
    ("stock -1", event(warehouse_inventory_id=-1), "INVALID_WAREHOUSE_ID"),
    ("quantity -2", event(quantity=-2), "INVALID_QUANTITY"),
    ("price -100", event(selling_price=-100.0), "INVALID_SELLING_PRICE"),
    ("amount -500", event(amount=-500.0), "INVALID_AMOUNT"),
    ("future time", event(timestamp="2035-01-01T10:00:00"), None),
    ("cancelled and paid", event(status="CANCELLED", payment_status="PAID"),
     "INVALID_STATUS_PAYMENT_COMBINATION"),
    ("placed and refunded", event(status="PLACED", payment_status="REFUNDED"),
     "INVALID_STATUS_PAYMENT_COMBINATION"),
    ("malformed", '{"order_id": 5, "customer_id"', "INVALID_ORDER_ID"),
    ("empty", "", "INVALID_ORDER_ID"),
    ("null value", None, "INVALID_ORDER_ID"),
    ("array", "[" + event() + "]", "INVALID_ORDER_ID"),
    ("quoted id", event(order_id="7"), "INVALID_ORDER_ID"),
    ("fractional id", event().replace('"order_id": 10001', '"order_id": 1.5'), "INVALID_ORDER_ID"),
    ("id beyond 32 bits", event(order_id=3000000000), "INVALID_ORDER_ID"),
    ("zero id", event(order_id=0), None),
    ("negative id", event(order_id=-5), None),
    ("extra field", event(coupon="X1"), None),
    ("quantity zero", event(quantity=0), "INVALID_QUANTITY"),
    ("customer zero and quantity zero", event(customer_id=0, quantity=0), "INVALID_CUSTOMER_ID"),
    ("time missing", json.dumps({k: v for k, v in CLEAN.items() if k != "timestamp"}),
     "INVALID_TIMESTAMP"),
    ("time x", event(timestamp="x"), "INVALID_TIMESTAMP"),
    ("time with space", event(timestamp="2025-03-01 10:00:00.5"), None),
    ("impossible date", event(timestamp="2025-02-30T10:00:00"), "INVALID_TIMESTAMP"),
    ("lower-case status", event(status="placed"), "INVALID_STATUS"),
    ("padded status", event(status=" PLACED"), "INVALID_STATUS"),
    ("failed payment", event(payment_status="FAILED"), "INVALID_PAYMENT_STATUS"),
    ("null status", event(status=None), None),
    ("null payment", event(payment_status=None), None),
    ("nan amount", event().replace('"amount": 200.0', '"amount": NaN'), None),
    ("delivered refunded", event(payment_status="REFUNDED"), None),
    ("shipped pending", event(status="SHIPPED", payment_status="PENDING"), None),
    ("unknown customer", event(customer_id=999999), None),
]


@pytest.fixture(scope="module")
def classified(spark):
    records = spark.createDataFrame(
        [(0, i, CASES[i][1]) for i in range(len(CASES))],
        "kafka_partition int, kafka_offset bigint, value string")
    rows = classify(decode_events(records)).collect()
    return {r["kafka_offset"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_rule_case(classified, i):
    assert classified[i]["reason"] == CASES[i][2]


def test_undecodable_values_are_all_null(classified):
    for name in ("malformed", "empty", "null value", "array"):
        i = [c[0] for c in CASES].index(name)
        row = classified[i]
        assert all(row[f] is None for f in CLEAN)


def test_bad_field_nulls_only_itself(classified):
    i = [c[0] for c in CASES].index("quoted id")
    assert classified[i]["order_id"] is None and classified[i]["customer_id"] == 1


def test_encode_then_decode_gives_the_fields_back(spark):
    records = spark.createDataFrame(
        [(0, i, CASES[i][1]) for i in range(len(CASES))],
        "kafka_partition int, kafka_offset bigint, value string")
    decoded = decode_events(records)
    again = decode_events(encode_events(decoded))
    a = sorted(map(tuple, decoded.collect()), key=repr)
    b = sorted(map(tuple, again.collect()), key=repr)
    assert repr(a) == repr(b)
    sample = encode_events(decoded).where("kafka_offset = 1").first()["value"]
    assert '"order_id":null' in sample


def test_strict_rules(spark):
    from pyspark.sql import functions as F
    rows = [(0, 0, event(), "2025-03-01 10:00:01"),
            (0, 1, event(status=None), "2025-03-01 10:00:01"),
            (0, 2, event(payment_status=None), "2025-03-01 10:00:01"),
            (0, 3, event().replace('"amount": 200.0', '"amount": NaN'), "2025-03-01 10:00:01"),
            (0, 4, event(timestamp="2035-01-01T10:00:00"), "2025-03-01 10:00:01"),
            (0, 5, event(amount=250.0), "2025-03-01 10:00:01"),
            (0, 6, event(customer_id=77), "2025-03-01 10:00:01"),
            (0, 7, event(seller_product_id=77), "2025-03-01 10:00:01"),
            (0, 8, event(warehouse_inventory_id=2), "2025-03-01 10:00:01"),
            (0, 9, event(quantity=-1), "2025-03-01 10:00:01")]
    records = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, value string, t string") \
        .withColumn("kafka_timestamp", F.col("t").cast("timestamp_ntz")).drop("t")
    decoded = decode_events(records, ["kafka_partition", "kafka_offset", "kafka_timestamp"])
    customers = spark.createDataFrame([(1,), (1,)], "customer_id bigint")
    listings = spark.createDataFrame([(1,)], "seller_product_id bigint")
    stock = spark.createDataFrame([(1, 1), (2, 5)], "warehouse_inventory_id bigint, seller_product_id bigint")
    out = strict_classify(classify(decoded), customers, listings, stock)
    got = {r["kafka_offset"]: r["reason"] for r in out.collect()}
    assert got == {0: None, 1: "MISSING_STATUS", 2: "MISSING_PAYMENT_STATUS", 3: "NON_FINITE_MONEY",
                   4: "FUTURE_TIMESTAMP", 5: "AMOUNT_MISMATCH", 6: "UNKNOWN_CUSTOMER",
                   7: "UNKNOWN_LISTING", 8: "UNKNOWN_STOCK", 9: "INVALID_QUANTITY"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_round_trip_over_whole_topic(spark, folder):
    from pyspark.sql import functions as F
    from marketflow.tables import read_records
    from .conftest import table_dir
    decoded = decode_events(read_records(spark, table_dir(folder)))
    again = decode_events(encode_events(decoded))
    fields = [c for c in decoded.columns]
    diff = decoded.select(*fields).exceptAll(again.select(*fields))
    assert diff.count() == 0
    assert again.count() == decoded.count()

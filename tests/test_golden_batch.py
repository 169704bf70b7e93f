"""A seven-event batch with hand-computed marts: rule priority, unmatched
keys, two sellers sharing a name and rating, and both meanings of
unique_products. All rows are made up for the test."""

import json
from datetime import date

import pytest

from marketflow.plans.pipeline import OrderPipeline
from marketflow.tables import TABLES, conform

FIELDS = ["order_id", "customer_id", "seller_product_id", "warehouse_inventory_id", "quantity",
          "selling_price", "amount", "status", "payment_status", "timestamp"]
EVENTS = [
    (1, 1, 1, 1, 2, 100.0, 200.0, "DELIVERED", "PAID", "2025-03-01T10:00:00"),
    (2, 2, 2, 2, 1, 110.0, 110.0, "CANCELLED", "REFUNDED", "2025-03-01T11:00:00"),
    (3, 1, 3, 3, 3, 20.0, 60.0, "PLACED", "PENDING", "2025-03-03T09:00:00"),
    (4, 99, 99, 99, 1, 30.0, 30.0, "SHIPPED", "PAID", "2025-03-03T12:00:00"),
    (None, 1, 1, 1, -2, 100.0, 200.0, "PLACED", "PAID", "2025-03-03T13:00:00"),
    (6, 1, 1, 1, -2, 100.0, 200.0, "PLACED", "PAID", "2025-03-03T14:00:00"),
    (7, 2, 2, 2, 0, 110.0, 110.0, "CANCELLED", "PAID", "2025-03-03T15:00:00"),
]


def _table(spark, name, ddl, rows):
    return conform(spark.createDataFrame(rows, ddl), TABLES[name])


@pytest.fixture(scope="module")
def pipeline(spark):
    records = spark.createDataFrame(
        [(0, i, json.dumps(dict(zip(FIELDS, e)))) for i, e in enumerate(EVENTS)],
        "kafka_partition int, kafka_offset bigint, value string") \
        .selectExpr("*", "timestamp_ntz'2025-03-04 00:00:00' AS kafka_timestamp")
    dims = {
        "customers": _table(spark, "customers",
                            "customer_id bigint, first_name string, last_name string, city string, state string, membership string",
                            [(1, "Asha", "Rao", "Pune", "Maharashtra", "Prime"),
                             (2, "Dev", "Nair", "Kochi", "Kerala", "Regular")]),
        "sellers": _table(spark, "sellers", "seller_id bigint, seller_name string, seller_rating string",
                          [(1, "Alpha Shop", "4.5"), (2, "Alpha Shop", "4.5")]),
        "brands": _table(spark, "brands", "brand_id bigint, brand_name string", [(1, "Acme"), (2, "Bolt")]),
        "categories": _table(spark, "categories", "category_id bigint, category_name string, department string",
                             [(1, "Audio", "Electronics"), (2, "Maps", "Books")]),
        "products": _table(spark, "products",
                           "product_id bigint, sku string, product_name string, brand_id bigint, category_id bigint, weight_kg string",
                           [(1, "SKU000001", "Acme Speaker", 1, 1, "1.5"), (2, "SKU000002", "Bolt Atlas", 2, 2, "0.4")]),
        "seller_products": _table(spark, "seller_products",
                                  "seller_product_id bigint, seller_id bigint, product_id bigint",
                                  [(1, 1, 1), (2, 2, 1), (3, 1, 2)]),
        "warehouses": _table(spark, "warehouses", "warehouse_id bigint, warehouse_name string, city string, state string",
                             [(1, "West Depot", "Pune", "Maharashtra"), (2, "South Depot", "Kochi", "Kerala")]),
        "warehouse_inventory": _table(spark, "warehouse_inventory",
                                      "warehouse_inventory_id bigint, warehouse_id bigint",
                                      [(1, 1), (2, 2), (3, 1)]),
    }
    return OrderPipeline(spark, "unused", records=records, dims=dims)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_split(pipeline):
    assert pipeline.decoded.count() == 7
    assert pipeline.enriched.count() == 4
    assert pipeline.invalid.count() == 3


def test_sales(pipeline):
    assert rows(pipeline.mart("sales")) == sorted([
        (date(2025, 3, 1), 2, 310.0, 3, 155.0, 1.5, 2, 1, 1, 1, 50.0, 50.0),
        (date(2025, 3, 3), 2, 90.0, 4, 45.0, 2.0, 2, 1, 0, 1, 0.0, 50.0)], key=repr)


def test_category(pipeline):
    assert rows(pipeline.mart("category")) == sorted([
        ("Audio", "Electronics", 2, 3, 310.0, 155.0, 105.0, 2, 2, 77.5),
        ("Maps", "Books", 1, 3, 60.0, 60.0, 20.0, 1, 1, 15.0),
        (None, None, 1, 1, 30.0, 30.0, 30.0, 1, 1, 7.5)], key=repr)


def test_product(pipeline):
    assert rows(pipeline.mart("product")) == sorted([
        (1, "Acme Speaker", "SKU000001", "Acme", "Audio", "Electronics", 1, 2, 200.0, 100.0, 1, 50.0),
        (2, "Acme Speaker", "SKU000001", "Acme", "Audio", "Electronics", 1, 1, 110.0, 110.0, 1, 27.5),
        (3, "Bolt Atlas", "SKU000002", "Bolt", "Maps", "Books", 1, 3, 60.0, 20.0, 1, 15.0),
        (99, None, None, None, None, None, 1, 1, 30.0, 30.0, 1, 7.5)], key=repr)


def test_seller_names_merge(pipeline):
    assert rows(pipeline.mart("seller")) == sorted([
        ("Alpha Shop", 4.5, 3, 6, 370.0, 123.33, 76.67, 2, 3, 33.33, 92.5),
        (None, None, 1, 1, 30.0, 30.0, 30.0, 1, 1, 0.0, 7.5)], key=repr)


def test_customer(pipeline):
    assert rows(pipeline.mart("customer")) == sorted([
        (1, "Asha", "Rao", "Pune", "Maharashtra", "Prime", 2, 5, 260.0, 130.0, 2.5,
         date(2025, 3, 1), date(2025, 3, 3), 3, 65.0),
        (2, "Dev", "Nair", "Kochi", "Kerala", "Regular", 1, 1, 110.0, 110.0, 1.0,
         date(2025, 3, 1), date(2025, 3, 1), 1, 27.5),
        (99, None, None, None, None, None, 1, 1, 30.0, 30.0, 1.0,
         date(2025, 3, 3), date(2025, 3, 3), 1, 7.5)], key=repr)


def test_warehouse(pipeline):
    assert rows(pipeline.mart("warehouse")) == sorted([
        ("West Depot", "Pune", "Maharashtra", 2, 5, 260.0, 1, 2, 130.0, 2.5, 65.0),
        ("South Depot", "Kochi", "Kerala", 1, 1, 110.0, 1, 1, 110.0, 1.0, 27.5),
        (None, None, None, 1, 1, 30.0, 1, 1, 30.0, 1.0, 7.5)], key=repr)


def test_brand(pipeline):
    assert rows(pipeline.mart("brand")) == sorted([
        ("Acme", 2, 3, 310.0, 155.0, 105.0, 2, 2, 77.5),
        ("Bolt", 1, 3, 60.0, 60.0, 20.0, 1, 1, 15.0),
        (None, 1, 1, 30.0, 30.0, 30.0, 1, 1, 7.5)], key=repr)


def test_data_quality(pipeline):
    assert rows(pipeline.mart("data_quality")) == [
        (7, 4, 3, 57.14, 42.86, "INVALID_QUANTITY: 2, INVALID_ORDER_ID: 1")]


def test_marts_sorted_by_revenue(pipeline):
    for name in ("category", "product", "seller", "customer", "warehouse", "brand"):
        revenue = [r["total_revenue"] for r in pipeline.mart(name).collect()]
        assert revenue == sorted(revenue, reverse=True)


def test_empty_batch(spark, pipeline):
    empty = OrderPipeline(spark, "unused", records=pipeline.records.limit(0), dims=pipeline.dims)
    assert empty.mart("sales").count() == 0
    assert rows(empty.mart("data_quality")) == [(0, 0, 0, 0.0, 0.0, "No validation errors")]

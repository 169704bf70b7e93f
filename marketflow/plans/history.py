"""Batch jobs over the order history: fill tax and totals, and turn stored
orders into order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.orders import order_item_tax, order_totals


def fill_order_totals(order_history: DataFrame, order_items: DataFrame, seller_products: DataFrame,
                      products: DataFrame, categories: DataFrame, target_root: str) -> DataFrame:
    """Write filled ``order_items`` and ``orders`` under ``target_root`` and
    return the orders table as written."""
    spark: SparkSession = order_history.sparkSession
    root = target_root.rstrip("/")
    items = order_item_tax(order_items, seller_products, products, categories)
    items.write.mode("overwrite").parquet(f"{root}/order_items")
    written_items = spark.read.parquet(f"{root}/order_items")
    orders = order_totals(order_history, written_items)
    orders.write.mode("overwrite").parquet(f"{root}/orders")
    return spark.read.parquet(f"{root}/orders")


def history_events(order_history: DataFrame, order_items: DataFrame) -> DataFrame:
    """One order event per stored order line whose order is known.

    Equal history rows count once. An id beyond 32 bits becomes null, as in
    events decoded from the topic.
    """
    orders = order_history.distinct().select("order_id", "customer_id", "order_date", "status", "payment_status")
    price = F.col("unit_price").cast("double")
    ids = ["order_id", "customer_id", "seller_product_id", "warehouse_inventory_id"]
    return order_items.select("order_id", "seller_product_id", "warehouse_inventory_id", "quantity", "unit_price") \
        .join(orders, "order_id").select(
            *[F.col(c).try_cast("int").alias(c) for c in ids], "quantity", price.alias("selling_price"),
            (F.col("quantity") * F.col("unit_price")).cast("double").alias("amount"), "status", "payment_status",
            F.col("order_date").cast("timestamp").alias("timestamp"))

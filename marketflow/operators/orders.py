"""Order history: line tax, order totals, and de-duplication of order events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.draws import portable_bucket
from .enrich import left_lookup

MONEY = "decimal(12,2)"


def order_item_tax(order_items: DataFrame, seller_products: DataFrame, products: DataFrame,
                   categories: DataFrame) -> DataFrame:
    """Fill each line's tax rate, subtotal, tax and total from its category."""
    lines = order_items.select("order_item_id", "order_id", "seller_product_id",
                               "warehouse_inventory_id", "quantity", "unit_price")
    rate = seller_products.select("seller_product_id", "product_id")
    rate = left_lookup(rate, products.select("product_id", "category_id"), ["product_id"])
    rate = left_lookup(rate, categories.select("category_id", "gst_percentage"), ["category_id"])
    lines = left_lookup(lines, rate.select("seller_product_id", "gst_percentage"),
                        ["seller_product_id"])
    subtotal = (F.col("quantity") * F.col("unit_price")).cast(MONEY)
    tax = F.round(F.col("subtotal_before_tax") * F.col("gst_percentage") / F.lit(100), 2).cast(MONEY)
    return (lines.withColumn("subtotal_before_tax", subtotal)
            .withColumn("tax_amount", tax)
            .withColumn("subtotal_after_tax",
                        (F.col("subtotal_before_tax") + F.col("tax_amount")).cast(MONEY))
            .select("order_item_id", "order_id", "seller_product_id", "warehouse_inventory_id",
                    "quantity", "unit_price", "gst_percentage", "tax_amount",
                    "subtotal_before_tax", "subtotal_after_tax"))


def order_totals(order_history: DataFrame, taxed_items: DataFrame) -> DataFrame:
    """One row per distinct order with totals summed from its taxed lines.

    Lines are summed per order first (partial aggregation), then joined to
    the de-duplicated orders; an order without lines gets zeros.
    """
    sums = taxed_items.groupBy("order_id").agg(
        F.sum("subtotal_before_tax").alias("_before"), F.sum("tax_amount").alias("_tax"),
        F.sum("subtotal_after_tax").alias("_after"))
    orders = order_history.select("order_id", "customer_id", "order_date", "status",
                                  "payment_status").distinct()
    zero = F.lit(0).cast(MONEY)
    return (orders.join(sums, "order_id", "left")
            .select("order_id", "customer_id", "order_date", "status", "payment_status",
                    F.coalesce(F.col("_before").cast(MONEY), zero).alias("total_before_tax"),
                    F.coalesce(F.col("_tax").cast(MONEY), zero).alias("tax_amount"),
                    F.coalesce(F.col("_after").cast(MONEY), zero).alias("total_amount")))


def first_received(valid: DataFrame) -> DataFrame:
    """Keep, per order id, the event received first (by record time, then
    partition, then offset).

    ``min`` over a struct ordered (time, partition, offset, payload) is an
    ordinary aggregate with map-side combining, so an order id repeated in a
    large share of the rows is reduced before the shuffle, unlike a window.
    """
    payload = [c for c in valid.columns if c not in ("order_id", "kafka_timestamp",
                                                     "kafka_partition", "kafka_offset")]
    best = F.min(F.struct("kafka_timestamp", "kafka_partition", "kafka_offset", *payload))
    picked = valid.groupBy("order_id").agg(best.alias("_first"))
    return picked.select(
        F.col("_first.kafka_partition").alias("kafka_partition"),
        F.col("_first.kafka_offset").alias("kafka_offset"),
        F.col("_first.kafka_timestamp").alias("kafka_timestamp"),
        "order_id", *[F.col(f"_first.{c}").alias(c) for c in payload])


# The producer's eleven faults, by number: what each one changes.
FAULT_COUNT = 11


def inject_faults(valid: DataFrame, seed: int = 42, rate_modulus: int = 55) -> DataFrame:
    """Corrupt some valid events with one producer fault each.

    The fault is a portable draw on the order id: ``m`` = md5 draw modulo
    ``rate_modulus``; faults 0..10 apply when ``m`` < 11 (one in five events
    for the default modulus), otherwise the row is unchanged.
    """
    m = portable_bucket(seed, "fault", F.col("order_id"), rate_modulus)
    fault = F.when(m < FAULT_COUNT, m.cast("int"))
    df = valid.withColumn("fault", fault)
    f = F.col("fault")

    def on(k: int, bad, col: str):
        return F.when(f == k, bad).otherwise(F.col(col))

    return df.select(
        "kafka_partition", "kafka_offset", "fault",
        F.when(f == 0, F.lit(None).cast("int")).when(f == 1, F.col("order_id") - 1)
        .otherwise(F.col("order_id")).alias("order_id"),
        on(2, F.lit(-1), "customer_id").alias("customer_id"),
        on(3, F.lit(-1), "seller_product_id").alias("seller_product_id"),
        on(4, F.lit(-1), "warehouse_inventory_id").alias("warehouse_inventory_id"),
        on(5, F.lit(-2), "quantity").alias("quantity"),
        on(6, F.lit(-100.0), "selling_price").alias("selling_price"),
        on(7, F.lit(-500.0), "amount").alias("amount"),
        F.when(f == 9, F.lit("CANCELLED")).when(f == 10, F.lit("PLACED"))
        .otherwise(F.col("status")).alias("status"),
        F.when(f == 9, F.lit("PAID")).when(f == 10, F.lit("REFUNDED"))
        .otherwise(F.col("payment_status")).alias("payment_status"),
        on(8, F.lit("2035-01-01 10:00:00").cast("timestamp"), "timestamp").alias("timestamp"))

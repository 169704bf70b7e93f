"""Lookups through the listing and stock tables: tax rates, collected offers
and stock per listing, and a reproducible fulfilment pick."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.draws import draw_hash
from .enrich import fits_broadcast, left_lookup, left_lookups


def listing_tax_rate(warehouse_inventory: DataFrame, seller_products: DataFrame,
                     products: DataFrame, categories: DataFrame) -> DataFrame:
    """Stock row -> listing -> product -> category -> tax rate, by left matches."""
    out = warehouse_inventory.select("warehouse_inventory_id", "seller_product_id")
    out = left_lookup(out, seller_products.select("seller_product_id", "product_id"),
                      ["seller_product_id"])
    out = left_lookup(out, products.select("product_id", "category_id"), ["product_id"])
    out = left_lookup(out, categories.select("category_id", "gst_percentage"), ["category_id"])
    return out


def offers_by_product(seller_products: DataFrame) -> DataFrame:
    """Each product's listings collected into one sorted array."""
    item = F.struct("seller_product_id", "seller_id", "selling_price")
    return (seller_products.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.sort_array(F.collect_list(item)).alias("listings"),
                 F.count(F.lit(1)).alias("listing_count"),
                 F.min("selling_price").alias("min_price")))


def stock_rows_by_listing(warehouse_inventory: DataFrame) -> DataFrame:
    """Each listing's stock rows collected into one array, with total stock."""
    item = F.struct("warehouse_inventory_id", "warehouse_id", "stock_quantity")
    return (warehouse_inventory.where(F.col("seller_product_id").isNotNull())
            .groupBy("seller_product_id")
            .agg(F.sort_array(F.collect_list(item)).alias("stock"),
                 F.count(F.lit(1)).alias("stock_rows"),
                 F.sum("stock_quantity").cast("long").alias("total_stock")))


def fulfilment_pick(events: DataFrame, warehouse_inventory: DataFrame, seed: int) -> DataFrame:
    """Pick one stock row of each event's listing uniformly at random.

    Stock rows are numbered 0..k-1 within their listing (a listing holds at
    most one row per warehouse). The event draws ``hash(seed, partition,
    offset) mod k`` and joins on (listing, number): two equi-joins against
    listing-sized tables, no per-event arrays.
    """
    stock = (warehouse_inventory.where(F.col("seller_product_id").isNotNull()
                                       & F.col("warehouse_inventory_id").isNotNull())
             .select(F.col("seller_product_id").cast("long").alias("seller_product_id"),
                     F.col("warehouse_inventory_id").cast("long").alias("picked_inventory_id"),
                     F.col("warehouse_id").cast("long").alias("warehouse_id")))
    numbered = stock.withColumn("_slot", F.row_number().over(
        Window.partitionBy("seller_product_id").orderBy("picked_inventory_id", "warehouse_id")) - 1)
    sizes = stock.groupBy("seller_product_id").agg(F.count(F.lit(1)).alias("_k"))
    ev = events.select("kafka_partition", "kafka_offset", "order_id", "seller_product_id")
    fits = fits_broadcast([sizes, numbered])
    ev = left_lookups(ev, [(sizes, ["seller_product_id"])], fits[:1])
    ev = ev.withColumn("_slot", F.pmod(draw_hash(seed, "fulfilment", "kafka_partition",
                                                 "kafka_offset"), F.col("_k")).cast("int"))
    out = left_lookups(ev, [(numbered, ["seller_product_id", "_slot"])], fits[1:])
    return out.select("kafka_partition", "kafka_offset", "order_id", "seller_product_id",
                      "picked_inventory_id", "warehouse_id")

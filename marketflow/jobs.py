"""Named jobs over a folder of marketplace tables.

Each function takes a session and the folder holding the Parquet tables
(``<root>/<table>.parquet``) and returns a DataFrame. Jobs that write
(sinks, loads, streams) put their outputs in a fresh location under the
cluster's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F, SparkSession

from .operators import synth
from .operators.checks import apply_defaults, check_all
from .operators.enrich import enrichment_misses as _enrichment_misses
from .operators import insights
from .operators.lookups import (fulfilment_pick, listing_tax_rate, offers_by_product,
    stock_rows_by_listing)
from .operators.marts import MARTS, PUBLISHED
from .operators.orders import first_received, inject_faults, order_item_tax
from .operators.quality import batch_metrics, error_summary
from .operators.reservation import reserve_stock
from .operators.rules import classify, split_valid, strict_classify as _strict_classify
from .operators.synth import (assign_partners, gen_customers, gen_events, gen_orders,
    gen_products, gen_sellers, gen_warehouses, listing_price, stock_allocation, surrogate_keys)
from .plans.batch import process_batch, process_events
from .plans.history import fill_order_totals, history_events
from .plans.load import load_all, load_report, quarantine_load, scan_summary
from .plans.pipeline import OrderPipeline
from .plans.recovery import recover_batch
from .session import fresh_location
from .sinks.landing import bronze_rows, dead_letter_rows, Landing, silver_rows
from .sources.events import decode_events, encode_events
from .sources.files import read_csv_typed, with_line_numbers, write_csv
from .streaming.dedup import emit_unique_orders
from .streaming.job import OrderStreamJob
from .streaming.sources import record_files, topic_dump_glob
from .tables import LOAD_ORDER, read_dimensions, read_records, read_table, table_path, TABLES


# Decoding and validation --------------------------------------------------

def decoded_events(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).decoded


def encoded_events(spark: SparkSession, root: str) -> DataFrame:
    return encode_events(OrderPipeline(spark, root).decoded)


def classified_events(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).classified


def valid_events(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).valid


def rejected_events(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).invalid


def strictly_classified_events(spark: SparkSession, root: str) -> DataFrame:
    p = OrderPipeline(spark, root)
    decoded = decode_events(p.records, ["kafka_partition", "kafka_offset", "kafka_timestamp"])
    strict = _strict_classify(classify(decoded), p.dims["customers"], p.dims["seller_products"],
                              p.dims["warehouse_inventory"])
    return strict.drop("kafka_timestamp")


# Enrichment and marts ----------------------------------------------------

def enriched_orders(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).enriched


def enrichment_misses(spark: SparkSession, root: str) -> DataFrame:
    p = OrderPipeline(spark, root)
    return _enrichment_misses(p.valid, p.dims)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).mart("sales")


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).mart("category")


def listing_sales(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).mart("product")


def seller_sales(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).mart("seller")


def customer_sales(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).mart("customer")


def warehouse_sales(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).mart("warehouse")


def brand_sales(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).mart("brand")


def department_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).mart("department")


def data_quality(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).mart("data_quality")


def rejection_ranking(spark: SparkSession, root: str) -> DataFrame:
    return error_summary(OrderPipeline(spark, root).classified)


# Distinct counts are HLL sketch estimates with 2^14 buckets: about 0.8%
# relative error on large sets, near-exact on small ones.
APPROX_LG_K = 14


def daily_sales_approx(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).mart("sales", approx_lg_k=APPROX_LG_K)


def category_sales_approx(spark: SparkSession, root: str) -> DataFrame:
    return OrderPipeline(spark, root).mart("category", approx_lg_k=APPROX_LG_K)


def pipeline_counters(spark: SparkSession, root: str) -> DataFrame:
    p = OrderPipeline(spark, root)
    return batch_metrics(p.classified, p.enriched, batch_id=0)


# Stored-table checks ------------------------------------------------------

def _stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in LOAD_ORDER}


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return check_all(_stored_tables(spark, root), "unique")


def null_count_report(spark: SparkSession, root: str) -> DataFrame:
    return check_all(_stored_tables(spark, root), "not_null")


def dangling_reference_report(spark: SparkSession, root: str) -> DataFrame:
    return check_all(_stored_tables(spark, root), "foreign_keys")


def overlong_text_report(spark: SparkSession, root: str) -> DataFrame:
    return check_all(_stored_tables(spark, root), "length")


def order_history_with_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Order history as an incoming file without the total columns, filled
    with their declared defaults."""
    incoming = spark.read.parquet(table_path(root, "order_history")).select(
        "order_id", "customer_id", "order_date", "status", "payment_status")
    return apply_defaults(incoming, "order_history")


# Lookups and order history ---------------------------------------------------

def stock_tax_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _stored_tables(spark, root)
    return listing_tax_rate(t["warehouse_inventory"], t["seller_products"], t["products"],
                            t["categories"])


def product_offers(spark: SparkSession, root: str) -> DataFrame:
    return offers_by_product(read_table(spark, root, "seller_products"))


def listing_stock(spark: SparkSession, root: str) -> DataFrame:
    return stock_rows_by_listing(read_table(spark, root, "warehouse_inventory"))


FULFILMENT_SEED = 42


def fulfilment_picks(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment_pick(OrderPipeline(spark, root).valid,
                           read_table(spark, root, "warehouse_inventory"), FULFILMENT_SEED)


def taxed_order_items(spark: SparkSession, root: str) -> DataFrame:
    t = _stored_tables(spark, root)
    return order_item_tax(t["order_items"], t["seller_products"], t["products"], t["categories"])


def first_received_orders(spark: SparkSession, root: str) -> DataFrame:
    records = read_records(spark, root)
    decoded = decode_events(records, ["kafka_partition", "kafka_offset", "kafka_timestamp"])
    valid = split_valid(classify(decoded))[0].drop("reason")
    return first_received(valid)


def faulted_events(spark: SparkSession, root: str) -> DataFrame:
    return inject_faults(OrderPipeline(spark, root).valid.drop("reason"), seed=42)


# Landing tables, published marts and the stream ---------------------------

def _landing(spark: SparkSession, purpose: str):
    return Landing(spark, fresh_location(spark, purpose))


def bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    """All decoded events landed as batch 0 of an empty bronze table, read back."""
    landing = _landing(spark, "bronze")
    decoded = OrderPipeline(spark, root).decoded
    if not decoded.isEmpty():
        landing.write_batch("bronze", bronze_rows(decoded), 0)
    return landing.read("bronze")


def silver_landing(spark: SparkSession, root: str) -> DataFrame:
    """Enriched valid events landed as batch 0 of an empty silver table, read back."""
    landing = _landing(spark, "silver")
    enriched = OrderPipeline(spark, root).enriched
    if not enriched.isEmpty():
        landing.write_batch("silver", silver_rows(enriched), 0)
    return landing.read("silver")


def dead_letter_landing(spark: SparkSession, root: str) -> DataFrame:
    """Rejected events landed as batch 0 with their reason, read back.

    Over a topic dump the arrival time of a record is its append time, so
    ``received_at`` is the record's ``kafka_timestamp``.
    """
    landing = _landing(spark, "dead-letter")
    decoded = decode_events(read_records(spark, root),
                            ["kafka_partition", "kafka_offset", "kafka_timestamp"])
    invalid = split_valid(classify(decoded))[1]
    if not invalid.isEmpty():
        landing.write_batch("dead_letter", dead_letter_rows(invalid, F.col("kafka_timestamp")), 0)
    return landing.read("dead_letter")


def _published_counts(landing, tables: list[str], name_column: str = "table_name") -> DataFrame:
    frames = [landing.read_mart(t).select(F.lit(t).alias(name_column),
                                          F.count(F.lit(1)).alias("row_count")) for t in tables]
    return reduce(DataFrame.unionByName, frames)


def _mart_tables() -> list[str]:
    return [MARTS[n].table for n in PUBLISHED] + ["analytics_data_quality"]


def republished_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts of an early slice of the topic, then overwrite them
    with the marts of the whole topic; report rows per table after that."""
    landing = _landing(spark, "marts")
    p = OrderPipeline(spark, root)
    for batch_id, records in enumerate([p.records.where(F.col("kafka_offset") < 1000), p.records]):
        process_batch(records, batch_id, p.enricher, landing, stage="table")
    return _published_counts(landing, _mart_tables())


def history_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build all eight marts over the whole topic, publish each, and report
    the rows written per published table.

    The whole topic is processed as batch 0: the raw records are decoded
    once into a staged table in the shared folder, bronze, dead letters and
    silver are landed from it, and the marts read silver back.
    """
    landing = _landing(spark, "history")
    p = OrderPipeline(spark, root)
    process_batch(p.records, 0, p.enricher, landing, marts="batch", stage="table")
    return _published_counts(landing, _mart_tables(), "mart_name") \
        .withColumnRenamed("row_count", "rows_written").select("mart_name", F.col("rows_written").cast("long"))


def replayed_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the whole topic as batch 0 twice; the replay must change nothing."""
    landing = _landing(spark, "replay")
    p = OrderPipeline(spark, root)
    for _ in range(2):
        process_batch(p.records, 0, p.enricher, landing, marts="none")
    frames = [landing.read(t).select(F.lit(t).alias("table_name"),
                                     F.count(F.lit(1)).alias("row_count"))
              for t in ["bronze", "silver", "dead_letter"]]
    return reduce(DataFrame.unionByName, frames)


def _stream_run(spark: SparkSession, root: str, marts: str, max_files_per_trigger=None):
    out = fresh_location(spark, "order-stream")
    job = OrderStreamJob(spark, read_dimensions(spark, root), out, f"{out}/_checkpoint", marts=marts)
    job.run_available(record_files(spark, topic_dump_glob(root), max_files_per_trigger))
    return job


def streamed_silver(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming order job over the topic dump; return silver."""
    job = _stream_run(spark, root, "batch")
    return job.landing.read("silver").drop("batch_id")


def streamed_latest_marts(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming order job; report rows per published mart after the
    last micro-batch (each mart describes that batch alone)."""
    job = _stream_run(spark, root, "batch")
    return _published_counts(job.landing, _mart_tables())


def streamed_records(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the topic dump through a streaming source into an
    exactly-once file sink, and read what was delivered."""
    out = fresh_location(spark, "records")
    query = (record_files(spark, topic_dump_glob(root)).writeStream.format("parquet")
             .option("path", f"{out}/data").option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data")


# Loads, exports and order history ----------------------------------------

def listings_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export listings as one sorted headered CSV and read it back with line
    numbers (1 = first line after the header)."""
    path = fresh_location(spark, "listings-csv")
    listings = read_table(spark, root, "seller_products")
    order = [F.col(c).asc_nulls_last() for c in ("product_id", "seller_id", "seller_product_id")]
    write_csv(listings, path, order_by=order, single_file=True)
    back = read_csv_typed(spark, path, TABLES["seller_products"])
    return with_line_numbers(back).select("line", *TABLES["seller_products"].names)


def master_data_load(spark: SparkSession, root: str, reset: bool = True) -> DataFrame:
    """Load the eleven stored tables parents first with every check; report
    rows loaded per table tried."""
    target = fresh_location(spark, "master-load")
    results = load_all(spark, _stored_tables(spark, root), target, reset=reset)
    return load_report(spark, results)


def order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Tax order lines, total them per order, write both tables; return orders."""
    t = _stored_tables(spark, root)
    return fill_order_totals(t["order_history"], t["order_items"], t["seller_products"],
                             t["products"], t["categories"], fresh_location(spark, "order-totals"))


def clean_rows_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every row of the stored tables that passes the checks; return the
    rows set aside, with reasons."""
    return quarantine_load(spark, _stored_tables(spark, root), fresh_location(spark, "clean-load"))


def backfilled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Run the stored order history through the order job; return silver."""
    landing = _landing(spark, "backfill")
    p = OrderPipeline(spark, root)
    events = history_events(read_table(spark, root, "order_history"), read_table(spark, root, "order_items"))
    process_events(events, 0, p.enricher, landing, stage="table")
    return landing.read("silver").drop("batch_id")


def recovered_events(spark: SparkSession, root: str) -> DataFrame:
    """Repair rejected events, land those that now pass in silver and keep the
    others as dead letters; return all with the reason that remains."""
    p = OrderPipeline(spark, root)
    decoded = decode_events(p.records, ["kafka_partition", "kafka_offset", "kafka_timestamp"])
    repaired = recover_batch(split_valid(classify(decoded))[1], 0, read_table(spark, root, "warehouse_inventory"),
                             p.enricher, _landing(spark, "recovery"))
    return repaired.drop("received", "kafka_timestamp")


def reserved_orders(spark: SparkSession, root: str) -> DataFrame:
    """Reserve stock for all orders as they arrived; write the reservations and
    the units left in every stock row, and return the reservations."""
    out = fresh_location(spark, "reserved")
    served, left = reserve_stock(first_received_orders(spark, root), read_table(spark, root, "warehouse_inventory"))
    left.write.parquet(f"{out}/stock_left")
    served.write.parquet(f"{out}/reservations")
    return spark.read.parquet(f"{out}/reservations")


# Reports over orders --------------------------------------------------------

def repeated_history_rows(spark: SparkSession, root: str) -> DataFrame:
    return insights.repeated_rows(read_table(spark, root, "order_history"))


def retention_by_month(spark: SparkSession, root: str) -> DataFrame:
    return insights.customer_retention(read_table(spark, root, "order_history"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return insights.bought_together(read_table(spark, root, "order_items"), read_table(spark, root, "seller_products"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return insights.recommended_products(*[read_table(spark, root, t)
                                           for t in ("order_history", "order_items", "seller_products")])


def depleted_stock(spark: SparkSession, root: str) -> DataFrame:
    return insights.stock_depletion(first_received_orders(spark, root), read_table(spark, root, "warehouse_inventory"))


# Reproducible data derivation ---------------------------------------------

SYNTH_SEED = 42
AS_OF = "2026-06-30 00:00:00"


def _rows(spark: SparkSession, root: str, table: str) -> int:
    return read_table(spark, root, table).count()


def derived_warehouses(spark: SparkSession, root: str) -> DataFrame:
    return gen_warehouses(read_table(spark, root, "warehouses"), SYNTH_SEED)


def derived_products(spark: SparkSession, root: str) -> DataFrame:
    """A catalogue as large as the given products table."""
    return gen_products(spark, read_table(spark, root, "brands"), read_table(spark, root, "categories"),
                        _rows(spark, root, "products"), SYNTH_SEED)


def derived_orders(spark: SparkSession, root: str) -> DataFrame:
    """An order history as long as the given one, over the given customers."""
    return gen_orders(spark, read_table(spark, root, "customers"), _rows(spark, root, "order_history"),
                      SYNTH_SEED, AS_OF)


def derived_partners(spark: SparkSession, root: str) -> DataFrame:
    return assign_partners(read_table(spark, root, "products"), read_table(spark, root, "sellers"),
                           "product_id", "seller_id", SYNTH_SEED, 3, 7)


def derived_listing_prices(spark: SparkSession, root: str) -> DataFrame:
    return listing_price(read_table(spark, root, "seller_products"),
                         read_table(spark, root, "products"), SYNTH_SEED)


def derived_stock(spark: SparkSession, root: str) -> DataFrame:
    return stock_allocation(read_table(spark, root, "seller_products"),
                            read_table(spark, root, "warehouses"), SYNTH_SEED)


def derived_events(spark: SparkSession, root: str) -> DataFrame:
    """As many clean events as the topic holds, from the master data."""
    return gen_events(spark, read_table(spark, root, "customers"),
                      read_table(spark, root, "seller_products"),
                      read_table(spark, root, "warehouse_inventory"),
                      _rows(spark, root, "order_events"), SYNTH_SEED,
                      "2025-01-01 00:00:00", AS_OF)


def listing_keys(spark: SparkSession, root: str) -> DataFrame:
    return surrogate_keys(read_table(spark, root, "seller_products"), ["product_id", "seller_id"]) \
        .select("product_id", "seller_id", "new_id")


def master_data_generation(spark: SparkSession, root: str) -> DataFrame:
    """Generate a full master data set as large as the given one and write
    it; report rows per generated table.

    Customers, sellers and products take the given tables' row counts;
    warehouses come from the given warehouse locations; listings pair each
    product with 3-7 sellers and stock spreads each listing over 1-3
    warehouses, both with dense new keys.
    """
    out = fresh_location(spark, "master-data")
    locations = read_table(spark, root, "warehouses")
    tables = {
        "customers": synth.gen_customers(spark, locations, _rows(spark, root, "customers"),
                                         SYNTH_SEED, AS_OF),
        "sellers": synth.gen_sellers(spark, locations, _rows(spark, root, "sellers"),
                                     SYNTH_SEED, AS_OF),
        "warehouses": synth.gen_warehouses(locations, SYNTH_SEED),
        "products": synth.gen_products(spark, read_table(spark, root, "brands"),
                                       read_table(spark, root, "categories"),
                                       _rows(spark, root, "products"), SYNTH_SEED),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    written = {name: spark.read.parquet(f"{out}/{name}") for name in tables}
    pairs = synth.assign_partners(written["products"], written["sellers"], "product_id",
                                  "seller_id", SYNTH_SEED, 3, 7)
    keyed = synth.surrogate_keys(pairs, ["product_id", "seller_id"], "seller_product_id")
    priced = synth.listing_price(keyed.select("seller_product_id", "product_id"),
                                 written["products"], SYNTH_SEED)
    listings = keyed.join(priced.select("seller_product_id", "selling_price"), "seller_product_id") \
        .select("seller_product_id", "seller_id", "product_id", "selling_price")
    listings.write.mode("overwrite").parquet(f"{out}/seller_products")
    written["seller_products"] = spark.read.parquet(f"{out}/seller_products")
    stock = synth.stock_allocation(written["seller_products"], written["warehouses"], SYNTH_SEED)
    stock = synth.surrogate_keys(stock.select("seller_product_id", "warehouse_id"),
                                 ["seller_product_id", "warehouse_id"], "warehouse_inventory_id") \
        .join(stock, ["seller_product_id", "warehouse_id"]) \
        .select("warehouse_inventory_id", "warehouse_id", "seller_product_id", "stock_quantity",
                F.lit(AS_OF).cast("date").alias("last_updated"))
    stock.write.mode("overwrite").parquet(f"{out}/warehouse_inventory")
    written["warehouse_inventory"] = spark.read.parquet(f"{out}/warehouse_inventory")
    return scan_summary(spark, written)


def streamed_unique_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic dump through the order de-duplication and read the
    emitted events."""
    out = fresh_location(spark, "order-dedup")
    query = emit_unique_orders(record_files(spark, topic_dump_glob(root)), f"{out}/data", f"{out}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data").drop("batch_id", "order_range")


def derived_customers(spark: SparkSession, root: str) -> DataFrame:
    """As many customers as the given table, placed in the warehouse
    locations: ages 18-70, membership Regular / Prime / Premium at 70/25/5%."""
    return gen_customers(spark, read_table(spark, root, "warehouses"),
                         _rows(spark, root, "customers"), SYNTH_SEED, AS_OF)


def derived_sellers(spark: SparkSession, root: str) -> DataFrame:
    """As many sellers as the given table: two-part names, rating 3.5-5.0,
    80% verified, joined within eight years."""
    return gen_sellers(spark, read_table(spark, root, "warehouses"),
                       _rows(spark, root, "sellers"), SYNTH_SEED, AS_OF)

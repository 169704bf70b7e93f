"""Each order query agrees with its SQL statement, run by DuckDB, on the
regular tables and on the small copy with nulls, repeats and odd records."""

import pytest

from marketflow import jobs, sql

from .conftest import assert_same_rows, duck, table_dir

CASES = {
    "decode": (jobs.decoded_events, sql.EVENT_DECODE_SQL),
    "classify": (jobs.classified_events, sql.EVENT_CLASSIFY_SQL),
    "valid": (jobs.valid_events, sql.EVENTS_VALID_SQL),
    "invalid": (jobs.rejected_events, sql.EVENTS_INVALID_SQL),
    "enriched": (jobs.enriched_orders, sql.ORDERS_ENRICHED_SQL),
    "sales": (jobs.daily_sales, sql.MART_SALES_SQL),
    "category": (jobs.category_sales, sql.MART_CATEGORY_SQL),
    "product": (jobs.listing_sales, sql.MART_PRODUCT_SQL),
    "seller": (jobs.seller_sales, sql.MART_SELLER_SQL),
    "customer": (jobs.customer_sales, sql.MART_CUSTOMER_SQL),
    "warehouse": (jobs.warehouse_sales, sql.MART_WAREHOUSE_SQL),
    "brand": (jobs.brand_sales, sql.MART_BRAND_SQL),
    "department_share": (jobs.department_revenue_share, sql.REVENUE_SHARE_SQL),
    "data_quality": (jobs.data_quality, sql.MART_DATA_QUALITY_SQL),
    "error_ranking": (jobs.rejection_ranking, sql.ERROR_SUMMARY_SQL),
    "counters": (jobs.pipeline_counters, sql.BATCH_METRICS_SQL),
    "strict": (jobs.strictly_classified_events, sql.STRICT_CLASSIFY_SQL),
    "misses": (jobs.enrichment_misses, sql.ENRICHMENT_MISSES_SQL),
    "unique": (jobs.duplicate_key_report, sql.CHECK_UNIQUE_SQL),
    "not_null": (jobs.null_count_report, sql.CHECK_NOT_NULL_SQL),
    "foreign_keys": (jobs.dangling_reference_report, sql.CHECK_FOREIGN_KEYS_SQL),
    "lengths": (jobs.overlong_text_report, sql.CHECK_TYPES_SQL),
    "defaults": (jobs.order_history_with_defaults, sql.APPLY_DEFAULTS_SQL),
    "tax_rate": (jobs.stock_tax_rates, sql.LISTING_TAX_RATE_SQL),
    "offers": (jobs.product_offers, sql.OFFERS_BY_PRODUCT_SQL),
    "stock": (jobs.listing_stock, sql.STOCK_ROWS_BY_LISTING_SQL),
    "item_tax": (jobs.taxed_order_items, sql.ORDER_ITEM_TAX_SQL),
    "dedup": (jobs.first_received_orders, sql.ORDER_DEDUP_SQL),
    "faults": (jobs.faulted_events, sql.INJECT_FAULTS_SQL),
    "csv_round_trip": (jobs.listings_csv_round_trip, sql.CSV_ROUND_TRIP_SQL),
    "order_totals": (jobs.order_totals_job, sql.ORDER_TOTALS_SQL),
    "sink_bronze": (jobs.bronze_landing, sql.SINK_BRONZE_SQL),
    "sink_silver": (jobs.silver_landing, sql.SINK_SILVER_SQL),
    "sink_dead_letter": (jobs.dead_letter_landing, sql.SINK_DEAD_LETTER_SQL),
    "replay": (jobs.replayed_landing, sql.SINK_BATCH_REPLAY_SQL),
    "history_marts": (jobs.history_marts, sql.BATCH_HISTORY_MARTS_SQL),
    "republished_marts": (jobs.republished_marts, sql.MART_ROW_COUNTS_SQL),
    "stream_silver": (jobs.streamed_silver, sql.ORDER_STREAM_JOB_SQL),
    "stream_source": (jobs.streamed_records, sql.STREAM_SOURCE_SQL),
    "surrogate_keys": (jobs.listing_keys, sql.SURROGATE_KEYS_SQL),
    "repeated_history": (jobs.repeated_history_rows, sql.REPEATED_HISTORY_ROWS_SQL),
    "retention": (jobs.retention_by_month, sql.RETENTION_BY_MONTH_SQL),
    "bought_together": (jobs.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "recommendations": (jobs.product_recommendations, sql.PRODUCT_RECOMMENDATIONS_SQL),
    "recovered": (jobs.recovered_events, sql.RECOVERED_EVENTS_SQL),
    "depletion": (jobs.depleted_stock, sql.DEPLETED_STOCK_SQL),
    "backfill": (jobs.backfilled_orders, sql.BACKFILLED_ORDERS_SQL),
    "master_data_load": (jobs.master_data_load, sql.MASTER_DATA_LOAD_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_sql(spark, folder, case):
    job, query = CASES[case]
    root = table_dir(folder)
    got = job(spark, root).collect()
    want = duck(root).execute(query).fetchall()
    assert_same_rows(got, want)

"""Physical plans stay on the JVM and avoid all-pairs joins; approximate
marts stay within 5% of the exact distinct counts."""

import re

import pytest

from marketflow import jobs
from marketflow.operators.marts import MARTS, listing_partials, partials, prepare

from .conftest import table_dir

ROOT = table_dir("sf0.01")

PLANNED = [jobs.enriched_orders, jobs.daily_sales, jobs.category_sales, jobs.listing_sales,
           jobs.seller_sales, jobs.customer_sales, jobs.warehouse_sales, jobs.brand_sales,
           jobs.department_revenue_share, jobs.data_quality, jobs.rejection_ranking,
           jobs.enrichment_misses, jobs.strictly_classified_events, jobs.first_received_orders,
           jobs.dangling_reference_report, jobs.taxed_order_items, jobs.fulfilment_picks,
           jobs.pipeline_counters]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_plan_has_no_python_or_all_pairs_join(spark, job):
    plan = plan_text(job(spark, ROOT))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_event_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.daily_sales(spark, ROOT))
    scans = [line for line in plan.splitlines() if "order_events.parquet" in line]
    assert scans and all("kafka_timestamp" not in s for s in scans)


def test_dimension_scans_are_pruned(spark):
    plan = plan_text(jobs.brand_sales(spark, ROOT))
    customer_scans = [l for l in plan.splitlines() if "customers.parquet" in l]
    assert customer_scans and all("pincode" not in l for l in customer_scans)


def test_customers_of_a_listing_are_counted_without_its_attributes(spark):
    plan = plan_text(jobs.listing_sales(spark, ROOT))
    keys = [re.search(r"keys=\[(.*?)\]", line)[1] for line in plan.splitlines() if "Aggregate(keys=[" in line]
    counted = [k for k in keys if "customer_id" in k]
    assert counted and not any("product_name" in k for k in counted)


def test_a_listing_stored_twice_counts_events_twice_and_customers_once(spark):
    events = spark.createDataFrame([(1, 7, 2, 1.5, 3.0), (1, 8, 1, 1.5, 1.5), (2, 7, 1, None, 4.0), (3, 7, 1, 2.0, 2.0)],
                                   "seller_product_id int, customer_id int, quantity int, selling_price double, amount double") \
        .selectExpr("*", "timestamp'2025-01-01' AS timestamp", "'PLACED' AS status", "'PAID' AS payment_status")
    labels = ["product_name", "sku", "brand_name", "category_name", "department"]
    listings = spark.createDataFrame([(1, *"abcde"), (1, *"abcde"), (2, *"abcde"), (2, *"xbcde")],
                                     "seller_product_id long, " + ", ".join(f"{c} string" for c in labels))
    joined = events.join(listings, "seller_product_id", "left")
    want = partials(prepare(joined), MARTS["product"])
    got = listing_partials(events, listings, MARTS["product"])
    assert got.dtypes == want.dtypes
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


@pytest.mark.parametrize("exact,approx", [(jobs.daily_sales, jobs.daily_sales_approx),
                                          (jobs.category_sales, jobs.category_sales_approx)])
def test_approximate_distincts_within_five_percent(spark, exact, approx):
    key = lambda r: tuple(r[:2]) if "department" in r.__fields__ else (r[0],)
    e = {key(r): r for r in exact(spark, ROOT).collect()}
    a = {key(r): r for r in approx(spark, ROOT).collect()}
    assert e.keys() == a.keys()
    for k, row in e.items():
        for col in ("unique_customers", "unique_products"):
            want, got = row[col], a[k][col]
            assert (got == 0) if want == 0 else abs(got - want) <= 0.05 * want
        for col in row.__fields__:
            if col not in ("unique_customers", "unique_products"):
                assert row[col] == a[k][col]


def test_cluster_shuffle_sizing():
    from marketflow.session import cluster_conf
    big = cluster_conf(8000, 20 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 20 * 1024 ** 4 // (128 * 1024 ** 2)
    small = cluster_conf(8, 1024)
    assert small["spark.sql.shuffle.partitions"] == "16"

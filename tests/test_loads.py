"""Checked loads on small made-up tables."""

import os
import tempfile
from collections import Counter

from marketflow.plans.load import FAILED, LOADED, SKIPPED, bulk_load, load_all, quarantine_load, repeats
from marketflow.sources.files import numbered_lines, read_csv_typed, write_csv
from marketflow.tables import LOAD_ORDER, TABLES, conform


def clean_tables(spark):
    # Made-up rows: one of each parent, every reference resolves.
    rows = {
        "categories": ("category_id bigint, category_name string, department string, gst_percentage string",
                       [(1, "Audio", "Tech", "18.00")]),
        "brands": ("brand_id bigint, brand_name string", [(1, "Acme")]),
        "sellers": ("seller_id bigint, seller_name string", [(1, "Alpha Shop")]),
        "warehouses": ("warehouse_id bigint, warehouse_name string", [(1, "West Depot")]),
        "customers": ("customer_id bigint, pincode string", [(1, "012345")]),
        "return_reasons": ("reason_id bigint, reason string", [(1, "Damaged")]),
        "products": ("product_id bigint, sku string, product_name string, brand_id bigint, "
                     "category_id bigint, cost_price string, mrp string",
                     [(1, "SKU000001", "Acme Speaker", 1, 1, "10.00", "15.00")]),
        "seller_products": ("seller_product_id bigint, seller_id bigint, product_id bigint, selling_price string",
                            [(1, 1, 1, "12.00")]),
        "warehouse_inventory": ("warehouse_inventory_id bigint, warehouse_id bigint, seller_product_id bigint, "
                                "stock_quantity int", [(1, 1, 1, 5)]),
        "order_history": ("order_id bigint, customer_id bigint, order_date string, status string, "
                          "payment_status string", [(1, 1, "2025-01-01 10:00:00", "PLACED", "PAID")]),
        "order_items": ("order_item_id bigint, order_id bigint, seller_product_id bigint, "
                        "warehouse_inventory_id bigint, quantity int, unit_price string",
                        [(1, 1, 1, 1, 2, "12.00")]),
    }
    return {name: conform(spark.createDataFrame(data, ddl), TABLES[name])
            for name, (ddl, data) in rows.items()}


def test_all_tables_load_then_refuse_existing_targets(spark):
    target = tempfile.mkdtemp(prefix="load-test-")
    tables = clean_tables(spark)
    results = load_all(spark, tables, target, reset=True)
    assert [r.table_name for r in results] == LOAD_ORDER
    assert all(r.status == LOADED and r.rows_loaded == 1 for r in results)
    defaults = spark.read.parquet(os.path.join(target, "order_history")).first()
    assert str(defaults["total_amount"]) == "0.00"
    again = load_all(spark, tables, target, reset=False)
    assert len(again) == 1 and again[0].status == FAILED


def test_dangling_reference_stops_the_run(spark):
    target = tempfile.mkdtemp(prefix="load-test-")
    tables = clean_tables(spark)
    tables["seller_products"] = conform(spark.createDataFrame(
        [(1, 9, 1, "12.00")], "seller_product_id bigint, seller_id bigint, product_id bigint, selling_price string"),
        TABLES["seller_products"])
    results = load_all(spark, tables, target, reset=True)
    assert [r.status for r in results] == [LOADED] * 7 + [FAILED]
    assert results[-1].table_name == "seller_products"
    assert results[-1].problems["dangling_references"] == 1
    assert not os.path.exists(os.path.join(target, "seller_products"))


def test_bulk_load_binds_by_header_and_refuses_bad_values(spark):
    base = tempfile.mkdtemp(prefix="bulk-test-")
    sellers = conform(spark.createDataFrame(
        [(1, " Alpha Shop ", "4.5", True, "2020-01-02"), (2, "Bolt", None, None, None)],
        "seller_id bigint, seller_name string, seller_rating string, verified boolean, seller_since string"),
        TABLES["sellers"])
    write_csv(sellers.select(*reversed(sellers.columns)), os.path.join(base, "ok"), single_file=True)
    good = bulk_load(spark, "sellers", os.path.join(base, "ok"), os.path.join(base, "t1"))
    assert good.status == LOADED
    back = sorted(map(tuple, spark.read.parquet(os.path.join(base, "t1")).collect()))
    assert back == sorted(map(tuple, sellers.collect()))
    bad = sellers.withColumn("seller_rating", sellers["seller_name"])
    write_csv(bad, os.path.join(base, "bad"), single_file=True)
    failed = bulk_load(spark, "sellers", os.path.join(base, "bad"), os.path.join(base, "t2"))
    assert failed.status == FAILED and failed.problems["uncastable_values"] == 2
    assert not os.path.exists(os.path.join(base, "t2"))
    skipped = bulk_load(spark, "sellers", os.path.join(base, "missing"), os.path.join(base, "t3"))
    assert skipped.status == SKIPPED


def test_line_numbers_follow_the_file_across_splits(spark):
    from pyspark.sql import functions as F
    from marketflow.sources.files import read_csv_strings, with_line_numbers
    base = tempfile.mkdtemp(prefix="lines-test-")
    rows = spark.range(0, 20000).select(F.col("id"), (F.col("id") * 7919 % 10007).alias("k"))
    write_csv(rows, os.path.join(base, "csv"), order_by=["k", "id"], single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        back = read_csv_strings(spark, os.path.join(base, "csv"))
        assert back.rdd.getNumPartitions() > 4
        got = [(r["line"], int(r["k"]), int(r["id"])) for r in with_line_numbers(back).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = sorted((k, i) for i, k in ((r["id"], r["k"]) for r in rows.collect()))
    assert sorted(got) == [(n + 1, k, i) for n, (k, i) in enumerate(want)]


def test_csv_keeps_text_exact(spark):
    # Made-up text with everything that CSV gives a meaning to.
    texts = ["", None, " a ", '"', 'a"b', '""', "a\\", 'a\\"b', "x,y", "one\ntwo", "one\r\ntwo", "\n", "'", "é", "null"]
    sellers = conform(spark.createDataFrame([(i, f"s{i}", t, t) for i, t in enumerate(texts)],
                                            "seller_id bigint, seller_name string, city string, state string"),
                      TABLES["sellers"])
    base = tempfile.mkdtemp(prefix="text-test-")
    write_csv(sellers, os.path.join(base, "csv"))
    back = read_csv_typed(spark, os.path.join(base, "csv"), TABLES["sellers"])
    assert sorted(map(repr, back.collect())) == sorted(map(repr, sellers.collect()))
    assert bulk_load(spark, "sellers", os.path.join(base, "csv"), os.path.join(base, "out")).rows_loaded == len(texts)


def test_one_file_with_line_breaks_is_read_by_many_tasks(spark):
    # Made-up text: a third of the fields run over several lines, some across parts of the file.
    def text(i):
        return [f"plain {i}", f'"{i}"\n\n, "', "a\nb\r\n" * (i % 7) + "x" * (i % 500), None, "", '\n"'][i % 6]

    sellers = conform(spark.createDataFrame([(i, f"s{i}", text(i), text(i + 1)) for i in range(4000)],
                                            "seller_id bigint, seller_name string, city string, state string"),
                      TABLES["sellers"])
    base = tempfile.mkdtemp(prefix="parts-test-")
    write_csv(sellers, os.path.join(base, "csv"), single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = numbered_lines(spark, os.path.join(base, "csv"))
        assert lines.select("part").distinct().count() > 20
        assert lines.groupBy("part").count().where("count > 2000").count() == 0
        back = read_csv_typed(spark, os.path.join(base, "csv"), TABLES["sellers"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(repr, back)) == sorted(map(repr, sellers.collect()))


def test_rows_that_fail_are_set_aside(spark):
    target = tempfile.mkdtemp(prefix="load-test-")
    tables = clean_tables(spark)
    # Made-up faults: repeats, missing and long values, and two rows with one key.
    tables["sellers"] = conform(spark.createDataFrame(
        [(1, "A"), (2, "B"), (2, "B"), (2, "B"), (3, None), (4, "x" * 256), (5, "C"), (5, "D"), (None, "E")],
        "seller_id bigint, seller_name string"), TABLES["sellers"])
    tables["seller_products"] = conform(spark.createDataFrame(
        [(1, 1, 1, "1.00"), (2, 5, 1, "1.00"), (3, None, 1, "1.00"), (4, 9, 1, None)],
        "seller_product_id bigint, seller_id bigint, product_id bigint, selling_price string"), TABLES["seller_products"])
    want = {("sellers", 2, "REPEATED_ROW"): 2, ("sellers", 3, "MISSING_VALUE"): 1, ("sellers", 4, "TOO_LONG"): 1,
            ("sellers", 5, "CONFLICTING_KEY"): 2, ("sellers", None, "MISSING_VALUE"): 1,
            ("seller_products", 2, "UNKNOWN_REFERENCE"): 1, ("seller_products", 4, "MISSING_VALUE"): 1}
    for _ in range(2):
        assert Counter(map(tuple, quarantine_load(spark, tables, target).collect())) == want
    for name, rows in tables.items():
        aside = sum(n for (table, _, _), n in want.items() if table == name)
        assert spark.read.parquet(os.path.join(target, name)).count() + aside == rows.count()


def test_repeats_are_made_in_steps(spark):
    rows = spark.createDataFrame([("a", 25), ("b", 0), ("c", 10), ("d", 1)], "k string, n bigint")
    assert Counter(r.k for r in repeats(rows, "n", step=10).collect()) == {"a": 25, "c": 10, "d": 1}

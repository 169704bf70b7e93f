"""Inputs at and beyond the usual limits keep their rows and values. All
records here are made up for the tests."""

import gc
import json
import threading

import pytest
from pyspark.sql import functions as F

from marketflow.functions.money import to_money
from marketflow.operators.marts import build_mart, release
from marketflow.operators.synth import dense_index, gen_products
from marketflow.plans.batch import process_batch, publish_marts
from marketflow.plans.pipeline import OrderPipeline
from marketflow.sinks.landing import Landing
from marketflow.sources.events import decode_events
from marketflow.streaming.dedup import emit_unique_orders
from marketflow.streaming.job import OrderStreamJob
from marketflow.streaming.sources import record_files, topic_dump_glob
from marketflow.tables import read_dimensions

from .conftest import table_dir

RECORD = "kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp_ntz, value string"


def event(order_id, **changes):
    return json.dumps({"order_id": order_id, "customer_id": 1, "seller_product_id": 1,
                       "warehouse_inventory_id": 1, "quantity": 1, "selling_price": 5.0, "amount": 5.0,
                       "status": "PLACED", "payment_status": "PAID", "timestamp": "2025-03-01T10:00:00"} | changes)


@pytest.mark.parametrize("value", [event(1) + " x", event(1) + event(2), event(1) + "," + event(2),
                                   event(1).replace('"', "'"), "[" + event(1) + "]", "7", "", None, event(1) + "] x", event(1) + "],[1",
                                   event(1) + ',"x":1', event(1)[:-1], event(1) + "}", "[]", "{}" + event(1),
                                   event(1) + ",", "," + event(1), event(1) + "]", "null", '"text"'])
def test_values_that_are_not_one_object_are_null(spark, value):
    row = decode_events(spark.createDataFrame([(0, 0, None, value)], RECORD)).collect()
    assert len(row) == 1 and all(v is None for v in row[0][2:])


def test_time_followed_by_a_line_break_is_null(spark):
    rows = spark.createDataFrame([(0, 0, None, event(1, timestamp="2025-03-01T10:00:00\n"))], RECORD)
    assert decode_events(rows).first()["timestamp"] is None


def test_large_money_counts(spark):
    row = spark.createDataFrame([(1e17, float("nan"))], "a double, b double")
    assert row.select(to_money(row.a), to_money(row.b)).first()[:] == (10 ** 17, None)


def test_skus_stay_unique_and_any_category_name_serves(spark):
    brands = spark.createDataFrame([(1, "Brand")], "brand_id bigint, brand_name string")
    categories = spark.createDataFrame([(1, "Laptops")], "category_id bigint, category_name string")
    products = gen_products(spark, brands, categories, 1_000_010, 1)
    assert products.where("product_id >= 1000000").select("sku").distinct().count() == 11
    assert products.where("category_id is null or product_name not like '%Laptops%'").count() == 0


def test_numbering_has_no_gaps_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = dense_index(spark.range(300_000).selectExpr("id * 7 as k"), ["k"])
        assert numbered.where("idx * 7 <> k").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_finished_marts_leave_nothing_cached(spark):
    from marketflow import jobs
    enriched = jobs.enriched_orders(spark, table_dir("sf0.001"))
    cached = spark.sparkContext._jsc.getPersistentRDDs
    # Leftovers of earlier tests may be cleaned up at any time.
    before = set(cached())
    for _ in range(2):
        mart = build_mart(enriched, sorted(_share_marts())[0])
        mart.collect()
        release(mart)
    assert set(cached()) <= before


def test_a_batch_is_not_held_in_memory(spark, tmp_path, monkeypatch):
    held = []
    write = Landing.write_batch
    before = set(spark.sparkContext._jsc.getPersistentRDDs())

    def watched(self, table, rows, batch_id):
        write(self, table, rows, batch_id)
        held.extend(set(spark.sparkContext._jsc.getPersistentRDDs()) - before)

    monkeypatch.setattr(Landing, "write_batch", watched)
    p = OrderPipeline(spark, table_dir("sf0.001"))
    landing = Landing(spark, str(tmp_path))
    counts = process_batch(p.records, 0, p.enricher, landing, marts="none")
    assert not held
    assert landing.read("bronze").count() == counts.raw == p.records.count()
    assert landing.read("batch_metrics").first()[:4] == (0, counts.raw, counts.enriched, counts.invalid)


def test_landing_tables_are_written_side_by_side(spark, tmp_path, monkeypatch):
    write, silver_begun = Landing.write_batch, threading.Event()

    def watched(self, table, rows, batch_id):
        if table == "silver":
            silver_begun.set()
        assert table != "bronze" or silver_begun.wait(60)
        write(self, table, rows, batch_id)

    monkeypatch.setattr(Landing, "write_batch", watched)
    p = OrderPipeline(spark, table_dir("sf0.001"))
    landing = Landing(spark, str(tmp_path))
    counts = process_batch(p.records, 0, p.enricher, landing, marts="none")
    assert [landing.read(t).count() for t in ("bronze", "silver", "dead_letter")] == \
        [counts.raw, counts.enriched, counts.invalid]


def test_failed_refresh_and_dropped_marts_leave_nothing_cached(spark):
    from marketflow import jobs
    enriched = jobs.enriched_orders(spark, table_dir("sf0.001"))
    cached = spark.sparkContext._jsc.getPersistentRDDs

    class Broken:
        """Stands for a target that fails after the marts were computed."""

        def publish(self, table, mart):
            mart.collect()
            raise OSError(table)

    before = set(cached())
    with pytest.raises(OSError):
        publish_marts(Broken(), enriched, enriched.withColumn("reason", F.lit(None).cast("string")))
    mart = build_mart(enriched, sorted(_share_marts())[0])
    mart.collect()
    del mart
    gc.collect()
    assert set(cached()) <= before


def _share_marts():
    from marketflow.operators.marts import MARTS
    return [name for name, mart in MARTS.items() if "revenue_contribution_pct" in mart.measures]


def test_late_orders_come_out_once(spark, tmp_path):
    day = "timestamp_ntz'2025-03-{:02d} 00:00:00'"
    for n, (order, d) in enumerate([(1, 9), (2, 9), (3, 1), (1, 9)]):
        spark.sql(f"select 0 as kafka_partition, {n}L as kafka_offset, {day.format(d)} as kafka_timestamp, "
                  f"'{event(order)}' as value").coalesce(1).write.parquet(f"{tmp_path}/in/{n}")
        emit_unique_orders(record_files(spark, f"{tmp_path}/in/*"), f"{tmp_path}/out",
                           f"{tmp_path}/checkpoint").awaitTermination()
    assert sorted(r.order_id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [1, 2, 3]


def test_new_checkpoint_does_not_replace_emitted_orders(spark, tmp_path):
    records = record_files(spark, topic_dump_glob(table_dir("sf0.001")))
    emit_unique_orders(records, f"{tmp_path}/out", f"{tmp_path}/one").awaitTermination()
    before = spark.read.parquet(f"{tmp_path}/out").count()
    with pytest.raises(ValueError, match="another checkpoint"):
        emit_unique_orders(records, f"{tmp_path}/out", f"{tmp_path}/two")
    assert spark.read.parquet(f"{tmp_path}/out").count() == before > 0


def test_new_checkpoint_does_not_replace_output(spark, tmp_path):
    root = table_dir("sf0.001")
    (tmp_path / "out" / "bronze").mkdir(parents=True)
    job = OrderStreamJob(spark, read_dimensions(spark, root), f"{tmp_path}/out", f"{tmp_path}/new")
    with pytest.raises(ValueError, match="another checkpoint"):
        job.run_available(record_files(spark, f"{root}/order_events.parquet"))

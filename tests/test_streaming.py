"""The streaming job over landed record files: all-time marts equal the
whole-table marts however the records are split, and replaying a batch
changes no landing table."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketflow.operators.marts import MARTS, PUBLISHED
from marketflow.plans.batch import process_batch
from marketflow.plans.pipeline import OrderPipeline
from marketflow.sinks.landing import Landing
from marketflow.streaming.job import OrderStreamJob
from marketflow.streaming.sources import record_files
from marketflow.streaming.state import BUCKETS, AllTimeMarts
from marketflow.tables import read_dimensions, read_records

from .conftest import table_dir

ROOT = table_dir("sf0.001")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_all_time_marts_over_two_installments(spark):
    out = tempfile.mkdtemp(prefix="stream-test-")
    records = read_records(spark, ROOT)
    first = records.where(F.col("kafka_offset") % 2 == 0)
    second = records.where(F.col("kafka_offset") % 2 == 1)
    dims = read_dimensions(spark, ROOT)
    for i, part in enumerate([first, second]):
        part.write.parquet(os.path.join(out, "topic", f"part-{i}"))
        job = OrderStreamJob(spark, dims, os.path.join(out, "tables"),
                             os.path.join(out, "checkpoint"), marts="all_time")
        job.run_available(record_files(spark, os.path.join(out, "topic", "part-*", "*.parquet")))
        assert len(job.batches) == 1
    whole = OrderPipeline(spark, ROOT)
    for name in PUBLISHED:
        assert rows(job.landing.read_mart(MARTS[name].table)) == rows(whole.mart(name)), name
    assert rows(job.landing.read_mart("analytics_data_quality")) == rows(whole.mart("data_quality"))
    assert job.landing.read("bronze").count() == records.count()


def test_replayed_batch_changes_nothing(spark):
    landing = Landing(spark, tempfile.mkdtemp(prefix="replay-test-"))
    p = OrderPipeline(spark, ROOT)
    first = process_batch(p.records, 7, p.enricher, landing, marts="none")
    before = {t: landing.read(t).count() for t in ("bronze", "silver", "dead_letter", "batch_metrics")}
    again = process_batch(p.records, 7, p.enricher, landing, marts="none")
    after = {t: landing.read(t).count() for t in ("bronze", "silver", "dead_letter", "batch_metrics")}
    assert first == again and before == after
    assert before["bronze"] == first.raw and before["silver"] == first.enriched
    metrics = landing.read("batch_metrics").first()
    assert (metrics["batch_id"], metrics["raw_events"], metrics["invalid_events"]) == \
        (7, first.raw, first.invalid)


def test_members_of_a_bucket_lie_in_one_file(spark):
    landing = Landing(spark, tempfile.mkdtemp(prefix="members-test-"))
    rows = spark.range(3000).selectExpr("date '2025-03-01' as sales_date", "id as customer_id").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        gained = AllTimeMarts(landing)._new_members("sales", "unique_customers", 0, rows, {}).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row["unique_customers"] for row in gained] == [3000]
    buckets = glob.glob(landing.path("state/members/sales/unique_customers/batch_id=0/bucket=*"))
    assert len(buckets) == BUCKETS and all(len(glob.glob(f"{b}/*.parquet")) == 1 for b in buckets)

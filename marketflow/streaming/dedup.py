"""Streaming removal of repeated order ids.

Producer retries and redelivered records repeat an order id. Each micro-batch
keeps the first-received event of every id and leaves out ids that an earlier
batch has emitted. The emitted events themselves are the memory, so a record
that arrives late, as from a lagging partition, is never mistaken for a
repeat, and no watermark drops it. They are stored by ranges of order ids, and
a batch reads back only the ranges that its own ids fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.orders import first_received
from ..operators.rules import classify, split_valid
from ..session import path_exists
from ..sources.events import decode_events


ORDERS_PER_RANGE = 1_000_000


def emit_unique_orders(records: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Write the valid events of a record stream to ``output``, each order id once.

    A batch replaces its own folder, so one that is replayed after a failure
    lands once. ``output`` belongs to ``checkpoint``: output that another one
    wrote is never replaced, that is an error. Besides the event's columns the
    output has ``batch_id`` and ``order_range``.
    """
    if not path_exists(records.sparkSession, f"{checkpoint}/metadata") and path_exists(records.sparkSession, output):
        raise ValueError(f"{output} holds output of another checkpoint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_events(batch, ["kafka_partition", "kafka_offset", "kafka_timestamp"])
        first = first_received(split_valid(classify(decoded))[0].drop("reason")) \
            .withColumn("order_range", F.floor(F.col("order_id") / ORDERS_PER_RANGE).cast("int")).persist()
        try:
            new = first
            if batch_id and path_exists(spark, output):
                ranges = [r.order_range for r in first.select("order_range").distinct().collect()]
                emitted = spark.read.schema("order_id int, batch_id bigint, order_range int").parquet(output) \
                    .where((F.col("batch_id") < batch_id) & F.col("order_range").isin(ranges)).select("order_id")
                new = first.join(emitted, "order_id", "left_anti")
            new.repartitionByRange("order_id").write.mode("overwrite").partitionBy("order_range") \
                .parquet(f"{output}/batch_id={batch_id}")
        finally:
            first.unpersist()

    return records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()

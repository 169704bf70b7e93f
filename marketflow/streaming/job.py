"""The streaming order job.

    records (Kafka or landed files)
      -> foreachBatch(process_batch): bronze, dead letters, silver, marts, counters

Each micro-batch is processed by the same ``process_batch`` as the batch
jobs. Source offsets are recorded in the checkpoint, and every landing write
replaces its batch id's folder, so a batch replayed after a crash lands once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.enrich import Enricher
from ..plans.batch import process_batch
from ..session import path_exists
from ..sinks.landing import Landing
from .state import AllTimeMarts


class OrderStreamJob:
    """Runs the order job over a stream of topic records.

    ``marts="batch"`` publishes marts of the latest micro-batch; ``"all_time"``
    keeps merged state and publishes marts over every event seen so far.
    """

    def __init__(self, spark: SparkSession, dims: dict[str, DataFrame], output_root: str,
                 checkpoint: str, marts: str = "batch", received_at: Column | None = None,
                 all_time_marts: list[str] | None = None, all_time_quality: bool = True):
        self.spark = spark
        self.landing = Landing(spark, output_root)
        self.checkpoint = checkpoint
        self.marts = marts
        self.received_at = received_at
        self.enricher = Enricher(dims)
        # The profiles are reused by every micro-batch: keep them cached.
        for profile in (self.enricher.customers, self.enricher.listings, self.enricher.stock):
            profile.persist(StorageLevel.MEMORY_AND_DISK)
        self.state = (AllTimeMarts(self.landing, all_time_marts, all_time_quality)
                      if marts == "all_time" else None)
        self.batches: list[tuple[int, object]] = []

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        mode = "state" if self.marts == "all_time" else self.marts
        counts = process_batch(batch, batch_id, self.enricher, self.landing,
                               received_at=self.received_at, marts=mode, state=self.state)
        self.batches.append((batch_id, counts))

    def start(self, records: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Start the query. Batch numbers belong to a checkpoint, so output
        that another one wrote is never replaced: that is an error."""
        if not path_exists(self.spark, f"{self.checkpoint}/metadata") \
                and path_exists(self.spark, self.landing.path("bronze")):
            raise ValueError(f"{self.landing.root} holds output of another checkpoint")
        writer = (records.writeStream.foreachBatch(self._handle)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self, records: DataFrame) -> None:
        """Process everything available now, then stop and release caches."""
        try:
            query = self.start(records, available_now=True)
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
        finally:
            self.close()

    def close(self) -> None:
        """Release the cached dimension profiles."""
        for profile in (self.enricher.customers, self.enricher.listings, self.enricher.stock):
            profile.unpersist()

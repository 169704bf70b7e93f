"""Second chance for rejected events: repair them and land those that pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.enrich import Enricher
from ..operators.repair import repair_events
from ..sinks.landing import dead_letter_rows, Landing, silver_rows


def recovery_batch(batch_id: int) -> int:
    """The silver batch that holds what was recovered from ``batch_id``.

    It is negative, so it never meets a batch of the order job.
    """
    return -1 - batch_id


def recover_batch(invalid: DataFrame, batch_id: int, warehouse_inventory: DataFrame, enricher: Enricher,
                  landing: Landing) -> DataFrame:
    """Repair the rejected events of one batch and return all of them.

    ``invalid`` are the batch's rejected events with ``reason`` and
    ``kafka_timestamp``. Recovered events are enriched and added to silver.
    The others replace the batch's dead letters, as they were received. Each
    write replaces what an earlier recovery of the same batch wrote, so
    running it again, also after a failure, recovers no event twice.
    """
    path = landing.path(f"repaired_events/batch_id={int(batch_id)}")
    repair_events(invalid, warehouse_inventory).write.mode("overwrite").parquet(path)
    repaired = landing.spark.read.parquet(path)
    recovered = repaired.where("remaining_reason is null")
    landing.write_batch("silver", silver_rows(enricher.enrich(recovered)), recovery_batch(batch_id))
    others = repaired.where("remaining_reason is not null").select("received.*", "reason", "kafka_timestamp")
    landing.write_batch("dead_letter", dead_letter_rows(others, F.col("kafka_timestamp")), batch_id)
    return repaired

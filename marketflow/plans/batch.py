"""One micro-batch of the order job, shared by the batch jobs and the stream.

``process_batch`` lands one slice of topic records:

1. decode and classify once, and keep the result for reuse (written to the
   output's own folder, or cached in memory if asked for);
2. append bronze (all events) and dead letters (rejected events) for this
   batch id, skipping empty outputs;
3. meanwhile enrich the valid events once and append silver; the marts read
   the written silver rows back;
4. rebuild the marts from this batch (or hand the batch to an all-time
   state keeper) and overwrite the published tables;
5. write the batch's counter row last, marking the batch complete.

Every landing write replaces the batch id's own folder, so a replayed batch
leaves the tables unchanged.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..operators.enrich import Enricher
from ..operators.marts import MARTS, PUBLISHED, build_mart, release
from ..operators.quality import batch_metrics_row, data_quality_mart
from ..operators.rules import classify, split_valid
from ..sinks.landing import Landing, bronze_rows, dead_letter_rows, silver_rows
from ..session import remove_own_path
from ..sources.events import decode_events


@dataclass
class BatchCounts:
    raw: int
    valid: int
    invalid: int
    enriched: int


def publish_marts(landing: Landing, enriched: DataFrame, classified: DataFrame,
                  parallel: int = 4) -> dict[str, DataFrame]:
    """Overwrite the eight published marts from the given rows.

    The eight writes are independent jobs; up to ``parallel`` of them are
    submitted at once so small marts do not wait on each other.
    """
    marts = {MARTS[name].table: build_mart(enriched, name) for name in PUBLISHED}
    marts["analytics_data_quality"] = data_quality_mart(classified)
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for done in [pool.submit(landing.publish, t, m) for t, m in marts.items()]:
                done.result()
    finally:
        for mart in marts.values():
            release(mart)
    return marts


class Stage:
    """Keeps an intermediate result for reuse within one batch.

    ``"table"`` writes it to the shared folder and reads it back: each later
    step reads only the columns and rows that it needs, memory doesn't grow
    with the batch, and lost executors cost nothing. ``"memory"`` caches it;
    building the cache takes longer than decoding, so it suits small batches
    on slow storage.
    """

    def __init__(self, landing: Landing, batch_id: int, how: str = "table"):
        self.landing, self.batch_id, self.how = landing, batch_id, how
        self.kept: list[DataFrame] = []
        self.written: list[str] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        if self.how == "table":
            path = self.landing.path(f"_stage/{name}/batch_id={self.batch_id}")
            df.write.mode("overwrite").parquet(path)
            self.written.append(path)
            return df.sparkSession.read.parquet(path)
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.kept.append(kept)
        return kept

    def release(self) -> None:
        """Free what this batch kept; staged tables it wrote are removed."""
        for df in self.kept:
            df.unpersist()
        for path in self.written:
            remove_own_path(self.landing.spark, path)


def process_batch(records: DataFrame, batch_id: int, enricher: Enricher, landing: Landing,
                  **options) -> BatchCounts:
    """Land one batch of topic records; for ``options`` see ``process_events``."""
    return process_events(decode_events(records, []), batch_id, enricher, landing, **options)


def process_events(events: DataFrame, batch_id: int, enricher: Enricher, landing: Landing,
                   received_at: Column | None = None, marts: str = "batch",
                   state=None, stage: str = "table") -> BatchCounts:
    """Land one batch of decoded events; see the module docstring.

    ``marts``: "batch" rebuilds the marts from this batch alone, "state"
    passes the batch to ``state`` (an ``AllTimeMarts``) which republishes
    all-time marts, "none" skips them. ``stage`` chooses how the classified
    and enriched rows are kept for reuse (see ``Stage``); either way the
    events are computed once.
    """
    keep = Stage(landing, batch_id, stage)
    classified = keep.keep(classify(events), "classified")
    try:
        row = classified.agg(F.count(F.lit(1)).alias("raw"),
                             F.count_if(F.col("reason").isNull()).alias("valid")).first()
        raw, valid_n = int(row["raw"]), int(row["valid"])
        invalid_n = raw - valid_n
        valid, invalid = split_valid(classified)
        enriched_n = 0
        # The landing tables don't depend on each other, so cores that one
        # write leaves idle serve the next.
        with ThreadPoolExecutor(max_workers=2) as pool:
            landed = []
            if raw:
                landed.append(pool.submit(landing.write_batch, "bronze", bronze_rows(classified), batch_id))
            if invalid_n:
                landed.append(pool.submit(landing.write_batch, "dead_letter",
                                          dead_letter_rows(invalid, received_at), batch_id))
            if valid_n:
                # Left joins keep every valid event, so silver is empty exactly
                # when there are no valid events; its row count comes from the
                # write itself, and the marts read the written rows back.
                seen = Observation("silver")
                landing.write_batch("silver", silver_rows(enricher.enrich(valid)).observe(
                    seen, F.count(F.lit(1)).alias("rows")), batch_id)
                enriched_n = int(seen.get["rows"])
                enriched = landing.read_batch("silver", batch_id)
            else:
                enriched = enricher.enrich(valid)
            for done in landed:
                done.result()
        if marts == "batch":
            publish_marts(landing, enriched, classified)
        elif marts == "state":
            state.update(batch_id, enriched, classified)
        counts = BatchCounts(raw, valid_n, invalid_n, enriched_n)
        landing.write_batch("batch_metrics", batch_metrics_row(
            batch_id, raw, enriched_n, invalid_n, events.sparkSession), batch_id)
        return counts
    finally:
        keep.release()

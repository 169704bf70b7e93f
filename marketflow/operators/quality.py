"""Data-quality summaries over classified events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import pct2

NO_ERRORS = "No validation errors"


def reason_counts(classified: DataFrame) -> DataFrame:
    """Rows per reason (null reason = valid). At most one row per rule code,
    so everything downstream of this aggregate is tiny."""
    return classified.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def quality_from_counts(counts: DataFrame) -> DataFrame:
    """The one-row quality mart from per-reason counts (``reason``, ``n``).

    A global aggregate always yields one row, also on empty input.
    """
    invalid = F.col("reason").isNotNull()
    ranked = F.sort_array(F.collect_list(
        F.when(invalid, F.struct((-F.col("n")).alias("k"), F.col("reason").alias("r"),
                                 F.col("n").alias("n")))))
    summary = F.array_join(F.transform(ranked, lambda x: F.concat(x["r"], F.lit(": "),
                                                                  x["n"].cast("string"))), ", ")
    agg = counts.agg(
        F.coalesce(F.sum(F.when(~invalid, F.col("n"))), F.lit(0)).cast("long").alias("valid_events"),
        F.coalesce(F.sum(F.when(invalid, F.col("n"))), F.lit(0)).cast("long").alias("invalid_events"),
        summary.alias("_summary"))
    total = F.col("valid_events") + F.col("invalid_events")
    return agg.select(
        total.alias("total_events"), "valid_events", "invalid_events",
        F.coalesce(pct2(F.col("valid_events"), total), F.lit(0.0)).alias("success_rate"),
        F.coalesce(pct2(F.col("invalid_events"), total), F.lit(0.0)).alias("failure_rate"),
        F.when(F.col("invalid_events") == 0, F.lit(NO_ERRORS))
        .otherwise(F.col("_summary")).alias("error_summary"))


def data_quality_mart(classified: DataFrame) -> DataFrame:
    return quality_from_counts(reason_counts(classified))


def error_summary(classified: DataFrame) -> DataFrame:
    """Rejections per code with a dense rank by frequency, then code.

    The window runs over the per-code counts: at most one row per rule code.
    """
    counts = reason_counts(classified).where(F.col("reason").isNotNull())
    w = Window.orderBy(F.col("n").desc(), F.col("reason"))
    return counts.select("reason", F.col("n").cast("long").alias("rejected_events"),
                         F.row_number().over(w).cast("int").alias("rank"))


def batch_metrics_row(batch_id: int, raw_events: int, enriched_events: int, invalid_events: int,
                      spark) -> DataFrame:
    """One counter row for a processed batch."""
    counts = {"batch_id": batch_id, "raw_events": raw_events, "enriched_events": enriched_events,
              "invalid_events": invalid_events}
    df = spark.range(0, 1, 1, 1).select(*[F.lit(n).cast("long").alias(name) for name, n in counts.items()])
    return df.withColumn("enriched_pct", pct2(F.col("enriched_events"), F.col("raw_events")))


def batch_metrics(classified: DataFrame, enriched: DataFrame, batch_id: int = 0) -> DataFrame:
    """Counters as one lazy row; raw and rejected events are counted in one pass."""
    counts = classified.agg(F.count(F.lit(1)).alias("raw_events"),
                            F.count("reason").alias("invalid_events"))
    row = counts.select(
        F.lit(batch_id).cast("long").alias("batch_id"), "raw_events",
        enriched.select(F.count(F.lit(1))).scalar().alias("enriched_events"), "invalid_events")
    return row.withColumn("enriched_pct", pct2(F.col("enriched_events"), F.col("raw_events")))

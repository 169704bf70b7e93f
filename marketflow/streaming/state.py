"""All-time marts kept across micro-batches.

The latest-batch marts describe one micro-batch; these describe every event
seen so far. State is kept as versioned tables under the job's output:

* ``parts/<mart>/v=<batch>``: additive parts per group (counts, exact sums,
  date bounds, distinct counts), merged with the batch's parts by one aggregate;
* ``members/<mart>/<measure>/batch_id=<batch>/bucket=<hash>``: the (group,
  member) pairs first seen in that batch. A batch reads only the buckets that
  its own members fall into, adds the pairs not found there and counts them;
* ``reasons/v=<batch>``: rejections per code for the quality mart.

Batch N reads version N-1 and writes version N, so a replayed batch rebuilds
the same version and counts nothing twice, and a restart resumes from the
last completed version. What a batch writes grows with the number of groups and
with its new members, not with the members or events seen before.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ..session import path_exists, remove_own_path

from ..operators.marts import (MARTS, PUBLISHED, distinct_members, finish, merge_partials,
                               partials, prepare, release)
from ..operators.quality import quality_from_counts, reason_counts
from ..sinks.landing import Landing


BUCKETS = 64


def bucket_of(member: str) -> Column:
    return F.pmod(F.xxhash64(member), F.lit(BUCKETS)).cast("int")


class AllTimeMarts:
    def __init__(self, landing: Landing, marts: list[str] | None = None, quality: bool = True):
        self.landing = landing
        self.spark: SparkSession = landing.spark
        self.names = PUBLISHED if marts is None else marts
        self.quality = quality
        # State versions this instance wrote, oldest first; superseded ones
        # are removed once two newer versions exist.
        self.written: list[int] = []

    def _path(self, *parts: str) -> str:
        return "/".join([self.landing.path("state"), *parts])

    def _previous_version(self, batch_id: int) -> int | None:
        """The last completed batch before ``batch_id`` (its counter row is
        written after its state)."""
        metrics = self.landing.read("batch_metrics")
        row = metrics.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()
        return None if row[0] is None else int(row[0])

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if path_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def update(self, batch_id: int, enriched: DataFrame, classified: DataFrame,
               parallel: int = 4) -> None:
        """Merge one batch into every mart's state and republish the marts.

        Marts are independent, so up to ``parallel`` of them are updated at
        once.
        """
        prev = self._previous_version(batch_id)
        prepared = prepare(enriched)
        columns = sorted({m for name in self.names for m in distinct_members(MARTS[name]).values()})
        touched = prepared.agg(*[F.collect_set(bucket_of(c)).alias(c) for c in columns]).first().asDict() \
            if columns and prev is not None else {}
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = [pool.submit(self._update_mart, name, batch_id, prev, prepared, touched)
                       for name in self.names]
            if self.quality:
                futures.append(pool.submit(self._update_quality, batch_id, prev, classified))
            for f in futures:
                f.result()
        self._retire(batch_id)

    def _retire(self, batch_id: int) -> None:
        """Remove state versions this instance wrote that no replay can need:
        a replay of batch N reads version N-1, so keep the two newest."""
        if batch_id not in self.written:
            self.written.append(batch_id)
        while len(self.written) > 2:
            old = self.written.pop(0)
            for name in self.names:
                remove_own_path(self.spark, self._path("parts", name, f"v={old}"))
            if self.quality:
                remove_own_path(self.spark, self._path("reasons", f"v={old}"))

    def _new_members(self, name: str, measure: str, batch_id: int, prepared: DataFrame,
                     touched: dict[str, list[int]]) -> DataFrame:
        """Store the (group, member) pairs that no earlier batch had, and
        return how many each group gained."""
        keys, member = list(MARTS[name].keys), distinct_members(MARTS[name])[measure]
        pairs = prepared.where(F.col(member).isNotNull()).select(
            *keys, F.col(member).alias("_member"), bucket_of(member).alias("bucket")).distinct()
        path = self._path("members", name, measure)
        if touched and path_exists(self.spark, path):
            schema = T.StructType([*pairs.schema, T.StructField("batch_id", T.LongType())])
            known = self.spark.read.schema(schema).parquet(path).where(
                (F.col("batch_id") < batch_id) & F.col("bucket").isin(touched[member])).drop("batch_id", "bucket")
            pairs = _join_null_safe(pairs, known, [*keys, "_member"], "left_anti")
        # One task writes a bucket, so their files don't multiply with the tasks.
        pairs.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/batch_id={batch_id}")
        return self.spark.read.schema(pairs.schema).parquet(f"{path}/batch_id={batch_id}") \
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(measure))

    def _update_mart(self, name: str, batch_id: int, prev: int | None, prepared: DataFrame,
                     touched: dict[str, list[int]]) -> None:
        mart = MARTS[name]
        parts = partials(prepared, _without_distincts(mart))
        for measure in distinct_members(mart):
            gained = self._new_members(name, measure, batch_id, prepared, touched)
            parts = _join_null_safe(parts, gained, list(mart.keys)).fillna(0, [measure])
        schema = parts.schema
        if prev is not None:
            parts = self._read(self._path("parts", name, f"v={prev}"), schema).unionByName(parts)
        merged = merge_partials(parts, mart).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        merged.write.mode("overwrite").parquet(self._path("parts", name, f"v={batch_id}"))
        published = finish(self.spark.read.parquet(self._path("parts", name, f"v={batch_id}")), mart)
        try:
            self.landing.publish(mart.table, published)
        finally:
            release(published)

    def _update_quality(self, batch_id: int, prev: int | None, classified: DataFrame) -> None:
        counts = reason_counts(classified)
        if prev is not None:
            old = self._read(self._path("reasons", f"v={prev}"), counts.schema)
            counts = old.unionByName(counts).groupBy("reason").agg(F.sum("n").alias("n"))
        counts.write.mode("overwrite").parquet(self._path("reasons", f"v={batch_id}"))
        stored = self.spark.read.parquet(self._path("reasons", f"v={batch_id}"))
        self.landing.publish("analytics_data_quality", quality_from_counts(stored))


def _without_distincts(mart):
    from dataclasses import replace
    return replace(mart, measures=tuple(m for m in mart.measures
                                        if m not in ("unique_customers", "unique_products")))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on keys where null equals null (null groups are real groups)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])

"""Shards of near-equal size by sampled range splitters.

Records are put in key order. A size-weighted sample of the keys gives the
quantiles at which that order is cut into ranges; ranges that turn out
overfull are sampled again and subdivided. Exact totals per range then place
every record at its offset in the whole order, and the shard follows from
the offset. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.llm.staging import constant, staged
from marketflow.tables import read_table

SAMPLES_PER_RANGE = 32
ROWS_PER_RANGE = 2_000_000


def range_of(key: Column, splitters: list[str]) -> Column:
    """Number of splitters at or below ``key``, found in two steps: first the
    block of splitters, then the place in it."""
    if not splitters:
        return F.lit(0)
    width = max(1, int(len(splitters) ** 0.5))
    blocks = [splitters[i:i + width] for i in range(0, len(splitters), width)]
    block = F.size(F.filter(constant([b[0] for b in blocks], "array<string>"), lambda s: s <= key))
    within = F.size(F.filter(F.element_at(constant(blocks, "array<array<string>>"), block),
                             lambda s: s <= key))
    return F.when(block == 0, 0).otherwise((block - 1) * width + within)


def draw_splitters(rows: DataFrame, rate: float, seed: int) -> list[str]:
    """Draw keys with a chance in proportion to size, and return every
    ``SAMPLES_PER_RANGE``-th of them in order. ``rate`` is draws per unit of
    size, so the expected sample is as large as the caller plans."""
    chance = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    drawn = rows.where(chance < F.col("size") * rate).select("key").distinct()
    keys = sorted(r.key for r in drawn.collect())
    return keys[SAMPLES_PER_RANGE // 2::SAMPLES_PER_RANGE]


def balanced_ranges(rows: DataFrame, n_ranges: int, seed: int):
    """Splitters and exact (bytes, rows) per range, no range over twice the
    mean unless a single key fills it."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    rate = SAMPLES_PER_RANGE * n_ranges / max(total, 1)
    splitters = draw_splitters(rows, rate, seed)
    for attempt in range(1, 5):
        place = range_of(F.col("key"), splitters)
        counts = {r.part: (r.size, r.n) for r in rows.groupBy(place.alias("part"))
                  .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
        overfull = [p for p, (size, n) in counts.items() if n > 1 and size > 2 * total / n_ranges]
        if not overfull:
            break
        inside = rows.where(F.array_contains(constant(overfull, "array<int>"), place))
        finer = set(draw_splitters(inside, rate * 4 ** attempt, seed + attempt)) - set(splitters)
        if not finer:
            break
        splitters = sorted({*splitters, *finer})
    else:
        place = range_of(F.col("key"), splitters)
        counts = {r.part: (r.size, r.n) for r in rows.groupBy(place.alias("part"))
                  .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    return splitters, counts


def shard_by_size(rows: DataFrame, n_shards: int, seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... in the shard).

    ``rows`` has ``key`` (string, the order of the records), ``size`` (long,
    not negative) and any other columns. Shard sizes differ by about one
    record. Records with equal keys stand side by side, so they part only
    where a shard ends; to let a hot group be divided, end its keys with
    something that tells its records apart. No rows give no rows.
    """
    rows = staged(rows, "shard-rows")
    n_ranges = max(8 * n_shards, rows.count() // ROWS_PER_RANGE)
    splitters, counts = balanced_ranges(rows, n_ranges, seed)
    size_before, rows_before, size, n = [], [], 0, 0
    for part in range(len(splitters) + 1):
        size_before.append(size)
        rows_before.append(n)
        more = counts.get(part, (0, 0))
        size, n = size + more[0], n + more[1]

    order = Window.partitionBy("part").orderBy("key", "size")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part = F.col("part") + 1
    middle = (2 * (F.element_at(constant(size_before, "array<bigint>"), part)
                   + F.sum("size").over(running)) - F.col("size"))
    ranked = staged(
        rows.withColumn("part", range_of(F.col("key"), splitters))
        .withColumn("place", F.element_at(constant(rows_before, "array<bigint>"), part)
                    + F.row_number().over(order) - 1)
        .withColumn("shard", F.least(F.lit(n_shards - 1),
                                     F.floor(middle * n_shards / (2 * max(size, 1))).cast("int")))
        .drop("part"), "shard-ranked")
    first = {r.shard: r.place for r in ranked.groupBy("shard").agg(F.min("place").alias("place")).collect()}
    starts = constant([first.get(s, 0) for s in range(n_shards)], "array<bigint>")
    return ranked.withColumn("slot", F.col("place") - F.element_at(starts, F.col("shard") + 1)).drop("place")


def document_rows(docs: DataFrame, *more: Column) -> DataFrame:
    """Key and size of every document, and ``more`` of it.

    Documents are ordered by a hash of their text and then by id: equal texts
    stand together, and a large group of them can still be divided.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.concat(F.lpad(F.hex(F.xxhash64(text)), 16, "0"),
                 F.lpad(F.hex(F.coalesce(F.col("doc_id"), F.lit(-1)).cast("long")), 16, "0")).alias("key"), *more)


def document_shards(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """Shard of every document, by UTF-8 bytes of text plus eight for the id.

    A null text counts as no bytes. Columns: doc_id, size, text_crc32, law,
    shard, slot, grown_shard (always null: adding a shard moves all boundaries).
    """
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")
    return shard_by_size(document_rows(docs, F.col("doc_id"), checksum), n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, path: str, n_shards: int = 24) -> None:
    """Write every row of the documents into one folder per shard, in slot
    order. A column of theirs called ``shard`` is left out."""
    rows = shard_by_size(document_rows(docs, F.struct(*docs.columns).alias("document")), n_shards)
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .select(*[F.col("document")[c].alias(c) for c in docs.columns if c.lower() != "shard"], "shard") \
        .write.partitionBy("shard").parquet(path)


def sharded_documents(spark, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return document_shards(read_table(spark, root, "documents"))

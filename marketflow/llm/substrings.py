"""Removal of long byte strings that occur more than once in a corpus.

Sorting every suffix of a corpus would move hundreds of bytes for each byte
of text. Instead, each 200-byte window picks an anchor by its content alone:
the 64-byte run in it with the smallest hash. Equal windows pick equal
anchors, so every repeat lies around anchors that occur more than once.
Where an anchor's whole surroundings repeat, they are known to be repeated at
once; only the surroundings that differ, at the ends of repeats, are put into
suffix arrays.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.staging import staged
from marketflow.llm.suffixes import repeated_windows
from marketflow.llm.words import MIX, scramble
from marketflow.tables import read_table

LENGTH = 200
ANCHOR = 64
REACH = LENGTH - ANCHOR
CHUNK = 1 << 20
LARGE_GROUP = 4000
PLACE = np.uint64((1 << 30) - 1)


def anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of several texts laid end to end."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = scramble(text.astype(np.uint64) + np.uint64(1))
    for width in (1, 2, 4, 8, 16, 32):
        value = value[:-width] * np.uint64(pow(int(MIX), width, 1 << 64)) + value[width:]
    value = scramble(value)
    # Equal hashes in one window: the last one counts.
    least = (value & ~PLACE) | (PLACE - np.arange(len(value), dtype=np.uint64))
    for width in (1, 2, 4, 8, 16, 32, 64):
        least = np.minimum(least[:-width], least[width:])
    least = np.minimum(least[:-(REACH - 127)], least[REACH - 127:])
    inside = np.ones(len(least), bool)
    for end in ends[:-1].tolist():
        inside[max(0, end - LENGTH + 1):end] = False
    found = least[inside]
    found = found[np.flatnonzero(np.diff(found, prepend=np.uint64(0)))]
    at = np.unique((PLACE - (found & PLACE)).astype(np.int64))
    return at, value[at]


def surroundings(at: int, size: int) -> tuple[int, int]:
    """The stretch of a text that all windows with this anchor cover."""
    return max(0, at - REACH), min(size, at + LENGTH)


def chunks(ids: list, texts: list[bytes]):
    group, size = [], 0
    for item in zip(ids, texts, strict=True):
        group.append(item)
        size += len(item[1])
        if size > CHUNK:
            yield group
            group, size = [], 0
    if group:
        yield group


def anchor_batches(batches):
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        rows = range(batch.num_rows)
        for group in chunks(list(rows), texts):
            joined = b"".join(t for _, t in group)
            ends = np.cumsum([len(t) for _, t in group])
            at, value = anchors(np.frombuffer(joined, np.uint8), ends)
            of = np.searchsorted(ends, at, side="right")
            begin = np.concatenate(([0], ends[:-1]))[of]
            low, high = np.maximum(begin, at - REACH), np.minimum(ends[of], at + LENGTH)
            around = np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in
                                  zip(low.tolist(), high.tolist(), strict=True)), np.uint64, len(at))
            around ^= scramble((at - low).astype(np.uint64))
            # Equal surroundings in one document, as in long runs, make one row.
            order = np.lexsort((at, around, value, of))
            at, begin, around, value, of = (x[order] for x in (at, begin, around, value, of))
            heads = np.flatnonzero(np.append(True, (np.diff(of) != 0) | (np.diff(value) != 0) | (np.diff(around) != 0))
                                   [:len(at)])
            places = pa.ListArray.from_arrays(pa.array(np.append(heads, len(at)), pa.int32()),
                                              pa.array((at - begin).astype(np.int64)))
            ids = batch.column("doc_id").take(pa.array(np.array([i for i, _ in group], np.int64)[of[heads]]))
            yield pa.RecordBatch.from_arrays(
                [ids, places, pa.array(value[heads].view(np.int64)), pa.array(around[heads].view(np.int64))],
                ["doc_id", "places", "anchor", "around"])


def piece_batches(batches):
    """Text around the anchors that have to be compared."""
    for batch in batches:
        schema = pa.schema([("anchor", pa.int64()), ("large", pa.bool_()), batch.schema.field("doc_id"),
                            ("low", pa.int64()), ("asks", pa.bool_()), ("piece", pa.binary())])
        for doc, text, marks in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "compare")), strict=True):
            rows = []
            for mark in marks:
                low, high = surroundings(mark["at"], len(text))
                rows.append({"anchor": mark["anchor"], "large": mark["large"], "doc_id": doc, "low": low,
                             "asks": mark["asks"], "piece": text[low:high]})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)


def merged(spans) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(s) for s in out]


def compare_batches(batches):
    """Rows come sorted by anchor; whole anchors are compared together."""
    def solve(rows, schema):
        owner: dict = {}
        owners = np.array([owner.setdefault(r["doc_id"], len(owner)) for r in rows])
        found = repeated_windows([r["piece"] for r in rows], owners, np.array([r["low"] for r in rows]), LENGTH)
        out = []
        for row, offsets in zip(rows, found, strict=True):
            if row["asks"]:
                out += [{"doc_id": row["doc_id"], "start": row["low"] + a, "end": row["low"] + b}
                        for a, b in merged((o, o + LENGTH) for o in offsets.tolist())]
        return pa.RecordBatch.from_pylist(out, schema=schema)

    group, size, schema = [], 0, None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("doc_id"), ("start", pa.int64()), ("end", pa.int64())])
        for row in batch.to_pylist():
            if size > CHUNK // 4 and row["anchor"] != group[-1]["anchor"]:
                yield solve(group, schema)
                group, size = [], 0
            group.append(row)
            size += len(row["piece"])
    if group:
        yield solve(group, schema)


def compare_windows(pieces: DataFrame) -> DataFrame:
    """The same for anchors with too many surroundings for one task: their
    windows are counted one by one, spread over the cluster by content."""
    windows = pieces.withColumn("o", F.explode(F.sequence(F.lit(0), F.octet_length("piece") - LENGTH))) \
        .withColumn("w", F.substring("piece", F.col("o") + 1, F.lit(LENGTH))) \
        .select("doc_id", "asks", (F.col("low") + F.col("o")).alias("start"),
                F.xxhash64("w").alias("h"), F.xxhash64(F.lit(1), "w").alias("g"))
    place = F.struct("doc_id", "start")
    several = windows.groupBy("h", "g").agg(F.min(place).alias("a"), F.max(place).alias("b")) \
        .where("a <> b").select(F.col("h").alias("of_h"), F.col("g").alias("of_g"))
    return windows.where("asks").join(several, (F.col("h") == F.col("of_h")) & (F.col("g") == F.col("of_g"))) \
        .select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def removal_batches(batches):
    for batch in batches:
        rows = []
        for doc, text, whole, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "whole", "found")),
                                           strict=True):
            spans = merged([surroundings(at, len(text)) for at in whole]
                           + [(s["start"], s["end"]) for s in found or []])
            kept, done = hashlib.sha256(), 0
            for start, end in spans:
                kept.update(text[done:start])
                done = end
            kept.update(text[done:])
            rows.append({"doc_id": doc, "removed": [{"start": a, "end": b} for a, b in spans], "kept": kept.hexdigest()})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            batch.schema.field("doc_id"),
            ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.string())]))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Byte ranges of each text that 200-byte strings found elsewhere cover.

    Texts are taken whole, as UTF-8; a string may repeat in the same document
    and overlap itself, and strings are judged on the input. Null and short
    texts lose nothing. Rows that share an id must hold the same text; their
    text then counts as repeated. Rows without an id are left out. Returns
    doc_id, removed (start and end of each maximal range) and kept (SHA-256 of
    the remaining bytes), one row an id, only for documents that share an anchor
    with others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    found = staged(texts.where(F.octet_length("text") >= LENGTH).mapInArrow(
        anchor_batches, f"doc_id {kind}, places array<bigint>, anchor bigint, around bigint"), "anchors")
    times = F.sum(F.size("places")).alias("n")
    shared = found.groupBy("anchor").agg(times).where("n > 1").select(F.col("anchor").alias("of"))
    found = staged(found.join(shared, F.col("anchor") == F.col("of")).drop("of"), "shared-anchors")

    settings = found.groupBy("anchor", "around").agg(
        times, F.min(F.struct("doc_id", F.col("places")[0].alias("at"))).alias("first"))
    # Only where some surroundings occur once is there anything to find out.
    unclear = settings.groupBy("anchor").agg(F.count("*").alias("settings"), F.min("n").alias("least")) \
        .where("settings > 1 and least = 1").select(F.col("anchor").alias("of"), "settings")
    settings = staged(settings.join(unclear, F.col("anchor") == F.col("of"), "left").drop("of"), "settings")
    repeats = found.join(settings.where("n > 1").select(F.col("anchor").alias("a"), F.col("around").alias("b")),
                         (F.col("anchor") == F.col("a")) & (F.col("around") == F.col("b")))
    compare = settings.where("settings is not null").select("first.doc_id", F.struct(
        "first.at", "anchor", (F.col("n") == 1).alias("asks"), (F.col("settings") > LARGE_GROUP).alias("large"))
        .alias("mark"))
    marks = repeats.select("doc_id", "places").unionByName(compare, allowMissingColumns=True) \
        .groupBy(F.col("doc_id").alias("of")) \
        .agg(F.flatten(F.collect_list("places")).alias("whole"), F.collect_list("mark").alias("compare"))
    marked = staged(texts.join(marks, F.col("doc_id") == F.col("of")).drop("of"), "marked-texts")

    pieces = staged(marked.mapInArrow(piece_batches, f"anchor bigint, large boolean, doc_id {kind}, low bigint, "
                                      "asks boolean, piece binary"), "pieces")
    spans = pieces.where("not large").repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(compare_batches, f"doc_id {kind}, start bigint, end bigint") \
        .unionByName(compare_windows(pieces.where("large")))
    spans = spans.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set(F.struct("start", "end")).alias("found"))
    return marked.join(spans, F.col("doc_id") == F.col("of"), "left").drop("of").mapInArrow(
        removal_batches, f"doc_id {kind}, removed array<struct<start:bigint,end:bigint>>, kept string") \
        .dropDuplicates(["doc_id"])


def documents_without_repeats(spark, root: str) -> DataFrame:
    """What each document loses when strings of 200 bytes found elsewhere are removed."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    removed = repeated_strings(docs).withColumnRenamed("doc_id", "of")
    bytes_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                       F.sha2(text.cast("binary"), 256).alias("whole")) \
        .join(removed, F.col("doc_id") == F.col("of"), "left") \
        .select("doc_id", "n_bytes", F.coalesce(bytes_removed, F.lit(0)).alias("n_removed"),
                F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_spans"),
                F.coalesce("kept", "whole").alias("kept_sha256"))

"""Benchmark passages in training text.

Every test item is cut into windows of consecutive words. The windows go into
an Aho-Corasick automaton over word numbers, so a document is read once however
many items there are. Matching runs over normalised words; hits are mapped back
to offsets in the original. A benchmark too large for one automaton is divided
over several, and what each of them finds is put together.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.workers import kept
from marketflow.tables import read_table

WINDOW = 10
#: Words of benchmark text in one automaton. They take about 350 MB.
PART_WORDS = 800_000

# Lower-cases A-Z and turns every other ASCII character but digits and a-z
# into a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


class Passages:
    """Automaton over all runs of ``length`` words of the items, and whole
    items where they have fewer. Words that no item has are number 0."""

    def __init__(self, items: list[tuple[str, bytes]], length: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            line = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in normal_words(text))
            size = min(length, len(line))
            for at in range(len(line) - size + 1 if line else 0):
                found.setdefault(line[at:at + size], set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        holders: dict[frozenset[str], frozenset[str]] = {}
        while found:
            window, of = found.popitem()
            of = frozenset(of)
            self.automaton.add_word(window, (len(window), holders.setdefault(of, of)))
        if len(self.automaton):
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, positions of the words hit, and the items found."""
        words = normal_words(text)
        items: set[str] = set()
        steps = np.zeros(len(words) + 1, np.int64)
        if words and len(self.automaton):
            for end, (length, of) in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
                steps[end - length + 1] += 1
                steps[end + 1] -= 1
                items |= of
        return len(words), np.flatnonzero(np.cumsum(steps)[:-1] > 0), items


def original_spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of the original text that hold the hit words, one for each
    run of neighbouring words."""
    if not len(hit):
        return []
    inside = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
    edge = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cut = np.flatnonzero(np.diff(hit) > 1)
    first, last = np.concatenate(([0], cut + 1)), np.concatenate((cut, [len(hit) - 1]))
    return list(zip(starts[hit[first]].tolist(), ends[hit[last]].tolist(), strict=True))


FOUND = "hit array<bigint>, items array<string>, spans array<struct<start:bigint,end:bigint>>"
FOUND_TYPES = [("hit", pa.list_(pa.int64())), ("items", pa.list_(pa.string())),
               ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]


def scan_batches(items: list[tuple[str, bytes]], length: int):
    version = xxhash.xxh3_128_hexdigest(repr((length, items)))

    def run(batches):
        passages = kept("passages", version, lambda: Passages(items, length))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or b""
                n_words, hit, of = passages.scan(text)
                rows.append({"n_words": n_words, "hit": hit.tolist(), "items": sorted(of),
                             "spans": [{"start": a, "end": b} for a, b in original_spans(text, hit)]})
            found = pa.RecordBatch.from_pylist(rows, schema=pa.schema([("n_words", pa.int64()), *FOUND_TYPES]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("of_text"), *found.columns],
                ["doc_id", "of_text", *found.schema.names])
    return run


def merged(results: list[dict]) -> dict:
    """One result from those of several automata over the same text."""
    runs = []
    for found in results:
        cut = [i for i in range(1, len(found["hit"])) if found["hit"][i] > found["hit"][i - 1] + 1]
        first, last = [0, *cut], [*cut, len(found["hit"])]
        runs += [(found["hit"][a], found["hit"][b - 1], s["start"], s["end"])
                 for a, b, s in zip(first, last, found["spans"], strict=False)]
    joined: list[list[int]] = []
    for low, high, start, end in sorted(runs):
        if joined and low <= joined[-1][1] + 1:
            joined[-1][1], joined[-1][3] = max(high, joined[-1][1]), max(end, joined[-1][3])
        else:
            joined.append([low, high, start, end])
    return {"hit": [i for low, high, _, _ in joined for i in range(low, high + 1)],
            "items": sorted({i for found in results for i in found["items"]}),
            "spans": [{"start": start, "end": end} for _, _, start, end in joined]}


def merge_batches(batches):
    for batch in batches:
        found = pa.RecordBatch.from_pylist([merged(r.as_py()) for r in batch.column("found")],
                                           schema=pa.schema(FOUND_TYPES))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), batch.column("copies"), *found.columns],
            ["doc_id", "n_words", "copies", *found.schema.names])


def cut_batches(most: int, length: int):
    """Cut items into pieces that start ``most`` words apart and overlap, so
    that every run of ``length`` words lies whole in one piece."""
    def run(batches):
        for batch in batches:
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text"), strict=True):
                words = normal_words(text.as_py())
                for at in range(0, max(1, len(words) - length + 1) if words else 0, most):
                    piece = words[at:at + most + length - 1]
                    yield pa.RecordBatch.from_pydict({"item": [item], "words": [len(piece)],
                                                      "text": pa.array([b" ".join(piece)], pa.binary())})
    return run


def find_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW,
                   part_words: int = PART_WORDS) -> DataFrame:
    """Words of each document that lie inside any window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; rows without an id or a word
    match nothing, and rows that share an id count as one item. About
    ``part_words`` words of it travel with each task; for a larger benchmark
    the documents are read once for each such part, and long items are cut
    across parts. Returns, for every row of ``docs``, doc_id, n_words, hit
    (word positions), items (ids as strings) and spans (byte ranges in the
    original text). Null text has no words; documents may share an id.
    """
    pieces = benchmark.where("item_id is not null and text is not null") \
        .select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(cut_batches(max(1, part_words // 16), length), "item string, words bigint, text binary")
    n_parts = max(1, -(-(pieces.agg(F.sum("words")).first()[0] or 0) // part_words))
    of_part = F.pmod(F.xxhash64("item", "text"), F.lit(n_parts))
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("of_text"), F.col("text").cast("binary").alias("text"))
    scans = []
    for part in range(n_parts):
        items = sorted((r.item, bytes(r.text)) for r in pieces.where(of_part == part).collect())
        scans.append(texts.mapInArrow(scan_batches(items, length),
                                      f"doc_id {kind}, of_text bigint, n_words bigint, {FOUND}"))
    if n_parts == 1:
        return scans[0].drop("of_text")
    # The first part counts the rows; of the others only hits matter.
    parts = [scans[0].withColumn("copies", F.lit(1)),
             *(s.where(F.size("hit") > 0).withColumn("copies", F.lit(0)) for s in scans[1:])]
    together = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "of_text", "n_words").agg(
        F.sum("copies").alias("copies"), F.collect_set(F.struct("hit", "items", "spans")).alias("found"))
    return together.mapInArrow(merge_batches, f"doc_id {kind}, n_words bigint, copies bigint, {FOUND}") \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """The documents without a passage of a benchmark item, with all columns.

    An item of fewer than ``length`` words may be a common phrase, so it only
    counts where such items make up more than half of a document's words.
    """
    n_words = F.regexp_count(F.col("text").cast("string"), F.lit(r"[0-9A-Za-z\P{ASCII}]+"))
    found = find_benchmark(docs, benchmark.where(n_words >= length), length).where(F.size("hit") > 0).select("doc_id")
    short = benchmark.where(n_words.between(1, length - 1))
    if not short.isEmpty():
        found = found.union(find_benchmark(docs, short, length).where(2 * F.size("hit") > F.col("n_words"))
                            .select("doc_id"))
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark, root: str) -> DataFrame:
    """Benchmark contamination of every document."""
    found = find_benchmark(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"), "spans")

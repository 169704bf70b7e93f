"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text at certain byte offsets. Where both cut, a group of
tokens of one covers exactly the same bytes as a group of the other. The two
sorted lists of ends are merged to find these places. Diagonals through the
merge split it into pieces of equal work, whatever the length of a text; all
pieces advance together, and groups that cross from one piece to the next are
stitched. Linked tokens are then counted over the whole corpus.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.staging import staged
from marketflow.llm.workers import kept
from marketflow.tables import read_table

PIECE = 256
BLOCK_CHARS = 1_500_000
MAX_WORDS = 200_000
SPACE = "▁"
SPECIAL = b"<|endoftext|>"
# How byte-level BPE tells words apart.
A_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Both tokenizers always part here: at the space or line break after a visible character.
WORD_START = re.compile(r"(?<=\S)(?=[ \n])")

GROUP = "array<struct<a:array<int>,b:array<int>>>"


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``a`` and of ``b`` lie at or before each value that both
    have. Both are strictly increasing."""
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    diagonal = np.arange(0, total, piece)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        ahead = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(ahead, middle + 1, low), np.where(ahead, high, np.minimum(high, middle))
    i, j = low, diagonal - low
    steps = []
    for _ in range(piece):
        next_a, next_b = a[np.minimum(i, len(a) - 1)], b[np.minimum(j, len(b) - 1)]
        running = i + j < total
        from_a = running & (i < len(a)) & ((j == len(b)) | (next_a <= next_b))
        from_b = running & ~from_a
        shared = from_b & (i > 0) & (a[np.maximum(i, 1) - 1] == next_b)
        i, j = i + from_a, j + from_b
        steps.append(np.where(shared, i, -1))
    found = np.array(steps).T.ravel()
    in_a = found[found >= 0]
    return in_a, np.searchsorted(b, a[in_a - 1], "right")


def expanded(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each run of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Aligned:
    """Words aligned so far, by number: token counts, groups and linked ids."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(c): c for c in plain} | {
            chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
        ids = json.loads(byte_level)["model"]["vocab"]
        ranks = {bytes(map(shown.__getitem__, t)): i for t, i in ids.items() if all(c in shown for c in t)}
        self.a = tiktoken.Encoding("a", pat_str=A_WORDS, mergeable_ranks={
            t: i for t, i in ranks.items() if t != SPECIAL}, special_tokens={})
        self.a_bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_lengths, self.b_lengths = list(map(len, self.a_bytes)), list(map(len, self.b_bytes))
        self.a_sizes, self.b_sizes = np.array(self.a_lengths), np.array(self.b_lengths)
        self.space = self.b.piece_to_id(SPACE)
        self.shown = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)
        self.link_starts = np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)
        self.times = np.zeros(0, np.int64)

    def b_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of words as they stand in a text. The tokenizer puts a space
        before what it is given, so that one is taken off again."""
        given = self.b.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        return [[self.space] if w == " " else ids if w[0] == " " else ids[1:]
                for w, ids in zip(words, given, strict=True)]

    def given_back(self, a: list[list[int]], b: list[list[int]], words: list[bytes]) -> bool:
        """Whether the tokens of both tokenizers spell the words, each by itself."""
        sizes, text = list(map(len, words)), b"".join(words)
        return all(b"".join(map(table.__getitem__, chain.from_iterable(ids))) == text
                   and [sum(map(lengths.__getitem__, part)) for part in ids] == sizes
                   for ids, table, lengths in ((a, self.a_bytes, self.a_lengths), (b, self.b_bytes, self.b_lengths)))

    def learn(self, words: list[str]) -> None:
        """Align new words. One that either tokenizer doesn't give back byte
        for byte gets a negative token count."""
        a, b = list(map(self.a.encode_ordinary, words)), self.b_ids(words)
        raw = [word.encode("utf-8", "replace") for word in words]
        if not self.given_back(a, b, raw):
            for i, word in enumerate(raw):
                if not self.given_back(a[i:i + 1], b[i:i + 1], [word]):
                    a[i], b[i] = [], []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(words)) for ids in (a, b))
        flat_a, flat_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        upto_a, upto_b = shared_ends(np.cumsum(self.a_sizes[flat_a]), np.cumsum(self.b_sizes[flat_b]))
        size_a, size_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
        of_word = np.repeat(np.arange(len(words)), n_a)[upto_a - 1]
        n_groups = np.bincount(of_word, minlength=len(words))
        n_links = np.bincount(of_word, size_a * size_b, len(words)).astype(np.int64)
        self.counts = np.concatenate((self.counts, np.stack((
            np.where(n_a == 0, -1, n_a), n_b, n_groups, n_links), axis=1)))

        # Each id is shown with the mark that follows it, group by group.
        shown = np.empty(len(flat_a) + len(flat_b), np.int64)
        shown[np.arange(len(flat_a)) + np.repeat(upto_b - size_b, size_a)] = 3 * flat_a
        shown[np.arange(len(flat_b)) + np.repeat(upto_a, size_b)] = 3 * flat_b
        shown[upto_a + upto_b - size_b - 1] += 1
        shown[upto_a + upto_b - 1] += 2
        parts = list(map(self.shown.__getitem__, shown.tolist()))
        last = np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(parts[start:end]) for start, end in zip([0, *last], last, strict=False)]

        pairs, times, per_group = linked_ids(flat_a, flat_b, size_a, size_b)
        per_word = np.bincount(of_word, per_group, len(words)).astype(np.int64)
        self.link_starts = np.concatenate((self.link_starts, self.link_starts[-1] + np.cumsum(per_word)))
        self.links, self.times = np.concatenate((self.links, pairs)), np.concatenate((self.times, times))
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words)), strict=True))

    def of(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of the words of each text."""
        parts = [WORD_START.split(" " + text) if text else [] for text in texts]
        if len(self.numbers) > MAX_WORDS:
            self.clear()
        new = {word: None for part in parts for word in part if word not in self.numbers}
        if new:
            self.learn(list(new))
        return [np.fromiter(map(self.numbers.__getitem__, part), np.int64, len(part)) for part in parts]


def linked_ids(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray):
    """Distinct id pairs of each group as one number, how often each occurs,
    and how many a group has. Repeated ids are counted before they are
    paired, so a long run of one token stays small."""
    sides = []
    for ids, sizes in ((a, size_a), (b, size_b)):
        keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) << 32 | ids, return_counts=True)
        distinct = np.bincount(keys >> 32, minlength=len(sizes))
        sides.append((keys & 0xFFFFFFFF, times, distinct, np.cumsum(distinct) - distinct))
    (ids_a, times_a, n_a, _), (ids_b, times_b, n_b, start_b) = sides
    group = np.repeat(np.arange(len(size_a)), n_a)
    left = np.repeat(np.arange(len(ids_a)), n_b[group])
    right = np.repeat(start_b[group], n_b[group]) + expanded(n_b[group])
    return ids_a[left] << 32 | ids_b[right], times_a[left] * times_b[right], n_a * n_b


def runs_of(starts: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the entries of each numbered run, and the runs' sizes."""
    sizes = starts[numbers + 1] - starts[numbers]
    return np.repeat(starts[numbers], sizes) + expanded(sizes), sizes


def listed(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)).cast(kind))


def blocks(batches):
    """Rows in blocks of bounded text length."""
    for batch in batches:
        size, start = 0, 0
        lengths = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
        for end, length in enumerate(lengths, 1):
            size += length
            if size >= BLOCK_CHARS or end == len(lengths):
                yield batch.slice(start, end - start)
                size, start = 0, end


def align_block(aligned: Aligned, batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per document and one that lists its words' linked ids and in how
    many of the documents they occur."""
    numbers = aligned.of(batch.column("text").to_pylist())
    numbers = [n if (aligned.counts[n, 0] >= 0).all() else n[:0] for n in numbers]
    used, local = np.unique(np.concatenate(numbers), return_inverse=True)
    at, sizes = runs_of(aligned.link_starts, used)
    pairs, pair_of = np.unique(aligned.links[at], return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    holders = np.zeros(len(pairs), np.int64)
    words, groups, first = [], [], 0
    for part in numbers:
        words.append(np.unique(local[first:first + len(part)], return_counts=True))
        first += len(part)
        holders[np.unique(pair_of[runs_of(starts, words[-1][0])[0]])] += 1
        groups.append("".join(map(aligned.groups.__getitem__, part.tolist()))[:-1])
    n = len(numbers)
    totals = np.array([aligned.counts[part].sum(axis=0) for part in numbers]).T
    of_block = [pairs, holders, sizes, pair_of, aligned.times[at]]
    block = pa.array([batch.column("row")[0].as_py()] * (n + 1), pa.int64())
    return pa.RecordBatch.from_arrays(
        [block, *(pa.concat_arrays([c, pa.nulls(1, c.type)]) for c in (
            batch.column("doc_id"), batch.column("row"), *(pa.array(t, pa.int64()) for t in totals),
            pa.array(groups, pa.string()), *(listed(side, pa.int32()) for side in zip(*words, strict=True)))),
         *(pa.concat_arrays([pa.nulls(n, pa.list_(t)), listed([c], t)])
           for c, t in zip(of_block, [pa.int64(), *[pa.int32()] * 4], strict=True))], BLOCK_COLUMNS)


def align_blocks(byte_level: str, pieces: bytes):
    def run(batches):
        aligned = kept("alignment", hash((byte_level, pieces)), lambda: Aligned(byte_level, pieces))
        for batch in blocks(batches):
            yield align_block(aligned, batch)
        # The worker waits for later stages with the tokenizers alone.
        aligned.clear()
        pa.default_memory_pool().release_unused()
    return run


BLOCK_COLUMNS = ["block", "doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "words", "times",
                 "pairs", "holders", "word_links", "link_pairs", "link_times"]


def flat(table: pa.Table, column: str) -> np.ndarray:
    """All entries of a column of lists, one list after the other."""
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given sizes."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))])


def total_links(documents: pa.Table, counted: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts over the links of one block's documents."""
    of_block = documents.filter(pc.is_valid(documents["pairs"]))
    documents = documents.filter(pc.is_valid(documents["row"]))
    holders, best = np.zeros((2, len(flat(of_block, "pairs"))), np.int64)
    at = counted["pair_at"].to_numpy()
    holders[at], best[at] = counted["holders"].to_numpy(), counted["best"].to_numpy()
    pair_of, times, links = (flat(of_block, c) for c in ("link_pairs", "link_times", "word_links"))
    words, often = flat(documents, "words"), flat(documents, "times")
    n_words = pc.list_value_length(documents["words"]).to_numpy()
    out = [run_sums(run_sums(value[pair_of] * times, links)[words] * often, n_words) for value in (holders, best)]
    return documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]) \
        .append_column("count_sum", pa.array(out[0], pa.int64())).append_column("n_best", pa.array(out[1], pa.int64()))


def aligned_blocks(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        align_blocks(byte_level, pieces),
        f"block bigint, doc_id {kind}, row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "groups string, words array<int>, times array<int>, pairs array<bigint>, holders array<int>, "
        "word_links array<int>, link_pairs array<int>, link_times array<int>")


def align_documents(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """The groups of tokens that cover the same bytes of each text.

    ``byte_level`` is the text of a byte-level BPE tokenizer file (A) and
    ``pieces`` the content of a sentence-piece model (B) that puts a space
    before each text; A gets the same space. Null and empty texts, and those
    that a tokenizer doesn't give back byte for byte, have no groups.
    Returns doc_id and groups, each with the ids of ``a`` and of ``b``.
    """
    def ids(part, side):
        return F.split(F.split_part(part, F.lit("|"), F.lit(side)), ",").cast("array<int>")

    parts = F.when(F.col("groups") == "", F.array().cast("array<string>")).otherwise(F.split("groups", ";"))
    return aligned_blocks(docs, byte_level, pieces).where("row is not null").select(
        "doc_id", F.transform(parts, lambda p: F.struct(ids(p, 1).alias("a"), ids(p, 2).alias("b")))
        .cast(GROUP).alias("groups"))


def link_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """How well the tokenizers agree on each document, judged by all of them.

    Tokens of A and B in one group are linked. A pair of ids counts once for
    each document that links it. Rows are told apart by their place in the
    input, so ids may be null or repeat.

    Returns doc_id, n_a, n_b, n_groups, n_links, groups_sha256, count_sum (the
    counts summed over the document's links) and n_best (links whose count is
    the highest of their A id). Pairs are counted per block of documents
    first, and each block gets back only the counts of its own pairs.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    rows = staged(aligned_blocks(docs, byte_level, pieces).withColumn("groups_sha256", digest).drop("groups"),
                  "alignment")
    pairs = rows.where("pairs is not null").select(
        "block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("pair_at", "one")) \
        .select("block", "pair_at", F.col("one.pairs").alias("pair"), F.col("one.holders").alias("n"))
    counts = staged(pairs.groupBy("pair").agg(F.sum("n").alias("holders")), "alignment-pairs")
    # At most one row for each id of the vocabulary.
    highest = F.broadcast(counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("holders").alias("most")))
    judged = counts.join(highest, F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "holders", (F.col("holders") == F.col("most")).cast("long").alias("best"))
    counted = pairs.join(judged, "pair").select(
        F.col("block").alias("of_block"), "pair_at", "holders", "best")
    return rows.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(
        total_links, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "groups_sha256 string, count_sum bigint, n_best bigint")


def aligned_documents(spark, root: str, tokenizers: str | None = None) -> DataFrame:
    """Agreement of a byte-level and a sentence-piece tokenizer on all documents."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return link_tokens(read_table(spark, root, "documents"), byte_level, pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

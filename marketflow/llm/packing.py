"""Packing tokenized documents into training sequences along a Hilbert curve.

Every document gets a place in a space of four dimensions, the mean of
random vectors assigned to its tokens, so that similar texts lie close together.
A Hilbert curve through that space puts all documents in one order in which
neighbours are alike. Laid end to end in this order and cut every 4096
tokens, they fill the sequences without padding.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.staging import constant, staged
from marketflow.llm.workers import kept
from marketflow.tables import read_table

LENGTH = 4096
DIMENSIONS, BITS = 4, 15
REACH = 2.0
MAX_WORDS = 1_000_000
TOKENS_AT_ONCE = 1_000_000
END_ID = 2
#: Letters that end at an ASCII character are a word of their own.
LETTERS = re.compile(r"([^\W\d_]+)(?=[\x00-\x7f]|\Z)")


class WordIds(dict):
    """Ids of each word as bytes, remembered between documents."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)

    def ids(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            return [token.id for token in self.tokenizer.model.tokenize(word.lower())]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        letters = LETTERS.match(word)
        if letters and letters.end() < len(word):
            value = self[word[:letters.end()]] + self[word[letters.end():]]
        else:
            value = np.array(self.ids(word), "<u2").tobytes()
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = value
        return value

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def hilbert_keys(places: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole coordinates below
    2^``bits``. From the coarsest bit on, the lower bits are mirrored or
    swapped as the curve turns; a Gray code then orders the corners."""
    axes = [places[:, i].astype(np.int64) for i in range(places.shape[1])]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(places), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(len(places), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit & 1)
    return key


def place_of(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    total = sum(vectors[ids[i:i + TOKENS_AT_ONCE]].sum(axis=0, dtype=np.float64)
                for i in range(0, len(ids), TOKENS_AT_ONCE))
    spread = np.clip(total / len(ids) / REACH + 0.5, 0, 1 - 2.0 ** -BITS)
    return (spread * (1 << BITS)).astype(np.int64)


def tokenized(tokenizer: str, seed: int):
    def run(batches):
        words = kept("packing", hash(tokenizer), lambda: WordIds(tokenizer))
        vectors = np.random.default_rng(seed).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)
        end = np.array([END_ID], "<u2").tobytes()
        for batch in batches:
            ids = [words.of(text or "") + end for text in batch.column("text").to_pylist()]
            places = [place_of(np.frombuffer(part, "<u2"), vectors) for part in ids]
            keys = hilbert_keys(np.array(places).reshape(-1, DIMENSIONS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(keys, pa.int64()),
                 pa.array([len(part) // 2 for part in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "row", "key", "n", "ids"])
    return run


def summed(batches):
    """Tokens before each row within its partition."""
    before = 0
    for batch in batches:
        n = batch.column("n").to_numpy()
        upto = before + np.cumsum(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("part"), pa.array(upto - n), batch.column("n")],
            ["row", "part", "before", "n"])
        before = upto[-1] if len(n) else before


def cuts(total: int, length: int) -> np.ndarray:
    """Where the sequences after the last full one end. What is left over is
    split by powers of two, which need no padding."""
    left = total % length
    sizes = [1 << bit for bit in range(left.bit_length() - 1, -1, -1) if left >> bit & 1]
    return total - left + np.cumsum([0, *sizes])


def cut_pieces(total: int, length: int):
    tail = cuts(total, length)

    def run(batches):
        for batch in batches:
            out = []
            for doc, place, n, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "place", "n", "ids")),
                                          strict=True):
                full = np.arange((place // length + 1) * length, min(place + n, tail[0]), length)
                starts = np.concatenate(([place], full, tail[(tail > place) & (tail < place + n)]))
                wide = np.frombuffer(ids, "<u2").astype("<u4")
                for start, end in zip(starts.tolist(), [*starts[1:].tolist(), place + n], strict=True):
                    late = int(np.searchsorted(tail, start, "right")) - 1
                    sequence, first = (start // length, start // length * length) if late < 0 \
                        else (int(tail[0]) // length + late, int(tail[late]))
                    out.append((doc, start - place, end - start, wide[start - place:end - place].tobytes(), n,
                                sequence, start - first))
            columns = list(zip(*out, strict=True)) or [[]] * 7
            kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, seed: int = 5) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    ``tokenizer`` is the text of a tokenizer file with at most 65,536 ids
    that drops white space, so that words can be encoded one by one. Each
    document ends with id 2; a null or empty text is that id alone. Rows are
    told apart by their place in the input, so ids may be null or repeat.
    Equal texts lie side by side. Only the last sequences are shorter than
    ``length``; their sizes are powers of two.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids (little-endian 32-bit numbers), doc_tokens, sequence_id and
    offset (tokens before it in the sequence). No documents give no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = staged(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        tokenized(tokenizer, seed), f"doc_id {kind}, row bigint, key bigint, n bigint, ids binary"), "pack-tokens")
    placed = staged(
        rows.select("row", "key", "n").repartitionByRange("key", "row").sortWithinPartitions("key", "row")
        .select("row", "n", F.spark_partition_id().alias("part"))
        .mapInArrow(summed, "row bigint, part int, before bigint, n bigint"), "pack-places")
    totals = {r.part: r.n for r in placed.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    starts, total = [], 0
    for part in range(max(totals, default=-1) + 1):
        starts.append(total)
        total += totals.get(part, 0)
    place = F.element_at(constant(starts, "array<bigint>"), F.col("part") + 1) + F.col("before")
    return rows.select("doc_id", "row", "n", "ids").join(placed.select("row", place.alias("place")), "row") \
        .mapInArrow(cut_pieces(total, length),
                    f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                    "sequence_id bigint, offset bigint")


def packed_documents(spark, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens, with a checksum of each piece's ids."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = pack_documents(read_table(spark, root, "documents"), file.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")

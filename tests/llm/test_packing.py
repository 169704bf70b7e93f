"""Packed sequences against the tokenizer itself, and the order of the curve."""

import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketflow.llm.packing import hilbert_keys, pack_documents
from tests.conftest import table_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def check_pieces(pieces, texts, length):
    """Every id once, sequences without gaps, and only powers of two left unfilled."""
    direct = Tokenizer.from_file(PATH)
    rows, sequences = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.length > 0
        rows.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    expected = direct.encode_batch([t or "" for t in texts.values()], add_special_tokens=False)
    assert set(rows) == set(texts)
    for doc, encoded in zip(texts, expected, strict=True):
        parts = sorted(rows[doc], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*encoded.ids, 2], doc
        assert [p.start for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    assert sorted(sequences) == list(range(len(sequences)))
    sizes = []
    for number in sorted(sequences):
        size = 0
        for p in sorted(sequences[number], key=lambda p: p.offset):
            assert p.offset == size
            size += p.length
        sizes.append(size)
    full = [s for s in sizes if s == length]
    assert sizes[:len(full)] == full and all(s & (s - 1) == 0 and s < length for s in sizes[len(full):])


@pytest.mark.parametrize("length", [4096, 7])
def test_odd_texts(spark, tokenizer, length):
    texts = [None, "", " ", "Same text.", "Same text.", "don't <|endoftext|> stop", "a b c\x1fd\r\n\te",
             "é ́x ﬁ İΣΑΣ ΟΔΟΣ", "中文字符" * 300, "word " * 9000, "x" * 5000]
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, row int, part int").repartition(3)
    check_pieces(pack_documents(docs, tokenizer, length).collect(), dict(enumerate(texts)), length)
    assert pack_documents(docs.limit(0), tokenizer, length).collect() == []


def test_repeated_and_missing_ids(spark, tokenizer):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (None, "two"), (None, None)], "doc_id bigint, text string")
    pieces = pack_documents(docs, tokenizer).collect()
    assert sum(p.length for p in pieces) == 7
    assert sorted(str(p.doc_id) for p in pieces if p.start == 0) == ["1", "1", "None", "None"]


def test_stored_documents(spark, tokenizer):
    docs = spark.read.parquet(os.path.join(table_dir("sf0.001"), "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    check_pieces(pack_documents(docs, tokenizer).collect(), texts, 4096)


def test_alike_texts_share_sequences(spark, tokenizer):
    """Made-up texts on five subjects: neighbours in a sequence share theirs far more often than by chance."""
    rnd = random.Random(1)
    subjects = [[f"{a}{b}" for b in "abcdefghij"] for a in ("river", "engine", "bread", "violin", "planet")]
    texts = [(i, " ".join(rnd.choices(subjects[i % 5], k=80))) for i in range(300)]
    pieces = pack_documents(spark.createDataFrame(texts, "doc_id bigint, text string"), tokenizer).collect()
    order = [p.doc_id for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)) if p.start == 0]
    same = sum(a % 5 == b % 5 for a, b in itertools.pairwise(order))
    assert same > 0.9 * len(order)

"""Aligned tokens against whole texts encoded at once and compared byte by byte."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from marketflow.llm import alignment
from marketflow.llm.alignment import align_documents, link_tokens, shared_ends
from tests.conftest import table_dir

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def models():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return byte_level, file.read()


@pytest.mark.parametrize("piece", [1, 2, 7, 256])
def test_shared_ends(piece):
    rnd = random.Random(piece)
    for _ in range(60):
        top = rnd.randrange(1, 80)
        a, b = (np.array(sorted(rnd.sample(range(top), rnd.randrange(top + 1))), np.int64) for _ in "ab")
        both = sorted(set(a.tolist()) & set(b.tolist()))
        in_a, in_b = shared_ends(a, b, piece)
        assert in_a.tolist() == [(a <= v).sum() for v in both]
        assert in_b.tolist() == [(b <= v).sum() for v in both]


def whole_groups(texts, models):
    a, b = Tokenizer.from_str(models[0]), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    letters = {}
    for text in map(chr, [*range(256), *range(256, 2048, 64), *range(2048, 55000, 2048), 61440,
                          *range(65536, 1114112, 65536)]):
        shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)[0][0]
        letters.update(zip(shown, text.encode(), strict=True))
    out = []
    for text in texts:
        groups = []
        if text:
            raw = (" " + text).encode()
            one = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            two = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                   for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]
            if b"".join(t for _, t in one) == raw == b"".join(t for _, t in two):
                cuts = []
                for side in (one, two):
                    end = 0
                    cuts.append({(end := end + len(t)) for _, t in side})
                both = sorted(cuts[0] & cuts[1])
                groups = [([], []) for _ in both]
                for side, tokens in enumerate((one, two)):
                    end, at = 0, 0
                    for i, t in tokens:
                        end += len(t)
                        groups[at][side].append(i)
                        at += end == both[at]
        out.append(groups)
    return out


def check(found, texts, models):
    groups = whole_groups(texts, models)
    links = [Counter((x, y) for a, b in part for x in a for y in b) for part in groups]
    count = Counter(pair for part in links for pair in part)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    for i, part in enumerate(groups):
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in part)
        r = found[i]
        assert r.groups_sha256 == (hashlib.sha256(shown.encode()).hexdigest() if part else ""), repr(texts[i])[:80]
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in part), sum(len(b) for _, b in part), len(part))
        assert r.n_links == sum(links[i].values())
        assert r.count_sum == sum(n * count[pair] for pair, n in links[i].items())
        assert r.n_best == sum(n for pair, n in links[i].items() if count[pair] == most[pair[0]])


TEXTS = [None, "", " ", "  ", "\n", "a", "Same words here.", "Same words here.", " two  three   four \n five\n\n  six \n",
         "tabs\tand\r\nreturns;\r\n )\r x", "don't <|endoftext|> </s> <s> <0x41>", "a▁b", "é ́x ﬁ 中文字符中文 😀👍🏽‍",
         "a b 　 c\x1f d\x1c\n e", "a" * 3000, "=-" * 900 + "\n", "x \n" * 50, "tail ", "0123456789 3.14", "\x00 \x7f"]


@pytest.mark.parametrize("block", [2_000_000, 20])
def test_odd_texts(spark, models, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block)
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, groups string, row int, pair int").repartition(3)
    check({r.doc_id: r for r in link_tokens(docs, *models).collect()}, TEXTS, models)
    found = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in align_documents(docs, *models).collect()}
    assert [found[i] for i in range(len(TEXTS))] == whole_groups(TEXTS, models)
    assert link_tokens(docs.limit(0), *models).collect() == []


def test_repeated_and_missing_ids(spark, models):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (None, "one"), (None, None)], "doc_id bigint, text string")
    found = link_tokens(docs, *models).collect()
    assert sorted((str(r.doc_id), r.count_sum) for r in found) == [("1", 3), ("1", 3), ("None", 0), ("None", 3)]


def test_stored_documents(spark, models):
    docs = spark.read.parquet(os.path.join(table_dir("sf0.001"), "documents.parquet"))
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    found = {r.doc_id: r for r in link_tokens(docs, *models).collect()}
    check([found[i] for i, _ in texts], [t for _, t in texts], models)

"""Document quality by weak supervision.

A few fixed limits fail a document outright. Beyond them, simple rules each
vote good or bad, or abstain. How far each rule can be trusted is not set by
hand: expectation-maximisation estimates it, and the share of good documents,
from how the rules agree over all documents within the limits. A document is
kept when its posterior probability of being good is at least one half.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.staging import staged
from marketflow.llm.words import WordHashes, sequences
from marketflow.tables import read_table

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
MARKS = b"!?.,;:"
NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
SPACE = b" \t\n\r\x0b\x0c"
MIN_WORDS = 50

# Per rule: the measure, the value up to which it votes good, and the value
# from which it votes bad; it abstains between them. Shares are of words,
# lines or bytes.
RULES = (
    ("repeated_words", 0.20, 0.40),
    ("repeated_lines", 0.20, 0.40),
    ("symbols", 0.01, 0.10),
    ("words_without_letters", 0.10, 0.25),
    ("capitals", 0.15, 0.40),
    ("marks", 0.08, 0.20),
    ("longest_word", 60, 200),
    ("sameness", 0.70, 0.90),
)
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Where the estimate starts: the chance of a bad vote, an abstention and a
# good vote. Bad documents tend to break one rule or two, not all of them.
FROM_BAD, FROM_GOOD = (0.2, 0.05, 0.75), (0.003, 0.047, 0.95)
GOOD_SHARE = 0.85


def measure(text: bytes, hashes: WordHashes) -> tuple[tuple[int, ...], str]:
    """The counts named in ``METRICS`` and the votes (+, -, 0 per rule)."""
    words = text.split()
    n = len(words)
    if not n:
        return (0, 0, len(text) - len(text.translate(None, SYMBOLS)), 0, 0), "0" * len(RULES)
    ids = hashes.of(words)
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [x for x in text.split(b"\n") if x.strip(SPACE)]
    dup_lines = len(lines) - len(set(lines))
    repeated = 0
    if n >= 3:
        runs = sequences(ids, 3)
        _, place, count = np.unique(runs, return_inverse=True, return_counts=True)
        twice = count[place] > 1
        if twice.any():
            covered = np.zeros(n, bool)
            for i in range(3):
                covered[i:i + len(twice)] |= twice
            repeated = int(covered.sum())
    size = len(joined)
    values = (repeated / n, dup_lines / len(lines), symbols / n,
              sum(not w.translate(None, NO_LETTERS) for w in words) / n,
              (size - len(joined.translate(None, UPPER))) / size,
              (size - len(joined.translate(None, MARKS))) / size,
              max(map(len, words)),
              1 - len(set(words)) / n if n >= MIN_WORDS else 0.8)
    votes = "".join("+" if v <= good else "-" if v >= bad else "0"
                    for v, (_, good, bad) in zip(values, RULES, strict=True))
    return (n, chars, symbols, dup_lines, repeated), votes


def measure_batches(batches):
    hashes = WordHashes()
    for batch in batches:
        rows = [measure(t or b"", hashes) for t in batch.column("text").to_pylist()]
        counts = np.array([r[0] for r in rows], np.int64).reshape(-1, len(METRICS))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(counts[:, i]) for i in range(len(METRICS))),
             pa.array([r[1] for r in rows], pa.string())],
            ["doc_id", *METRICS, "votes"])


def fit_rules(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Posterior probability of a good document for each pattern of votes,
    given the number of documents behind it (zero is allowed).

    Each rule has its own chance of voting good, bad or not at all on good
    and on bad documents. The estimate starts from rules that
    seldom fail a good document, and one pseudo-vote for that keeps rare votes
    from certainties.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    weight = np.array([patterns[p] for p in names], float)
    votes = np.array([["-0+".index(v) for v in p] for p in names])
    start = np.array([FROM_BAD, FROM_GOOD])
    chance = np.repeat(start[None], votes.shape[1], 0)
    good = GOOD_SHARE
    for _ in range(rounds):
        log = np.log([1 - good, good]) + sum(np.log(chance[r][:, votes[:, r]]).T for r in range(votes.shape[1]))
        post = np.exp(log - log.max(1, keepdims=True))
        post /= post.sum(1, keepdims=True)
        mass = post * weight[:, None]
        updated = np.stack([np.stack([mass[votes[:, r] == v].sum(0) for v in range(3)], 1) + start
                            for r in range(votes.shape[1])])
        updated /= updated.sum(2, keepdims=True)
        moved = np.abs(updated - chance).max()
        chance, good = updated, float(np.clip((mass[:, 1].sum() + 1) / (weight.sum() + 2), 0.5, 0.999))
        if moved < 1e-7:
            break
    return dict(zip(names, post[:, 1].tolist(), strict=True))


def score_quality(docs: DataFrame) -> DataFrame:
    """Counts, rule votes, posterior and verdict of every document.

    Texts are used whole; a null or empty text has no words and fails. Only
    the number of documents per pattern of votes (at most 3 to the power of
    the number of rules) reaches the driver. Columns: doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    votes, posterior.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = staged(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        measure_batches, f"doc_id {kind}, {', '.join(f'{m} bigint' for m in METRICS)}, votes string"),
        "quality-votes")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    passing = F.sum((~failed).cast("long")).alias("n")
    patterns = {r.votes: r.n for r in measured.groupBy("votes").agg(passing).collect()}
    posterior = fit_rules(patterns)
    table = F.from_json(F.lit(json.dumps(posterior)), "map<string,double>")
    return measured.withColumn("base_failed", failed) \
        .withColumn("posterior", F.element_at(table, F.col("votes"))) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= 0.5)) \
        .select("doc_id", *METRICS, "base_failed", "kept", "votes", "posterior")


def documents_quality(spark, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return score_quality(read_table(spark, root, "documents"))

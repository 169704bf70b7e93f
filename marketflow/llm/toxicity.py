"""Toxicity by the nearest labelled documents.

Labelled examples are indexed as TF-IDF vectors over the terms that tell
toxic from clean ones. For each document, the most similar examples are found
exactly, and their labels vote with a weight that falls with distance. A
logistic curve, fitted on the examples themselves, turns votes into
probabilities; the neighbours found serve as evidence.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.tables import read_table

MAX_EXAMPLES = 8000
NEIGHBOURS = 15
BLOCK = 64

WORD = re.compile(r"[^\W\d_]{4,}")


def stems(text: str | None) -> Counter:
    """How many different words start with the same four letters, since
    endings vary and insults are often compounds; a stem that several words
    share is a term of its own besides."""
    counts = Counter(w[:4] for w in set(WORD.findall((text or "").lower())))
    counts.update({stem + "+": n for stem, n in counts.items() if n > 1})
    return counts


def telling_terms(counts: list[Counter], toxic: np.ndarray) -> list[str]:
    """Terms clearly more frequent among toxic examples: at least five times
    the clean share, and over six standard errors apart."""
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    bad, good = Counter(), Counter()
    for terms, label in zip(counts, toxic, strict=True):
        (bad if label else good).update(terms.keys())
    chosen = []
    for term, a in bad.items():
        p, q = a / n_toxic, good[term] / n_clean
        both = (a + good[term]) / (n_toxic + n_clean)
        error = (both * (1 - both) * (1 / n_toxic + 1 / n_clean)) ** 0.5
        if a >= 3 and p >= 5 * q and p - q > 6 * error:
            chosen.append(term)
    return sorted(chosen)


class BlockMaxIndex:
    """Inverted lists cut into blocks, each with its greatest weight."""

    def __init__(self, ids: list, counts: list[Counter], toxic: np.ndarray):
        self.terms = {t: i for i, t in enumerate(telling_terms(counts, toxic))}
        rows = [(i, self.pick(c)) for i, c in enumerate(counts)]
        rows = [(i, c) for i, c in rows if c]
        seen = Counter(t for _, c in rows for t in c)
        self.idf = np.array([np.log(1 + len(counts) / seen[t]) if t in seen else 0.0 for t in range(len(self.terms))])
        vectors = sorted(((max(v, key=v.get), i, v) for i, v in ((i, self.weigh(c)) for i, c in rows)),
                         key=lambda x: x[:2])
        self.ids = [ids[i] for _, i, _ in vectors]
        self.toxic = np.array([toxic[i] for _, i, _ in vectors], float)
        self.n_blocks = -(-len(vectors) // BLOCK)
        self.most = np.zeros((len(self.terms), self.n_blocks))
        lists: dict[tuple[int, int], list] = {}
        for at, (_, _, vector) in enumerate(vectors):
            for term, weight in vector.items():
                lists.setdefault((term, at // BLOCK), []).append((at % BLOCK, weight))
                self.most[term, at // BLOCK] = max(self.most[term, at // BLOCK], weight)
        self.lists = {k: (np.array([a for a, _ in v]), np.array([w for _, w in v])) for k, v in lists.items()}
        self.slope, self.shift = 1.0, 0.0

    def pick(self, counts: Counter) -> dict[int, int]:
        return {self.terms[t]: n for t, n in counts.items() if t in self.terms}

    def weigh(self, counts: dict[int, int]) -> dict[int, float]:
        raw = {t: (1 + np.log(n)) * self.idf[t] for t, n in counts.items()}
        length = sum(w * w for w in raw.values()) ** 0.5
        return {t: w / length for t, w in raw.items()} if length else {}

    def nearest(self, vector: dict[int, float], skip=None) -> list[tuple[float, int]]:
        """The most similar examples by exact cosine, best first. Blocks are
        read in order of the best score they could hold, until none can beat
        what was found."""
        if not vector or not self.n_blocks:
            return []
        bound = sum(w * self.most[t] for t, w in vector.items())
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(best) == NEIGHBOURS and bound[block] < best[-1][0]:
                break
            scores = np.zeros(BLOCK)
            for term, weight in vector.items():
                if (term, block) in self.lists:
                    at, weights = self.lists[term, block]
                    scores[at] += weight * weights
            found = [(float(scores[i]), block * BLOCK + int(i)) for i in np.flatnonzero(scores)]
            best = sorted(best + [f for f in found if skip is None or self.ids[f[1]] != skip],
                          key=lambda x: (-x[0], x[1]))[:NEIGHBOURS]
        return best

    def vote(self, found: list[tuple[float, int]]) -> float:
        """Toxic weight among the neighbours; missing or distant ones count as clean."""
        return sum(s * s * self.toxic[i] for s, i in found) / NEIGHBOURS

    def calibrate(self, votes: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic curve from votes to the chance of a toxic label (Newton's
        method, slightly damped so that a clean split stays finite)."""
        x = np.stack([votes, np.ones(len(votes))], 1)
        w = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            grad = x.T @ (p - toxic) + 0.01 * w
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), grad)
            w -= np.clip(step, -5, 5)
        self.slope, self.shift = max(float(w[0]), 0.0), float(w[1])

    def score(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * vote + self.shift, -30, 30))))


def fit_examples(examples: list[tuple]) -> BlockMaxIndex:
    """Index (id, text, label) rows; each is scored without itself to calibrate."""
    toxic = np.array([bool(label) for _, _, label in examples], bool)
    counts = [stems(text) for _, text, _ in examples]
    index = BlockMaxIndex([i for i, _, _ in examples], counts, toxic)
    votes = np.array([index.vote(index.nearest(index.weigh(index.pick(c)), skip=i))
                      for (i, _, _), c in zip(examples, counts, strict=True)])
    if len(votes):
        index.calibrate(votes, toxic.astype(float))
    return index


def score_batches(index: BlockMaxIndex):
    def run(batches):
        kind = pa.list_(pa.struct([("example", pa.string()), ("similarity", pa.float64()), ("toxic", pa.bool_())]))
        for batch in batches:
            scores, evidence = [], []
            for text in batch.column("text").to_pylist():
                found = index.nearest(index.weigh(index.pick(stems(text))))
                scores.append(index.score(index.vote(found)))
                evidence.append([{"example": str(index.ids[i]), "similarity": s, "toxic": bool(index.toxic[i])}
                                 for s, i in found[:3]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, kind)],
                ["doc_id", "score", "evidence"])
    return run


def score_toxicity(docs: DataFrame, examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Probability that each text is toxic, with its nearest examples.

    ``examples`` has ``doc_id`` (of a document) and ``toxic`` (0 or 1). At
    most ``max_examples`` of them, chosen by a hash of their id, make up the
    index, so its size is bounded. Every text is scored whole; one without a
    telling term, null and empty ones included, has no neighbours and gets
    the base chance of such examples. Returns doc_id, score and evidence.
    """
    chosen = examples.where("doc_id is not null and toxic in (0, 1)") \
        .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    index = fit_examples(sorted(((r.doc_id, r.text or "", r.toxic) for r in rows)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score_batches(index), f"doc_id {kind}, score double, "
        "evidence array<struct<example:string,similarity:double,toxic:boolean>>")


def toxic_documents(spark, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = read_table(spark, root, "labels").where(fold != 0)
    return score_toxicity(read_table(spark, root, "documents"), labels).select(
        "doc_id", (fold == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")

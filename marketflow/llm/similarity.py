"""Components of sets whose Jaccard similarity reaches a threshold.

MinHash bands first bring together sets that may be similar, with so many
bands that a pair at the threshold is practically never missed. Inside each
family that results, an inverted index finds the true links exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.components import star_components
from marketflow.llm.staging import staged
from marketflow.llm.words import MIX, WordHashes, scramble, sequences

BLOCK = 2000


@dataclass(frozen=True)
class Rule:
    """Sets are of ``words``-word runs; two link when 100 * shared is at
    least ``percent`` * united. Signatures are ``bands`` of ``rows`` minima."""

    words: int
    percent: int
    bands: int
    rows: int

    def links(self, shared, size_a, size_b):
        return 100 * shared >= self.percent * (size_a + size_b - shared)


def tuned(words: int, percent: int, miss: float, rows: int) -> Rule:
    """The fewest bands of ``rows`` minima that miss a pair at the threshold
    with a chance below ``miss``."""
    return Rule(words, percent, int(np.ceil(np.log(miss) / np.log(1 - (percent / 100) ** rows))), rows)


def token_set(text: bytes, rule: Rule, hashes: WordHashes) -> np.ndarray:
    return np.unique(sequences(hashes.of(text.lower().split()), rule.words))


def band_values(sets: list[np.ndarray], rule: Rule) -> np.ndarray:
    """One row of band signatures for each non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    factors = scramble(np.arange(1, rule.bands * rule.rows + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(sets), rule.bands), np.uint64)
    for band in range(rule.bands):
        value = np.full(len(sets), band + 1, np.uint64)
        for factor in factors[band * rule.rows:(band + 1) * rule.rows]:
            value = value * MIX + np.minimum.reduceat(flat * factor, starts)
        out[:, band] = scramble(value)
    return out


def sketch_batches(rule: Rule):
    """Size, identity (128 bits) and band signatures of each text's set."""
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [token_set(t or b"", rule, hashes) for t in part.column("text").to_pylist()]
                full = [s for s in sets if len(s)]
                bands = iter(band_values(full, rule).view(np.int64).tolist() if full else [])
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(bands) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    ["id", "n", "identity", "bands"])
    return run


class Index:
    """Inverted lists over a block of sets, searched by T-occurrence."""

    def __init__(self, sets: list[np.ndarray], rule: Rule):
        self.rule = rule
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, self.lists, self.lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Lists stand one after another, each sorted by owner.
        self.slots = np.sort(self.lists * len(sets) + owner)
        self.list_ends = np.cumsum(self.lengths)

    def similar(self, q: int) -> np.ndarray:
        """All sets that link with set ``q``, itself included.

        A partner shares at least T elements, so that it must occur T - L
        times outside the L longest lists. The short lists are merged by
        counting; only what reaches T - L there is looked up in the long ones
        by binary search.
        """
        count = len(self.sizes)
        lists = self.lists[self.ends[q] - self.sizes[q]:self.ends[q]]
        need = -(-self.rule.percent * self.sizes[q] // 100)
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        longest = int(self.lengths[lists[-1]])
        n_long = min(need - 1, int(need / (1 + 0.1 * np.log2(1 + longest))))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        lengths = self.lengths[short]
        at = np.repeat(self.list_ends[short] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        shared = np.bincount(self.slots[at] % count, minlength=count)
        found = np.flatnonzero(shared >= need - n_long)
        probes = long[:, None] * count + found
        place = np.minimum(np.searchsorted(self.slots, probes), len(self.slots) - 1)
        total = shared[found] + (self.slots[place] == probes).sum(0)
        return found[self.rule.links(total, self.sizes[q], self.sizes[found])]


def block_roots(sets: list[np.ndarray], asks: np.ndarray, rule: Rule) -> np.ndarray:
    """For each set the first one of its component, by the links of the sets that ask.

    Sets already joined to the most connected one need not be searched for:
    any link to another component is found from the other end.
    """
    index = Index(sets, rule)
    root = np.arange(len(sets))
    weight = np.add.reduceat(index.lengths[index.lists], index.ends - index.sizes) / index.sizes
    centre = int(np.argmax(np.where(asks, weight, -1)))
    for q in [centre, *np.flatnonzero(asks).tolist()]:
        if q != centre and root[q] == root[centre] and asks.all():
            continue
        joined = np.unique(root[index.similar(q)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def link_batches(rule: Rule):
    """Rows come sorted by family and block; each block is searched at once."""
    def solve(rows, hashes):
        sets = [token_set(r["text"] or b"", rule, hashes) for r in rows]
        roots = block_roots(sets, np.array([r["asks"] for r in rows]), rule)
        return [{"a": rows[i]["id"], "b": rows[r]["id"]} for i, r in enumerate(roots.tolist()) if i != r]

    def run(batches):
        hashes, group, now, schema = WordHashes(), [], None, None
        for batch in batches:
            schema = schema or pa.schema([("a", batch.schema.field("id").type), ("b", batch.schema.field("id").type)])
            out = []
            for row in batch.to_pylist():
                if (row["family"], row["block"]) != now:
                    if len(group) > 1:
                        out += solve(group, hashes)
                    group, now = [], (row["family"], row["block"])
                group.append(row)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
        if len(group) > 1:
            yield pa.RecordBatch.from_pylist(solve(group, hashes), schema=schema)
    return run


def search_blocks(members: DataFrame, texts: DataFrame, rule: Rule) -> DataFrame:
    kind = members.schema["id"].dataType.simpleString()
    return members.join(texts, "id").select("id", "family", "block", "asks", "text") \
        .repartition("family", "block").sortWithinPartitions("family", "block", "id") \
        .mapInArrow(link_batches(rule), f"a {kind}, b {kind}")


def family_links(families: DataFrame, fetch: Callable[[DataFrame], DataFrame], rule: Rule) -> DataFrame:
    """Links that hold the true components of each family together.

    A family above ``BLOCK`` members is dealt into blocks that all hold its
    first member too. Whatever is joined to that one is joined across blocks;
    only the rest then has to be searched for in the other blocks.
    """
    firsts = families.select("component").distinct()
    texts = staged(fetch(families.select(F.col("node").alias("id")).union(firsts)), "family-texts")
    sizes = families.groupBy("component").agg(F.count("*").alias("m"))
    blocks = F.ceil((F.col("m") + 1) / BLOCK).cast("int")
    placed = families.join(sizes.withColumnRenamed("component", "family"), F.col("component") == F.col("family")) \
        .select(F.col("node").alias("id"), "family", blocks.alias("blocks"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    firsts = sizes.select(F.col("component").alias("id"), F.col("component").alias("family"), blocks.alias("blocks"))
    firsts = firsts.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = staged(placed.unionByName(firsts).withColumn("asks", F.lit(True)), "families")
    links = staged(search_blocks(placed, texts, rule), "links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    joined = star_components(links).select(F.col("node").alias("of"), "component")
    apart = large.where("id <> family").join(joined, F.col("id") == F.col("of"), "left") \
        .where("component is null or component <> family")
    asking = apart.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .where("other <> block").select("id", "family", "blocks", F.col("other").alias("block"), "asks")
    again = large.where("id <> family").withColumn("asks", F.lit(False)).unionByName(asking)
    return links.unionByName(search_blocks(again, texts, rule))


def similar_sets(items: DataFrame, fetch: Callable[[DataFrame], DataFrame], rule: Rule) -> DataFrame:
    """Size and component of every item's set.

    ``items`` has ``id`` (any orderable type, unique) and ``text`` (binary);
    ``fetch`` returns ``id`` and ``text`` for rows with an ``id``. Equal sets are joined
    first and count as one from then on. Returns ``id``, ``n`` and
    ``component`` (the smallest id reachable); an empty set is alone.
    """
    kind = items.schema["id"].dataType.simpleString()
    sketches = staged(items.select("id", "text").mapInArrow(
        sketch_batches(rule), f"id {kind}, n bigint, identity binary, bands array<bigint>"), "sketches")
    equal = staged(sketches.where("n > 0").groupBy("identity").agg(F.min("id").alias("first")), "equal-sets")
    bands = sketches.join(equal.select(F.col("first").alias("id")), "id", "left_semi") \
        .select("id", F.explode("bands").alias("band"))
    meets = bands.groupBy("band").agg(F.min("id").alias("lead"), F.count("*").alias("m")).where("m > 1") \
        .select(F.col("band").alias("of_band"), "lead")
    families = star_components(bands.join(meets, F.col("band") == F.col("of_band"))
                               .select(F.col("id").alias("a"), F.col("lead").alias("b")))
    joined = star_components(family_links(families, fetch, rule))
    return sketches.select("id", "n", "identity") \
        .join(equal.withColumnRenamed("identity", "of_set"), F.col("identity") == F.col("of_set"), "left") \
        .join(joined, F.col("first") == F.col("node"), "left") \
        .select("id", "n", F.coalesce("component", "first", "id").alias("component"))

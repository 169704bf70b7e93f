"""Mixing sources to target weights with a cap on repetition.

Each source should fill its share of the mix, but none may be repeated more
than ``max_epochs`` times. Sources whose share exceeds that are clamped, and
the excess is dealt out again to the others by weight until no source is over
its cap (water-filling). A source's target then becomes whole repetitions of
all its documents plus a seeded part of one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.llm.staging import staged
from marketflow.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 1024
LARGE_SHARE = 100


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size`` and ``weight``.

    Free sources get ``level`` x weight. Each pass clamps those above their
    cap and recomputes the level from what is left; passes end when no free
    source is above its cap. If all caps together fall short of the budget,
    every source is at its cap. A null or non-positive weight gets nothing.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.greatest(F.coalesce(F.col("weight"), F.lit(0)), F.lit(0)).cast("double")
    level, clamped = 0.0, -1
    while True:
        over = (cap <= weight * level) & (weight > 0)
        row = sources.agg(
            F.sum(F.when(over, cap).otherwise(0.0)).alias("held"),
            F.sum(F.when(over, 0.0).otherwise(weight)).alias("free"),
            F.sum(over.cast("int")).alias("clamped")).first()
        if not row.free or row.clamped == clamped:
            break
        level, clamped = max(level, (budget - row.held) / row.free), row.clamped
    target = F.least(cap, weight * level) if row.free else F.when(weight > 0, cap).otherwise(0.0)
    return sources.withColumn("target", target)


def draw_large(sized: DataFrame, plan: DataFrame, draw: Column) -> DataFrame:
    """Choose among the documents above 1/100 of their source, at most 100 of
    each. They are visited from large to small in a seeded order, and one is
    taken when that brings the sum closer to its part of what was visited."""
    share = F.col("part") / F.greatest("source_size", F.lit(1))
    large = sized.join(plan, F.col("source").eqNullSafe(F.col("of_source"))) \
        .where(F.col("size") * LARGE_SHARE > F.col("source_size")) \
        .groupBy("of_source").agg(
            F.sort_array(F.collect_list(F.struct(
                (-F.col("size") * (1 + draw)).alias("turn"), "size", "doc_id", "row"))).alias("items"),
            F.first(share).alias("share"))

    def visit(state, item):
        seen = state["seen"] + item["size"]
        take = state["drawn"] + item["size"] / 2 < F.col("share") * seen
        return F.struct(seen.alias("seen"),
                        (state["drawn"] + F.when(take, item["size"]).otherwise(0)).alias("drawn"),
                        F.when(take, F.array_append(state["rows"], item["row"]))
                        .otherwise(state["rows"]).alias("rows"))

    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("drawn"),
                     F.array().cast("array<bigint>").alias("rows"))
    chosen = large.select("of_source", F.aggregate("items", start, visit).alias("chosen"))
    return chosen.select(F.col("of_source").alias("large_of"), F.col("chosen.drawn").alias("drawn_size"),
                         F.col("chosen.rows").alias("drawn_rows"))


def repetitions(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``, how often the mix takes each document.

    All documents of a source are taken floor(target / source_size) times.
    For the remaining part, large documents are chosen first (see
    ``draw_large``); the others are put in a seeded random order and taken
    from its start until the part is filled, so that the error stays below
    one small document. The order is built from sums over 1,024 cells per
    source, so that no task has to hold a whole source. Sources are matched
    by value, null included.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    plan = sources.select(F.col("source").alias("of_source"), "source_size", "target", whole.alias("whole"),
                          (F.col("target") - whole * F.col("source_size")).alias("part"))
    plan = staged(plan.join(draw_large(sized, plan, draw),
                            F.col("of_source").eqNullSafe(F.col("large_of")), "left").drop("large_of"),
                  "mix-plan")
    large = F.col("size") * LARGE_SHARE > F.col("source_size")
    small = F.when(large, 0).otherwise(F.col("size"))
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source") \
        .withColumn("draw", draw).withColumn("cell", F.floor(F.col("draw") * CELLS).cast("int"))
    cells = rows.groupBy("source", "cell").agg(F.sum(small).alias("cell_size"))
    before = cells.select(
        F.col("source").alias("of_source"), F.col("cell").alias("of_cell"),
        (F.sum("cell_size").over(Window.partitionBy("source").orderBy("cell"))
         - F.col("cell_size")).alias("before"))
    in_cell = Window.partitionBy("source", "cell").orderBy("draw", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("upto", F.sum(small).over(in_cell)).join(
        before, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("cell") == F.col("of_cell")))
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    extra = F.when(large, F.coalesce(F.array_contains("drawn_rows", F.col("row")), F.lit(False))) \
        .otherwise(middle < F.col("part") - F.coalesce("drawn_size", F.lit(0)))
    return placed.withColumn("copies", F.col("whole") + extra.cast("long"))


def counted(docs: DataFrame, weights: DataFrame, size: Column, max_epochs: int, budget_share: float,
            seed: int, *carried: Column) -> DataFrame:
    """``copies`` of each row, with the ``carried`` columns. Rows are numbered
    once, so that those without an id or with the same one stay apart."""
    sized = staged(docs.select("doc_id", "source", size.cast("long").alias("size"),
                               F.monotonically_increasing_id().alias("row"), *carried), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("of_source"), "weight")
    sources = staged(totals.join(given, F.col("source").eqNullSafe(F.col("of_source")), "left")
                     .drop("of_source"), "mix-sources")
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * budget_share
    return repetitions(sized, water_fill(sources, budget, max_epochs), seed)


def mix(docs: DataFrame, weights: DataFrame, size: Column, max_epochs: int = 3,
        budget_share: float = 1.0, seed: int = 11) -> DataFrame:
    """How often to take each document so that sources meet their weights.

    ``weights`` has one row per ``source`` with its ``weight``; a source
    without a row gets nothing. ``size`` measures a document (words, tokens,
    bytes). The budget is ``budget_share`` of all sizes. A null source is a
    source of its own. Returns doc_id, source, size, source_size, target,
    copies and taken (size x copies), one row per document.
    """
    return counted(docs, weights, size, max_epochs, budget_share, seed).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def mixture(docs: DataFrame, weights: DataFrame, size: Column, max_epochs: int = 3,
            budget_share: float = 1.0, seed: int = 11) -> DataFrame:
    """The mix itself: each row of ``docs``, with its own columns, as many
    times as ``mix`` says. Rows need no id, and ids may repeat."""
    document = F.struct(*docs.columns).alias("document")
    return counted(docs, weights, size, max_epochs, budget_share, seed, document).where("copies > 0") \
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def cycling_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, 1, ... over the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().withColumn(
        "weight", F.pmod(F.row_number().over(order) - 1, F.lit(cycle)) + 1)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def mixed_documents(spark, root: str) -> DataFrame:
    """Words taken of every document when sources weigh 1, 2, 3 in turn, at most three epochs each."""
    docs = read_table(spark, root, "documents")
    return mix(docs, cycling_weights(docs), word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", "taken")

"""Repair of damaged conversations with the cheapest edits.

A conversation should read as an optional system turn followed by pairs of a
user and an assistant turn. Its rows may be kept, given another role or
deleted, and empty turns may be inserted. The choice is a shortest path whose
edge weights are whole numbers: the high digits carry the cost, and each row
owns a field of three low digits that spells its edits (D, I, K, R as 1 to 4,
zeros at the end). Fields stand in row order, so the smallest number is the
cheapest repair and, among equals, the one whose letters come first.
"""

from __future__ import annotations

import hashlib
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
OK, BLANK, DUPLICATE, TRUNCATED = range(4)
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LETTERS = "0DIKR"
FIELD_BITS, FIELD = 3, 3
ROWS_PER_BLOCK = 64
IN_ORDER = ("turn", "role", "text", "nth")
COST_SHIFT = FIELD_BITS * FIELD * ROWS_PER_BLOCK + 2


def following(state: int) -> int:
    """The turn due after ``state``, when it is not the system's."""
    return ASSISTANT if state == USER else USER


def spelled(letters: str) -> int:
    """The letters as one field, filled up with zeros at its end."""
    value = 0
    for letter in letters.ljust(FIELD, "0"):
        value = value << FIELD_BITS | LETTERS.index(letter)
    return value


def edges_of(initial: str, fault: int) -> list[tuple[int, int, int, int, str]]:
    """Best way over a row between any two states: (from, to, cost, field,
    letters). Up to two turns are inserted before it; more would return to a
    state already visited."""
    best = {}
    for start in (START, SYSTEM, USER, ASSISTANT):
        state = start
        for inserted in range(FIELD):
            choices = [("D", state, 4)]
            if fault not in (BLANK, DUPLICATE):
                extra = 3 if fault == TRUNCATED else 0
                choices.append(("R", following(state), 3 + extra))
                if initial == "s" and state == START:
                    choices.append(("K", SYSTEM, extra))
                if initial == "ua"[following(state) == ASSISTANT]:
                    choices.append(("K", following(state), extra))
            for letter, end, cost in choices:
                letters = "I" * inserted + letter
                edge = (3 * inserted + cost, spelled(letters), letters)
                best[start, end] = min(best.get((start, end), edge), edge)
            state = following(state)
    return [(start, end, *edge) for (start, end), edge in best.items()]


KINDS = [(initial, fault) for initial in "sua-" for fault in (OK, BLANK, DUPLICATE, TRUNCATED)]
EDGES = {kind: edges_of(*kind) for kind in KINDS}
NUMBERED = [edge for kind in KINDS for edge in EDGES[kind]]
FIRST_NUMBER = {kind: sum(len(EDGES[k]) for k in KINDS[:i]) for i, kind in enumerate(KINDS)}


class Repair:
    """Reads the rows of one conversation in order and keeps, for each of the
    four states, its best weight and the hash of its repaired text so far.
    Texts aren't kept; a row leaves eight bytes behind."""

    def __init__(self):
        self.weights = {START: 0}
        self.hashes = {START: hashlib.sha256()}
        self.steps = array("H")
        self.row = 0
        self.counts = [0, 0, 0, 0]
        self.initial, self.illegal = None, 0
        self.first = self.last = None
        self.n_turns = 0

    def field_shift(self) -> int:
        """Place of the next row's field. When a block of fields is full, the
        order of the states' letters so far is all that later rows need."""
        place = self.row % ROWS_PER_BLOCK
        if self.row and not place:
            mask = (1 << COST_SHIFT) - 1
            order = sorted(self.weights, key=lambda s: self.weights[s] & mask)
            self.weights = {s: self.weights[s] >> COST_SHIFT << COST_SHIFT | order.index(s) << COST_SHIFT - 2
                            for s in order}
        return FIELD_BITS * FIELD * (ROWS_PER_BLOCK - 1 - place)

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.n_turns += 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        self.counts[fault] += 1
        kind = (role[:1] if role[:1] in ("s", "u", "a") else "-", fault)
        shift = self.field_shift()
        found = {}
        for number, (start, end, cost, field, _) in enumerate(EDGES[kind], FIRST_NUMBER[kind]):
            if start in self.weights:
                weight = self.weights[start] + (cost << COST_SHIFT) + (field << shift)
                if end not in found or weight < found[end][0]:
                    found[end] = weight, number
        hashes = {}
        for end, (_, number) in found.items():
            start, _, _, _, letters = NUMBERED[number]
            hashes[end] = self.extended(start, letters, role, text)
        self.steps.extend(found[s][1] if s in found else 0 for s in (START, SYSTEM, USER, ASSISTANT))
        self.weights, self.hashes = {s: w for s, (w, _) in found.items()}, hashes
        self.row += 1

    def extended(self, state: int, letters: str, role: str = "", text: str = ""):
        """Hash after the edits of one row, which started from ``state``."""
        out = self.hashes[state]
        if letters == "D":
            return out
        out = out.copy()
        for letter in letters:
            if letter == "D":
                break
            given = role if letter == "K" else ROLES[following(state)]
            line = f"{given}:{'' if letter == 'I' else text}"
            out.update((line if state == START else "\n" + line).encode("utf-8", "replace"))
            state = following(state)
        return out

    def result(self) -> dict:
        """Close the conversation, inserting turns at its end if that pays."""
        shift = self.field_shift()
        ends = []
        for start, weight in self.weights.items():
            state = start
            for inserted in range(FIELD):
                if state in (START, ASSISTANT):
                    letters = "I" * inserted
                    ends.append((weight + (3 * inserted << COST_SHIFT) + (spelled(letters) << shift), start, letters))
                state = following(state)
        weight, state, letters = min(ends)
        digest = self.extended(state, letters).hexdigest()
        parts = [letters]
        for row in range(self.row - 1, -1, -1):
            state, _, _, _, letters = NUMBERED[self.steps[4 * row + state]]
            parts.append(letters)
        return {"gaps": self.last - self.first + 1 - self.n_turns if self.n_turns else 0,
                "blank": self.counts[BLANK], "duplicate": self.counts[DUPLICATE],
                "truncated": self.counts[TRUNCATED], "illegal": self.illegal, "cost": weight >> COST_SHIFT,
                "audit": "".join(reversed(parts)), "repaired_sha256": digest}


def repair_sorted(batches):
    """Repair conversations whose rows arrive one after another, in order."""
    open_id, repair, id_field = None, None, None
    for batch in batches:
        done = []
        id_field = batch.schema.field("conv_id")
        for conv, *row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")),
                              strict=True):
            if repair is None or conv != open_id:
                if repair:
                    done.append({"conv_id": open_id, **repair.result()})
                open_id, repair = conv, Repair()
            repair.add(*row)
        yield as_batch(done, id_field)
    if repair:
        yield as_batch([{"conv_id": open_id, **repair.result()}], id_field)


def as_batch(rows: list[dict], id_field: pa.Field) -> pa.RecordBatch:
    counts = [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
        [id_field, *counts, ("audit", pa.string()), ("repaired_sha256", pa.string())]))


def judged_turns(turns: DataFrame) -> DataFrame:
    """The rows with their first fault, all of a conversation in one partition.

    Repeats are found with a window over the same partitions, so the rows are
    shuffled once, and sorting may spill."""
    text = F.coalesce(F.col("text"), F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role"), F.lit(" ")).alias("role"), text.alias("text")) \
        .repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    ending = F.right(F.rtrim(F.col("text"), F.lit(BLANKS)), F.lit(1))
    return rows.withColumn("nth", nth).withColumn(
        "fault", F.when(ending == "", BLANK).when(F.col("nth") > 1, DUPLICATE)
        .when(~ending.isin(".", "!", "?"), TRUNCATED).otherwise(OK))


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` has conv_id, turn, role and text. Rows are read by turn, those
    without one first and equal turns by role and text. A null role or text
    counts as one space, and rows without a conv_id form one conversation.
    ``expected`` may name further conversations (conv_id) that have no rows
    left; they are reported with zeros and an empty repair.

    A row's first fault counts: blank, duplicate (role and text seen earlier)
    or truncated (does not end in ``.``, ``!`` or ``?``). Keeping a row costs
    0, another role 3, a truncated row that stays 3 more, deletion 4, an
    inserted turn 3; blank and duplicate rows must go.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbouring roles out of order), cost, audit (the edits'
    initials) and repaired_sha256 (of the repaired ``role:text`` lines). Audit
    and hash are single values made in reading order, so one task streams
    through a conversation, however long, without holding its texts.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    done = judged_turns(turns).sortWithinPartitions("conv_id", *IN_ORDER) \
        .select("conv_id", "turn", "role", "text", "fault").mapInArrow(
            repair_sorted, f"conv_id {kind}, {', '.join(f'{c} bigint' for c in counts)}, "
            "audit string, repaired_sha256 string")
    if expected is None:
        return done
    named = expected.select(F.col("conv_id").alias("named")).distinct()
    return named.join(done, F.col("named").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("named").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations themselves: conv_id, place (1, 2, ...),
    role, text and edit (K kept, R given another role, I inserted)."""
    conv = Window.partitionBy("conv_id")
    rows = judged_turns(turns).withColumn("row", F.row_number().over(conv.orderBy(*IN_ORDER))) \
        .select(F.col("conv_id").alias("of"), "row", F.col("role").alias("given"), "text")
    steps = repair_conversations(turns).select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit")) \
        .where("edit <> ''")
    so_far = conv.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.withColumn("at", F.sum((F.col("edit") != "I").cast("int")).over(so_far)) \
        .withColumn("place", F.sum((F.col("edit") != "D").cast("int")).over(so_far)).where("edit <> 'D'")
    joined = steps.join(rows, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("at") == F.col("row"))
                        & (F.col("edit") != "I"), "left")
    opened = F.max((F.col("place") == 1) & (F.col("edit") == "K") & F.col("given").startswith("s")).over(conv)
    due = F.when((F.col("place") - opened.cast("int")) % 2 == 1, "user").otherwise("assistant")
    return joined.select("conv_id", "place", F.when(F.col("edit") == "K", F.col("given")).otherwise(due).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"), "edit")

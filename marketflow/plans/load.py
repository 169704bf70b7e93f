"""Checked loads of the stored tables.

A table is loaded only when it passes the key, required-value, reference,
type and length checks; otherwise nothing of it is written. The multi-table
load runs parents first and stops at the first failing table, leaving the
tables already loaded in place. Targets are Parquet folders; ``reset``
replaces existing targets, otherwise an existing target is an error.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ..session import path_exists, written

from ..operators.checks import (dangling_references, duplicate_keys, null_counts,
                                overlong_text, uncastable_values)
from ..sources.files import has_text, read_csv_strings, read_csv_typed, typed_columns
from ..tables import LOAD_ORDER, TABLES, conform

LOADED, FAILED, SKIPPED = "LOADED", "FAILED", "SKIPPED"


@dataclass
class LoadResult:
    table_name: str
    status: str
    rows_loaded: int = 0
    problems: dict[str, int] = field(default_factory=dict)


def violations(df: DataFrame, table_name: str, parents: dict[str, DataFrame] | None = None,
               raw: DataFrame | None = None) -> dict[str, int]:
    """Count violations of each check for one table (0 everywhere = passes).

    All counts are computed in one job, as scalar subqueries.
    """
    t = TABLES[table_name]
    checks = {
        "duplicate_keys": duplicate_keys(df, t),
        "missing_required": null_counts(df, t).where(F.col("null_count") > 0),
        "overlong_text": overlong_text(df, t),
    }
    if parents:
        checks["dangling_references"] = dangling_references(df, t, parents)
    if raw is not None:
        checks["uncastable_values"] = uncastable_values(raw, t)
    spark = df.sparkSession
    row = spark.range(1).select(*[c.select(F.count(F.lit(1))).scalar().alias(name)
                                  for name, c in checks.items()]).first()
    return {name: int(row[name]) for name in checks}


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def load_frame(df: DataFrame, table_name: str, target: str, parents: dict[str, DataFrame] | None = None,
               reset: bool = False, raw: DataFrame | None = None) -> LoadResult:
    """Check one typed table and write it to ``target`` only if it passes."""
    spark = df.sparkSession
    typed = conform(df, TABLES[table_name]) if raw is None else df
    problems = violations(typed, table_name, parents, raw)
    if any(problems.values()):
        return LoadResult(table_name, FAILED, 0, problems)
    if not reset and _exists(spark, target):
        return LoadResult(table_name, FAILED, 0, {"target_exists": 1})
    typed.write.mode("overwrite" if reset else "errorifexists").parquet(target)
    rows = spark.read.parquet(target).count()
    return LoadResult(table_name, LOADED, rows, problems)


def bulk_load(spark: SparkSession, table_name: str, csv_path: str, target: str,
              parents: dict[str, DataFrame] | None = None, reset: bool = False) -> LoadResult:
    """Load one table from a headered CSV file, binding columns by header.

    A missing file is skipped without error. The file is parsed once; the
    checks and the load read the parsed rows.
    """
    if not path_exists(spark, csv_path):
        return LoadResult(table_name, SKIPPED)
    raw = written(read_csv_strings(spark, csv_path, has_text(TABLES[table_name])), f"csv-{table_name}")
    typed = typed_columns(raw, TABLES[table_name])
    return load_frame(typed, table_name, target, parents, reset, raw=raw)


def load_all(spark: SparkSession, sources: dict[str, DataFrame], target_root: str,
             reset: bool = False, order: list[str] | None = None) -> list[LoadResult]:
    """Load tables parents first; stop at the first failure.

    References are checked against the tables loaded earlier in this run
    (read back from their targets).
    """
    results: list[LoadResult] = []
    loaded: dict[str, DataFrame] = {}
    for name in order or LOAD_ORDER:
        if name not in sources:
            continue
        target = f"{target_root.rstrip('/')}/{name}"
        result = load_frame(sources[name], name, target, loaded, reset)
        results.append(result)
        if result.status != LOADED:
            break
        loaded[name] = spark.read.parquet(target)
    return results


def repeats(rows: DataFrame, count: str, step: int = 10_000) -> DataFrame:
    """``rows``, each as often as column ``count`` says, which is dropped.

    Repetitions are made in steps, so that a row with very many of them needs
    no long array.
    """
    begins = rows.where(F.col(count) > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col(count), F.lit(step).cast("long"))))
    return begins.withColumn("_at", F.explode(F.sequence(
        "_from", F.least(F.col("_from") + step - 1, F.col(count))))).drop("_from", "_at", count)


def judge_rows(df: DataFrame, table_name: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of one table with ``_copies`` and ``_reason``, the
    first check that the row fails, or null."""
    t = TABLES[table_name]
    rows = df.groupBy(*t.names).agg(F.count(F.lit(1)).alias("_copies"))
    long = [F.length(c.name) > c.max_length for c in t.columns if c.max_length is not None]
    checks = [("MISSING_VALUE", F.col(c).isNull()) for c in t.required] + [("TOO_LONG", c) for c in long]
    out = rows
    for i, (column, parent) in enumerate(t.references):
        if parent in loaded:
            # Loaded keys are unique, so this adds no rows.
            known = loaded[parent].select(F.col(TABLES[parent].key).alias(column), F.lit(True).alias(f"_known{i}"))
            out = out.join(known, column, "left")
            checks.append(("UNKNOWN_REFERENCE", F.col(column).isNotNull() & F.col(f"_known{i}").isNull()))
    for i, column in enumerate([t.key, *t.unique]):
        shared = rows.groupBy(column).agg(F.count(F.lit(1)).alias(f"_rows{i}")).where(f"_rows{i} > 1")
        out = out.join(shared, column, "left")
        checks.append(("CONFLICTING_KEY", F.col(f"_rows{i}").isNotNull()))
    reason = F.coalesce(*[F.when(failed, F.lit(code)) for code, failed in checks])
    return out.select(*t.names, "_copies", reason.alias("_reason"))


def quarantine_load(spark: SparkSession, sources: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Load what passes the checks of every table and set the rest aside.

    Tables load parents first. Of equal rows one is checked and the others are
    set aside as ``REPEATED_ROW``. A row is set aside for a missing required
    value, a text too long, a reference to a row that was not loaded, or a key
    that different rows share. Loaded rows go to ``<target_root>/<table>``,
    the others, whole and with their ``quarantine_reason``, to
    ``<target_root>/quarantine/<table>``; a rerun replaces both. Returns
    table_name, row_id (the first column) and reason of all rows set aside.
    """
    root = target_root.rstrip("/")
    loaded: dict[str, DataFrame] = {}
    report = spark.createDataFrame([], "table_name string, row_id bigint, reason string")
    for name in [n for n in LOAD_ORDER if n in sources]:
        t = TABLES[name]
        judged = written(judge_rows(conform(sources[name], t), name, loaded), f"judged-{name}")
        judged.where("_reason is null").select(*t.names).write.mode("overwrite").parquet(f"{root}/{name}")
        loaded[name] = spark.read.parquet(f"{root}/{name}")
        again = repeats(judged.withColumn("_copies", F.col("_copies") - 1), "_copies") \
            .withColumn("_reason", F.lit("REPEATED_ROW"))
        aside = judged.where("_reason is not null").drop("_copies").unionByName(again)
        aside.withColumnRenamed("_reason", "quarantine_reason").write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
        report = report.unionByName(spark.read.parquet(f"{root}/quarantine/{name}").select(
            F.lit(name).alias("table_name"), F.col(t.key).cast("long").alias("row_id"),
            F.col("quarantine_reason").alias("reason")))
    return report


def load_report(spark: SparkSession, results: list[LoadResult],
                order: list[str] | None = None) -> DataFrame:
    order = order or LOAD_ORDER
    rows = [(r.table_name, order.index(r.table_name) + 1, r.rows_loaded, r.status)
            for r in results]
    return spark.createDataFrame(
        rows, "table_name string, load_order int, rows_loaded bigint, status string")


def scan_master_csv(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read dimension tables from headered CSV files (table name -> path),
    binding columns by header name and typing them from the registry."""
    return {name: read_csv_typed(spark, path, TABLES[name]) for name, path in paths.items()}


def scan_summary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns read per table, counted in one job."""
    names = list(tables)
    row = spark.range(1).select(*[tables[n].select(F.count(F.lit(1))).scalar().alias(n)
                                  for n in names]).first()
    return spark.createDataFrame(
        [(n, int(row[n]), len(tables[n].columns)) for n in names],
        "table_name string, row_count bigint, column_count int")

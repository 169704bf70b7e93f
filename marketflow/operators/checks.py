"""Constraint checks for the stored tables, run as distributed queries.

Each check returns the violations as rows (no rows = the constraint holds),
so a loader can decide per table and a report can show every problem at once.
The checks are driven by the table registry in ``marketflow.tables``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import TABLES, Table, conform


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames, empty)


def _empty(spark, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


UNIQUE_DDL = "table_name string, column_name string, key_value string, occurrences bigint"
NOT_NULL_DDL = "table_name string, column_name string, null_count bigint"
FK_DDL = "table_name string, column_name string, child_id bigint, missing_value bigint"
LENGTH_DDL = ("table_name string, column_name string, row_id bigint, actual_length int, "
              "max_length int")


def duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Non-null values of the key (and other unique columns) held by 2+ rows."""
    frames = []
    for col in [table.key, *table.unique]:
        counts = (df.where(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.count(F.lit(1)).alias("occurrences"))
                  .where(F.col("occurrences") > 1))
        frames.append(counts.select(F.lit(table.name).alias("table_name"),
                                    F.lit(col).alias("column_name"),
                                    F.col(col).cast("string").alias("key_value"),
                                    F.col("occurrences").cast("long")))
    return _union(frames, _empty(df.sparkSession, UNIQUE_DDL))


def null_counts(df: DataFrame, table: Table) -> DataFrame:
    """Nulls per required column, all counted in one pass over the table."""
    cols = table.required
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return (counts.unpivot([], cols, "column_name", "null_count")
            .select(F.lit(table.name).alias("table_name"), "column_name",
                    F.col("null_count").cast("long")))


def dangling_references(df: DataFrame, table: Table, parents: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference matches no parent key.

    ``parents`` maps parent table names to their DataFrames; references to
    parents not given are skipped. A left anti join keeps repeated child rows.
    It needs no distinct parent keys, and without an aggregate on either side
    adaptive execution can split a hot key.
    """
    frames = []
    for col, parent_name in table.references:
        if parent_name not in parents:
            continue
        parent_key = TABLES[parent_name].key
        keys = parents[parent_name].select(F.col(parent_key).alias("_parent_key")) \
            .where(F.col("_parent_key").isNotNull())
        orphans = (df.where(F.col(col).isNotNull())
                   .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))
        frames.append(orphans.select(F.lit(table.name).alias("table_name"),
                                     F.lit(col).alias("column_name"),
                                     F.col(table.key).cast("long").alias("child_id"),
                                     F.col(col).cast("long").alias("missing_value")))
    return _union(frames, _empty(df.sparkSession, FK_DDL))


def overlong_text(df: DataFrame, table: Table) -> DataFrame:
    """Text values longer (in characters) than their declared length."""
    frames = []
    for c in table.columns:
        if c.max_length is None:
            continue
        n = F.length(F.col(c.name))
        frames.append(df.where(n > c.max_length).select(
            F.lit(table.name).alias("table_name"), F.lit(c.name).alias("column_name"),
            F.col(table.key).cast("long").alias("row_id"), n.cast("int").alias("actual_length"),
            F.lit(c.max_length).cast("int").alias("max_length")))
    return _union(frames, _empty(df.sparkSession, LENGTH_DDL))


def uncastable_values(raw: DataFrame, table: Table) -> DataFrame:
    """Non-null input values that do not convert to the declared type
    (used when loading text files, where every column arrives as a string)."""
    frames = []
    for c in table.columns:
        if c.name not in raw.columns or c.dtype == "string":
            continue
        bad = F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.dtype).isNull()
        frames.append(raw.where(bad).select(
            F.lit(table.name).alias("table_name"), F.lit(c.name).alias("column_name"),
            F.col(c.name).cast("string").alias("value")))
    return _union(frames, _empty(raw.sparkSession,
                                 "table_name string, column_name string, value string"))


def check_all(tables: dict[str, DataFrame], kind: str) -> DataFrame:
    """Run one kind of check over every given registered table."""
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for name in [n for n in TABLES if n in tables]:
        t, df = TABLES[name], tables[name]
        if kind == "unique":
            frames.append(duplicate_keys(df, t))
        elif kind == "not_null":
            frames.append(null_counts(df, t))
        elif kind == "foreign_keys":
            frames.append(dangling_references(df, t, tables))
        elif kind == "length":
            frames.append(overlong_text(df, t))
        else:
            raise ValueError(kind)
    ddl = {"unique": UNIQUE_DDL, "not_null": NOT_NULL_DDL, "foreign_keys": FK_DDL,
           "length": LENGTH_DDL}[kind]
    return _union(frames, _empty(spark, ddl))


def apply_defaults(df: DataFrame, table_name: str) -> DataFrame:
    """Fill declared columns the input lacks with their defaults; columns
    that are present keep every value, nulls included."""
    return conform(df, TABLES[table_name])

"""Headered CSV files: typed reads that bind columns by header name, exports
that keep text exact, and file line numbers computed without a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import written
from ..tables import Table

# Text must survive a round trip exactly: no trimming, nulls as empty fields,
# empty strings quoted, quotes doubled, line breaks as they are, and full
# microsecond timestamps.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}
# An unquoted empty field is read as ``nullValue``. That must differ from the
# empty text of a quoted field, so it is a control sequence.
CSV_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001null\u0001",
    "emptyValue": "",
    "escape": '"',
    "lineSep": "\n",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, order_by: list | None = None,
              single_file: bool = False) -> None:
    """Export ``df`` as headered CSV, optionally sorted.

    With ``single_file`` the sorted rows go through one writer task into one
    file (what a consumer of a single file needs). Otherwise the sort is
    range-partitioned and part files are written in parallel, in global order
    of their part numbers.
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the files, with the number of the CSV record it
    belongs to (1 is the header) and whether it is a record by itself.

    A line starts inside a quoted field when the quotes before it are odd in
    number. Each part of a file counts its own quotes, and counts the records
    that begin in it for either case; running totals over the parts, one small
    row each, then tell which case holds. So many tasks share one large file.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.options(lineSep="\n", encoding="UTF-8").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), quotes.alias("quotes"))
    so_far = Window.partitionBy("file", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("before", F.sum("quotes").over(so_far) - F.col("quotes")) \
        .withColumn("even", F.count_if(F.col("before") % 2 == 0).over(so_far)) \
        .withColumn("odd", F.count_if(F.col("before") % 2 == 1).over(so_far))
    lines = written(lines, "csv-lines")
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.sum("quotes").alias("quotes"), F.max("even").alias("even"),
                                              F.max("odd").alias("odd")) \
        .withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1) \
        .withColumn("records", F.coalesce(F.sum(F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even")))
                                          .over(earlier), F.lit(0))) \
        .select("file", "part", "inside", "records")
    starts = F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even"))
    opened = (F.col("before") + F.col("inside").cast("int")) % 2 == 1
    return lines.join(parts, ["file", "part"]).select(
        "file", "part", "at", "value", (F.col("records") + starts).alias("record"),
        (~opened & (F.col("quotes") % 2 == 0)).alias("whole"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record but the headers. Only records that run over
    several lines are put together; all others stay where they are."""
    lines = numbered_lines(spark, path).where("record > 1")
    joined = lines.where("not whole").groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("part", "at", "value"))).alias("lines")) \
        .select(F.array_join(F.col("lines.value"), "\n").alias("value"))
    return lines.where("whole").select("value").union(joined)


def read_csv_strings(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Every column as text, named by the header line.

    With ``line_breaks`` a quoted field may run over several lines. The lines
    are then read as they are and put together to records, in parallel.
    """
    plain = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    if not line_breaks or not plain.columns:
        return plain
    # An empty line is no record.
    row = F.from_csv("value", ", ".join(f"`{c.replace('`', '``')}` string" for c in plain.columns),
                     {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "lineSep")})
    return csv_records(spark, path).where("value <> ''").select(row.alias("row")).select("row.*")


def has_text(table: Table) -> bool:
    return any(c.dtype == "string" for c in table.columns)


def typed_columns(raw: DataFrame, table: Table) -> DataFrame:
    """Bind the columns of ``raw`` by name (position does not matter) and cast
    them to the table's declared types; values that do not convert become null
    (``uncastable_values`` in the checks reports them)."""
    cols = []
    for c in table.columns:
        if c.name in raw.columns:
            cols.append(F.col(c.name).try_cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name) if c.default is not None
                        else F.lit(None).cast(c.dtype).alias(c.name))
    return raw.select(*cols)


def read_csv_typed(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a headered CSV file as the typed table."""
    return typed_columns(read_csv_strings(spark, path, has_text(table)), table)


def with_line_numbers(df: DataFrame, column: str = "line") -> DataFrame:
    """Number rows 1..n in file order (partition order, then row order).

    Rows are tagged with their partition and a per-partition position; the
    per-partition counts (one small row each) give each partition's offset.
    No global window, so no single task sees all rows.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_pos", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return out.withColumn(column, (F.col("_offset") + F.col("_pos") + 1).cast("long")) \
        .drop("_pid", "_pos", "_offset")

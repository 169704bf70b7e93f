"""Registry of the stored marketplace tables: columns, types, keys, required
columns, text lengths, references and defaults.

The registry drives typed reads (CSV and Parquet), the load checks and the
load order, so each table is described once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Col:
    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None
    default: str | None = None  # SQL literal used when the column is absent


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Col, ...]
    unique: tuple[str, ...] = ()  # unique columns besides the first
    references: tuple[tuple[str, str], ...] = ()  # (column, parent table)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Col:
        return next(c for c in self.columns if c.name == name)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)

    @property
    def required(self) -> list[str]:
        """The key plus every column declared NOT NULL."""
        return [c.name for i, c in enumerate(self.columns) if i == 0 or c.required]


def _s(name: str, n: int, required: bool = False) -> Col:
    return Col(name, "string", required, n)


TABLES: dict[str, Table] = {t.name: t for t in [
    Table("categories", (
        Col("category_id", "bigint"), _s("category_name", 100, True), _s("department", 100, True),
        Col("gst_percentage", "decimal(5,2)", True))),
    Table("brands", (
        Col("brand_id", "bigint"), _s("brand_name", 100, True), _s("country", 100),
        Col("founded_year", "int"))),
    Table("sellers", (
        Col("seller_id", "bigint"), _s("seller_name", 255, True), _s("city", 100), _s("state", 100),
        _s("country", 100), Col("seller_rating", "decimal(3,1)"), Col("verified", "boolean"),
        Col("seller_since", "date"))),
    Table("warehouses", (
        Col("warehouse_id", "bigint"), _s("warehouse_name", 255, True), _s("city", 100),
        _s("state", 100), _s("country", 100), Col("capacity", "int"))),
    Table("customers", (
        Col("customer_id", "bigint"), _s("first_name", 100), _s("last_name", 100), _s("gender", 20),
        Col("age", "int"), _s("city", 100), _s("state", 100), _s("country", 100), _s("pincode", 10),
        Col("member_since", "date"), _s("membership", 20))),
    Table("return_reasons", (
        Col("reason_id", "bigint"), _s("reason", 255, True), _s("refund_type", 20))),
    Table("products", (
        Col("product_id", "bigint"), _s("sku", 50, True), _s("product_name", 255, True),
        Col("brand_id", "bigint"), Col("category_id", "bigint"),
        Col("cost_price", "decimal(12,2)", True), Col("mrp", "decimal(12,2)", True),
        Col("min_discount", "decimal(5,2)"), Col("max_discount", "decimal(5,2)"),
        Col("weight_kg", "decimal(8,2)"), Col("launch_year", "int")),
        unique=("sku",),
        references=(("brand_id", "brands"), ("category_id", "categories"))),
    Table("seller_products", (
        Col("seller_product_id", "bigint"), Col("seller_id", "bigint"), Col("product_id", "bigint"),
        Col("selling_price", "decimal(12,2)", True)),
        references=(("seller_id", "sellers"), ("product_id", "products"))),
    Table("warehouse_inventory", (
        Col("warehouse_inventory_id", "bigint"), Col("warehouse_id", "bigint"),
        Col("seller_product_id", "bigint"), Col("stock_quantity", "int", True),
        Col("last_updated", "date")),
        references=(("warehouse_id", "warehouses"), ("seller_product_id", "seller_products"))),
    Table("order_history", (
        Col("order_id", "bigint"), Col("customer_id", "bigint"),
        Col("order_date", "timestamp_ntz", True), _s("status", 20, True),
        _s("payment_status", 20, True),
        Col("total_before_tax", "decimal(12,2)", default="0.00"),
        Col("tax_amount", "decimal(12,2)", default="0.00"),
        Col("total_amount", "decimal(12,2)", default="0.00")),
        references=(("customer_id", "customers"),)),
    Table("order_items", (
        Col("order_item_id", "bigint"), Col("order_id", "bigint"), Col("seller_product_id", "bigint"),
        Col("warehouse_inventory_id", "bigint"), Col("quantity", "int", True),
        Col("unit_price", "decimal(12,2)", True), Col("gst_percentage", "decimal(5,2)"),
        Col("tax_amount", "decimal(12,2)"), Col("subtotal_before_tax", "decimal(12,2)"),
        Col("subtotal_after_tax", "decimal(12,2)")),
        references=(("order_id", "order_history"), ("seller_product_id", "seller_products"),
                    ("warehouse_inventory_id", "warehouse_inventory"))),
]}

# Parents before children, so every reference can be checked against tables
# already loaded.
LOAD_ORDER = ["categories", "brands", "sellers", "warehouses", "customers", "return_reasons",
              "products", "seller_products", "warehouse_inventory", "order_history", "order_items"]

# The dimension tables enrichment reads.
DIMENSIONS = ["customers", "sellers", "products", "brands", "categories", "seller_products",
              "warehouse_inventory", "warehouses"]

# Records of the order-event topic as the source delivers them.
TOPIC_RECORD_DDL = ("kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp_ntz, "
                    "value string")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from ``root`` and bind it to its declared types."""
    df = spark.read.parquet(table_path(root, name))
    if name in TABLES:
        return conform(df, TABLES[name])
    return df


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the order-event topic dump (partition, offset, time, value)."""
    df = spark.read.parquet(table_path(root, "order_events"))
    return spread_narrow_scan(df.select(
        F.col("kafka_partition").cast("int"), F.col("kafka_offset").cast("long"),
        F.col("kafka_timestamp").cast("timestamp_ntz"), F.col("value").cast("string")))


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A dump stored as a few unsplittable files (one row group each) would
    otherwise decode in a handful of tasks. On a large multi-file table the
    scan already has enough splits and nothing is shuffled.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to the underlying RDDs keep the scan as is.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns by name and cast them to declared types.

    A declared column the input lacks is filled with its default (or null).
    """
    present = set(df.columns)
    cols = []
    for c in table.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.default is not None:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def read_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in DIMENSIONS}

"""Landing tables (bronze, silver, dead letters, counters) and published marts.

Every landing row belongs to a batch id and lives in the folder
``<table>/batch_id=<id>``. Writing a batch overwrites exactly that folder, so
replaying a batch after a failure (streaming delivers at least once) replaces
its rows instead of adding them, and other batches are untouched. Marts are
whole-table overwrites: they always hold the latest write, empty or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ..session import path_exists

from ..functions.money import to_money
from ..operators.enrich import EVENT_COLUMNS, SILVER_COLUMNS

STORED_MONEY = "decimal(12,2)"

BRONZE_DDL = ("batch_id bigint, order_id int, customer_id int, seller_product_id int, "
              "warehouse_inventory_id int, quantity int, selling_price decimal(12,2), "
              "amount decimal(12,2), status string, payment_status string, timestamp timestamp")
DEAD_LETTER_DDL = BRONZE_DDL + ", rejection_reason string, received_at timestamp"
SILVER_DDL = ("batch_id bigint, order_id int, customer_id int, seller_product_id int, "
              "warehouse_inventory_id int, quantity int, selling_price double, amount double, "
              "status string, payment_status string, timestamp timestamp, first_name string, "
              "last_name string, customer_city string, customer_state string, membership string, "
              "seller_name string, seller_rating double, product_name string, sku string, "
              "weight_kg double, brand_name string, category_name string, department string, "
              "warehouse_name string, warehouse_city string, warehouse_state string")
METRICS_DDL = ("batch_id bigint, raw_events bigint, enriched_events bigint, invalid_events bigint, "
               "enriched_pct double")

LANDING_DDL = {"bronze": BRONZE_DDL, "silver": SILVER_DDL, "dead_letter": DEAD_LETTER_DDL,
               "batch_metrics": METRICS_DDL}


def _stored_event_columns() -> list[Column]:
    cols = []
    for c in EVENT_COLUMNS:
        if c in ("selling_price", "amount"):
            cols.append(to_money(F.col(c), STORED_MONEY).alias(c))
        else:
            cols.append(F.col(c))
    return cols


def bronze_rows(decoded: DataFrame) -> DataFrame:
    """Decoded events as stored: money rounded half-up to cents, non-finite
    money stored as null."""
    return decoded.select(*_stored_event_columns())


def dead_letter_rows(invalid: DataFrame, received_at: Column | None = None) -> DataFrame:
    """Rejected events with their reason as ``rejection_reason`` and an
    arrival time (the current time unless given)."""
    received = received_at if received_at is not None else F.current_timestamp()
    return invalid.select(*_stored_event_columns(), F.col("reason").alias("rejection_reason"),
                          received.cast("timestamp").alias("received_at"))


def silver_rows(enriched: DataFrame) -> DataFrame:
    return enriched.select(*SILVER_COLUMNS)


class Landing:
    """The landing and mart tables of one pipeline under a root location."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write_batch(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Replace the rows of ``batch_id`` in ``table`` (idempotent)."""
        rows.write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={int(batch_id)}")

    def read_batch(self, table: str, batch_id: int) -> DataFrame:
        """The rows one batch wrote to a landing table (without ``batch_id``)."""
        schema = T._parse_datatype_string(LANDING_DDL[table])
        fields = [f for f in schema.fields if f.name != "batch_id"]
        return self.spark.read.schema(T.StructType(fields)).parquet(
            f"{self.path(table)}/batch_id={int(batch_id)}")

    def read(self, table: str) -> DataFrame:
        """A landing table with ``batch_id`` first; empty if never written."""
        ddl = LANDING_DDL[table]
        schema = T._parse_datatype_string(ddl)
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df.select(*[f.name for f in schema.fields])

    def publish(self, table: str, mart: DataFrame) -> None:
        """Overwrite a published mart table with ``mart`` (schema kept when empty)."""
        mart.write.mode("overwrite").parquet(self.path(f"marts/{table}"))

    def read_mart(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"marts/{table}"))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append", batch_size: int = 10000,
               num_partitions: int | None = None) -> None:
    """Write to a relational table through JDBC with batched inserts.

    Credentials come from ``properties``; nothing is stored in code.
    ``mode="overwrite"`` with ``truncate`` keeps the table definition.
    """
    writer = (df.write.mode(mode).option("batchsize", batch_size)
              .option("truncate", "true" if mode == "overwrite" else "false"))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=properties)

"""Reservation of stock for orders in the order of their arrival.

Orders of one listing depend on each other: what an order gets is gone for the
next. Yet one listing may have a large share of all orders, too many for one
task. So the orders are served in rounds, and in each round a listing serves
only its next orders, up to the moment at which they ask for all units left.
A task therefore sees about as many orders as the listing has units. Units
never come back, so orders larger than the fullest stock row are set aside at
once. If a listing has units left after a round, an order was too large for
it, and that quantity and all above it are out. Hence there are at most as many
rounds as different quantities.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_location, written
from .enrich import fits_broadcast, left_lookups
from .insights import moment_reached

LISTING, STOCK = "seller_product_id", "warehouse_inventory_id"
ARRIVAL = ["kafka_timestamp", "kafka_partition", "kafka_offset"]
TAKEN_DDL = "order_id int, reserved_from bigint, units bigint"


class Shelf:
    """Units left in the stock rows of one listing."""

    def __init__(self):
        self.left: dict[int, int] = {}
        self.fullest: list[tuple[int, int]] = []

    def put(self, stock_id: int, units: int) -> None:
        self.left[stock_id] = units
        heapq.heappush(self.fullest, (-units, stock_id))

    def take(self, wanted: int, units: int) -> int | None:
        """Take from the wanted row, else from the fullest; None if neither has enough."""
        if self.left.get(wanted, 0) < units:
            # Entries of rows that have changed since are out of date.
            while self.fullest and self.left[self.fullest[0][1]] != -self.fullest[0][0]:
                heapq.heappop(self.fullest)
            if not self.fullest or -self.fullest[0][0] < units:
                return None
            wanted = self.fullest[0][1]
        self.put(wanted, self.left[wanted] - units)
        return wanted


def _serve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by listing, its stock rows first, then its orders by arrival."""
    listing, shelf = None, Shelf()
    for batch in batches:
        taken = []
        for of, is_order, order, stock_id, units in zip(
                batch[LISTING], batch["is_order"], batch["order_id"], batch[STOCK], batch["units"], strict=True):
            if of != listing:
                listing, shelf = of, Shelf()
            if not is_order:
                shelf.put(stock_id, units)
            elif (source := shelf.take(stock_id, units)) is not None:
                taken.append((order, source, units))
        yield pd.DataFrame(taken, columns=["order_id", "reserved_from", "units"])


def _serve_in_order(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """What each order takes; orders that can't be filled are left out."""
    rows = orders.select(LISTING, F.lit(True).alias("is_order"), *ARRIVAL, "order_id", STOCK, "units").unionByName(
        stock.select(LISTING, F.lit(False).alias("is_order"), F.lit(0).alias("order_id"), STOCK, "units"),
        allowMissingColumns=True)
    return (rows.repartition(LISTING).sortWithinPartitions(LISTING, "is_order", *ARRIVAL)
            .mapInPandas(_serve, TAKEN_DDL))


def _units_left(stock: DataFrame, taken: DataFrame) -> DataFrame:
    gone = taken.groupBy(F.col("reserved_from").alias(STOCK)).agg(F.sum("units").alias("gone"))
    return (stock.join(gone, STOCK, "left")
            .withColumn("units", F.col("units") - F.coalesce("gone", F.lit(0))).drop("gone"))


def reserve_stock(orders: DataFrame, warehouse_inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Serve orders one after another, each whole from one stock row.

    ``orders`` are valid events, one per order id; cancelled ones are ignored.
    An order takes its units from the stock row it names if that belongs to
    its listing and has enough, else from the listing's fullest row (the
    smaller id on a tie), else from none, and later orders may still be served.
    Returns the orders with ``reserved_from``, and every stock row with its
    ``units_left``.
    """
    spark = orders.sparkSession
    wanted = written(orders.where("status is null or status <> 'CANCELLED'")
                     .select("order_id", LISTING, F.col("quantity").cast("long").alias("units"), STOCK, *ARRIVAL),
                     "orders-to-serve")
    opening = warehouse_inventory.select(F.col(STOCK).cast("long").alias(STOCK), F.col(LISTING).cast("long").alias(LISTING),
                                         F.col("stock_quantity").cast("long").alias("units"))
    takes = fresh_location(spark, "reservations")
    spark.createDataFrame([], TAKEN_DDL).write.parquet(takes)
    taken = spark.read.schema(TAKEN_DDL).parquet(takes)

    waiting = wanted.withColumns({c: F.col(c).cast("long") for c in (LISTING, STOCK)})
    stock = opening.where(F.col(LISTING).isNotNull() & (F.col("units") > 0))
    while True:
        levels = stock.groupBy(LISTING).agg(F.sum("units").alias("needed"), F.max("units").alias("most"))
        waiting = written(left_lookups(waiting, [(levels, [LISTING])], fits_broadcast([levels]))
                          .where("units <= most").drop("most"), "orders-waiting")
        if waiting.isEmpty():
            break
        asked = waiting.groupBy(LISTING, "needed", F.col("kafka_timestamp").alias("at")).agg(F.sum("units").alias("units"))
        last = written(moment_reached(asked, [LISTING]).select(LISTING, F.col("reached_at").alias("until")), "last-served")
        waiting = left_lookups(waiting.drop("needed"), [(last, [LISTING])], fits_broadcast([last]))
        now = waiting.where("until is null or kafka_timestamp <= until")
        _serve_in_order(now, stock).write.mode("append").parquet(takes)
        taken = spark.read.schema(TAKEN_DDL).parquet(takes)
        waiting = waiting.where("kafka_timestamp > until").drop("until")
        # Only listings that still have orders waiting go on.
        stock = written(_units_left(opening, taken).join(last, LISTING, "left_semi").where("units > 0"), "stock-left")

    served = wanted.join(taken.drop("units"), "order_id", "left").select(
        "order_id", LISTING, F.col("units").cast("int").alias("quantity"), F.col(STOCK).alias("ordered_from"),
        "reserved_from")
    left = _units_left(opening, taken).select(STOCK, LISTING, F.col("units").alias("units_left"))
    return served, left

"""Repair of rejected order events whose broken fields follow from the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.events import EVENT_FIELDS
from .enrich import fits_broadcast, left_lookups
from .rules import classify, ORDER_STATUSES, PAYMENT_STATUSES

# How far a computed quantity may be from a whole number.
QUANTITY_TOLERANCE = 0.000001
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _broken(name: str) -> Column:
    """Null, zero or negative. NaN is greater than every number in Spark."""
    return F.col(name).isNull() | (F.col(name) <= 0)


def _replaced(name: str, when: Column, value: Column) -> Column:
    """``value`` in place of ``name`` where asked, if it is finite and above 0."""
    usable = when & (value > 0) & (value < float("inf"))
    return F.when(usable, value).otherwise(F.col(name)).alias(name)


def _spelled(name: str, accepted: list[str]) -> Column:
    """The accepted value that differs only in A-Z case and surrounding spaces."""
    plain = F.translate(F.trim(name), LOWER, UPPER)
    return F.when(plain.isin(accepted), plain).otherwise(F.col(name)).alias(name)


def _only_match(stock: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``value`` for each ``key`` that exactly one stock row has."""
    return (stock.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"), F.min(F.col(value).try_cast("int")).alias(name))
            .where("n = 1").drop("n"))


def repair_events(invalid: DataFrame, warehouse_inventory: DataFrame) -> DataFrame:
    """Repair what can be derived, and classify the events again.

    - A broken listing id is taken from the event's stock row. If the listing
      is fine and the stock row is broken, the listing's only stock row is taken.
    - If exactly one of quantity, price and amount is broken, it is computed
      from the other two.
    - Statuses are recognised in any case and with spaces around them.

    Returns every row of ``invalid`` with its repaired fields and
    ``remaining_reason``, which is null when the event now passes all rules.
    ``received`` holds the ten fields as they came.
    """
    stock = warehouse_inventory.select("warehouse_inventory_id", "seller_product_id")
    listing_of = _only_match(stock, "warehouse_inventory_id", "seller_product_id", "_listing")
    stock_of = _only_match(stock, "seller_product_id", "warehouse_inventory_id", "_stock")
    found = left_lookups(invalid, [(listing_of, ["warehouse_inventory_id"]), (stock_of, ["seller_product_id"])],
                         fits_broadcast([listing_of, stock_of]))

    numbers = ["quantity", "selling_price", "amount"]
    one_broken = sum(_broken(n).cast("int") for n in numbers) == 1
    ratio = F.try_divide(F.col("amount"), F.col("selling_price"))
    units = F.when(F.abs(ratio - F.rint(ratio)) <= QUANTITY_TOLERANCE, F.rint(ratio).try_cast("int"))
    no_listing = _broken("seller_product_id")
    repaired = [
        _replaced("seller_product_id", no_listing, F.col("_listing")),
        _replaced("warehouse_inventory_id", ~no_listing & _broken("warehouse_inventory_id"), F.col("_stock")),
        _replaced("quantity", one_broken & _broken("quantity"), units),
        _replaced("selling_price", one_broken & _broken("selling_price"),
                  F.try_divide(F.col("amount"), F.col("quantity"))),
        _replaced("amount", one_broken & _broken("amount"), F.col("quantity") * F.col("selling_price")),
        _spelled("status", ORDER_STATUSES),
        _spelled("payment_status", PAYMENT_STATUSES),
    ]
    new = dict(zip(["seller_product_id", "warehouse_inventory_id", *numbers, "status", "payment_status"], repaired))
    events = found.select(*[new.get(c, F.col(c)) for c in invalid.columns],
                          F.struct(*EVENT_FIELDS).alias("received"))
    return classify(events, column="remaining_reason")

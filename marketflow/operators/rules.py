"""Ordered validation rules for order events.

Each rule is a rejection code and a predicate. A row gets the code of the
first rule whose predicate holds, or null when it passes them all. The rules
compile to one ``coalesce(when(...), ...)`` expression, so classification is a
single projection inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import finite
from .enrich import fits_broadcast, left_lookups


@dataclass(frozen=True)
class Rule:
    code: str
    rejects: Callable[[], Column]


def _missing_or_not_positive(name: str) -> Callable[[], Column]:
    return lambda: F.col(name).isNull() | (F.col(name) <= 0)


# Accepted order and payment states (exact, case-sensitive).
ORDER_STATUSES = ["PLACED", "SHIPPED", "DELIVERED", "CANCELLED"]
PAYMENT_STATUSES = ["PAID", "PENDING", "REFUNDED"]

# The twelve rules in priority order.
RULES: list[Rule] = [
    Rule("INVALID_ORDER_ID", lambda: F.col("order_id").isNull()),
    Rule("INVALID_CUSTOMER_ID", _missing_or_not_positive("customer_id")),
    Rule("INVALID_SELLER_PRODUCT_ID", _missing_or_not_positive("seller_product_id")),
    Rule("INVALID_WAREHOUSE_ID", _missing_or_not_positive("warehouse_inventory_id")),
    Rule("INVALID_QUANTITY", _missing_or_not_positive("quantity")),
    Rule("INVALID_SELLING_PRICE", _missing_or_not_positive("selling_price")),
    Rule("INVALID_AMOUNT", _missing_or_not_positive("amount")),
    Rule("INVALID_TIMESTAMP", lambda: F.col("timestamp").isNull()),
    Rule("INVALID_STATUS",
         lambda: F.col("status").isNotNull() & ~F.col("status").isin(*ORDER_STATUSES)),
    Rule("INVALID_PAYMENT_STATUS",
         lambda: F.col("payment_status").isNotNull()
         & ~F.col("payment_status").isin(*PAYMENT_STATUSES)),
    Rule("INVALID_STATUS_PAYMENT_COMBINATION",
         lambda: (F.col("status") == "CANCELLED") & (F.col("payment_status") == "PAID")),
    Rule("INVALID_STATUS_PAYMENT_COMBINATION",
         lambda: (F.col("status") == "PLACED") & (F.col("payment_status") == "REFUNDED")),
]

REASON_CODES = list(dict.fromkeys(r.code for r in RULES))


def first_match(rules: list[Rule]) -> Column:
    """The code of the first rule that holds, else null."""
    return F.coalesce(*[F.when(r.rejects(), F.lit(r.code)) for r in rules])


def classify(events: DataFrame, rules: list[Rule] | None = None,
             column: str = "reason") -> DataFrame:
    """Add ``reason``: the first broken rule's code, or null."""
    return events.withColumn(column, first_match(RULES if rules is None else rules))


def split_valid(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive split into (valid, invalid); both keep ``reason``."""
    return (classified.filter(F.col("reason").isNull()),
            classified.filter(F.col("reason").isNotNull()))


# Stricter checks applied to events that pass the twelve rules. The
# reference-data checks read flags set by ``strict_classify``.
STRICT_RULES: list[Rule] = [
    Rule("MISSING_STATUS", lambda: F.col("status").isNull()),
    Rule("MISSING_PAYMENT_STATUS", lambda: F.col("payment_status").isNull()),
    Rule("NON_FINITE_MONEY",
         lambda: finite(F.col("selling_price")).isNull() | finite(F.col("amount")).isNull()),
    Rule("FUTURE_TIMESTAMP",
         lambda: F.col("timestamp").cast("timestamp_ntz")
         > F.col("kafka_timestamp") + F.expr("INTERVAL 1 HOUR")),
    Rule("AMOUNT_MISMATCH",
         lambda: F.abs(F.col("amount") - F.col("quantity") * F.col("selling_price")) > 0.01),
    Rule("UNKNOWN_CUSTOMER", lambda: ~F.col("_known_customer")),
    Rule("UNKNOWN_LISTING", lambda: ~F.col("_known_listing")),
    Rule("UNKNOWN_STOCK", lambda: ~F.col("_known_stock")),
]


def strict_classify(classified: DataFrame, customers: DataFrame, seller_products: DataFrame,
                    warehouse_inventory: DataFrame) -> DataFrame:
    """Keep each existing reason; give rows that passed the first strict code.

    ``classified`` must carry ``kafka_timestamp``. Reference checks use the
    distinct keys of each dimension, so repeated dimension rows change
    nothing and the row count is preserved.
    """
    known_c = customers.select(F.col("customer_id").cast("long").alias("customer_id")) \
        .where("customer_id is not null").distinct().withColumn("_known_customer", F.lit(True))
    known_l = seller_products.select(F.col("seller_product_id").cast("long").alias("seller_product_id")) \
        .where("seller_product_id is not null").distinct().withColumn("_known_listing", F.lit(True))
    known_s = (warehouse_inventory
               .select(F.col("warehouse_inventory_id").cast("long").alias("warehouse_inventory_id"),
                       F.col("seller_product_id").cast("long").alias("seller_product_id"))
               .where("warehouse_inventory_id is not null and seller_product_id is not null")
               .distinct().withColumn("_known_stock", F.lit(True)))
    fits = fits_broadcast([known_c, known_l, known_s])
    flagged = left_lookups(classified, [
        (known_c, ["customer_id"]), (known_l, ["seller_product_id"]),
        (known_s, ["warehouse_inventory_id", "seller_product_id"])], fits)
    flagged = flagged.fillna(False, ["_known_customer", "_known_listing", "_known_stock"])
    reason = F.coalesce(F.col("reason"), first_match(STRICT_RULES))
    return flagged.withColumn("reason", reason).drop("_known_customer", "_known_listing",
                                                     "_known_stock")

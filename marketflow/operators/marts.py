"""The published marts, declared as grouping keys plus named measures.

Every measure is defined once. A mart is built in two steps:

1. ``partials``: one aggregate pass producing additive parts per group
   (row count, exact cent sums and their value counts, unit sums, status
   counts, date bounds) plus exact distinct counts. Spark computes these with
   partial (map-side) aggregation, so a hot group is pre-aggregated before the
   shuffle.
2. ``finish``: derive the published columns from the parts with exact
   half-up rounding. The grand total for revenue shares is a scalar subquery
   over the grouped rows, evaluated inside the same job: no cross join, no
   driver round trip, no single-task window.

The streaming all-time marts keep the same parts as state and call ``finish``
on the merged parts, so batch and streaming results agree exactly.
"""

from __future__ import annotations

import weakref
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import avg2, pct2, to_money


@dataclass(frozen=True)
class Mart:
    name: str            # short name
    table: str           # published table name
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    products_by: str = "seller_product_id"   # what unique_products counts
    sort_by_revenue: bool = True


MARTS: dict[str, Mart] = {m.name: m for m in [
    Mart("sales", "analytics_sales", ("sales_date",),
         ("total_orders", "total_revenue", "total_units", "avg_order_value", "avg_items_per_order",
          "unique_customers", "unique_products", "cancelled_orders", "successful_payments",
          "cancellation_rate", "payment_success_rate"),
         products_by="product_name", sort_by_revenue=False),
    Mart("category", "analytics_category", ("category_name", "department"),
         ("total_orders", "total_units", "total_revenue", "avg_order_value", "avg_selling_price",
          "unique_customers", "unique_products", "revenue_contribution_pct")),
    Mart("product", "analytics_product",
         ("seller_product_id", "product_name", "sku", "brand_name", "category_name", "department"),
         ("total_orders", "total_units", "total_revenue", "avg_selling_price", "unique_customers",
          "revenue_contribution_pct")),
    Mart("seller", "analytics_seller", ("seller_name", "seller_rating"),
         ("total_orders", "total_units", "total_revenue", "avg_order_value", "avg_selling_price",
          "unique_customers", "unique_products", "cancellation_rate", "revenue_contribution_pct")),
    Mart("customer", "analytics_customer",
         ("customer_id", "first_name", "last_name", "customer_city", "customer_state", "membership"),
         ("total_orders", "total_units", "total_revenue", "avg_order_value", "avg_items_per_order",
          "first_purchase_date", "last_purchase_date", "active_days", "revenue_contribution_pct")),
    Mart("warehouse", "analytics_warehouse", ("warehouse_name", "warehouse_city", "warehouse_state"),
         ("total_orders", "total_units", "total_revenue", "unique_customers", "unique_products",
          "avg_order_value", "avg_items_per_order", "revenue_contribution_pct")),
    Mart("brand", "analytics_brand", ("brand_name",),
         ("total_orders", "total_units", "total_revenue", "avg_order_value", "avg_selling_price",
          "unique_customers", "unique_products", "revenue_contribution_pct")),
    Mart("department", "analytics_department", ("department",),
         ("total_revenue", "revenue_contribution_pct")),
]}

# Published in this order by the jobs.
PUBLISHED = ["sales", "category", "product", "seller", "customer", "warehouse", "brand"]

def _parts() -> dict[str, tuple[Column, str]]:
    """Additive parts: name -> (aggregate over rows, how parts merge)."""
    amount = F.col("_amount")
    price = F.col("_price")
    return {
        "n": (F.count(F.lit(1)), "sum"),
        "units": (F.sum("quantity").cast("long"), "sum"),
        "qty_n": (F.count("quantity"), "sum"),
        "rev": (F.sum(amount), "sum"),
        "rev_n": (F.count(amount), "sum"),
        "price": (F.sum(price), "sum"),
        "price_n": (F.count(price), "sum"),
        "cancelled": (F.count_if(F.col("status") == "CANCELLED"), "sum"),
        "paid": (F.count_if(F.col("payment_status") == "PAID"), "sum"),
        "first_date": (F.min("_date"), "min"),
        "last_date": (F.max("_date"), "max"),
    }


# Which parts each measure needs.
_NEEDS = {
    "total_orders": ["n"], "total_units": ["units"], "total_revenue": ["rev"],
    "avg_order_value": ["rev", "rev_n"], "avg_selling_price": ["price", "price_n"],
    "avg_items_per_order": ["units", "qty_n"], "cancelled_orders": ["cancelled"],
    "successful_payments": ["paid"], "cancellation_rate": ["cancelled", "n"],
    "payment_success_rate": ["paid", "n"], "first_purchase_date": ["first_date"],
    "last_purchase_date": ["last_date"], "active_days": ["first_date", "last_date"],
    "revenue_contribution_pct": ["rev"], "unique_customers": [], "unique_products": [],
}

# Distinct-member kinds a mart counts: measure -> member column.
def distinct_members(mart: Mart) -> dict[str, str]:
    out = {}
    if "unique_customers" in mart.measures:
        out["unique_customers"] = "customer_id"
    if "unique_products" in mart.measures:
        out["unique_products"] = mart.products_by
    return out


def prepare(enriched: DataFrame) -> DataFrame:
    """Row-level inputs of the measures: exact cents, calendar date, keys."""
    return enriched.withColumns({
        "_amount": to_money(F.col("amount")),
        "_price": to_money(F.col("selling_price")),
        "_date": F.to_date("timestamp"),
        "sales_date": F.to_date("timestamp"),
    })


def part_names(mart: Mart) -> list[str]:
    names: list[str] = []
    for m in mart.measures:
        for p in _NEEDS[m]:
            if p not in names:
                names.append(p)
    return names


def partials(prepared: DataFrame, mart: Mart, approx_lg_k: int | None = None) -> DataFrame:
    """One aggregate pass: additive parts and distinct counts per group.

    With ``approx_lg_k`` the distinct counts are estimates from HLL sketches
    with 2^lg_k buckets (mergeable, fixed size per group). Small sets are
    counted almost exactly by the sketch's list mode; large ones have a
    relative error near 1.04 / sqrt(2^lg_k).
    """
    parts = _parts()
    aggs = [parts[p][0].alias(p) for p in part_names(mart)]
    for measure, member in distinct_members(mart).items():
        if approx_lg_k is None:
            aggs.append(F.count_distinct(member).alias(measure))
        else:
            sketch = F.hll_sketch_agg(F.col(member), approx_lg_k)
            aggs.append(F.hll_sketch_estimate(sketch).alias(measure))
    return prepared.groupBy(*mart.keys).agg(*aggs)


def merge_partials(parts: DataFrame, mart: Mart) -> DataFrame:
    """Combine several part rows of the same group (used by streaming state).
    Distinct counts must come from disjoint sets of members."""
    how = _parts()
    aggs = []
    for p in part_names(mart):
        fn = {"sum": F.sum, "min": F.min, "max": F.max}[how[p][1]]
        aggs.append(fn(p).alias(p))
    aggs += [F.sum(measure).alias(measure) for measure in distinct_members(mart)]
    return parts.groupBy(*mart.keys).agg(*aggs)


def listing_partials(enriched: DataFrame, listings: DataFrame, mart: Mart) -> DataFrame:
    """``partials`` of a mart that has ``seller_product_id`` among its keys.

    Events are grouped by the listing's id alone, and its attributes are joined
    to the groups, so that no task holds them once for each customer of a
    listing. ``enriched`` has no listing attributes yet. A listing stored k
    times counts each event k times, but each customer once.
    """
    by_id = partials(prepare(enriched), replace(mart, keys=("seller_product_id",)))
    how = _parts()
    merge = {"sum": F.sum, "min": F.min, "max": F.max}
    labelled = by_id.join(listings, "seller_product_id", "left")
    return labelled.groupBy(*mart.keys).agg(
        *[merge[how[p][1]](p).cast(by_id.schema[p].dataType).alias(p) for p in part_names(mart)],
        *[F.max(measure).alias(measure) for measure in distinct_members(mart)])


def finish(parts: DataFrame, mart: Mart) -> DataFrame:
    """Published columns from parts, in declared order; sorted by revenue.

    When a revenue share is needed, the grouped parts are cached (lazily) so
    the grand-total subquery and the main query read them once instead of
    recomputing the input. The cache lasts as long as the returned DataFrame,
    or until ``release(mart_df)``.
    """
    c = F.col
    grand = cached = None
    if "revenue_contribution_pct" in mart.measures:
        cached = parts.persist(StorageLevel.MEMORY_AND_DISK)
        parts = cached.withColumn("_grand", cached.select(F.sum("rev")).scalar())
        grand = c("_grand")
    exprs = {
        "total_orders": c("n").cast("long"),
        "total_units": c("units").cast("long"),
        "total_revenue": c("rev").cast("double"),
        "avg_order_value": avg2(c("rev"), c("rev_n")),
        "avg_selling_price": avg2(c("price"), c("price_n")),
        "avg_items_per_order": avg2(c("units"), c("qty_n")),
        "unique_customers": c("unique_customers").cast("long"),
        "unique_products": c("unique_products").cast("long"),
        "cancelled_orders": c("cancelled").cast("long"),
        "successful_payments": c("paid").cast("long"),
        "cancellation_rate": pct2(c("cancelled"), c("n")),
        "payment_success_rate": pct2(c("paid"), c("n")),
        "first_purchase_date": c("first_date"),
        "last_purchase_date": c("last_date"),
        "active_days": (F.datediff("last_date", "first_date") + 1).cast("int"),
        "revenue_contribution_pct": pct2(c("rev"), grand) if grand is not None else None,
    }
    out = parts.select(*mart.keys, *[exprs[m].alias(m) for m in mart.measures])
    if mart.sort_by_revenue:
        out = out.orderBy(F.col("total_revenue").desc_nulls_last(), *mart.keys)
    if cached is not None:
        _RELEASES[out] = weakref.finalize(out, cached.unpersist)
        _RELEASES[out].atexit = False
    return out


# How to free the cached grouped parts behind each finished mart.
_RELEASES: weakref.WeakKeyDictionary[DataFrame, weakref.finalize] = weakref.WeakKeyDictionary()


def release(mart_df: DataFrame) -> None:
    """Drop the cached grouped rows a finished mart was built on. A mart that
    nobody refers to any more releases them by itself."""
    if mart_df in _RELEASES:
        _RELEASES[mart_df]()


def build_mart(enriched: DataFrame, mart: Mart | str, approx_lg_k: int | None = None) -> DataFrame:
    """A mart over enriched events, as declared in ``MARTS``."""
    mart = MARTS[mart] if isinstance(mart, str) else mart
    return finish(partials(prepare(enriched), mart, approx_lg_k), mart)

"""Snowflake enrichment of order events and the lookups built on it.

Dimensions are pre-joined into profiles, so a batch of events takes four left
joins instead of eight:

    event -- customer_id ------------> customers
          -- seller_product_id ------> listing profile (listing, seller, product, brand, category)
          -- warehouse_inventory_id -> stock rows -- warehouse_id -> warehouses

Left outer joins chained along foreign keys are associative, so the result
equals the chain of eight joins: an unknown or null key keeps the event with
nulls down that branch, and a key repeated k times in a dimension yields k rows.

A dimension is broadcast only after its row count is proven under a bound
(``fits_broadcast``); larger ones take a shuffle join in which hot keys are
salted (one listing may carry a large share of all events).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Row budget for broadcasting a dimension: assumed width x rows stays near
# 64 MB per executor copy.
BROADCAST_BYTES = 64 * 1024 * 1024
_STRING_WIDTH = 48


def estimated_row_bytes(df: DataFrame) -> int:
    """A generous per-row width from the schema (strings count 48 bytes)."""
    width = 16
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, T.StringType):
            width += _STRING_WIDTH
        elif isinstance(t, (T.BooleanType, T.ByteType)):
            width += 1
        elif isinstance(t, (T.IntegerType, T.DateType, T.FloatType, T.ShortType)):
            width += 4
        elif isinstance(t, T.DecimalType):
            width += 16
        else:
            width += 8
    return width


def broadcast_bound(df: DataFrame, budget_bytes: int = BROADCAST_BYTES) -> int:
    """Most rows of ``df`` that fit the broadcast budget."""
    return max(1, budget_bytes // estimated_row_bytes(df))


def fits_broadcast(frames: list[DataFrame], budget_bytes: int = BROADCAST_BYTES) -> list[bool]:
    """Prove, for each DataFrame, whether its row count is within its bound.

    All proofs run as one job: each is a bounded count (``limit(bound + 1)``)
    evaluated as a scalar subquery, which stops reading once the bound is
    passed, so it stays cheap on a large table.
    """
    if not frames:
        return []
    spark = frames[0].sparkSession
    bounds = [broadcast_bound(df, budget_bytes) for df in frames]
    counts = [df.limit(b + 1).select(F.count(F.lit(1))).scalar().alias(f"c{i}")
              for i, (df, b) in enumerate(zip(frames, bounds))]
    row = spark.range(1).select(*counts).first()
    return [row[i] <= b for i, b in enumerate(bounds)]


def bounded_broadcast(df: DataFrame, budget_bytes: int = BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when it provably has few enough rows.

    Streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df, False
    if fits_broadcast([df], budget_bytes)[0]:
        return F.broadcast(df), True
    return df, False


def left_lookup(facts: DataFrame, dim: DataFrame, keys: list[str],
                broadcast: bool | None = None) -> DataFrame:
    """Left join ``dim`` on ``keys``, keeping the facts' column order.

    ``broadcast=None`` decides by ``bounded_broadcast``; True marks the
    dimension for broadcast (the caller has proven its size); False leaves
    the choice to Spark's planner and adaptive execution.
    """
    if broadcast is None:
        dim, _ = bounded_broadcast(dim)
    elif broadcast:
        dim = F.broadcast(dim)
    added = [c for c in dim.columns if c not in keys]
    return facts.join(dim, keys, "left").select(*facts.columns, *added)


# So many of the most frequent values of a join column are treated as hot.
# Every value with over 1% of the rows is among them.
HOT_KEYS = 100
# So many values of a column are counted at a time while looking for these; a
# count is then wrong by less than 0.1% of the rows.
TRACKED_KEYS = 10_000
# Hot keys are spread over this many salted join tasks.
HOT_KEY_SALTS = 32


def frequent_values(facts: DataFrame, keys: list[str], most: int = HOT_KEYS) -> dict[str, list[int]]:
    """The most frequent non-null values of the integer columns ``keys``, at
    most ``most`` of each, all found in one pass.

    Each task counts in a sketch of bounded size, so no values are shuffled
    and a large number of different ones takes no memory. Values with nearly
    equal counts may replace one another.
    """
    top = facts.agg(*[F.call_function("approx_top_k", F.col(k).cast("long"), F.lit(most + 1), F.lit(TRACKED_KEYS)).alias(k)
                      for k in keys]).first()
    return {k: [x["item"] for x in top[k] or [] if x["item"] is not None][:most] for k in keys}


def salted_left_lookup(facts: DataFrame, dim: DataFrame, keys: list[str], hot: list[int],
                       salts: int = HOT_KEY_SALTS) -> DataFrame:
    """Left join for a dimension too large to broadcast, with hot keys split.

    Fact rows whose first key is in ``hot`` get one of ``salts`` salts from a
    hash of the row, and the dimension rows of these keys are repeated once
    per salt; all others have salt 0. The join on keys and salt then spreads
    each hot key over ``salts`` tasks and returns exactly the rows of the
    plain left join.
    """
    is_hot = F.col(keys[0]).isin(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = facts.withColumn("_salt", F.when(is_hot, F.pmod(row_hash, F.lit(salts))).otherwise(0).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(
        F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    added = [c for c in dim.columns if c not in keys]
    return salted_facts.join(salted_dim, [*keys, "_salt"], "left").select(*facts.columns, *added)


def left_lookups(facts: DataFrame, dims: list[tuple[DataFrame, list[str]]], fits: list[bool]) -> DataFrame:
    """Left join several dimensions, each on its own keys.

    Dimensions proven small (``fits``) are broadcast. For all others hot keys
    are found together, in one extra pass over ``facts``, and salted.
    """
    large = sorted({keys[0] for (_, keys), ok in zip(dims, fits) if not ok})
    hot = frequent_values(facts, large) if large else {}
    for (dim, keys), ok in zip(dims, fits):
        facts = left_lookup(facts, dim, keys, True) if ok else salted_left_lookup(facts, dim, keys, hot[keys[0]])
    return facts


def listing_profile(seller_products: DataFrame, sellers: DataFrame, products: DataFrame,
                    brands: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per listing row (and per dimension match) with its seller,
    product, brand and category attributes."""
    prod = (products.select("product_id", "product_name", "sku",
                            F.col("weight_kg").cast("double").alias("weight_kg"),
                            "brand_id", "category_id"))
    prod = left_lookup(prod, brands.select("brand_id", "brand_name"), ["brand_id"], False)
    prod = left_lookup(prod, categories.select("category_id", "category_name", "department"),
                       ["category_id"], False)
    listing = seller_products.select(F.col("seller_product_id").cast("long").alias("seller_product_id"),
                                     "seller_id", "product_id")
    listing = left_lookup(listing, sellers.select(
        "seller_id", "seller_name", F.col("seller_rating").cast("double").alias("seller_rating")),
        ["seller_id"], False)
    listing = left_lookup(listing, prod, ["product_id"], False)
    return listing.select("seller_product_id", "seller_name", "seller_rating", "product_name",
                          "sku", "weight_kg", "brand_name", "category_name", "department")


def stock_profile(warehouse_inventory: DataFrame) -> DataFrame:
    """Each stock row's warehouse. The warehouses' own attributes are looked up
    afterwards, so that many more stock rows can be broadcast."""
    return warehouse_inventory.select(
        F.col("warehouse_inventory_id").cast("long").alias("warehouse_inventory_id"), "warehouse_id")


def warehouse_profile(warehouses: DataFrame) -> DataFrame:
    return warehouses.select("warehouse_id", "warehouse_name", F.col("city").alias("warehouse_city"),
                             F.col("state").alias("warehouse_state"))


def customer_profile(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("customer_id").cast("long").alias("customer_id"),
                            "first_name", "last_name", F.col("city").alias("customer_city"),
                            F.col("state").alias("customer_state"), "membership")


EVENT_COLUMNS = ["order_id", "customer_id", "seller_product_id", "warehouse_inventory_id",
                 "quantity", "selling_price", "amount", "status", "payment_status", "timestamp"]
SILVER_COLUMNS = EVENT_COLUMNS + [
    "first_name", "last_name", "customer_city", "customer_state", "membership",
    "seller_name", "seller_rating", "product_name", "sku", "weight_kg", "brand_name",
    "category_name", "department", "warehouse_name", "warehouse_city", "warehouse_state"]


def _with_attributes(profile: DataFrame, attributes: list[str] | None) -> DataFrame:
    """The profile's key and, of its other columns, those in ``attributes`` (None: all)."""
    if attributes is None:
        return profile
    key, *rest = profile.columns
    return profile.select(key, *[c for c in rest if c in attributes])


class Enricher:
    """Holds the prepared profiles so that many batches reuse them.

    ``attributes`` limits the dimension columns that are added (all by
    default). Narrow profiles can be broadcast with many more rows.
    """

    def __init__(self, dims: dict[str, DataFrame], budget_bytes: int = BROADCAST_BYTES,
                 attributes: list[str] | None = None):
        self.budget_bytes = budget_bytes
        self.broadcast: dict[str, bool] = {}
        self.customers = _with_attributes(customer_profile(dims["customers"]), attributes)
        self.listings = _with_attributes(listing_profile(
            dims["seller_products"], dims["sellers"], dims["products"], dims["brands"],
            dims["categories"]), attributes)
        self.stock = stock_profile(dims["warehouse_inventory"])
        self.warehouses = _with_attributes(warehouse_profile(dims["warehouses"]), attributes)

    def _proven(self) -> list[bool]:
        """Which profiles are small enough to broadcast (decided once, in one job)."""
        if not self.broadcast:
            fits = fits_broadcast([self.customers, self.listings, self.stock], self.budget_bytes)
            self.broadcast = dict(zip(["customers", "listings", "stock"], fits))
        return list(self.broadcast.values())

    def enrich(self, valid: DataFrame, carry: list[str] | None = None, listings: bool = True) -> DataFrame:
        """The silver columns (after any ``carry`` columns) for valid events: all
        26, or the event's own and the chosen ``attributes``. Without ``listings``
        the listing profile is left to the caller to join.

        With large profiles the events are read twice: once to find hot keys,
        once for the joins (see ``left_lookups``).
        """
        carry = carry or []
        fits = dict(zip(["customers", "listings", "stock"], self._proven()))
        # The widest attributes come last, since each shuffle carries those added before it.
        names = ["stock", "customers", "listings"] if listings else ["stock", "customers"]
        keys = {"stock": "warehouse_inventory_id", "customers": "customer_id", "listings": "seller_product_id"}
        out = left_lookups(valid.select(*carry, *EVENT_COLUMNS), [(getattr(self, n), [keys[n]]) for n in names],
                           [fits[n] for n in names])
        out = left_lookup(out, self.warehouses, ["warehouse_id"], False)
        return out.select(*carry, *[c for c in SILVER_COLUMNS if c in out.columns])


def enrich_events(valid: DataFrame, dims: dict[str, DataFrame],
                  carry: list[str] | None = None) -> DataFrame:
    return Enricher(dims).enrich(valid, carry)


def enrichment_misses(valid: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension, valid events whose non-null key reaching it matches no row.

    Each event follows the lookups with a flag per dimension; one aggregate
    then counts all eight flags in a single pass.
    """
    def keys(df: DataFrame, key: str, *cols: str) -> DataFrame:
        return df.select(F.col(key).cast("long").alias(key), *cols) \
            .where(F.col(key).isNotNull()).withColumn(f"_in_{key}", F.lit(True))

    brands = keys(dims["brands"], "brand_id").dropDuplicates(["brand_id"])
    cats = keys(dims["categories"], "category_id").dropDuplicates(["category_id"])
    sellers = keys(dims["sellers"], "seller_id").dropDuplicates(["seller_id"])
    whs = keys(dims["warehouses"], "warehouse_id").dropDuplicates(["warehouse_id"])
    prods = keys(dims["products"], "product_id", "brand_id", "category_id")
    prods = left_lookup(prods, brands, ["brand_id"], False)
    prods = left_lookup(prods, cats, ["category_id"], False)
    listing = keys(dims["seller_products"], "seller_product_id", "seller_id", "product_id")
    listing = left_lookup(listing, sellers, ["seller_id"], False)
    listing = left_lookup(listing, prods, ["product_id"], False)
    stock = keys(dims["warehouse_inventory"], "warehouse_inventory_id", "warehouse_id")
    stock = left_lookup(stock, whs, ["warehouse_id"], False)
    cust = keys(dims["customers"], "customer_id").dropDuplicates(["customer_id"])
    fits = fits_broadcast([cust, listing, stock])

    ev = valid.select(F.col("customer_id").cast("long").alias("customer_id"),
                      F.col("seller_product_id").cast("long").alias("seller_product_id"),
                      F.col("warehouse_inventory_id").cast("long").alias("warehouse_inventory_id"))
    ev = left_lookups(ev, [(cust, ["customer_id"]), (listing, ["seller_product_id"]),
                           (stock, ["warehouse_inventory_id"])], fits)

    def missed(key: str, flag: str):
        return F.count_if(F.col(key).isNotNull() & F.col(flag).isNull())

    checks = [("customers", "customer_id", "_in_customer_id"),
              ("seller_products", "seller_product_id", "_in_seller_product_id"),
              ("sellers", "seller_id", "_in_seller_id"),
              ("products", "product_id", "_in_product_id"),
              ("brands", "brand_id", "_in_brand_id"),
              ("categories", "category_id", "_in_category_id"),
              ("warehouse_inventory", "warehouse_inventory_id", "_in_warehouse_inventory_id"),
              ("warehouses", "warehouse_id", "_in_warehouse_id")]
    counts = ev.agg(*[missed(k, f).alias(name) for name, k, f in checks])
    return counts.unpivot([], [name for name, _, _ in checks], "dimension", "missed_events") \
        .select("dimension", F.col("missed_events").cast("long"))

"""Reproducible marketplace data derived with DataFrames.

Every random choice is a hash draw on (seed, purpose, row key), so a row's
values depend only on its own key: the same inputs and seed give the same
rows under any partitioning, and a task rerun after an executor loss
recomputes identical values. Nothing is collected to the driver: counts that
parameterise a draw enter as scalar subqueries, and "pick the i-th row" is an
equi-join on a dense row index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.draws import draw_hash, draw_int, draw_unit
from ..session import fresh_location
from .enrich import bounded_broadcast


# Dense numbering ---------------------------------------------------------

def dense_index(df: DataFrame, order_cols: list[str], name: str = "idx",
                start: int = 0) -> DataFrame:
    """Number rows consecutively from ``start`` in ascending ``order_cols``
    order (rows must be distinct on ``order_cols``).

    Rows are range-partitioned and sorted within partitions; each row's
    position in its partition plus the number of rows in earlier partitions
    (a window over one small row per partition) gives its index. No task
    ever holds more than its own range.
    """
    spark = df.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Ranges are drawn anew each time they are computed, so positions and range
    # sizes must come from one written copy.
    copy = fresh_location(spark, "dense-index")
    tagged.write.parquet(copy)
    tagged = spark.read.schema(tagged.schema).parquet(copy)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return (out.withColumn(name, (F.col("_off") + F.col("_pos") + start).cast("long"))
            .drop("_pid", "_pos", "_off"))


def _count_of(df: DataFrame) -> Column:
    """Row count of ``df`` as a scalar subquery (no driver round trip)."""
    return df.select(F.count(F.lit(1))).scalar()


def pick_uniform(facts: DataFrame, choices: DataFrame, key: str, seed: int, purpose: str,
                 by: list[str], out: list[str]) -> DataFrame:
    """Attach one row of ``choices`` to each fact, uniformly at random.

    ``choices`` is indexed densely by all its columns, ``key`` first; each fact draws
    ``hash(seed, purpose, by) mod count`` and joins on the index.
    """
    columns = [key, *[c for c in out if c != key]]
    indexed = dense_index(choices.select(*columns).distinct(), columns, "_choice")
    draw = F.pmod(draw_hash(seed, purpose, *by), _count_of(indexed))
    picked, _ = bounded_broadcast(indexed)
    return (facts.withColumn("_choice", draw)
            .join(picked, "_choice", "left").drop("_choice"))


# Sampling without replacement ---------------------------------------------

def floyd_sample(seed: int, purpose: str, key: Column, k: Column, m: Column) -> Column:
    """k distinct integers from [0, m), every k-subset equally likely.

    Floyd's algorithm (Bentley and Floyd, CACM 1987) as an ``aggregate``
    over j = m-k .. m-1: draw t in [0, j]; keep t unless already taken,
    else keep j. Runs inside the row's own expression.
    """
    def step(acc, j):
        t = F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), key, j), j + 1)
        return F.when(F.array_contains(acc, t), F.array_append(acc, j)) \
            .otherwise(F.array_append(acc, t))
    empty = F.array().cast("array<bigint>")
    seq = F.sequence((m - k).cast("long"), (m - 1).cast("long"))
    return F.when(k > 0, F.aggregate(seq, empty, step)).otherwise(empty)


def assign_partners(parents: DataFrame, partners: DataFrame, parent_key: str, partner_key: str,
                    seed: int, k_min: int, k_max: int, purpose: str = "partners") -> DataFrame:
    """Give each parent k distinct partners, k uniform in [k_min, k_max]
    (capped at the number of partners); no pair repeats."""
    ids = partners.select(partner_key).where(F.col(partner_key).isNotNull()).distinct()
    indexed = dense_index(ids, [partner_key], "_pidx")
    # Higher-order functions cannot hold subqueries: the partner count is
    # fetched as one number.
    m = F.lit(ids.count())
    p = parents.select(parent_key).where(F.col(parent_key).isNotNull()).distinct()
    k = F.least(draw_int(seed, f"{purpose}-k", k_min, k_max, parent_key), m)
    sampled = p.withColumn("_picks", floyd_sample(seed, purpose, F.col(parent_key), k, m))
    pairs = sampled.select(parent_key, F.explode("_picks").alias("_pidx"))
    idx, _ = bounded_broadcast(indexed)
    return pairs.join(idx, "_pidx").select(parent_key, partner_key)


# Listing prices and stock -------------------------------------------------

def listing_price(seller_products: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """Discount drawn from the product's whole-percent band; price never
    below cost plus one."""
    prod = products.select("product_id", "mrp", "cost_price", "min_discount", "max_discount")
    joined = seller_products.select("seller_product_id", "product_id").join(prod, "product_id", "left")
    lo = F.ceil("min_discount")
    hi = F.floor("max_discount")
    d = F.when(lo.isNotNull() & hi.isNotNull() & F.col("mrp").isNotNull()
               & F.col("cost_price").isNotNull(),
               draw_int(seed, "discount", lo, hi, "seller_product_id")).cast("int")
    joined = joined.withColumn("discount_pct", d)
    floor_price = F.floor(F.col("mrp") * (F.lit(100) - F.col("discount_pct")) / F.lit(100))
    price = F.when(F.col("discount_pct").isNotNull(),
                   F.greatest(floor_price.cast("decimal(12,2)"),
                              (F.col("cost_price") + F.lit(1)).cast("decimal(12,2)")))
    return joined.select("seller_product_id", "product_id", "discount_pct",
                         price.cast("decimal(12,2)").alias("selling_price"))


def stock_allocation(listings: DataFrame, warehouses: DataFrame, seed: int,
                     k_min: int = 1, k_max: int = 3, units_min: int = 20,
                     units_max: int = 500) -> DataFrame:
    """Split a random stock of each listing over k distinct warehouses.

    Share j is uniform in [1, left - (warehouses after it)]; the last takes
    the rest, so every share is positive and the shares sum to the total.
    """
    ids = warehouses.select("warehouse_id").where(F.col("warehouse_id").isNotNull()).distinct()
    indexed = dense_index(ids, ["warehouse_id"], "_widx")
    m = F.lit(ids.count())
    key = "seller_product_id"
    sp = listings.select(key).where(F.col(key).isNotNull()).distinct()
    k = F.least(draw_int(seed, "stock-k", k_min, k_max, key), m)
    sp = sp.withColumn("_k", k)
    total = F.greatest(draw_int(seed, "stock-units", units_min, units_max, key), F.col("_k"))
    sp = sp.withColumn("_total", total.cast("long"))
    sp = sp.withColumn("_picks", floyd_sample(seed, "stock-warehouses", F.col(key), F.col("_k"), m))

    def share(acc, j):
        left = acc["left"]
        after = F.col("_k") - j - 1
        s = F.lit(1) + F.pmod(F.xxhash64(F.lit(seed), F.lit("stock-share"), F.col(key), j),
                              left - after)
        return F.struct((left - s).alias("left"), F.array_append(acc["parts"], s).alias("parts"))

    init = F.struct(F.col("_total").alias("left"), F.array().cast("array<bigint>").alias("parts"))
    split = F.aggregate(F.sequence(F.lit(0).cast("long"), (F.col("_k") - 2).cast("long")), init, share)
    shares = F.when(F.col("_k") > 1, F.array_append(split["parts"], split["left"])) \
        .otherwise(F.array(F.col("_total")))
    sp = sp.withColumn("_shares", shares)
    rows = sp.select(key, F.posexplode("_picks").alias("_j", "_widx"), "_shares") \
        .select(key, "_widx", F.element_at("_shares", F.col("_j") + 1).cast("int").alias("stock_quantity"))
    idx, _ = bounded_broadcast(indexed)
    return rows.join(idx, "_widx").select(key, "warehouse_id", "stock_quantity")


# Whole tables ---------------------------------------------------------------

def gen_warehouses(locations: DataFrame, seed: int) -> DataFrame:
    """One warehouse per distinct (city, state, country), numbered in that order."""
    loc = (locations.select("city", "state", "country")
           .where(F.col("city").isNotNull() & F.col("state").isNotNull()
                  & F.col("country").isNotNull()).distinct())
    out = dense_index(loc, ["city", "state", "country"], "warehouse_id", start=1)
    return out.select(
        "warehouse_id", F.concat(F.col("city"), F.lit(" Distribution Hub")).alias("warehouse_name"),
        "city", "state", "country",
        draw_int(seed, "capacity", 100_000, 500_000, "city", "state", "country")
        .cast("int").alias("capacity"))


STATUS_SHARES = [("PLACED", 0.15), ("SHIPPED", 0.20), ("DELIVERED", 0.60), ("CANCELLED", 0.05)]


def weighted_choice(u: Column, shares: list[tuple[str, float]]) -> Column:
    """Map a uniform draw in [0, 1) to a label by cumulative shares."""
    expr = None
    acc = 0.0
    for label, share in shares[:-1]:
        acc += share
        expr = (F.when(u < acc, F.lit(label)) if expr is None
                else expr.when(u < acc, F.lit(label)))
    return expr.otherwise(F.lit(shares[-1][0]))


def payment_for(status: Column, u: Column) -> Column:
    """Shipped and delivered orders are paid; placed ones paid or pending,
    cancelled ones pending or refunded, evenly."""
    return (F.when(status.isin("SHIPPED", "DELIVERED"), F.lit("PAID"))
            .when(status == "PLACED", F.when(u < 0.5, F.lit("PAID")).otherwise(F.lit("PENDING")))
            .otherwise(F.when(u < 0.5, F.lit("PENDING")).otherwise(F.lit("REFUNDED"))))


def uniform_time(seed: int, purpose: str, start: str, end: Column | str, key: str) -> Column:
    """Wall-clock time uniform in [start, end) at whole seconds."""
    start_c = F.lit(start).cast("timestamp_ntz")
    end_c = end if isinstance(end, Column) else F.lit(end).cast("timestamp_ntz")
    span = (F.unix_micros(end_c.cast("timestamp")) - F.unix_micros(start_c.cast("timestamp"))) \
        / F.lit(1_000_000)
    secs = F.floor(draw_unit(seed, purpose, key) * span).cast("long")
    return F.timestamp_add("SECOND", secs, start_c)


def gen_orders(spark: SparkSession, customers: DataFrame, n: int, seed: int, as_of: str,
               start: str = "2025-01-01 00:00:00") -> DataFrame:
    """An order history of n orders over the given customers."""
    orders = spark.range(1, n + 1).withColumnRenamed("id", "order_id")
    orders = pick_uniform(orders, customers.select("customer_id").where("customer_id is not null"),
                          "customer_id", seed, "order-customer", ["order_id"], ["customer_id"])
    status = weighted_choice(draw_unit(seed, "order-status", "order_id"), STATUS_SHARES)
    zero = F.lit(0).cast("decimal(12,2)")
    return (orders.withColumn("status", status)
            .select("order_id", F.col("customer_id").cast("long"),
                    uniform_time(seed, "order-date", start, as_of, "order_id").alias("order_date"),
                    "status",
                    payment_for(F.col("status"), draw_unit(seed, "order-payment", "order_id"))
                    .alias("payment_status"),
                    zero.alias("total_before_tax"), zero.alias("tax_amount"),
                    zero.alias("total_amount")))


# Name parts for generated products, by category name: what a product of
# that category is called, plus variant words. In other categories a product is
# called by the category's name.
PRODUCT_TEMPLATES = {
    "Headsets": ["Headset", "Earbuds"], "Tablets": ["Tablet", "Slate"],
    "Smartwatches": ["Watch", "Band"], "Keyboards": ["Keyboard", "Keypad"],
    "Routers": ["Router", "Mesh Node"], "Cookware": ["Pan", "Pot", "Wok"],
    "Bedding": ["Duvet", "Pillow"], "Vacuum Cleaners": ["Vacuum", "Cleaner"],
    "Bicycles": ["Bike", "Cycle"], "Yoga Mats": ["Mat"], "Jackets": ["Jacket", "Parka"],
    "Sneakers": ["Runner", "Trainer"], "Tea": ["Tea Blend", "Infusion"], "Spices": ["Spice Mix"],
    "Shampoo": ["Shampoo", "Wash"], "Helmets": ["Helmet"], "Comics": ["Comic", "Annual"],
}
VARIANTS = ["Breeze", "Ember", "Harbor", "Juniper", "Meadow", "Orbit", "Quill", "Summit"]


def gen_products(spark: SparkSession, brands: DataFrame, categories: DataFrame, n: int,
                 seed: int) -> DataFrame:
    """A product catalogue of n products over the given brands and categories."""
    templates = spark.createDataFrame(
        [(name, words) for name, words in PRODUCT_TEMPLATES.items()],
        "category_name string, words array<string>")
    eligible = categories.select("category_id", "category_name") \
        .where("category_id is not null and category_name is not null") \
        .join(F.broadcast(templates), "category_name", "left") \
        .withColumn("words", F.coalesce("words", F.array("category_name")))
    p = spark.range(1, n + 1).withColumnRenamed("id", "product_id")
    p = pick_uniform(p, brands.select("brand_id", "brand_name").where("brand_id is not null"),
                     "brand_id", seed, "product-brand", ["product_id"], ["brand_id", "brand_name"])
    p = pick_uniform(p, eligible, "category_id", seed, "product-category", ["product_id"],
                     ["category_id", "words"])
    word = F.element_at("words", (F.pmod(draw_hash(seed, "product-word", "product_id"),
                                         F.size("words")) + 1).cast("int"))
    variant = F.element_at(F.array(*[F.lit(v) for v in VARIANTS]),
                           (F.pmod(draw_hash(seed, "product-variant", "product_id"),
                                   F.lit(len(VARIANTS))) + 1).cast("int"))
    number = F.col("product_id").cast("string")
    model = draw_int(seed, "product-model", 100, 999, "product_id")
    cost = (draw_int(seed, "product-cost", 50_000, 8_000_000, "product_id") / 100).cast("decimal(12,2)")
    factor = draw_int(seed, "product-markup", 120, 160, "product_id")
    mrp = F.round(cost * factor / F.lit(100), 2).cast("decimal(12,2)")
    min_d = draw_int(seed, "product-min-discount", 5, 15, "product_id")
    max_d = draw_int(seed, "product-max-discount", min_d, F.lit(40), "product_id")
    return p.select(
        "product_id", F.concat(F.lit("SKU"), F.lpad(number, F.greatest(F.length(number), F.lit(6)), "0")).alias("sku"),
        F.concat_ws(" ", "brand_name", word, model.cast("string"), variant).alias("product_name"),
        F.col("brand_id").cast("long"), F.col("category_id").cast("long"),
        cost.alias("cost_price"), mrp.alias("mrp"),
        min_d.cast("decimal(5,2)").alias("min_discount"), max_d.cast("decimal(5,2)").alias("max_discount"),
        (draw_int(seed, "product-weight", 10, 1000, "product_id") / 100).cast("decimal(8,2)").alias("weight_kg"),
        draw_int(seed, "product-launch", 2021, 2026, "product_id").cast("int").alias("launch_year"))


def surrogate_keys(pairs: DataFrame, keys: list[str], name: str = "new_id") -> DataFrame:
    """Number distinct non-null key tuples densely from 1 in ascending order."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    distinct = pairs.select(*keys).where(cond).distinct()
    return dense_index(distinct, keys, name, start=1)


def gen_events(spark: SparkSession, customers: DataFrame, seller_products: DataFrame,
               warehouse_inventory: DataFrame, n: int, seed: int, start: str, end: str) -> DataFrame:
    """n clean order events from master data, ids from 10001."""
    ev = spark.range(10001, 10001 + n).withColumnRenamed("id", "order_id")
    ev = pick_uniform(ev, customers.select("customer_id").where("customer_id is not null"),
                      "customer_id", seed, "event-customer", ["order_id"], ["customer_id"])
    stocked = seller_products.select("seller_product_id", "selling_price") \
        .join(warehouse_inventory.select("seller_product_id").distinct(), "seller_product_id", "left_semi")
    ev = pick_uniform(ev, stocked, "seller_product_id", seed, "event-listing", ["order_id"],
                      ["seller_product_id", "selling_price"])
    stock = warehouse_inventory.select("seller_product_id", "warehouse_inventory_id") \
        .where("warehouse_inventory_id is not null")
    numbered = stock.withColumn("_slot", F.row_number().over(
        Window.partitionBy("seller_product_id").orderBy("warehouse_inventory_id")) - 1)
    sizes = stock.groupBy("seller_product_id").agg(F.count(F.lit(1)).alias("_k"))
    ev = ev.join(sizes, "seller_product_id", "left")
    ev = ev.withColumn("_slot", F.pmod(draw_hash(seed, "event-stock", "order_id"), F.col("_k")))
    ev = ev.join(numbered, ["seller_product_id", "_slot"], "left")
    status = F.element_at(F.array(*[F.lit(s) for s, _ in STATUS_SHARES]),
                          (F.pmod(draw_hash(seed, "event-status", "order_id"), F.lit(4)) + 1).cast("int"))
    ev = ev.withColumn("status", status)
    qty = draw_int(seed, "event-quantity", 1, 5, "order_id").cast("int")
    price = F.col("selling_price").cast("double")
    return ev.select(
        F.col("order_id").cast("int"), F.col("customer_id").cast("int"),
        F.col("seller_product_id").cast("int"), F.col("warehouse_inventory_id").cast("int"),
        qty.alias("quantity"), price.alias("selling_price"), (qty * price).alias("amount"),
        "status", payment_for(F.col("status"), draw_unit(seed, "event-payment", "order_id"))
        .alias("payment_status"),
        uniform_time(seed, "event-time", start, end, "order_id").cast("timestamp").alias("timestamp"))


# Syllables for generated person and shop names (invented, not real names).
SYLLABLES = ["ka", "lo", "mi", "ra", "ne", "su", "ta", "vo", "ri", "da", "fe", "zu", "no", "pa",
             "le", "shi"]
SHOP_WORDS = ["Attic", "Corner", "Counter", "Loft", "Pantry", "Shelf", "Wharf", "Yard"]


def _word(seed: int, purpose: str, key: str, syllables: int) -> Column:
    """A capitalised invented word of ``syllables`` syllables."""
    vocab = F.array(*[F.lit(x) for x in SYLLABLES])
    parts = [F.element_at(vocab, (F.pmod(draw_hash(seed, f"{purpose}-{i}", key),
                                         F.lit(len(SYLLABLES))) + 1).cast("int"))
             for i in range(syllables)]
    return F.initcap(F.concat(*parts))


def gen_customers(spark: SparkSession, locations: DataFrame, n: int, seed: int,
                  as_of: str) -> DataFrame:
    """n customers placed in the given (city, state, country) locations."""
    c = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    loc = locations.select("city", "state", "country").where("city is not null").distinct()
    c = pick_uniform(c, loc, "city", seed, "customer-location", ["customer_id"],
                     ["city", "state", "country"])
    member = weighted_choice(draw_unit(seed, "customer-membership", "customer_id"),
                             [("Regular", 0.70), ("Prime", 0.25), ("Premium", 0.05)])
    since = F.date_sub(F.lit(as_of).cast("date"),
                       draw_int(seed, "customer-since", 0, 8 * 365, "customer_id").cast("int"))
    return c.select(
        "customer_id", _word(seed, "first", "customer_id", 2).alias("first_name"),
        _word(seed, "last", "customer_id", 3).alias("last_name"),
        F.element_at(F.array(F.lit("Female"), F.lit("Male"), F.lit("Other")),
                     (F.pmod(draw_hash(seed, "customer-gender", "customer_id"), F.lit(3)) + 1)
                     .cast("int")).alias("gender"),
        draw_int(seed, "customer-age", 18, 70, "customer_id").cast("int").alias("age"),
        "city", "state", "country",
        F.lpad(draw_int(seed, "customer-pin", 0, 999_999, "customer_id").cast("string"), 6, "0")
        .alias("pincode"),
        since.alias("member_since"), member.alias("membership"))


def gen_sellers(spark: SparkSession, locations: DataFrame, n: int, seed: int,
                as_of: str) -> DataFrame:
    """n sellers: two-part names, rating 3.5-5.0, 80% verified."""
    s = spark.range(1, n + 1).withColumnRenamed("id", "seller_id")
    loc = locations.select("city", "state", "country").where("city is not null").distinct()
    s = pick_uniform(s, loc, "city", seed, "seller-location", ["seller_id"],
                     ["city", "state", "country"])
    shop = F.element_at(F.array(*[F.lit(w) for w in SHOP_WORDS]),
                        (F.pmod(draw_hash(seed, "seller-shop", "seller_id"),
                                F.lit(len(SHOP_WORDS))) + 1).cast("int"))
    return s.select(
        "seller_id", F.concat_ws(" ", _word(seed, "seller-name", "seller_id", 2), shop).alias("seller_name"),
        "city", "state", "country",
        (draw_int(seed, "seller-rating", 35, 50, "seller_id") / 10).cast("decimal(3,1)").alias("seller_rating"),
        (draw_unit(seed, "seller-verified", "seller_id") < 0.8).alias("verified"),
        F.date_sub(F.lit(as_of).cast("date"),
                   draw_int(seed, "seller-since", 0, 8 * 365, "seller_id").cast("int")).alias("seller_since"))

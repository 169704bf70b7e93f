"""Reports over orders: repeated rows, retention, baskets, recommendations and
stock depletion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import pct2
from ..session import written


def repeated_rows(df: DataFrame) -> DataFrame:
    """Each row that occurs at least twice, once, with its number of ``copies``.

    Rows are equal when all columns are; null equals null.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def customer_retention(order_history: DataFrame) -> DataFrame:
    """Share of each month's new customers who order again in later months.

    Orders are first reduced to one row per customer and month, so the window
    that finds a customer's first month never sees more rows than months.
    """
    months = (order_history.where("customer_id is not null and order_date is not null")
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    active = (months.withColumn("cohort_month", first)
              .groupBy("cohort_month", later.cast("int").alias("months_since_first"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # Everybody is active in month 0, so its count is the size of the cohort.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_customers", size)
            .select("cohort_month", "months_since_first", "cohort_customers", "active_customers",
                    pct2(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct")))


def order_baskets(order_items: DataFrame, seller_products: DataFrame) -> DataFrame:
    """The distinct products of each order."""
    listing = seller_products.where("product_id is not null").select("seller_product_id", "product_id")
    return written(order_items.where("order_id is not null").join(listing, "seller_product_id")
                   .select("order_id", "product_id").distinct(), "baskets")


def shared_orders(baskets: DataFrame) -> DataFrame:
    """Pairs of products with the number of orders that hold both.

    The pairs come from joining the baskets with themselves on the order, so
    an unusually large order can be split over tasks.
    """
    return (baskets.withColumnRenamed("product_id", "product_a")
            .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
            .where("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))


def bought_together(order_items: DataFrame, seller_products: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance.

    A product counts once per order.
    """
    baskets = order_baskets(order_items, seller_products)
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    all_orders = baskets.select(F.count_distinct("order_id")).scalar()
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (shared_orders(baskets).join(orders.toDF("product_a", "orders_a"), "product_a")
            .join(orders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * all_orders / chance).alias("lift")))


# So many neighbours of each product are looked at first, and so many times
# more for the customers whose best products these leave open.
FIRST_DEPTH = 64
DEEPER = 8
# Purchases whose neighbours one task adds up at the first depth.
PURCHASES_PER_TASK = 10_000


def nearest_candidates(bought: DataFrame, neighbours: DataFrame, depth: int, most: int, tasks: int) -> DataFrame:
    """Products that may be among a customer's ``most`` best, judged by the
    ``depth`` nearest neighbours of each product the customer has bought.

    What lies beyond them adds at most the count of the next neighbour to a
    score. So a product found has a least and a highest possible score, and one
    not found has a highest score. A customer is ``settled`` when no product not
    found can be among the best: then the rows are the candidates, ``exact`` if
    ``score`` is final. Otherwise the rows are the customer's purchases.
    """
    entry = F.struct("other", "n")
    lists = (neighbours.where(F.col("place") <= depth + 1).groupBy("product_id")
             .agg(F.collect_list(F.when(F.col("place") <= depth, entry)).alias("near"),
                  F.coalesce(F.max(F.when(F.col("place") > depth, F.col("n"))), F.lit(0)).alias("beyond")))
    # Each purchase also lists itself, without a count.
    itself = F.array(F.struct(F.col("product_id").alias("other"), F.lit(None).cast("long").alias("n")))
    own = F.col("n").isNull()
    # The lists travel whole and are unpacked where the customer's rows meet.
    found = (bought.join(lists, "product_id").select("customer_id", "beyond", F.concat(itself, "near").alias("near"))
             .repartition(tasks, "customer_id").select("customer_id", "beyond", F.inline("near"))
             .groupBy("customer_id", F.col("other").alias("product_id"))
             .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("score"), F.max(own).alias("own"),
                  F.coalesce(F.sum(F.when(own, F.col("beyond"))), F.lit(0)).alias("beyond"),
                  F.coalesce(F.sum(F.when(~own, F.col("beyond"))), F.lit(0)).alias("seen")))
    customer = Window.partitionBy("customer_id")
    place = F.row_number().over(customer.orderBy("own", F.desc("score"), "product_id"))
    last = F.when((F.col("place") == most) & ~F.col("own"), F.struct("score", (-F.col("product_id")).alias("id")))
    highest = F.struct((F.col("score") + F.col("open") - F.col("seen")).alias("score"),
                       (-F.col("product_id")).alias("id"))
    settled = (F.col("open") == 0) | F.coalesce(F.col("open") < F.col("last.score"), F.lit(False))
    return (found.withColumn("place", place)
            .withColumns({"open": F.sum("beyond").over(customer), "last": F.max(last).over(customer)})
            .withColumn("settled", settled)
            .where(F.when(F.col("settled"), ~F.col("own") & F.coalesce(highest >= F.col("last"), F.lit(True)))
                   .otherwise(F.col("own")))
            .select("customer_id", "product_id", "score", "settled", (F.col("open") == F.col("seen")).alias("exact")))


def recommended_products(order_history: DataFrame, order_items: DataFrame, seller_products: DataFrame,
                         most: int = 10) -> DataFrame:
    """For each customer, the ``most`` products that share the most orders with
    the products they have bought, without these themselves.

    A product's score adds up the orders it shares with each distinct product
    the customer has bought; on a tie the smaller product id comes first. Popular
    products share orders with nearly all others, so only their nearest
    neighbours are read, and more of them for customers who need it.
    """
    baskets = order_baskets(order_items, seller_products)
    customers = order_history.where("customer_id is not null").select("order_id", "customer_id").distinct()
    bought = written(baskets.join(customers, "order_id").select("customer_id", "product_id").distinct(), "purchases")
    pairs = written(shared_orders(baskets), "product-pairs")
    both_ways = pairs.toDF("product_id", "other", "n").union(pairs.select("product_b", "product_a", "orders_together"))
    nearest = Window.partitionBy("product_id").orderBy(F.desc("n"), "other")
    neighbours = written(both_ways.withColumn("place", F.row_number().over(nearest)), "neighbours")

    depth, rounds, left = FIRST_DEPTH, [], bought
    while (purchases := left.count()) or not rounds:
        tasks = 1 + purchases * depth // (PURCHASES_PER_TASK * FIRST_DEPTH)
        found = written(nearest_candidates(left, neighbours, depth, most, tasks), "candidates")
        rounds.append(found.where("settled"))
        left = found.where("not settled").select("customer_id", "product_id")
        depth *= DEEPER
    candidates = reduce(DataFrame.union, rounds)
    counted = (candidates.where("not exact").select("customer_id", F.col("product_id").alias("other"))
               .join(bought, "customer_id").join(neighbours, ["product_id", "other"])
               .groupBy("customer_id", F.col("other").alias("product_id")).agg(F.sum("n").alias("score")))
    scores = candidates.where("exact").select("customer_id", "product_id", "score").union(counted)
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id"))
    return (scores.withColumn("rank", place).where(F.col("rank") <= most)
            .select(F.col("customer_id").cast("long").alias("customer_id"), "rank",
                    F.col("product_id").cast("long").alias("product_id"), "score"))


def moment_reached(amounts: DataFrame, keys: list[str]) -> DataFrame:
    """When the running total of ``units`` reaches ``needed``, for each ``keys``.

    ``amounts`` has the keys, ``needed`` (one value per keys), ``at`` and
    ``units``. The time is narrowed down from the day to the minute to the
    exact moment: each step adds up units per span and goes on only within the
    span in which the total is reached, so no task has to sort all rows of a
    popular key. Keys that never reach it are left out.
    """
    within = amounts
    for span in (F.date_trunc("day", "at"), F.date_trunc("minute", "at"), F.col("at")):
        sums = within.groupBy(*keys, "needed", span.alias("span")).agg(F.sum("units").alias("n"))
        upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("span"))
        reached = (sums.withColumn("upto", upto).where("upto >= needed").groupBy(*keys)
                   .agg(F.min(F.struct("span", (F.col("needed") - F.col("upto") + F.col("n")).alias("needed")))
                        .alias("first"))
                   .select(*keys, "first.*"))
        within = within.drop("needed").withColumn("span", span).join(reached, [*keys, "span"]).drop("span")
    return reached.select(*keys, F.col("span").alias("reached_at"))


def stock_depletion(orders: DataFrame, warehouse_inventory: DataFrame) -> DataFrame:
    """Units ordered from each stock row, and when its quantity was used up.

    ``orders`` are events with one row per order; cancelled ones don't count.
    """
    stock_id, quantity = "warehouse_inventory_id", "stock_quantity"
    sales = written(
        orders.where("status is null or status <> 'CANCELLED'")
        .groupBy(F.col(stock_id).cast("long").alias(stock_id), F.col("timestamp").alias("at"))
        .agg(F.sum("quantity").alias("units")), "stock-sales")
    totals = sales.groupBy(stock_id).agg(F.sum("units").alias("units_ordered"))

    keys = [stock_id, quantity]
    left = (warehouse_inventory.select(*keys).dropna().distinct()
            .withColumn("needed", F.col(quantity).cast("long")))
    sold_out = moment_reached(sales.join(left, stock_id), keys).withColumnRenamed("reached_at", "sold_out_at")
    return (warehouse_inventory.join(totals, stock_id, "left").join(sold_out, keys, "left")
            .select(stock_id, "warehouse_id", "seller_product_id", quantity,
                    F.coalesce("units_ordered", F.lit(0)).cast("long").alias("units_ordered"), "sold_out_at"))

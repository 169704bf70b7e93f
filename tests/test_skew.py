"""Hot keys: the salted join returns exactly the plain left join's rows, and
spreads a key that holds a third of the rows over many tasks."""

import pytest
from pyspark.sql import functions as F

from marketflow.operators.enrich import Enricher, frequent_values, salted_left_lookup
from marketflow.operators.marts import build_mart
from marketflow.plans.pipeline import OrderPipeline
from marketflow.tables import read_dimensions

from .conftest import table_dir


def test_salted_join_equals_plain_join(spark):
    # Made-up facts: key 1 holds a third of the rows; key 7 is missing from
    # the dimension, key 3 repeats in it.
    facts = spark.range(0, 3000).select(
        F.col("id").alias("fact_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 11).alias("k"))
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(11) if k != 7] + [(3, "v3b")],
                                "k long, v string")
    plain = facts.join(dim, "k", "left").select("fact_id", "k", "v")
    salted = salted_left_lookup(facts, dim, ["k"], frequent_values(facts, ["k"], 2)["k"], salts=8)
    assert sorted(map(tuple, salted.select("fact_id", "k", "v").collect())) == \
        sorted(map(tuple, plain.collect()))
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan


def test_hot_keys_are_found_without_shuffling_values(spark, monkeypatch):
    # Made-up facts: 5 holds a tenth of the rows, all others differ; half of ``b`` is null.
    facts = spark.range(200_000).select(F.when(F.col("id") % 10 == 0, 5).otherwise(F.col("id") + 10).alias("a"),
                                        F.when(F.col("id") % 2 == 0, F.col("id") % 4).cast("int").alias("b"))
    plans, collect = [], type(facts).collect

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return collect(df)

    monkeypatch.setattr(type(facts), "collect", watched)
    found = frequent_values(facts, ["a", "b"], 3)
    assert found["a"][0] == 5 and len(found["a"]) <= 3 and sorted(found["b"]) == [0, 2]
    assert plans and not any("hashpartitioning" in plan for plan in plans)
    assert frequent_values(facts.where("a < 0"), ["a"]) == {"a": []}


def test_enrichment_without_broadcast_matches(spark):
    root = table_dir("odd")
    p = OrderPipeline(spark, root)
    small = Enricher(read_dimensions(spark, root))
    large = Enricher(read_dimensions(spark, root), budget_bytes=1)
    a = small.enrich(p.valid).collect()
    b = large.enrich(p.valid).collect()
    assert large.broadcast == {"customers": False, "listings": False, "stock": False}
    assert sorted(map(repr, a)) == sorted(map(repr, b))


@pytest.mark.parametrize("name", ["sales", "product"])
def test_mart_does_not_shuffle_for_attributes_it_leaves_out(spark, name):
    # Made-up customers: too many to broadcast with their names and places,
    # few enough for their ids alone, which marts need for the matches. Id 1 repeats.
    root = table_dir("sf0.001")
    customers = spark.range(300_000).select(
        F.greatest("id", F.lit(1)).alias("customer_id"),
        *[F.lit("x").alias(c) for c in ("first_name", "last_name", "city", "state", "membership")])
    p = OrderPipeline(spark, root, dims=read_dimensions(spark, root) | {"customers": customers})
    mart = p.mart(name)
    assert "_salt" not in mart._jdf.queryExecution().executedPlan().toString()
    whole = build_mart(p.enriched, name)
    assert "_salt" in whole._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(repr, mart.collect())) == sorted(map(repr, whole.collect()))


def test_many_stock_rows_are_broadcast(spark):
    # Made-up stock: rows whose warehouse names would make them too large to
    # broadcast. Row 1 lies twice in warehouse 1, and warehouse 0 is unknown.
    stock = spark.range(500_000).select(F.greatest("id", F.lit(1)).alias("warehouse_inventory_id"),
                                        F.when(F.col("id") < 2, 1).otherwise(F.col("id") % 2).alias("warehouse_id"))
    warehouses = spark.createDataFrame([(1, "North", "Oslo", "Viken")],
                                       "warehouse_id long, warehouse_name string, city string, state string")
    enricher = Enricher(read_dimensions(spark, table_dir("sf0.001")) | {"warehouse_inventory": stock, "warehouses": warehouses})
    event = {"order_id": "0", "customer_id": "-1", "seller_product_id": "-1", "quantity": "1", "selling_price": "1D",
             "amount": "1D", "status": "'PLACED'", "payment_status": "'PAID'", "timestamp": "timestamp'2025-01-01'"}
    events = spark.createDataFrame([(1,), (2,), (3,), (None,)], "warehouse_inventory_id int") \
        .withColumns({name: F.expr(value) for name, value in event.items()})
    found = enricher.enrich(events).select("warehouse_inventory_id", "warehouse_name").collect()
    assert enricher.broadcast["stock"]
    assert sorted(map(tuple, found), key=repr) == [(1, "North"), (1, "North"), (2, None), (3, "North"), (None, None)]

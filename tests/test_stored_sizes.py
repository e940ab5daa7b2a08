"""Stored tables and shuffles take no more room than their contents need."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from tessera.plans.shop import ORDERS_SCHEMA, PRODUCTS_SCHEMA, USERS_SCHEMA, incremental_result, shop_daily_category_sales
from tessera.sources.lake import write_partitioned


def test_lines_are_not_shuffled_to_learn_their_load(spark):
    """Loads are few; lines carry three hashes each. Also holds where no table is taken to be small."""
    lines = spark.createDataFrame([(1, 5), (2, 4), (2, 6), (3, 6), (3, 7)], "run int, created_at int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = incremental_result(lines)
        plan = stored._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(map(tuple, stored.collect())) == [(1, 5), (2, 6), (3, 7)]


def test_only_large_partitions_are_divided_among_files(spark, scratch):
    """However far apart the ids lie, a partition of few rows is one file."""
    rows = spark.range(40).select((F.col("id") * 10**12).alias("id"), F.when(F.col("id") < 30, "large").when(F.col("id") < 35, "small").alias("kind"))
    write_partitioned(rows, f"{scratch}/table", {"part": F.col("kind")}, rows_per_writer=10)
    files = {part: len(glob.glob(f"{scratch}/table/part={part}/*.parquet")) for part in ("large", "small", "__HIVE_DEFAULT_PARTITION__")}
    assert files["small"] == files["__HIVE_DEFAULT_PARTITION__"] == 1 and 1 < files["large"] <= 3
    assert sorted(spark.read.parquet(f"{scratch}/table").select("id").collect()) == sorted(rows.select("id").collect())


def test_category_sales_group_lines_in_tasks_dealt_out_by_order(spark, scratch):
    """Lines are not grouped in the tasks that take the baskets apart; an order counts once in a category."""
    at = dt.datetime(2025, 3, 1, 12)
    start = dt.datetime(2024, 1, 1)
    basket = '[{"product_id": 1, "quantity": 2}, {"product_id": 2, "quantity": 1}, {"product_id": 3, "quantity": 5}]'    # made up
    spark.createDataFrame([(i, 1, basket, at) for i in range(10)], ORDERS_SCHEMA).write.parquet(f"{scratch}/shop_orders.parquet")
    products = [(i, f"p{i}", None, 1.5, "toys" if i < 3 else "books", "", start) for i in (1, 2, 3)]
    spark.createDataFrame(products, PRODUCTS_SCHEMA).write.parquet(f"{scratch}/shop_products.parquet")
    spark.createDataFrame([(1, "a", "b", None, None, None, None, start)], USERS_SCHEMA).write.parquet(f"{scratch}/shop_users.parquet")
    sales = shop_daily_category_sales(spark, scratch)
    plan = sales._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan.split("Generate")[0]
    assert sorted((r.category, r.orders, r.quantity, float(r.revenue)) for r in sales.collect()) == [("books", 10, 50, 75.0), ("toys", 10, 30, 45.0)]

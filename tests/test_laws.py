"""Laws the jobs promise, checked on the real tables: validity intervals tile the timeline, a
snapshot keeps one open row per key, repeated loads add nothing, staged loads equal a full load,
and split reads equal one read."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.plans import  listing_edits, orders, rental, shop
from tessera.session import fresh_path

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,key", [(shop.shop_dim_products, "product_id"), (shop.shop_dim_users, "user_id")])
def test_validity_intervals_tile_the_timeline(spark, data_dir, folder, job, key):
    dim = job(spark, os.path.join(data_dir, folder))
    w = Window.partitionBy(key).orderBy("valid_from", "valid_to")
    checked = dim.withColumn("_next_from", F.lead("valid_from").over(w))
    gaps = checked.filter(F.col("_next_from").isNotNull() & (F.col("_next_from") != F.col("valid_to")))
    assert gaps.count() == 0
    last = checked.filter(F.col("_next_from").isNull() & (F.col("valid_to") != F.lit("2199-12-31 00:00:00").cast("timestamp_ntz")))
    assert last.count() == 0
    assert dim.filter(F.col("valid_from") > F.col("valid_to")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_keeps_one_open_row_per_listing(spark, data_dir, folder):
    history = rental.listing_snapshot_history(spark, os.path.join(data_dir, folder))
    opened = history.filter(F.col("valid_to").isNull()).groupBy("listing_id").count()
    assert opened.filter(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_third_review_run_appends_nothing(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    source = rental.review_source(rental.read_reviews(spark, base))
    target = fresh_path(spark, "reviews_law")
    rental.load_review_run(source, target, 1, since="2025-01-01 00:00:00")
    rental.load_review_run(source, target, 2)
    before = spark.read.parquet(target).count()
    assert rental.load_review_run(source, target, 3) == 0
    assert spark.read.parquet(target).count() == before


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_incremental_run_equals_first_quarter_fact(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    runs = shop.shop_fact_incremental_runs(spark, base)
    run1 = runs.filter(F.col("run") == 1).drop("run")
    ids = shop.read_orders(spark, base).select("order_id").orderBy("order_id").collect()
    cutoff = ids[-(-len(ids) // 4) - 1]["order_id"]
    fact = shop.order_fact_flat(shop.read_orders(spark, base).filter(F.col("order_id") <= cutoff),
                                shop.read_products(spark, base), shop.read_users(spark, base))
    assert sorted(run1.collect()) == sorted(fact.collect())
    # A product listed twice gives two equal lines, so "appended once" means no line in two runs.
    per_line = runs.groupBy(*shop.FLAT_FACT_COLUMNS).agg(F.count_distinct("run").alias("runs"))
    assert per_line.filter(F.col("runs") > 1).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_bump_appends_exactly_the_new_versions(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    log = fresh_path(spark, "product_log_law")
    shop.read_products(spark, base).write.parquet(log)
    before = spark.read.parquet(log).count()
    first = shop.shop_product_price_bump(spark, base, log_path=log).collect()
    assert spark.read.parquet(log).count() == before + len(first)
    assert all(r.product_id % 2 == 0 for r in first)
    second = {r.product_id: r.price for r in shop.shop_product_price_bump(spark, base, log_path=log).collect()}
    for r in first:
        if r.price is not None:
            assert abs(second[r.product_id] - (r.price + 10)) < 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_is_exact_and_repeatable(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    population = shop.read_users(spark, base).select("user_id").distinct().count()
    a = sorted(r.user_id for r in orders.shop_user_sample(spark, base).collect())
    b = sorted(r.user_id for r in orders.shop_user_sample(spark, base).collect())
    assert a == b and len(a) == len(set(a)) == min(1000, population)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_history_totals_follow_the_log(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    hist = listing_edits.listing_load_history(spark, base).orderBy("load_id").collect()
    newest = rental.newest_extract(spark, base).count()
    assert hist[-1].total_rows == newest
    assert hist[0].parent_load_id is None and hist[0].operation == "append"

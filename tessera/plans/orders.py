"""Jobs over the shop orders and users: rankings, sampling, set operations, numbering, skew-safe totals,
key-range expansion and a SQL-callable Python rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.aggregations import partition_profile as profile_partitions
from tessera.operators.aggregations import salted_aggregate, with_rank
from tessera.operators.joins import interval_join
from tessera.operators.relational import sample_rows
from tessera.operators.udfs import case_by_length, register_sql_function
from tessera.operators.windows import dense_row_ids
from tessera.plans.shop import _LINES_CTE, basket_elements, current_products, read_orders, read_products, read_users
from tessera.session import read_table


def top_users_by_orders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most distinct orders (unknown users count), ties by user id."""
    orders = read_orders(spark, base_dir)
    counts = orders.groupBy("user_id").agg(F.count_distinct("order_id").alias("orders"))
    top = counts.orderBy(F.col("orders").desc(), F.col("user_id").asc()).limit(k)
    return with_rank(top, [F.col("orders").desc(), F.col("user_id").asc()])


def sample_keys(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exact-size uniform sample of distinct keys without replacement, repeatable for a seed.

    Every key gets a pseudo-random rank from a seeded hash; the ``n`` smallest are kept.
    """
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    return sample_rows(keys, key, n=n, seed=seed)


def shop_user_sample(spark: SparkSession, base_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exact-size random sample of distinct user ids."""
    return sample_keys(read_users(spark, base_dir), "user_id", n, seed)


def repeat_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who ordered in both 2024 and 2025 (set intersection of the two years' buyers)."""
    orders = read_orders(spark, base_dir)
    year = F.year("created_at")
    buyers_2024 = orders.filter(year == 2024).select("user_id")
    buyers_2025 = orders.filter(year == 2025).select("user_id")
    return buyers_2024.intersect(buyers_2025)


def shop_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month in which users first ordered: how many of them order in that month and in each later one.

    Distinct months per user are found first, so heavy buyers and repeated rows shrink before the shuffle.
    """
    active = (read_table(spark, base_dir, "shop_orders").select("user_id", F.trunc("created_at", "month").alias("month"))
                   .filter("user_id is not null and month is not null").distinct())
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    users = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("users"))
    # Every user orders in the first month, so its count is the cohort's size. One row per pair of months is left here.
    size = F.first("users").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return (users.withColumn("cohort_users", size).withColumn("retention", F.col("users") / F.col("cohort_users"))
                 .select("cohort_month", "months_since", "cohort_users", "users", "retention"))


COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', created_at) AS month FROM shop_orders),
cohort AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohort GROUP BY 1)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, cohort_users,
       count(*) AS users, count(*) / cohort_users AS retention
FROM active JOIN cohort USING (user_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_users
"""


def orders_dense_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free numbering of the distinct orders by ``created_at``, then ``order_id``."""
    orders = read_orders(spark, base_dir).select("order_id", "created_at")
    return dense_row_ids(orders, [F.col("created_at").asc(), F.col("order_id").asc()], id_col="row_id")


def shop_user_quantity_totals(spark: SparkSession, base_dir: str, salts: int = 16) -> DataFrame:
    """Orders, lines and quantity per user, with the heavy buyer's rows spread over salted sub-keys.

    The salt hashes the order id, so an order never spans two sub-keys and distinct order counts
    add up exactly; the result equals a plain grouping by user.
    """
    elements, _ = basket_elements(read_orders(spark, base_dir))
    lines = elements.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    return salted_aggregate(
        lines, ["user_id"], salt_from="order_id", salts=salts,
        partial={"orders": F.count_distinct("order_id"), "lines": F.count(F.lit(1)), "quantity": F.sum("quantity")},
        merge={"orders": F.sum("orders").cast("bigint"), "lines": F.sum("lines").cast("bigint"),
               "quantity": F.sum("quantity").cast("bigint")})


def product_name_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies a Python text rule registered as a SQL function to the current product names."""
    register_sql_function(spark, "name_case", case_by_length)
    current_products(read_products(spark, base_dir)).createOrReplaceTempView("current_products")
    return spark.sql("SELECT product_id, name, name_case(name) AS name_cased FROM current_products")


def partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and basket sizes per partition in which Spark reads the stored orders, to expose uneven and empty ones."""
    orders = read_table(spark, base_dir, "shop_orders").select(F.json_array_length("items").alias("basket_size"))
    return profile_partitions(orders, "basket_size")


def key_range_requests(spark: SparkSession, lo: int, hi: int, ranges: int) -> DataFrame:
    """``ranges`` adjoining requests ``[lo, hi]`` that share the keys from ``lo`` to ``hi`` evenly."""
    width = -(-(hi - lo + 1) // ranges)
    rows = [(i, lo + (i - 1) * width, hi if i == ranges else lo + i * width - 1) for i in range(1, ranges + 1)]
    return spark.createDataFrame(rows, "range_no int, lo bigint, hi bigint")


def expand_requests(requests: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Table function: each request ``[lo, hi]`` yields the source rows it covers; requests may overlap or leave gaps."""
    return interval_join(source, key, requests, "lo", "hi")


def order_key_range_expansion(spark: SparkSession, base_dir: str, ranges: int = 9) -> DataFrame:
    """Expands nine key-range requests over the order ids into the orders they cover."""
    orders = read_orders(spark, base_dir)
    lo, hi = orders.agg(F.min("order_id"), F.max("order_id")).first()
    requests = key_range_requests(spark, lo or 0, hi or 0, ranges)
    return expand_requests(requests, orders, "order_id").select("range_no", "order_id", "user_id", "created_at")


TOP_USERS_SQL = """
SELECT user_id, count(DISTINCT order_id) AS orders,
       CAST(row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, user_id) AS INTEGER) AS rank
FROM shop_orders GROUP BY user_id ORDER BY orders DESC, user_id LIMIT 10
"""

REPEAT_BUYERS_SQL = """
SELECT user_id FROM shop_orders WHERE year(created_at) = 2024
INTERSECT SELECT user_id FROM shop_orders WHERE year(created_at) = 2025
"""

DENSE_ROW_IDS_SQL = """
SELECT order_id, created_at, row_number() OVER (ORDER BY created_at, order_id) AS row_id
FROM (SELECT DISTINCT order_id, created_at FROM shop_orders)
"""

KEY_RANGE_EXPANSION_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders),
b AS (SELECT min(order_id) AS lo, max(order_id) AS hi, CAST(ceil((max(order_id) - min(order_id) + 1) / 9.0) AS BIGINT) AS w FROM o)
SELECT CAST(least(9, (o.order_id - b.lo) // b.w + 1) AS INTEGER) AS range_no, o.order_id, o.user_id, o.created_at
FROM o, b
"""

PRODUCT_NAME_CASE_SQL = """
WITH p0 AS (SELECT DISTINCT * FROM shop_products),
cur AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, price DESC NULLS LAST,
               description DESC NULLS LAST, name DESC NULLS LAST, image DESC NULLS LAST, category DESC NULLS LAST) AS rn
        FROM p0)
SELECT product_id, name, CASE WHEN length(name) > 10 THEN upper(name) ELSE lower(name) END AS name_cased
FROM cur WHERE rn = 1
"""

USER_QUANTITY_TOTALS_SQL = f"""
WITH {_LINES_CTE}
SELECT user_id, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(quantity) AS quantity
FROM basket WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY user_id
"""

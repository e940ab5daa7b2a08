"""Shop star schema: type-2 product and user dimensions, basket lines, point-in-time order facts.

Inputs are three change logs: ``shop_products`` and ``shop_users`` (one row per version) and
``shop_orders`` (an order with a JSON basket ``items``). The flat fact answers "what was ordered,
under the product and customer details in force at the time?".

Scale notes: the product dimension is a fixed-size catalogue and is broadcast behind a row-count
check; the user dimension grows with the data and is joined by a shuffle on ``user_id``, where
adaptive execution splits the partition of the heavy buyer. Baskets are parsed in the JVM with
``try_parse_json`` (no Python), and every stored output is written and read back so later steps
do not recompute the plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import surrogate_key
from tessera.functions.text import variant_integer
from tessera.functions.time import ntz
from tessera.operators.joins import point_in_time_join
from tessera.operators.warehouse import (
    append_new_versions,
    incremental_append,
    latest_version,
    scd2_dimension,
)
from tessera.operators.relational import drop_copies
from tessera.operators.quality import RowCheck, check_relationship, check_unique, quality_report
from tessera.operators.windows import dense_row_ids
from tessera.session import fresh_path
from tessera.sources.tables import append_newer, append_table, create_database, replace_table

ORDERS_SCHEMA = "order_id bigint, user_id bigint, items string, created_at timestamp_ntz"
PRODUCTS_SCHEMA = ("product_id bigint, name string, description string, price double, category string, "
                   "image string, created_at timestamp_ntz")
USERS_SCHEMA = ("user_id bigint, first_name string, last_name string, email string, residence string, "
                "lat decimal(10,8), lon decimal(10,8), created_at timestamp_ntz")

# Order of versions that share a created_at (ascending, null first); the last one wins.
PRODUCT_TIEBREAK = ["price", "description", "name", "image"]
USER_TIEBREAK = ["email", "residence", "lat", "lon"]


# ----------------------------------------------------------------------------- inputs

def read_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with a declared schema; rows repeating an ``order_id`` are copies of each other and count once."""
    return drop_copies(spark.read.schema(ORDERS_SCHEMA).parquet(f"{base_dir}/shop_orders.parquet"))


def read_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id of every order, once; reads no other column."""
    return spark.read.schema(ORDERS_SCHEMA).parquet(f"{base_dir}/shop_orders.parquet").select("order_id").distinct()


def read_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product change log with a declared schema."""
    return spark.read.schema(PRODUCTS_SCHEMA).parquet(f"{base_dir}/shop_products.parquet")


def read_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user change log with a declared schema."""
    return spark.read.schema(USERS_SCHEMA).parquet(f"{base_dir}/shop_users.parquet")


# ----------------------------------------------------------------------------- models

def dim_products(products: DataFrame) -> DataFrame:
    """Every product version with ``[valid_from, valid_to)`` and an attribute key.

    ``product_key`` is equal exactly when name, description, price, category and image are equal,
    so a product returning to earlier attributes reuses the earlier key.
    """
    dim = scd2_dimension(products, ["product_id"], "created_at", PRODUCT_TIEBREAK)
    return dim.select(surrogate_key("name", "description", "price", "category", "image").alias("product_key"),
                      "product_id", "name", "description", "price", "category", "image", "created_at",
                      "valid_from", "valid_to")


def dim_users(users: DataFrame) -> DataFrame:
    """Every user version with ``[valid_from, valid_to)`` and an attribute key (A, B, A reuses A's key)."""
    dim = scd2_dimension(users, ["user_id"], "created_at", USER_TIEBREAK)
    return dim.select(surrogate_key("first_name", "last_name", "email", "residence", "lat", "lon").alias("user_key"),
                      "user_id", "first_name", "last_name", "email", "residence",
                      F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
                      "created_at", "valid_from", "valid_to")


def current_products(products: DataFrame) -> DataFrame:
    """The latest version of every product (the last version of ``dim_products``)."""
    return latest_version(products, ["product_id"], "created_at", PRODUCT_TIEBREAK)


def current_users(users: DataFrame) -> DataFrame:
    """The latest version of every user (the last version of ``dim_users``)."""
    return latest_version(users, ["user_id"], "created_at", USER_TIEBREAK)


def basket_elements(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Explodes the JSON basket of each order into one row per array element.

    Returns ``(elements, quarantine)``. An element's ``product_id`` and ``quantity`` are null when
    missing or not JSON integers (a quoted number is text). Null items and empty arrays give no
    rows; items that are not a valid JSON array go to the quarantine with their raw text.
    """
    parsed = orders.withColumn("_v", F.try_parse_json("items"))
    is_array = F.coalesce(F.schema_of_variant("_v").startswith("ARRAY"), F.lit(False))
    quarantine = parsed.filter(F.col("items").isNotNull() & ~is_array).select("order_id", F.col("items").alias("raw_items"))
    elements = (parsed.filter(is_array)
                .select("order_id", "user_id", "created_at",
                        F.posexplode(F.try_variant_get("_v", "$", "array<variant>")).alias("_pos", "_e"))
                .select("order_id", "user_id", "created_at", (F.col("_pos") + 1).cast("int").alias("position"),
                        variant_integer(F.col("_e"), "$.product_id").alias("product_id"),
                        variant_integer(F.col("_e"), "$.quantity").try_cast("int").alias("quantity")))
    return elements, quarantine


def order_lines(orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Basket lines joined to the product and user versions valid at the order time.

    Lines need an integer product and quantity; lines without a matching product or user version
    (unknown ids, orders older than the first version) drop out of the inner joins.
    """
    elements, _ = basket_elements(orders)
    lines = elements.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    prod = dim_products(products).select(
        F.col("product_id").alias("_p_id"), "product_key", F.col("name").alias("product_name"),
        F.col("price").alias("product_price"), F.col("category").alias("product_category"),
        F.col("valid_from").alias("_p_from"), F.col("valid_to").alias("_p_to"))
    usr = dim_users(users).select(
        F.col("user_id").alias("_u_id"), "user_key", "first_name", "last_name", "email", "residence",
        "latitude", "longitude", F.col("valid_from").alias("_u_from"), F.col("valid_to").alias("_u_to"))
    with_product = point_in_time_join(lines, prod, [("product_id", "_p_id")], "created_at",
                                      valid_from="_p_from", valid_to="_p_to")
    with_user = point_in_time_join(with_product, usr, [("user_id", "_u_id")], "created_at",
                                   valid_from="_u_from", valid_to="_u_to")
    return with_user.withColumn("order_key", surrogate_key("order_id", "product_id", "user_id"))


FLAT_FACT_COLUMNS = ["order_key", "product_key", "user_key", "order_id", "user_id", "product_id", "quantity",
                     "created_at"]


def order_fact_flat(orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """One row per basket line with the keys of the matched product and user versions."""
    return order_lines(orders, products, users).select(*FLAT_FACT_COLUMNS)


def order_fact_nested(orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """One row per order: the buyer version as a struct and the lines as a sorted array of structs.

    Collecting per order is bounded by the basket size (at most ten products).
    """
    lines = order_lines(orders, products, users)
    line = F.struct(F.col("product_id"), F.col("quantity"), F.col("product_key"), F.col("product_name"),
                    F.col("product_price"), F.col("product_category"))
    user = F.struct("user_key", "first_name", "last_name", "email", "residence", "latitude", "longitude")
    grouped = lines.groupBy("order_id", "user_id", "created_at").agg(
        F.first(user).alias("user"), F.sort_array(F.collect_list(line)).alias("_lines"))
    products_col = F.transform("_lines", lambda x: F.struct(
        x["product_key"].alias("product_key"), x["product_id"].alias("product_id"),
        x["product_name"].alias("name"), x["product_price"].alias("price"),
        x["product_category"].alias("category"), x["quantity"].alias("quantity")))
    return grouped.select("order_id", "user_id", "user", products_col.alias("products"), "created_at",
                          F.to_date("created_at").alias("order_date"))


# ----------------------------------------------------------------------------- jobs

def shop_dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 product dimension; each run replaces the table ``dim_products``."""
    dim = dim_products(read_products(spark, base_dir))
    return replace_table(dim, "dim_products")


def shop_dim_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 user dimension; each run replaces the table ``dim_users``."""
    dim = dim_users(read_users(spark, base_dir))
    return replace_table(dim, "dim_users")


def shop_order_lines_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat point-in-time order fact; each run replaces the table ``fct_orders``."""
    fact = order_fact_flat(read_orders(spark, base_dir), read_products(spark, base_dir), read_users(spark, base_dir))
    return replace_table(fact, "fct_orders")


def shop_order_nested_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested order fact; each run replaces the table ``fct_orders_nested``, partitioned by order date."""
    fact = order_fact_nested(read_orders(spark, base_dir), read_products(spark, base_dir), read_users(spark, base_dir))
    return replace_table(fact, "fct_orders_nested", partition_by=["order_date"])


def shop_current_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every product."""
    return current_products(read_products(spark, base_dir))


def shop_basket_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed basket lines; orders whose items cannot be parsed are stored in a quarantine table."""
    elements, quarantine = basket_elements(read_orders(spark, base_dir))
    quarantine.write.mode("overwrite").parquet(fresh_path(spark, "basket_quarantine"))
    return elements


def shop_order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basket lines with the buyer's and the product's current details (inner joins)."""
    elements, _ = basket_elements(read_orders(spark, base_dir))
    lines = elements.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    users = current_users(read_users(spark, base_dir)).select(
        F.col("user_id").alias("_u_id"), "first_name", "last_name")
    products = current_products(read_products(spark, base_dir)).select(
        F.col("product_id").alias("_p_id"), F.col("name").alias("product_name"), "price")
    out = (lines.join(products, lines["product_id"] == products["_p_id"])
                .join(users, lines["user_id"] == users["_u_id"]))
    return out.select("order_id", "position", "user_id", "first_name", "last_name", "product_id", "product_name",
                      "price", "quantity", "created_at")


def lines_by_run(spark: SparkSession, base_dir: str, runs: int) -> DataFrame:
    """The flat fact's lines with the number of the run that first sees their order, stored.

    Orders arrive by ``order_id``; run k of ``runs`` sees the first ceil(k * N / runs) distinct ones.
    """
    ids = read_order_ids(spark, base_dir)
    run = F.floor((F.col("_seq") - 1) * runs / ids.count()).cast("int") + 1
    # A run's orders lie between two ids, so the run follows from the id, and no line is moved to learn it.
    last_ids = (dense_row_ids(ids, [F.col("order_id").asc()], id_col="_seq").groupBy(run.alias("run"))
                .agg(F.max("order_id").alias("last")).orderBy("run").collect())
    seen_by = F.when(F.lit(False), F.lit(None).cast("int"))
    for r in last_ids:
        seen_by = seen_by.when(F.col("order_id") <= r.last, F.lit(r.run))
    facts = order_fact_flat(read_orders(spark, base_dir), read_products(spark, base_dir), read_users(spark, base_dir))
    lines = facts.withColumn("run", seen_by)
    path = fresh_path(spark, "fct_orders_by_run")
    # Keys are random hex digits, which an entropy coder stores in half the room.
    lines.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def shop_fact_incremental_runs(spark: SparkSession, base_dir: str, runs: int = 4) -> DataFrame:
    """Replays ``runs`` incremental loads of the flat fact with a strict ``created_at`` high-water mark.

    Run k sees the first ceil(k * N / runs) distinct orders in ``order_id`` order. Late orders,
    whose time is not above the mark when they first appear, are never loaded.
    """
    staged = lines_by_run(spark, base_dir, runs)
    target = fresh_path(spark, "fct_orders_incremental")
    for k in range(1, runs + 1):
        visible = staged.filter(F.col("run") <= k).select(*FLAT_FACT_COLUMNS)
        incremental_append(visible, target, "created_at", strict=True, extra={"run": F.lit(k).cast("int")})
    return spark.read.parquet(target).select(*FLAT_FACT_COLUMNS, "run")


def shop_product_price_bump(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Appends a copy of the latest version of every even product, 10 dearer, dated 2026-01-01.

    The product log is first copied to a stored table (the input stays untouched) unless
    ``log_path`` names an existing log. The new versions are written before they are appended, so
    the result does not change when the log grows.
    """
    if log_path is None:
        log_path = fresh_path(spark, "product_log")
        read_products(spark, base_dir).write.parquet(log_path)
    log = spark.read.schema(PRODUCTS_SCHEMA).parquet(log_path)
    bumped = append_new_versions(log, ["product_id"], "created_at", PRODUCT_TIEBREAK,
                                 where=(F.col("product_id") % 2 == 0),
                                 changes={"price": F.col("price") + 10, "created_at": ntz("2026-01-01 00:00:00")})
    staged = fresh_path(spark, "product_bump")
    bumped.write.parquet(staged)
    new_rows = spark.read.schema(PRODUCTS_SCHEMA).parquet(staged)
    new_rows.write.mode("append").parquet(log_path)
    return new_rows


def shop_daily_category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales per product category from the point-in-time fact and the matched product versions."""
    lines = order_lines(read_orders(spark, base_dir), read_products(spark, base_dir), read_users(spark, base_dir))
    cents = F.when(F.col("product_price").isNotNull(),
                   F.col("quantity").cast("decimal(10,0)") * F.col("product_price").cast("decimal(18,2)"))
    # Nearly every line is a group of its own until orders are counted. Dealt out by order first, lines are grouped in many
    # small tasks, not in those that take the baskets apart, and the lines of a heavy buyer are spread too.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    lines = lines.repartition(tasks, "order_id")
    return (lines.groupBy(F.to_date("created_at").alias("day"), F.col("product_category").alias("category"))
                 .agg(F.count_distinct("order_id").alias("orders"),
                      F.sum("quantity").cast("bigint").alias("quantity"),
                      F.coalesce(F.sum(cents), F.lit(0)).cast("decimal(18,2)").alias("revenue")))


def data_tests(products: DataFrame, users: DataFrame, facts: DataFrame) -> DataFrame:
    """Failures per declared test of the three published tables; test names begin with the table's name."""
    return quality_report(
        [(products, [RowCheck("dim_products_product_key_not_null", F.col("product_key").isNull())]),
         (users, [RowCheck("dim_users_user_key_not_null", F.col("user_key").isNull())]),
         (facts, [RowCheck(f"fct_orders_{key}_not_null", F.col(key).isNull()) for key in ("order_key", "product_key", "user_key")])],
        [("dim_products_product_key_unique", check_unique(products, ["product_key"])),
         ("dim_users_user_key_unique", check_unique(users, ["user_key"])),
         ("fct_orders_order_key_unique", check_unique(facts, ["order_key"])),
         ("fct_orders_product_key_relationship", check_relationship(facts, "product_key", products, "product_key")),
         ("fct_orders_user_key_relationship", check_relationship(facts, "user_key", users, "user_key"))])


def shop_data_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the dimensions and the flat fact and reports the failures of each declared test."""
    return data_tests(shop_dim_products(spark, base_dir), shop_dim_users(spark, base_dir), shop_order_lines_fact(spark, base_dir))


WAREHOUSE_TABLES = ["dim_products", "dim_users", "fct_orders"]


def load_warehouse(orders: DataFrame, products: DataFrame, users: DataFrame, database: str) -> DataFrame:
    """One run of the shop warehouse in ``database``: ``(table_name, rows, failed_tests)`` of its three tables.

    Both dimensions are replaced, and the fact takes the lines later than its latest one. Failing tests are reported and
    stop nothing. A run over data that was loaded before leaves all rows as they are.
    """
    spark = orders.sparkSession
    create_database(spark, database)
    replace_table(dim_products(products), f"{database}.dim_products")
    replace_table(dim_users(users), f"{database}.dim_users")
    append_newer(order_fact_flat(orders, products, users), f"{database}.fct_orders", "created_at")
    tables = {name: spark.table(f"{database}.{name}") for name in WAREHOUSE_TABLES}
    sizes = None
    for name, table in tables.items():
        size = table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        sizes = size if sizes is None else sizes.union(size)
    tests = data_tests(*tables.values()).filter("status = 'fail'")
    failed = tests.join(sizes.select("table_name"), F.col("test_name").startswith(F.concat("table_name", F.lit("_"))))
    per_table = failed.groupBy("table_name").agg(F.count(F.lit(1)).cast("int").alias("failed_tests"))
    return sizes.join(per_table, "table_name", "left").select("table_name", "rows", F.coalesce("failed_tests", F.lit(0)).alias("failed_tests"))


def shop_warehouse_run(spark: SparkSession, base_dir: str, database: str | None = None, until: str = "2025-07-01 00:00:00") -> DataFrame:
    """Runs the shop warehouse twice as its data grows: first on rows created before ``until``, then on all rows.

    One row per run and table. ``database`` names the warehouse to load; by default a new one is made, so that the first
    run is a first load.
    """
    database = database or f"shop_{uuid.uuid4().hex[:12]}"
    inputs = [read_orders(spark, base_dir), read_products(spark, base_dir), read_users(spark, base_dir)]
    report = fresh_path(spark, "shop_warehouse_report")
    for run, seen in ((1, F.col("created_at") < ntz(until)), (2, F.lit(True))):
        result = load_warehouse(*[df.filter(seen) for df in inputs], database)
        result.select(F.lit(run).alias("run"), "*").write.mode("append").parquet(report)
    return spark.read.parquet(report)


def missing_orders(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """The lines of ``facts`` whose order has no line in ``stored``, each as often as it occurs."""
    return facts.join(stored.select("order_id").distinct(), "order_id", "left_anti").select(*facts.columns)


def incremental_result(lines: DataFrame) -> DataFrame:
    """What incremental loads of ``lines`` leave in the fact, without replaying them one by one.

    ``run`` numbers the load that saw a line first. A line is stored unless an earlier load saw one created at the same
    time or later, so the latest time of each load, one row per load, decides.
    """
    latest = lines.groupBy("run").agg(F.max("created_at").alias("_latest"))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select("run", F.max("_latest").over(earlier).alias("_mark"))
    # One row per load, so the lines stay where they are.
    return lines.join(F.broadcast(marks), "run").filter(F.col("_mark").isNull() | (F.col("created_at") > F.col("_mark"))).drop("_mark")


def shop_fact_late_backfill(spark: SparkSession, base_dir: str, runs: int = 100) -> DataFrame:
    """Repairs the fact that ``runs`` incremental loads left incomplete, and returns the lines it appended.

    Late orders, created no later than lines already stored, were never loaded. All lines of the missing orders are
    appended; stored lines stay as they are, and a second repair finds nothing to append.
    """
    lines = lines_by_run(spark, base_dir, runs)
    name = f"fct_orders_{uuid.uuid4().hex[:12]}"
    append_table(incremental_result(lines).select(*FLAT_FACT_COLUMNS), name)
    return repair_fact(lines.select(*FLAT_FACT_COLUMNS), name)


def repair_fact(facts: DataFrame, name: str) -> DataFrame:
    """Appends to the stored fact ``name`` the lines of all its missing orders; returns these lines."""
    spark = facts.sparkSession
    # Written first, so that what is returned does not change when the fact grows.
    path = fresh_path(spark, "fct_orders_repair")
    missing_orders(facts, spark.table(name)).write.parquet(path)
    repair = spark.read.schema(facts.schema).parquet(path)
    append_table(repair, name)
    return repair


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

_PRODUCT_DIM_CTE = """
p0 AS (SELECT DISTINCT * FROM shop_products),
dim_p AS (
  SELECT md5(concat_ws('||', coalesce(length(name) || ':' || name, 'n'), coalesce(length(description) || ':' || description, 'n'),
             coalesce(length(CAST(price AS VARCHAR)) || ':' || CAST(price AS VARCHAR), 'n'), coalesce(length(category) || ':' || category, 'n'),
             coalesce(length(image) || ':' || image, 'n'))) AS product_key,
         product_id, name, description, price, category, image, created_at,
         created_at AS valid_from,
         coalesce(lead(created_at) OVER (PARTITION BY product_id ORDER BY created_at, price NULLS FIRST,
                  description NULLS FIRST, name NULLS FIRST, image NULLS FIRST, category NULLS FIRST),
                  TIMESTAMP '2199-12-31 00:00:00') AS valid_to
  FROM p0)"""

_USER_DIM_CTE = """
u0 AS (SELECT DISTINCT * FROM shop_users),
dim_u AS (
  SELECT md5(concat_ws('||', coalesce(length(first_name) || ':' || first_name, 'n'), coalesce(length(last_name) || ':' || last_name, 'n'),
             coalesce(length(email) || ':' || email, 'n'), coalesce(length(residence) || ':' || residence, 'n'), coalesce(length(CAST(lat AS VARCHAR)) || ':' || CAST(lat AS VARCHAR), 'n'),
             coalesce(length(CAST(lon AS VARCHAR)) || ':' || CAST(lon AS VARCHAR), 'n'))) AS user_key,
         user_id, first_name, last_name, email, residence, lat AS latitude, lon AS longitude, created_at,
         created_at AS valid_from,
         coalesce(lead(created_at) OVER (PARTITION BY user_id ORDER BY created_at, email NULLS FIRST,
                  residence NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, first_name NULLS FIRST,
                  last_name NULLS FIRST), TIMESTAMP '2199-12-31 00:00:00') AS valid_to
  FROM u0)"""

_LINES_CTE = """
o AS (SELECT order_id, any_value(user_id) AS user_id, any_value(items) AS items, any_value(created_at) AS created_at
      FROM shop_orders GROUP BY order_id),
arr AS (SELECT * FROM o WHERE items IS NOT NULL AND json_valid(items) AND json_type(items) = 'ARRAY'),
el AS (SELECT order_id, user_id, created_at, unnest(CAST(items AS JSON[])) AS e,
              generate_subscripts(CAST(items AS JSON[]), 1) AS position FROM arr),
basket AS (
  SELECT order_id, user_id, created_at, CAST(position AS INTEGER) AS position,
         CASE WHEN json_type(e, '$.product_id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(e, '$.product_id') AS BIGINT) END AS product_id,
         CASE WHEN json_type(e, '$.quantity') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(e, '$.quantity') AS INTEGER) END AS quantity
  FROM el)"""

ORDER_LINES_FACT_SQL = f"""
WITH {_PRODUCT_DIM_CTE}, {_USER_DIM_CTE}, {_LINES_CTE}
SELECT md5(concat_ws('||', length(CAST(b.order_id AS VARCHAR)) || ':' || CAST(b.order_id AS VARCHAR), length(CAST(b.product_id AS VARCHAR)) || ':' || CAST(b.product_id AS VARCHAR), length(CAST(b.user_id AS VARCHAR)) || ':' || CAST(b.user_id AS VARCHAR)))
         AS order_key,
       p.product_key, u.user_key, b.order_id, b.user_id, b.product_id, b.quantity, b.created_at
FROM basket b
JOIN dim_p p ON p.product_id = b.product_id AND p.valid_from <= b.created_at AND b.created_at < p.valid_to
JOIN dim_u u ON u.user_id = b.user_id AND u.valid_from <= b.created_at AND b.created_at < u.valid_to
WHERE b.product_id IS NOT NULL AND b.quantity IS NOT NULL
"""

DIM_PRODUCTS_SQL = f"WITH {_PRODUCT_DIM_CTE} SELECT * FROM dim_p"

DIM_USERS_SQL = f"WITH {_USER_DIM_CTE} SELECT * FROM dim_u"

BASKET_LINES_SQL = f"WITH {_LINES_CTE} SELECT * FROM basket"

CURRENT_PRODUCTS_SQL = f"""
WITH {_PRODUCT_DIM_CTE}
SELECT product_id, name, description, price, category, image, created_at FROM dim_p
WHERE valid_to = TIMESTAMP '2199-12-31 00:00:00'
"""

DAILY_CATEGORY_SALES_SQL = f"""
WITH {_PRODUCT_DIM_CTE}, {_USER_DIM_CTE}, {_LINES_CTE}
SELECT CAST(b.created_at AS DATE) AS day, p.category, count(DISTINCT b.order_id) AS orders,
       sum(b.quantity) AS quantity,
       CAST(coalesce(sum(CASE WHEN p.price IS NOT NULL THEN b.quantity * CAST(p.price AS DECIMAL(18,2)) END), 0)
            AS DECIMAL(18,2)) AS revenue
FROM basket b
JOIN dim_p p ON p.product_id = b.product_id AND p.valid_from <= b.created_at AND b.created_at < p.valid_to
JOIN dim_u u ON u.user_id = b.user_id AND u.valid_from <= b.created_at AND b.created_at < u.valid_to
WHERE b.product_id IS NOT NULL AND b.quantity IS NOT NULL
GROUP BY ALL
"""

ORDER_DETAILS_SQL = f"""
WITH {_PRODUCT_DIM_CTE}, {_USER_DIM_CTE}, {_LINES_CTE}
SELECT b.order_id, b.position, b.user_id, u.first_name, u.last_name, b.product_id, p.name AS product_name,
       p.price, b.quantity, b.created_at
FROM basket b
JOIN dim_p p ON p.product_id = b.product_id AND p.valid_to = TIMESTAMP '2199-12-31 00:00:00'
JOIN dim_u u ON u.user_id = b.user_id AND u.valid_to = TIMESTAMP '2199-12-31 00:00:00'
WHERE b.product_id IS NOT NULL AND b.quantity IS NOT NULL
"""

ORDER_NESTED_FACT_SQL = f"""
WITH {_PRODUCT_DIM_CTE}, {_USER_DIM_CTE}, {_LINES_CTE},
l AS (SELECT b.order_id, b.user_id, b.created_at, b.product_id, b.quantity, p.product_key, p.name, p.price, p.category,
             u.user_key, u.first_name, u.last_name, u.email, u.residence, u.latitude, u.longitude
      FROM basket b
      JOIN dim_p p ON p.product_id = b.product_id AND p.valid_from <= b.created_at AND b.created_at < p.valid_to
      JOIN dim_u u ON u.user_id = b.user_id AND u.valid_from <= b.created_at AND b.created_at < u.valid_to
      WHERE b.product_id IS NOT NULL AND b.quantity IS NOT NULL)
SELECT order_id, user_id,
       {{'user_key': any_value(user_key), 'first_name': any_value(first_name), 'last_name': any_value(last_name),
        'email': any_value(email), 'residence': any_value(residence), 'latitude': any_value(latitude),
        'longitude': any_value(longitude)}} AS user,
       list({{'product_key': product_key, 'product_id': product_id, 'name': name, 'price': price, 'category': category,
             'quantity': quantity}} ORDER BY product_id, quantity, product_key, name, price, category) AS products,
       created_at, CAST(created_at AS DATE) AS order_date
FROM l GROUP BY order_id, user_id, created_at
"""

_REPLAYED_RUNS = 100

LATE_BACKFILL_SQL = f"""
WITH lines AS ({ORDER_LINES_FACT_SQL}),
seq AS (SELECT order_id, row_number() OVER (ORDER BY order_id) AS s, count(*) OVER () AS n FROM (SELECT DISTINCT order_id FROM shop_orders)),
seen AS (SELECT lines.*, (s - 1) * {_REPLAYED_RUNS} // n + 1 AS run FROM lines JOIN seq USING (order_id)),
latest AS (SELECT run, max(created_at) AS t FROM seen GROUP BY run)
SELECT order_key, product_key, user_key, order_id, user_id, product_id, quantity, created_at FROM seen
WHERE created_at <= (SELECT max(t) FROM latest WHERE latest.run < seen.run)
"""

DATA_TESTS_SQL = f"""
WITH {_PRODUCT_DIM_CTE}, {_USER_DIM_CTE}, fact AS ({ORDER_LINES_FACT_SQL}),
t AS (
  SELECT 'dim_products_product_key_not_null' AS test_name, count(*) FILTER (product_key IS NULL) AS failures FROM dim_p
  UNION ALL SELECT 'dim_users_user_key_not_null', count(*) FILTER (user_key IS NULL) FROM dim_u
  UNION ALL SELECT 'fct_orders_order_key_not_null', count(*) FILTER (order_key IS NULL) FROM fact
  UNION ALL SELECT 'fct_orders_product_key_not_null', count(*) FILTER (product_key IS NULL) FROM fact
  UNION ALL SELECT 'fct_orders_user_key_not_null', count(*) FILTER (user_key IS NULL) FROM fact
  UNION ALL SELECT 'dim_products_product_key_unique', count(*) FROM (SELECT product_key FROM dim_p GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_users_user_key_unique', count(*) FROM (SELECT user_key FROM dim_u GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'fct_orders_order_key_unique', count(*) FROM (SELECT order_key FROM fact GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'fct_orders_product_key_relationship', count(*) FROM fact WHERE product_key NOT IN (SELECT product_key FROM dim_p)
  UNION ALL SELECT 'fct_orders_user_key_relationship', count(*) FROM fact WHERE user_key NOT IN (SELECT user_key FROM dim_u))
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""


def _created_before(sql: str, until: str) -> str:
    """``sql`` over the rows of the shop's tables created before ``until``."""
    for table in ("shop_products", "shop_users", "shop_orders"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE created_at < TIMESTAMP '{until}')")
    return sql


WAREHOUSE_RUN_SQL = " UNION ALL ".join(
    _created_before(f"""
SELECT {run} AS run, table_name, rows, CAST((SELECT count(*) FROM ({DATA_TESTS_SQL}) WHERE status = 'fail' AND starts_with(test_name, table_name)) AS INTEGER)
FROM (SELECT 'dim_products' AS table_name, count(*) AS rows FROM ({DIM_PRODUCTS_SQL})
      UNION ALL SELECT 'dim_users', count(*) FROM ({DIM_USERS_SQL})
      UNION ALL SELECT 'fct_orders', count(*) FROM ({ORDER_LINES_FACT_SQL}))
""", until) for run, until in ((1, "2025-07-01"), (2, "2200-01-01")))

"""A linked web-shop data set for load tests: users with home places, orders, items, stock and page events."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import DRAWS, uniform_draw, weighted_assign
from tessera.plans.shop import read_products, read_users
from tessera.session import cut_lineage, read_table
from tessera.sources.tables import create_database, replace_table

REGION_SHARES = {"AMERICA": 0.75, "EUROPE": 0.25}
ORDERS_PER_USER = {0: 0.2, 1: 0.5, 2: 0.2, 3: 0.05, 4: 0.05}
ITEMS_PER_ORDER = {1: 0.7, 2: 0.2, 3: 0.05, 4: 0.05}


def pick(draw: Column, chances: dict[int, float]) -> Column:
    """The value that an even draw below ``DRAWS`` selects when each has its chance."""
    reached, choice = 0.0, F
    for value, chance in list(chances.items())[:-1]:
        reached += chance
        choice = choice.when(draw < int(reached * DRAWS), value)
    return choice.otherwise(list(chances)[-1]).cast("int")


def simulate_webshop(users: DataFrame, places: DataFrame, products: DataFrame, database: str, seed: int = 7) -> dict[str, DataFrame]:
    """Stores and returns the tables ``users``, ``orders``, ``stock_items``, ``order_items`` and ``page_events``.

    Users live at places drawn in proportion to their population within the regions' shares. All draws depend only on
    ``seed`` and the rows' keys, so a second run gives the same rows.
    """
    create_database(users.sparkSession, database)

    def store(df: DataFrame, name: str) -> DataFrame:
        return replace_table(df, f"{database}.{name}")

    homes = weighted_assign(users.select("user_id").distinct(), "user_id", places, "postal_code", "population", seed, "region", REGION_SHARES)
    people = store(homes.select("user_id", "region", "postal_code"), "users")

    def numbered(parent: DataFrame, parent_key: str, name: str, count: Column) -> DataFrame:
        """``count`` child rows per parent, with ids made of the parent's id and a number."""
        number = F.explode(F.filter(F.sequence(F.lit(0), count), lambda i: i > 0)).alias("number")
        return parent.select("*", number).withColumn(name, F.concat_ws("-", parent_key, "number")).drop("number")

    orders = store(numbered(people.select("user_id"), "user_id", "order_id", pick(uniform_draw(seed, "orders", "user_id"), ORDERS_PER_USER))
                   .withColumn("num_of_item", pick(uniform_draw(seed, "items", "order_id"), ITEMS_PER_ORDER)), "orders")
    items = numbered(orders, "order_id", "item_id", F.col("num_of_item"))
    catalogue = products.select("product_id").distinct().withColumn("_one", F.lit(1))
    stocked = weighted_assign(items, "item_id", catalogue, "product_id", "_one", seed).withColumn("stock_item_id", F.concat(F.lit("s-"), "item_id"))
    stocked = cut_lineage(stocked.drop("_one"))
    stock = store(stocked.select("stock_item_id", "product_id"), "stock_items")
    sold = store(stocked.select("item_id", "order_id", "user_id", "stock_item_id", "num_of_item"), "order_items")
    visits = F.when(F.col("num_of_item") == 1, 5).otherwise(3 * F.col("num_of_item") + 1)
    events = store(numbered(sold.select("item_id", "order_id", "user_id", "num_of_item"), "item_id", "event_id", visits).drop("num_of_item"), "page_events")
    return {"users": people, "orders": orders, "stock_items": stock, "order_items": sold, "page_events": events}


def webshop_simulation(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per simulated user: home place, the item counts of the orders and the number of page events.

    Places are the customers with a positive balance, which stands for the population.
    """
    nations, regions = read_table(spark, base_dir, "nation"), read_table(spark, base_dir, "region")
    places = (read_table(spark, base_dir, "customer").filter("c_acctbal > 0").join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
              .join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
              .select(F.col("c_custkey").alias("postal_code"), F.col("r_name").alias("region"), F.col("c_acctbal").alias("population")))
    tables = simulate_webshop(read_users(spark, base_dir), places, read_products(spark, base_dir), f"webshop_{uuid.uuid4().hex[:12]}")
    sizes = tables["order_items"].groupBy("user_id", "order_id").agg(F.count(F.lit(1)).cast("int").alias("size"))
    orders = sizes.groupBy("user_id").agg(F.sort_array(F.collect_list("size")).alias("order_sizes"))
    events = tables["page_events"].groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    return tables["users"].join(orders, "user_id", "left").join(events, "user_id", "left").select(
        "user_id", "region", "postal_code", F.coalesce("order_sizes", F.array().cast("array<int>")).alias("order_sizes"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))

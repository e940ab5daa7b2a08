"""Business vault over the customer deliveries: a hub, two satellites and what was in force at each month's end."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import vault_hash
from tessera.operators.vault import changed_rows, in_force_at_month_ends
from tessera.session import read_table
from tessera.sources.tables import append_table, create_database, replace_table

DETAILS = ["name", "address", "phone", "balance", "segment"]
MONTHS = ("2024-01-31", "2025-12-31")


def load_customer_vault(spark: SparkSession, base_dir: str, database: str) -> None:
    """Stores ``hub_customer``, ``sat_customer_details`` and ``sat_customer_nation`` in ``database``.

    The nation satellite holds the nation's name; deliveries without a known nation add nothing to it.
    """
    create_database(spark, database)
    loads = read_table(spark, base_dir, "customer_loads")
    nations = read_table(spark, base_dir, "nation").select(F.col("n_nationkey").alias("nation_key"), F.col("n_name").alias("nation"))
    tables = {"hub_customer": loads.groupBy("customer_key").agg(F.min("load_date").alias("load_date")),
              "sat_customer_details": changed_rows(loads, "customer_key", "load_date", DETAILS),
              "sat_customer_nation": changed_rows(loads.join(nations, "nation_key"), "customer_key", "load_date", ["nation"])}
    for name, rows in tables.items():
        # Dealt out by the business key, which takes a quarter of the room of its hash.
        keyed = rows.select(vault_hash("customer_key").alias("customer_pk"), *rows.columns)
        append_table(keyed if name == "hub_customer" else keyed.drop("customer_key"), f"{database}.{name}")


def customer_states(spark: SparkSession, database: str, first: str, last: str, details: Sequence[str] = (),
                    nation: Sequence[str] = ()) -> DataFrame:
    """Every customer in the hub at each month's end from ``first`` to ``last``, with the satellite rows in force then.

    Of these rows it has ``details_load_date``, ``nation_load_date`` and the columns asked for, null where no row is in force.
    What is in force is found per change of a customer; only the result is spread over the months.
    """
    changes = spark.table(f"{database}.hub_customer").select("customer_pk", "load_date", "customer_key")
    for name, payload in (("details", details), ("nation", nation)):
        rows = spark.table(f"{database}.sat_customer_{name}")
        changes = changes.unionByName(rows.select("customer_pk", "load_date", F.struct("load_date", *payload).alias(name)), allowMissingColumns=True)
    by_time = Window.partitionBy("customer_pk").orderBy("load_date")
    day = F.struct("load_date")
    # Changes of one day have the same state; the last of them stands for all.
    more_that_day = F.coalesce(F.lead(day).over(by_time).eqNullSafe(day), F.lit(False))
    states = changes.select("customer_pk", "load_date", more_that_day.alias("_more"),
                            *[F.last(c, ignorenulls=True).over(by_time).alias(c) for c in ("customer_key", "details", "nation")])
    known = states.filter(~F.col("_more") & F.col("customer_key").isNotNull()).select(
        "customer_pk", "load_date", "customer_key", F.col("details.load_date").alias("details_load_date"),
        F.col("nation.load_date").alias("nation_load_date"), *[f"details.{c}" for c in details], *[f"nation.{c}" for c in nation])
    return in_force_at_month_ends(known, "customer_pk", "load_date", first, last)


def point_in_time(spark: SparkSession, database: str, first: str, last: str) -> DataFrame:
    """``(as_of_date, customer_pk, customer_key, details_load_date, nation_load_date)`` per month end and known customer."""
    return customer_states(spark, database, first, last).select(
        "as_of_date", "customer_pk", "customer_key", "details_load_date", "nation_load_date")


def monthly_mart(spark: SparkSession, database: str, first: str, last: str) -> DataFrame:
    """``(as_of_date, nation, segment, customers, balance)`` of the customers known at each month's end."""
    states = customer_states(spark, database, first, last, details=["balance", "segment"], nation=["nation"])
    return states.groupBy("as_of_date", "nation", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("balance").cast("decimal(22,2)").alias("balance"))


def vault_business_vault_pit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which satellite rows of each customer were in force at the end of every month of 2024 and 2025, as a stored table."""
    database = f"vault_{uuid.uuid4().hex[:12]}"
    load_customer_vault(spark, base_dir, database)
    return replace_table(point_in_time(spark, database, *MONTHS), f"{database}.pit_customer")


def vault_customer_monthly_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and their balances by nation and segment, as they stood at the end of every month of 2024 and 2025.

    A month keeps the values in force at its end, whatever was delivered later. Customers without a known nation or
    segment form groups of their own.
    """
    database = f"vault_{uuid.uuid4().hex[:12]}"
    load_customer_vault(spark, base_dir, database)
    return monthly_mart(spark, database, *MONTHS)


_VAULT_CTE = """
c AS (SELECT DISTINCT * FROM customer_loads),
hub AS (SELECT customer_key, min(load_date) AS load_date FROM c GROUP BY 1),
details AS (SELECT * FROM (SELECT *, row(name, address, phone, balance, segment) AS now,
                                  lag(row(name, address, phone, balance, segment)) OVER w AS before, row_number() OVER w AS n
                           FROM c WINDOW w AS (PARTITION BY customer_key ORDER BY load_date)) WHERE n = 1 OR now IS DISTINCT FROM before),
nations AS (SELECT * FROM (SELECT c.*, n_name, lag(n_name) OVER w AS before, row_number() OVER w AS n
                           FROM c JOIN nation ON n_nationkey = nation_key WINDOW w AS (PARTITION BY customer_key ORDER BY load_date))
            WHERE n = 1 OR n_name IS DISTINCT FROM before),
months AS (SELECT CAST(last_day(m) AS DATE) AS as_of_date FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m))"""

PIT_SQL = f"""
WITH {_VAULT_CTE}
SELECT as_of_date, md5(CAST(customer_key AS VARCHAR)) AS customer_pk, customer_key,
       (SELECT max(load_date) FROM details d WHERE d.customer_key = hub.customer_key AND d.load_date <= as_of_date),
       (SELECT max(load_date) FROM nations s WHERE s.customer_key = hub.customer_key AND s.load_date <= as_of_date)
FROM hub JOIN months ON load_date <= as_of_date
"""

MONTHLY_MART_SQL = f"""
WITH {_VAULT_CTE},
states AS (
  SELECT as_of_date, customer_key,
         (SELECT max(load_date) FROM details d WHERE d.customer_key = hub.customer_key AND d.load_date <= as_of_date) AS details_date,
         (SELECT max(load_date) FROM nations s WHERE s.customer_key = hub.customer_key AND s.load_date <= as_of_date) AS nation_date
  FROM hub JOIN months ON load_date <= as_of_date)
SELECT as_of_date, n_name, d.segment, count(*), CAST(sum(d.balance) AS DECIMAL(22, 2))
FROM states s LEFT JOIN details d ON d.customer_key = s.customer_key AND d.load_date = details_date
LEFT JOIN nations n ON n.customer_key = s.customer_key AND n.load_date = nation_date GROUP BY ALL
"""

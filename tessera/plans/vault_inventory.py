"""Satellites of the parts and suppliers that are ordered, with their full payload, loaded insert-only.

Each load takes the parts (or suppliers) on the lines of its orders. A row is added when a key is new or its payload
differs from the last one stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import surrogate_key, vault_hash
from tessera.operators.vault import load_satellite
from tessera.plans.vault_loads import INVENTORY_SOURCE, _h, loads
from tessera.session import fresh_path, read_table

PART_DETAILS = {"part_name": "p_name", "part_brand": "p_brand", "part_type": "p_type", "part_size": "p_size",
                "part_retailprice": "p_retailprice"}
SUPPLIER_DETAILS = {"supplier_name": "s_name", "supplier_acctbal": "s_acctbal"}


def ordered_details(spark: SparkSession, base_dir: str, load_date: str, where: Column, line_key: str, table: str, key: str,
                    entity: str, details: dict[str, str]) -> DataFrame:
    """One row per distinct ``line_key`` on the lines of a load's orders, with its ``details`` from ``table``.

    Keys that ``table`` lacks get a payload of nulls. The hashdiff covers the key and every detail, null matching null.
    """
    orders = read_table(spark, base_dir, "orders").filter(where).select("o_orderkey")
    lines = read_table(spark, base_dir, "lineitem").select("l_orderkey", line_key)
    keys = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi").select(line_key).distinct()
    found = keys.join(read_table(spark, base_dir, table).select(key, *details.values()), F.col(line_key) == F.col(key), "left")
    day = F.lit(load_date).cast("date")
    return found.select(vault_hash(line_key).alias(f"{entity}_pk"), surrogate_key(line_key, *details.values()).alias(f"{entity}_hashdiff"),
                        *[F.col(source).alias(name) for name, source in details.items()],
                        day.alias("effective_from"), day.alias("load_date"), F.lit(INVENTORY_SOURCE).alias("record_source"))


def _details_job(spark: SparkSession, base_dir: str, line_key: str, table: str, key: str, entity: str, details: dict[str, str]) -> DataFrame:
    target = fresh_path(spark, f"sat_{entity}_details")
    for load_date, where in loads():
        stage = ordered_details(spark, base_dir, load_date, where, line_key, table, key, entity, details)
        load_satellite(stage, f"{entity}_pk", f"{entity}_hashdiff", list(details), target)
    return spark.read.parquet(target)


def vault_sat_part_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part satellite after both loads."""
    return _details_job(spark, base_dir, "l_partkey", "part", "p_partkey", "part", PART_DETAILS)


def vault_sat_supplier_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier satellite after both loads."""
    return _details_job(spark, base_dir, "l_suppkey", "supplier", "s_suppkey", "supplier", SUPPLIER_DETAILS)


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

def _details_sql(line_key: str, table: str, key: str, entity: str, details: dict[str, str]) -> str:
    texts = [f"CAST({c} AS VARCHAR)" for c in (line_key, *details.values())]
    diff = ", ".join(f"coalesce(length({t}) || ':' || {t}, 'n')" for t in texts)
    columns = ", ".join(f"{source} AS {name}" for name, source in details.items())
    return f"""
WITH delivered AS (
  SELECT DISTINCT {line_key}, CASE WHEN o_orderdate < TIMESTAMP '1998-01-01' THEN DATE '1998-01-01' ELSE DATE '2002-01-01' END AS load_date
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE {line_key} IS NOT NULL),
versions AS (SELECT d.load_date, {_h(line_key)} AS {entity}_pk, md5(concat_ws('||', {diff})) AS {entity}_hashdiff, {columns}
             FROM delivered d LEFT JOIN {table} ON {line_key} = {key})
SELECT {entity}_pk, {entity}_hashdiff, {', '.join(details)}, load_date AS effective_from, load_date, 'TPCH-INVENTORY' AS record_source
FROM versions
QUALIFY lag({entity}_hashdiff) OVER (PARTITION BY {entity}_pk ORDER BY load_date) IS DISTINCT FROM {entity}_hashdiff"""


SAT_PART_SQL = _details_sql("l_partkey", "part", "p_partkey", "part", PART_DETAILS)

SAT_SUPPLIER_SQL = _details_sql("l_suppkey", "supplier", "s_suppkey", "supplier", SUPPLIER_DETAILS)

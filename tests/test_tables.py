"""Tables under fixed names: replaced while others read them, appended to, and loaded run after run."""

from __future__ import annotations

import os
import uuid

import pytest

from tessera.plans import shop
from tessera.testing import diff_rows, spark_rows


def test_a_third_warehouse_run_changes_nothing(spark, data_dir):
    base, name = os.path.join(data_dir, "odd"), f"shop_{uuid.uuid4().hex[:8]}"
    report = shop.shop_warehouse_run(spark, base, name).collect()
    tables = {t: spark_rows(spark.newSession().table(f"{name}.{t}")) for t in shop.WAREHOUSE_TABLES}
    again = shop.load_warehouse(shop.read_orders(spark, base), shop.read_products(spark, base), shop.read_users(spark, base), name).collect()
    assert sorted(r[1:] for r in report if r.run == 2) == sorted(tuple(r) for r in again)
    for table, rows in tables.items():
        assert not diff_rows(spark_rows(spark.table(f"{name}.{table}")), rows)
    assert not diff_rows(tables["fct_orders"], spark_rows(shop.shop_order_lines_fact(spark, base)))

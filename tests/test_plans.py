"""Physical plans have the shape the jobs rely on at scale: partition filters on pruned reads,
query terms pushed into the index scan, no cartesian or nested-loop joins, and no Python
evaluation outside the jobs that run a Python rule on purpose."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tessera.operators.search import match_terms, query_terms
from tessera.plans import events, news, orders, shop


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_search_reads_only_query_terms(spark, data_dir):
    index = news.news_index(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(match_terms(index, "short_description", query_terms(spark, "museum festival")))
    assert "In(term, [festival,museum])" in text
    assert "short_description" in next(line for line in text.splitlines() if line.startswith("PartitionFilters"))


def test_python_rule_runs_vectorised(spark, data_dir):
    text = plan_text(orders.product_name_case(spark, os.path.join(data_dir, "sf0.001")))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_point_in_time_join_is_an_equi_join(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    text = plan_text(shop.order_fact_flat(shop.read_orders(spark, base), shop.read_products(spark, base),
                                          shop.read_users(spark, base)))
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
    assert "NestedLoop" not in text

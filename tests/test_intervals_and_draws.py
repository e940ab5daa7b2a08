"""Interval joins against brute force, and weighted draws against their target shares."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators.relational import weighted_assign
from tessera.operators.joins import interval_join
from tessera.plans.orders import expand_requests
from tessera.plans.simulation import webshop_simulation


def test_overlapping_requests_match_brute_force(spark):
    rng = random.Random(1)
    requests = [(i, lo := rng.randint(-500, 500), lo + rng.choice([-1, 0, 1, 7, 300, 10_000])) for i in range(60)]
    keys = rng.sample(range(-600, 600), 300)
    source = spark.createDataFrame([(k,) for k in keys] + [(None,)], "id bigint")
    df = spark.createDataFrame(requests + [(99, None, 5)], "range_no int, lo bigint, hi bigint")
    found = expand_requests(df, source, "id")
    assert Counter((r.range_no, r.id) for r in found.collect()) == Counter((i, k) for i, lo, hi in requests for k in keys if lo <= k <= hi)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert interval_join(source, "id", df.limit(0), "lo", "hi").count() == 0


def test_draws_meet_shares_and_weights(spark):
    choices = spark.createDataFrame([(i, "ab"[i % 2] if i < 40 else "c", float(i)) for i in range(50)], "choice int, kind string, w double")
    rows = spark.range(40_000)
    drawn = weighted_assign(rows, "id", choices, "choice", "w", 3, "kind", {"a": 0.8, "b": 0.2})
    counts = {r.choice: r.n for r in drawn.groupBy("choice").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(counts.values()) == 40_000 and not {0, *range(40, 50)} & set(counts)
    for kind, share in ((0, 0.8), (1, 0.2)):
        total = sum(range(kind, 40, 2))
        for choice in range(kind or 2, 40, 2):
            expected = 40_000 * share * choice / total
            assert abs(counts.get(choice, 0) - expected) <= 5 * expected ** 0.5 + 1
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_simulated_shop(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = webshop_simulation(spark, base).collect()
    users = spark.read.parquet(f"{base}/shop_users.parquet").select("user_id").distinct().count()
    assert len(rows) == len({r.user_id for r in rows}) == users
    assert all(r.events == sum(5 if n == 1 else n * (3 * n + 1) for n in r.order_sizes) for r in rows)
    shares = {"america": (sum(r.region == "AMERICA" for r in rows), 0.75), "none": (sum(not r.order_sizes for r in rows), 0.2),
              "two": (sum(len(r.order_sizes) == 2 for r in rows), 0.2)}
    for n, share in shares.values():
        assert abs(n - users * share) <= 5 * (users * share * (1 - share)) ** 0.5
    assert sorted(map(str, rows)) == sorted(map(str, webshop_simulation(spark, base).collect()))

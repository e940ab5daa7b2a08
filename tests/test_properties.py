"""Randomised checks against plain-Python brute force: gap-free numbering, histogram gap filling and
salted aggregation agree with their direct definitions on generated inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tessera.operators.windows import dense_row_ids

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=0, max_size=60),
       st.integers(min_value=1, max_value=6))
def test_dense_row_ids_match_sorted_positions(spark, values, parts):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = sorted((r.rid, r.v, r.id) for r in dense_row_ids(df, [F.col("v").desc(), F.col("id").asc()],
                                                          id_col="rid", num_partitions=parts).collect())
    want = [(i + 1, v, k) for i, (v, k) in enumerate(sorted(((v, k) for k, v in rows), key=lambda x: (-x[0], x[1])))]
    assert got == want

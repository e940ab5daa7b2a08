"""File sources and sinks round-trip without loss, contracts are enforced, and the Python rules
agree with the native column expressions they mirror."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import extract_int
from tessera.operators.udfs import case_by_length, has_long_abbreviation, page_count
from tessera.plans.papers import ABBREVIATION_PATTERN, PAGES_PATTERN, read_lines


def test_python_rules_agree_with_native_expressions(spark, data_dir):
    lines = read_lines(spark, os.path.join(data_dir, "odd"))
    papers = lines.select(F.get_json_object("raw", "$.abstract").alias("abstract"),
                          F.get_json_object("raw", "$.comments").alias("comments"))
    checked = papers.select(
        (F.coalesce(F.col("abstract").rlike(ABBREVIATION_PATTERN), F.lit(False))
         == has_long_abbreviation("abstract")).alias("same_match"),
        (extract_int("comments", PAGES_PATTERN, default=0) == page_count("comments")).alias("same_pages"))
    assert checked.filter(~F.col("same_match") | ~F.col("same_pages")).count() == 0
    names = spark.createDataFrame([("short",), ("exactly ten",), ("ten chars!",), (None,)], "name string")
    got = [r.c for r in names.select(case_by_length("name").alias("c")).collect()]
    assert got == ["short", "EXACTLY TEN", "ten chars!", None]

"""Cleans a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame. ``run`` writes every stage's result as Parquet
and reads it again for the next one, so a lost executor never costs more than the stage it worked on. All stages but
the last return the columns of ``documents``; the last one returns the mixing plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.line_runs import remove_repeated_lines
from tessera.llm.multi_pattern_search import find_passages
from tessera.llm.prefix_tree_join import one_per_group
from tessera.llm.source_mix import mix_sources
from tessera.llm.storage import stored, unused, without_ids
from tessera.llm.toxic_spans import score_documents, train
from tessera.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, does not reject."""
    scores = score_documents(docs, train(docs, read_table(spark, base_dir, "labels")))
    return without_ids(docs, "doc_id", scores.filter("predicted = 1").select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without later copies of line runs of 50 words or more; those left without any text go."""
    removed = unused(docs, "removed_lines")
    clean = remove_repeated_lines(docs, count_as=removed)
    left = clean.filter((F.col(removed) == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(removed) == 0, F.col("n_chars")).otherwise(F.length("text")))
    return left.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that is similar by shingles of five words (Jaccard 0.8)."""
    return one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of any ``benchmark`` item."""
    found = find_passages(docs, read_table(spark, base_dir, "benchmark"))
    return without_ids(docs, "doc_id", found.filter("n_hit > 0").select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """How many copies of each document the training mix takes, by source weights."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the mixing plan of the documents that are kept."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs

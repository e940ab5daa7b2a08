"""Partitioned lake tables on plain Parquet: transform partitioning, pruned scans, partition rewrites,
catalog registration of partitions added by other writers, and per-partition file statistics.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Rows of one partition that one task writes.
ROWS_PER_WRITER = 5_000_000


def bucket_of(value: Column, buckets: int) -> Column:
    """A fixed hash bucket in ``[0, buckets)`` (Spark's Murmur3 ``hash``)."""
    return F.pmod(F.hash(value), F.lit(buckets))


def write_partitioned(df: DataFrame, path: str, partitions: dict[str, Column], sort_by: Sequence[str] = (),
                      mode: str = "errorifexists", max_records_per_file: int | None = None,
                      rows_per_writer: int = ROWS_PER_WRITER) -> None:
    """Writes ``df`` partitioned by derived columns (identity, day, month or ``bucket(n, col)``).

    Rows are first clustered by the partition values so each output partition is written by few
    tasks (few files), then sorted within files by ``sort_by`` so Parquet row-group statistics
    prune well. Only partitions of more than ``rows_per_writer`` rows are divided among several tasks.
    """
    out = df.withColumns(partitions)
    keys = list(partitions)
    # An explicit count keeps adaptive execution from coalescing the writers into a few tasks,
    # which would then create every partition's file one after another.
    spark = df.sparkSession
    writers = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    pieces = F.ceil(F.count(F.lit(1)) / rows_per_writer)
    large = out.groupBy(*[F.col(k).alias(f"_large_{k}") for k in keys]).agg(pieces.alias("_pieces")).filter("_pieces > 1")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_large_{k}")) for k in keys])
    piece = F.when(F.col("_pieces").isNotNull(), F.pmod(F.xxhash64(*df.columns), F.col("_pieces")))
    # Large partitions are few, at most one for every ``rows_per_writer`` rows.
    out = (out.join(F.broadcast(large), same, "left").repartition(writers, *keys, piece)
              .select(*out.columns).sortWithinPartitions(*keys, *sort_by))
    # Task commits move their files into place directly, so job commit does not rename every file
    # of a many-partition table one by one.
    writer = out.write.mode(mode).partitionBy(*keys).option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def scan_partitioned(spark: SparkSession, path: str, schema: str, row_filter: Column,
                     partition_filter: Column) -> DataFrame:
    """Reads a partitioned table with the row filter plus the partition filter it implies.

    The caller derives ``partition_filter`` from the same transforms used when writing (a day
    range, a bucket of an equality literal), so Spark prunes directories before reading files.
    """
    return spark.read.schema(schema).parquet(path).filter(partition_filter & row_filter)


def register_table(spark: SparkSession, path: str, schema: str, partition_cols: Sequence[str],
                   name: str | None = None) -> str:
    """Registers a partitioned Parquet location as a catalog table and recovers every partition on storage."""
    name = name or f"t_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)}) "
              f"LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return name


def _sql_text(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def rewrite_partitions(spark: SparkSession, path: str, schema: str, partition_col: str,
                       new_rows: DataFrame, touched: Sequence[str]) -> None:
    """Replaces exactly the ``touched`` partitions of a table with their rows in ``new_rows``.

    Each touched partition is overwritten statically, so a partition left without rows is
    emptied, and untouched partitions are not rewritten. ``new_rows`` must not read ``path``
    (stage it elsewhere first).
    """
    name = register_table(spark, path, schema, [partition_col])
    view = f"v_{uuid.uuid4().hex[:12]}"
    new_rows.createOrReplaceTempView(view)
    data_cols = [c for c in spark.table(name).columns if c != partition_col]
    cols = ", ".join(f"`{c}`" for c in data_cols)
    for value in touched:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col} = {_sql_text(value)}) "
                  f"SELECT {cols} FROM {view} WHERE `{partition_col}` = {_sql_text(value)}")
    spark.catalog.dropTempView(view)
    spark.sql(f"DROP TABLE {name}")


def partition_file_stats(spark: SparkSession, path: str, schema: str, partition_col: str) -> DataFrame:
    """Data files, bytes and rows per value of ``partition_col``, summed over any deeper partitions.

    Uses the scan's ``_metadata`` columns, so only file metadata and the partition value are read.
    """
    df = spark.read.schema(schema).parquet(path)
    per_file = df.groupBy(partition_col, F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    return per_file.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").cast("bigint").alias("bytes"),
        F.sum("rows").cast("bigint").alias("rows"))

"""Window operators: latest row per key, type-2 validity intervals, gap-free global numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import end_of_time
from tessera.session import cut_lineage

_LOCAL_INDEX_MASK = (1 << 33) - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, key: Sequence[str], order_desc: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order_desc`` (pass descending orders for "latest").

    Filtering directly on ``row_number() == 1`` lets Spark plan a ``WindowGroupLimit`` that keeps
    one candidate per key before the shuffle.
    """
    w = Window.partitionBy(*key).orderBy(*order_desc)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def scd2_from_log(df: DataFrame, key: Sequence[str], ts: str, tiebreak: Sequence[Column] = (),
                  valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Validity intervals for a change log: ``[ts, next version's ts)``, the last open until 2199-12-31.

    Versions with equal ``ts`` are ordered by ``tiebreak``; all but the last get an empty interval.
    """
    w = Window.partitionBy(*key).orderBy(F.col(ts).asc(), *tiebreak)
    return (df.withColumn(valid_from, F.col(ts))
              .withColumn(valid_to, F.coalesce(F.lead(F.col(ts)).over(w), end_of_time())))


def dense_row_ids(df: DataFrame, order_by: Sequence[Column], id_col: str = "row_id", start: int | Column = 1,
                  num_partitions: int | None = None) -> DataFrame:
    """Gap-free global numbering ``start, start + 1, ...`` in the order ``order_by``.

    No single-partition window: rows are range-partitioned on the order and sorted within each
    partition, a per-partition row index is taken, and partition offsets come from the (tiny)
    table of partition sizes. The numbered partitions are checkpointed so the counts and the
    indexes come from the same physical layout. ``start`` may be a Column over a one-row
    DataFrame joined in by the caller; usually it is an integer.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_INDEX_MASK))))
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One offset row per partition: the broadcast side is bounded by the partition count.
    return (ranged.join(F.broadcast(offsets), "_part")
                  .withColumn(id_col, (F.col("_offset") + F.col("_local") + start_col).cast("bigint"))
                  .drop("_part", "_local", "_offset"))


def running_totals(df: DataFrame, group: str, order_by: str, value: str, total_col: str = "total") -> DataFrame:
    """``df`` with the sum of ``value`` over the rows of its ``group`` up to and including the row.

    Like ``dense_row_ids``, partial sums per range of the order are brought together instead of the rows themselves.
    """
    ranged = cut_lineage(df.repartitionByRange(group, order_by).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
                     .select(group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(group, "_part").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(offsets, [group, "_part"]).withColumn(total_col, F.sum(value).over(within) + F.col("_offset")).drop("_part", "_offset")

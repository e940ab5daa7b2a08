"""Dimensional-model operators: deduplicated type-2 dimensions, incremental loads, snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import end_of_time


def scd2_dimension(log: DataFrame, key: Sequence[str], ts: str, tiebreak: Sequence[str],
                   valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Type-2 dimension from an append-only change log, in one shuffle on the key.

    Exact repeated rows count once; every other row is a version valid over
    ``[ts, next version's ts)``, the last until 2199-12-31. Versions with equal ``ts`` are ordered by
    ``tiebreak`` (ascending, null first) and then by the remaining columns, so the order is total;
    all but the last of them get an empty interval. Duplicates are adjacent in that order, so
    they are removed inside the same window partition instead of with a separate shuffle.
    """
    rest = [c for c in log.columns if c not in (*key, ts, *tiebreak)]
    order = [F.col(ts).asc()] + [F.col(c).asc_nulls_first() for c in (*tiebreak, *rest)]
    w = Window.partitionBy(*key).orderBy(*order)
    same_as_prev = F.lit(True)
    for c in log.columns:
        same_as_prev = same_as_prev & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    distinct_versions = (log.withColumn("_dup", (F.row_number().over(w) > 1) & same_as_prev)
                            .filter(~F.col("_dup")).drop("_dup"))
    return (distinct_versions.withColumn(valid_from, F.col(ts))
            .withColumn(valid_to, F.coalesce(F.lead(F.col(ts)).over(w), end_of_time())))


def latest_version(log: DataFrame, key: Sequence[str], ts: str, tiebreak: Sequence[str]) -> DataFrame:
    """Current state of a change log: the greatest ``ts``; ties go to the last under ``tiebreak``.

    Consistent with ``scd2_dimension``: the row chosen is the dimension's last version.
    """
    rest = [c for c in log.columns if c not in (*key, ts, *tiebreak)]
    order = [F.col(ts).desc()] + [F.col(c).desc_nulls_last() for c in (*tiebreak, *rest)]
    w = Window.partitionBy(*key).orderBy(*order)
    return log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def table_is_empty(spark: SparkSession, path: str) -> bool:
    """True when no table is stored at ``path`` or it holds no rows."""
    try:
        return spark.read.parquet(path).limit(1).count() == 0
    except Exception as exc:  # missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return True
        raise


def incremental_append(new_rows: DataFrame, target_path: str, ts: str, strict: bool = True,
                       unique_key: Sequence[str] | None = None, extra: dict[str, Column] | None = None,
                       key_determines_ts: bool = False) -> int:
    """Appends to the stored table the rows newer than its high-water mark; returns rows appended.

    A missing or empty target is a first load and takes everything. With ``strict`` the mark is
    exclusive (``ts > max``), otherwise inclusive (``ts >= max``) and rows whose ``unique_key`` is
    already stored are removed. The mark is one scalar, so the filter reaches the scan. When the
    key is derived from ``ts`` (``key_determines_ts``), only stored rows at or after the mark can
    share a key with the batch, so the anti join reads just those instead of the whole table.
    """
    spark = new_rows.sparkSession
    batch = new_rows
    if not table_is_empty(spark, target_path):
        stored = spark.read.parquet(target_path)
        mark = stored.agg(F.max(ts)).first()[0]
        if mark is not None:
            batch = batch.filter(F.col(ts) > F.lit(mark)) if strict else batch.filter(F.col(ts) >= F.lit(mark))
        if unique_key:
            keys = stored
            if key_determines_ts and mark is not None:
                keys = stored.filter(F.col(ts) >= F.lit(mark))
            batch = batch.join(keys.select(*unique_key), list(unique_key), "left_anti")
    for name, value in (extra or {}).items():
        batch = batch.withColumn(name, value)
    batch = batch.cache()
    appended = batch.count()
    batch.write.mode("append").parquet(target_path)
    batch.unpersist()
    return appended


def append_new_versions(log: DataFrame, key: Sequence[str], ts: str, tiebreak: Sequence[str], where: Column,
                        changes: dict[str, Column]) -> DataFrame:
    """A changed copy of the latest version of the chosen keys (to be appended to the log)."""
    latest = latest_version(log.filter(where), key, ts, tiebreak)
    return latest.withColumns(changes).select(*log.columns)


def snapshot_scd2(history: DataFrame | None, current: DataFrame, key: str, updated_at: str, run_ts: Column,
                  valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """One snapshot run over a full extract: history rows with ``[valid_from, valid_to)``, open rows null-ended.

    A key without an open row opens one at its ``updated_at``; a later ``updated_at`` closes the
    open row at that time and opens a new one; a key missing from the extract has its open row
    closed at ``run_ts``. Changes without a later ``updated_at`` are not recorded. Closed rows are
    carried over unchanged, so the result replaces the stored history.
    """
    cols = current.columns
    null_ts = F.lit(None).cast("timestamp_ntz")
    if history is None:
        return current.withColumn(valid_from, F.col(updated_at)).withColumn(valid_to, null_ts)
    closed = history.filter(F.col(valid_to).isNotNull())
    open_rows = history.filter(F.col(valid_to).isNull())
    seen = current.select(F.col(key).alias("_k"), F.col(updated_at).alias("_new_ts"))
    kept = open_rows.join(seen, open_rows[key] == seen["_k"], "left")
    close_at = (F.when(F.col("_k").isNull(), run_ts)
                 .when(F.col("_new_ts") > F.col(updated_at), F.col("_new_ts")).otherwise(null_ts))
    kept = kept.withColumn(valid_to, close_at).select(*cols, valid_from, valid_to)
    open_ts = open_rows.select(F.col(key).alias("_k"), F.col(updated_at).alias("_open_ts"))
    opened = (current.join(open_ts, current[key] == open_ts["_k"], "left")
                     .filter(F.col("_k").isNull() | (F.col(updated_at) > F.col("_open_ts")))
                     .select(*cols).withColumn(valid_from, F.col(updated_at)).withColumn(valid_to, null_ts))
    return closed.select(*cols, valid_from, valid_to).unionByName(kept).unionByName(opened)

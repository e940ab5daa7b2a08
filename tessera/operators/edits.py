"""Table edits as DataFrame -> DataFrame functions, and history queries over a load log.

An edit returns the new table contents; callers write it to a new location (a new table version)
instead of overwriting files the plan still reads. History is an ordinary table of log rows with
``load_id``, ``loaded_at`` and ``op`` (``insert``, ``update``, ``delete``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.windows import dense_row_ids


def upsert_rows(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every batch row (whole rows replace, nulls included) plus target rows whose key is not in the batch."""
    kept = target.join(rows.select(*key), list(key), "left_anti")
    return rows.unionByName(kept)


def insert_if_absent(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(result, conflicts)``: target plus batch rows with new keys; conflicts are the batch keys already present."""
    new = rows.join(target.select(*key), list(key), "left_anti")
    conflicts = rows.join(target.select(*key), list(key), "left_semi").select(*key).distinct()
    result = (target.withColumn("outcome", F.lit("kept"))
                    .unionByName(new.withColumn("outcome", F.lit("inserted"))))
    return result, conflicts


def patch_rows(target: DataFrame, patches: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Overwrites only ``columns`` of target rows that have a patch (patch nulls included)."""
    p = patches.select(*key, *[F.col(c).alias(f"_patch_{c}") for c in columns]).withColumn("_patched", F.lit(True))
    joined = target.join(p, list(key), "left")
    out = joined.withColumns({c: F.when(F.col("_patched"), F.col(f"_patch_{c}")).otherwise(F.col(c)) for c in columns})
    return out.select(*target.columns)


def delete_keys(target: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key is not listed; deleting an absent key does nothing."""
    return target.join(keys.select(*key), list(key), "left_anti")


def delete_where(target: DataFrame, cond: Column) -> DataFrame:
    """Deletes rows where ``cond`` is true; unknown (null) keeps the row."""
    return target.filter(~F.coalesce(cond, F.lit(False)))


def update_where(target: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Conditional update in one projection: ``when(cond, new).otherwise(old)`` per assigned column."""
    hit = F.coalesce(cond, F.lit(False))
    return target.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def insert_auto_id(target: DataFrame, rows: DataFrame, id_col: str, order_by: Sequence[Column],
                   new_id: str = "new_id") -> DataFrame:
    """The new rows with ids continuing after the target's largest id, gap-free in ``order_by`` order."""
    top = target.agg(F.max(id_col)).first()[0] or 0
    return dense_row_ids(rows, order_by, id_col=new_id, start=int(top) + 1)


def change_log(snapshots: DataFrame, key: str, load_col: str, columns: Sequence[str]) -> DataFrame:
    """Inserts, updates and deletes between consecutive full snapshots, in one join.

    ``snapshots`` holds every snapshot's rows with its 1-based ``load_col``. Each row is matched
    with the same key in the previous snapshot (a full outer join on key and load number): no
    previous row is an insert, a changed row an update, and a previous row with no current row a
    delete carrying the previous values. Unchanged rows give nothing.
    """
    last_load = snapshots.agg(F.max(load_col)).first()[0] or 0
    cur = snapshots.select(F.col(key).alias("_k"), F.col(load_col).alias("_load"),
                           *[F.col(c).alias(f"_c_{c}") for c in columns], F.lit(True).alias("_in_cur"))
    prev = snapshots.filter(F.col(load_col) < last_load).select(
        F.col(key).alias("_k"), (F.col(load_col) + 1).alias("_load"),
        *[F.col(c).alias(f"_p_{c}") for c in columns], F.lit(True).alias("_in_prev"))
    j = cur.join(prev, ["_k", "_load"], "full_outer")
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~F.col(f"_c_{c}").eqNullSafe(F.col(f"_p_{c}"))
    op = (F.when(F.col("_in_prev").isNull(), "insert")
           .when(F.col("_in_cur").isNull(), "delete")
           .when(changed, "update"))
    out = j.withColumn("op", op).filter(F.col("op").isNotNull())
    values = [F.when(F.col("op") == "delete", F.col(f"_p_{c}")).otherwise(F.col(f"_c_{c}")).alias(c) for c in columns]
    return out.select(F.col("_load").cast("int").alias(load_col), "op", *values)


def read_as_of(log: DataFrame, key: str, columns: Sequence[str], as_of: Column, load_col: str = "load_id",
               ts_col: str = "loaded_at") -> DataFrame:
    """Table state at ``as_of`` (inclusive): each key's last log row up to then, unless it is a delete."""
    w = Window.partitionBy(key).orderBy(F.col(load_col).desc())
    last = (log.filter(F.col(ts_col) <= as_of).withColumn("_rn", F.row_number().over(w))
               .filter(F.col("_rn") == 1))
    return last.filter(F.col("op") != "delete").select(*columns)


def load_history(log: DataFrame, loads: DataFrame, load_col: str = "load_id", ts_col: str = "loaded_at") -> DataFrame:
    """Per load: time, parent load, operation, rows added, updated and deleted, and the running total.

    ``loads`` lists every load, so one that changed nothing has a row too. The grouping shrinks the log to
    one row per load before the (tiny) ordered window runs.
    """
    changes = log.groupBy(load_col).agg(
        F.count_if(F.col("op") == "insert").alias("added"),
        F.count_if(F.col("op") == "update").alias("updated"),
        F.count_if(F.col("op") == "delete").alias("deleted"))
    per_load = loads.select(load_col, ts_col).join(changes, load_col, "left").fillna(0, ["added", "updated", "deleted"])
    w = Window.orderBy(load_col)
    running = Window.orderBy(load_col).rowsBetween(Window.unboundedPreceding, 0)
    return per_load.select(
        load_col, ts_col, F.lag(load_col).over(w).alias("parent_load_id"),
        F.when((F.col("updated") == 0) & (F.col("deleted") == 0), "append").otherwise("overwrite").alias("operation"),
        F.col("added").cast("bigint").alias("added"), F.col("updated").cast("bigint").alias("updated"),
        F.col("deleted").cast("bigint").alias("deleted"),
        F.sum(F.col("added") - F.col("deleted")).over(running).cast("bigint").alias("total_rows"))

"""Data-quality checks. A row check returns its violating rows; an empty result passes.

``quality_report`` fuses the row checks of one table into a single aggregation of ``count_if``
columns (one scan per table, not one per check) and unions the checks that need a grouping or a
join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import ntz


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows with a null in ``col``."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null values (tuples) occurring more than once, with their counts."""
    present = df
    for c in cols:
        present = present.filter(F.col(c).isNotNull())
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Non-null values outside the accepted list."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is below 1 (so 0.5 fails); nulls pass."""
    return df.filter(F.col(col) < 1)


def any_null(df: DataFrame) -> Column:
    """True when any column of the row is null."""
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(c).isNull()
    return cond


def check_no_nulls(df: DataFrame) -> DataFrame:
    """Rows with a null in any column."""
    return df.filter(any_null(df))


def check_created_before(child: DataFrame, parent: DataFrame, on: str, child_ts: str, parent_ts: str) -> DataFrame:
    """Child rows dated at or before their parent's creation (equi-join with a theta residual)."""
    p = parent.select(F.col(on).alias("_pk"), F.col(parent_ts))
    return child.join(p, (child[on] == p["_pk"]) & (child[child_ts] <= p[parent_ts])).drop("_pk")


def check_freshness(df: DataFrame, ts: str, now: str, warn_seconds: int = 3600, error_seconds: int = 86400) -> DataFrame:
    """Grades the age of the newest row: pass up to ``warn``, warn up to ``error``, else error."""
    newest = df.agg(F.max(ts).alias("max_loaded_at"))
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), ntz(now))
    status = (F.when(F.col("age_seconds").isNull(), "error")
               .when(F.col("age_seconds") <= warn_seconds, "pass")
               .when(F.col("age_seconds") <= error_seconds, "warn").otherwise("error"))
    return newest.withColumn("age_seconds", age.cast("bigint")).withColumn("status", status)


@dataclass
class RowCheck:
    """A named check counted as rows meeting ``violates`` in one table."""
    name: str
    violates: Column


def quality_report(row_checks: Sequence[tuple[DataFrame, Sequence[RowCheck]]],
                   counted: Sequence[tuple[str, DataFrame]] = ()) -> DataFrame:
    """Failure count and status per check.

    ``row_checks`` pairs a table with checks that are counted in one fused aggregation per table;
    ``counted`` pairs a name with a DataFrame whose row count is the failure count (unique and
    relationship checks).
    """
    parts = []
    for df, checks in row_checks:
        wide = df.agg(*[F.count_if(c.violates).alias(f"c{i}") for i, c in enumerate(checks)])
        stack = F.explode(F.array(*[F.struct(F.lit(c.name).alias("test_name"), F.col(f"c{i}").alias("failures"))
                                    for i, c in enumerate(checks)]))
        parts.append(wide.select(stack.alias("_t")).select("_t.test_name", "_t.failures"))
    for name, violations in counted:
        parts.append(violations.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"),
                                                                                  "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test_name", F.col("failures").cast("bigint").alias("failures"),
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


LIFECYCLE_STATUSES = ["Processing", "Cancelled", "Shipped", "Complete", "Returned"]


def check_order_lifecycle(orders: DataFrame) -> DataFrame:
    """Orders whose step times contradict their status or take too long; the first broken rule is the reason.

    Required steps: Processing and Cancelled none; Shipped a ship time; Complete also delivery;
    Returned also return. Rules in order: unknown_status, missing_step, extra_step, out_of_order
    (present times must run created <= shipped <= delivered <= returned) and slow_step (shipping,
    delivery and return take 3, 5 and 3 days or more).
    """
    status = F.col("status")
    shipped, delivered, returned = F.col("shipped_at"), F.col("delivered_at"), F.col("returned_at")
    needs_ship = status.isin("Shipped", "Complete", "Returned")
    needs_delivery = status.isin("Complete", "Returned")
    needs_return = status == "Returned"
    missing = ((needs_ship & shipped.isNull()) | (needs_delivery & delivered.isNull())
               | (needs_return & returned.isNull()))
    extra = ((~needs_ship & shipped.isNotNull()) | (~needs_delivery & delivered.isNotNull())
             | (~needs_return & returned.isNotNull()))
    times = [F.col("created_at"), shipped, delivered, returned]
    out_of_order = F.lit(False)
    for i in range(len(times)):
        for j in range(i + 1, len(times)):
            out_of_order = out_of_order | F.coalesce(times[i] > times[j], F.lit(False))

    def slower(a: Column, b: Column, days: int) -> Column:
        return F.coalesce(b >= a + F.expr(f"INTERVAL {days} DAYS"), F.lit(False))

    slow = slower(F.col("created_at"), shipped, 3) | slower(shipped, delivered, 5) | slower(delivered, returned, 3)
    reason = (F.when(~status.isin(LIFECYCLE_STATUSES) | status.isNull(), "unknown_status")
               .when(missing, "missing_step").when(extra, "extra_step")
               .when(out_of_order, "out_of_order").when(slow, "slow_step"))
    return orders.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("order_id", "status", "reason")

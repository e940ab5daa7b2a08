"""Join operators: point-in-time (as-of interval) join, calendar flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def point_in_time_join(facts: DataFrame, dim: DataFrame, key: Sequence[tuple[str, str]], ts: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       how: str = "inner") -> DataFrame:
    """Facts joined to the dimension version valid at the fact time: ``valid_from <= ts < valid_to``.

    An equi-join on the key with a range residual; Spark plans it as a hash or sort-merge join
    on the key, so the cost grows with the versions per key, which a type-2 dimension keeps small.
    ``key`` pairs a fact column with a dimension column.
    """
    cond = None
    for fact_col, dim_col in key:
        c = facts[fact_col] == dim[dim_col]
        cond = c if cond is None else cond & c
    cond = cond & (dim[valid_from] <= facts[ts]) & (facts[ts] < dim[valid_to])
    return facts.join(dim, cond, how)


def flag_calendar_dates(df: DataFrame, ts: str, calendar: DataFrame, calendar_date: str, offset_days: int,
                        flag: str) -> DataFrame:
    """Adds ``flag``: true when the calendar date of ``ts`` equals a calendar date plus ``offset_days``.

    A left join against the distinct shifted calendar dates, so every row appears exactly once.
    """
    shifted = (calendar.select(F.date_add(F.col(calendar_date), offset_days).alias("_flag_date"))
                       .distinct().withColumn("_hit", F.lit(True)))
    out = df.join(shifted, F.to_date(df[ts]) == shifted["_flag_date"], "left")
    return out.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_flag_date", "_hit")


def enrich_with_parent(child: DataFrame, parent: DataFrame, on: str, child_updated: str, parent_updated: str,
                       updated_at: str = "updated_at") -> DataFrame:
    """Left join that keeps orphans; ``updated_at`` is the later of both sides (an orphan keeps its own)."""
    joined = child.join(parent, on, "left")
    return joined.withColumn(updated_at, F.greatest(F.col(child_updated), F.col(parent_updated)))


def semi(df: DataFrame, other: DataFrame, on: Sequence[str] | Column) -> DataFrame:
    """Rows of ``df`` with a match in ``other``; never duplicates rows."""
    return df.join(other, on, "left_semi")


def anti(df: DataFrame, other: DataFrame, on: Sequence[str] | Column) -> DataFrame:
    """Rows of ``df`` without a match in ``other``."""
    return df.join(other, on, "left_anti")


def interval_join(points: DataFrame, at: str, intervals: DataFrame, first: str, last: str) -> DataFrame:
    """Every row of ``points`` with each row of ``intervals`` for which ``first <= at <= last`` (whole numbers).

    Intervals may overlap, leave gaps and differ widely in length. Each is listed under one or two bins of the next power
    of two above its length, and each point under its bin of every width in use, so the join is one on equal bins. Nulls
    and intervals that end before they begin match nothing.
    """
    width = F.length(F.bin(F.col(last) - F.col(first)))     # in bits
    binned = (intervals.filter(F.col(first) <= F.col(last)).withColumn("_width", width.cast("int"))
              .withColumn("_bin", F.explode(F.expr(f"sequence(shiftright(`{first}`, _width), shiftright(`{last}`, _width))"))))
    widths = [r[0] for r in binned.select("_width").distinct().collect()]      # 64 at most
    if not widths:
        return points.join(intervals, F.lit(False))
    bins = F.explode(F.array(*[F.struct(F.lit(w).alias("_width"), F.shiftright(F.col(at).cast("bigint"), w).alias("_bin")) for w in widths]))
    spread = points.withColumn("_in", bins).select("*", "_in._width", "_in._bin").drop("_in")
    return spread.join(binned, ["_width", "_bin"]).filter(F.col(at).between(F.col(first), F.col(last))).drop("_width", "_bin")

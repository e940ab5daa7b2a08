"""Relational building blocks: column names and types, null filling, flattening, samples and weighted draws."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.joins import interval_join
from tessera.operators.windows import dense_row_ids, running_totals

# Samples up to this size are a top-k; larger ones use a distributed numbering.
TOP_K_SAMPLE_LIMIT = 100_000


def normalize_column_names(df: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Lower-cases names and removes spaces; ``overrides`` renames specific columns (e.g. ``_c0``)."""
    overrides = overrides or {"_c0": "rec_id"}
    return df.withColumnsRenamed({c: overrides.get(c, re.sub(r"\s+", "", c.lower())) for c in df.columns})


def fill_by_type(df: DataFrame) -> DataFrame:
    """Fills nulls by column type: integers and decimals 0, floating point 0.0, strings empty text.

    One projection driven by the schema; other types (timestamps, booleans) keep their nulls.
    """
    cols = []
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
            cols.append(F.coalesce(F.col(f.name), F.lit(0).cast(t)).alias(f.name))
        elif isinstance(t, (T.FloatType, T.DoubleType)):
            cols.append(F.coalesce(F.col(f.name), F.lit(0.0).cast(t)).alias(f.name))
        elif isinstance(t, T.StringType):
            cols.append(F.coalesce(F.col(f.name), F.lit("")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def conform_schema(df: DataFrame, types: dict[str, str], formats: dict[str, str] | None = None) -> DataFrame:
    """Copies a table into declared types: ``try_cast`` per column, or a datetime pattern for the
    columns in ``formats`` (values that do not convert become null)."""
    formats = formats or {}
    cols = []
    for c in df.columns:
        if c in formats:
            cols.append(F.try_to_timestamp(F.col(c), F.lit(formats[c])).cast(types.get(c, "timestamp")).alias(c))
        elif c in types:
            cols.append(F.col(c).try_cast(types[c]).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def normalize_nested(df: DataFrame, levels: dict[str, tuple[Sequence[str], str]]) -> dict[str, DataFrame]:
    """Splits nested records into one table per level.

    ``levels`` maps a table name to (parent key columns to carry, array-of-struct column); each
    table holds the carried keys and one row per array element (``inline``).
    """
    return {name: df.select(*keys, F.inline(F.col(array_col))) for name, (keys, array_col) in levels.items()}


def sample_rows(df: DataFrame, key: str, n: int | None = None, fraction: float | None = None, seed: int = 0,
                total: int | None = None) -> DataFrame:
    """Exact-size sample without replacement, repeatable for a seed.

    Rows are ranked by a seeded hash of the key; ``n`` keeps the first ``n`` and ``fraction`` keeps
    ``floor(count * fraction)`` rows. Small samples are a top-k; large ones number the rows in
    hash order across partitions and keep the first ``n``, so no single task holds the sample.
    """
    score = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    if n is None:
        count = total if total is not None else df.count()
        n = int(count * (fraction or 0.0))
    if n <= TOP_K_SAMPLE_LIMIT:
        return df.orderBy(score, F.col(key)).limit(n)
    numbered = dense_row_ids(df.withColumn("_score", score), [F.col("_score"), F.col(key)], id_col="_pos")
    return numbered.filter(F.col("_pos") <= n).drop("_score", "_pos")


#: Draws are whole numbers below this.
DRAWS = 1 << 50


def uniform_draw(seed: int, label: str, *keys: str) -> Column:
    """A repeatable whole number in ``[0, DRAWS)``, drawn evenly and independently per ``seed``, ``label`` and key."""
    text = F.md5(F.concat_ws(":", F.lit(f"{seed}:{label}"), *[F.col(k).cast("string") for k in keys]))
    return F.pmod(F.conv(F.substring(text, 1, 15), 16, 10).cast("bigint"), F.lit(DRAWS))


def weighted_assign(df: DataFrame, key: str, choices: DataFrame, choice_key: str, weight: str, seed: int = 0,
                    group: str | None = None, shares: dict[str, float] | None = None) -> DataFrame:
    """Gives every row of ``df`` one row of ``choices``, drawn in proportion to ``weight``.

    With ``shares``, each value of ``group`` gets its share of the draws, and weights count within the group; groups
    without a share are never drawn. The running totals of the weights cut the range of draws into intervals, and a draw
    finds its interval by a join on bins, so both tables may be large. Choices need a positive weight.
    """
    usable = choices.filter(F.col(weight) > 0).withColumn("_group", F.col(group).cast("string") if shares else F.lit("all"))
    usable = usable.withColumn("_weight", F.col(weight).cast("decimal(28,10)"))
    totals = {r[0]: r[1] for r in usable.groupBy("_group").agg(F.sum("_weight")).collect() if not shares or r[0] in shares}
    if not totals:
        raise ValueError("no choice has a positive weight and a share")
    share = {name: (shares[name] if shares else 1.0) for name in sorted(totals)}
    begin, bounds = 0.0, {}
    for name, part in share.items():
        bounds[name] = (round(begin * DRAWS), round((begin + part / sum(share.values())) * DRAWS))
        begin += part / sum(share.values())
    bounds[name] = (bounds[name][0], DRAWS)
    table = df.sparkSession.createDataFrame([(n, *bounds[n], totals[n]) for n in totals], "_group string, _from bigint, _to bigint, _all decimal(38,10)")
    summed = running_totals(usable.join(table, "_group"), "_group", choice_key, "_weight", "_reached")

    def place(reached: Column) -> Column:
        return F.col("_from") + F.floor((reached / F.col("_all")).cast("double") * (F.col("_to") - F.col("_from")).cast("double"))

    cut = summed.withColumn("_first", place(F.col("_reached") - F.col("_weight"))).withColumn("_last", place(F.col("_reached")) - 1)
    drawn = df.withColumn("_draw", uniform_draw(seed, "weighted_assign", key))
    return interval_join(drawn, "_draw", cut.select(*choices.columns, "_first", "_last"), "_first", "_last").drop("_draw", "_first", "_last")


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per key for tables whose rows sharing a key are exact copies.

    A full-row distinct is a hash aggregation that removes copies map-side before the shuffle;
    keeping the first row per key instead would need a sort aggregation for text columns.
    """
    return df.distinct()

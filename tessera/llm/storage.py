"""Intermediate tables of multi-step operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_path

#: Words of the fixed-size id filter; each holds 64 bits.
FILTER_WORDS = 1 << 18


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps then start from files that outlive any executor, and Spark knows the table's size.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer form of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def split_by_ids(df: DataFrame, id_col: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose id may be in ``wanted`` (one bigint column), and rows whose id is not.

    The wanted ids are folded into a bit field of fixed size, so what is broadcast never grows with the
    data, and the second part needs no shuffle. Ids that share a bit are in the first part too; an exact
    join must follow there. Rows without an id are in the second part.
    """
    def word(name: str) -> Column:
        return F.floor(F.pmod(F.col(f"`{name}`"), F.lit(FILTER_WORDS * 64)) / 64).cast("int")

    name, at, bits = wanted.columns[0], unused(df, "_word"), unused(df, "_bits")
    folded = (wanted.select(word(name).alias(at), F.pmod(F.col(f"`{name}`"), F.lit(64)).cast("int").alias("bit"))
                    .groupBy(at).agg(F.expr("bit_or(shiftleft(1L, bit))").alias(bits)))
    # At most FILTER_WORDS rows of 12 bytes.
    marked = df.withColumn(at, word(id_col)).join(F.broadcast(folded), at, "left")
    may = F.coalesce(F.expr(f"getbit({bits}, cast(pmod(`{id_col}`, 64L) as int)) = 1"), F.lit(False))
    return marked.filter(may).drop(at, bits), marked.filter(~may).drop(at, bits)


def keep_ids(df: DataFrame, id_col: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose id may be in ``wanted``; see ``split_by_ids``."""
    return split_by_ids(df, id_col, wanted)[0]


def without_ids(df: DataFrame, id_col: str, unwanted: DataFrame) -> DataFrame:
    """``df`` without the rows whose id is in ``unwanted`` (one bigint column). Rows without an id stay."""
    gone = unused(df, "_gone")
    unwanted = unwanted.toDF(gone)
    unwanted = stored(unwanted.filter(F.col(gone).isNotNull()).distinct(), "unwanted-ids")
    maybe, rest = split_by_ids(df, id_col, unwanted)
    return rest.unionByName(maybe.join(unwanted, F.col(id_col) == F.col(gone), "left_anti"))

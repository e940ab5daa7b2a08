"""User-defined functions: vectorised (Arrow-batched) Python functions callable from SQL and DataFrames.

Python is the slow path; these exist for rules a user writes in Python. They are pandas UDFs, so
rows cross into Python in Arrow batches, never one at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, IntegerType, StringType


@pandas_udf(StringType())
def case_by_length(names: pd.Series) -> pd.Series:
    """Upper case for text longer than 10 characters (spaces count), lower case otherwise; null stays null."""
    long = names.str.len() > 10
    return names.where(names.isna(), names.str.lower().where(~long, names.str.upper()))


def register_sql_function(spark: SparkSession, name: str, fn) -> None:
    """Makes a (pandas) UDF callable by ``name`` from SQL text."""
    spark.udf.register(name, fn)


@pandas_udf(BooleanType())
def has_long_abbreviation(text: pd.Series) -> pd.Series:
    """True when the text holds '(' + five or more ASCII letters + ')'; null text is false."""
    return text.str.contains(r"\([A-Za-z]{5,}\)", regex=True, na=False)


@pandas_udf(IntegerType())
def page_count(comments: pd.Series) -> pd.Series:
    """The number in the first 'N pages' of the text, else 0 (null text gives 0)."""
    found = comments.str.extract(r"([0-9]+) pages", expand=False)
    return pd.to_numeric(found, errors="coerce").fillna(0).astype("int32")


def typed_column_udf(df: DataFrame, column: str, fn, name: str) -> DataFrame:
    """Adds ``name`` = ``fn(column)`` for a pandas UDF ``fn``."""
    return df.withColumn(name, fn(F.col(column)))


def apply_udf(fn, *cols: str | Column) -> Column:
    """Applies a UDF to columns given by name or as Columns."""
    return fn(*[F.col(c) if isinstance(c, str) else c for c in cols])

"""Text and JSON Column helpers: tokens, money parsing, number extraction, strict casts, JSON checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters and digits; used for every text field of the search index.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: str | Column) -> Column:
    """Lower-cased tokens of a text column as an array (null text gives null)."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def try_cast(c: str | Column, type_name: str) -> Column:
    """``try_cast``: null instead of an error when the value does not convert."""
    return _col(c).try_cast(type_name)


def parse_money(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Money text such as ``$1,250.00`` as a decimal; null when the rest is not a number."""
    cleaned = F.regexp_replace(_col(c), r"[$,]", "")
    return cleaned.try_cast(f"decimal({precision},{scale})")


def extract_int(c: str | Column, pattern: str, default: int | None = None, group: int = 1) -> Column:
    """The first match of ``pattern``'s group as an integer; ``default`` (or null) without a match."""
    found = F.regexp_extract(_col(c), pattern, group)
    value = F.when(found == "", F.lit(None)).otherwise(found).try_cast("int")
    if default is None:
        return F.when(_col(c).isNull(), F.lit(None).cast("int")).otherwise(value)
    return F.coalesce(value, F.lit(default).cast("int"))


def blank_to_null(c: str | Column) -> Column:
    """Text without surrounding white space of any kind, with empty or blank text as null."""
    t = F.btrim(_col(c), F.lit(" \t\n\r\f\x0b"))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def json_kind(c: str | Column) -> Column:
    """Top-level kind of a JSON text: 'OBJECT', 'ARRAY', a scalar type name, or null when invalid."""
    schema = F.schema_of_variant(F.try_parse_json(_col(c)))
    return F.when(schema.startswith("OBJECT"), F.lit("OBJECT")).when(
        schema.startswith("ARRAY"), F.lit("ARRAY")).otherwise(schema)


def is_json_object(c: str | Column) -> Column:
    """True when the text parses as a JSON object; false for other JSON, invalid text or null."""
    return F.coalesce(F.schema_of_variant(F.try_parse_json(_col(c))).startswith("OBJECT"), F.lit(False))


def is_json_array(c: str | Column) -> Column:
    """True when the text parses as a JSON array."""
    return F.coalesce(F.schema_of_variant(F.try_parse_json(_col(c))).startswith("ARRAY"), F.lit(False))


def variant_integer(v: Column, path: str) -> Column:
    """The value at ``path`` of a variant when it is a JSON integer (not a quoted or decimal number)."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "BIGINT", F.try_variant_get(v, path, "bigint"))

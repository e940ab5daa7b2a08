"""Hash keys built from columns: surrogate keys, Data Vault hash keys and hashdiffs, business numbers.

All are native Column expressions (``md5`` over ``concat_ws``), so they stay inside whole-stage
code generation. Null parts are written as a marker before joining, because ``concat_ws`` would
otherwise skip them and make ``(a, null)`` collide with ``(null, a)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "<null>"
SEPARATOR = "||"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 (32 lower-case hex digits) of the columns in the given order, null matching null.

    Two rows get the same key exactly when every listed column is equal (null equal to null).
    Text is used as given: no trimming or case change.
    """
    texts = [_col(c).cast("string") for c in cols]
    # The length before each part keeps parts from running together, and tells null from any text.
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("n")) for t in texts]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def vault_hash(*cols: str | Column) -> Column:
    """Data Vault hash key of a single or composite business key.

    Each part is cast to text, trimmed and upper-cased; null or empty parts become the null
    marker. The key is null when every part is null or empty. Order and repeats of parts matter.
    """
    parts = [F.nullif(F.upper(F.trim(_col(c).cast("string"))), F.lit("")) for c in cols]
    all_missing = None
    for p in parts:
        all_missing = p.isNull() if all_missing is None else (all_missing & p.isNull())
    joined = F.md5(F.concat_ws(SEPARATOR, *[F.coalesce(p, F.lit(NULL_MARK)) for p in parts]))
    return F.when(all_missing, F.lit(None).cast("string")).otherwise(joined)


def hashdiff(payload: dict[str, Column]) -> Column:
    """Payload hash for change detection: columns sorted by name, case and spaces kept, never null."""
    parts = [F.coalesce(payload[name].cast("string"), F.lit(NULL_MARK)) for name in sorted(payload)]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def business_number(parts: list[str | Column], date_col: str | Column, width: int = 24) -> Column:
    """Keys and the ``yyyyMMdd`` of a date concatenated, right-padded with zeros to ``width`` digits, as a number.

    Null where a part is null or the text is no number of at most 38 digits.
    """
    text = F.concat(*[_col(p).cast("string") for p in parts], F.date_format(_col(date_col), "yyyyMMdd"))
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), F.lit("0")).try_cast("decimal(38,0)")


def money_text(c: str | Column, scale: int = 2) -> Column:
    """A number written with a fixed number of decimals (no grouping), for stable hashing."""
    return _col(c).cast(f"decimal(38,{scale})").cast("string")

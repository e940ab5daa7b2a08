"""Column builders shared by the operators and jobs."""

from tessera.functions.keys import business_number, hashdiff, money_text, surrogate_key, vault_hash
from tessera.functions.text import (
    blank_to_null,
    extract_int,
    is_json_array,
    is_json_object,
    parse_money,
    tokens,
    try_cast,
    variant_integer,
)
from tessera.functions.time import (
    end_of_time,
    epoch_seconds,
    from_epoch_seconds,
    instant_to_ntz,
    ntz,
    ntz_to_instant,
    parse_ntz,
    shift_date,
    time_parts,
)

__all__ = [
    "blank_to_null", "business_number", "end_of_time", "epoch_seconds", "extract_int",
    "from_epoch_seconds", "hashdiff", "instant_to_ntz", "is_json_array", "is_json_object",
    "money_text", "ntz", "ntz_to_instant", "parse_money", "parse_ntz", "shift_date",
    "surrogate_key", "time_parts", "tokens", "try_cast", "vault_hash", "variant_integer",
]

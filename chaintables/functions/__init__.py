"""Column-level building blocks shared by the operators."""

from chaintables.functions.hexnum import hex_digits, hex_to_bigint, hex_to_decimal_text
from chaintables.functions.jsonv import (
    field, has_key, is_json_null, json_list, json_text, parse_variant, select_parsed,
)
from chaintables.functions.names import norm_name

__all__ = [
    "hex_digits", "hex_to_bigint", "hex_to_decimal_text",
    "field", "has_key", "is_json_null", "json_list", "json_text", "parse_variant",
    "select_parsed", "norm_name",
]

"""JSON access on VARIANT columns with the wire's absent-versus-null rules.

Payloads are parsed once to VARIANT (malformed or too deep
text gives null) and read with ``variant_get``. A key that is absent gives SQL
NULL, while an explicit JSON null gives a variant for which ``is_variant_null``
is true, so "absent" and "null" stay distinguishable, which ``from_json`` cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _path(key: str) -> str:
    return "$" if key in ("", "$") else f"$.{key}"


def parse_variant(text, nesting: int | None = None) -> Column:
    """JSON text to VARIANT; null for malformed text or more than 1,000 levels of nesting.

    ``nesting`` raises that limit for callers that read no nested value: reading
    one copies it recursively, which overflows a thread's usual stack of 1 MB, and
    ends the executor, from about 1,200 levels on.
    """
    text = F.col(text) if isinstance(text, str) else text
    if nesting is None:
        return F.try_parse_json(text)
    return F.from_json(text, "variant", {"maxNestingDepth": str(nesting)})


def select_parsed(df: DataFrame, keep: list, **texts) -> DataFrame:
    """Select ``keep`` plus every JSON text of ``texts`` (name -> column) as VARIANT.

    Each payload is parsed once per row. The parse sits in a one-row
    generator because Catalyst inlines a projected expression into the filters
    and projections that read it (a filter pushed below a projection takes the
    aliased expression with it), which would parse a large payload again for
    every key tested. A generator's output is a plain attribute, so every later
    read shares the single parse.
    """
    parsed = F.struct(*[parse_variant(t).alias(name) for name, t in texts.items()])
    return df.select(*keep, F.inline(F.array(parsed)))


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as a variant (SQL NULL when absent)."""
    return F.try_variant_get(v, _path(key), "variant")


def has_key(v: Column, key: str) -> Column:
    """True when the object holds ``key`` (even with a JSON null value)."""
    return field(v, key).isNotNull()


def is_json_null(v: Column, key: str = "") -> Column:
    """True when the key is present and holds JSON null."""
    f = field(v, key)
    return f.isNotNull() & F.is_variant_null(f)


def is_json_string(x: Column) -> Column:
    return F.schema_of_variant(x) == F.lit("STRING")


def json_text(v: Column, key: str) -> Column:
    """A scalar copied as text (null when absent or JSON null)."""
    return F.try_variant_get(v, _path(key), "string")


def json_string_only(v: Column, key: str) -> Column:
    """Text of a JSON string value; null for any other JSON type."""
    f = field(v, key)
    return F.when(is_json_string(f), F.try_variant_get(f, "$", "string"))


# The same access rules as SQL expression text over a variant reference ``v``
# (a column or lambda variable name), for expressions built in one piece.

def sql_field(v: str, key: str) -> str:
    return f"try_variant_get({v}, '{_path(key)}', 'variant')"


def sql_has_key(v: str, key: str) -> str:
    return f"({sql_field(v, key)} IS NOT NULL)"


def sql_is_json_null(v: str, key: str) -> str:
    f = sql_field(v, key)
    return f"({f} IS NOT NULL AND is_variant_null({f}))"


#: Type for values that are only counted: a ``variant`` would copy each of them with all that it holds.
UNREAD = "struct<>"


def sql_members(v: str, key: str = "") -> str:
    """SQL: the keys of an object in a map without their values; null for any other JSON value."""
    return f"try_variant_get({v}, '{_path(key)}', 'map<string,{UNREAD}>')"


def sql_text(v: str, key: str) -> str:
    return f"try_variant_get({v}, '{_path(key)}', 'string')"


def sql_string_only(v: str, key: str) -> str:
    return f"CASE WHEN schema_of_variant({sql_field(v, key)}) = 'STRING' THEN {sql_text(v, key)} END"


def sql_list(v: str, key: str, element: str = "variant") -> str:
    return f"try_variant_get({v}, '{_path(key)}', 'array<{element}>')"


def json_list(v: Column, key: str, element: str = "variant") -> Column:
    """The array under ``key`` typed as ``array<element>``; null when absent or not an array."""
    return F.try_variant_get(v, _path(key), f"array<{element}>")

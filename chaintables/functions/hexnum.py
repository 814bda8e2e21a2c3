"""Hex quantity decoding as SQL expressions (no Python UDF).

On the wire, JSON-RPC integers are hex text: an optional ``0x``/``0X`` prefix
followed by hex digits of either case, of any width (uint256 values reach 78
decimal digits). Anything else — empty text, a bare ``0x``, blanks, signs,
underscores — decodes to null.

Three tiers keep the common case on the fast path:
  * up to 16 significant digits: ``conv`` (exact for unsigned 64-bit);
  * up to 31 digits: two ``conv`` limbs combined in ``decimal(38,0)``;
  * wider: a Horner fold over 4-digit chunks into base-10^9 limbs with
    ``aggregate``, then rendered as decimal text.

The rules are written once, as SQL expression text over a column reference,
and handed to Spark in one call per projection (``selectExpr`` / ``expr``):
the JVM parses and resolves the whole expression at once instead of
assembling it node by node from Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# For SQL text: the doubled backslash is one in the pattern. ``\\z`` is the very end; ``$`` would let a last newline pass.
HEX_PATTERN = r"^(0[xX])?[0-9a-fA-F]+\\z"

# 16^15, the weight of the high limb in the middle tier.
_SIXTEEN_POW_15 = "1152921504606846976"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def hex_digits_sql(t: str) -> str:
    """SQL: significant hex digits of valid hex text ``t`` ('' for zero); null when invalid."""
    return (f"CASE WHEN {t} RLIKE '{HEX_PATTERN}' "
            f"THEN trim(LEADING '0' FROM if(substr({t}, 2, 1) IN ('x', 'X'), substr({t}, 3), {t})) END")


def _wide_decimal_sql(d: str) -> str:
    """SQL: decimal text of hex digits ``d`` (no leading zeros, any length) via limbs.

    Each 4-digit chunk is folded into little-endian base-10^9 limbs:
    limb * 65536 + carry stays below 10^9 * 2^16 + 2^16 < 2^53, so the double
    division in the carry is exact. Limbs needed: 4*log10(2)/9 per hex digit,
    plus one of headroom.
    """
    chunks = f"CAST(ceil(length({d}) / 4) AS INT)"
    limbs = f"CAST(ceil(length({d}) * 0.1338D) + 1 AS INT)"
    chunk = f"CAST(conv(substr(lpad({d}, {chunks} * 4, '0'), hx_j * 4 + 1, 4), 16, 10) AS BIGINT)"
    t = "(hx_acc[hx_i] * 65536 + hx_s.carry)"
    mul_add = (f"named_struct('out', concat(hx_s.out, array({t} % 1000000000)), "
               f"'carry', CAST(floor({t} / 1000000000) AS BIGINT))")
    step = (f"aggregate(sequence(0, {limbs} - 1), "
            f"named_struct('out', CAST(array() AS ARRAY<BIGINT>), 'carry', {chunk}), "
            f"(hx_s, hx_i) -> {mul_add}, hx_s -> hx_s.out)")
    folded = (f"aggregate(sequence(0, {chunks} - 1), array_repeat(CAST(0 AS BIGINT), {limbs}), "
              f"(hx_acc, hx_j) -> {step})")
    text = f"array_join(transform(reverse({folded}), hx_x -> lpad(CAST(hx_x AS STRING), 9, '0')), '')"
    return f"regexp_replace({text}, '^0+', '')"


def decimal_text_sql(d: str) -> str:
    """SQL: decimal text of significant hex digits ``d`` (see ``hex_digits_sql``)."""
    high = f"CAST(conv(substr({d}, 1, length({d}) - 15), 16, 10) AS DECIMAL(20,0))"
    low = f"CAST(conv(substr({d}, length({d}) - 14, 15), 16, 10) AS DECIMAL(20,0))"
    middle = f"CAST({high} * CAST('{_SIXTEEN_POW_15}' AS DECIMAL(20,0)) + {low} AS DECIMAL(38,0))"
    return (f"CASE WHEN {d} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN length({d}) = 0 THEN '0' "
            f"WHEN length({d}) <= 16 THEN conv({d}, 16, 10) "
            f"WHEN length({d}) <= 31 THEN CAST({middle} AS STRING) "
            f"ELSE {_wide_decimal_sql(d)} END")


def bigint_sql(d: str) -> str:
    """SQL: signed 64-bit value of significant hex digits ``d``; null above 2^63-1."""
    return (f"CASE WHEN {d} IS NULL THEN CAST(NULL AS BIGINT) "
            f"WHEN length({d}) = 0 THEN CAST(0 AS BIGINT) "
            f"WHEN length({d}) <= 15 THEN CAST(conv({d}, 16, 10) AS BIGINT) "
            f"WHEN length({d}) = 16 THEN TRY_CAST(conv({d}, 16, 10) AS BIGINT) END")


def hex_digits(text: str) -> Column:
    """Significant hex digits of the hex-text column ``text``; null when invalid."""
    return F.expr(hex_digits_sql(quote(text)))


def hex_to_decimal_text(text: str) -> Column:
    """Exact unsigned decimal text of the hex-text column ``text``; null when malformed."""
    return F.expr(decimal_text_sql(f"({hex_digits_sql(quote(text))})"))


def hex_to_bigint(text: str) -> Column:
    """The hex-text column ``text`` as a signed 64-bit integer; null when malformed or
    above 2^63-1."""
    return F.expr(bigint_sql(f"({hex_digits_sql(quote(text))})"))


def decode_hex_columns(df: DataFrame, bigint=(), decimal=()) -> DataFrame:
    """Replace hex-text columns of ``df`` by their values, in two projections.

    Digits are extracted in one projection and decoded in the next; because
    each digits column is read several times by the decoder, Catalyst keeps
    the two projections apart, so every value is validated and stripped once
    and the generated code of each projection stays small.
    """
    bigint, decimal = set(bigint), set(decimal)
    targets = bigint | decimal
    digits = df.selectExpr(*[f"{hex_digits_sql(quote(c))} AS {quote(c)}" if c in targets
                             else quote(c) for c in df.columns])
    out = []
    for c in digits.columns:
        if c in bigint:
            out.append(f"{bigint_sql(quote(c))} AS {quote(c)}")
        elif c in decimal:
            out.append(f"{decimal_text_sql(quote(c))} AS {quote(c)}")
        else:
            out.append(quote(c))
    return digits.selectExpr(*out)

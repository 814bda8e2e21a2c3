"""Hex quantity decoding against Python's arbitrary-precision integers."""

from __future__ import annotations

import random
import re

from chaintables.functions.hexnum import hex_to_bigint, hex_to_decimal_text


def expected(h):
    if h is None or not re.fullmatch(r"(0[xX])?[0-9a-fA-F]+", h):
        return None, None
    v = int(re.sub("^0[xX]", "", h), 16)
    return str(v), (v if v < 2 ** 63 else None)


def test_hex_widths_and_malformed_text(spark):
    rng = random.Random(7)
    values = ["0x0", "0x", "", None, "0X1F", "zz", "0x00ff", " 0x1", "-0x1", "0x1_0", "ff",
              "0xFFFFFFFFFFFFFFFF", "0x7fffffffffffffff", "0x8000000000000000", "0x" + "f" * 64,
              "0x" + "f" * 31, "0x" + "f" * 32, "0x" + "0" * 40 + "1", "0x1" + "0" * 80, "0x0000"]
    for n in range(1, 90):
        for _ in range(3):
            values.append("0x" + "".join(rng.choice("0123456789abcdefABCDEF") for _ in range(n)))
    df = spark.createDataFrame([(v,) for v in values], "h string")
    rows = df.select("h", hex_to_decimal_text("h").alias("d"), hex_to_bigint("h").alias("b")).collect()
    assert len(rows) == len(values)
    for r in rows:
        assert (r.d, r.b) == expected(r.h), r.h


def test_uint256_max(spark):
    df = spark.createDataFrame([("0x" + "f" * 64,)], "h string")
    assert df.select(hex_to_decimal_text("h")).first()[0] == str(2 ** 256 - 1)

"""Canonical identifiers for pipeline, chain, network and mode names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_name(c) -> Column:
    """trim, lower-case, runs outside [a-z0-9] to one '_', strip '_', empty -> 'unknown'.

    Only ASCII letters and digits survive, so accented letters act as separators.
    """
    x = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(F.lower(F.trim(x)), r"[^a-z0-9]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(x.isNull() | (s == ""), F.lit("unknown")).otherwise(s)

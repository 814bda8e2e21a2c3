"""Keep an expensive projection from being evaluated again by later filters.

Catalyst pushes a filter below the projection that computes the columns it
reads, substituting the projected expressions into the filter; for an
expensive expression (a parsed payload, a call-tree expansion) that means it
is evaluated once in the filter and again in the projection. Passing the
columns through a one-row generator turns them into plain attributes, so
everything above reads the values computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame) -> DataFrame:
    """``df`` unchanged in rows and columns, with its projections computed once."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))

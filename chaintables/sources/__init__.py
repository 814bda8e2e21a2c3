"""Readers for the landed tables."""

from chaintables.sources.landing import TABLES, read_table

__all__ = ["TABLES", "read_table"]

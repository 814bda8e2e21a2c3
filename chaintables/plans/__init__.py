"""Run planning: names, chain lookup, ranges, request plans, heads and cursors."""

"""Reusable DataFrame operators: deduplication, type-2 history, keys,
as-of joins, hierarchies, quality checks, governance and roll-ups."""

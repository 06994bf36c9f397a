"""Column expressions: cleaning rules, generated columns and calendar helpers."""

"""Metrics and dashboard datasets computed on the star schema."""

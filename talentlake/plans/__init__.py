"""Warehouse plans: dimensions, facts, reports, metrics and dashboards."""

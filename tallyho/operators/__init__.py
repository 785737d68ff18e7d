"""Reusable DataFrame operators: aggregates, rankings, lookups, pair similarity, graphs, features, metrics, tables kept as changes."""

"""Aggregations and time-series analyses of the loaded lines."""

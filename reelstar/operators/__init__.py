"""Reusable DataFrame operators: filters, ranking, statistics, pivots, sketches, graphs and key joins."""

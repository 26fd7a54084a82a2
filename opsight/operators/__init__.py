"""Reusable DataFrame operators: table upkeep, joins, aggregates, statistics, models, series, text, graphs."""

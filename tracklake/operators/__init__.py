"""Reusable DataFrame operators: flattening, keyed merges, joins, rankings and graphs."""

"""Reusable DataFrame operators: reshape, keys, joins, spatial and statistics."""

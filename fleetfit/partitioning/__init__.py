"""Skew-tolerant window functions, joins and sorted group processing."""

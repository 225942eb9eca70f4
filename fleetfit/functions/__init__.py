"""Spark SQL expression builders shared across operators."""

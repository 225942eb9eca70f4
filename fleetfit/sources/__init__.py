"""Readers and writers for input tables, published tables, inventory dumps and history files."""

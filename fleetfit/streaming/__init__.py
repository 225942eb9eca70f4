"""Structured Streaming versions of the operators.

Each takes a streaming DataFrame from any source and publishes every micro-batch to a store exactly
once. By default a query processes all available data and stops; pass a ``trigger`` such as
``{"processingTime": "1 minute"}`` to keep it running.
"""

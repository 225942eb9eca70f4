"""Job entry points. Each takes ``(spark, data_dir, out_dir=None)`` and returns its main result.

``data_dir`` holds the input tables and is read-only. A job publishes its tables to ``out_dir``, or
to a new folder under ``spark.checkpoint.dir``. Tables published to ``out_dir`` override input
tables of the same name, so jobs can be chained by sharing an ``out_dir``.

The ``*_sql`` module next to a job module is a reference implementation in DuckDB SQL, independent
of the operators; the tests compare the results of the two.
"""

"""Read a JDBC table in parallel, partitioned into key ranges with roughly equal row counts.

Spark's ``partitionColumn`` splits the key space into equal-width ranges, so an outlier id, or ids
allocated in widely spaced blocks, skew nearly all rows into one task. Instead, the database counts
rows per key bucket using its key index, and only oversized buckets are split further.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetfit.runtime import RANGE_ROWS, materialize

MAX_CONNECTIONS = 32
BUCKETS_PER_QUERY = 256
# A range exceeds its target row count by at most one bucket.
BUCKETS_PER_RANGE = 4

# Runs a SQL query in the database and returns its small result set.
QueryRunner = Callable[[str], Sequence[Sequence]]


class _KeyBucket(NamedTuple):
    low: int
    high: int
    n_rows: int


def read_jdbc_partitioned(
    spark: SparkSession, url: str, table: str, key: str, options: dict[str, str]
) -> DataFrame:
    """Read ``table`` partitioned by the integer column ``key``, and materialize the result.

    ``options`` are Spark JDBC source options; ``numPartitions`` caps the number of connections.
    """
    properties = {"fetchsize": "10000"} | {
        name: str(value) for name, value in options.items()
    }
    max_connections = int(properties.pop("numPartitions", MAX_CONNECTIONS))

    def run_query(query: str) -> list:
        return spark.read.jdbc(
            url, f"({query}) answer", properties=properties
        ).collect()

    boundaries = compute_range_boundaries(
        run_query, table, key, RANGE_ROWS.of(spark), max_connections
    )
    df = spark.read.jdbc(
        url,
        table,
        predicates=build_range_predicates(key, boundaries),
        properties=properties,
    )
    # Some databases uppercase column names. Materialize to avoid a second, inconsistent read.
    return materialize(df.toDF(*map(str.lower, df.columns)))


def compute_range_boundaries(
    run_query: QueryRunner, table: str, key: str, min_rows: int, max_ranges: int
) -> list[int]:
    """Return the keys at which a new range starts, each after at least ``min_rows`` more rows."""
    stats_select = f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key, COUNT({key}) AS n_rows FROM"

    def fetch_buckets(query: str) -> list[_KeyBucket]:
        return sorted(_KeyBucket(*map(int, row)) for row in run_query(query) if row[2])

    def split_bucket(bucket: _KeyBucket) -> Iterator[_KeyBucket]:
        low, high, n_rows = bucket
        if low == high or n_rows * BUCKETS_PER_RANGE <= target_rows:
            yield bucket
            return
        # Comparisons are portable across databases, unlike arithmetic on extreme key values.
        step = (high - low) // BUCKETS_PER_QUERY + 1
        upper_bounds = enumerate(range(low + step, high + 1, step))
        bucket_expr = f"CASE {' '.join(f'WHEN {key} < {bound} THEN {i}' for i, bound in upper_bounds)} ELSE -1 END"
        subquery = f"SELECT {key}, {bucket_expr} AS part FROM {table} WHERE {key} BETWEEN {low} AND {high}"
        for sub_bucket in fetch_buckets(
            f"{stats_select} ({subquery}) parts GROUP BY part"
        ):
            yield from split_bucket(sub_bucket)

    root_buckets = fetch_buckets(f"{stats_select} {table}")
    total_rows = sum(bucket.n_rows for bucket in root_buckets)
    target_rows = max(min_rows, math.ceil(total_rows / max_ranges))
    boundaries = []
    rows_in_range = 0
    for bucket in split_bucket(root_buckets[0]) if total_rows > target_rows else ():
        if rows_in_range >= target_rows:
            boundaries = [*boundaries, bucket.low]
            rows_in_range = 0
        rows_in_range += bucket.n_rows
    return boundaries


def build_range_predicates(key: str, boundaries: Sequence[int]) -> list[str]:
    """Build disjoint predicates that cover every row, including null and newly inserted keys."""
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = (
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
    )
    return [
        f"{key} < {boundaries[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= {boundaries[-1]}",
    ]

"""Test key-range partitioning of JDBC reads, using Spark SQL as a mock database."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame, DataFrameReader

from fleetfit.runtime import RANGE_ROWS
from fleetfit.schemas import Inventory
from fleetfit.sources.inventory import read_inventory
from fleetfit.sources.jdbc import compute_range_boundaries, build_range_predicates
from tests.tables import make_df, host, values, vm


def count_rows_per_range(spark, keys, range_rows, max_ranges):
    df = spark.createDataFrame([(key,) for key in keys], "id long").coalesce(1).cache()
    df.createOrReplaceTempView("ids")
    boundaries = compute_range_boundaries(
        lambda sql: spark.sql(sql).collect(), "ids", "id", range_rows, max_ranges
    )
    return df.selectExpr(
        *(
            f"count_if({predicate})"
            for predicate in build_range_predicates("id", boundaries)
        )
    ).first()


def test_ranges_are_balanced_and_complete_for_clustered_keys_with_outliers(spark):
    keys = [-(2**63), None, *range(1_000), *range(10**12, 10**12 + 3_000, 5), 2**63 - 1]
    sizes = count_rows_per_range(spark, keys, range_rows=10, max_ranges=8)
    assert (
        sum(sizes) == len(keys)
        and 6 <= len(sizes) <= 8
        and max(sizes) <= 1.25 * len(keys) / 8
    )


@pytest.mark.parametrize("keys", [[], [None], [5] * 40, range(10)])
def test_small_or_single_key_table_uses_one_range(spark, keys):
    assert tuple(count_rows_per_range(spark, keys, range_rows=10, max_ranges=8)) == (
        len(keys),
    )


def test_inventory_read_is_partitioned_by_key_range(spark, monkeypatch):
    session, n_ranges = spark.newSession(), {}
    session.conf.set(RANGE_ROWS.setting, 5)
    rows = [host(n * n, 1) for n in range(40)], [vm(1, 1, None)], []
    expected = Inventory(
        *(make_df(session, *table) for table in zip(Inventory._fields, rows))
    )
    for name, table in expected._asdict().items():
        table.toDF(*map(str.upper, table.columns)).createOrReplaceTempView(name)

    def mock_jdbc(_, url, table, predicates=("true",), properties=None):
        assert url == "jdbc:stand-in" and properties == {
            "fetchsize": "10000",
            "user": "reader",
        }
        n_ranges[table] = len(predicates)
        partitions = (
            session.sql(f"SELECT * FROM {table} WHERE {predicate}")
            for predicate in predicates
        )
        return reduce(DataFrame.union, partitions)

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc)
    actual = read_inventory(
        session, "jdbc:stand-in", "jdbc", numPartitions="4", user="reader"
    )
    assert list(map(values, actual)) == list(map(values, expected))
    assert [n_ranges[name] for name in Inventory._fields] == [4, 1, 1]

"""Test every job with an exact result against its SQL or brute-force reference implementation."""

import inspect

import pytest

from fleetfit.catalog import JOB_REGISTRY
from tests import brute_force
from tests.compare import (
    JOB_SQL,
    assert_same_rows,
    assert_same_table,
    run_duckdb_query,
    to_tuples,
)
from tests.tables import read_rows

EXACT_JOBS = [
    name for name in JOB_REGISTRY if name in JOB_SQL or hasattr(brute_force, name)
]


def assert_matches_reference(name, data_dir, result):
    if name in JOB_SQL:
        assert_same_table(result, run_duckdb_query(data_dir, JOB_SQL[name]))
    else:
        reference_fn = getattr(brute_force, name)
        tables = [
            read_rows(data_dir, table)
            for table in inspect.signature(reference_fn).parameters
        ]
        assert_same_rows(to_tuples(result), list(reference_fn(*tables)))


@pytest.fixture(scope="module")
def job_runs(run_ahead, spark, tight_spark, sample_dir, odd_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def run_job(name, data):
        session = tight_spark if data == "odd" else spark
        return data_dirs[data], JOB_REGISTRY[name](session, data_dirs[data]).toArrow()

    return run_ahead(run_job, "job_runs")


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference(request, job_runs, name, data):
    data_dir, result = job_runs[request.node.name].result()
    assert result.num_rows or data == "sample"
    assert_matches_reference(name, data_dir, result)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", JOB_REGISTRY)
def test_job_handles_empty_tables(request, job_runs, name, data):
    _, result = job_runs[request.node.name].result()
    assert result.num_rows == 0

"""Test that sketch-based reports stay within their documented error bounds."""

from collections import defaultdict
from datetime import timedelta

from fleetfit.operators import host_log, usage_reports
from fleetfit.plans import reports
from fleetfit.plans.reports_sql import TASK_OUTCOMES
from fleetfit.plans.shared_sql import CLEAN_SAMPLES
from tests.compare import run_duckdb_query, to_tuples
from tests.tables import make_df, host, read_rows, values


def assert_summarises(summary, population):
    count, max_value, *estimates = summary
    assert (count, max_value) == (len(population), max(population))
    assert estimates == sorted(estimates)
    for quantile, estimate in zip(usage_reports.QUANTILES.values(), estimates):
        assert estimate in population
        assert (
            sum(value < estimate for value in population) <= (quantile + 0.01) * count
        )
        assert (
            sum(value <= estimate for value in population) >= (quantile - 0.01) * count
        )


def assert_summarises_groups(result, populations, n_keys):
    expected = {row[:-1]: row[-1] for row in to_tuples(populations)}
    summaries = {row[:n_keys]: row[n_keys:] for row in values(result)}
    assert summaries.keys() == expected.keys()
    for key, summary in summaries.items():
        assert_summarises(summary, expected[key])


def test_usage_percentiles(spark, odd_dir):
    series = run_duckdb_query(
        odd_dir,
        f"SELECT user_id, resource, list(usage) FROM ({CLEAN_SAMPLES}) GROUP BY ALL",
    )
    assert_summarises_groups(
        reports.usage_percentiles(spark, odd_dir), series, n_keys=2
    )


def test_percentiles_of_series_exceeding_sketch_size(spark):
    usage = spark.range(200_000, numPartitions=8).selectExpr(
        "id seq",
        "localtimestamp() ts",
        "1L user_id",
        "'cpu' resource",
        "double(id * id) usage",
    )
    summary = usage_reports.usage_percentiles(usage).first()[2:]
    assert_summarises(summary, [float(n * n) for n in range(200_000)])


def test_turnaround_percentiles(spark, odd_dir):
    query = f"""SELECT date_trunc('hour', submitted_at), list(turnaround_s) FROM ({TASK_OUTCOMES})
                WHERE outcome = 'FINISHED' GROUP BY ALL"""
    result = reports.task_turnaround_percentiles(spark, odd_dir)
    assert_summarises_groups(result, run_duckdb_query(odd_dir, query), n_keys=1)


def test_distinct_vm_estimate_is_exact_at_low_cardinality(spark, odd_dir):
    pool_by_host = {
        row["host_id"]: row["pool_id"] for row in read_rows(odd_dir, "hosts")
    }
    daily_vms = defaultdict(list)
    for row in read_rows(odd_dir, "host_events"):
        if row["kind"] == "ALLOCATE" and row["host_id"] in pool_by_host:
            daily_vms[pool_by_host[row["host_id"]], row["ts"].date()].append(
                row["vm_id"]
            )

    def get_trailing_week_vms(pool, day):
        return {
            vm
            for offset in range(7)
            for vm in daily_vms.get((pool, day - timedelta(offset)), [])
        }

    expected = [
        (*key, len(vms), len(set(vms)), len(get_trailing_week_vms(*key)))
        for key, vms in daily_vms.items()
    ]
    assert values(reports.woken_vms_estimate(spark, odd_dir)) == sorted(expected)


def test_distinct_vm_estimate_is_within_tolerance_at_high_cardinality(spark):
    # Each day has 20,000 VMs, half of which overlap with the previous day.
    events = spark.range(200_000).selectExpr(
        "id AS seq",
        "TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(int(id DIV 20000)) AS ts",
        "1L AS host_id",
        "id - id DIV 20000 * 10000 AS vm_id",
        "'ALLOCATE' AS kind",
    )
    estimates = values(
        host_log.estimate_distinct_allocated_vms(
            events, make_df(spark, "hosts", [host(1, 1)])
        )
    )
    assert len(estimates) == 10
    for day_index, (_, _, allocations, daily_estimate, weekly_estimate) in enumerate(
        estimates
    ):
        assert allocations == 20_000 and abs(daily_estimate / 20_000 - 1) < 0.03
        assert abs(weekly_estimate / (20_000 + 10_000 * min(day_index, 6)) - 1) < 0.03

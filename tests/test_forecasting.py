"""Test forecasters for accuracy, absence of data leakage and model persistence."""

import math
import time
from collections import Counter, defaultdict
from datetime import date
from statistics import median, pstdev

import numpy as np
import pytest
from pyspark.sql import DataFrame

from fleetfit.catalog import JOB_REGISTRY
from fleetfit.functions.resources import RESOURCES
from fleetfit.operators import features
from fleetfit.plans import forecasting
from fleetfit.plans.history_sql import HISTORY_FILE_INGEST
from fleetfit.runtime import SLICE_ROWS, TASK_ROWS, map_concurrently
from tests.compare import run_duckdb_query, to_tuples
from tests.tables import (
    event,
    make_df,
    host,
    request,
    usage_series,
    values,
    write_tables,
)

SINE_SERIES = [int(10 * abs(math.sin(t))) + 1 for t in range(1000)]

# Index of Monday 00:00 in the sine series, which is sampled every four minutes from Saturday.
MONDAY = 720


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))


def read_usage_histories(data_dir, samples_sql, order_by) -> dict[tuple, list[float]]:
    sql = f"SELECT user_id, resource, list(usage ORDER BY {order_by}) FROM ({samples_sql}) GROUP BY ALL"
    return {row[:2]: row[2] for row in to_tuples(run_duckdb_query(data_dir, sql))}


def make_sine_tables(usages):
    """Build tables where user 1 has ``usages`` and users 2 and 3 have sine tails too short to train on."""
    return {
        "usage_samples": usage_series(usages, minutes_apart=4)
        + usage_series(SINE_SERIES[-12:], user=2, first_seq=2000)
        + usage_series(SINE_SERIES[-11:], user=3, first_seq=3000)
        + usage_series(SINE_SERIES[:49], resource="ram", first_seq=4000),
        "vm_requests": [
            request(n, 20, minute=4 * n) for n in (0, 5, 719, *range(MONDAY, 800))
        ],
        "vm_events": [event(1, "CREATED", minute=-1, vm_id=1)],
        "hosts": [host(1, 100)],
    }


@pytest.fixture(scope="module")
def sine_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sine"), **make_sine_tables(SINE_SERIES)
    )


@pytest.fixture(scope="module")
def trained(spark, sine_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("models"))
    return out_dir, forecasting.train_forecaster(spark, sine_dir, out_dir).collect()


def test_lag_features_use_latest_samples_without_lookahead(spark):
    usage = make_df(spark, "usage_samples", usage_series(range(-5, 13)))
    rows = values(
        features.lag_features(usage, max_samples=12), "label", "lag_1", "lag_10"
    )
    assert rows == [(11, 10, 1), (12, 11, 2)]


def make_skewed_series(spark, task_rows, slice_rows=SLICE_ROWS.default) -> DataFrame:
    """Build 60 series of 60 samples and one of 300 samples, with some duplicate rows."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS.setting, task_rows)
    session.conf.set(SLICE_ROWS.setting, slice_rows)
    rows = [
        row
        for n in range(60)
        for row in usage_series(SINE_SERIES[n : n + 60], n, first_seq=60 * n)
    ]
    rows += usage_series(SINE_SERIES[:300], 60, first_seq=3_600)
    return make_df(session, "usage_samples", rows + rows[::50])


def max_partition_rows(df: DataFrame) -> int:
    return max(Counter(values(df.selectExpr("spark_partition_id()"))).values())


@pytest.mark.parametrize("slice_rows", [SLICE_ROWS.default, 100])
def test_lag_features_keep_partition_size_bounded(spark, slice_rows):
    usage = make_skewed_series(spark, 100, slice_rows)
    features_df = features.lag_features(usage, max_samples=200)
    assert values(features_df) == values(
        features.build_lag_windows(features.clean_samples(usage), max_samples=200)
    )
    assert (
        features_df.count() == 60 * 50 + 190 and max_partition_rows(features_df) < 500
    )


def max_hash_aggregate_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the largest output row count of any deduplicating HashAggregate."""
    df.collect()
    max_rows = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "HashAggregate" and node.aggregateExpressions().isEmpty():
            max_rows = max(max_rows, node.longMetric("numOutputRows").value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += (node.children().apply(n) for n in range(node.children().size()))
    return max_rows


def with_skewed_duplicates(usage: DataFrame) -> DataFrame:
    """Add 1,000 duplicates each of one short-series sample and the long series' latest sample."""
    hot_rows = (
        usage_series(SINE_SERIES[:1], 0)
        + usage_series(SINE_SERIES[:300], 60, first_seq=3_600)[-1:]
    )
    return usage.union(make_df(usage.sparkSession, "usage_samples", hot_rows * 1_000))


def test_lag_features_deduplicate_hot_keys_without_aggregating_other_samples(spark):
    usage = make_skewed_series(spark, 500, 100)
    features_df = features.lag_features(with_skewed_duplicates(usage))
    assert 2 <= max_hash_aggregate_rows(features_df) < 100
    assert values(features_df) == values(
        features.build_lag_windows(features.clean_samples(usage))
    )


def test_pooled_tree_model_fits_sine_series(trained):
    (row,) = trained[1]
    assert row[:3] == ("cpu", 1, 990)
    assert row.label_sd == pytest.approx(pstdev(SINE_SERIES[10:]))
    assert row.last_value_rmse == pytest.approx(rmse(np.diff(SINE_SERIES[9:])))
    assert row.train_rmse < 0.1 * row.label_sd


def test_model_forecast_requires_at_least_twelve_samples(spark, sine_dir, trained):
    rows = values(forecasting.forecast_usage(spark, sine_dir, trained[0]))
    next_value = pytest.approx(int(10 * abs(math.sin(1000))) + 1, abs=0.5)
    assert rows == [
        (1, "cpu", 1000, SINE_SERIES[-1], "MODEL", next_value),
        (1, "ram", 49, SINE_SERIES[48], "LAST_VALUE", SINE_SERIES[48]),
        (2, "cpu", 12, SINE_SERIES[-1], "MODEL", rows[0][-1]),
        (3, "cpu", 11, SINE_SERIES[-1], "LAST_VALUE", SINE_SERIES[-1]),
    ]


def test_saved_models_return_no_forecasts_for_empty_input(spark, empty_dir, trained):
    assert forecasting.forecast_horizon(spark, empty_dir, trained[0]).count() == 0


def test_multi_step_forecast_matches_sine_series(spark, sine_dir, trained):
    forecasts = defaultdict(list)
    horizon = forecasting.forecast_horizon(spark, sine_dir, trained[0])
    for user, resource, _, _, value in values(horizon):
        forecasts[user, resource].append(value)
    expected = [int(10 * abs(math.sin(t))) + 1 for t in range(1000, 1010)]
    assert (
        forecasts[1, "cpu"] == forecasts[2, "cpu"] == pytest.approx(expected, abs=1.5)
    )
    assert forecasts[3, "cpu"] == [SINE_SERIES[-1]] * 10


def test_tree_models_outperform_linear_and_last_value_on_holdout(spark, sine_dir):
    ranking = forecasting.compare_forecasters(spark, sine_dir)
    rows = values(ranking, "rank", "algo", "n_train", "n_test", "rmse")
    assert [row[1:4] for row in rows] == [
        (algo, 792, 198) for algo in ("gbt", "forest", "linear", "last_value")
    ]
    design_matrix = np.array([[1, *SINE_SERIES[n : n + 10]] for n in range(990)])
    weights = np.linalg.lstsq(design_matrix[:792], SINE_SERIES[10:802], rcond=None)[0]
    assert rows[2][-1] == pytest.approx(
        rmse(design_matrix[792:] @ weights - SINE_SERIES[802:])
    )
    assert rows[3][-1] == pytest.approx(rmse(np.diff(SINE_SERIES[801:])))


def test_backtest_does_not_leak_future_samples(spark, tight_spark, sine_dir, tmp_path):
    def collect_predictions(session, data_dir):
        backtest_df = forecasting.forecast_backtest(session, data_dir).where(
            "seq <= 900"
        )
        return values(backtest_df, "seq", "method", "previous", "prediction")

    rows = collect_predictions(spark, sine_dir)
    before_cutoff = rows[: MONDAY - 1]
    after_cutoff = rows[MONDAY - 1 :]
    assert before_cutoff == [
        (n, "LAST_VALUE", SINE_SERIES[n - 1], SINE_SERIES[n - 1])
        for n in range(1, MONDAY)
    ]
    assert {row[1] for row in after_cutoff} == {"MODEL"}
    assert rmse(row[3] - SINE_SERIES[row[0]] for row in after_cutoff) < 0.5
    altered_future_dir = write_tables(
        tmp_path, **make_sine_tables(SINE_SERIES[:900] + [500] * 100)
    )
    assert collect_predictions(tight_spark, altered_future_dir) == rows


def test_models_outperform_baselines_on_sample_tables(spark, sample_dir):
    jobs = [
        forecasting.train_forecaster,
        forecasting.compare_forecasters,
        forecasting.forecast_backtest,
        forecasting.history_model_training,
    ]
    pooled_df, ranking, backtest_df, per_series_df = map_concurrently(
        spark, lambda job: job(spark, sample_dir), jobs
    )
    assert all(
        row.train_rmse < min(row.label_sd, row.last_value_rmse)
        for row in pooled_df.collect()
    )
    errors = {(row.resource, row.algo): row.rmse for row in ranking.collect()}
    for resource in RESOURCES:
        worst_tree_rmse = max(errors[resource, "gbt"], errors[resource, "forest"])
        assert worst_tree_rmse < errors[resource, "last_value"]
        model_predictions = backtest_df.where(
            f"method = 'MODEL' AND resource = '{resource}'"
        )
        assert model_predictions.corr("prediction", "actual") > 0.4
    assert (
        median(
            row.train_rmse / row.label_sd
            for row in per_series_df.collect()
            if row.label_sd
        )
        < 0.7
    )


def test_point_in_time_windows_are_arrays_of_past_values(spark):
    usage = make_df(spark, "usage_samples", usage_series(range(47)))
    lengths = spark.range(1, 48).selectExpr(
        "1L user_id", "'cpu' resource", "id n_samples"
    )
    windows = features.build_point_in_time_windows(usage, lengths, count=20)
    assert dict(windows.dtypes)["window"] == "struct<usage:array<double>>"
    actual = {row.n_samples: row.window.usage for row in windows.collect()}
    assert actual == {n: list(range(n))[::-1][:20] for n in range(1, 48)}


def test_linear_fits_are_least_squares_even_when_rank_deficient(spark, tmp_path):
    noisy = list(np.random.default_rng(0).normal(100, 5, 1200))
    series = [noisy, [0.1] * 60, list(range(50)), list(range(49))]
    rows = [
        row
        for n, s in enumerate(series)
        for row in usage_series(s, user=n, first_seq=2000 * n)
    ]
    fits = forecasting.linear_forecaster(
        spark, write_tables(tmp_path, usage_samples=rows)
    )
    noisy_fit, constant_fit, ramp_fit = sorted(fits.collect())

    design_matrix = np.array([[1, *noisy[n - 10 : n][::-1]] for n in range(210, 1201)])
    weights = np.linalg.lstsq(design_matrix[:-1], noisy[210:], rcond=None)[0]
    assert noisy_fit.n_frames == 990
    assert [noisy_fit.intercept, *noisy_fit.weights] == pytest.approx(weights)
    assert noisy_fit.train_rmse == pytest.approx(
        rmse(design_matrix[:-1] @ weights - noisy[210:])
    )
    assert noisy_fit.forecast == pytest.approx(design_matrix[-1] @ weights)
    assert (constant_fit.train_rmse, constant_fit.forecast) == (0, pytest.approx(0.1))
    assert (ramp_fit.train_rmse, ramp_fit.forecast) == (0, pytest.approx(50))


def test_forecasts_are_finite_for_constant_and_extreme_values(spark, tmp_path):
    extreme_values = [1e307 * (n % 17) for n in range(60)]
    rows = usage_series([0] * 60) + usage_series(
        extreme_values, resource="ram", first_seq=100
    )
    data_dir = write_tables(tmp_path, usage_samples=rows)
    for job in ("forecast_usage", "forecast_usage_per_series", "linear_forecaster"):
        (_, constant), (_, extreme) = values(
            JOB_REGISTRY[job](spark, data_dir), "resource", "forecast"
        )
        assert (
            constant == 0 and math.isfinite(extreme) and extreme != extreme_values[-1]
        ), job


def test_history_files_train_one_model_per_long_series(tight_spark, odd_dir):
    expected = read_usage_histories(
        odd_dir, f"SELECT DISTINCT * FROM ({HISTORY_FILE_INGEST})", "ts, usage"
    )
    rows = forecasting.history_model_training(tight_spark, odd_dir).collect()
    assert {row[:2]: row.n_samples for row in rows} == {
        k: len(v) for k, v in expected.items()
    }
    for row in rows:
        usages = expected[row[:2]]
        if len(usages) < 50:
            assert row[3:] == (False, 0, None, None, None)
        else:
            baselines = pytest.approx((pstdev(usages[10:]), rmse(np.diff(usages[9:]))))
            assert row[3:5] == (True, len(usages) - 10) and row[5:7] == baselines
            assert row.train_rmse <= row.label_sd
    assert median(row.train_rmse / row.label_sd for row in rows if row.trained) < 0.7

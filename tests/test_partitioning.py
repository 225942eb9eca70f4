"""Test that skew handling preserves results and distributes hot keys across tasks."""

import random
import re
import time

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetfit.functions.sql import with_column_exprs
from fleetfit.operators import dispatch, placement
from fleetfit.partitioning import timeline
from fleetfit.partitioning.joins import skew_join, salt_skewed_groups
from fleetfit.partitioning.timeline import Timeline
from fleetfit.partitioning.walk import process_sorted_groups
from fleetfit.plans import forecasting, load, reports
from fleetfit.sources.workspace import read_table
from tests.tables import make_df, task, values, vm


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("copies_of_one_row", [0, 400])
def test_sliced_windows_match_unsliced_windows(
    tight_spark, backwards, copies_of_one_row
):
    rng = random.Random(0)
    # Give the hot key a long run of nulls so that entire slices have no value to carry forward.
    rows = [
        (
            rng.choice(["hot", "hot", f"cold{n % 40}"]),
            n,
            None if 200 < n < 500 or n % 7 else n,
        )
        for n in range(900)
    ]
    duplicates = rng.choices(rows, k=50) + rows[:1] * copies_of_one_row
    df = tight_spark.createDataFrame(
        rows + duplicates, "key string, n long, value long"
    )
    key_timeline = Timeline.of(df, ["key"], ["n"])
    assert key_timeline.cuts.count > 5 and key_timeline.cuts.has_hot_copies == bool(
        copies_of_one_row
    )
    result_df = (key_timeline.reversed() if backwards else key_timeline).scan(
        df,
        distinct=True,
        total=timeline.running_total("n"),
        before=timeline.previous("value"),
        after=timeline.next_non_null("value"),
        last_three=timeline.previous_n_values("value", 3),
        next_two=timeline.next_n_values("value", 2),
    )

    expected = []
    for row in rows:
        group = sorted(
            (other for other in rows if other[0] == row[0]), reverse=backwards
        )
        preceding, following = group[: group.index(row)], group[group.index(row) + 1 :]
        lag_values = [
            value for _, _, value in reversed(preceding) if value is not None
        ] + [None] * 3
        lead_values = [value for _, _, value in following if value is not None] + [
            None
        ] * 2
        total = row[1] + sum(n for _, n, _ in preceding)
        expected.append(
            (
                *row,
                total,
                lag_values[0],
                lead_values[0],
                lag_values[:3],
                lead_values[:2],
            )
        )
    assert values(result_df) == sorted(expected)


def test_hot_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.fleetfit.sliceRows", "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(60_000).selectExpr("7 AS key", "id")
    numbered_df = Timeline.of(df, ["key"], ["id"]).scan(df, place=timeline.position())
    partition_sizes = (
        numbered_df.where("place = id + 1").groupBy(spark_partition_id()).count()
    )
    partition_sizes = [size for (size,) in values(partition_sizes, "count")]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 20_000


def test_key_with_thousands_of_slice_boundaries_is_planned_quickly(spark):
    session = spark.newSession()
    session.conf.set("spark.fleetfit.sliceRows", "3")
    session.conf.set("spark.sql.shuffle.partitions", "4000")
    df = session.range(60_000).selectExpr("id % 2 AS key", "id")
    key_timeline = Timeline.of(df, ["key"], ["id"])
    assert key_timeline.cuts.count > 10_000
    start_time = time.monotonic()
    assert (
        key_timeline.scan(df, n=timeline.position()).where("n = id DIV 2 + 1").count()
        == 60_000
    )
    assert time.monotonic() - start_time < 120


def test_keys_below_slice_size_are_not_split(tight_spark):
    df = tight_spark.range(20_000).selectExpr("id % 500 AS key", "id")
    assert Timeline.of(df, ["key"], ["id"]).cuts is None


def test_skew_join_enables_aqe_skew_handling_unlike_plain_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(50_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 7, id) key", "id"
    )
    counts_df = df.groupBy("key").count()
    plain_join_df = df.join(counts_df, "key", "left")
    skew_join_df = skew_join(df, counts_df, ["key"])
    assert sorted(plain_join_df.collect()) == sorted(skew_join_df.collect())
    assert "skew=true" in get_executed_plan(
        skew_join_df
    ) and "skew=true" not in get_executed_plan(plain_join_df)


def test_only_skewed_groups_are_salted(tight_spark):
    items = tight_spark.range(1000).selectExpr(
        "IF(id < 2, 'light', 'heavy') AS pool", "id"
    )
    machines = tight_spark.createDataFrame([("light",), ("heavy",)], "pool string")
    items, machines = salt_skewed_groups(items, machines, ["pool"], ["id"])
    assert items.count() == 1000
    assert values(items.select("pool", "_lane").distinct()) == values(machines)
    assert values(machines.groupBy("pool").count()) == [("heavy", 32), ("light", 1)]


def test_process_sorted_groups_preserves_order_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    items = with_column_exprs(session.range(300), key="id % 3")
    context = with_column_exprs(session.range(40), key="id % 2 * 5")

    def enumerate_group(context_rows, item_rows):
        return (
            (item, position, len(context_rows))
            for position, (item,) in enumerate(item_rows)
        )

    output_schema = "id long, place long, held long"
    result_df = process_sorted_groups(
        items, ["key"], ["id"], enumerate_group, output_schema, ["id DESC"], [context]
    )
    assert values(result_df) == sorted(
        (n % 3, n, 99 - n // 3, 0 if n % 3 else 20) for n in range(300)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(load.host_load(spark, sample_dir))
    assert "EqualTo(state,ACTIVE)" in plan and "user_id" not in plan


def test_placement_rescans_only_sizes_without_materialising_requests(spark, sample_dir):
    requests, hosts = (
        read_table(spark, sample_dir, name) for name in ("vm_requests", "hosts")
    )
    plan = get_executed_plan(placement.recommend_host(requests.distinct(), hosts))
    assert "struct<pool_id:bigint,cpu:bigint,ram:bigint,disk:bigint>" in plan
    assert "ExistingRDD" not in plan


def test_dispatch_deduplicates_vms_with_equal_capacity(spark):
    other_vms = [vm(2, 8, 1, free=3), vm(1, 9, 1, free=3), vm(3, 20, 1, state="DEAD")]
    vms = make_df(spark, "vms", [vm(n, 8, 1) for n in range(10, 400)] + other_vms)
    capacities = values(
        dispatch.get_distinct_vm_capacities(vms), "state", "free_cpu", "machine_id"
    )
    emptied_capacities = [("EMPTIED", 8, 2), ("EMPTIED", 9, 1), ("EMPTIED", 20, 3)]
    assert capacities == [("ACTIVE", 3, 1), *emptied_capacities, ("IDLE", 8, 10)]
    tasks = make_df(spark, "tasks", [task(size, size) for size in (3, 8, 20, 21)])
    decisions = values(
        dispatch.recommend_vm(tasks, vms), "task_id", "decision", "vm_id"
    )
    assert decisions == [
        (3, "RUN", 1),
        (8, "RUN", 10),
        (20, "QUEUE", None),
        (21, "REJECT", None),
    ]


def test_pairing_task_events_takes_one_shuffle(spark, sample_dir):
    assert (
        get_executed_plan(reports.task_outcomes(spark, sample_dir)).count("Exchange")
        == 1
    )


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(forecasting.lag_features(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)

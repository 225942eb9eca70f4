"""Global prefix sums over a DataFrame, without a single-partition sort."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    lit,
    spark_partition_id,
    struct,
)

from fleetfit.llm.batches import sizes_to_offsets, to_struct_array
from fleetfit.runtime import materialize


def sort_across_partitions(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally, salting the range key with the source partition id to avoid skew from ties."""
    df = df.withColumn("origin", spark_partition_id())
    return (
        df.repartitionByRange(*order_by, "origin")
        .sortWithinPartitions(*order_by)
        .drop("origin")
    )


def compute_prefix_sums(
    df: DataFrame, size: Column, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return each ``row`` as a struct with its ``size``, ``start`` and ``rank``, and the total size.

    ``start`` is the sum of all preceding sizes in ``order_by`` order and ``rank`` is the zero-based
    row number. Null sizes count as zero. Only per-partition totals are collected to the driver.
    """
    sort_keys = [f"key{index}" for index in range(len(order_by))]
    sized_df = df.select(struct("*"), coalesce(size.cast("long"), lit(0)), *order_by)
    sorted_df = sort_across_partitions(
        sized_df.toDF("row", "size", *sort_keys), *sort_keys
    )
    sorted_df = materialize(
        sorted_df.select("row", "size", spark_partition_id().alias("part"))
    )
    totals = sorted(sorted_df.groupBy("part").agg(F.sum("size"), count("*")).collect())
    starts = list(accumulate((total[1] for total in totals), initial=0))
    ranks = accumulate((total[2] for total in totals), initial=0)
    partition_offsets = {
        total[0]: offset for total, offset in zip(totals, zip(starts, ranks))
    }

    @arrow_udf("start long, rank long")
    def prefix_sum_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        running_totals = {}
        for partition_ids, sizes in batches:
            partition_id = partition_ids[0].as_py()
            start, rank = running_totals.get(
                partition_id, partition_offsets[partition_id]
            )
            offsets = start + sizes_to_offsets(sizes.to_numpy())
            running_totals[partition_id] = offsets[-1], rank + len(sizes)
            yield to_struct_array(start=offsets[:-1], rank=rank + np.arange(len(sizes)))

    # Prevent filter pushdown: the sums depend on all preceding rows in the partition.
    sums = prefix_sum_udf.asNondeterministic()("part", "size").alias("sums")
    return (
        sorted_df.select("row", "size", sums).select("row", "size", "sums.*"),
        starts[-1],
    )

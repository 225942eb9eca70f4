"""Joins that stay balanced when the data is skewed toward one pool, user or machine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.runtime import LANE_PAIRS, shuffle_partitions

# Groups outside the largest few thousand are too small a share of the work to need salting.
MAX_SALTED_GROUPS = 8_192
SALTS_PER_PARTITION = 4


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join on ``keys`` and the SQL predicate ``where``, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a
    shuffle and no downstream operator relies on that partitioning. Aggregating on the join keys
    just before or after the join silently prevents this. An extra join column derived from the
    keys forces a dedicated shuffle. Spark still broadcasts a side that is small at runtime.
    """
    extra_key = f"hash(CAST({keys[0]} AS string)) AS _extra_key"
    right_aliases = {key: f"_their_{key}" for key in (*keys, "_extra_key")}
    right = right.selectExpr("*", extra_key).withColumnsRenamed(right_aliases)
    condition = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in right_aliases.items()), f"({where})"]
    )
    joined = left.selectExpr("*", extra_key).join(right, expr(condition), how)
    return joined.drop("_extra_key", *right_aliases.values())


def salt_skewed_groups(
    items: DataFrame, machines: DataFrame, keys: Sequence[str], hash_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the groups that have too many item-machine pairs for a single task.

    Adds the salt column ``_lane`` to both sides. In a skewed group, items are salted by the hash of
    ``hash_cols`` and machines are replicated for every salt value. Other groups use a single salt.
    """
    spark = items.sparkSession
    max_salts = SALTS_PER_PARTITION * shuffle_partitions(spark)
    tagged_keys = items.selectExpr(*keys, "true AS item").union(
        machines.selectExpr(*keys, "false")
    )
    cost_expr = f"count_if(item) / {LANE_PAIRS.of(spark)} * (count_if(NOT item) + 1)"
    skewed_groups = (
        tagged_keys.groupBy(*keys)
        .agg(*to_aliased_columns(work=cost_expr))
        .where("work > 1")
    )
    salt_counts = broadcast(
        skewed_groups.orderBy(desc("work"), *keys)
        .limit(MAX_SALTED_GROUPS)
        .selectExpr(*keys, f"int(least(ceil(work), {max_salts})) AS _lanes")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return with_column_exprs(
            df.join(salt_counts, list(keys), "left"), _lane=salt_expr
        ).drop("_lanes")

    return (
        add_salt(items, f"pmod(hash({', '.join(hash_cols)}), coalesce(_lanes, 1))"),
        add_salt(machines, "explode(sequence(0, coalesce(_lanes, 1) - 1))"),
    )


def salted_join(
    items: DataFrame,
    machines: DataFrame,
    keys: Sequence[str],
    hash_cols: Sequence[str],
    condition: str,
) -> DataFrame:
    """Join items to machines on ``keys`` and ``condition``, salting skewed groups."""
    items, machines = salt_skewed_groups(items, machines, keys, hash_cols)
    salted_keys = [*keys, "_lane"]
    # Fix the partition count: sizing by the small input leaves too few for the large join output.
    items = items.repartition(shuffle_partitions(items.sparkSession), *salted_keys)
    return items.join(machines, salted_keys).where(condition).drop("_lane")

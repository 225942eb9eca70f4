"""Split rows into contiguous shards of nearly equal size, using a global prefix sum of bytes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, octet_length

from fleetfit.llm.prefix_sums import compute_prefix_sums

ID_BYTES = 8


def document_size_bytes() -> Column:
    """Return a document's size in bytes: its UTF-8 text (zero if null) plus its id."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ID_BYTES


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | None = None,
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot`` (a consecutive index within the shard).

    Rows are sorted by ``order_by`` (default: id with nulls first, then a text checksum) and their
    ``size`` (default: ``document_size_bytes``) is accumulated. The total is split into ``n_shards``
    equal ranges, and each row is assigned to the range containing its midpoint. Shard sizes
    therefore differ from the mean by at most the largest row, and a row larger than a shard may
    leave some shards empty. Duplicate rows get consecutive positions, and empty input returns no
    rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    size = document_size_bytes() if size is None else size
    prefix_sums_df, total_size = compute_prefix_sums(
        df, size, order_by or ["doc_id", crc32("text")]
    )
    shard_expr = f"CAST(2 * start + size AS decimal(20)) * {n_shards} div {2 * max(total_size, 1)}"
    sharded_df = prefix_sums_df.selectExpr(
        "row", "rank", f"int(least({shard_expr}, {n_shards - 1})) AS shard"
    )
    first_ranks = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    slot = col("rank") - col("first_rank")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return (
        sharded_df.join(broadcast(first_ranks), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write the documents to a new ``output_dir`` as Parquet, partitioned by ``shard``."""
    sharded_df = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(output_dir)

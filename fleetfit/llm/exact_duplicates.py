"""Exact deduplication by block ranking, which is unaffected by hash collisions.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
rank (the ``name`` column). Adjacent ranks are paired and ranked in the same way, level by level,
until each text is reduced to a single rank. Two texts end with the same rank at the same level if
and only if they are equal. The text is shuffled once, and no sorted value is longer than a block.
"""

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    collect_set,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from fleetfit.llm.batches import (
    split_into_blocks,
    from_bytes,
    to_list_array,
    sliced_udf,
    to_struct_array,
    to_bytes,
)
from fleetfit.llm.corpus import filter_and_deduplicate, select_keyed_texts
from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import materialize

WHITESPACE = b" \t\n\v\f\r"
# Leading sort key. It keeps range bounds small and only determines where a value is ranked.
SORT_KEY = "xxhash64(value)"
# A global rank is the partition id followed by this many bits of partition-local rank.
RANK_BITS = 40


def exact_duplicates(
    docs: DataFrame, block_bytes: int = 1_024, ignored_chars: bytes = WHITESPACE
) -> DataFrame:
    """Group texts that are equal after removing ASCII ``ignored_chars`` and pick one per group.

    The row with the most code points in its original text is kept. Ties go to the smallest id, with
    nulls last. Each input row produces one row of ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text; informational only) and ``row_key``. Exactly
    one row per group is ``kept``, even if that row is duplicated. Null texts are treated as empty,
    and very long texts only need more levels. Other columns are ignored regardless of their names,
    and empty input returns no rows.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    ranked_blocks = _replace_values_with_ranks(
        _split_text_blocks(select_keyed_texts(docs), block_bytes, ignored_chars)
    )
    row_id = monotonically_increasing_id().alias("serial")
    doc_rows = ranked_blocks.where("position = 0").select("row_key", row_id, "facts.*")
    doc_rows = materialize(
        skew_join(doc_rows, _get_final_ranks(ranked_blocks), ["row_key"], "inner")
    )
    priority_expr = "(-n_chars, row_key.doc_id IS NULL, row_key, serial)"
    groups = doc_rows.groupBy("name", "level").agg(
        expr(f"min_by((row_key.doc_id, serial), {priority_expr}) AS keeper"),
        count("*").alias("group_size"),
    )
    return skew_join(doc_rows, groups, ["name", "level"], "inner").selectExpr(
        "row_key.doc_id AS doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "serial = keeper.serial AS kept",
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, block_bytes: int = 1_024, ignored_chars: bytes = WHITESPACE
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, unchanged."""
    return filter_and_deduplicate(
        docs, exact_duplicates(docs, block_bytes, ignored_chars)
    )


def _split_text_blocks(
    texts: DataFrame, block_bytes: int, ignored_chars: bytes
) -> DataFrame:
    """Explode each text into ``width`` blocks, with text metadata in the first one's ``facts``."""

    def split_and_hash(texts: pa.Array) -> pa.Array:
        normalized = [
            text.translate(None, ignored_chars)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        data, offsets = to_bytes(pa.array(normalized, pa.large_binary()))
        block_offsets, n_blocks = split_into_blocks(offsets, block_bytes)
        return to_struct_array(
            digest=pa.array([sha256(text).hexdigest() for text in normalized]),
            blocks=to_list_array(
                from_bytes(data, block_offsets), [0, *n_blocks.cumsum()]
            ),
        )

    parts = sliced_udf(split_and_hash, "digest string, blocks array<binary>")(
        "text"
    ).alias("parts")
    return (
        texts.select("row_key", char_length("text").alias("n_chars"), parts)
        .selectExpr("row_key", "n_chars", "parts.*", "size(parts.blocks) AS width")
        .selectExpr("*", "posexplode_outer(blocks) AS (position, value)")
        .selectExpr(
            "row_key",
            "width",
            "position",
            "value",
            "if(position = 0, (n_chars, digest AS text_sha256), NULL) AS facts",
        )
    )


def _replace_values_with_ranks(df: DataFrame) -> DataFrame:
    """Replace ``value`` with ``name``, the rank of its first occurrence in global sort order.

    Duplicates are range-partitioned by source row, so a frequent value spans many partitions. Each
    partition is ranked independently, then values that cross a partition boundary are remapped to
    their earliest rank.
    """
    keyed = df.withColumns({"key": expr(SORT_KEY), "origin": spark_partition_id()})
    payload = struct(*df.drop("value").columns).alias("row")
    partitioned = keyed.repartitionByRange("key", "row_key", "position", "origin")
    partitioned = partitioned.sortWithinPartitions("key", "value")
    partitioned = partitioned.select(
        payload, "key", "value", spark_partition_id().alias("part")
    )
    schema = f"row {partitioned.schema['row'].dataType.simpleString()}, name long, value binary"
    ranked = materialize(partitioned.mapInArrow(_rank_partition, schema))

    boundaries = (
        ranked.where("row IS NULL")
        .groupBy("value")
        .agg(collect_set("name").alias("names"))
    )
    remaps_by_partition = {}
    for (ranks,) in (
        boundaries.where("size(names) > 1").select(sort_array("names")).collect()
    ):
        for partition, local_rank in (
            divmod(rank, 1 << RANK_BITS) for rank in ranks[1:]
        ):
            remaps_by_partition.setdefault(partition, []).append(
                f"{local_rank}L, {ranks[0]}L"
            )
    rank = "name"
    if remaps_by_partition:
        maps = (
            f"map({', '.join(remaps_by_partition.get(partition, []))})"
            for partition in range(max(remaps_by_partition) + 1)
        )
        partition_map = (
            f"get(array({', '.join(maps)}), int(shiftright(name, {RANK_BITS})))"
        )
        rank = f"coalesce({partition_map}[name % {1 << RANK_BITS}], name) AS name"
    return ranked.where("row IS NOT NULL").selectExpr("row.*", rank)


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dense-rank a sorted partition, then emit the values for its first and last sort keys."""
    boundaries, previous_value, n_values = [], None, 0
    for batch in batches:
        keys = batch["key"].to_numpy()
        values = batch["value"]
        is_new = np.append(
            values[0] != previous_value, pc.not_equal(values[1:], values[:-1])
        )
        ranks = (batch["part"][0].as_py() << RANK_BITS) + n_values + is_new.cumsum() - 1
        previous_value = values[-1]
        n_values = n_values + is_new.sum()
        boundary_keys = [boundaries[0][0] if boundaries else keys[0], keys[-1]]
        boundaries = [entry for entry in boundaries if entry[0] in boundary_keys]
        for index in np.flatnonzero(is_new & np.isin(keys, boundary_keys)):
            boundaries.append(
                (keys[index], {"name": ranks[index], "value": values[index].as_py()})
            )
        null_values = pa.nulls(len(batch), pa.binary())
        ranked = pa.record_batch(
            {"row": batch["row"], "name": ranks, "value": null_values}
        )
        yield ranked
    if boundaries:
        yield pa.RecordBatch.from_pylist(
            [entry for _, entry in boundaries], ranked.schema
        )


def _pair_adjacent_ranks(ranked: DataFrame) -> DataFrame:
    """Pair adjacent ranks of unfinished texts into next-level values; the last may be unpaired."""
    pair_exprs = (
        "max(if(position % 2 = 0, name, NULL)), max(if(position % 2 = 1, name, NULL))"
    )
    return (
        ranked.where("width > 1")
        .groupBy("row_key", "width", expr("position div 2").alias("pair"))
        .agg(expr(f"binary(concat_ws(' ', {pair_exprs})) AS value"))
        .selectExpr(
            "row_key", "(width + 1) div 2 AS width", "pair AS position", "value"
        )
    )


def _get_final_ranks(ranked: DataFrame) -> DataFrame:
    """Reduce each distinct ``row_key`` to a single rank and return it with its ``level``."""
    max_width = ranked.agg(F.max("width")).first()[0] or 1
    final_ranks = [
        ranked.where("width = 1").selectExpr("row_key", "name", "0 AS level").distinct()
    ]
    for level in range(1, (max_width - 1).bit_length() + 1):
        ranked = _replace_values_with_ranks(_pair_adjacent_ranks(ranked))
        final_ranks.append(
            ranked.where("width = 1").select("row_key", "name", lit(level))
        )
    return reduce(lambda acc, df: acc.union(df), final_ranks)

"""Sequential processing of sorted groups, where each decision depends on the previous ones.

Window functions cannot express logic such as "skip items that do not fit". Spark partitions by the
group keys and sorts the items; a Python generator then receives each group's machines and an
iterator over its items. Unlike ``applyInPandas``, this streams the items instead of loading the
whole group into memory, and small groups share Arrow batches.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetfit.functions.sql import get_column_type
from fleetfit.runtime import shuffle_partitions

OUTPUT_BATCH_ROWS = 10_000


def process_sorted_groups(
    items: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    decide: Callable[..., Iterable[tuple]],
    output: str,
    order: Sequence[str] = (),
    context: Sequence[DataFrame] = (),
) -> DataFrame:
    """Apply ``decide(*context_rows, items)`` to each group that has at least one item.

    ``decide`` receives one list of row tuples per ``context`` DataFrame (excluding the ``keys``
    columns), followed by an iterator over the items' ``fields``, sorted by ``order``. ``fields``
    and ``order`` are SQL expressions; those in ``order`` may end in DESC. ``decide`` must yield
    tuples matching the DDL schema ``output``. The key columns are prepended to the result.
    """
    n_keys, n_context = len(keys), len(context)

    def tag_rows(
        df: DataFrame, side: int, columns: Sequence[str], *extra_exprs: str
    ) -> DataFrame:
        struct_expr = f"struct({', '.join(columns)}) AS _row{side}"
        return df.selectExpr(*keys, f"{side} AS _side", struct_expr, *extra_exprs)

    sort_terms = {f"_order{index}": term for index, term in enumerate(order)}
    sort_exprs = (
        f"{term.removesuffix(' DESC')} AS {name}" for name, term in sort_terms.items()
    )
    tagged_dfs = [
        tag_rows(df, side, df.drop(*keys).columns) for side, df in enumerate(context)
    ]
    tagged_dfs.append(tag_rows(items, n_context, fields, *sort_exprs))
    ascending = [True] * (n_keys + 1) + [not term.endswith(" DESC") for term in order]
    schema = StructType.fromDDL(
        ", ".join([*(f"{k} {get_column_type(items, k)}" for k in keys), output])
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decisions = _apply_to_groups(
            _iter_tagged_rows(batches, n_keys), n_context, decide
        )
        while chunk := list(islice(decisions, OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        .repartition(shuffle_partitions(items.sparkSession), *keys)
        .sortWithinPartitions(*keys, "_side", *sort_terms, ascending=ascending)
        .drop(*sort_terms)
        .mapInArrow(process_partition, schema)
    )


def _columns_to_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Convert Arrow columns to row tuples.

    NumPy converts much faster than Arrow but cannot represent null integers, so it is only used
    for columns without nulls.
    """
    return zip(
        *(
            column.to_pylist() if column.null_count else column.to_numpy(False).tolist()
            for column in columns
        )
    )


def _iter_tagged_rows(
    batches: Iterator[pa.RecordBatch], n_keys: int
) -> Iterator[tuple]:
    for batch in batches:
        rows_by_side = [
            _columns_to_tuples(side.drop_null().flatten())
            for side in batch.columns[n_keys + 1 :]
        ]
        for key, side in zip(
            _columns_to_tuples(batch.columns[:n_keys]),
            batch["_side"].to_numpy().tolist(),
        ):
            yield key, side, next(rows_by_side[side])


def _apply_to_groups(
    rows: Iterator[tuple], n_context: int, decide: Callable[..., Iterable[tuple]]
) -> Iterator[tuple]:
    for key, group in groupby(rows, itemgetter(0)):
        context = [[] for _ in range(n_context)]
        for side, tagged_rows in groupby(group, itemgetter(1)):
            side_rows = map(itemgetter(2), tagged_rows)
            if side < n_context:
                context[side].extend(side_rows)
            else:
                yield from (key + decision for decision in decide(*context, side_rows))

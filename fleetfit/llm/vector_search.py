"""Exact top-k inner-product search over a pivot-distance index (Jagadish et al., iDistance, 2005).

Vectors are sorted by nearest pivot and distance to it, then packed into bounded-size cells, each
covering an annulus around a pivot. A query first searches the cell it falls in to get a lower bound
on its k-th best score. That bound limits the distance range of any better vector, so a second pass
joins query blocks only with the cells in that range. Neither side is ever broadcast.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    spark_partition_id,
    xxhash64,
)

from fleetfit.llm import annuli
from fleetfit.llm.batches import split_into_blocks, sliced_udf, to_struct_array
from fleetfit.llm.prefix_sums import sort_across_partitions
from fleetfit.llm.vectors import (
    NO_ID,
    NO_SCORE,
    check_score_overflow,
    is_complete,
    to_padded_matrix,
)
from fleetfit.runtime import StrategyThreshold, materialize, shuffle_partitions

CELL_BYTES = StrategyThreshold("spark.fleetfit.cellBytes", 1 << 20)
MAX_CELLS_PER_LANE = 64
MIN_PIVOTS = 64
MAX_PIVOTS = 4_096

_BAND_KEYS = ("pivot", "band")


class _Band(NamedTuple):
    """Bounds of the contiguous cells for one pivot within one partition."""

    pivot: int
    band: int
    inner: float
    outer: float
    longest: float
    first_cell: int
    last_cell: int


class PivotIndex:
    """A pivot-distance index over rows with a ``vec_id`` and a quantized ``vector``.

    Up to ``n_pivots`` vectors are sampled by hash as pivots. They affect only performance, and by
    default their count scales with the input size. Rows with a null id, vector or component are
    dropped. Short vectors are zero-padded, extra columns are ignored regardless of name, and an
    empty index returns no results.
    """

    def __init__(self, vectors_df: DataFrame, n_pivots: int | None = None):
        if n_pivots is not None and not 1 <= n_pivots <= MAX_PIVOTS:
            raise ValueError(f"n_pivots must be from 1 to {MAX_PIVOTS}")
        spark = vectors_df.sparkSession
        vectors_df = _filter_valid_vectors(vectors_df)
        self._cell_bytes = CELL_BYTES.of(spark)
        self._partitions = shuffle_partitions(spark)
        n_rows, dimensions = vectors_df.agg(count("*"), F.max(size("vector"))).first()
        self._dimensions = dimensions or 1
        n_cells = (
            n_rows * annuli.member_dtype(self._dimensions).itemsize // self._cell_bytes
        )
        n_pivots = n_pivots or min(
            max(n_cells // MAX_CELLS_PER_LANE, MIN_PIVOTS), MAX_PIVOTS
        )
        sample = (
            vectors_df.orderBy(xxhash64("vec_id", "vector")).limit(n_pivots).collect()
        )
        sample = pa.array(
            [row.vector for row in sample] or [[0]], pa.list_(pa.float64())
        )
        self._pivots = np.unique(to_padded_matrix(sample, self._dimensions), axis=0)
        id_columns = {
            "cell": monotonically_increasing_id(),
            "band": spark_partition_id(),
        }
        self._cells = materialize(self._pack(vectors_df).withColumns(id_columns))
        band_aggs = (
            F.min("inner"),
            F.max("outer"),
            F.max("longest"),
            F.min("cell"),
            F.max("cell"),
        )
        self._bands = [
            _Band(*row)
            for row in self._cells.groupBy(*_BAND_KEYS).agg(*band_aggs).collect()
        ]
        self._lane_cells = min(n_cells // self._partitions + 1, MAX_CELLS_PER_LANE)

    def top_k(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Ties go to the smaller id, and vectors with the query's own id are excluded. Duplicate
        vectors are ranked separately, and duplicate queries each get their own results. The job
        fails if a score in the result overflows a long.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries_df = _filter_valid_vectors(queries_df).withColumn(
            "vector", F.slice("vector", 1, self._dimensions)
        )
        queries_df = self._in_key_order(queries_df)
        queries_df = materialize(
            queries_df.withColumn("query", monotonically_increasing_id())
        )
        default_bounds = {"floor_score": NO_SCORE, "floor_id": NO_ID}
        unbounded_df = queries_df.withColumns(
            {name: lit(value) for name, value in default_bounds.items()}
        )
        lower_bounds_df = self._search(unbounded_df, k, at_home=True).where(
            col("rank") == k
        )
        lower_bounds_df = lower_bounds_df.select("query", "score", "vec_id").toDF(
            "query", *default_bounds
        )
        bounded_df = queries_df.join(lower_bounds_df, "query", "left").withColumns(
            {name: coalesce(name, lit(value)) for name, value in default_bounds.items()}
        )
        bounded_df = sort_across_partitions(
            materialize(bounded_df), "pivot", "distance", "query"
        )
        hits_df = self._search(bounded_df, k, at_home=False)
        return hits_df.select(
            "query_id", "rank", "vec_id", check_score_overflow("score").alias("score")
        )

    def _in_key_order(self, vectors_df: DataFrame) -> DataFrame:
        pivots = self._pivots

        def compute_index_key(vectors: pa.Array) -> pa.Array:
            matrix = to_padded_matrix(vectors, pivots.shape[1])
            nearest = annuli.find_nearest_pivots(matrix, pivots)
            return to_struct_array(
                pivot=nearest, distance=annuli.l2_norms(matrix - pivots[nearest])
            )

        keyed_df = vectors_df.withColumn(
            "key",
            sliced_udf(compute_index_key, "pivot long, distance double")("vector"),
        )
        keyed_df = keyed_df.select("vec_id", "vector", "key.*")
        return sort_across_partitions(keyed_df, "pivot", "distance", "vec_id")

    def _pack(self, vectors_df: DataFrame) -> DataFrame:
        dtype = annuli.member_dtype(self._dimensions)
        cell_size = self._cell_bytes // dtype.itemsize + 1

        def build_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pivots, members = batch["pivot"].to_numpy(), annuli.to_structured_array(
                    batch, dtype
                )
                pivot_starts = np.unique(pivots, return_index=True)[1]
                offsets, _ = split_into_blocks(
                    np.append(pivot_starts, len(batch)), cell_size
                )
                columns = {
                    "pivot": pivots[offsets[:-1]],
                    "inner": members["distance"][offsets[:-1]],
                    "outer": members["distance"][offsets[1:] - 1],
                    "longest": np.maximum.reduceat(
                        annuli.l2_norms(members["vector"]), offsets[:-1]
                    ),
                    "members": [
                        cell.tobytes() for cell in np.split(members, offsets[1:-1])
                    ],
                }
                yield pa.record_batch(columns)

        schema = (
            "pivot long, inner double, outer double, longest double, members binary"
        )
        return self._in_key_order(vectors_df).mapInArrow(build_cells, schema)

    def _requests(self, queries_df: DataFrame, at_home: bool) -> DataFrame:
        """Group queries into blocks, each with the distance range to search in one band."""
        dtype = annuli.query_dtype(self._dimensions)
        pivots = self._pivots
        bands = self._bands
        block_size = self._cell_bytes // dtype.itemsize + 1

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), block_size):
                    yield from _route_queries(
                        batch.slice(start, block_size), pivots, bands, at_home
                    )

        band_schema = "pivot long, first_cell long, last_cell long"
        requests_df = queries_df.mapInArrow(
            route_partition, f"{band_schema}, near double, far double, queries binary"
        )
        lanes_expr = f"sequence(first_cell DIV {self._lane_cells}, last_cell DIV {self._lane_cells})"
        return requests_df.withColumn("lane", expr(f"explode({lanes_expr})"))

    def _search(self, queries_df: DataFrame, k: int, at_home: bool) -> DataFrame:
        pivots = self._pivots
        cells_df = self._cells.withColumn("lane", expr(f"cell DIV {self._lane_cells}"))
        # Pin the partition count: sizing by input would leave too few for this join's large output.
        requests_df = self._requests(queries_df, at_home).repartition(
            self._partitions, "pivot", "lane"
        )
        candidates_df = requests_df.join(
            cells_df.hint("merge"), ["pivot", "lane"]
        ).where((col("near") <= col("outer")) & (col("inner") <= col("far")))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pivot, block, cell in zip(*batch.columns):
                    yield _search_cell(block, cell, pivots[pivot.as_py()], k, at_home)

        schema = "query long, query_id long, vec_id long, score long"
        hits_df = candidates_df.select("pivot", "queries", "members").mapInArrow(
            search_partition, schema
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        return hits_df.withColumn("rank", rank).where(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<double>"))
    return df.where(col("vec_id").isNotNull() & is_complete("vector"))


def _route_queries(
    block: pa.RecordBatch, pivots: np.ndarray, bands: list[_Band], at_home: bool
) -> Iterator[pa.RecordBatch]:
    queries = annuli.to_structured_array(block, annuli.query_dtype(pivots.shape[1]))
    for band in bands:
        if at_home:
            matches_pivot = block["pivot"].to_numpy() == band.pivot
            min_distance = max_distance = np.where(
                matches_pivot, block["distance"], np.inf
            )
        else:
            pivot = pivots[band.pivot]
            lower_bounds = queries["floor_score"]
            min_distance, max_distance = annuli.reach(
                queries["vector"], lower_bounds, pivot, band.longest
            )
        if (
            overlaps := (min_distance <= band.outer) & (band.inner <= max_distance)
        ).any():
            request = {
                "pivot": band.pivot,
                "first_cell": band.first_cell,
                "last_cell": band.last_cell,
                "near": min_distance[overlaps].min(),
                "far": max_distance[overlaps].max(),
                "queries": queries[overlaps].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([request])


def _search_cell(
    block: pa.Scalar, cell: pa.Scalar, pivot: np.ndarray, k: int, at_home: bool
) -> pa.RecordBatch:
    queries = np.frombuffer(block.as_py(), annuli.query_dtype(len(pivot)))
    members = np.frombuffer(cell.as_py(), annuli.member_dtype(len(pivot)))
    if at_home:
        distances = annuli.l2_norms(queries["vector"] - pivot)
        queries = queries[
            (members["distance"][0] <= distances)
            & (distances <= members["distance"][-1])
        ]
    scores, ids = annuli.search(queries, members, pivot, k)
    lower_bounds = queries["floor_score"][:, None]
    bound_ids = queries["floor_id"][:, None]
    is_hit = (scores > lower_bounds) | (scores == lower_bounds) & (
        scores > NO_SCORE
    ) & (ids <= bound_ids)
    hit_queries = queries[np.nonzero(is_hit)[0]]
    columns = [
        hit_queries["query"].copy(),
        hit_queries["vec_id"].copy(),
        ids[is_hit],
        scores[is_hit],
    ]
    return pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

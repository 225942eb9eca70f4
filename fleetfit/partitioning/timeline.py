"""Skew-tolerant ordered window functions that spread hot keys across tasks.

A window partitioned by user sorts all of a user's rows in one task. A :class:`Timeline` samples the
input first and splits only the hot keys into slices of roughly equal size. Windows then run per
slice, and the state carried between slices (a running total, the previous value) is computed from
one summary row per slice and joined back. Results match those of a standard window, which is used
when there are no hot keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import Template
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.runtime import SLICE_ROWS, TASK_ROWS, shuffle_partitions

# Caps the sample, slice boundaries and broadcast slice summaries regardless of input size.
MAX_SLICES = 16_384
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32


class WindowMeasure(NamedTuple):
    """A window function defined by four SQL templates so it can be evaluated per slice.

    ``within`` computes the slice-local value, which the other templates reference as ``$own``.
    ``summary`` extracts the state to propagate from a slice's ``$first`` or ``$last`` row by
    ``$order``. ``carry`` combines the summaries of the other slices, and ``merged`` combines
    ``$own`` with that ``$carry`` to produce the final value.
    """

    within: str
    summary: str
    carry: str
    merged: str


def running_total(value_expr: str) -> WindowMeasure:
    """Build a measure for the cumulative sum of a non-null ``value_expr``, including the current row."""
    return WindowMeasure(
        within=f"sum({value_expr}) OVER ($window ROWS UNBOUNDED PRECEDING)",
        summary="$last($own, $order)",
        carry="sum($carry) OVER ($window ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        merged="$own + coalesce($carry, 0)",
    )


def position() -> WindowMeasure:
    """Build a measure for the 1-based row number within each key."""
    return running_total("1L")


def previous(value_expr: str) -> WindowMeasure:
    """Build a measure for the last non-null ``value_expr`` before the current row."""
    return _nearest_non_null(value_expr, "lag", "$last")


def next_non_null(value_expr: str) -> WindowMeasure:
    """Build a measure for the first non-null ``value_expr`` after the current row."""
    return _nearest_non_null(value_expr, "lead", "$first")


def _nearest_non_null(
    value_expr: str, offset_func: str, boundary_agg: str
) -> WindowMeasure:
    return WindowMeasure(
        within=f"{offset_func}({value_expr}) IGNORE NULLS OVER ($window)",
        summary=f"{boundary_agg}(coalesce({value_expr}, $own), $order)",
        carry=f"{offset_func}($carry) IGNORE NULLS OVER ($window)",
        merged="coalesce($own, $carry)",
    )


def previous_n_values(value_expr: str, count: int) -> WindowMeasure:
    """Build a measure for the previous ``count`` non-null values, nearest first and null-padded."""
    return _nearest_n_values(value_expr, count, "lag", "$last")


def next_n_values(value_expr: str, count: int) -> WindowMeasure:
    """Build a measure for the next ``count`` non-null values, nearest first and null-padded."""
    return _nearest_n_values(value_expr, count, "lead", "$first")


def _nearest_n_values(
    value_expr: str, count: int, offset_func: str, boundary_agg: str
) -> WindowMeasure:
    def build_offset_array(expr: str) -> str:
        offset_exprs = (
            f"{offset_func}({expr}, {n}) IGNORE NULLS OVER ($window)"
            for n in range(1, count + 1)
        )
        return f"array({', '.join(offset_exprs)})"

    boundary_values = (
        f"array_compact({boundary_agg}(array_prepend($own, {value_expr}), $order))"
    )
    padded_values = f"concat(array_compact($own), $carry, array_repeat(NULL, {count}))"
    is_final = f"$carry IS NULL OR $own[{count - 1}] IS NOT NULL"
    return WindowMeasure(
        within=build_offset_array(value_expr),
        summary=f"nullif({boundary_values}, array())",
        carry=f"slice(flatten(array_compact({build_offset_array('$carry')})), 1, {count})",
        merged=f"IF({is_final}, $own, slice({padded_values}, 1, {count}))",
    )


class _SliceBoundaries(NamedTuple):
    points: Column
    count: int
    is_hot: str
    is_hot_copy: str | None

    @property
    def has_hot_copies(self) -> bool:
        return self.is_hot_copy is not None


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by non-null ``keys`` and sorted by ``order``. Only duplicates may tie."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: _SliceBoundaries | None = None
    backwards: bool = False
    coarser_keys: tuple[str, ...] = ()
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = ("ts", "seq"),
        by_rows: bool = False,
    ) -> "Timeline":
        """Build a timeline by detecting hot keys in ``df``. Runs a count and samples large inputs.

        Slice boundaries only affect load balancing, so ``df`` can be any cheap proxy with the same
        distribution as the data to be scanned, such as the raw log.

        Spark sizes tasks by shuffle bytes. If the data expands significantly after the shuffle,
        set ``by_rows`` to derive the number of tasks and slices from the row count instead.
        """
        spark = df.sparkSession
        row_count = df.count()
        num_tasks = None
        if by_rows and row_count > (rows_per_task := TASK_ROWS.of(spark)):
            num_tasks = max(
                math.ceil(row_count / rows_per_task),
                spark.sparkContext.defaultParallelism,
            )
        boundaries = _find_slice_boundaries(
            df, row_count, keys, order, max(shuffle_partitions(spark), num_tasks or 0)
        )
        return cls(tuple(keys), tuple(order), boundaries, tasks=num_tasks)

    def split_by(self, df: DataFrame, key: str) -> "Timeline":
        """Return a timeline that is also partitioned by ``key``.

        It can only have hot keys if this timeline does. If this one has none, they share a shuffle.
        """
        keys = (*self.keys, key)
        if self.cuts:
            return Timeline.of(df, keys, self.order)
        return Timeline(keys, self.order, coarser_keys=self.keys)

    def reversed(self) -> "Timeline":
        return replace(self, backwards=not self.backwards)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key if there are no hot keys, so later steps on these keys avoid a shuffle."""
        return df if self.cuts else self._shuffle(df, self.coarser_keys or self.keys)

    def reunite(self, df: DataFrame) -> DataFrame:
        """Repartition by key to merge the slices of hot keys. Use once few of their rows remain."""
        return self._shuffle(df, self.keys) if self.cuts else df

    def _shuffle(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            df.repartition(self.tasks, *keys) if self.tasks else df.repartition(*keys)
        )

    def scan(
        self, df: DataFrame, distinct: bool = False, **measures: WindowMeasure
    ) -> DataFrame:
        """Add one column per measure, deduplicating first if ``distinct`` is set.

        Duplicates are adjacent after sorting, so removing them needs no extra shuffle. Only records
        with enough duplicates to fill a slice are deduplicated up front, as they cannot be split.
        """
        if not self.cuts:
            df = self.gather(df) if self.coarser_keys or self.tasks else df
            return self._within(df, self.keys, distinct, measures)
        if distinct and self.cuts.has_hot_copies:
            # distinct() keeps every unique row a task sees in memory, so the other rows bypass it.
            deduplicated = df.where(self.cuts.is_hot_copy).distinct()
            df = df.where(f"NOT ({self.cuts.is_hot_copy})").union(deduplicated)
        slice_keys = [*self.keys, "_slice"]
        windowed = self._within(self._sliced(df), slice_keys, distinct, measures)
        hot_rows = df.where(self.cuts.is_hot)
        hot_slices = self._within(
            self._sliced(hot_rows), slice_keys, distinct, measures
        )
        windowed = windowed.join(
            broadcast(self._carries(hot_slices, measures)), slice_keys, "left"
        )
        merged_exprs = {
            name: self._fill(measure.merged, name) for name, measure in measures.items()
        }
        return windowed.select(*df.columns, *to_aliased_columns(**merged_exprs))

    def _within(
        self,
        df: DataFrame,
        keys: Sequence[str],
        distinct: bool,
        measures: dict[str, WindowMeasure],
    ) -> DataFrame:
        window = _window_spec(keys, self.order, self.backwards)
        if distinct:
            is_first = f"rank() OVER ({window}) = row_number() OVER ({window})"
            df = (
                with_column_exprs(df, _is_first=is_first)
                .where("_is_first")
                .drop("_is_first")
            )
        window_exprs = {
            name: self._fill(m.within, name, window) for name, m in measures.items()
        }
        return with_column_exprs(df, **window_exprs)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Repartition by key and ``_slice``, which for hot keys counts boundaries at or before the row."""
        sort_key = struct(*self.keys, *self.order)
        df = with_column_exprs(df, _slice="0", _is_hot=self.cuts.is_hot)
        # Binary search with one projection per step, so it stays in whole-stage codegen.
        for bit in reversed(range(self.cuts.count.bit_length())):
            candidate_slice = F.expr(f"_slice + {1 << bit}")
            reached_boundary = col("_is_hot") & (
                get(self.cuts.points, candidate_slice - 1) <= sort_key
            )
            df = df.withColumn(
                "_slice",
                when(reached_boundary, candidate_slice).otherwise(col("_slice")),
            )
        # The generator acts as an optimizer barrier. Without it, Catalyst traces the join key back
        # through the projections, and the expression triples in size at every step.
        df = with_column_exprs(df, _slice="explode_outer(array(_slice))")
        # The explicit shuffle keeps Spark from reusing an earlier partitioning by key alone.
        return self._shuffle(df.drop("_is_hot"), [*self.keys, "_slice"])

    def _carries(
        self, hot_slices: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the state carried into each hot-key slice. Returns at most two rows per boundary."""
        slice_keys = [*self.keys, "_slice"]
        slice_window = _window_spec(slice_keys, self.order, self.backwards)
        cross_slice_window = _window_spec(self.keys, ["_slice"], self.backwards)
        neighbor_sum = (
            f"lag(_slice) OVER ({slice_window}) + lead(_slice) OVER ({slice_window})"
        )
        boundary_rows = with_column_exprs(
            hot_slices, _is_edge=f"({neighbor_sum}) IS NULL"
        ).where("_is_edge")
        summary_exprs = {
            f"_carry_{name}": self._fill(m.summary, name)
            for name, m in measures.items()
        }
        carry_exprs = {
            f"_carry_{name}": self._fill(m.carry, name, cross_slice_window)
            for name, m in measures.items()
        }
        return with_column_exprs(
            boundary_rows.groupBy(*slice_keys).agg(
                *to_aliased_columns(**summary_exprs)
            ),
            **carry_exprs,
        )

    def _fill(self, template: str, name: str, window: str = "") -> str:
        first_agg, last_agg = (
            ("max_by", "min_by") if self.backwards else ("min_by", "max_by")
        )
        order_struct = f"struct({', '.join(self.order)})"
        return Template(template).safe_substitute(
            own=name,
            carry=f"_carry_{name}",
            window=window,
            order=order_struct,
            first=first_agg,
            last=last_agg,
        )


def _window_spec(
    keys: Sequence[str], order: Sequence[str], descending: bool = False
) -> str:
    sort_exprs = (f"{column} DESC" if descending else column for column in order)
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(sort_exprs)}"


def _find_slice_boundaries(
    df: DataFrame,
    row_count: int,
    keys: Sequence[str],
    order: Sequence[str],
    num_partitions: int,
) -> _SliceBoundaries | None:
    spark = df.sparkSession
    max_slices = min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)
    rows_per_slice = max(SLICE_ROWS.of(spark), math.ceil(row_count / max_slices))
    if row_count <= rows_per_slice:
        return None
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    projected = df.select(*keys, *order)
    sample = projected.sample(stride / rows_per_slice, seed=0)
    window = _window_spec(keys, order)
    ranked = with_column_exprs(
        sample, _row=f"row_number() OVER ({window})", _tie=f"rank() OVER ({window})"
    )
    # JSON makes the boundaries a single literal and avoids converting timestamps through Python.
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    json_col = to_json(sort_array(collect_list(struct(*keys, *order))), json_options)
    key_hash, record_hash = (
        f"xxhash64({', '.join(columns)})" for columns in (keys, [*keys, *order])
    )
    agg_cols = to_aliased_columns(
        count="count(*)",
        hot_keys=f"collect_set({key_hash})",
        hot_copies=f"collect_set({record_hash}) FILTER (WHERE _row - _tie >= {stride})",
    )
    boundary_summary = ranked.where(f"_row % {stride} = 0").agg(json_col, *agg_cols)
    boundaries_json, num_boundaries, hot_key_hashes, hot_duplicate_hashes = (
        boundary_summary.first()
    )
    if num_boundaries == 0:
        return None
    schema = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in projected.dtypes)}>>"
    is_hot = _hash_in_predicate(key_hash, hot_key_hashes)
    is_hot_duplicate = (
        _hash_in_predicate(record_hash, hot_duplicate_hashes)
        if hot_duplicate_hashes
        else None
    )
    return _SliceBoundaries(
        from_json(lit(boundaries_json), schema, json_options),
        num_boundaries,
        is_hot,
        is_hot_duplicate,
    )


def _hash_in_predicate(hash_expr: str, hashes: Sequence[int]) -> str:
    return f"{hash_expr} IN ({', '.join(f'{value}L' for value in hashes)})"

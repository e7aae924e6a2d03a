"""Skew-tolerant window functions: running totals, row numbers and previous or next values."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from rodante import settings
from rodante.operators.lookup import null_safe_join
from rodante.operators.sizing import (
    Measured,
    repartition_by_size,
    materialize,
    create_local_dataframe,
)
from rodante.operators.skew import PIECES, find_hot_keys

_SLICE = "_slice"
_CARRY = "_carry"


def _range_partition(
    df: DataFrame, order_by: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition `df` into slices. The bounds are sampled, so materialize the result before reusing it."""
    spark = df.sparkSession
    num_slices = 2 * min(
        settings.get_shuffle_partitions(spark),
        math.ceil(row_count / settings.get_task_rows(spark)),
    )
    return df.repartitionByRange(num_slices, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _through(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class OrderedAggregate:
    """A window aggregate, computed `within` a whole group or merged from its slices (range partitions).

    `summary` aggregates a slice to one value, `carry` turns a group's summaries into the value each
    slice needs from the others, and `combine` merges that value with the slice's partial result.
    """

    within: Callable[[WindowSpec, Sequence[str]], Column]
    summary: Callable[[Sequence[str]], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_total(amount: Column) -> OrderedAggregate:
    """Compute the cumulative sum of a non-null `amount` within the group, including the current row."""
    return OrderedAggregate(
        within=lambda window, order_by: F.sum(amount).over(
            _through(window.orderBy(*order_by))
        ),
        summary=lambda order_by: F.sum(amount),
        carry=lambda sums, window: coalesce(
            F.sum(sums).over(_before(window.orderBy(_SLICE))), lit(0)
        ),
        combine=lambda partial, carry: partial + carry,
    )


def row_number() -> OrderedAggregate:
    """Compute the 1-based row number within the group as a 64-bit integer."""
    return running_total(lit(1))


def group_total(amount: Column) -> OrderedAggregate:
    """Compute the sum of `amount` over the whole group."""
    return OrderedAggregate(
        within=lambda window, order_by: F.sum(amount).over(window),
        summary=lambda order_by: F.sum(amount),
        carry=lambda sums, window: F.sum(sums).over(window),
        combine=lambda partial, carry: carry,
    )


def first_value(value: Column) -> OrderedAggregate:
    """Get the `value` of the group's first row."""
    return OrderedAggregate(
        within=lambda window, order_by: first(value).over(
            _through(window.orderBy(*order_by))
        ),
        summary=lambda order_by: min_by(value, struct(*order_by)),
        carry=lambda first_values, window: first(first_values).over(
            _through(window.orderBy(_SLICE))
        ),
        combine=lambda partial, carry: carry,
    )


def previous_non_null(value: Column) -> OrderedAggregate:
    """Get the nearest preceding non-null `value` in the group."""
    return _nearest_non_null(value, asc, max_by)


def next_non_null(value: Column) -> OrderedAggregate:
    """Get the nearest following non-null `value` in the group."""
    return _nearest_non_null(value, desc, min_by)


def _nearest_non_null(
    value: Column, direction: Callable, boundary_agg: Callable
) -> OrderedAggregate:
    def last_non_null(
        column: Column, window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        return last(column, ignorenulls=True).over(
            _before(window.orderBy(*map(direction, order_by)))
        )

    return OrderedAggregate(
        within=lambda window, order_by: last_non_null(value, window, order_by),
        summary=lambda order_by: boundary_agg(
            value, when(value.isNotNull(), struct(*order_by))
        ),
        carry=lambda boundary_values, window: last_non_null(
            boundary_values, window, [_SLICE]
        ),
        combine=coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows for running window functions without sending a skewed group to a single task.

    Groups of normal size use regular windows. A hot group is range-partitioned into slices, and
    the window runs within each slice. State is carried between slices through a summary with one
    row per slice and hot group: at most three rows per shuffle partition.
    """

    by: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None
    sliced: DataFrame | None
    sliced_is_stored: bool = True

    @classmethod
    def of(
        cls,
        df: DataFrame | Measured,
        keys: Sequence[str],
        order_by: Sequence[str],
        skew_threshold: int | None = None,
    ) -> "OrderedGroups":
        """Group by `keys`, which may be empty. `order_by` sorts ascending and must be unique within a group.

        `skew_threshold` is the row count threshold for hot groups, and defaults to the per-task row limit.
        """
        table = materialize(df)
        df = table.frame
        if table.fits_one_task:
            return cls(keys, order_by, df if keys else df.coalesce(1), None)
        if not keys:
            return cls(
                keys,
                order_by,
                None,
                materialize(_range_partition(df, order_by, table.row_count)).frame,
            )
        hot_keys = find_hot_keys(df.sparkSession, df, keys, skew_threshold)
        if hot_keys is None:
            return cls(
                keys, order_by, repartition_by_size(df, keys, table.total_bytes), None
            )
        marked_df = hot_keys.mark(df)
        regular_df = repartition_by_size(
            marked_df.where(col(PIECES).isNull()).drop(PIECES), keys, table.total_bytes
        )
        hot_df = marked_df.where(col(PIECES).isNotNull()).drop(PIECES)
        return cls(
            keys,
            order_by,
            regular_df,
            materialize(
                _range_partition(hot_df, [*keys, *order_by], table.row_count)
            ).frame,
        )

    @property
    def frame(self) -> DataFrame:
        """All rows, including the columns added so far."""
        if self.sliced is None:
            return self.whole
        sliced = self.sliced.drop(_SLICE)
        return sliced if self.whole is None else self.whole.unionByName(sliced)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter by `condition`. Subsequent aggregates only see the matching rows."""
        return replace(
            self,
            whole=None if self.whole is None else self.whole.where(condition),
            sliced=None if self.sliced is None else self.sliced.where(condition),
        )

    def with_columns(self, **columns: OrderedAggregate) -> "OrderedGroups":
        """Add mutually independent aggregate columns, sharing one window and one summary."""
        group_window = Window.partitionBy(*self.by)
        whole, sliced = self.whole, self.sliced
        if whole is not None:
            # Without grouping keys, the data is only left unsliced if it is known to fit in one partition.
            window = (
                group_window if self.by else Window.partitionBy(spark_partition_id())
            )
            whole = whole.withColumns(
                {name: agg.within(window, self.order) for name, agg in columns.items()}
            )
        if sliced is not None:
            # The slices are read twice, so without materializing, each chained call would double the plan.
            sliced = sliced if self.sliced_is_stored else materialize(sliced).frame
            slice_keys = [*self.by, _SLICE]
            carry_cols = {f"{_CARRY}_{name}": agg for name, agg in columns.items()}
            summaries = [
                agg.summary(self.order).alias(carry_col)
                for carry_col, agg in carry_cols.items()
            ]
            carry_df = sliced.groupBy(*slice_keys).agg(*summaries)
            carry_df = carry_df.withColumns(
                {
                    name: agg.carry(col(name), group_window)
                    for name, agg in carry_cols.items()
                }
            )
            combined = {
                name: agg.combine(
                    agg.within(Window.partitionBy(*slice_keys), self.order),
                    col(carry_col),
                )
                for (name, agg), carry_col in zip(columns.items(), carry_cols)
            }
            sliced = (
                null_safe_join(sliced, broadcast(carry_df), slice_keys, "left")
                .withColumns(combined)
                .drop(*carry_cols)
            )
        return replace(self, whole=whole, sliced=sliced, sliced_is_stored=False)


def number_rows(
    df: DataFrame | Measured, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number all rows 1..N, sorted ascending by `order_by`, which must be unique.

    Input too large for one task takes a single shuffle: each sorted slice numbers its own rows,
    which are then offset by the row counts of the preceding slices.
    """
    table = materialize(df)
    if table.fits_one_task:
        return (
            OrderedGroups.of(table, [], order_by)
            .with_columns(**{output_col: row_number()})
            .frame
        )

    sorted_df = _range_partition(
        table.frame, order_by, table.row_count
    ).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    ).frame
    slice_stats = sorted(
        indexed_df.groupBy(_SLICE).agg(F.min(output_col), count("*")).collect()
    )
    slice_starts = accumulate((size for _, _, size in slice_stats), initial=1)
    offsets = [
        (slice_id, start - first_id)
        for (slice_id, first_id, _), start in zip(slice_stats, slice_starts)
    ]
    offsets_df = create_local_dataframe(
        indexed_df.sparkSession, offsets, f"{_SLICE} int, {_CARRY} long"
    )
    joined_df = indexed_df.join(broadcast(offsets_df), _SLICE)
    return joined_df.withColumn(output_col, col(output_col) + col(_CARRY)).drop(
        _SLICE, _CARRY
    )

"""Exact percentiles, computed without collecting a group's values on a single node."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from rodante.operators.ordered import OrderedGroups, group_total, running_total


def _percentile(value_col: str, fraction: float) -> Column:
    position = fraction * (col("_size") - 1)
    lower = F.min(when(col("_through") > floor(position), col(value_col)))
    upper = F.min(when(col("_through") > ceil(position), col(value_col)))
    upper_weight = F.max(position - floor(position))
    interpolated = when(lower == upper, lower).otherwise(
        lower * (1 - upper_weight) + upper * upper_weight
    )
    return when(F.max("_size") > 0, interpolated.cast("double"))


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: Column,
    fractions: Mapping[str, float],
    *measures: Column,
) -> DataFrame:
    """Return one row per group with `measures` and a percentile column for each entry in `fractions`.

    `histogram` has one row per group and distinct value, with `weight` as its frequency. The
    percentile p is at position p * (n - 1) of the sorted values, linearly interpolated between
    adjacent values. It is null for a group with zero total weight.
    """
    groups = OrderedGroups.of(histogram, keys, [value_col])
    cumulative = groups.with_columns(
        _through=running_total(weight), _size=group_total(weight)
    )
    percentiles = [
        _percentile(value_col, fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return cumulative.frame.groupBy(*keys).agg(*measures, *percentiles)

"""Small DataFrame transformations and aggregates shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, when


def select_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Like `select`, but each expression is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter on it. For parsed values,
    which a file scan cannot filter on, that only doubles the parsing cost. Filters on a generator's
    output are not pushed down, so a single-row generator acts as an optimization barrier.
    """
    return df.select(*columns).selectExpr("inline(array(struct(*)))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def concatenate(dfs: Sequence[DataFrame], position_col: str) -> DataFrame:
    """Union the DataFrames, offsetting each one's 64-bit `position_col` to sort after the preceding ones."""
    if len(dfs) == 1:
        return dfs[0]
    min_position, max_position = (
        union_all(dfs).agg(F.min(position_col), F.max(position_col)).first()
    )
    stride = 0 if min_position is None else max_position - min_position + 1
    dtype = (
        "long"
        if max(max_position or 0, 0) + stride * len(dfs) < 2**63
        else "decimal(38,0)"
    )
    return union_all(
        df.withColumn(
            position_col, lit(str(index * stride)).cast(dtype) + col(position_col)
        )
        for index, df in enumerate(dfs)
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, sorted by `order_by`. Each task deduplicates its rows before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by`. Each task deduplicates its rows before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def cells(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `fields` into `field_name` and `value`, retaining the `keep` columns."""
    return df.unpivot(list(keep), list(fields), "field_name", "value")


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute `row_count` per `field_name` and `value` for several fields in one scan.

    Counting first lets a job clean or parse each distinct value once instead of once per row.
    """
    return (
        cells(df, fields)
        .groupBy("field_name", "value")
        .agg(count("*").alias("row_count"))
    )


def commonest(value: Column | str, weight_col: str = "row_count") -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by the smallest value."""
    value = col(value) if isinstance(value, str) else value
    return min_by(value, when(value.isNotNull(), struct(-col(weight_col), value)))


def sum_if(condition: Column, amount_col: str = "row_count") -> Column:
    """Sum `amount_col` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, col(amount_col)).otherwise(0))

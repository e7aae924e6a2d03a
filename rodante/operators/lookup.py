"""Null-safe lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from rodante import settings
from rodante.operators.sizing import Measured, repartition_by_size, materialize
from rodante.operators.skew import PIECES, KeySource, find_hot_keys

_SALT = "_salt"

# The Bloom filter uses 64-bit words. Above the maximum keys per word, its false positive rate is too high.
_BEST_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32
_BROADCAST_BYTES_PER_WORD = 48


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join on shared column names, keeping one copy of each key."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup(
    df: DataFrame,
    table: DataFrame | Measured,
    on: Sequence[str],
    how: str = "left",
    keys_from: KeySource | None = None,
) -> DataFrame:
    """Join a large `df` to a lookup `table` that has only a few rows per key.

    A table within the broadcast threshold is broadcast, so `df` is not shuffled. Otherwise both
    sides are shuffled; hot keys are salted in `df`, and their table rows are replicated once per
    salt. `how` is `left`, `inner`, `left_semi` or `left_anti`.

    When chaining lookups, pass the original input as `keys_from`. Hot keys are then detected
    from it, which avoids recomputing the earlier joins.
    """
    table = materialize(table)
    if table.fits_broadcast:
        return null_safe_join(df, broadcast(table.frame), on, how)
    return salted_join(df, table.frame, on, how, keys_from)


def bloom_filter_lookup(
    df: DataFrame, table: DataFrame | Measured, on: Sequence[str], how: str
) -> DataFrame:
    """Run a `left_semi` or `left_anti` lookup where few rows match. `df` may be read twice, so it should be stored.

    If the table is too large to broadcast, a Bloom filter that sets three bits per key is broadcast
    instead. Rows that fail the filter cannot match, so only the rest are shuffled and joined.
    """
    table = materialize(table)
    max_words = settings.broadcast_bytes(df.sparkSession) // _BROADCAST_BYTES_PER_WORD
    num_words = min(1 + table.row_count // _BEST_KEYS_PER_WORD, max_words)
    key_types_match = df.select(*on).dtypes == table.frame.select(*on).dtypes
    if (
        table.fits_broadcast
        or table.row_count > num_words * _MOST_KEYS_PER_WORD
        or not key_types_match
    ):
        return lookup(df, table, on, how)

    word_index = pmod(xxhash64(*on), lit(num_words))
    bit_hash = F.hash(*on)
    bit1, bit2, bit3 = (
        call_function("shiftleft", expr("1L"), shiftright(bit_hash, n))
        for n in (0, 6, 12)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = materialize(
        table.frame.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    ).frame
    probed_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined_df = salted_join(
        probed_df.where(may_match).drop(*bloom_df.columns),
        table.frame,
        on,
        how,
        keys_from=df,
    )
    return (
        joined_df
        if how == "left_semi"
        else joined_df.union(probed_df.where(~may_match).drop(*bloom_df.columns))
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: KeySource | None = None,
) -> DataFrame:
    """Run the shuffle join path of `lookup`, skipping the size check for a table known to be large."""
    return null_safe_join(*_salt_hot_keys(df, table, on, keys_from), how).drop(_SALT)


def bounded_join(
    df: DataFrame, table: Measured, key: str, input_bytes: int, keys_from: KeySource
) -> DataFrame:
    """Run an inner `lookup` whose task size doesn't grow with `input_bytes`. `key` must be non-null in `table`."""
    if table.fits_broadcast:
        return lookup(df, table, [key], "inner")
    *sides, on = _salt_hot_keys(df, table.frame, [key], keys_from)
    left, right = (
        repartition_by_size(side, on, input_bytes + table.total_bytes) for side in sides
    )
    return left.join(right, on).select(*df.columns, *table.frame.drop(key).columns)


def _salt_hot_keys(
    df: DataFrame, table: DataFrame, on: Sequence[str], keys_from: KeySource | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of the join and the join keys, adding a salt column if any key is hot."""
    hot_keys = find_hot_keys(
        df.sparkSession, df if keys_from is None else keys_from, on
    )
    if hot_keys is None:
        return df, table, list(on)

    num_salts = coalesce(col(PIECES), lit(1))
    # Salting by input partition also spreads duplicate rows and, unlike a random salt, is stable across task retries.
    salted_df = (
        hot_keys.mark(df)
        .withColumn(_SALT, pmod(spark_partition_id(), num_salts))
        .drop(PIECES)
    )
    # Equal keys only produce the same hash if they have the same data type.
    cast_df = table.withColumns(
        {name: col(name).cast(df.schema[name].dataType) for name in on}
    )
    replicated_df = hot_keys.mark(cast_df).withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df, replicated_df.drop(PIECES), [*on, _SALT]

"""A many-to-many join that salts high-fan-out keys to spread them across the cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rodante import settings
from rodante.operators.lookup import lookup
from rodante.operators.sizing import materialize


def pair_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner join on shared column names. Both sides are read twice.

    Output rows are first counted per join key. If a key exceeds the per-task row limit, its rows on
    the larger side are salted by row hash, and those on the smaller side are replicated once per salt.
    Rows with other keys are never replicated.
    """
    spark = left.sparkSession
    keys_df = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    left_count = count_if("_is_left")
    right_count = count_if(~col("_is_left"))
    num_tasks = ceil(
        left_count.cast("double") * right_count / settings.get_task_rows(spark)
    )
    num_partitions = settings.get_shuffle_partitions(spark)
    key_stats_df = keys_df.groupBy(*on).agg(
        least(num_tasks, lit(2 * num_partitions)).alias("_shares"),
        (left_count >= right_count).alias("_deal_left"),
    )
    hot_keys = materialize(key_stats_df.where("_shares > 1"))
    if not hot_keys.row_count:
        return left.join(right, list(on))

    def add_salt(df: DataFrame, is_left: bool) -> DataFrame:
        num_salts = coalesce("_shares", lit(1))
        hash_salt = when(
            col("_deal_left") == is_left, array(pmod(xxhash64(*df.columns), num_salts))
        )
        salt = explode(hash_salt.otherwise(sequence(lit(0), num_salts - 1))).alias(
            "_share"
        )
        # An explicit partition count stops Spark from coalescing small partitions that produce many output rows.
        return (
            lookup(df, hot_keys, on)
            .select(*df.columns, salt)
            .repartition(num_partitions, *on, "_share")
        )

    return (
        add_salt(left, True)
        .join(add_salt(right, False), [*on, "_share"])
        .drop("_share")
    )

"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit, shiftright, xxhash64

from rodante.operators.dimension import POSITION
from rodante.operators.ordered import OrderedGroups, row_number
from rodante.registry.readings import parse_fields

# Hashes are counted in 2^12 buckets to find the sampling cutoff.
_SAMPLE_HASH_BUCKET_BITS = 12


def draw_audit_sample(
    df: DataFrame, sampling_interval: int = 50, seed: int = 0
) -> DataFrame:
    """Sample one in `sampling_interval` rows per province, rounded up, and add sample weights.

    Each row's position is hashed into `ticket`, and the rows with the lowest hashes are selected.
    A histogram of the hashes gives each province's cutoff, so only the sampled rows and a few
    extra candidates are sorted.
    """
    stratum = "provincia_nombre"
    hash_bucket = shiftright("ticket", 64 - _SAMPLE_HASH_BUCKET_BITS)
    row_hash = xxhash64(lit(seed), POSITION)
    stratum_window = Window.partitionBy(stratum)
    cutoffs_df = (
        parse_fields(df, stratum, ticket=row_hash)
        .groupBy(stratum, hash_bucket.alias("range"))
        .count()
        .withColumn(
            "rows_through", F.sum("count").over(stratum_window.orderBy("range"))
        )
        .withColumn("population", F.sum("count").over(stratum_window))
        .withColumn("draws", ceil(col("population") / sampling_interval))
        .where(col("rows_through") >= col("draws"))
        .groupBy(stratum, "population", "draws")
        .agg(F.min("range").alias("last_range"))
    )
    # The cutoffs are safe to broadcast because there are at most 25 provinces.
    candidates_df = (
        parse_fields(df, POSITION, stratum, "codigo_vehiculo", ticket=row_hash)
        .join(broadcast(cutoffs_df), stratum)
        .where(hash_bucket <= col("last_range"))
    )
    return (
        OrderedGroups.of(candidates_df, [stratum], ["ticket", POSITION])
        .with_columns(draw=row_number())
        .frame.where(col("draw") <= col("draws"))
        .select(
            POSITION,
            stratum,
            "codigo_vehiculo",
            (col("population") / col("draws")).alias("sample_weight"),
        )
    )

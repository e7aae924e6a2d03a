"""Size-limited samples of labelled texts for training classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from rodante.llm.tasks import whole_text, write_temp_table
from rodante.operators.sizing import create_local_dataframe


def assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of `doc_id` as a string, modulo `num_folds`. Null ids get a null fold."""
    return crc32(col("doc_id").cast("string")) % num_folds


def draw_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return `doc_id`, `label` and full `text` for up to `max_rows` documents totalling at most `max_bytes` of text.

    `labels` has columns `doc_id` and `label`. Sampling uses a hash of the id, so it is independent of
    partitioning and row order. Documents are deduplicated by id, keeping the minimum text, and are
    included only if their labels agree on 0 or 1. Null ids and null labels are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
    valid_labels = labels.where("label IN (0, 1)").select(
        col("doc_id").cast("long"), col("label").cast("int")
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("greatest")
    )
    consistent_labels = label_ranges.where("label = greatest").drop("greatest")
    matched_labels = consistent_labels.join(texts.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    joined = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    sample = write_temp_table(joined, "labelled").frame

    excluded_ids, remaining_bytes = [], max_bytes
    for _, doc_id, text_bytes in sorted(
        sample.select(xxhash64("doc_id"), "doc_id", octet_length("text")).collect()
    ):
        if text_bytes <= remaining_bytes:
            remaining_bytes -= text_bytes
        else:
            excluded_ids.append([doc_id])
    return sample.join(
        broadcast(
            create_local_dataframe(docs.sparkSession, excluded_ids, "doc_id long")
        ),
        "doc_id",
        "left_anti",
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)

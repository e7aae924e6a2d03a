"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the
`documents`, `labels` and `benchmark` tables. Each result is written as Parquet to shared storage and
read back as the next stage's `docs`, so a lost executor forces at most part of one stage to rerun.

Every stage accepts an empty table, nulls in any column and duplicate rows, and passes other columns
through. Null text is evaluated as an empty string and remains null in the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from rodante.llm import bpe
from rodante.llm.decontamination import drop_contaminated
from rodante.llm.pii import redact_personal_data
from rodante.llm.queries import BYTE_TOKENIZER, quality_model, tokenizer_file
from rodante.llm.simhash import drop_near_duplicates
from rodante.llm.tasks import whole_text
from rodante.registry.tables import read
from rodante.session import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`."""
    return docs.where(quality_model(spark, sf_dir).score(spark) >= 0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest id in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `is_lossless` (whether the ids decode to the original text).

    Existing columns with these names are overwritten, and any `decoded` column is dropped.
    """
    encoded_df = bpe.round_trip(docs, bpe.BytePairCodec(tokenizer_file(BYTE_TOKENIZER)))
    metrics = {
        "n_tokens": size("token_ids").cast("long"),
        "is_lossless": col("decoded") == whole_text(),
    }
    return encoded_df.withColumns(metrics).drop("decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the filtered, redacted and tokenized documents."""
    docs = read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

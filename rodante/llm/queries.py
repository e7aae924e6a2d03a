"""Jobs that run the corpus operators on a data directory with `documents`, `labels`, `benchmark` and `embeddings`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from rodante.llm import bpe
from rodante.llm.decontamination import find_contained_items
from rodante.llm.labelled import assign_fold
from rodante.llm.licenses import find_licenses
from rodante.llm.neighbours import NeighbourSearch
from rodante.llm.passages import repeated_passages
from rodante.llm.pii import find_personal_data
from rodante.llm.quality import QualityModel
from rodante.llm.simhash import near_duplicate_groups
from rodante.llm.token_store import TextEncoder, TokenStore
from rodante.llm.toxicity import ToxicityModel
from rodante.registry.tables import read
from rodante.session import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
# Maps each label to its number of folds and the fold held out for evaluation.
HELD_OUT_FOLDS = {"quality": (3, 1), "toxic": (5, 0)}
BASE_KINDS = ("email", "ip", "card", "phone")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def addressable_tokens(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to a random-access store, and read back a summary of each document."""
    encoder = TextEncoder(
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT, by_word=True
    )
    store = TokenStore(spark, target or new_scratch_path(spark, "tokens"))
    return store.write(read(spark, data_dir, "documents"), encoder).documents(
        with_ids=False
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    return find_contained_items(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return NeighbourSearch(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), k=20
    ).approximate()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of both results."""
    codec = bpe.BytePairCodec(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    return bpe.round_trip(
        read(spark, data_dir, "documents"), codec, packed=True
    ).selectExpr(
        "doc_id",
        "octet_length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _training_labels(spark: SparkSession, data_dir: str, label_name: str) -> DataFrame:
    return (
        read(spark, data_dir, "labels")
        .where(~_is_held_out(label_name))
        .select("doc_id", col(label_name).alias("label"))
    )


def _is_held_out(label_name: str) -> Column:
    num_folds, held_out_fold = HELD_OUT_FOLDS[label_name]
    return assign_fold(num_folds).eqNullSafe(held_out_fold)


def _predictions(docs: DataFrame, label_name: str, score: Column) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out(label_name).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the held-out fold."""
    return QualityModel.fit(
        read(spark, data_dir, "documents"), _training_labels(spark, data_dir, "quality")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out of training."""
    return _predictions(
        read(spark, data_dir, "documents"),
        "quality",
        quality_model(spark, data_dir).score(spark),
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all statements of well-known licences in the documents."""
    return find_licenses(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out of training."""
    docs = read(spark, data_dir, "documents")
    return _predictions(
        docs,
        "toxic",
        ToxicityModel.fit(docs, _training_labels(spark, data_dir, "toxic")).score(
            spark
        ),
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 words or more that are exact or near duplicates of text in an earlier document."""
    return repeated_passages(read(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )

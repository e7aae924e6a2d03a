"""Approximate nearest neighbour search by inner product over a sharded cross-polytope index.

Every vector is hashed once. Vectors are hash-partitioned by id into shards, and queries into blocks, so
a skewed bucket or heavily duplicated vector is spread across all shards. Each task searches one shard for
one block and returns `k` rows per query, which Spark then merges. Nothing is broadcast or collected.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from rodante.llm.arrays import list_array, segment_ids, concat_ranges, run_offsets
from rodante.llm.cross_polytope import (
    CrossPolytopeHash,
    HashTables,
    select_top_k,
    inner_products,
)
from rodante.llm.tasks import make_batch_udf
from rodante.settings import get_shuffle_partitions
from rodante.shipping import ship_library

Search = Callable[[int, np.ndarray], tuple]

SHARD_BYTES = 32 << 20
_MIN_BLOCK_ROWS = 64


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return typed.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _shape(vectors: DataFrame) -> tuple[int, int]:
    row_count, dimension = vectors.agg(count("*"), F.max(size("embedding"))).first()
    return row_count, dimension or 1


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    sizes = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(sizes), width), values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def _hash_embeddings(hashing: CrossPolytopeHash, embeddings: pa.Array) -> pa.Array:
    buckets = hashing.buckets(_to_padded_matrix(embeddings, hashing.width))
    return list_array(buckets.ravel(), hashing.tables * np.arange(len(buckets) + 1))


def _top_k_candidates(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return row indices for the `k` smallest ids per distinct vector, plus one in case the query's own id is among them."""
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    order = order[run_offsets(group_ids[order], ids[order])[:-1]]
    return order[concat_ranges(0, np.diff(run_offsets(group_ids[order]))) <= k]


class NeighbourSearch:
    """Finds the top `k` vectors by inner product for each query. Both inputs have columns `vec_id` and `embedding`.

    Rows are dropped if the id is null or the vector is null, all zero or has a null or non-finite
    component. Shorter vectors are zero-padded. A query never matches its own id, ties are broken
    by the smaller id, and rows that share an id are deduplicated, keeping the highest score. Other
    columns are ignored, and empty input returns no rows.
    """

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        k: int,
        shard_bytes: int = SHARD_BYTES,
    ):
        self._spark, self._k = vectors.sparkSession, k
        self._vectors = _filter_valid_vectors(vectors)
        self._queries = _filter_valid_vectors(queries)
        (vector_count, dimension), (query_count, query_dimension) = _shape(
            self._vectors
        ), _shape(self._queries)
        self._dimension = max(dimension, query_dimension)
        rows_per_shard = max(1, shard_bytes // (8 * max(64, self._dimension)))
        self._shards = max(1, math.ceil(vector_count / rows_per_shard))
        parallelism = self._spark.sparkContext.defaultParallelism
        blocks_for_parallelism = min(
            parallelism // self._shards, query_count // _MIN_BLOCK_ROWS
        )
        self._blocks = max(
            1, math.ceil(query_count / rows_per_shard), blocks_for_parallelism
        )

    def approximate(
        self, recall: float = 0.95, num_tables: int = 24, seed: int = 0
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and exact `score`. Each true neighbour is found with probability `recall`."""
        k = self._k
        hashing = CrossPolytopeHash(self._dimension, num_tables, seed)

        def build_searcher(shard: pa.Table) -> Search:
            ids = shard["vec_id"].to_numpy()
            vectors = _to_padded_matrix(shard["embedding"], hashing.width)
            rows = _top_k_candidates(ids, vectors, k)
            index = HashTables(
                hashing,
                ids[rows],
                vectors[rows],
                _to_padded_matrix(shard["buckets"], num_tables)[rows],
            )
            return partial(index.search, k=k, recall=recall)

        buckets = make_batch_udf(
            self._spark, partial(_hash_embeddings, hashing), pa.list_(pa.int16())
        )(col("embedding"))
        return self._merged(
            self._vectors.withColumn("buckets", buckets), build_searcher, hashing.width
        )

    def exact(self) -> DataFrame:
        """Return the same columns as `approximate` using brute-force search, as ground truth for measuring recall."""
        k, width = self._k, self._dimension

        def build_searcher(shard: pa.Table) -> Search:
            ids = shard["vec_id"].to_numpy()
            vectors = _to_padded_matrix(shard["embedding"], width)
            return lambda query_id, query: select_top_k(
                ids[ids != query_id], inner_products(vectors, query)[ids != query_id], k
            )

        return self._merged(self._vectors, build_searcher, width)

    def _merged(
        self,
        vectors: DataFrame,
        build_searcher: Callable[[pa.Table], Search],
        width: int,
    ) -> DataFrame:
        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            query_ids = block["vec_id"].to_numpy()
            ids, scores = [query_ids[:0]], [np.empty(0)]
            if len(shard) and len(block):
                results = map(
                    build_searcher(shard),
                    query_ids,
                    _to_padded_matrix(block["embedding"], width),
                )
                ids, scores, *_ = zip(*results)
            repeated_query_ids = query_ids[
                segment_ids([len(neighbour_ids) for neighbour_ids in ids])
            ]
            return pa.table(
                {
                    "query_id": repeated_query_ids,
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )

        def partition_and_replicate(
            df: DataFrame,
            partition_col: str,
            num_partitions: int,
            replica_col: str,
            num_replicas: int,
        ):
            partitioned = df.withColumn(
                partition_col, pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
            )
            replicated = partitioned.withColumn(
                replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
            )
            return replicated.repartition(
                get_shuffle_partitions(self._spark), "shard", "block"
            ).groupBy("shard", "block")

        ship_library(self._spark)
        shards = partition_and_replicate(
            vectors, "shard", self._shards, "block", self._blocks
        )
        blocks = partition_and_replicate(
            self._queries, "block", self._blocks, "shard", self._shards
        )
        candidates = shards.cogroup(blocks).applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        best_scores = (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return best_scores.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= self._k)


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("found")), join_keys, "left"
    )
    return joined.agg(
        coalesce(try_divide(count("found"), count("*")), lit(1.0))
    ).first()[0]

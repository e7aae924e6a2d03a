"""Connected components by randomised contraction.

The method is that of Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020): the graph shrinks by a constant factor in every iteration, regardless of its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from rodante.operators.lookup import lookup
from rodante.operators.sizing import Measured, materialize
from rodante.session import new_scratch_path
from rodante.shipping import ship_library
from rodante.sources.tables import replace_table


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest reachable node id for each node in `range(node_count)` of an in-memory graph."""
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_in_one_task(edges: DataFrame) -> DataFrame:
    """Label the components of a graph that is known to fit in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [
            np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not pairs:
            return
        nodes, indices = np.unique(np.concatenate(pairs).ravel(), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    local_connected_components(indices[0::2], indices[1::2], len(nodes))
                ],
            }
        )

    ship_library(edges.sparkSession)
    return edges.coalesce(1).mapInArrow(label_partition, "node long, component long")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest random priority among itself and its neighbours."""
    symmetric_edges = edges.union(edges.select("b", "a"))

    def priority_key(node_col: str):
        return struct(
            xxhash64(lit(seed), node_col).alias("priority"), col(node_col).alias("id")
        )

    leader = F.min(least(priority_key("a"), priority_key("b")))["id"]
    return symmetric_edges.groupBy(col("a").alias("node")).agg(
        leader.alias("component")
    )


def relabel(
    df: DataFrame, node_col: str, labels: Measured, keys_from: DataFrame | None = None
) -> DataFrame:
    """Replace the node ids in `node_col` with their component ids. Unlabelled nodes keep their own id."""
    label_table = labels.select(**{node_col: "node", "_label": "component"})
    labelled_df = lookup(df, label_table, [node_col], keys_from=keys_from)
    return labelled_df.withColumn(node_col, coalesce("_label", node_col)).drop("_label")


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.where(col("a") != col("b")).distinct()


def connected_components(edges: DataFrame) -> Measured:
    """Find the connected components of an undirected graph with edges between 64-bit ids `a` and `b`.

    Returns `node` and `component` for each node with a neighbour. The component id is the id of one
    of its nodes, so it cannot collide with an isolated node's id; see `relabel`.
    """
    spark = edges.sparkSession

    # Unlike a checkpoint, writing a table gives each iteration fresh size statistics.
    def write_scratch_table(df: DataFrame) -> Measured:
        return replace_table(df, new_scratch_path(spark, "components"))

    graph = materialize(_to_simple_graph(edges))
    leader_history = []
    while not graph.fits_one_task:
        leaders = write_scratch_table(
            _choose_leaders(graph.frame, seed=len(leader_history))
        )
        contracted = relabel(
            relabel(graph.frame, "a", leaders), "b", leaders, keys_from=graph.frame
        )
        graph = write_scratch_table(_to_simple_graph(contracted))
        leader_history.append(leaders)

    labels = materialize(_label_in_one_task(graph.frame))
    for leaders in reversed(leader_history):
        labels = write_scratch_table(relabel(leaders.frame, "component", labels))
    return labels

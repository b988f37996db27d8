"""Connected components by iterative graph contraction.

Each iteration maps every node to a representative that it is connected to, then rewrites the edges between
the representatives. Choosing the lowest-ranked neighbour under a new pseudo-random order shrinks the graph
by a constant factor per iteration, regardless of diameter (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Here the representative is chosen from all nodes reachable within a block of edges,
which is at least as effective. Blocks are arbitrary, so a high-degree node's edges are never gathered in one task.
"""

import random
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import salted_lookup_join
from tillwatch.storage.scratch import materialize, materialize_and_count

ARROW_BATCHES_PER_BLOCK = 100


def connected_components(
    edges: DataFrame, batches_per_block: int = ARROW_BATCHES_PER_BLOCK
) -> DataFrame:
    """Label each node in ``edges`` (64-bit ``src`` and ``dst``) with its connected component.

    Returns a materialized DataFrame of ``node`` and ``component``, where the label is one of the component's nodes.
    Use a self-loop to include an isolated node. ``edges`` is read twice.
    """
    mappings, edges_remaining = [], True
    while edges_remaining:
        propose_labels = partial(
            _propose_component_labels,
            batches_per_block,
            random.Random(len(mappings)).getrandbits(63) | 1,
        )
        candidates = edges.mapInArrow(
            propose_labels, "node long, target long, rank long"
        )
        mapping = materialize(
            candidates.groupBy("node").agg(F.min_by("target", "rank").alias("target"))
        )
        mappings.append(mapping)
        mapped_edges = _join_target_nodes(
            _join_target_nodes(edges, "src", mapping, row_id="dst"),
            "dst",
            mapping,
            row_id="src",
        )
        contracted_edges = mapped_edges.filter(
            F.col("src_target") != F.col("dst_target")
        ).select(
            F.least("src_target", "dst_target").alias("src"),
            F.greatest("src_target", "dst_target").alias("dst"),
        )
        edges, edges_remaining = materialize_and_count(contracted_edges.distinct())

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = _join_target_nodes(
            mapping.withColumnRenamed("target", "via"), "via", labels, row_id="node"
        )
        labels = materialize(
            joined.select("node", F.coalesce("via_target", "via").alias("target"))
        )
    return labels.withColumnRenamed("target", "component")


def _join_target_nodes(
    df: DataFrame, node_col: str, mapping: DataFrame, row_id: str
) -> DataFrame:
    """Add ``<node_col>_target``, the representative that ``mapping`` assigns to the node in ``node_col``."""
    return salted_lookup_join(
        df, mapping.toDF(node_col, f"{node_col}_target"), node_col, row_id=row_id
    )


def _propose_component_labels(
    batches_per_block: int, shuffler: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a candidate label for each node in a block: the lowest-ranked node reachable within that block.

    A node's rank is its ID times the odd multiplier ``shuffler``. The product wraps on overflow and has no ties.
    """
    while block := list(islice(batches, batches_per_block)):
        endpoints = np.concatenate(
            [batch[name].to_numpy() for name in ("src", "dst") for batch in block]
        ).astype(np.int64)
        ranks, first_indices, inverse_indices = np.unique(
            endpoints * shuffler, return_index=True, return_inverse=True
        )
        parents = np.arange(len(ranks))
        edges = inverse_indices.reshape(2, -1)
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            edges = parents[edges]
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {"node": nodes, "target": nodes[parents], "rank": ranks[parents]}
        )

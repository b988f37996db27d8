"""Shard documents by byte size and metadata similarity using a k-d tree built with only DataFrame functions.

Each leaf is one shard. The tree is built level by level, splitting each node along its highest-variance dimension
at the byte-weighted median, or at the proportional quantile if its shard count is odd. Medians are found by
iterative histogram refinement, with all nodes of a level sharing each scan. The search shuffles only aggregates
and collects one row per node, so the largest structure held on a single machine is the tree itself.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwatch.functions.constants import typed_literal
from tillwatch.llm.running import exclusive_prefix_sum, with_exclusive_prefix_sums
from tillwatch.storage.scratch import materialize

# A document's position along a dimension packs its coordinate and a tie-breaking text hash into one integer.
# For oversized duplicate groups, the low bits are salted with a hash of the document ID so the group can be split.
COORDINATE_BITS, TIE_BITS, COPY_BITS = 20, 42, 20
HISTOGRAM_BINS = 2048

# Fractions of the target shard size: the allowed distance between a split and the median, and the size up to
# which a duplicate group is guaranteed to stay in one shard.
CUT_TOLERANCE = 0.001
GROUP_SHARE = 0.1


@dataclass
class Node:
    """A k-d tree node covering ``shards`` consecutive shards, starting at ``first_shard``.

    Positions at or below ``cut`` along ``dimension`` go to the child at index ``left``, and the rest go to
    ``left + 1``. All three fields are ``None`` for a leaf.
    """

    first_shard: int
    shards: int
    depth: int
    dimension: int | None = None
    cut: int | None = None
    left: int | None = None


@dataclass(frozen=True)
class ShardingPlan:
    """The k-d tree and the resulting shard assignment.

    Attributes:
        tree: Tree nodes, root first.
        assignment: DataFrame with columns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.
    """

    tree: list[Node]
    assignment: DataFrame


def categorical_dimension(column: Column | str) -> Column:
    """Hash a categorical column into a numeric dimension, so equal values share a coordinate."""
    return F.xxhash64(column)


def shard_by_kd_tree(
    documents: DataFrame,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[Column] | None = None,
    row_overhead: int = 16,
) -> ShardingPlan:
    """Assign each document a zero-based shard and a consecutive slot within that shard, ordered by ID.

    Args:
        documents: DataFrame with ``doc_id``, ``text`` and any columns used by ``dimensions``.
        shards: Number of shards to create. Specify either this or ``target_bytes``.
        target_bytes: Target size of each shard in bytes.
        dimensions: Numeric metadata columns to split on. Each is min-max scaled over the corpus, and its spread
            within a node is its byte-weighted standard deviation. Defaults to ``lang``, ``source`` and log length.
        row_overhead: Bytes per document in addition to its text. Must be at least 1.

    Duplicate texts are treated as one point and share a shard. Size balance takes priority, so a duplicate group
    may be split, but only if it exceeds both the largest document and a tenth of a shard. A split deviates from its
    target by at most half the size of the boundary point. If there are too few points, some shards stay empty.

    Null text has zero length and checksum 0. Null, NaN and infinite coordinates are treated as the minimum. Every
    row gets its own slot, including duplicates, and null IDs sort first. Empty input yields an empty assignment.
    """
    if (shards is None) == (target_bytes is None) or min(
        shards or target_bytes or 0, row_overhead
    ) < 1:
        raise ValueError(
            "give either shards or target_bytes; that and row_overhead must be at least 1"
        )
    text = F.coalesce("text", F.lit("")).cast("binary")
    dimensions = dimensions or [
        categorical_dimension("lang"),
        categorical_dimension("source"),
        F.log1p(F.length(text)),
    ]
    features_df = materialize(
        documents.select(
            "doc_id",
            (F.length(text).cast("long") + row_overhead).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.array(*map(_finite_or_null, dimensions)).alias("point"),
        )
    )
    corpus_stats = features_df.agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
        F.coalesce(F.max("size"), F.lit(0)).alias("largest"),
        F.array(
            *(F.min(F.col("point")[axis]) for axis in range(len(dimensions)))
        ).alias("lows"),
        F.array(
            *(F.max(F.col("point")[axis]) for axis in range(len(dimensions)))
        ).alias("highs"),
    ).first()
    shards = shards or max(1, math.ceil(corpus_stats.bytes / target_bytes))
    shard_bytes = corpus_stats.bytes / shards

    points_df = materialize(
        _with_positions(
            features_df,
            corpus_stats,
            max(corpus_stats.largest, GROUP_SHARE * shard_bytes),
        )
    )
    tree = _build_kd_tree(
        points_df, len(dimensions), shards, CUT_TOLERANCE * shard_bytes
    )
    shard_id = typed_literal([node.first_shard for node in tree], "array<int>")[
        _leaf_index(tree)
    ]
    assigned_df = points_df.select(
        "doc_id", "size", "text_crc32", shard_id.alias("shard")
    )
    order_cols = ["doc_id", "text_crc32", "size"]
    return ShardingPlan(
        tree,
        with_exclusive_prefix_sums(assigned_df, ["shard"], order_cols, slot=F.lit(1)),
    )


def _finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number.cast("double")) < math.inf, number.cast("double"))


def _with_positions(
    df: DataFrame, corpus_stats: Row, max_group_bytes: float
) -> DataFrame:
    """Replace ``point`` with ``positions``, one per dimension. Duplicate texts use their group's minimum point."""
    groups_df = materialize(
        df.groupBy("text_hash").agg(
            F.sum("size").alias("weight"), F.min("point").alias("point")
        )
    )
    salt = F.when(
        F.col("weight") > max_group_bytes,
        F.pmod(F.xxhash64("doc_id"), F.lit(2**COPY_BITS)),
    ).otherwise(0)
    tiebreaker = F.pmod("text_hash", F.lit(2**TIE_BITS)).bitwiseXOR(salt)
    positions = []
    for axis, (low, high) in enumerate(zip(corpus_stats.lows, corpus_stats.highs)):
        scaled = (
            F.lit(0.0)
            if low == high
            else (F.coalesce(F.col("point")[axis], F.lit(low)) - low) / (high - low)
        )
        positions.append(
            F.shiftleft(F.floor(scaled * (2**COORDINATE_BITS - 1)), TIE_BITS)
            + tiebreaker
        )
    joined_df = df.drop("point").join(groups_df, "text_hash")
    return joined_df.select(
        "doc_id", "size", "text_crc32", F.array(*positions).alias("positions")
    )


def _build_kd_tree(
    points_df: DataFrame, dimensions: int, shards: int, tolerance: float
) -> list[Node]:
    tree = [Node(first_shard=0, shards=shards, depth=0)]
    for depth in range(1, (shards - 1).bit_length() + 1):
        node_points_df = points_df.select(
            "size", "positions", _leaf_index(tree).alias("node")
        )
        searches = {
            stats.node: _Search.along_widest(stats, tree[stats.node].shards)
            for stats in _compute_node_stats(node_points_df, dimensions)
            if tree[stats.node].shards > 1
        }
        while pending := {
            node_id: search
            for node_id, search in searches.items()
            if not search.done(tolerance)
        }:
            for bin_row in _find_median_bins(node_points_df, pending):
                searches[bin_row.node].narrow(bin_row)
        for node_id, search in sorted(searches.items()):
            node = tree[node_id]
            half = tree[node_id].shards // 2
            node.dimension, node.cut, node.left = (
                search.dimension,
                search.cut(),
                len(tree),
            )
            tree += [
                Node(node.first_shard, half, depth),
                Node(node.first_shard + half, node.shards - half, depth),
            ]
    return tree


@dataclass
class _Search:
    """Search state for the split threshold that sends ``wanted`` of a node's ``total`` bytes to the left child.

    The candidate positions range from ``low`` to ``high``, with ``inside`` bytes within that range and ``before``
    bytes below it.
    """

    dimension: int
    total: int
    wanted: int
    low: int
    high: int
    inside: int
    before: int = 0

    @classmethod
    def along_widest(cls, stats: Row, shards: int) -> "_Search":
        scaled_variances = [
            int(axis.squares) * stats.bytes - int(axis.sum) ** 2 for axis in stats.axes
        ]
        split_dim = scaled_variances.index(max(scaled_variances))
        axis = stats.axes[split_dim]
        return cls(
            split_dim,
            stats.bytes,
            stats.bytes * (shards // 2) // shards,
            axis.low,
            axis.high,
            stats.bytes,
        )

    def done(self, tolerance: float) -> bool:
        return self.low == self.high or self.inside <= tolerance

    def narrow(self, bin_row: Row) -> None:
        self.low, self.high, self.inside, self.before = (
            bin_row.low,
            bin_row.high,
            bin_row.inside,
            bin_row.before,
        )

    def cut(self) -> int:
        """Return the split threshold.

        The remaining range goes to the child that would otherwise be empty, or else to the one further below its
        target size.
        """
        is_last = self.before + self.inside == self.total
        go_left = self.before == 0 or (
            not is_last and 2 * (self.wanted - self.before) >= self.inside
        )
        return self.high if go_left else self.low - 1


def _compute_node_stats(node_points_df: DataFrame, dimensions: int) -> list[Row]:
    """Collect each node's total bytes and the range and byte-weighted moments of each dimension.

    Sums use exact decimal arithmetic so the tree is deterministic across runs.
    """
    weight = F.col("size").cast("decimal(12,0)")
    axis_aggs = []
    for position in (F.col("positions")[axis] for axis in range(dimensions)):
        coordinate = F.shiftright(position, TIE_BITS)
        axis_aggs.append(
            F.struct(
                F.min(position).alias("low"),
                F.max(position).alias("high"),
                F.sum(weight * coordinate).alias("sum"),
                F.sum(weight * (coordinate * coordinate)).alias("squares"),
            )
        )
    return (
        node_points_df.groupBy("node")
        .agg(F.sum("size").alias("bytes"), F.array(*axis_aggs).alias("axes"))
        .collect()
    )


def _find_median_bins(
    node_points_df: DataFrame, searches: dict[int, _Search]
) -> list[Row]:
    """Build a histogram over each search range and return the first bin where cumulative bytes exceed the target."""
    states = [
        asdict(searches[node_id]) if node_id in searches else None
        for node_id in range(max(searches) + 1)
    ]
    search = F.get(
        typed_literal(
            states, "array<struct<dimension:int,wanted:long,low:long,high:long>>"
        ),
        "node",
    )
    position = F.col("positions")[search.dimension]
    bin_index = (
        F.when(position < search.low, -1)
        .when(position > search.high, HISTOGRAM_BINS + 1)
        .otherwise(
            F.floor(
                (position - search.low) / (search.high - search.low) * HISTOGRAM_BINS
            )
        )
    )
    return (
        node_points_df.groupBy("node", bin_index.alias("bin"))
        .agg(
            F.min(position).alias("low"),
            F.max(position).alias("high"),
            F.sum("size").alias("inside"),
        )
        .withColumn(
            "before",
            exclusive_prefix_sum(
                F.col("inside"), Window.partitionBy("node").orderBy("bin")
            ),
        )
        .filter(
            (F.col("before") <= search.wanted)
            & (search.wanted < F.col("before") + F.col("inside"))
        )
        .collect()
    )


def _leaf_index(tree: list[Node]) -> Column:
    """Traverse the tree using each row's ``positions`` and return the index of its leaf node."""
    nodes = typed_literal(
        [asdict(node) for node in tree],
        "array<struct<dimension:int,cut:long,left:int>>",
    )

    def descend(number: Column, _level: Column) -> Column:
        node = nodes[number]
        return F.coalesce(
            node.left + (F.col("positions")[node.dimension] > node.cut).cast("int"),
            number,
        )

    return F.aggregate(F.array_repeat(F.lit(0), tree[-1].depth), F.lit(0), descend)

"""Near-duplicate detection using LSH banding of HyperMinHash sketches, verified by exact Jaccard similarity.

Documents with identical shingle sets are first collapsed into one node. Nodes with the same band key share a
bucket. Every pair in a bucket is covered without enumerating all pairs of a large bucket:

1. Compare each member with the bucket's leader, its most representative member. This connects a duplicate group
   of any size with a few comparisons per member. A leader's followers across all its buckets form a *cluster*.
2. Skip followers that are already connected. Prune any other follower that shares too few shingles with other
   groups. Pruning loses no matches and eliminates clusters that only have boilerplate in common.
3. Compare the remaining cluster members across groups, in tiles of bounded size. A tile emits only the edges
   that merge groups, so it has fewer edges than members.

Pairs are prefiltered by sketch, so shingles are read only for likely matches. Both sides of each join are
materialized tables, which lets adaptive query execution split skewed keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillwatch.llm import hyperminhash
from tillwatch.llm.ragged import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    to_list_array,
)
from tillwatch.llm.shingles import build_shingle_sets
from tillwatch.llm.texts import (
    select_id_and_text,
    pack_rows,
    iter_text_blocks,
    unpack_rows,
)
from tillwatch.operators.components import connected_components
from tillwatch.operators.sizing import select_lookup_keys
from tillwatch.storage.scratch import materialize, materialize_and_count

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, registers binary"
PAIR, ENDS = "src long, dst long", ("src", "dst")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        percent: minimum Jaccard similarity of two shingle sets, as a percentage.
        shingle_words: words per shingle. Text is split on ASCII whitespace, and A to Z are lowercased.
        miss_rate: approximate probability that a pair exactly at the threshold shares no band. It determines
            the band width. The probability drops sharply for more similar pairs.
        tile_shingles: approximate number of shingles on each side of a tile. Does not affect results.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_rate: float = 2e-6
    tile_shingles: int = 2**19

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.tile_shingles) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words and tile_shingles at least 1"
            )

    @property
    def similarity(self) -> float:
        return self.percent / 100

    def is_met(self, overlap, size, other_size):
        """Return whether two sets sharing ``overlap`` items meet the Jaccard threshold. Accepts columns or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. A text
    shorter than one shingle becomes a single shingle. Null or blank texts have no shingles and match nothing.
    Rows with a null id also match nothing: they get a null component and are kept. Rows with the same id are
    treated as one document, with the edges of all their texts. Empty input returns an empty result.
    """
    texts = select_id_and_text(documents)
    sketches = materialize(_sketch_documents(texts, likeness, with_shingles=False))
    valid_sketches = sketches.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    nodes = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            F.min("n_shingles").alias("size"),
            F.min("registers").alias("registers"),
        )
    )
    doc_nodes = materialize(
        valid_sketches.join(nodes, "digest").select("doc_id", "node")
    )
    canonical_nodes = materialize(
        doc_nodes.groupBy("doc_id").agg(F.min("node").alias("home"))
    )
    same_id_edges = (
        doc_nodes.join(canonical_nodes, "doc_id")
        .filter("node != home")
        .selectExpr("node AS src", "home AS dst")
    )

    components = connected_components(
        materialize(
            _build_similarity_edges(texts, nodes, likeness).union(same_id_edges)
        )
    )
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    doc_components = canonical_nodes.join(
        components.join(min_ids, "component").withColumnRenamed("node", "home"),
        "home",
        "left",
    )
    component_id = F.coalesce("smallest", "home", "doc_id")
    return sketches.join(doc_components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as kept, with all their columns.

    Rows that share a kept id are deduplicated to one row.
    """
    assignments = group_near_duplicates(documents, likeness).filter(
        F.col("doc_id").isNotNull()
    )
    id_stats = assignments.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids, count = materialize_and_count(
        id_stats.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    rows = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    deduplicated = rows.join(
        select_lookup_keys(affected_ids, "doc_id", count), "doc_id", "left_anti"
    )
    if not (duplicate_ids := affected_ids.filter("kept")).isEmpty():
        duplicate_rows = rows.join(
            select_lookup_keys(duplicate_ids, "doc_id", count), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicate_rows.groupBy("doc_id").agg(F.max_by("row", F.to_json("row")))
        )
    return deduplicated.select("row.*")


def _build_similarity_edges(
    texts: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build edges that yield the same connected components as all matching pairs within buckets would."""
    members = materialize(_find_shared_buckets(nodes, likeness))
    candidate_ids, count = materialize_and_count(
        members.select(F.col("node").alias("doc_id")).distinct()
    )
    candidates = materialize(
        _sketch_documents(
            texts.join(
                select_lookup_keys(candidate_ids, "doc_id", count),
                "doc_id",
                "left_semi",
            ),
            likeness,
            with_shingles=True,
        ).selectExpr("doc_id AS node", "n_shingles AS size", "registers", "shingles")
    )

    leaders = members.groupBy("bucket").agg(
        F.max_by("node", F.struct("company", "node")).alias("leader")
    )
    bucket_followers = members.join(materialize(leaders), "bucket").filter(
        "node != leader"
    )
    followers = materialize(
        bucket_followers.select("leader", "node", "size").distinct()
    )
    leader_pairs = followers.selectExpr("node AS src", "leader AS dst")
    components = connected_components(
        _verify_pairs(
            _filter_candidate_pairs(leader_pairs, candidates, likeness),
            candidates,
            likeness,
        )
    )
    edges = components.toDF("src", "dst")

    grouped = followers.join(components, "node", "left").withColumn(
        "group", F.coalesce("component", "node")
    )
    unresolved, count = _filter_multi_group_clusters(grouped.drop("component"))
    if count:
        unresolved, count = _filter_multi_group_clusters(
            _prune_by_shingle_overlap(unresolved, candidates, likeness)
        )
    if count:
        sets = candidates.join(
            select_lookup_keys(unresolved, "node", count), "node", "left_semi"
        )
        edges = edges.union(_links_across_groups(unresolved, sets, likeness))
    return edges


def _sketch_documents(
    texts: DataFrame, likeness: SimilarityConfig, with_shingles: bool
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashes, offsets = build_shingle_sets(block["text"], likeness.shingle_words)
            columns = {
                "doc_id": block["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(hashes[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ],
                "registers": pack_rows(hyperminhash.build_sketches(hashes, offsets)),
            }
            if with_shingles:
                columns["shingles"] = to_list_array(hashes.view(np.int64), offsets)
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches,
        f"{SKETCH_SCHEMA}, shingles array<long>" if with_shingles else SKETCH_SCHEMA,
    )


def _registers(packed: pa.Array) -> np.ndarray:
    return unpack_rows(packed, hyperminhash.REGISTER, hyperminhash.NUM_BUCKETS)


def _find_shared_buckets(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the members of multi-node LSH buckets. ``company`` is the total size of a node's shared buckets."""
    band_width = hyperminhash.choose_band_width(likeness.similarity, likeness.miss_rate)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hyperminhash.compute_band_keys(
                _registers(batch["registers"]), band_width
            )
            buckets = to_list_array(
                keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
            )
            yield batch.drop_columns("registers").append_column("buckets", buckets)

    banded = nodes.select("node", "size", "registers").mapInArrow(
        assign_buckets, "node long, size long, buckets array<long>"
    )
    entries = banded.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    total_bucket_size = F.sum("members").over(Window.partitionBy("node"))
    return entries.join(shared_buckets, "bucket").select(
        "bucket", "node", "size", total_bucket_size.alias("company")
    )


def _join_pair_attributes(
    pairs: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Add ``src_<column>``, ``src_size`` and their ``dst`` equivalents. ``dst`` may be skewed, so it is joined last."""
    for side in ENDS:
        pairs = pairs.join(
            candidates.select("node", "size", column).toDF(
                side, f"{side}_size", f"{side}_{column}"
            ),
            side,
        )
    return pairs


def _filter_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose sketches indicate that they may meet the similarity threshold."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = (
                (
                    _registers(batch[f"{side}_registers"]),
                    batch[f"{side}_size"].to_numpy(),
                )
                for side in ENDS
            )
            yield batch.select(["src", "dst"]).filter(
                hyperminhash.may_meet_threshold(likeness.similarity, *src, *dst)
            )

    return _join_pair_attributes(pairs, candidates, "registers").mapInArrow(
        filter_batches, PAIR
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold, backed by a materialized table."""
    pairs, count = materialize_and_count(pairs)
    endpoints = pairs.select(F.explode(F.array("src", "dst")).alias("node"))
    sets = _join_pair_attributes(
        pairs,
        candidates.join(
            select_lookup_keys(endpoints, "node", 2 * count), "node", "left_semi"
        ),
        "shingles",
    )
    intersection_size = F.size(F.array_intersect("src_shingles", "dst_shingles")).cast(
        "long"
    )
    overlaps = materialize(
        sets.select(
            "src", "dst", "src_size", "dst_size", intersection_size.alias("shared")
        )
    )
    return overlaps.filter(
        likeness.is_met(F.col("shared"), F.col("src_size"), F.col("dst_size"))
    ).select("src", "dst")


def _filter_multi_group_clusters(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of multi-group clusters and their count. Adds ``least_size``, the cluster's smallest set size."""
    members = materialize(members)
    clusters = members.groupBy("leader").agg(
        F.min("size").alias("least_size"),
        (F.min("group") != F.max("group")).alias("mixed"),
    )
    return materialize_and_count(
        members.join(materialize(clusters.filter("mixed").drop("mixed")), "leader")
    )


def _prune_by_shingle_overlap(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add ``common``, the number of a node's shingles found in other groups, and drop nodes that cannot match.

    ``common`` is an upper bound on the overlap with any node of another group. The best possible match contains
    those shingles and as few others as the cluster's smallest set size allows.
    """
    nodes, count = materialize_and_count(members.select("node", "group").distinct())
    sets = candidates.join(
        select_lookup_keys(nodes, "node", count), "node", "left_semi"
    ).join(nodes, "node")
    shingles = materialize(sets.select("node", "group", "shingles")).withColumn(
        "shingles", F.explode("shingles")
    )
    shingle_flags = shingles.groupBy("shingles").agg(
        (F.min("group") != F.max("group")).alias("mixed")
    )
    shared_shingles = shingles.join(
        materialize(shingle_flags.filter("mixed")), "shingles"
    )
    with_overlap = members.join(
        materialize(shared_shingles.groupBy("node").agg(F.count("*").alias("common"))),
        "node",
    )
    best_match_size = F.greatest("common", "least_size")
    return with_overlap.filter(
        likeness.is_met(F.col("common"), F.col("size"), best_match_size)
    ).drop("least_size")


def _links_across_groups(
    members: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find edges by comparing each cluster's probes (nodes outside its largest group) with all its members, in tiles."""
    clusters = (
        members.groupBy("leader", "group")
        .agg(F.sum(F.col("size") + hyperminhash.NUM_BUCKETS).alias("weight"))
        .groupBy("leader")
        .agg(
            F.max_by("group", F.struct("weight", "group")).alias("largest"),
            F.ceil((F.sum("weight") - F.max("weight")) / likeness.tile_shingles).alias(
                "down"
            ),
            F.ceil(F.sum("weight") / likeness.tile_shingles).alias("across"),
        )
    )
    member_sets = (
        members.join(materialize(clusters), "leader").drop("size").join(sets, "node")
    )
    member_sets = member_sets.withColumn("outsider", F.col("group") != F.col("largest"))

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        tile_index = F.pmod(F.xxhash64("node"), hash_axis)
        all_tiles = F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        replicated = df.withColumn(hash_axis, tile_index).withColumn(
            replicate_axis, all_tiles
        )
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        return replicated.toDF(*replicated.columns).groupBy("leader", "down", "across")

    probe_tiles = group_by_tile(member_sets.filter("outsider"), "down", "across")
    member_tiles = group_by_tile(member_sets, "across", "down")
    return probe_tiles.cogroup(member_tiles).applyInArrow(
        lambda left, right: _find_edges_in_tile(left, right, likeness), PAIR
    )


def _find_edges_in_tile(
    probes: pa.Table, members: pa.Table, likeness: SimilarityConfig
) -> pa.Table:
    """Return one edge for each merge of two groups in the tile. Merged groups are not compared with each other again."""
    tile = pa.concat_tables(
        [members, probes.select(members.column_names).cast(members.schema)]
    )
    nodes, sizes, max_overlaps, is_probe = (
        tile[name].to_numpy() for name in ("node", "size", "common", "outsider")
    )
    groups = tile["group"].to_numpy().copy()
    registers = _registers(tile["registers"].combine_chunks())
    hashes, offsets = from_list_array(tile["shingles"].combine_chunks())
    shingles = np.unique(hashes, return_inverse=True)[1]
    is_member = np.arange(len(nodes)) < members.num_rows

    edges = []
    in_probe_set = np.zeros(len(shingles), bool)
    for row in range(members.num_rows, len(nodes)):
        is_candidate = (
            is_member & (groups != groups[row]) & (~is_probe | (nodes > nodes[row]))
        )
        candidates = np.flatnonzero(
            is_candidate
            & likeness.is_met(
                np.minimum(max_overlaps[row], max_overlaps), sizes[row], sizes
            )
        )
        candidates = candidates[
            hyperminhash.may_meet_threshold(
                likeness.similarity,
                registers[row],
                sizes[row],
                registers[candidates],
                sizes[candidates],
            )
        ]

        probe_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_probe_set[probe_shingles] = True
        is_shared = in_probe_set[
            shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        overlaps = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
        )
        in_probe_set[probe_shingles] = False

        matches = candidates[likeness.is_met(overlaps, sizes[row], sizes[candidates])]
        matched_groups, first_indices = np.unique(groups[matches], return_index=True)
        edges += [(nodes[row], dst) for dst in nodes[matches[first_indices]]]
        groups[np.isin(groups, matched_groups)] = groups[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"])

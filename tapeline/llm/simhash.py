"""Near-duplicate detection with SimHash fingerprints and exact neighbor search in vantage-point trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The top levels of a vantage-point tree,
fitted on a sample, then partition the distinct fingerprints into shards. A fingerprint near a boundary is replicated
to every higher-numbered shard that could contain a neighbor. Each shard searches its own tree and emits a spanning
forest of its matches, and the forests are merged into connected components. The sample affects only shard balance,
never the result.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.evaluation import with_pushdown_barrier
from tapeline.llm.columns import (
    shingle_hashes,
    text_or_empty,
    alias_to_placeholders,
    placeholder_names,
    restore_column_names,
)
from tapeline.llm.components import component_roots, union_components
from tapeline.llm.groups import skew_aware_left_join, broadcast_if_small
from tapeline.llm.tasks import bounded_slices, map_batches, prepare_workers
from tapeline.llm.vantage import VantageIndex, VantageTree
from tapeline.session import shuffle_partitions
from tapeline.sources.workspace import materialize

DEFAULT_SHINGLE_WORDS = 3
DEFAULT_MAX_DISTANCE = 2

# Target (min, max) fingerprints per shard. The minimum limits replication, which grows with the shard count.
# The maximum is what a task can index in about 200 MB.
_SHARD_POINTS = (1 << 14, 1 << 20)
_SAMPLE_POINTS_PER_SHARD = 64
_MAX_SAMPLE_POINTS = 4_000_000
_HASHES_PER_STEP = 1 << 19

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_simhash(
    docs: DataFrame, shingle_words: int = DEFAULT_SHINGLE_WORDS
) -> DataFrame:
    """Add `fingerprint`, a 64-bit SimHash computed as the bitwise majority of the text's shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. Texts with no words get fingerprint 0.
    """
    prepare_workers(docs.sparkSession)
    hashes = shingle_hashes(
        F.translate(text_or_empty(), _UPPER, _UPPER.lower()), shingle_words
    )
    # Spark can fail to plan a Python UDF whose argument contains lambdas, so prevent the argument from being inlined.
    hashed = alias_to_placeholders(docs, hashes=with_pushdown_barrier(hashes))
    return restore_column_names(
        hashed.withColumn("fingerprint", F.arrow_udf(_majority_bits, "long")("hashes")),
        docs,
        "fingerprint",
    )


def fingerprint_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def with_components(
    fingerprinted: DataFrame,
    max_distance: int = DEFAULT_MAX_DISTANCE,
    n_shards: int | None = None,
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` connected through fingerprints within Hamming distance `max_distance`.

    The input is materialized once, so drop unneeded columns such as the text first. Rows with null ids are linked
    normally, and `component_id` is null only if every id in the component is null. Null fingerprints are treated as 0.
    """
    helper_columns = {
        "doc_id": F.col("doc_id"),
        "node": F.coalesce("fingerprint", F.lit(0)),
    }
    doc_nodes = materialize(
        alias_to_placeholders(fingerprinted, **helper_columns), "fingerprints"
    )
    aggregations = [F.min("doc_id").alias("least_id"), F.count("*").alias("members")]
    distinct_nodes = materialize(
        doc_nodes.groupBy("node").agg(*aggregations), "distinct_fingerprints"
    )
    roots = component_roots(
        spanning_edges(distinct_nodes.select("node"), max_distance, n_shards)
    )
    nodes_with_roots = distinct_nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    nodes_with_roots = materialize(nodes_with_roots, "rooted_fingerprints")

    components = nodes_with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id"), F.count("*").alias("nodes")
    )
    node_components = skew_aware_left_join(
        nodes_with_roots,
        materialize(components, "components"),
        ["root"],
        "nodes",
        F.xxhash64("node"),
    )
    node_components = materialize(
        node_components.select("node", "members", "component_id"), "named_fingerprints"
    )
    return restore_column_names(
        skew_aware_left_join(
            doc_nodes, node_components, ["node"], "members", F.xxhash64("doc_id")
        ),
        fingerprinted,
        "component_id",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row in `docs`."""
    fingerprinted = with_simhash(docs.select("doc_id", "text"), shingle_words)
    return with_components(fingerprinted.drop("text"), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each near-duplicate component.

    Ties are broken by a hash of the text, then by a hash of the whole row. Texts with no words are near duplicates
    of each other, so only one of them is kept.
    """
    key_columns = {
        "no_id": F.isnull("doc_id"),
        "id": F.coalesce("doc_id", F.lit(0)),
        "text_hash": F.xxhash64("text"),
    }
    keyed_docs = docs.select(
        F.struct(*[column.alias(name) for name, column in key_columns.items()]).alias(
            "doc_id"
        ),
        "text",
    )
    groups = near_duplicate_groups(keyed_docs, shingle_words, max_distance)
    canonical_keys = materialize(
        groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id.*"),
        "keepers",
    )

    # The window and the join use the same keys, so the texts are shuffled only once.
    row_hash = F.xxhash64(F.to_json(F.struct(*placeholder_names(docs))))
    row_number = F.row_number().over(Window.partitionBy(*key_columns).orderBy(row_hash))
    deduplicated = (
        alias_to_placeholders(docs, **key_columns)
        .withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
    )
    return restore_column_names(
        deduplicated.join(
            broadcast_if_small(canonical_keys), list(key_columns), "left_semi"
        ),
        docs,
    )


def spanning_edges(
    points: DataFrame, max_distance: int, n_shards: int | None = None
) -> DataFrame:
    """Return (`node`, `other`) edges that form the same connected components as all pairs within `max_distance` bits.

    `points` must be a materialized DataFrame of distinct fingerprints in the `node` column. `n_shards` is rounded up
    to a power of two; by default it is derived from the fingerprint count.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be between 0 and 64.")
    router = _fit_router(points, n_shards)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in (batch["node"].to_numpy() for batch in batches):
            primary_shards = router.home_leaves(nodes)
            for query_indices, target_shards in router.reached_leaves(
                nodes, max_distance
            ):
                # Both points in a matching pair reach the other's primary shard, so replicate in one direction only.
                should_route = target_shards >= primary_shards[query_indices]
                query_indices = query_indices[should_route]
                target_shards = target_shards[should_route]
                is_replica = target_shards > primary_shards[query_indices]
                yield pa.record_batch(
                    {
                        "shard": target_shards.astype(np.int32),
                        "visits": is_replica,
                        "node": nodes[query_indices],
                    }
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_shard_runs(batches), key=lambda run: run[0]):
            for src_nodes, dst_nodes in _shard_spanning_forest(runs, max_distance):
                yield pa.record_batch({"node": src_nodes, "other": dst_nodes})

    routed = map_batches(points, assign_shards, "shard int, visits boolean, node long")
    partitioned = routed.repartitionById(router.leaves, "shard").sortWithinPartitions(
        "shard", "visits", "node"
    )
    return map_batches(partitioned, search_shards, "node long, other long")


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bitwise majority of each list of 64-bit hashes. Tied bits are 0."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    lengths = hashes.value_lengths().to_numpy().astype(np.int64)
    fingerprints = np.zeros((len(hashes), 8), np.uint8)
    # Building a histogram per byte position is much cheaper than unpacking every hash into bits.
    for row_slice in bounded_slices(lengths + 256, _HASHES_PER_STEP):
        hash_bytes = (
            hashes[row_slice]
            .flatten()
            .to_numpy()
            .astype("<i8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        bin_offsets = np.repeat(
            256 * np.arange(row_slice.stop - row_slice.start), lengths[row_slice]
        )
        for byte_index in range(8):
            counts = np.bincount(
                bin_offsets + hash_bytes[:, byte_index],
                minlength=256 * (row_slice.stop - row_slice.start),
            ).reshape(-1, 256)
            is_majority = 2 * (counts @ byte_to_bits) > lengths[row_slice, None]
            fingerprints[row_slice, byte_index] = np.packbits(
                is_majority, axis=1, bitorder="little"
            )[:, 0]
    return pa.array(fingerprints.view("<i8").ravel())


def _fit_router(points: DataFrame, n_shards: int | None) -> VantageTree:
    """Fit the top levels of the tree on a bounded sample, with one leaf per shard."""
    n_points, (min_shard_size, max_shard_size) = points.count(), _SHARD_POINTS
    n_shards = n_shards or max(
        min(n_points // min_shard_size, shuffle_partitions(points.sparkSession)),
        -(-n_points // max_shard_size),
        1,
    )
    depth = (n_shards - 1).bit_length()
    if depth == 0:
        return VantageTree.fit(np.zeros(0, np.int64), depth)
    target_sample_size = min(_SAMPLE_POINTS_PER_SHARD << depth, _MAX_SAMPLE_POINTS)
    sample = points.filter(
        F.pmod(F.xxhash64("node"), F.lit(n_points // target_sample_size + 1)) == 0
    ).limit(2 * target_sample_size)
    return VantageTree.fit(np.sort(sample.toArrow()["node"].to_numpy()), depth)


def _shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Split sorted batches into contiguous `(shard, is_replica, nodes)` runs."""
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy().astype(np.int64) + batch[
            "visits"
        ].to_numpy(zero_copy_only=False)
        unique_keys, run_starts = np.unique(keys, return_index=True)
        for key, nodes in zip(
            unique_keys.tolist(), np.split(batch["node"].to_numpy(), run_starts[1:])
        ):
            yield key // 2, bool(key % 2), nodes


def _shard_spanning_forest(
    runs: Iterator[tuple[int, bool, np.ndarray]], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edges from a shard's primary points and replicas to the component roots of the primary points they match.

    Primary points are indexed in memory, and replicas are streamed against that index.
    """
    index = None
    for is_replica, group in groupby(runs, key=lambda run: run[1]):
        if not is_replica:
            index = VantageIndex(np.concatenate([nodes for _, _, nodes in group]))
            roots = np.arange(len(index.points))
            for src_indices, dst_indices in index.pairs(index.points, max_distance):
                roots = union_components(roots, src_indices, dst_indices)
            is_non_root = roots != np.arange(len(roots))
            yield index.points[is_non_root], index.points[roots[is_non_root]]
        elif index is not None:
            for _, _, replicas in group:
                for query_indices, match_indices in index.pairs(replicas, max_distance):
                    query_indices, match_roots = np.divmod(
                        np.unique(query_indices * len(roots) + roots[match_indices]),
                        len(roots),
                    )
                    yield replicas[query_indices], index.points[match_roots]

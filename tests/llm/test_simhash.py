"""Test SimHash fingerprints, vantage-point tree search and connected components against brute-force references."""

import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tapeline.llm import vantage
from tapeline.llm.components import component_roots
from tapeline.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_components,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs,
    make_edge_case_rows,
    generate_text,
    make_shingles,
)
from tests.support import assert_same_rows


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    hashes = np.array(
        [
            xxh64_intdigest(shingle.encode(), 42)
            for shingle in make_shingles(lowercased, 3)
        ],
        np.uint64,
    )
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * ((hashes >> np.uint64(bit)) & np.uint64(1)).sum() > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def brute_force_adjacency(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )


def flood_fill_labels(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    adjacency = brute_force_adjacency(fingerprints, max_distance)
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1),
        labels,
    ):
        labels = next_labels
    return labels


def make_clustered_fingerprints() -> np.ndarray:
    """Generate a mix of random fingerprints, long chains of near duplicates and one dense cluster."""
    rng = np.random.default_rng(1)

    def make_flip_masks(
        n_masks: int, flips_per_mask: int, n_high_bits: int
    ) -> np.ndarray:
        return np.bitwise_xor.reduce(
            np.int64(1)
            << rng.integers(64 - n_high_bits, 64, (n_masks, flips_per_mask)),
            axis=1,
        )

    random_fingerprints = rng.integers(-(2**63), 2**63 - 1, 400)
    chains = [
        start ^ np.bitwise_xor.accumulate(make_flip_masks(60, 2, 64))
        for start in random_fingerprints[:5]
    ]
    return rng.permutation(
        np.concatenate(
            [
                random_fingerprints,
                *chains,
                random_fingerprints[9] ^ make_flip_masks(400, 4, 24),
                [0, 3, 7, -1],
            ]
        )
    )


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_vantage_index_pairs_match_brute_force(monkeypatch, reach):
    monkeypatch.setattr(vantage, "_WORK_ITEMS", 500)
    fingerprints = np.unique(make_clustered_fingerprints())
    pairs = [
        pair
        for batch in vantage.VantageIndex(fingerprints).pairs(fingerprints, reach)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == list(
        zip(*np.nonzero(brute_force_adjacency(fingerprints, reach)))
    )


def test_triangle_inequality_prunes_most_leaves():
    fingerprints = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 16_000)
    tree = vantage.VantageTree.fit(fingerprints, 10)
    assert sum(
        len(leaves) for _, leaves in tree.reached_leaves(fingerprints, 2)
    ) < 0.05 * tree.leaves * len(fingerprints)


@pytest.mark.parametrize("shards", [1, 16])
def test_no_edges_are_lost_at_shard_boundaries(spark, shards):
    fingerprints = make_clustered_fingerprints()
    df = spark.createDataFrame(
        pa.table({"doc_id": np.arange(len(fingerprints)), "fingerprint": fingerprints})
    )
    rows = with_components(df, 2, shards).orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == flood_fill_labels(
        fingerprints, 2
    ).tolist()


def test_star_and_path_graphs_each_form_one_component(spark, nothing_broadcast):
    path = [-5, 7, -9, 3, 8, 1]
    edges = (
        [(500, node) for node in range(100, 400)]
        + list(zip(path, path[1:]))
        + [(50, 50)]
    )
    roots_df = component_roots(spark.createDataFrame(edges, "node long, other long"))
    assert_same_rows(
        roots_df,
        [(node, 100) for node in (*range(101, 400), 500)]
        + [(n, -9) for n in path if n != -9],
    )


def test_edge_case_rows_match_reference_and_deduplicate_to_one_per_component(
    odd_docs, either_plan
):
    rows = make_edge_case_rows()
    fingerprints = np.array([reference_simhash(text) for _, text, _ in rows])
    labels = flood_fill_labels(fingerprints, 2)
    labeled_ids = [
        (label, row[0]) for label, row in zip(labels, rows) if row[0] is not None
    ]
    component_ids = {
        label: min(
            (doc_id for doc_label, doc_id in labeled_ids if doc_label == label),
            default=None,
        )
        for label in labels
    }
    expected = [
        (row[0], int(fingerprint), component_ids[label])
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    ]
    assert_same_rows(near_duplicate_groups(odd_docs), expected)

    deduplicated = drop_near_duplicates(odd_docs).collect()
    assert_same_rows(
        [
            (labels[rows.index((r.doc_id, r.text, r.source))], r.doc_id)
            for r in deduplicated
        ],
        list(component_ids.items()),
    )
    assert_columns_preserved(deduplicated)


def test_drops_near_duplicates_and_keeps_distinct_texts(spark):
    text = generate_text(1, 5_000)
    docs = make_docs(
        spark,
        [
            (1, text.replace(" ", "\n")),
            (2, f"{text} more"),
            (3, generate_text(2, 5_000)),
            (0, text),
        ],
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [0, 3]


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []

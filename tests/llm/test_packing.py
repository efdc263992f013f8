"""Test packing plans against the lower bound on sequence count, and chunk placement with a round trip."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapeline.llm import patterns
from tapeline.llm.columns import row_order
from tapeline.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tapeline.llm.seating import PackingLayout
from tapeline.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    assert_columns_preserved,
    reference_token_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"


def validate_and_count_sequences(plan, histogram) -> int:
    """Assert that the plan packs exactly the histogram's chunks without overflow, and return its sequence count."""
    packed_counts = np.zeros_like(histogram)
    for pattern, repeats in plan:
        assert repeats > 0
        assert 0 < sum(length * count for length, count in pattern) < len(histogram)
        for length, count in pattern:
            packed_counts[length] += count * repeats
    assert packed_counts.tolist() == histogram.tolist()
    return sum(repeats for _, repeats in plan)


def reference_best_fit_count(histogram) -> int:
    remaining_capacities = []
    for length in np.repeat(np.arange(len(histogram)), histogram)[::-1]:
        best_fit = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=None,
        )
        if best_fit is None:
            remaining_capacities.append(len(histogram) - 1 - length)
        else:
            remaining_capacities[remaining_capacities.index(best_fit)] -= length
    return len(remaining_capacities)


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 40]), min_size=1, max_size=24))
def test_plan_covers_histogram_exactly(counts):
    histogram = np.array([0, *counts])
    validate_and_count_sequences(patterns.plan_packing_patterns(histogram), histogram)
    assert validate_and_count_sequences(
        patterns.best_fit_decreasing(histogram), histogram
    ) == reference_best_fit_count(histogram)


def test_pattern_packing_beats_best_fit_on_known_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1_200
    assert (
        validate_and_count_sequences(patterns.best_fit_decreasing(histogram), histogram)
        == 1_100
    )
    assert (
        validate_and_count_sequences(
            patterns.plan_packing_patterns(histogram), histogram
        )
        == 900
    )


def test_large_skewed_histogram_packs_near_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049) * 20_000
    histogram[300] += histogram.sum() // 2
    lower_bound = (histogram * np.arange(2049)).sum() / 2048
    assert (
        validate_and_count_sequences(
            patterns.plan_packing_patterns(histogram), histogram
        )
        < 1.001 * lower_bound
    )


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 7, 40]), min_size=1, max_size=16),
    st.sampled_from([1, 3, 32]),
)
def test_layout_fills_sequences_without_gaps(counts, n_phases):
    histogram = np.array([0, *counts])
    plan = patterns.plan_packing_patterns(histogram)
    layout = PackingLayout(plan, n_phases)
    sequence_lengths = Counter()
    placements = [
        (sequence_id, offset, length)
        for length, count in enumerate(histogram)
        for sequence_id, offset in zip(
            *layout.places(np.full(count, length), np.arange(count))
        )
    ]
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= len(counts) - length
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(
        range(validate_and_count_sequences(plan, histogram))
    )


def test_ordered_packing_approximates_order_without_extra_sequences(spark):
    length_col = F.when(F.col("id") % 3 == 0, 9).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(20)) + 1
    )
    chunks_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), length_col.alias("length")
    )
    ordered, unordered = (
        pack_chunks(chunks_df, 32, order=order).toPandas()
        for order in (F.col("doc_id"), None)
    )
    assert ordered.sequence_id.max() == unordered.sequence_id.max()
    position_error = (
        ordered.sequence_id / ordered.sequence_id.max() - ordered.doc_id / len(ordered)
    ).abs()
    assert position_error.max() < 0.1


def test_parquet_round_trip_preserves_row_order(spark, tmp_path):
    sorted_df = spark.range(0, 600, 1, 5).withColumn(
        "_metadata", F.repeat(F.lit("x"), F.col("id").cast("int"))
    )
    sorted_df.write.option("maxRecordsPerFile", 50).parquet(str(tmp_path / "sorted"))
    for df in (sorted_df, spark.read.parquet(str(tmp_path / "sorted"))):
        rows = df.select("id", row_order(df).alias("order")).collect()
        assert [row.id for row in sorted(rows, key=lambda row: row.order)] == list(
            range(600)
        )


@pytest.mark.parametrize("in_order", [False, True])
def test_edge_case_chunks_are_assembled_at_planned_offsets(
    odd_docs, nothing_broadcast, in_order
):
    chunks_df = with_conflicting_columns(
        chunk_documents(
            odd_docs, Vocabulary.load(WORD_BPE), 0, 256, source=F.col("source")
        )
    )
    packed_df = pack_chunks(chunks_df, 256, order=F.col("source") if in_order else None)
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) <= 256
    assert len(sequences) <= 1.05 * sum(row.length for row in rows) / 256

    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in rows
    )
    tokenized_docs = [
        (doc_id, [*reference_token_ids(WORD_BPE, text), 0])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert actual == Counter(
        (doc_id, start // 256, start, *ids[start : start + 256])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 256)
    )
    assert_columns_preserved(rows)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_empty_input(no_docs):
    assert (
        pack_chunks(
            chunk_documents(no_docs, Vocabulary.load(WORD_BPE), 0, 64), 64
        ).collect()
        == []
    )

"""Test curriculum mixing against hand-computed targets and numerically integrated schedules."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeline.llm.columns import word_count
from tapeline.llm.mixing import mix_by_curriculum, source_sizes, source_targets
from tapeline.llm.queries import scheduled_targets
from tests.llm.corpus import assert_columns_preserved, make_edge_case_rows, split_words

SIZED_DOC_SCHEMA = "doc_id long, source string, size long"


def compute_targets(docs, schedules: dict, budget_ratio: float, max_epochs: float):
    schedules_df = docs.sparkSession.createDataFrame(
        list(schedules.items()), "source string, schedule array<double>"
    )
    return source_targets(
        source_sizes(docs, F.col("size")), schedules_df, budget_ratio, max_epochs
    )


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 290, "blank": 0, "unplanned": 0}
    docs = spark.createDataFrame(
        [(0, source, size) for source, size in sizes.items()], SIZED_DOC_SCHEMA
    )
    schedules = {"a": [5.0], "b": [0.0, 4.0], "c": [1.0, 1.0], "blank": [9.0]}
    # With a budget of 600, "a" is allocated 375 and capped at 20; "b" is then allocated 386.7 and capped at 200.
    targets = dict(
        compute_targets(docs, schedules, 1.5, 2).select("source", "target").collect()
    )
    assert targets == pytest.approx(
        {"a": 20, "b": 200, "c": 380, "blank": 0, "unplanned": 0}
    )
    assert compute_targets(docs, schedules, 5, 2).agg(F.sum("target")).first()[
        0
    ] == pytest.approx(800)


def test_source_sampling_rate_follows_schedule(spark, either_plan):
    schedules = {
        "early": [4.0, 0.0],
        "late": [0.0, 0.0, 1.0, 6.0],
        None: [1.0],
        "paused": [2.0, 0.0, 0.0, 2.0],
    }
    rows = [(i, list(schedules)[i % 4], 1 + i % 9) for i in range(1_200)]
    docs = spark.createDataFrame(rows, SIZED_DOC_SCHEMA)
    targets_df = compute_targets(docs, schedules, 1.5, 3)
    mixed_rows = mix_by_curriculum(docs, targets_df, F.col("size")).collect()
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )

    position_grid = np.linspace(0, 1, 30_001)
    for source, target in targets_df.select("source", "target").collect():
        weights = np.interp(
            position_grid, np.linspace(0, 1, len(schedules[source])), schedules[source]
        )
        cumulative_weights = np.append(0, np.cumsum(weights[1:] + weights[:-1]))
        positions, sizes = np.array(
            [(row.position, row.size) for row in mixed_rows if row.source == source]
        ).T
        midpoint_offsets = np.cumsum(sizes) - sizes / 2
        assert midpoint_offsets == pytest.approx(
            np.interp(
                positions,
                position_grid,
                cumulative_weights / cumulative_weights[-1] * target,
            ),
            abs=0.01,
        )
        assert abs(sizes.sum() - target) <= 9 / 2

    assert (
        mix_by_curriculum(docs.repartition(5), targets_df, F.col("size")).collect()
        == mixed_rows
    )
    assert (
        mix_by_curriculum(docs, targets_df, F.col("size"), seed=1).collect()
        != mixed_rows
    )


def test_edge_case_rows_are_sampled_whole_and_at_most_twice(odd_docs):
    size_col = word_count(F.col("text"))
    targets_df = scheduled_targets(odd_docs, size_col)
    mixed_rows = mix_by_curriculum(odd_docs, targets_df, size_col).collect()
    eligible_counts = Counter(
        row for row in make_edge_case_rows() if split_words(row[1])
    )
    assert (
        Counter((row.doc_id, row.text, row.source) for row in mixed_rows)
        <= eligible_counts + eligible_counts
    )
    for source, target in targets_df.select("source", "target").collect():
        max_doc_size = max(
            len(split_words(text))
            for _, text, doc_source in eligible_counts
            if doc_source == source
        )
        assert (
            abs(
                sum(
                    len(split_words(row.text))
                    for row in mixed_rows
                    if row.source == source
                )
                - target
            )
            <= max_doc_size / 2
        )
    assert_columns_preserved(mixed_rows, "epoch", "position")


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="none negative"):
        compute_targets(
            spark.createDataFrame([(0, "a", 1)], SIZED_DOC_SCHEMA),
            {"a": [1.0, -1.0]},
            1,
            1,
        )


def test_empty_input(no_docs):
    size_col = F.col("n_chars")
    assert (
        mix_by_curriculum(
            no_docs, scheduled_targets(no_docs, size_col), size_col
        ).collect()
        == []
    )

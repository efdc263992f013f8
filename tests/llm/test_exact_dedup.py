"""Test exact deduplication against a reference that groups by normalized text instead of by hash."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tapeline.llm.exact_dedup import content_hash, mark_exact_duplicates
from tests.llm.corpus import assert_columns_preserved, make_docs, make_edge_case_rows
from tests.support import assert_same_rows


def reference_exact_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    groups_with_keep_id = (
        (ids, min((doc_id for doc_id in ids if doc_id is not None), default=None))
        for ids in groups.values()
    )
    return [
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids, keep_id in groups_with_keep_id
        for doc_id in ids
    ]


def colliding_hash(content):
    return (F.length(content) % 3).cast("string").cast("binary")


@pytest.mark.parametrize("hasher", [content_hash, colliding_hash])
def test_groups_by_text_despite_hash_collisions(odd_docs, either_plan, hasher):
    rows = mark_exact_duplicates(odd_docs, hasher=hasher).collect()
    assert_same_rows(
        [(row.doc_id, row.keep_id, row.group_size, row.kept) for row in rows],
        reference_exact_dedup(make_edge_case_rows()),
    )
    assert_columns_preserved(rows, "kept")


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a\tb",
        "a \r\n b",
        "a  b",
        " a b",
        "\na b",
        "a\u00a0b",
        "A b",
        None,
        "",
    ]
    marked_df = mark_exact_duplicates(make_docs(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    assert [row.keep_id for row in marked_df.collect()] == [
        0,
        0,
        0,
        0,
        4,
        4,
        6,
        7,
        8,
        8,
    ]


def test_empty_input(no_docs):
    assert mark_exact_duplicates(no_docs).collect() == []

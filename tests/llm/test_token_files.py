"""Test Simple-8b against a scalar reference encoder, and token files with round trips."""

from contextlib import closing

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm import simple8b
from tapeline.llm.token_files import TokenFile, read_token_files, write_token_files
from tapeline.llm.tokenizing import Vocabulary
from tapeline.session import session_settings
from tests.llm.corpus import (
    reference_token_ids,
    make_docs,
    make_edge_case_rows,
    generate_text,
)

WORD_BPE = "word_bpe_49k.json"

VALUES = st.integers(0, 64).flatmap(
    lambda bits: st.sampled_from([2**bits - 1, 2**bits // 2])
)
RUNS = st.lists(
    st.tuples(VALUES, st.sampled_from([1, 1, 2, 5, 61, 130, 600])), max_size=12
)


def reference_packed_words(values: list[int]) -> list[int]:
    words = []
    for block in (values[start : start + 512] for start in range(0, len(values), 512)):
        while block:
            valid_selectors = (
                s
                for s in range(15)
                if max(block[: simple8b.COUNTS[s]]) >> simple8b.WIDTHS[s] == 0
            )
            selector = next(valid_selectors, 14)
            word_values, block = (
                block[: simple8b.COUNTS[selector]],
                block[simple8b.COUNTS[selector] :],
            )
            high_bits, payload = divmod(
                sum(
                    v << (i * simple8b.WIDTHS[selector])
                    for i, v in enumerate(word_values)
                ),
                2**60,
            )
            words += [15 << 60 | high_bits] * bool(high_bits) + [
                selector << 60 | payload
            ]
    return words


@settings(max_examples=200, deadline=None, database=None)
@given(RUNS)
def test_encoding_matches_greedy_reference_and_round_trips(runs):
    values = [value for value, repeats in runs for _ in range(repeats)]
    encoded = simple8b.encode(np.array(values, np.uint64))
    assert encoded[0].tolist() == reference_packed_words(values)
    assert simple8b.decode(*encoded).tolist() == values


def test_decode_rejects_mismatched_block_index():
    words, block_words, block_values = simple8b.encode(
        np.arange(1_000, dtype=np.uint32)
    )
    with pytest.raises(ValueError):
        simple8b.decode(words[:-1], block_words, block_values)


def test_edge_case_rows_round_trip_in_id_order_across_tasks_and_files(
    spark, odd_docs, tmp_path, nothing_broadcast
):
    output_dir = str(tmp_path / "token files")
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        manifest_df = write_token_files(
            odd_docs, Vocabulary.load(WORD_BPE), 2, output_dir, file_ids=500
        )
    assert manifest_df.count() > 3
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    start = 0
    expected = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()),
    )
    for row, (doc_id, text, _) in zip(rows, expected, strict=True):
        ids = [*reference_token_ids(WORD_BPE, text), 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_random_access_and_handling_of_orphaned_and_truncated_files(spark, tmp_path):
    docs = make_docs(spark, [(5, generate_text(0, 2_000))])
    vocabulary = Vocabulary.load(WORD_BPE)
    path = tmp_path / write_token_files(docs, vocabulary, 2, str(tmp_path)).first().file
    ids = [*reference_token_ids(WORD_BPE, generate_text(0, 2_000)), 2]
    assert path.stat().st_size < 2.7 * len(ids)
    with closing(TokenFile(path.as_uri())) as token_file:
        for start, end in [
            (0, 1),
            (511, 513),
            (512, 1024),
            (700, 700),
            (1_000, len(ids)),
        ]:
            assert token_file.ids(start, end).tolist() == ids[start:end]

    # Simulate a truncated file left behind by a failed task.
    orphan_path = tmp_path / "tokens-000000-0000-lost.s8b"
    orphan_path.write_bytes(path.read_bytes()[:-8])
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(orphan_path.as_uri())
    with pytest.raises(FileExistsError):
        write_token_files(docs, vocabulary, 2, str(tmp_path))


def test_empty_input(spark, no_docs, tmp_path):
    write_token_files(no_docs, Vocabulary.load(WORD_BPE), 2, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []

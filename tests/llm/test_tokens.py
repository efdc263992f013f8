"""Test tokenization and cached token counts against full-text encoding by the tokenizer libraries."""

import json
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapeline.llm import tokenizing
from tapeline.llm.exact_dedup import normalize_whitespace
from tapeline.llm.token_counts import TokenCountCache
from tapeline.llm.tokenizing import Vocabulary, supports_wordwise_encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    reference_token_ids,
    make_docs,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u180e",
    "\u200b",
    "\ufeff",
]
FRAGMENTS = [
    *"   \n\n..,,aaZ'1é<=Σİ\u0301\u0338\x00",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
    "\U0001f600",
    *WHITESPACE_CHARS,
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.characters(codec="utf-8")), max_size=40
).map("".join)


def encode_to_lists(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("file", [BYTE_BPE, WORD_BPE])
def test_wordwise_encoding_matches_full_text_encoding(file):
    vocabulary = Vocabulary.load(file)
    assert supports_wordwise_encoding(json.loads(vocabulary.content))

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXTS, max_size=4))
    def assert_matches_reference(texts):
        assert encode_to_lists(vocabulary, texts) == [
            reference_token_ids(file, text) for text in texts
        ]

    assert_matches_reference()
    whitespace_texts = [
        f"a{first}{second} b{first}.{second}"
        for first in WHITESPACE_CHARS
        for second in WHITESPACE_CHARS
    ]
    assert encode_to_lists(vocabulary, whitespace_texts) == [
        reference_token_ids(file, text) for text in whitespace_texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_WORDS", 50)
    for text in (generate_text(seed % 3, 300) for seed in range(6)):
        assert encode_to_lists(Vocabulary.load(BYTE_BPE), [text]) == [
            reference_token_ids(BYTE_BPE, text)
        ]


def test_falls_back_to_full_text_encoding_without_truncation():
    config = json.loads(Vocabulary.load(BYTE_BPE).content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    assert not supports_wordwise_encoding(config)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encode_to_lists(Vocabulary("tokenizers", json.dumps(config).encode()), texts)
        == expected
    )


def test_edge_case_token_counts_match_reference(spark, odd_docs, tmp_path, either_plan):
    rows = (
        TokenCountCache(spark, str(tmp_path), Vocabulary.load(BYTE_BPE))
        .count(odd_docs)
        .collect()
    )
    expected = [
        (doc_id, len(reference_token_ids(BYTE_BPE, text)))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in rows], expected)
    assert_columns_preserved(rows, "n_tokens")


def test_cache_encodes_only_distinct_misses_and_is_scoped_per_tokenizer(
    spark, tmp_path
):
    def count_new_entries(cache, *texts, **options):
        initial_count = cache.entries().count()
        cache.count(make_docs(spark, list(enumerate(texts))), **options)
        return cache.entries().count() - initial_count

    cache = TokenCountCache(spark, str(tmp_path), Vocabulary.load(BYTE_BPE))
    assert count_new_entries(cache, "a b", "a b", None, "") == 2
    assert count_new_entries(cache, "a b", "c", "c") == 1
    assert count_new_entries(cache, "a \n b", content=normalize_whitespace()) == 0

    sentencepiece_cache = TokenCountCache(spark, str(tmp_path), Vocabulary.load(PIECES))
    processor = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{PIECES}"
    )
    for row in sentencepiece_cache.count(
        make_docs(spark, list(enumerate(["a b", *EDGE_CASE_TEXTS])))
    ).collect():
        assert row.n_tokens == len(processor.encode(row.text or ""))


def test_cache_ignores_uncommitted_append(spark, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path), Vocabulary.load(BYTE_BPE))
    cache.count(make_docs(spark, [(0, "a")]))
    next(tmp_path.rglob("_SUCCESS")).unlink()
    assert cache.entries().isEmpty()


def test_empty_input(spark, no_docs, tmp_path):
    assert (
        TokenCountCache(spark, str(tmp_path), Vocabulary.load(BYTE_BPE))
        .count(no_docs)
        .collect()
        == []
    )
